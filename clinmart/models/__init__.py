"""Classifiers trained on *examples*: DataFrames with a `label` column and a `features` array column."""


class EmptyTrainingSetError(ValueError):
    """Raised when a model is fitted on an empty DataFrame."""

    def __init__(self):
        super().__init__("there are no rows to learn from")
