"""L2-regularised logistic regression, fitted with MLlib."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmart.models import EmptyTrainingSetError


@dataclass(frozen=True)
class LogisticModel:
    """Fitted logistic regression with one weight per feature and an unpenalised intercept."""

    intercept: float
    weights: Sequence[float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_iterations: int = 1000,
        inverse_penalty: float = 1.0,
    ) -> "LogisticModel":
        """Fit by minimising the total log loss on `label` plus `sum(weights ** 2) / (2 * inverse_penalty)`."""
        num_rows, num_positives = examples.agg(F.count("*"), F.sum("label")).first()
        if not num_rows:
            raise EmptyTrainingSetError
        if num_positives in (0, num_rows):
            return cls(
                math.inf if num_positives else -math.inf,
                [0.0] * len(examples.first().features),
            )
        # MLlib averages the loss, so the penalty is divided by the row count.
        estimator = LogisticRegression(
            family="binomial",
            maxIter=max_iterations,
            regParam=1 / (inverse_penalty * num_rows),
            standardization=False,
            tol=1e-12,
        )
        model = estimator.fit(
            examples.select("label", array_to_vector("features").alias("features"))
        )
        return cls(model.intercept, model.coefficients.toArray().tolist())

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the predicted `probability` of label 1."""
        dot_product_sql = " + ".join(
            f"features[{index}] * {weight!r}D"
            for index, weight in enumerate(self.weights)
        )
        return df.withColumn(
            "probability", 1 / (1 + F.exp(-(F.expr(dot_product_sql) + self.intercept)))
        )
