"""A GRU language model that is trained on a corpus and scores whole documents."""

from clinmart.llm.language_model.gru import Shape
from clinmart.llm.language_model.model import LanguageModel, fit_language_model

__all__ = ["LanguageModel", "Shape", "fit_language_model"]
