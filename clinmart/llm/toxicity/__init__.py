"""Toxicity scoring and toxic passage detection using maximum-scoring segments of token log-odds."""

from clinmart.llm.toxicity.model import THRESHOLD, ToxicityModel, fit_toxicity

__all__ = ["THRESHOLD", "ToxicityModel", "fit_toxicity"]
