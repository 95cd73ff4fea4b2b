"""Quality filtering by fixed base rules and a decision list learned from labelled documents."""

from clinmart.llm.quality.covering import Condition, Rule
from clinmart.llm.quality.rules import apply_rules, keep_good, learn_rules
from clinmart.llm.quality.statistics import with_statistics

__all__ = [
    "Condition",
    "Rule",
    "apply_rules",
    "keep_good",
    "learn_rules",
    "with_statistics",
]
