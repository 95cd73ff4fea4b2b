"""Sequential covering: grow a conjunction of thresholds, prune it, remove the covered examples, and repeat."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Every nth example is held out from rule growing and used for pruning.
_PRUNE_EVERY = 3


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: `feature > threshold` if `above`, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values):
        """Evaluate the condition on a NumPy array or a Spark column."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """Rejects documents that meet all conditions. `support` counts the examples it covered that no earlier rule did."""

    conditions: tuple[Condition, ...]
    support: int = 0
    precision: float = 1.0

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def _coverage_mask(conditions: Sequence[Condition], examples: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce(
        [condition.holds(examples[condition.feature]) for condition in conditions]
    )


def _best_condition(examples: np.ndarray, is_bad: np.ndarray) -> Condition | None:
    """Return the condition with the highest FOIL gain, breaking ties by the widest relative gap between values."""
    best_condition, best_score = None, (1e-9, 0.0)
    for feature in examples.dtype.names:
        order = np.argsort(examples[feature], kind="stable")
        values = examples[feature][order]
        splits = np.flatnonzero(np.diff(values))
        if not len(splits):
            continue
        gaps = np.diff(values)[splits] / (
            np.abs(values[splits]) + np.abs(values[splits + 1])
        )
        bad_below = np.cumsum(is_bad[order])[splits]
        for above, true_positives, support in (
            (True, is_bad.sum() - bad_below, len(is_bad) - splits - 1),
            (False, bad_below, splits + 1),
        ):
            gains = true_positives * np.log(
                np.maximum(true_positives, 1) / support / is_bad.mean()
            )
            best_index = np.lexsort((gaps, gains))[-1]
            if (gains[best_index], gaps[best_index]) > best_score:
                threshold = (
                    float(values[splits[best_index]] + values[splits[best_index] + 1])
                    / 2
                )
                best_condition = Condition(feature, above, threshold)
                best_score = (gains[best_index], gaps[best_index])
    return best_condition


def _grow_rule(
    examples: np.ndarray, is_bad: np.ndarray, max_conditions: int
) -> list[Condition]:
    conditions = []
    while (
        len(conditions) < max_conditions
        and is_bad.any()
        and (condition := _best_condition(examples, is_bad))
    ):
        conditions.append(condition)
        covered = _coverage_mask([condition], examples)
        examples = examples[covered]
        is_bad = is_bad[covered]
    return conditions


def _prune_rule(
    conditions: list[Condition],
    examples: np.ndarray,
    is_bad: np.ndarray,
    min_precision: float,
) -> list[Condition]:
    """Return the shortest prefix of the rule that scores highest on the held-out examples.

    True and false positives are weighted so that a rule with exactly `min_precision` scores zero.
    """

    def score_prefix(length: int) -> float:
        covered_labels = is_bad[_coverage_mask(conditions[:length], examples)]
        return covered_labels.sum() - min_precision * len(covered_labels)

    return conditions[: max(range(1, len(conditions) + 1), key=score_prefix)]


def cover(
    examples: np.ndarray,
    is_bad: np.ndarray,
    min_precision: float,
    min_support: int,
    max_conditions: int,
) -> list[Rule]:
    """Learn an ordered list of rules that predict `is_bad`.

    `examples` must be a structured array in random order, with one field per feature. The list ends
    before the first rule that falls below `min_precision` or `min_support`.
    """
    rules = []
    is_holdout = np.arange(len(is_bad)) % _PRUNE_EVERY == 0
    while unpruned := _grow_rule(
        examples[~is_holdout], is_bad[~is_holdout], max_conditions
    ):
        conditions = _prune_rule(
            unpruned, examples[is_holdout], is_bad[is_holdout], min_precision
        )
        covered = _coverage_mask(conditions, examples)
        rule = Rule(
            tuple(conditions), int(covered.sum()), float(is_bad[covered].mean())
        )
        if rule.support < min_support or rule.precision < min_precision:
            break
        rules.append(rule)
        examples = examples[~covered]
        is_bad = is_bad[~covered]
        is_holdout = is_holdout[~covered]
    return rules
