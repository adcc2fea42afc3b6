"""Decision lists learned by sequential covering, with reduced-error pruning (Cohen, 1995)."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_COMPARISONS = {"<=": operator.le, ">": operator.gt}
_HITS_PER_CONDITION = 3

Examples = dict[str, np.ndarray]


class Condition(NamedTuple):
    """A threshold on one statistic, such as ``symbol_share > 0.05``."""

    statistic: str
    comparison: str
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Whether the statistic's ``values`` meet the condition."""
        return _COMPARISONS[self.comparison](values, self.threshold)


class Rule(NamedTuple):
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def covers(self, examples: Examples) -> np.ndarray:
        """Which examples meet all conditions."""
        return reduce(
            operator.and_, (c.holds(examples[c.statistic]) for c in self.conditions)
        )

    def column(self) -> Column:
        """The rule as a predicate on columns named after the statistics."""
        return reduce(
            operator.and_, (c.holds(F.col(c.statistic)) for c in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(
            " ".join(map(str, condition)) for condition in self.conditions
        )


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """One ordered ``CASE``: the text of the first rule that a row meets, else null."""
    start = F.when(F.lit(False), F.lit(None).cast("string"))
    return reduce(lambda case, rule: case.when(rule.column(), str(rule)), rules, start)


def _choose_round_threshold(low: float, high: float) -> float:
    """A short number from the middle half between two neighbouring values."""
    middle = (low + high) / 2
    margin = (high - low) / 4
    rounded = (float(f"{middle:.{digits}g}") for digits in range(1, 16))
    return next((x for x in rounded if low + margin < x < high - margin), float(low))


def _find_best_condition(
    examples: Examples, targets: np.ndarray, among: np.ndarray
) -> Condition | None:
    """The condition with the greatest FOIL gain among the marked examples, if any has a gain."""
    best, best_gain = None, 1e-9
    n_examples = among.sum()
    n_targets = targets[among].sum()
    for name, values in examples.items():
        levels, level_of = np.unique(values[among], return_inverse=True)
        below = np.cumsum(np.bincount(level_of))[:-1]
        hits_below = np.cumsum(np.bincount(level_of, targets[among]))[:-1]
        sides = {
            "<=": (hits_below, below),
            ">": (n_targets - hits_below, n_examples - below),
        }
        for comparison, (hits, covered) in sides.items():
            gains = hits * np.log2(
                np.maximum(hits, 1) / covered * n_examples / n_targets
            )
            if gains.max(initial=0) > best_gain:
                cut, best_gain = gains.argmax(), gains.max()
                best = Condition(
                    name,
                    comparison,
                    _choose_round_threshold(levels[cut], levels[cut + 1]),
                )
    return best


def _grow_rule(
    examples: Examples, targets: np.ndarray, among: np.ndarray
) -> list[Condition]:
    """Add the best condition until only targets are covered or nothing helps."""
    conditions = []
    while targets[among].any() and (
        best := _find_best_condition(examples, targets, among)
    ):
        conditions.append(best)
        among = among & best.holds(examples[best.statistic])
    return conditions


def _learn_next_rule(examples: Examples, targets: np.ndarray) -> Rule | None:
    """Grow a rule on two thirds of each class, and cut it back to its best start on the rest."""
    for_pruning = np.where(targets, np.cumsum(targets), np.cumsum(~targets)) % 3 == 0

    def worth(rule: Rule) -> float:
        covered = targets[for_pruning & rule.covers(examples)]
        return (covered.sum() + 1) / (len(covered) + 2)

    grown = _grow_rule(examples, targets, ~for_pruning)
    best = max(
        (Rule(tuple(grown[: n + 1])) for n in range(len(grown))),
        key=worth,
        default=None,
    )
    if best is None or worth(best) < 0.5:
        return None
    # Of two bounds on the same side of a statistic, the later one is the tighter.
    return Rule(tuple({bound[:2]: bound for bound in best.conditions}.values()))


def learn_rules(
    examples: Examples, targets: np.ndarray, min_precision: float
) -> list[Rule]:
    """Rules that together cover the ``targets`` among examples that come in random order.

    Each rule is learned from the examples that the earlier ones have left. Learning ends at the
    first rule that fails in pruning, lacks ``min_precision``, or is too long for its few hits.
    """
    rules = []
    while rule := _learn_next_rule(examples, targets):
        is_covered = rule.covers(examples)
        hits = targets[is_covered]
        if hits.mean() < min_precision or hits.sum() < _HITS_PER_CONDITION * len(
            rule.conditions
        ):
            break
        rules.append(rule)
        examples = {name: values[~is_covered] for name, values in examples.items()}
        targets = targets[~is_covered]
    return rules
