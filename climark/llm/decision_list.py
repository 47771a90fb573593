"""Ordered lists of threshold rules, learned by sequential covering."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Share of the rows a rule covers, among rows it has not seen, that must be unwanted.
LEAST_PRECISION = 0.95
# A rule must cover this many unwanted rows not seen while it grew.
LEAST_COVERED = 3
MOST_CONDITIONS = 4
# Divisions of the rows that may give no acceptable rule before learning ends.
MOST_FAILURES = 8


@dataclass(frozen=True)
class Condition:
    """``name >= threshold``, or ``name < threshold`` when ``below``."""

    name: str
    below: bool
    threshold: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return rows[self.name] < self.threshold if self.below else rows[self.name] >= self.threshold

    def column(self) -> Column:
        return F.col(self.name) < self.threshold if self.below else F.col(self.name) >= self.threshold


Rule = tuple[Condition, ...]


def covered(rule: Rule, rows: dict[str, np.ndarray]) -> np.ndarray:
    """The rows for which all conditions of a rule hold."""
    return np.logical_and.reduce([c.holds(rows) for c in rule])


def _best_condition(rows: dict[str, np.ndarray], unwanted: np.ndarray) -> Condition | None:
    """The condition that gains most information on the unwanted rows, or None if none gains."""
    before = np.log2(max(unwanted.mean(), 1e-9))
    best, gain = None, 1e-6
    for name, values in rows.items():
        order = np.argsort(values, kind="stable")
        ordered, hits = values[order], np.cumsum(unwanted[order])
        cuts = np.flatnonzero(ordered[1:] > ordered[:-1]) + 1
        if not len(cuts):
            continue
        for below in (True, False):
            positive = hits[cuts - 1] if below else hits[-1] - hits[cuts - 1]
            size = cuts if below else len(values) - cuts
            gains = positive * (np.log2(np.maximum(positive, 1e-9) / size) - before)
            i = int(np.argmax(gains))
            if gains[i] > gain:
                best, gain = Condition(name, below, float((ordered[cuts[i] - 1] + ordered[cuts[i]]) / 2)), gains[i]
    return best


def learn(rows: dict[str, np.ndarray], unwanted: np.ndarray, seed: int = 5) -> list[Rule]:
    """Rules that cover unwanted rows, the first learned first.

    Each rule grows on two thirds of the rows still uncovered, condition by condition,
    loses its last conditions as long as that does not harm it on the other third, and is
    accepted only if it is precise there.
    """
    rules: list[Rule] = []
    draw = np.random.default_rng(seed)
    left = np.arange(len(unwanted))
    failures = 0
    while failures < MOST_FAILURES and unwanted[left].any():
        shuffled = draw.permutation(left)
        grow, prune = np.split(shuffled, [2 * len(shuffled) // 3])
        rule: Rule = ()
        inside = grow
        while len(rule) < MOST_CONDITIONS and len(inside) and not unwanted[inside].all():
            condition = _best_condition({k: v[inside] for k, v in rows.items()}, unwanted[inside])
            if condition is None:
                break
            rule += (condition,)
            inside = inside[condition.holds({k: v[inside] for k, v in rows.items()})]

        def worth(candidate: Rule) -> tuple[float, int]:
            hits = unwanted[prune[covered(candidate, {k: v[prune] for k, v in rows.items()})]]
            return (float(hits.mean()) if len(hits) else 0.0), int(hits.sum())

        candidates = [rule[:n] for n in range(1, len(rule) + 1)]
        rule = max(candidates, key=worth, default=())
        precision, hits = worth(rule) if rule else (0.0, 0)
        if precision < LEAST_PRECISION or hits < LEAST_COVERED:
            failures += 1
            continue
        rules.append(rule)
        left = left[~covered(rule, {k: v[left] for k, v in rows.items()})]
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True for rows that no rule covers, as one ordered conditional expression."""
    expression = None
    for rule in rules:
        condition = rule[0].column()
        for c in rule[1:]:
            condition = condition & c.column()
        expression = F.when(condition, False) if expression is None else expression.when(condition, False)
    return F.lit(True) if expression is None else expression.otherwise(True)
