"""Validate rows against ordered, named rules: filter valid and rejected rows and compute funnel counts."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

INPUT = "input"


class Rule(NamedTuple):
    """A condition that valid rows must satisfy. A null result counts as a failure."""

    name: str
    check: Column

    @property
    def failed(self) -> Column:
        """Whether a row fails the rule; never null."""
        return ~F.coalesce(self.check, F.lit(False))


def filter_valid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.where(reduce(operator.and_, (rule.check for rule in rules)))


def first_failure(rules: Sequence[Rule]) -> Column:
    """Return the 1-based index of the first rule that a row fails, or null if it passes all rules."""
    return F.coalesce(
        *(F.when(rule.failed, rule_no) for rule_no, rule in enumerate(rules, 1))
    )


def with_outcome(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add validation result columns to each row.

    ``first_rule`` and ``outcome`` are the number and name of the first failed rule, or null if none failed.
    ``n_failed`` is the count of failed rules.
    """
    n_failed = reduce(operator.add, (rule.failed.cast("int") for rule in rules))
    return df.withColumn("first_rule", first_failure(rules)).withColumns(
        {
            "outcome": F.get(F.lit(_step_names(rules)), "first_rule"),
            "n_failed": F.when(F.col("first_rule").isNull(), 0).otherwise(n_failed),
        }
    )


def filter_rejected(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that :func:`filter_valid` drops, unchanged except for the :func:`with_outcome` columns."""
    return with_outcome(df, rules).where(F.col("first_rule").isNotNull())


def compute_funnel(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the rows remaining and dropped after each successive rule, in a single scan. Rule 0 is the input."""
    counts_df = df.select(first_failure(rules).alias("first_rule")).agg(
        _remaining_counts(rules)
    )
    steps = [
        F.struct(
            F.lit(rule_no).alias("rule_no"),
            F.lit(name).alias("rule_name"),
            F.col("n_left")[rule_no].alias("n_left"),
            (F.col("n_left")[max(rule_no - 1, 0)] - F.col("n_left")[rule_no]).alias(
                "n_dropped"
            ),
        )
        for rule_no, name in enumerate(_step_names(rules))
    ]
    return counts_df.select(F.inline(F.array(*steps)))


def observe_funnel(
    df: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    """Collect the funnel counts as observed metrics, without an extra scan.

    Returns the same rows and a function that gives the remaining count by rule name. Call it after an action on them.
    """
    observation = Observation()
    observed_df = df.withColumn("first_rule", first_failure(rules)).observe(
        observation, _remaining_counts(rules)
    )
    return observed_df.drop("first_rule"), lambda: dict(
        zip(_step_names(rules), observation.get["n_left"])
    )


def _remaining_counts(rules: Sequence[Rule]) -> Column:
    first_rule = F.col("first_rule")
    counts = [
        F.count_if(first_rule.isNull() | (first_rule > rule_no))
        for rule_no in range(len(rules) + 1)
    ]
    return F.array(*counts).alias("n_left")


def _step_names(rules: Sequence[Rule]) -> list[str]:
    return [INPUT, *(rule.name for rule in rules)]
