"""Extract terms from postings and identify those distinctive of a group. The vocabulary is not pre-filtered."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.text import list_items, words
from lakemart.operators.joins import join_summary
from lakemart.sources.workspace import materialize, supersede

# Prefix that marks a term as a skill; no description word can start with it.
SKILL_PREFIX = "skill:"
# A term is distinctive only if a group uses it at least this many times as often as the other postings do.
MIN_LIFT = 2
SMOOTHING = 0.1


class TermCounts(NamedTuple):
    """Posting counts and document frequencies: the sufficient statistics for the text models."""

    n_postings: int
    # One row per ``title``, with its ``n_postings``.
    titles: DataFrame
    # One row per ``title`` and ``term``: the title's ``n_postings``, the ``count`` of those that use the term, and
    # the term's rate across all postings (``usual_rate``).
    usage: DataFrame

    def lift_over_others(self) -> Column:
        """Return the ratio of a term's rate in a group to its rate in all other postings, for ``usage``-like rows."""
        other_count = F.col("usual_rate") * self.n_postings - F.col("count")
        other_rate = (other_count + SMOOTHING) / (
            self.n_postings - F.col("n_postings") + SMOOTHING
        )
        return F.col("count") / F.col("n_postings") / other_rate

    def is_telling(self) -> Column:
        """Return whether a term is distinctive: it passes the Bayesian information criterion and meets ``MIN_LIFT``."""
        is_significant = (
            F.col("count") * log_lift() > math.log(max(self.n_postings, 1)) / 2
        )
        return is_significant & (self.lift_over_others() >= MIN_LIFT)


def log_lift() -> Column:
    """Return the log ratio of a term's rate in a group to its rate across all postings."""
    return F.log(F.col("count") / F.col("n_postings") / F.col("usual_rate"))


def extract_terms() -> Column:
    """Return a posting's distinct skills and the distinct words of its description."""
    skills = F.transform(
        list_items("skills"), lambda skill: F.concat(F.lit(SKILL_PREFIX), skill)
    )
    return F.concat(skills, words("job_description"))


def count_terms(postings: DataFrame) -> TermCounts:
    """Count terms per title in a single pass. Requires ``title``, ``skills`` and ``job_description`` columns."""
    # Append a null sentinel term to each posting, so that its count gives the title's total postings.
    exploded = postings.select(
        "title", F.explode(F.array_append(extract_terms(), None)).alias("term")
    )
    counts = materialize(exploded.groupBy("title", "term").count(), "terms")
    titles = materialize(
        counts.where("term IS NULL").select(
            "title", F.col("count").alias("n_postings")
        ),
        "titles",
    )
    n_postings = titles.agg(F.sum("n_postings")).first()[0] or 0
    term_counts = counts.where("term IS NOT NULL")
    rates = term_counts.groupBy("term").agg(
        (F.sum("count") / n_postings).alias("usual_rate")
    )
    usage = supersede(
        counts,
        join_summary(join_summary(term_counts, rates, ["term"]), titles, ["title"]),
        "usage",
    )
    return TermCounts(n_postings, titles, usage)
