"""Agglomerative clustering of job titles into families, based on posting content rather than title text.

Each title starts as its own family. A family merges into a larger one if its postings use that family's distinctive
terms at a similar rate. Merging repeats until convergence, so the number of families is determined by the data. Each
iteration first tries only the largest family for each distinctive term, which is cheap and resolves most titles. If
nothing merges, each family is compared with every larger family that has a distinctive term it uses, so no pair that
meets the affinity threshold is missed. Only the first step scans the postings; the iterations run on term counts.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.text import lower_key, not_blank, upper_key
from lakemart.models.features import latest_captures
from lakemart.models.terms import SKILL_PREFIX, count_terms, log_lift
from lakemart.operators.components import component_roots
from lakemart.operators.joins import join_summary, join_lookup
from lakemart.operators.ordered import numbered
from lakemart.operators.ranking import (
    greatest_per_key,
    rank_within,
    top_rows,
    with_total,
)
from lakemart.plans.aggregates import RANK
from lakemart.sources.tables import load
from lakemart.sources.workspace import materialize, drop_materialized, supersede

# Affinity to a family is 1 if postings use its distinctive terms at the family's own rate, and 0 at the global rate.
MIN_AFFINITY = 0.3
# Number of candidates, ranked by weighted term overlap, to try per family before falling back to all larger families.
N_CANDIDATE_FAMILIES = 3
N_EXAMPLES = 5


@dataclass(frozen=True)
class JobFamilies:
    """The ``family_id`` and ``n_postings`` of each title, and the ``count`` of its postings that use each term."""

    titles: DataFrame
    usage: DataFrame

    def describe(self, n_examples: int = N_EXAMPLES) -> DataFrame:
        """Return one row per family with its size, share of demand, and top titles, skills and distinctive words."""
        sizes = self.titles.groupBy("family_id").agg(
            F.count("*").alias("n_titles"), F.sum("n_postings").alias("n_postings")
        )
        families = with_total(sizes, [], "n_postings", "n_all")
        terms = join_summary(self.usage, self.titles, ["title"]).groupBy(
            "family_id", "term", "usual_rate"
        )
        rates = join_summary(
            terms.agg(F.sum("count").alias("count")), sizes, ["family_id"]
        )
        kind = F.when(F.col("term").startswith(SKILL_PREFIX), "skill").otherwise("word")
        text = F.regexp_replace("term", f"^{SKILL_PREFIX}", "")
        examples = rates.select(
            "family_id",
            kind.alias("kind"),
            text.alias("term"),
            _salience().alias("score"),
        ).union(self.titles.select("family_id", F.lit("title"), "title", "n_postings"))
        top_examples = top_rows(
            examples, ["family_id", "kind"], [F.desc("score"), "term"], n_examples
        )
        ordered_terms = F.array_join(
            F.sort_array(F.collect_list(F.struct("row_no", "term")))["term"], ", "
        )
        example_lists = (
            top_examples.groupBy("family_id")
            .pivot("kind", ["title", "skill", "word"])
            .agg(ordered_terms)
        )
        return families.join(example_lists, "family_id").select(
            "family_id",
            "n_titles",
            "n_postings",
            (F.col("n_postings") / F.col("n_all")).alias("share"),
            *(F.col(kind).alias(f"top_{kind}s") for kind in ("title", "skill", "word")),
        )

    def rank_by_country(self, postings: DataFrame) -> DataFrame:
        """Rank families by posting count within each country. Requires ``join_country`` and ``title`` columns."""
        top_title = F.min_by("title", F.struct(-F.col("n_postings"), "title"))
        names = self.titles.groupBy("family_id").agg(top_title.alias("family_name"))
        title_counts = (
            postings.where(not_blank("join_country"))
            .groupBy("join_country", "title")
            .count()
        )
        with_family = join_summary(
            title_counts, self.titles.select("title", "family_id"), ["title"]
        )
        demand = with_family.groupBy("join_country", "family_id").agg(
            F.sum("count").alias("n_postings")
        )
        ranked = join_summary(
            rank_within(demand, ["join_country"], "n_postings", RANK),
            names,
            ["family_id"],
        )
        return ranked.select(
            "join_country", "family_id", "family_name", "n_postings", RANK
        )


def discover_families(
    postings: DataFrame, min_affinity: float = MIN_AFFINITY
) -> JobFamilies:
    """Cluster all titles using all their terms. Requires ``title``, ``skills`` and ``job_description`` columns.

    Families are numbered from 1 in descending order of posting count. Titles that have no distinctive term and match
    no family are grouped into a single catch-all family.
    """
    counts = count_terms(postings)
    members = counts.titles.withColumn("family", F.col("title"))
    usage = counts.usage.withColumnRenamed("title", "family")
    while (
        merges := _find_next_merges(usage, counts.is_telling(), min_affinity)
    ) is not None:
        members = supersede(members, _apply_merges(members, merges), "members")
        merged = (
            _apply_merges(usage, merges)
            .groupBy("family", "term", "usual_rate")
            .agg(F.sum("count").alias("count"))
        )
        sizes = members.groupBy("family").agg(F.sum("n_postings").alias("n_postings"))
        usage = supersede(usage, join_summary(merged, sizes, ["family"]), "usage")
        drop_materialized(merges)
    distinctive_families = (
        usage.where(counts.is_telling())
        .select("family", F.col("family").alias("group"))
        .distinct()
    )
    assigned = join_summary(members, distinctive_families, ["family"])
    sizes = materialize(
        assigned.groupBy("group").agg(F.sum("n_postings").alias("size")), "sizes"
    )
    ids = numbered(sizes, [-F.col("size"), "group"], "place").select(
        "group", F.col("place").cast("int")
    )
    families = join_summary(assigned, ids, ["group"]).select(
        "title", "n_postings", F.col("place").alias("family_id")
    )
    return JobFamilies(
        materialize(families, "families"), counts.usage.drop("n_postings")
    )


def _find_next_merges(
    usage: DataFrame, is_distinctive: Column, min_affinity: float
) -> DataFrame | None:
    """Return the next merges as ``(node, root)`` rows, or None if no family has enough affinity to a larger one."""
    for pair_fn in (_pair_with_candidates, _pair_with_all):
        if not (
            merges := component_roots(
                _find_merge_edges(usage, is_distinctive, min_affinity, pair_fn)
            )
        ).isEmpty():
            return merges
    return None


def _find_merge_edges(
    usage: DataFrame,
    is_distinctive: Column,
    min_affinity: float,
    pair_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Return ``(node, other)`` edges from each family to its highest-affinity match, if it meets ``min_affinity``."""
    rate = F.col("count") / F.col("n_postings")
    size_key = F.struct("n_postings", "family")
    term_rates = usage.select(
        "family", "term", rate.alias("rate"), size_key.alias("standing")
    )
    distinctive_terms = usage.where(is_distinctive).withColumns(
        {"weight": _salience(), "other_standing": size_key}
    )
    distinctive_terms = distinctive_terms.withColumnRenamed("family", "other")
    baselines = distinctive_terms.groupBy("other").agg(
        F.sum(F.col("weight") * F.col("usual_rate")).alias("of_all"),
        F.sum(F.col("weight") * rate).alias("of_own"),
    )
    weights = distinctive_terms.select("term", "other", "weight", "other_standing")
    pairs = pair_fn(term_rates, weights).groupBy("family", "other")
    affinity = F.round(
        (F.col("score") - F.col("of_all")) / (F.col("of_own") - F.col("of_all")), 9
    )
    scored = join_summary(
        pairs.agg(_score().alias("score")), baselines, ["other"]
    ).withColumn("affinity", affinity)
    best = greatest_per_key(
        scored.where(F.col("affinity") >= min_affinity),
        ["family"],
        ["affinity", "other"],
    )
    return best.select(F.col("family").alias("node"), "other")


def _pair_with_candidates(own: DataFrame, weights: DataFrame) -> DataFrame:
    """Join each family's terms to their weights in its top few larger candidate families.

    Each candidate is the largest family for which some term is distinctive.
    """
    matches = own.join(
        greatest_per_key(weights, ["term"], ["other_standing"]), "term"
    ).where("standing < other_standing")
    overlap = matches.groupBy("family", "other").agg(
        F.round(_score(), 9).alias("score")
    )
    candidates = top_rows(
        overlap, ["family"], [F.desc("score"), "other"], N_CANDIDATE_FAMILIES
    ).select("family", "other")
    return own.join(candidates, "family").join(weights, ["term", "other"])


def _pair_with_all(own: DataFrame, weights: DataFrame) -> DataFrame:
    """Join each family's terms to their weights in all larger families.

    Pairs with no shared term have negative affinity, so the inner join can safely drop them.
    """
    return join_lookup(own, weights, ["term"], "inner").where(
        "standing < other_standing"
    )


def _score() -> Column:
    return F.sum(F.col("rate") * F.col("weight"))


def _apply_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    with_root = join_summary(df, merges.withColumnRenamed("node", "family"), ["family"])
    return with_root.withColumn("family", F.coalesce("root", "family")).drop("root")


def _salience() -> Column:
    """Return a term's contribution to the KL divergence of a group of postings from all postings."""
    return F.col("count") / F.col("n_postings") * log_lift()


def _load_titled_postings(spark: SparkSession, folder: str) -> DataFrame:
    keys = [
        lower_key("job_title").alias("title"),
        upper_key("country").alias("join_country"),
    ]
    latest = latest_captures(
        load(spark, folder, "job_postings"), [*keys, "skills", "job_description"]
    )
    return latest.where(not_blank("title"))


def job_family_discovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return job families ranked by demand, with their top titles, skills and words."""
    return discover_families(_load_titled_postings(spark, sf_dir)).describe()


def job_family_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return job families ranked within each country, each named after its most frequent title."""
    postings = _load_titled_postings(spark, sf_dir)
    return discover_families(postings).rank_by_country(postings)
