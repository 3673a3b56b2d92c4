"""Typo detection for job titles without pairwise comparisons."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions.text import lower_key, not_blank
from lakemart.operators.joins import join_summary
from lakemart.sources.tables import load
from lakemart.sources.workspace import materialize

# The two halves of a pattern's 128-bit digest.
_DIGEST_COLUMNS = ("high", "low")


def map_spellings(postings: DataFrame) -> DataFrame:
    """Map each title to the most frequent title within Levenshtein distance 1, including itself."""
    titles = postings.where(not_blank("job_title")).groupBy(
        lower_key("job_title").alias("title")
    )
    title_counts = titles.agg(F.count("*").alias("n_rows")).orderBy(
        F.desc("n_rows"), "title"
    )
    # The best candidate has the smallest id, so matching only needs the ids, not the title text.
    spellings = materialize(
        title_counts.withColumn("id", F.monotonically_increasing_id()), "spellings"
    )
    candidates = _hash_wildcard_patterns(spellings).withColumn(
        "best", F.min("id").over(Window.partitionBy(*_DIGEST_COLUMNS))
    )
    best_matches = (
        candidates.where(F.col("best") < F.col("id"))
        .groupBy("id")
        .agg(F.min("best").alias("best"))
    )
    mapped = spellings.join(best_matches, "id", "left").withColumn(
        "best", F.coalesce("best", "id")
    )
    canonical = spellings.toDF("canonical_title", "canonical_rows", "best")
    return join_summary(mapped, canonical, ["best"]).drop("id", "best")


def _hash_wildcard_patterns(spellings: DataFrame) -> DataFrame:
    """Hash each title's single-wildcard patterns, where the wildcard matches zero or one character.

    Two titles share a pattern if and only if they are one edit apart, and a pattern matches at most one title per
    possible character. A digest is the XOR of the hashes of each character and its position (Zobrist hashing), with
    positions counted from the start before the wildcard and from the end after it. This makes the cost linear
    rather than quadratic in the title length.
    """
    # Prepend an empty character so that a wildcard can also be inserted at the start of the title.
    characters = F.posexplode(F.array_prepend(F.split("title", ""), "")).alias(
        "place", "character"
    )
    exploded = (
        spellings.withColumn("end", F.length("title") + 1)
        .repartition("id")
        .select("id", "end", characters)
    )
    title_window = Window.partitionBy("id").orderBy("place")
    full_window = title_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_window = title_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    insertion_hashes, substitution_hashes = [], []
    for half in _DIGEST_COLUMNS:
        forward_hash = F.xxhash64(F.lit(half), "place", "character")
        reverse_hash = F.xxhash64(
            F.lit(half), F.col("place") - F.col("end"), "character"
        )
        digest = (
            F.bit_xor(reverse_hash)
            .over(full_window)
            .bitwiseXOR(
                F.bit_xor(forward_hash.bitwiseXOR(reverse_hash)).over(prefix_window)
            )
        )
        insertion_hashes.append(digest.alias(half))
        substitution_hashes.append(digest.bitwiseXOR(forward_hash).alias(half))
    patterns = exploded.select(
        "id",
        F.array(F.struct(*insertion_hashes), F.struct(*substitution_hashes)).alias(
            "patterns"
        ),
    )
    return patterns.select("id", F.inline("patterns"))


def title_spelling_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each title spelling to its most frequent near match so that typos can be counted under one title."""
    return map_spellings(load(spark, sf_dir, "job_postings"))
