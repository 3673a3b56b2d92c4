"""Corpus pipeline: quality filtering, near-deduplication, substring deduplication, decontamination, tokenisation.

Each stage takes a Spark session, the remaining documents and the data directory. All stages except the last
preserve the input columns. Null text is treated as empty, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.chunk_dedup import remove_duplicate_spans
from lakemart.llm.columns import filter_by_verdict, unpack_row
from lakemart.llm.decontamination import flag_contamination
from lakemart.llm.near_duplicates import drop_near_duplicates
from lakemart.llm.pieces import encode_pieces
from lakemart.llm.quality_ranker import (
    compute_quantile_threshold,
    with_strength,
    with_verdict,
)
from lakemart.llm.queries import PIECE_MODEL, tokenizer_file, train_ranker
from lakemart.llm.tables import load
from lakemart.sources.tables import repartition_small_table
from lakemart.sources.workspace import supersede


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold, using a ranker trained on the labelled documents in ``sf_dir``."""
    ranker = train_ranker(spark, sf_dir)

    def classify_quality(df: DataFrame) -> DataFrame:
        scored = with_strength(df, ranker)
        return with_verdict(scored, compute_quantile_threshold(scored, ranker))

    return filter_by_verdict(
        repartition_small_table(docs), classify_quality, F.col("kept")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share an id or 80% of their five-word shingles, keeping one row with the lowest id.

    Rows with a null id are kept, and texts with no words never match as near duplicates.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each span, update ``n_chars`` and drop documents emptied by the removal."""
    deduped = remove_duplicate_spans(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    has_removals = F.size("removed") > 0
    updates = [F.col("text")]
    if "n_chars" in docs.columns:
        updates.append(
            F.when(has_removals, F.length("text"))
            .otherwise(F.col("row.n_chars"))
            .alias("n_chars")
        )
    return unpack_row(
        deduped.where(~has_removals | F.col("text").rlike(r"\S")), F.struct(*updates)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text covers at least half of any benchmark item in ``sf_dir``."""
    flag_fn = partial(flag_contamination, benchmark=load(spark, sf_dir, "benchmark"))
    return filter_by_verdict(docs, flag_fn, ~F.col("contaminated"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its SentencePiece ``ids``, the token count and a round-trip decoding flag."""
    return encode_pieces(
        repartition_small_table(docs), tokenizer_file(PIECE_MODEL)
    ).drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, keeping each output as Parquet until the next has read it."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = supersede(docs, stage(spark, docs, sf_dir), name)
    return docs
