"""Queries that run each operator over its full input table, given a Spark session and a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm import line_rules, quality_ranker, token_shards, toxicity, url_filter
from lakemart.llm.chat import format_chats
from lakemart.llm.chunk_dedup import remove_duplicate_spans
from lakemart.llm.decontamination import flag_contamination
from lakemart.llm.minhash import ShingleSimilarity
from lakemart.llm.near_duplicates import near_duplicate_groups
from lakemart.llm.pieces import encode_pieces
from lakemart.llm.tables import load
from lakemart.llm.training import in_fold, valid_binary_labels
from lakemart.llm.url_filter import ALLOW, BLOCK, UrlRule
from lakemart.sources.tables import repartition_small_table
from lakemart.sources.workspace import materialize, new_temp_path

BYTE_TOKENIZER, END_ID = "byte_bpe_50k.json", 2
PIECE_MODEL = "piece_bpe_32k.model"
# (held-out fold, number of folds) for each classifier.
HELD_OUT_FOLDS = {"quality": (0, 5), "toxic": (2, 4)}
# Minimum score for predicting label 1.
PREDICTION_THRESHOLD = 0.3
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def tokenizer_file(filename: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def load_training_labels(spark: SparkSession, sf_dir: str, label_col: str) -> DataFrame:
    """Load ``(doc_id, label)`` rows for ``label_col``, excluding its held-out fold."""
    return valid_binary_labels(
        load(spark, sf_dir, "labels").where(~in_fold(*HELD_OUT_FOLDS[label_col])),
        label_col,
    )


def train_ranker(spark: SparkSession, sf_dir: str) -> quality_ranker.Ranker:
    """Train a ranker to prefer documents labeled high quality to those labeled low quality."""
    prefs_df = quality_ranker.preferences_from_labels(
        load_training_labels(spark, sf_dir, "quality")
    )
    return quality_ranker.fit_ranker(load(spark, sf_dir, "documents"), prefs_df)


def stored_token_digests(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token shards, then read back each document's offset, token count and checksum."""
    folder = new_temp_path(spark, "token_shards")
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER, tokenizer_dir)
    token_shards.write_shards(
        load(spark, sf_dir, "documents"), folder, tokenizer_path, END_ID
    )
    tokens_df = token_shards.read_shards(spark, folder, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, mapping the corpus quantile threshold to ``PREDICTION_THRESHOLD``."""
    ranker = train_ranker(spark, sf_dir)
    df = materialize(
        quality_ranker.with_strength(_load_texts(spark, sf_dir), ranker).drop("text"),
        "strengths",
    )
    scored_df = quality_ranker.with_verdict(
        df, quality_ranker.compute_quantile_threshold(df, ranker), PREDICTION_THRESHOLD
    )
    return _select_predictions(scored_df, "quality", "strength")


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics, line labels, and whether it passes the filter."""
    docs_df = load(spark, sf_dir, "documents")
    labels_df = load_training_labels(spark, sf_dir, "quality")
    boilerplate = line_rules.find_boilerplate_lines(docs_df)
    model = line_rules.fit_line_model(
        line_rules.label_lines_by_document(docs_df, labels_df, stock=boilerplate),
        stock=boilerplate,
    )
    return line_rules.apply_line_rules(
        _load_texts(spark, sf_dir), model, stock=boilerplate
    ).drop("text")


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate text spans, keeping the first occurrence, and report what was removed from each document."""
    return remove_duplicate_spans(
        load(spark, sf_dir, "documents").select("doc_id", "text")
    )


def piece_ids(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they decode to the original text."""
    return encode_pieces(
        _load_texts(spark, sf_dir), tokenizer_file(PIECE_MODEL, tokenizer_dir)
    ).drop("text")


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking pairs with at least 80% four-word shingle similarity."""
    return near_duplicate_groups(
        load(spark, sf_dir, "documents"), ShingleSimilarity(shingle_words=4, percent=80)
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL by rule, falling back to a tree model trained on the rule-matched URLs."""
    pages_df = load(spark, sf_dir, "pages").select("page_id", "url")
    model = url_filter.fit_url_model(url_filter.match_rules(pages_df, URL_RULES))
    return url_filter.classify_urls(pages_df, URL_RULES, model).drop("url")


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation with valid roles as ChatML."""
    return format_chats(load(spark, sf_dir, "conversations"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and most toxic word."""
    model = toxicity.fit_toxicity(
        load(spark, sf_dir, "documents"), load_training_labels(spark, sf_dir, "toxic")
    )
    return _select_predictions(
        toxicity.score_toxicity(_load_texts(spark, sf_dir), model),
        "toxic",
        "worst_word",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and identify the matching item."""
    docs_df = load(spark, sf_dir, "documents").select("doc_id", "text")
    return flag_contamination(docs_df, load(spark, sf_dir, "benchmark")).drop("text")


def _load_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_small_table(
        load(spark, sf_dir, "documents").select("doc_id", "text")
    )


def _select_predictions(df: DataFrame, label_col: str, *extra_cols: str) -> DataFrame:
    predicted = (F.col("score") >= PREDICTION_THRESHOLD).cast("int").alias("predicted")
    return df.select(
        "doc_id",
        in_fold(*HELD_OUT_FOLDS[label_col]).alias("held_out"),
        "score",
        predicted,
        *extra_cols
    )
