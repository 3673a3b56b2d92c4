"""Document quality filtering using count-based rejection rules and line classification.

A conditional random field (CRF) labels each non-blank line as content or boilerplate. Its features are the line's
shape, its position, whether it duplicates an earlier line in the document, whether it is corpus-wide boilerplate and,
for lines that recur in the training data, the line's identity. A document that passes the count-based rules is kept
if a large enough fraction of its characters is in content lines.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.arrays import (
    Texts,
    Words,
    to_list_array,
    to_matrix,
    sizes_to_offsets,
    mix64,
    offsets_to_segment_ids,
    lookup_indices,
    string_hashes,
    rolling_hashes,
    window_starts,
)
from lakemart.llm.columns import sanitized_text, with_lookup
from lakemart.llm.crf import LabelledChains, viterbi
from lakemart.llm.shape import N_SHAPE_FEATURES, shape_features
from lakemart.llm.training import minimise, stratified_sample, with_document_text
from lakemart.llm.workers import Batches, batch_udf, map_batches, to_struct_array
from lakemart.operators.joins import join_summary, join_lookup
from lakemart.sources.workspace import materialize

MIN_WORDS = 20
REPEAT_WINDOW_WORDS = 8
MAX_REPEAT_PERCENT = 30
MIN_CONTENT_SHARE = 0.5
SYMBOLS = b"#*$%&|<>"

MAX_DOCUMENTS_PER_LABEL = 1_500
MAX_TRAINING_LINES = 50_000
# Maximum length and minimum document frequency of a corpus-wide boilerplate ("stock") line.
STOCK_LINE_CHARS, STOCK_LINE_DOCUMENTS = 120, 4

_N_FEATURES = N_SHAPE_FEATURES + 5
_TRAINING_CHAIN_LINES = 32
_FIELDS_TYPE = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, content_share double, line_is_content array<boolean>"
)


class Lines:
    """A batch of texts split into lines. ``filled`` indexes the non-blank lines, the only ones in the CRF chains."""

    def __init__(self, strings: pa.Array, stock_places: pa.Array):
        split = pc.split_pattern(strings, "\n")
        self.strings = split.values
        self.bounds = split.offsets.to_numpy()
        self.owners = offsets_to_segment_ids(self.bounds)
        self.words = Words(Texts.of(self.strings))
        self.numbers, self.vocabulary = self.words.numbered()
        self.filled = np.flatnonzero(np.diff(self.words.bounds))
        self.chain_bounds = np.searchsorted(self.filled, self.bounds)
        self.positions = (
            np.arange(len(self.filled)) - self.chain_bounds[self.owners[self.filled]]
        )
        self.hashes = string_hashes(self.strings)[self.filled]
        self.is_duplicate = np.ones(len(self.filled), bool)
        self.is_duplicate[
            np.unique(self.hashes ^ mix64(self.owners[self.filled]), return_index=True)[
                1
            ]
        ] = False
        text_indices = pc.list_parent_indices(stock_places).to_numpy()
        self.is_stock = np.isin(
            self.filled, self.bounds[text_indices] + stock_places.flatten().to_numpy()
        )

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per non-blank line. The last column is the bias term."""
        remaining = (
            np.diff(self.chain_bounds)[self.owners[self.filled]] - self.positions
        )
        shape = shape_features(self.words, self.numbers)[self.filled]
        context = [
            1 / (self.positions + 1),
            1 / remaining,
            self.is_duplicate,
            self.is_stock,
        ]
        return np.column_stack([shape, *context, np.ones(len(shape))])

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line integer values for each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])


class LineModel(NamedTuple):
    """CRF weights for line classification. Positive scores favour the content label."""

    feature_weights: np.ndarray
    known_lines: np.ndarray
    line_weights: np.ndarray
    transitions: np.ndarray

    def label(self, lines: Lines) -> np.ndarray:
        """Predict whether each line is content. Blank lines are never content."""
        identity_weights = np.append(self.line_weights, 0)[
            lookup_indices(lines.hashes, self.known_lines)
        ]
        chains = np.split(
            lines.features() @ self.feature_weights + identity_weights,
            lines.chain_bounds[1:-1],
        )
        is_content = np.zeros(len(lines.owners), bool)
        is_content[lines.filled] = [
            label
            for chain in chains
            for label in viterbi(chain.tolist(), self.transitions)
        ]
        return is_content


def find_boilerplate_lines(docs: DataFrame) -> DataFrame:
    """Return the ``line_hash`` and document frequency ``n_holders`` of each corpus-wide boilerplate line.

    Frequencies are computed over all rows, counting identical texts once.
    """
    doc_frequencies = (
        _short_lines(docs)
        .groupBy("line_hash")
        .agg(F.count_distinct("key").alias("n_holders"))
    )
    return materialize(
        doc_frequencies.where(F.col("n_holders") >= STOCK_LINE_DOCUMENTS), "stock_lines"
    )


def label_lines_by_document(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = MAX_DOCUMENTS_PER_LABEL,
    stock: DataFrame | None = None,
) -> DataFrame:
    """Derive line-level examples for :func:`fit_line_model` from a sample of ``(doc_id, label)`` rows.

    In a good document (label 1), every line except corpus-wide boilerplate is labelled content. In a bad document,
    no line is. ``stock`` is the output of :func:`find_boilerplate_lines`, computed over all of ``docs`` by default.
    """
    stock = find_boilerplate_lines(docs) if stock is None else stock
    sample = with_document_text(docs, stratified_sample(labels, max_per_label))
    deduplicated = sample.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
    )
    lines = deduplicated.select(
        "doc_id", "label", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = materialize(lines.withColumn("line_hash", F.xxhash64("line")), "lines")
    is_content = (F.col("label") == 1) & F.col("n_holders").isNull()
    lines_by_doc = (
        join_summary(lines, stock, ["line_hash"])
        .withColumn("is_content", is_content)
        .groupBy("doc_id")
    )
    examples = lines_by_doc.agg(
        F.sort_array(F.collect_list(F.struct("line_no", "line", "is_content"))).alias(
            "lines"
        )
    )
    return examples.select(
        F.array_join("lines.line", "\n").alias("text"),
        F.col("lines.is_content").alias("is_content"),
    )


def fit_line_model(
    examples: DataFrame,
    max_lines: int = MAX_TRAINING_LINES,
    l2_penalty: float = 0.3,
    stock: DataFrame | None = None,
) -> LineModel:
    """Fit the CRF by L2-regularized maximum likelihood on ``(text, is_content)`` rows with one boolean per line.

    At most ``max_lines`` lines are used. Examples with nulls or the wrong number of labels are skipped. With no
    examples, the model labels every non-blank line as content. If the examples are a sample, pass the full corpus's
    boilerplate lines as ``stock``; by default they are computed from the examples.
    """
    is_valid = (F.size("is_content") == F.size(F.split("text", "\n"))) & F.forall(
        "is_content", F.isnotnull
    )
    valid_examples = (
        examples.where(is_valid)
        .select(sanitized_text().alias("text"), "is_content")
        .distinct()
    )
    schema = "example bigint, position bigint, line bigint, features array<double>, label boolean"
    annotated = with_lookup(
        valid_examples,
        _text_key(),
        _boilerplate_positions(valid_examples, stock),
        F.struct("stock_places"),
    )
    line_features = map_batches(
        annotated.withColumn("example", F.xxhash64("text", "is_content")),
        _extract_line_features,
        schema,
    )
    table = line_features.orderBy("example", "position").limit(max_lines).toArrow()
    hashes, features = table["line"].to_numpy().view(np.uint64), to_matrix(
        table["features"], _N_FEATURES
    )
    if not len(hashes):
        return LineModel(np.zeros(_N_FEATURES), hashes, np.zeros(0), np.zeros((2, 2)))
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    known_lines = unique_hashes[counts > 1]
    scale = np.sqrt((features**2).mean(axis=0)) + 0.01
    line_indices, features = lookup_indices(hashes, known_lines), features / scale
    chains = LabelledChains(
        table["label"].to_numpy(), table["position"].to_numpy() % _TRAINING_CHAIN_LINES
    )

    def objective(weights: np.ndarray):
        feature_weights, line_weights, transitions = np.split(
            weights, [_N_FEATURES, -4]
        )
        emissions = (
            features @ feature_weights + np.append(line_weights, 0)[line_indices]
        )
        loss, emission_grad, transition_grad = chains.loss(
            emissions, transitions.reshape(2, 2)
        )
        line_grad = np.bincount(line_indices, emission_grad, len(known_lines) + 1)[:-1]
        gradient = np.concatenate(
            [emission_grad @ features, line_grad, transition_grad.ravel()]
        )
        return (
            loss + l2_penalty / 2 * weights @ weights,
            gradient + l2_penalty * weights,
        )

    feature_weights, line_weights, transitions = np.split(
        minimise(objective, _N_FEATURES + len(known_lines) + 4), [_N_FEATURES, -4]
    )
    return LineModel(
        feature_weights / scale, known_lines, line_weights, transitions.reshape(2, 2)
    )


def apply_line_rules(
    docs: DataFrame,
    model: LineModel,
    min_content_share: float = MIN_CONTENT_SHARE,
    stock: DataFrame | None = None,
) -> DataFrame:
    """Add quality metrics and filter flags computed from each row's full ``text``.

    ``n_words``, ``word_chars`` and ``n_symbols`` count words, their code points and ``SYMBOLS``. ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words in n-grams that repeat
    within the text. ``base_failed`` flags too few words or too many repeated words. ``kept`` requires passing those
    checks and a ``content_share`` of at least ``min_content_share``. ``content_share`` is the fraction of word
    characters in the lines labelled as content in ``line_is_content``.

    Null and empty texts have no words, so they fail. ``stock`` defaults to the boilerplate lines of ``docs``.
    """
    evaluate = partial(
        _evaluate_rules, model=model, min_content_share=min_content_share
    )
    fields = batch_udf(docs.sparkSession, evaluate, _FIELDS_TYPE)(
        sanitized_text("row.text"), F.col("stock_places")
    )
    return with_lookup(docs, _text_key(), _boilerplate_positions(docs, stock), fields)


def _text_key() -> Column:
    return F.xxhash64(sanitized_text())


def _short_lines(docs: DataFrame) -> DataFrame:
    """Return ``(key, line_no, line_hash)`` for non-blank lines short enough to be corpus-wide boilerplate."""
    texts = docs.select(_text_key().alias("key"), sanitized_text().alias("text"))
    lines = texts.select(
        "key", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    short_lines = lines.where(
        (F.length("line") <= STOCK_LINE_CHARS) & F.col("line").rlike(r"\S")
    )
    return short_lines.select("key", "line_no", F.xxhash64("line").alias("line_hash"))


def _boilerplate_positions(docs: DataFrame, stock: DataFrame | None) -> DataFrame:
    """Return the ``key`` of each text containing boilerplate lines, with their line numbers in ``stock_places``."""
    stock = find_boilerplate_lines(docs) if stock is None else stock
    matches = join_lookup(
        _short_lines(docs), stock.select("line_hash"), ["line_hash"], "inner"
    )
    return materialize(
        matches.groupBy("key").agg(F.collect_set("line_no").alias("stock_places")),
        "stock_places",
    )


def _extract_line_features(batches: Batches) -> Batches:
    for batch in batches:
        lines = Lines(batch["text"], batch["stock_places"])
        yield pa.record_batch(
            {
                "example": batch["example"].take(lines.owners[lines.filled]),
                "position": lines.positions,
                "line": lines.hashes.view(np.int64),
                "features": to_list_array(lines.features()),
                "label": batch["is_content"].flatten().take(lines.filled),
            }
        )


def _evaluate_rules(
    strings: pa.Array,
    stock_places: pa.Array,
    model: LineModel,
    min_content_share: float,
) -> pa.StructArray:
    lines = Lines(strings, stock_places)
    words = lines.words
    is_content = model.label(lines)
    line_chars = words.total(pc.utf8_length(lines.vocabulary).to_numpy()[lines.numbers])
    n_words = lines.total(np.diff(words.bounds))
    word_chars = lines.total(line_chars)
    n_repeat_words = lines.total(
        words.total(_in_repeated_window(lines.numbers, lines.owners[words.owners]))
    )
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    content_share = lines.total(line_chars * is_content) / np.maximum(word_chars, 1)
    return to_struct_array(
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=lines.total(
            words.texts.count(np.isin(np.arange(256), list(SYMBOLS))[words.texts.data])
        ),
        n_dup_lines=np.diff(sizes_to_offsets(lines.is_duplicate)[lines.chain_bounds]),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed & (content_share >= min_content_share),
        content_share=content_share,
        line_is_content=pa.ListArray.from_arrays(lines.bounds, is_content),
    )


def _in_repeated_window(word_ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    starts = window_starts(text_indices, REPEAT_WINDOW_WORDS)
    hashes = rolling_hashes(mix64(text_indices << 32 | word_ids), REPEAT_WINDOW_WORDS)[
        starts
    ]
    sorted_hashes = np.sort(hashes)
    repeat_starts = starts[
        pc.is_in(
            hashes, pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
        ).to_numpy(False)
    ]
    is_repeated = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_repeated[repeat_starts + offset] = True
    return is_repeated
