"""Toxicity scoring with a string-kernel SVM that is robust to spellings obfuscated with gaps or extra characters.

Sentences and documents are scored by their most toxic words. The SVM in :mod:`lakemart.llm.string_kernel` assigns
each word a margin, and logistic regression maps a text's top margins to a score.

Labels apply to sentences or longer texts, so training must infer which words account for them. Every word in a clean
text is a negative example. A toxic text is represented by its indicator words (witnesses): the few words whose stems
are most specific to toxic texts. See Andrews et al., "Support Vector Machines for Multiple-Instance Learning", 2002.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.arrays import Texts, Words, to_list_array, to_matrix, sizes_to_offsets
from lakemart.llm.columns import sanitized_text, with_struct_fields
from lakemart.llm.fragments import FragmentCache
from lakemart.llm.split_words import SplitWordMatcher
from lakemart.llm.string_kernel import Example, KernelSvm, Landmarks, fit_svm
from lakemart.llm.training import (
    fit_linear,
    logistic_loss,
    stratified_sample,
    sigmoid,
    with_document_text,
)
from lakemart.llm.workers import batch_udf, to_struct_array
from lakemart.operators.joins import join_summary
from lakemart.sources.tables import repartition_small_table
from lakemart.sources.workspace import materialize, drop_materialized

MAX_TEXTS_PER_LABEL = 3_000
N_LANDMARKS = 512
# Rounds of hard negative mining over all clean words, and the number of words selected per round.
SEARCHES, WORDS_PER_SEARCH = 2, 2_000
# Additive smoothing: a pseudocount of clean occurrences for every stem, so that rare stems are weak evidence.
DOUBT = 3
MIN_STEM_LETTERS = 4
# Minimum purity of an indicator word's stem, both absolute and relative to the most toxic stem in the same text.
MIN_PURITY, MIN_RELATIVE_PURITY = 0.5, 0.85
INDICATOR_WORDS_PER_TEXT = 4
# Maximum word length before chunking, and the minimum run of single letters that is joined into one word.
MAX_WORD_LETTERS, MIN_SPELLED_OUT = 64, 3
# A plain (unambiguous) insult is an indicator word for at least this fraction of toxic texts, with a stem found in
# no clean text. It is trained to this margin instead of 1, so a single such word can make a text toxic, whereas it
# takes several ambiguous words.
PLAIN_INSULT_SHARE = 0.01
PLAIN_INSULT_MARGIN = 2.0
POOLED_WORDS = 3
_N_POOLED_FEATURES = POOLED_WORDS + 3


class ToxicityModel(NamedTuple):
    """A word-level SVM and the pooling coefficients for a text's top margins, its length and the intercept."""

    svm: KernelSvm
    pooling: np.ndarray
    # Rejoins plain insults that have been split by spaces.
    splits: SplitWordMatcher = SplitWordMatcher()


def fit_toxicity(
    texts: DataFrame,
    labels: DataFrame,
    max_per_label: int = MAX_TEXTS_PER_LABEL,
    n_landmarks: int = N_LANDMARKS,
    penalty: float = 0.5,
) -> ToxicityModel:
    """Fit a model on sentences or documents ``(doc_id, text)`` and labels ``(doc_id, label)``, where 1 is toxic.

    Samples at most ``max_per_label`` texts per label. Without toxic examples, the model scores all texts as clean.
    """
    sample = materialize(
        with_document_text(texts, stratified_sample(labels, max_per_label)), "sample"
    )
    n_sampled, n_labelled = (
        dict(df.groupBy("label").count().collect()) for df in (sample, labels)
    )
    if 1 not in n_sampled:
        return ToxicityModel(KernelSvm(), -5 * np.eye(_N_POOLED_FEATURES)[-1])
    sample = repartition_small_table(sample)
    distinct_words_udf = batch_udf(texts.sparkSession, _distinct_words, "array<string>")
    bags = materialize(
        sample.select("doc_id", "label", distinct_words_udf("text").alias("words")),
        "bags",
    )
    indicators = _select_indicator_words(bags, n_sampled)
    svm = (
        _fit_word_svm(indicators, bags.where("label = 0"), n_landmarks, penalty)
        if indicators
        else KernelSvm()
    )

    margins = _build_margin_cache(svm)
    splits = _build_split_word_matcher(indicators, bags.where("label = 0"))
    pool_udf = batch_udf(
        texts.sparkSession,
        lambda strings: to_list_array(_pool_word_margins(strings, margins, splits)[0]),
        "array<double>",
    )
    pooled = (
        sample.select("doc_id", "label", pool_udf("text").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    is_toxic = pooled["label"].to_numpy()
    # Reweight the stratified sample to restore the original class distribution.
    weights = np.array([n_labelled[label] / n_sampled[label] for label in is_toxic])
    drop_materialized(bags)
    pooling = _fit_pooling(
        to_matrix(pooled["features"], _N_POOLED_FEATURES), is_toxic, weights
    )
    return ToxicityModel(svm, pooling, splits)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for each row's full ``text``, and its ``worst_word`` if any is toxic.

    Both depend only on the text, and ties go to the first word. Case is ignored, as are digits and symbols within a
    word. Spaces within a plain insult are also ignored, unless all its parts occur as words in clean training texts.
    A null or empty text is scored as containing no insults.
    """
    score_fn = partial(
        _score_texts,
        margins=_build_margin_cache(model.svm),
        splits=model.splits,
        pooling=model.pooling,
    )
    return with_struct_fields(
        docs,
        batch_udf(docs.sparkSession, score_fn, "score double, worst_word string")(
            sanitized_text()
        ),
    )


def _select_indicator_words(
    bags: DataFrame, n_sampled: dict[int, int]
) -> dict[str, Example]:
    """Select the few most indicative words of each toxic text in the bounded sample, most frequent first."""

    def hash_stems(word: Column) -> Column:
        lengths = F.sequence(
            F.least(F.lit(MIN_STEM_LETTERS), F.length(word) + 1), F.length(word) + 1
        )
        return F.transform(
            lengths,
            lambda length: F.xxhash64(F.left(F.concat(word, F.lit("$")), length)),
        )

    labelled_stems = bags.select(
        "label", F.explode(F.flatten(F.transform("words", hash_stems))).alias("stem")
    )
    n_toxic = F.sum("label")
    n_clean = F.sum(1 - F.col("label"))
    clean_weight = max(n_sampled[1] / n_sampled.get(0, 1), 0.5)
    purity = (n_toxic / (n_toxic + clean_weight * n_clean + DOUBT)).alias("purity")
    stem_stats = labelled_stems.groupBy("stem").agg(
        purity, (n_clean == 0).alias("never_clean")
    )
    words = bags.where("label = 1").select("doc_id", F.explode("words").alias("word"))
    word_stems = words.withColumn("stem", F.explode(hash_stems(F.col("word"))))
    candidates = join_summary(
        word_stems, stem_stats.where(F.col("purity") >= MIN_PURITY), ["stem"], "inner"
    )
    doc_window = Window.partitionBy("doc_id").orderBy(F.desc("purity"), "word")
    best_stems = candidates.groupBy("doc_id", "word").agg(
        F.max(F.struct("purity", "never_clean")).alias("stem")
    )
    ranked = best_stems.select("doc_id", "word", "stem.*")
    ranked = ranked.withColumns(
        {
            "rank": F.row_number().over(doc_window),
            "best": F.first("purity").over(doc_window),
        }
    )
    selected = ranked.where(
        f"rank <= {INDICATOR_WORDS_PER_TEXT} AND purity >= {MIN_RELATIVE_PURITY} * best"
    )
    word_counts = (
        selected.groupBy("word", "never_clean")
        .count()
        .orderBy(F.desc("count"), "word")
        .collect()
    )
    min_texts = max(DOUBT, PLAIN_INSULT_SHARE * n_sampled[1])
    return {
        word: Example(
            PLAIN_INSULT_MARGIN if never_clean and n_texts >= min_texts else 1.0,
            n_texts**0.5,
        )
        for word, never_clean, n_texts in word_counts
    }


def _fit_word_svm(
    indicators: dict[str, Example],
    clean_bags: DataFrame,
    n_landmarks: int,
    penalty: float,
) -> KernelSvm:
    """Fit the SVM with the most frequent clean words as negatives, then refit with hard negative mining."""
    word_counts = (
        clean_bags.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    clean_words = repartition_small_table(
        materialize(
            word_counts.where(~F.col("word").isin(list(indicators))), "clean_words"
        )
    )
    positives = indicators | _generate_insertion_variants(indicators)
    negatives = {}
    priority = F.col("count")
    for _ in range(SEARCHES + 1):
        mined = (
            clean_words.withColumn("concern", priority)
            .orderBy(F.desc("concern"), "word")
            .take(WORDS_PER_SEARCH)
        )
        negatives = {
            word: Example(-1.0, n_texts**0.5) for word, n_texts, _ in mined
        } | negatives
        landmarks = Landmarks(
            [*list(indicators)[: n_landmarks // 2], *negatives][:n_landmarks]
        )
        svm = fit_svm(positives | negatives, landmarks, penalty)
        priority = batch_udf(
            clean_words.sparkSession, partial(_compute_margins, svm=svm), "double"
        )("word")
    return svm


def _fit_pooling(
    features: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression, centring the length feature so that it cannot act as the intercept."""
    mean_length = features[:, -2].mean()
    signed_features = (features - mean_length * np.eye(_N_POOLED_FEATURES)[-2]) * (
        2 * is_toxic - 1
    )[:, None]
    pooling = fit_linear(signed_features, weights / weights.mean(), logistic_loss, 1.0)
    pooling[-1] -= mean_length * pooling[-2]
    return pooling


def _select_plain_insults(indicators: dict[str, Example]) -> list[str]:
    return [
        word
        for word, example in indicators.items()
        if example.margin == PLAIN_INSULT_MARGIN
    ]


def _build_split_word_matcher(
    indicators: dict[str, Example], clean_bags: DataFrame
) -> SplitWordMatcher:
    """Build a matcher from the plain insults and their substrings that occur as words in the clean sample texts."""
    insults = _select_plain_insults(indicators)
    clean_words = clean_bags.select(F.explode("words").alias("word"))
    clean_substrings = (
        clean_words.where(F.lit(" ".join(insults)).contains(F.col("word")))
        .distinct()
        .collect()
    )
    return SplitWordMatcher(
        tuple(insults), tuple(sorted(row.word for row in clean_substrings))
    )


def _generate_insertion_variants(indicators: dict[str, Example]) -> dict[str, Example]:
    """Augment plain insults with a non-matching placeholder at each inner position, to generalize to any insertion."""
    insults = _select_plain_insults(indicators)
    return {
        f"{word[:pos]}_{word[pos:]}": indicators[word]
        for word in insults
        for pos in range(1, len(word))
    }


def _tokenize_batch(
    strings: pa.Array, splits: SplitWordMatcher = SplitWordMatcher()
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the batch's normalized vocabulary, each word's index into it, and the word offsets of each text."""
    words = Words(Texts.of(strings))
    word_ids, raw_vocab = words.numbered()
    vocab = pc.replace_substring_regex(pc.utf8_lower(raw_vocab), r"\PL+", "")
    is_letter = (pc.utf8_length(vocab).to_numpy() == 1)[word_ids]
    merge_mask = np.zeros(len(word_ids) + 1, np.int8)
    merge_mask[1:-1] = (
        is_letter[1:] & is_letter[:-1] & (words.owners[1:] == words.owners[:-1])
    )
    run_starts, run_ends = np.flatnonzero(np.diff(merge_mask)).reshape(-1, 2).T
    runs = [
        (first, last + 1)
        for first, last in zip(run_starts, run_ends)
        if last + 1 - first >= MIN_SPELLED_OUT
    ]
    rejoined = {
        start: "".join(vocab.take(word_ids[start:stop]).to_pylist())
        for start, stop in runs
    }
    rejoined |= splits.find(vocab, word_ids, words.owners)
    word_ids = word_ids.copy()
    word_ids[list(rejoined)] = len(vocab) + np.arange(len(rejoined))
    return (
        pa.concat_arrays([vocab, pa.array(list(rejoined.values()), vocab.type)]),
        word_ids,
        words.bounds,
    )


def _chunk_word(word: str) -> list[str]:
    return [
        word[start : start + MAX_WORD_LETTERS]
        for start in range(0, len(word) or 1, MAX_WORD_LETTERS)
    ]


def _distinct_words(strings: pa.Array) -> pa.Array:
    vocab, word_ids, offsets = _tokenize_batch(strings)
    texts = (
        set(words) for words in np.split(vocab.to_numpy(False)[word_ids], offsets[1:-1])
    )
    return pa.array(
        [
            {chunk for word in text if word for chunk in _chunk_word(word)}
            for text in texts
        ],
        pa.list_(pa.string()),
    )


def _compute_margins(words: pa.Array, svm: KernelSvm) -> pa.Array:
    word_chunks = [_chunk_word(word) for word in words.to_numpy(False)]
    margins = svm.margins([chunk for chunks in word_chunks for chunk in chunks])
    return pa.array(
        np.maximum.reduceat(
            margins, sizes_to_offsets([len(chunks) for chunks in word_chunks])[:-1]
        )
    )


def _build_margin_cache(svm: KernelSvm) -> FragmentCache:
    return FragmentCache(partial(_compute_margins, svm=svm), pa.float64())


def _pool_word_margins(
    strings: pa.Array, margins: FragmentCache, splits: SplitWordMatcher
) -> tuple[np.ndarray, list[str | None]]:
    """Return each text's pooled features (top distinct word margins, length, intercept) and its most toxic word."""
    vocab, word_ids, offsets = _tokenize_batch(strings, splits)
    top_margins = np.full((len(strings), POOLED_WORDS), -1.0)
    worst_words = [None] * len(strings)
    for row, word_margins in enumerate(
        np.split(margins(vocab).to_numpy()[word_ids], offsets[1:-1])
    ):
        top_distinct = np.unique(word_margins)[: -POOLED_WORDS - 1 : -1]
        top_margins[row, : len(top_distinct)] = top_distinct
        if top_margins[row, 0] > 0:
            worst_words[row] = vocab[
                word_ids[offsets[row] + word_margins.argmax()]
            ].as_py()
    # Soft threshold between the two target margins of indicator words, scaled up to limit the effect of regularization.
    is_plain = 4 * sigmoid(8 * (top_margins[:, 0] - (1 + PLAIN_INSULT_MARGIN) / 2))
    return (
        np.column_stack(
            [
                is_plain,
                np.tanh(2 * top_margins),
                np.log1p(np.diff(offsets)),
                np.ones(len(strings)),
            ]
        ),
        worst_words,
    )


def _score_texts(
    strings: pa.Array,
    margins: FragmentCache,
    splits: SplitWordMatcher,
    pooling: np.ndarray,
) -> pa.StructArray:
    features, worst_words = _pool_word_margins(strings, margins, splits)
    return to_struct_array(
        score=sigmoid(features @ pooling), worst_word=pa.array(worst_words, pa.string())
    )
