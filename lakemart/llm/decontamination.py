"""Benchmark contamination detection using greedy string tiling, which also finds items with reordered passages.

Tokens are lowercased words with punctuation removed. Documents and benchmark items are joined on seeds, which are
hashed n-grams of ``min_match`` tokens. Pairs that share enough seeds are then tiled: the longest common token run is
marked on both sides, then the longest among the unmarked tokens, and so on. Coverage is the fraction of the item's
tokens covered by tiles.

See Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching", 1993.
"""

from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.arrays import (
    Texts,
    Words,
    normalize_words,
    string_hashes,
    rolling_hashes,
    window_starts,
)
from lakemart.llm.columns import document_key, sanitized_text, with_lookup
from lakemart.llm.workers import Batches, batch_udf, map_batches
from lakemart.operators.joins import join_summary, join_lookup, join_salted
from lakemart.operators.skew import find_hot_keys
from lakemart.sources.tables import repartition_small_table
from lakemart.sources.workspace import materialize, drop_materialized, supersede

MIN_MATCH = 4
MIN_COVERAGE = 0.5
FIRST_SEARCH_LENGTH = 16
# The Bloom filter is sized at 256 bits per benchmark seed, capped at 32 MiB.
MAX_FILTER_BITS = 1 << 28

_TILE_FIELDS = ("item_start", "doc_start", "length")
_TILES_TYPE = f"array<struct<{', '.join(f'{name} int' for name in _TILE_FIELDS)}>>"


def greedy_tiles(
    item: np.ndarray, doc: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return ``(item_start, doc_start, length)`` tiles for two token hash arrays, longest first, then leftmost."""
    item_unmarked = np.ones(len(item), bool)
    doc_unmarked = np.ones(len(doc), bool)
    tiles = []
    search_length = max(FIRST_SEARCH_LENGTH, min_match)
    while item_unmarked.sum() >= min_match:
        matches = _maximal_matches(
            item, doc, item_unmarked, doc_unmarked, search_length
        )
        if not matches and search_length == min_match:
            break
        max_length = max((length for _, _, length in matches), default=0)
        for item_pos, doc_pos, length in matches:
            if (
                length == max_length
                and item_unmarked[item_pos : item_pos + length].all()
                and doc_unmarked[doc_pos : doc_pos + length].all()
            ):
                item_unmarked[item_pos : item_pos + length] = doc_unmarked[
                    doc_pos : doc_pos + length
                ] = False
                tiles.append((item_pos, doc_pos, length))
        if max_length <= search_length:
            search_length = max(search_length // 2, min_match)
    return tiles


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    min_match: int = MIN_MATCH,
) -> DataFrame:
    """Return ``(key, item_id, n_items, coverage, tiles)`` for each document-item pair that reaches ``min_coverage``.

    ``key`` is the document's :func:`lakemart.llm.columns.document_key`. Tile offsets and lengths are in tokens.
    Items are deduplicated by text: ``item_id`` is the smallest id and ``n_items`` is the number of items with that
    text. Items with fewer than ``min_match`` tokens, including null and empty ones, never match. Hot seeds and items
    are spread across tasks to limit skew.
    """
    spark = docs.sparkSession
    texts = repartition_small_table(
        docs.select(document_key().alias("key"), sanitized_text().alias("text"))
    )
    items = benchmark.groupBy(sanitized_text().alias("item_text")).agg(
        F.min("item_id").alias("item_id"),
        F.count_distinct(F.struct("item_id")).alias("n_items"),
    )
    items = materialize(
        items.withColumn("item", F.monotonically_increasing_id()), "items"
    )
    seeds = _item_seeds(items, min_coverage, min_match)
    doc_seeds = materialize(
        _extract_seeds(texts, min_match, _build_seed_filter(seeds)).select(
            "key", "seed"
        ),
        "hits",
    )
    matched_seeds = join_lookup(doc_seeds, seeds, ["seed"], "inner")
    pair_weights = matched_seeds.groupBy("key", "item", "needed").agg(
        F.sum("weight").alias("found")
    )
    pairs = materialize(
        pair_weights.where("found >= needed").select("key", "item"), "pairs"
    )

    tile_udf = batch_udf(
        spark,
        partial(_tile_pairs, min_match=min_match),
        f"coverage double, tiles {_TILES_TYPE}",
    )
    pair_texts = join_salted(
        join_lookup(texts, pairs, ["key"], "inner"),
        items,
        ["item"],
        find_hot_keys(pairs, ["item"]),
    )
    tiled = pair_texts.select(
        "key", "item", "item_id", "n_items", tile_udf("item_text", "text").alias("of")
    )
    scored_pairs = materialize(
        tiled.select("key", "item", "item_id", "n_items", "of.*"), "tiles"
    )
    drop_materialized(items, seeds, doc_seeds, pairs)
    return (
        scored_pairs.where(F.col("coverage") >= min_coverage)
        .dropDuplicates(["key", "item"])
        .drop("item")
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    min_match: int = MIN_MATCH,
) -> DataFrame:
    """Add ``contaminated``, the match count ``n_items``, and the best match's ``item_id``, ``coverage`` and ``tiles``.

    Ties are broken by smallest item id, and the best-match columns are null for clean documents. Each row is checked
    on its own full text, regardless of its id. Null and empty texts are never flagged, and an empty benchmark flags
    nothing.
    """
    best_match = F.min_by(
        F.struct("item_id", "coverage", "tiles"),
        F.struct(-F.col("coverage"), "item_id", "tiles"),
    )
    matches = benchmark_matches(docs, benchmark, min_coverage, min_match).groupBy("key")
    contaminated = materialize(
        matches.agg(F.sum("n_items").alias("n_items"), best_match.alias("best")),
        "contaminated",
    )
    output_fields = F.struct(
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        *(F.col("best")[name].alias(name) for name in ("item_id", "coverage", "tiles")),
    )
    return with_lookup(docs, document_key(), contaminated, output_fields)


def _item_seeds(items: DataFrame, min_coverage: float, min_match: int) -> DataFrame:
    """Return the ``(item, seed, weight, needed)`` rows used to generate candidate pairs.

    A seed's weight is the number of tokens it could cover. A document can match an item only if their shared seeds
    have a total weight of at least ``needed``. The seeds most common across items, such as template wording, are
    assumed to match, up to half of the required weight, and are excluded from the join.
    """
    seed_counts = _extract_seeds(
        items.select(F.col("item").alias("key"), F.col("item_text").alias("text")),
        min_match,
    )
    seeds = seed_counts.select(
        F.col("key").alias("item"),
        "seed",
        "n_tokens",
        (F.col("times") * min_match).alias("weight"),
    )
    seeds = materialize(seeds, "all_seeds")
    with_frequency = join_summary(
        seeds, seeds.groupBy("seed").agg(F.count("*").alias("n_holders")), ["seed"]
    )
    item_window = Window.partitionBy("item")
    target_weight = F.floor(min_coverage * F.col("n_tokens"))
    running_weight = F.sum("weight").over(
        item_window.orderBy(F.desc("n_holders"), "seed")
    )
    flagged = with_frequency.withColumn(
        "assumed", (F.col("n_holders") > 1) & (2 * running_weight <= target_weight)
    )
    required_weight = target_weight - F.sum(
        F.col("weight") * F.col("assumed").cast("int")
    ).over(item_window)
    join_seeds = flagged.withColumn("needed", required_weight).where("NOT assumed")
    return supersede(
        seeds, join_seeds.select("item", "seed", "weight", "needed"), "seeds"
    )


def _build_seed_filter(seeds: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter of the benchmark seeds. A false positive only adds a row to the join input."""
    n_bits = min(256 << seeds.count().bit_length(), MAX_FILTER_BITS)
    slots = seeds.select(F.col("seed").bitwiseAND(n_bits - 1).alias("slot"))
    packed_bits = (
        slots.groupBy(F.shiftright("slot", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))"))
        .toArrow()
    )
    seed_filter = np.zeros(n_bits // 64, np.int64)
    seed_filter[packed_bits[0].to_numpy()] = packed_bits[1].to_numpy()
    return seed_filter


def _extract_seeds(
    texts: DataFrame, min_match: int, seed_filter: np.ndarray | None = None
) -> DataFrame:
    """Return each text's distinct seeds that pass the optional filter, with occurrence counts in ``times``."""

    def count_seeds(batches: Batches) -> Batches:
        for batch in batches:
            tokens, text_indices = _hash_tokens(batch["text"])
            starts = window_starts(text_indices, min_match)
            seeds = rolling_hashes(tokens, min_match)[starts].view(np.int64)
            if seed_filter is not None:
                in_filter = (
                    seed_filter[(seeds >> 6) & (len(seed_filter) - 1)] >> (seeds & 63)
                ) & 1 == 1
                starts = starts[in_filter]
                seeds = seeds[in_filter]
            (rows, seeds), counts = np.unique(
                np.stack([text_indices[starts], seeds]), axis=1, return_counts=True
            )
            columns = [
                batch["key"].take(rows),
                seeds,
                counts,
                np.bincount(text_indices)[rows],
            ]
            yield pa.record_batch(columns, ["key", "seed", "times", "n_tokens"])

    key_type = texts.schema["key"].dataType.simpleString()
    return map_batches(
        texts,
        count_seeds,
        f"key {key_type}, seed bigint, times bigint, n_tokens bigint",
    )


def _hash_tokens(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every token and the index of the text it belongs to."""
    words = Words(Texts.of(strings))
    word_ids, vocabulary = words.numbered()
    normalized = normalize_words(vocabulary)
    is_token = (pc.binary_length(normalized).to_numpy() > 0)[word_ids]
    return string_hashes(normalized)[word_ids[is_token]], words.owners[is_token]


def _tile_pairs(items: pa.Array, docs: pa.Array, min_match: int) -> pa.StructArray:
    texts = pa.concat_arrays([items, docs]).dictionary_encode()
    tokens, text_indices = _hash_tokens(texts.dictionary)
    tokens = np.split(
        tokens, np.searchsorted(text_indices, np.arange(1, len(texts.dictionary)))
    )
    results = []
    for item_idx, doc_idx in texts.indices.to_numpy().reshape(2, -1).T:
        tiles = greedy_tiles(tokens[item_idx], tokens[doc_idx], min_match)
        results.append(
            (sum(length for _, _, length in tiles) / len(tokens[item_idx]), tiles)
        )
    tile_type = pa.struct(dict.fromkeys(_TILE_FIELDS, pa.int32()))
    return pa.array(
        results, pa.struct({"coverage": pa.float64(), "tiles": pa.list_(tile_type)})
    )


def _unmarked_windows(
    tokens: np.ndarray, unmarked: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    n_marked = np.concatenate([[0], np.cumsum(~unmarked)])
    starts = np.flatnonzero(n_marked[size:] == n_marked[:-size])
    return starts, rolling_hashes(tokens, size)[starts]


def _maximal_matches(
    item: np.ndarray,
    doc: np.ndarray,
    item_unmarked: np.ndarray,
    doc_unmarked: np.ndarray,
    search_length: int,
) -> list[tuple[int, int, int]]:
    """Return the maximal common runs of at least ``search_length`` unmarked tokens, sorted by start position."""
    (item_starts, item_hashes), starts_by_hash = _unmarked_windows(
        item, item_unmarked, search_length
    ), defaultdict(list)
    for start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        starts_by_hash[window_hash].append(start)
    doc_starts, doc_hashes = _unmarked_windows(doc, doc_unmarked, search_length)
    hits = np.isin(doc_hashes, item_hashes)
    matches = []
    run_ends = {}
    for doc_pos, window_hash in zip(
        doc_starts[hits].tolist(), doc_hashes[hits].tolist()
    ):
        for item_pos in starts_by_hash[window_hash]:
            if doc_pos < run_ends.get(doc_pos - item_pos, 0):
                continue
            max_length = min(len(item) - item_pos, len(doc) - doc_pos)
            item_span = slice(item_pos, item_pos + max_length)
            doc_span = slice(doc_pos, doc_pos + max_length)
            is_match = (
                (item[item_span] == doc[doc_span])
                & item_unmarked[item_span]
                & doc_unmarked[doc_span]
            )
            length = max_length if is_match.all() else int(is_match.argmin())
            run_ends[doc_pos - item_pos] = doc_pos + length
            if length >= search_length:
                matches.append((item_pos, doc_pos, length))
    return sorted(matches)
