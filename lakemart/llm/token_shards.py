"""Sharded token ID storage with random access to individual documents.

A dataset folder contains:

- ``data/*.zst``: the shards, in the :mod:`lakemart.llm.seekable` format. Each document is one frame of little-endian
  unsigned token IDs. The shard metadata holds their byte width and the document IDs, all as 64-bit integers.
- ``index``: a Parquet table mapping each document to its shard and frame.
- ``shards``: a Parquet table of the shards and their global token offsets. It is written last.

Each task attempt writes uniquely named files, and only shards referenced by the committed index are read, so a lost
executor leaves at worst an orphaned file. The folder can be on any filesystem accessible to both Spark and
``pyarrow.fs``.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from lakemart.llm.arrays import Texts, sizes_to_offsets
from lakemart.llm.columns import sanitized_text
from lakemart.llm.fragments import FragmentCache, encode_in_fragments
from lakemart.llm.seekable import FrameReader, FrameWriter
from lakemart.llm.workers import Batches, map_batches
from lakemart.sources import files

SHARD_TOKENS = 1 << 27
SHARD_DOCUMENTS = 1 << 18
_TOKENS_PER_BATCH = 1 << 20
_FRAGMENTS_PER_CALL = 256
_INDEX_SCHEMA = "doc_id bigint, shard string, frame bigint, n_tokens bigint"
_SHARDS_SCHEMA = "shard string, n_tokens bigint, start bigint"
# Possible final bytes of a UTF-8 encoded whitespace character.
_WHITESPACE_FINAL_BYTES = sorted(
    {chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()}
)


class TextEncoder:
    """Batch encoder that produces the same IDs as running a ``tokenizers`` tokenizer on each full text.

    Byte-level BPE always splits before a space that follows a non-whitespace character. For these tokenizers, texts
    are split at those boundaries and each distinct fragment is encoded only once.
    """

    def __init__(self, tokenizer_path: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.n_ids, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._cache = FragmentCache(self._encode_fragments, pa.list_(pa.int32()))

    def __call__(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        if not self._splits_before_spaces():
            return self._encode(strings)
        texts = Texts.of(strings)
        return encode_in_fragments(texts, _word_boundary_mask(texts.data), self._cache)

    def _splits_before_spaces(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        model = self._tokenizer.model
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, models.BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and all(
                token.content.isascii() and " " not in token.content
                for token in added_tokens
            )
            and not any(token.lstrip or token.rstrip for token in added_tokens)
        )

    def _encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in strings.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.int32), sizes_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _encode_fragments(self, strings: pa.Array) -> pa.ListArray:
        """Encode concatenated fragments to amortize tokenizer call overhead, then split the IDs by byte length."""
        fragments = Texts.of(strings)
        is_boundary = np.ones(len(fragments.offsets), bool)
        is_boundary[1:-1] = ~_word_boundary_mask(fragments.data)[
            fragments.offsets[1:-1] - 1
        ]
        is_boundary[::_FRAGMENTS_PER_CALL] = True
        ids, _ = self._encode(
            Texts(fragments.data, fragments.offsets[is_boundary]).strings()
        )
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), fragments.offsets
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Flag bytes that precede a space and cannot end a whitespace character. The mask omits the last byte."""
    non_whitespace = ~np.isin(np.arange(256), _WHITESPACE_FINAL_BYTES)[data[:-1]]
    # Two-byte characters from U+00C0 onward are never whitespace.
    non_whitespace[1:] |= data[:-2] >= 0xC3
    return non_whitespace & (data[1:] == 0x20)


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
    level: int = 3,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token IDs to a new folder in ``doc_id`` order.

    A shard is closed once it reaches ``shard_tokens`` tokens; documents never span shards, regardless of length. A
    null or empty text is stored as just ``end_id``. No rows are dropped: null document IDs sort first, and rows with
    duplicate IDs are ordered by a hash of their text.
    """
    spark = docs.sparkSession
    encoder = TextEncoder(tokenizer_path)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )
    sort_keys = ("doc_id", F.xxhash64("text"))
    write_fn = partial(
        _write_partition,
        encode=partial(_encode_documents, encoder=encoder, end_id=end_id),
        folder=files.qualify_path(spark, f"{folder}/data"),
        shard_tokens=shard_tokens,
        level=level,
    )
    index = map_batches(
        texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        write_fn,
        _INDEX_SCHEMA,
    )
    index.write.parquet(f"{folder}/index")
    shards = (
        _read_index(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards.withColumn("start", start_offset).write.parquet(f"{folder}/shards")


def read_shards(
    spark: SparkSession,
    folder: str,
    doc_ids: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` for all documents, or only those whose ``doc_id`` is in ``doc_ids``.

    Only the requested frames are read, and each is verified. ``start`` is the document's global token offset.
    ``ids`` is an array, or a binary value of little-endian 32-bit integers if ``packed`` is set.
    """
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards")
    n_tasks = max(shards.count(), 1)
    if doc_ids is not None:
        index = _read_index(spark, folder).join(
            doc_ids.select("doc_id"), "doc_id", "left_semi"
        )
        shards = shards.join(
            index.groupBy("shard").agg(
                F.sort_array(F.collect_list("frame")).alias("frames")
            ),
            "shard",
        )
        n_tasks = min(n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    read_fn = partial(
        _read_partition,
        folder=files.qualify_path(spark, f"{folder}/data"),
        packed=packed,
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return map_batches(shards.repartition(n_tasks), read_fn, schema)


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def _encode_documents(
    batches: Batches, encoder: TextEncoder, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    id_dtype = "<u2" if max(encoder.n_ids - 1, end_id) < 1 << 16 else "<u4"
    for batch in batches:
        ids, offsets = encoder(batch["text"])
        ids_with_eos = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
        yield from zip(
            batch["doc_id"].to_pylist(),
            np.split(ids_with_eos, offsets[1:] + np.arange(1, len(offsets))),
        )


def _write_partition(
    batches: Batches, encode, folder: str, shard_tokens: int, level: int
) -> Batches:
    fs, root = FileSystem.from_uri(folder)
    fs.create_dir(root)
    documents = encode(batches)
    for shard_index, first_doc in enumerate(documents):
        # Shard names sort in document order.
        name = f"{TaskContext.get().partitionId():08d}-{shard_index:08d}-{uuid.uuid4().hex}.zst"
        doc_ids = []
        sizes = []
        remaining_tokens = shard_tokens
        with fs.open_output_stream(
            f"{root}/{name}", compression=None, buffer_size=1 << 20
        ) as stream:
            writer = FrameWriter(stream, level)
            for doc_id, ids in islice(chain([first_doc], documents), SHARD_DOCUMENTS):
                writer.add(ids.tobytes())
                doc_ids.append(doc_id)
                sizes.append(len(ids))
                remaining_tokens -= len(ids)
                if remaining_tokens <= 0:
                    break
            writer.finish(
                np.array(
                    [ids.itemsize, *doc_ids[doc_ids.count(None) :]], "<i8"
                ).tobytes()
            )
        columns = [
            pa.array(doc_ids, pa.int64()),
            pa.repeat(name, len(sizes)),
            np.arange(len(sizes)),
            sizes,
        ]
        yield pa.record_batch(columns, ["doc_id", "shard", "frame", "n_tokens"])


def _read_partition(batches: Batches, folder: str, packed: bool) -> Batches:
    fs, root = FileSystem.from_uri(folder)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{root}/{shard['shard']}") as file:
            yield from _read_frames(
                FrameReader(file), shard.get("frames"), shard["start"], packed
            )


def _read_frames(
    reader: FrameReader, frame_indices: list[int] | None, start: int, packed: bool
) -> Batches:
    byte_width, *non_null_ids = np.frombuffer(reader.note(), "<i8").tolist()
    sizes = reader.sizes.astype(np.int64) // byte_width
    doc_ids = pa.array(
        [None] * (len(sizes) - len(non_null_ids)) + non_null_ids, pa.int64()
    )
    offsets = start + sizes_to_offsets(sizes)
    frames = np.arange(len(sizes)) if frame_indices is None else np.array(frame_indices)
    for batch_frames in np.split(
        frames,
        np.flatnonzero(np.diff(np.cumsum(sizes[frames]) // _TOKENS_PER_BATCH)) + 1,
    ):
        ids = [
            np.frombuffer(reader.frame(frame), f"<u{byte_width}").astype("<i4")
            for frame in batch_frames
        ]
        ids_column = pa.array(
            [frame_ids.tobytes() for frame_ids in ids] if packed else ids
        )
        columns = [
            doc_ids.take(batch_frames),
            offsets[batch_frames],
            sizes[batch_frames],
            ids_column,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
