"""Tests for token shards, covering agreement with the tokenizer and handling of corrupted files."""

import io
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from lakemart.llm import queries
from lakemart.llm.fragments import FragmentCache
from lakemart.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from lakemart.llm.tables import load
from lakemart.llm.token_shards import TextEncoder, read_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_edge_case_texts,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

CONTENTS = [b"first" * 40, b"", b"third" * 40]


def encode_texts(texts, tokenizer_name=queries.BYTE_TOKENIZER) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def write(docs, folder, **options) -> str:
    write_shards(
        docs,
        str(folder),
        queries.tokenizer_file(queries.BYTE_TOKENIZER),
        **{"end_id": 2, **options},
    )
    return str(folder)


def make_seekable_file() -> bytearray:
    stream = io.BytesIO()
    writer = FrameWriter(stream, level=3)
    for content in CONTENTS:
        writer.add(content)
    writer.finish(b"note")
    return bytearray(stream.getvalue())


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_full_text_tokenization(name):
    encoder = TextEncoder(queries.tokenizer_file(name))
    for texts in (
        generate_edge_case_texts(3_000),
        generate_edge_case_texts(4_000)[::-1],
        [""],
    ):
        ids, offsets = encoder(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == encode_texts(texts, name)


def test_cache_eviction_does_not_change_results():
    cache = FragmentCache(lambda words: words.cast(pa.int64()), pa.int64(), capacity=4)
    for numbers in np.random.RandomState(0).randint(0, 30, (20, 9)):
        assert cache(pa.array(map(str, numbers))).to_pylist() == numbers.tolist()


def test_frames_support_random_access_and_standard_zstd_decompression():
    reader = FrameReader(io.BytesIO(make_seekable_file()))
    assert [reader.frame(index) for index in (2, 1, 0)] == CONTENTS[
        ::-1
    ] and reader.note() == b"note"
    zstd_reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(make_seekable_file()), read_across_frames=True
    )
    assert zstd_reader.read() == b"".join(CONTENTS)


@pytest.mark.parametrize(
    "place", [12, -9 - 3 * 12 - 1], ids=["in_the_frame", "in_its_checksum"]
)
def test_corruption_is_detected_and_other_frames_remain_readable(place):
    data = make_seekable_file()
    data[place] ^= 1
    reader = FrameReader(io.BytesIO(data))
    assert reader.frame(2) == CONTENTS[2]
    with pytest.raises(CorruptFileError):
        reader.frame(0)


@pytest.mark.parametrize("kept", [slice(-1), slice(1, None), slice(3)])
def test_rejects_truncated_file(kept):
    with pytest.raises(CorruptFileError):
        FrameReader(io.BytesIO(make_seekable_file()[kept]))


@pytest.mark.parametrize("end_id", [2, 70_000], ids=["two_bytes", "four_bytes"])
def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, end_id):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -3),
        (None, "no id"),
        (9, "twice"),
        (9, "twice"),
        (9, "another text"),
    ]
    folder = write(
        with_conflicting_columns(make_documents_df(spark, rows)),
        tmp_path / "a b",
        end_id=end_id,
        shard_tokens=4,
    )
    stored = collect_sorted_rows(
        read_shards(spark, folder), "start", "n_tokens", "doc_id", "ids"
    )
    assert [row[0] for row in stored] == np.cumsum(
        [0] + [len(row[3]) for row in stored[:-1]]
    ).tolist()
    assert [row[2] for row in stored] == [None, *range(-3, 5), 9, 9, 9]
    expected = [
        (doc_id, [*ids, end_id])
        for (doc_id, _), ids in zip(rows, encode_texts(text for _, text in rows))
    ]
    assert sorted(map(repr, (row[2:] for row in stored))) == sorted(map(repr, expected))


def test_reads_only_requested_documents_and_ignores_orphan_files(spark, tmp_path):
    folder = write(
        make_documents_df(spark, [(n, prose(n)) for n in range(50)]), tmp_path
    )
    all_rows = collect_sorted_rows(read_shards(spark, folder))
    first_shard = min((tmp_path / "data").glob("*.zst"))
    first_shard.write_bytes(b"spoiled" + first_shard.read_bytes()[7:])
    (tmp_path / "data" / "left-by-a-lost-task.zst").write_bytes(b"half")
    requested_docs = make_documents_df(
        spark, [(1, None), (40, None), (40, None), (77, None)]
    )
    assert collect_sorted_rows(read_shards(spark, folder, requested_docs)) == [
        all_rows[1],
        all_rows[40],
    ]
    with pytest.raises(Exception, match="damaged"):
        read_shards(spark, folder).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert read_shards(spark, write(make_documents_df(spark, []), tmp_path)).isEmpty()


def test_stored_digests_match_tokenizer_output(spark, sample_tables):
    doc_ids, texts = zip(
        *collect_sorted_rows(load(spark, sample_tables, "documents"), "doc_id", "text")
    )
    ids = [np.array([*token_ids, 2], "<u4") for token_ids in encode_texts(texts)]
    expected = zip(
        doc_ids, np.cumsum([0, *map(len, ids)]), map(len, ids), map(zlib.crc32, ids)
    )
    assert collect_sorted_rows(
        queries.stored_token_digests(spark, sample_tables)
    ) == list(expected)
