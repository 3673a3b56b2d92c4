"""Tests for the pipeline on a corpus with one injected defect per stage, and for each operator on edge-case rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakemart.llm import queries
from lakemart.llm.chunk_dedup import remove_duplicate_spans
from lakemart.llm.decontamination import flag_contamination
from lakemart.llm.line_rules import (
    apply_line_rules,
    fit_line_model,
    label_lines_by_document,
)
from lakemart.llm.pieces import decode_pieces, encode_pieces
from lakemart.llm.quality_ranker import with_strength
from lakemart.llm.tables import SCHEMAS, load
from lakemart.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    replace_words,
    junk,
    make_labels_df,
    prose,
    with_conflicting_columns,
    write_tables,
)
from tests.support import frame, collect_sorted_rows

PASSAGE, ITEM = prose(500, 80), prose(501, 30)
INJECTED_TEXTS = {
    100: junk(100),
    101: prose(1),
    102: replace_words(prose(2), 2, 1),
    103: f"{prose(103)} {PASSAGE}",
    104: f"{prose(104)} {PASSAGE} {prose(204)}",
    105: f"{prose(105)} {ITEM}",
}
TEXTS = {n: prose(n) if n % 5 else junk(n) for n in range(60)} | INJECTED_TEXTS
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, None),
    (None, prose(1)),
    (20, prose(2)),
    (20, prose(2)),
    (20, prose(3)),
]
# Operators that add columns, each keyed by one of its output columns.
OPERATORS = {
    "strength": lambda docs, folder: with_strength(
        docs, queries.train_ranker(docs.sparkSession, folder)
    ),
    "kept": lambda docs, _: apply_line_rules(
        docs, fit_line_model(label_lines_by_document(docs, make_sample_labels(docs)))
    ),
    "removed": lambda docs, _: remove_duplicate_spans(docs),
    "ids": lambda docs, _: encode_pieces(
        docs, queries.tokenizer_file(queries.PIECE_MODEL)
    ),
    "score": lambda docs, _: score_toxicity(
        docs, fit_toxicity(docs, make_sample_labels(docs))
    ),
    "contaminated": lambda docs, folder: flag_contamination(
        docs, load(docs.sparkSession, folder, "benchmark")
    ),
}


def make_sample_labels(docs):
    return make_labels_df(docs.sparkSession, [(n, n % 2) for n in range(21)])


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    docs = [(n, text, "xx", "made up", len(text)) for n, text in TEXTS.items()]
    labels = [(n, int(n % 5 > 0), 0) for n in range(60)]
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=docs,
        labels=labels,
        benchmark=[(0, ITEM)],
    )


def test_removes_injected_defects_and_preserves_clean_documents(spark, folder):
    encoded = corpus_pipeline.run(spark, folder)
    rows = collect_sorted_rows(
        decode_pieces(encoded, queries.tokenizer_file(queries.PIECE_MODEL)),
        "doc_id",
        "text",
        "n_chars",
    )
    texts = {doc_id: text for doc_id, text, _ in rows}
    deduped_text = texts.pop(104)
    assert texts == {
        n: text for n, text in TEXTS.items() if n == 103 or (n < 100 and n % 5)
    }
    assert (
        deduped_text.startswith(prose(104))
        and deduped_text.endswith(prose(204))
        and len(deduped_text.split()) < 240 + 30
    )
    assert all(len(text) == n_chars for _, text, n_chars in rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_conflicting_columns_and_empty_input(
    spark, folder, name, stage
):
    docs = with_conflicting_columns(frame(spark, SCHEMAS["documents"], EDGE_CASE_ROWS))
    result = stage(spark, docs, folder)
    assert result.dtypes == docs.dtypes or name == corpus_pipeline.STAGES[-1][0]
    rows = result.collect()
    start = result.columns.index(CONFLICTING_COLUMN_NAMES[0])
    assert {20, None} <= {row.doc_id for row in rows}
    assert all(
        list(row[start : start + len(CONFLICTING_COLUMN_NAMES)])
        == CONFLICTING_COLUMN_NAMES
        for row in rows
    )
    assert stage(spark, docs.limit(0), folder).isEmpty()


@pytest.mark.parametrize("added", OPERATORS)
def test_operators_preserve_rows_and_overwrite_only_output_columns(
    spark, folder, added
):
    text_with_invalid_utf8 = F.when(
        F.col("doc_id") == 3, F.unhex(F.lit("61FF62")).cast("string")
    ).otherwise(F.col("text"))
    docs = with_conflicting_columns(
        frame(spark, SCHEMAS["documents"], EDGE_CASE_ROWS).withColumn(
            "text", text_with_invalid_utf8
        )
    )
    result = OPERATORS[added](docs.withColumn(added.upper(), F.lit("stale")), folder)
    rows = result.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and added.upper() not in result.columns
    assert all(
        list(row[5 : 5 + len(CONFLICTING_COLUMN_NAMES)]) == CONFLICTING_COLUMN_NAMES
        and row[added] is not None
        for row in rows
    )


@pytest.mark.parametrize(
    "query", [queries.quality_scores, queries.line_quality, queries.toxicity_scores]
)
def test_classifiers_return_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).isEmpty()


def test_quality_filter_keeps_all_documents_when_labels_are_empty(spark, tmp_path):
    docs = frame(spark, SCHEMAS["documents"], EDGE_CASE_ROWS)
    assert corpus_pipeline.keep_good_documents(
        spark, docs, write_tables(tmp_path)
    ).count() == len(EDGE_CASE_ROWS)
