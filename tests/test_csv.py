"""Tests comparing the CSV readers with Python's ``csv`` module. The edge-case and malformed files are synthetic."""

import csv
import io
import random

import pytest
from lakemart.sources import large_csv
from lakemart.sources.csv_columns import parse_by_position
from lakemart.sources.large_csv import read_large_csv, split_files
from tests.support import (
    LARGE_DATA_CONF,
    make_delivery,
    frame,
    sort_rows,
    collect_sorted_rows,
    settings,
)

SCHEMA = "a string, b string, c string"
SMALL_BATCH_SHUFFLE_CONF = {
    **LARGE_DATA_CONF,
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
}
CSV_FRAGMENTS = [
    "x",
    "é",
    "🙂",
    " ",
    "\t",
    ",",
    '"',
    '""',
    "\\",
    "\n",
    "\r\n",
    "\r",
    "#",
    "'",
    "null",
    "\x01",
]
RESERVED_CHARS = ["\0", "\ufeff", "\uffff"]


def generate_random_csv(seed: int, n_records: int = 40) -> str:
    rng, buffer = random.Random(seed), io.StringIO()
    quoting = csv.QUOTE_MINIMAL if seed % 3 else csv.QUOTE_ALL
    writer = csv.writer(
        buffer, lineterminator=["\n", "\r\n"][seed % 2], quoting=quoting
    )
    writer.writerow(["A", "B\n b", "C"])
    for _ in range(n_records):
        fragments = rng.choice([CSV_FRAGMENTS, CSV_FRAGMENTS + RESERVED_CHARS])
        writer.writerow(
            "".join(rng.choices(fragments, k=rng.randint(0, 5)))
            for _ in range(rng.randint(0, 5))
        )
    return buffer.getvalue() + rng.choice(["", "\n", "last"])


def parse_csv(text: str) -> list[list[str]]:
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def expected_rows(texts: list[str]) -> list[tuple]:
    records = (record for text in texts for record in parse_csv(text)[1:])
    return sort_rows(
        tuple(field or None for field in (record + [""] * 3)[:3]) for record in records
    )


def make_deliveries_df(spark, texts):
    return frame(
        spark,
        "posting_files",
        [make_delivery(f"{n}.csv", text) for n, text in enumerate(texts)],
    )


@pytest.mark.parametrize("block_bytes", ["16", "200", "128m"])
@pytest.mark.parametrize(
    "others", [{}, SMALL_BATCH_SHUFFLE_CONF], ids=["in_place", "shuffled"]
)
def test_records_are_independent_of_split_boundaries(
    spark, tmp_path, block_bytes, others
):
    texts = [
        generate_random_csv(1),
        generate_random_csv(2),
        generate_random_csv(3, 3),
        'h\n"' + "many lines\n" * 30 + '",b\n',
        "h",
        "",
    ]
    for n, text in enumerate(texts):
        (tmp_path / f"{n}.csv").write_bytes(text.encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes, **others}):
        records_df, headers_df = split_files(spark, str(tmp_path), opening_bytes=20)
    assert collect_sorted_rows(parse_by_position(records_df, SCHEMA)) == expected_rows(
        texts
    )
    assert sorted(parse_csv(row.header) for row in headers_df.collect()) == sorted(
        parse_csv(text)[:1] for text in texts if text
    )


def test_large_csv_derives_column_names_from_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Job Id,"Pay, (k)",x.y\n1,2,3\n')
    assert read_large_csv(spark, str(tmp_path)).first().asDict() == {
        "Job_Id": "1",
        "Pay,_k": "2",
        "x.y": "3",
    }


@pytest.mark.parametrize("block_bytes", ["300", "5000", "128m"])
def test_large_csv_preserves_records_with_unescaped_quotes(
    spark, tmp_path, block_bytes
):
    titles = [
        '27" screen fitter',
        "cook",
        '"two\nlines"',
        'a "big" one',
        '"say ""no"""',
        'x""',
    ]
    text = (
        "\n" * 700
        + "a,b,c\n"
        + "".join(f"{n},{titles[n * n % 11 % 6]},end\n" for n in range(1_000))
    )
    (tmp_path / "a.csv").write_text(text)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": block_bytes,
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert collect_sorted_rows(
            read_large_csv(spark, str(tmp_path))
        ) == expected_rows([text])


def test_unterminated_quoted_field_raises(spark, tmp_path):
    (tmp_path / "cut.csv").write_text('a,b\n1,"open\n' + "2,x\n" * 100)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}), pytest.raises(
        ValueError, match="cut.csv ends"
    ):
        read_large_csv(spark, str(tmp_path))


def test_only_block_boundaries_are_materialized(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text(
        "a,b\n" + "".join(f'{n},"line {n}\nline"\n' for n in range(20_000))
    )
    materialize, sizes = large_csv.materialize, []

    def materialize_spy(df, label):
        sizes.append(df.toArrow().nbytes)
        return materialize(df, label)

    monkeypatch.setattr(large_csv, "materialize", materialize_spy)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        assert (
            read_large_csv(spark, str(tmp_path)).count() == 20_000
            and sum(sizes) < 5_000
        )


@pytest.mark.parametrize("read", [read_large_csv])
def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, caplog, read):
    (tmp_path / "a.csv").write_text(
        "Job Id,Job Title,Country\nx1,Nurse,Valdoria,surplus\n"
    )
    header = "job id,Country,Job Title,Benefits,(Benefits),Year"
    (tmp_path / "b.csv").write_text(f"{header}\nx2,Valdoria,Cook,meals,bus,MMX\n")
    (tmp_path / "c.csv").write_text("Country,Job Id\nAlone,x3\n")
    columns = ("Job_Id", "Job_Title", "Country", "Benefits", "Benefits_2", "Year_2")
    assert collect_sorted_rows(read(spark, str(tmp_path)), *columns) == [
        ("x1", "Nurse", "Valdoria", None, None, None),
        ("x2", "Cook", "Valdoria", "meals", "bus", "MMX"),
        ("x3", None, "Alone", None, None, None),
    ]
    assert "'Benefits' clashes in 1 files" in caplog.text and "b.csv" in caplog.text
    projected_df = read(spark, str(tmp_path), "job_title string, absent int")
    assert collect_sorted_rows(projected_df) == [
        (None, None),
        ("Cook", None),
        ("Nurse", None),
    ]
