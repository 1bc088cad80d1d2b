"""Test byte-range CSV reads against sequential reads. All records are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from notchwork.plans.ingest import load_csv_file
from notchwork.sources import large_csv
from notchwork.sources.deliveries import load_file
from notchwork.sources.large_csv import MalformedCsvError, read_records
from notchwork.sources.tables import MissingColumnsError, Tables
from tests.support import settings

HEADER = "article_id,company_id,text,date"
CSV_LIKE_TEXT = "".join(f'A{i},C1,"quoted ""{i}""",2024-01-01\n' for i in range(40))


def to_csv_record(*fields) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\r\n").writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def edge_case_texts() -> list[str]:
    rng = random.Random(6)
    fragments = [
        "plain",
        ",",
        '"',
        '""',
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        "é",
        "\U0001f600",
        "\\",
        '","',
        '"\n"',
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(80)]
    return [*texts[:40], CSV_LIKE_TEXT, "no quotes\n" * 100, "x" * 700, *texts[40:]]


def expected_record_positions(
    records: list[str], newline: str, bom: bytes
) -> list[tuple]:
    prefix, positions = bom, []
    for i, record in enumerate(records):
        positions.append((i, len(prefix), prefix.count(b"\n") + 1, record))
        prefix += (record + newline).encode()
    return positions


@pytest.mark.parametrize("range_bytes", [97, 1000, None])
def test_records_and_positions_are_independent_of_range_boundaries(
    spark, tmp_path, range_bytes
):
    records = [
        HEADER,
        *(
            to_csv_record(f"A{i}", "C1", text, "")
            for i, text in enumerate(edge_case_texts())
        ),
    ]
    records[5:5] = ["", 'A,5" disk,"open\nand closed",']
    formats = {
        "plain.csv": ("\n", b"", "\n"),
        "with a mark.csv": ("\r\n", b"\xef\xbb\xbf", ""),
    }
    for name, (newline, bom, trailing_newline) in formats.items():
        (tmp_path / name).write_bytes(
            bom + (newline.join(records) + trailing_newline).encode()
        )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = sorted(read_records(spark, [str(tmp_path)], range_bytes).collect())
    expected = [
        pos
        for newline, bom, _ in formats.values()
        for pos in expected_record_positions(records, newline, bom)
    ]
    assert [tuple(row)[1:] for row in actual] == expected


def test_fields_are_preserved_and_bad_records_are_quarantined_with_line_numbers(
    spark, tmp_path
):
    texts = edge_case_texts()
    path = tmp_path / "news.csv"
    valid_records = [
        to_csv_record(f"A{i}", "NA", text, "2024-02-29") for i, text in enumerate(texts)
    ]
    lines = [
        HEADER,
        "B1,C1,x,2023-02-29",
        'B2,5" disk,x,',
        *valid_records,
        'B3,C1,"never closed\n',
    ]
    path.write_bytes("\n".join(lines).encode())
    loaded_df, quarantined_df = load_file(
        spark, str(path), "news_articles", str(tmp_path / "out"), range_bytes=700
    )
    assert sorted(loaded_df.select("line_no", "company_id", "text").collect()) == [
        (line_no, None, text) for line_no, text in enumerate(texts, 3)
    ]
    assert sorted(quarantined_df.select("first_line", "reason").collect()) == [
        (2, "bad value in date"),
        (3, "broken quoting"),
        (path.read_bytes().count(b"\n"), "broken quoting"),
    ]


def test_parallel_read_matches_single_task_rows_and_line_numbers(spark, tmp_path):
    reviews = [
        to_csv_record("C1", "2024-01-01", "A", text)
        for text in edge_case_texts()
        if "\r" not in text
    ]
    lines = [
        "company_id,date,rating,rationale",
        *reviews,
        "",
        'C2,2024-01-02,N/A,a 5" disk',
        "",
    ]
    path = tmp_path / "credit_ratings.csv"
    path.write_bytes("\n".join(lines).encode())
    single_task_rows = sorted(
        Tables(spark, str(tmp_path)).credit_ratings.collect(),
        key=lambda row: row.line_no,
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        parallel_df = Tables(spark, str(tmp_path)).read_with_origin(
            "credit_ratings", [str(path)]
        )
    assert len(parallel_df.inputFiles()) > 5
    numbered_df = parallel_df.withColumn(
        "line_no", F.least("_row", F.lit(len(reviews) + 1))
    ).drop("_file", "_row")
    assert (
        sorted(numbered_df.collect(), key=lambda row: row.line_no) == single_task_rows
    )


@pytest.mark.parametrize(
    ("content", "lacking"),
    [("article_id,company_id,Text,date\n", ": text$"), ("", "article_id")],
)
def test_missing_required_column_raises_error_with_column_name(
    spark, tmp_path, content, lacking
):
    (tmp_path / "news_articles.csv").write_text(content)
    with pytest.raises(MissingColumnsError, match=lacking):
        load_csv_file(spark, str(tmp_path))


def test_unclosed_quote_raises_instead_of_reading_the_file_in_one_task(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(large_csv, "MAX_RECORD_BYTES", 1000)
    (tmp_path / "news.csv").write_text(
        f'{HEADER}\nA1,C1,"open,\n' + "A2,C1,text,\n" * 200
    )
    with pytest.raises(MalformedCsvError, match="line 2 "):
        read_records(spark, [str(tmp_path / "news.csv")], range_bytes=500)
