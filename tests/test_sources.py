"""Tests for reading, validating, publishing and merging tables."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from notchwork.plans import companies, features
from notchwork.sources.csv_files import write_csv
from notchwork.sources.drafts import parse_articles
from notchwork.sources.folders import VersionedFolder, materialize, get_shared_folder
from notchwork.sources.merged_table import MergeOnReadTable
from notchwork.sources.tables import MissingColumnsError, Tables
from tests.support import assert_same_rows, index_by_key, day, make_df, write_tables


@pytest.mark.parametrize(
    "job", [companies.combine_company_data, features.prepare_feature_table]
)
def test_missing_required_column_fails_job_with_column_name(spark, tmp_path, job):
    data_dir = write_tables(tmp_path)
    news_path = tmp_path / "news_articles.parquet"
    pq.write_table(pq.read_table(news_path).drop_columns("text"), news_path)
    with pytest.raises(
        MissingColumnsError, match="news_articles lacks required columns: text"
    ):
        job(spark, data_dir)


def test_csv_read_casts_types_and_adds_optional_columns_and_line_numbers(
    spark, tmp_path
):
    csv_dir = tmp_path / "company_profiles.csv"
    csv_dir.mkdir()
    header = "company_id,industry,size,country,year_founded,desk\r\n"
    (csv_dir / "1.csv").write_bytes(f"{header}C9,NA,small,X,1999.0,north\r\n".encode())
    (csv_dir / "2.csv").write_bytes(
        f'{header}C2,"a, ""b""\nc",large,Y,,south\r\nC1, x ,small,Z,2001,\r\n'.encode()
    )
    rows = index_by_key(Tables(spark, str(tmp_path)).company_profiles, "line_no")
    columns = ["company_id", "industry", "year_founded", "region", "desk"]
    assert {
        line_no: [row[name] for name in columns] for line_no, row in rows.items()
    } == {
        1: ["C9", None, 1999, None, "north"],
        2: ["C2", 'a, "b"\nc', None, None, "south"],
        3: ["C1", " x ", 2001, None, None],
    }


def test_csv_round_trip_preserves_special_characters_and_null_like_strings(
    spark, tmp_path
):
    texts = [
        "#comment",
        "NA",
        "null",
        "\x00",
        "a\x00b",
        '"',
        '""',
        "\\",
        '\\"',
        "\r",
        "\r\n",
        "\n",
        " ",
        ",",
    ]
    df = make_df(
        spark, "news_articles", [{"article_id": text, "text": text} for text in texts]
    )
    assert_same_rows(write_csv(df, str(tmp_path / "out")), df.toArrow())


def test_latest_ignores_incomplete_version(spark, tmp_path):
    versions = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versions.latest()
    with versions.publish("result") as complete_path:
        spark.range(3).write.parquet(complete_path)
    with pytest.raises(KeyboardInterrupt), versions.publish("result") as partial_path:
        spark.range(1).write.parquet(partial_path)
        raise KeyboardInterrupt
    assert versions.latest() == complete_path


def test_compaction_rewrites_rows_once_per_tier_and_skips_append_only_tables(
    spark, tmp_path
):
    for name, merge_fn, n_copies in (
        ("merged", DataFrame.distinct, 4),
        ("appended", None, 1),
    ):
        table = MergeOnReadTable(spark, str(tmp_path / name), merge_fn, fan_in=2)
        for batch_id in range(8):
            table.add(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
        assert sorted(row.id for row in table.read().collect()) == list(range(8))
        assert (
            sum(
                pq.read_metadata(file).num_rows
                for file in (tmp_path / name).rglob("*.parquet")
            )
            == 8 * n_copies
        )


def test_csv_read_supports_custom_date_format(spark, tmp_path):
    (tmp_path / "credit_ratings.csv").write_text(
        "company_id,rating,date\nC1,A,03/31/2024\n"
    )
    assert Tables(
        spark, str(tmp_path), date_format="MM/dd/yyyy"
    ).credit_ratings.first().date == day("2024-03-31")


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
