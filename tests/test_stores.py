"""Tests for stores that ingest delivered files incrementally. All records are synthetic."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from notchwork.functions.csv_fields import validate_date_formats, parse_date
from notchwork.plans import streams
from notchwork.plans.upkeep import apply_csv_deliveries, sync_reviews
from notchwork.sources.folders import create_local_df
from notchwork.sources.schemas import SOURCE_TABLES
from notchwork.sources.tables import MissingColumnsError
from notchwork.stores import source_store
from notchwork.stores.review_mirror import ReviewMirror
from notchwork.stores.source_store import DATE_FORMATS
from notchwork.stores.table_set import ConcurrentCommitError, PendingSnapshot, TableSet
from tests.support import (
    Stop,
    make_arrow_table,
    assert_same_rows,
    day,
    with_row_numbers,
    run_sql,
    get_reference_sql,
    stop,
    write_tables,
)

ORIGINAL_TABLES = {
    "company_profiles": [
        {"line_no": 900, "company_id": "C1", "industry": "first"},
        {"line_no": 901, "company_id": "C3"},
    ],
    "credit_ratings": [
        {"line_no": 900, "company_id": "C1", "date": day("2024-02-13"), "rating": "AAA"}
    ],
    "financial_metrics": [
        {"line_no": 10, "company_id": "C1", "date": day("2024-01-01"), "revenue": 1.0}
    ],
}
DELIVERED_FILES = {
    ("company_profiles", "p.csv"): [
        "company_id,industry,size,country",
        "C1,second,,",
        "C2,new,,",
        "NA,nameless,,",
    ],
    ("credit_ratings", "r.csv"): [
        "rating,company_id,date,agency",
        "B,C1,13/02/2024,X",
        "A,C1,02/30/2024,X",
        "C,C2,,X",
    ],
    ("financial_metrics", "m.csv"): [
        "company_id,date,revenue,debt_ratio,current_ratio",
        *["C1,01/02/2024,2,,"] * 2,
    ],
    ("financial_metrics", "r.csv"): [
        "company_id,date,revenue,debt_ratio",
        "C2,2024-01-01,3,1",
    ],
    ("news_articles", "n.csv"): [
        "article_id,company_id,text,date,publish_time",
        'A1,C2,"two\nlines",,noon',
        ",C2,x,,",
    ],
    ("invoices", "i.csv"): ["number", "17"],
}
RECORDS = with_row_numbers(
    [
        {"dataset": file[0], "file_name": file[1], "record": record}
        for file in DELIVERED_FILES
        for record in DELIVERED_FILES[file]
    ]
)


def read_store_contents(spark, store_dir) -> dict[str, list[str]]:
    snapshot = TableSet(spark, str(store_dir)).current()
    table_names = [*SOURCE_TABLES, "combined", "quarantine", "ledger"]
    return {
        name: sorted(map(repr, snapshot.read(name).collect())) for name in table_names
    }


def run_deliveries(spark, base_dir, records, **settings):
    if not (base_dir / "data").exists():
        write_tables(base_dir / "data", **ORIGINAL_TABLES)
    pq.write_table(
        make_arrow_table("csv_records", records),
        base_dir / "data" / "csv_records.parquet",
    )
    return apply_csv_deliveries(
        spark, str(base_dir / "data"), str(base_dir / "store"), n_commits=1, **settings
    )


@pytest.fixture(scope="module")
def at_once(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("deliveries")
    combined_df = run_deliveries(spark, base_dir, RECORDS)
    assert_same_rows(
        combined_df,
        run_sql(str(base_dir / "data"), get_reference_sql("apply_csv_deliveries")),
    )
    return base_dir


def test_delivered_rows_follow_originals_and_record_counts_reconcile(spark, at_once):
    snapshot = TableSet(spark, str(at_once / "store")).current()
    columns = (
        "company_id",
        "delivered",
        "metric_line",
        "industry",
        "n_articles",
        "rating",
        "date",
    )
    assert sorted(snapshot.read("combined").select(*columns).collect()) == [
        ("C1", False, 10, "first", 0, "B", day("2024-01-01")),
        ("C1", True, 10, "first", 0, "B", day("2024-01-02")),
        ("C1", True, 11, "first", 0, "B", day("2024-01-02")),
        ("C2", False, None, "new", 1, None, None),
        ("C3", False, None, None, 0, None, None),
    ]
    assert sorted(
        snapshot.read("quarantine").select("file_name", "reason").collect()
    ) == [
        ("i.csv", "unknown dataset"),
        ("n.csv", "no value in article_id"),
        ("p.csv", "no value in company_id"),
        ("r.csv", "bad value in date"),
        ("r.csv", "file lacks required columns: current_ratio"),
        ("r.csv", "no value in date"),
    ]
    assert snapshot.read("news_articles").first().extra == {"publish_time": "noon"}
    n_loaded = sum(
        snapshot.read(name).where("delivered").count() for name in SOURCE_TABLES
    )
    assert snapshot.read("ledger").agg(
        F.sum("n_records"), F.sum("n_rejected")
    ).first() == (n_loaded + 6, 6)


def test_reapplying_same_files_commits_nothing(spark, at_once):
    store = TableSet(spark, str(at_once / "store"))
    version_before = store.current().version
    run_deliveries(spark, at_once, RECORDS[::-1])
    assert store.current().version == version_before


def test_interrupted_out_of_order_ingestion_matches_single_run(
    spark, at_once, tmp_path, monkeypatch
):
    run_deliveries(spark, tmp_path, RECORDS[8:])
    contents_before = read_store_contents(spark, tmp_path / "store")
    with monkeypatch.context() as failure_patch, pytest.raises(Stop):
        failure_patch.setattr(source_store, "_combine_again", stop)
        run_deliveries(spark, tmp_path, RECORDS)
    assert read_store_contents(spark, tmp_path / "store") == contents_before
    monkeypatch.setattr(source_store, "MAX_PARTS", 1)
    run_deliveries(spark, tmp_path, RECORDS[:8])
    assert read_store_contents(spark, tmp_path / "store") == read_store_contents(
        spark, at_once / "store"
    )


def test_corrected_file_or_changed_date_formats_replace_ingested_rows(
    spark, at_once, tmp_path
):
    wrong_company_records = [
        row | {"record": row["record"].replace("C1,01/02", "C3,01/02")}
        for row in RECORDS
    ]

    def ingest_then_correct(name, records, **settings):
        assert (
            run_deliveries(spark, tmp_path / name, records, **settings)
            .where("company_id = 'C1'")
            .count()
            == 1
        )
        run_deliveries(spark, tmp_path / name, RECORDS)
        return read_store_contents(spark, tmp_path / name / "store")

    with ThreadPoolExecutor() as pool:
        corrected = pool.submit(ingest_then_correct, "corrected", wrong_company_records)
        reformatted = pool.submit(
            ingest_then_correct, "reformatted", RECORDS, date_formats=["yyyy-MM-dd"]
        )
    assert (
        corrected.result()
        == reformatted.result()
        == read_store_contents(spark, at_once / "store")
    )


def test_parse_date_uses_first_format_that_yields_valid_date(spark):
    valid_dates = {
        "2024/02/29": "2024-02-29",
        "01/02/2024": "2024-01-02",
        "31/01/2024": "2024-01-31",
    }
    invalid_dates = [
        "2023/02/29",
        "1/2/2024",
        "2024-1-02",
        " 2024-01-02",
        "2024-01-02\n",
        "13/13/2024",
    ]
    invalid_dates += ["0000-01-01", "２０２４-01-02"]
    input_df = create_local_df(
        spark, [[text] for text in (*valid_dates, *invalid_dates)], "text string"
    )
    parsed_df = input_df.select(
        "text", parse_date(F.col("text"), DATE_FORMATS).cast("string")
    )
    assert dict(parsed_df.collect()) == valid_dates | dict.fromkeys(invalid_dates)
    for formats in ([], ["yy-MM-dd"], ["yyyy-MM"], "yyyy-MM-dd"):
        with pytest.raises(ValueError, match="Date formats"):
            validate_date_formats(formats)


def test_snapshots_are_immutable_and_conflicting_commit_is_rejected(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    with tables.commit("first") as first_commit:
        first_commit.put("numbers", spark.range(1))
    first_snapshot = tables.current()
    with pytest.raises(ConcurrentCommitError), tables.commit("slow") as slow_commit:
        slow_commit.put("numbers", spark.range(100), "more")
        with tables.commit("quick") as quick_commit:
            quick_commit.put("numbers", spark.range(10), "more")
    assert (
        first_snapshot.read("numbers").count(),
        tables.current().read("numbers").count(),
    ) == (1, 11)


def test_mirror_syncs_inserts_and_deletes_and_ignores_reordering(
    spark, tmp_path, monkeypatch
):
    path = tmp_path / "credit_ratings.csv"
    mirror = ReviewMirror(spark, str(tmp_path / "store"))

    def write_reviews(*reviews, header="company_id,rating,date"):
        path.write_text(
            "".join(
                f"{line}\n"
                for line in (header, *(f"{review},2024-01-01" for review in reviews))
            )
        )

    write_reviews("C1,A", "C1,A", "C2,B", "NA,C")
    assert mirror.take_in(str(path))
    write_reviews(",C", "C1,A", "C2,B", "C1,A")
    assert not mirror.take_in(str(path))
    write_reviews("C1,A", header="company_id,Rating,date")
    with pytest.raises(MissingColumnsError, match="columns: rating"):
        mirror.take_in(str(path))
    write_reviews("C1,a ", "C1,A", "null,C")
    with monkeypatch.context() as failure_patch, pytest.raises(Stop):
        failure_patch.setattr(PendingSnapshot, "write_manifest", stop)
        mirror.take_in(str(path))

    changelog_df = sync_reviews(spark, str(tmp_path), str(tmp_path / "store"))
    changes_df = changelog_df.select(
        "version", "rating", "company_id", "copies_before", "copies_after", "n_reviews"
    )
    assert sorted(changes_df.collect()) == [
        (1, "A", "C1", 0, 2, 2),
        (1, "B", "C2", 0, 1, 1),
        (1, "C", None, 0, 1, 1),
        (2, "A", "C1", 2, 1, 2),
        (2, "B", "C2", 1, 0, 0),
        (2, "a ", "C1", 0, 1, 2),
    ]
    reviews_df = mirror.tables.current().read("reviews")
    assert dict(reviews_df.select("rating", "copies").collect()) == {
        "A": 1,
        "a ": 1,
        "C": 1,
    }


def test_stream_ingests_only_new_rows_from_overwritten_csv_regardless_of_order(
    spark, tmp_path
):
    for ratings, n_reviews in (
        ("A A B C D", 5),
        ("AA A A B C D", 6),
        ("D C A AA A", 6),
        ("A D A B A", 7),
    ):
        lines = "".join(f"C1,2024-01-01,{rating}\n" for rating in ratings.split())
        (tmp_path / "credit_ratings.csv").write_text(f"company_id,date,rating\n{lines}")
        current = streams.stream_latest_rating(
            spark, str(tmp_path), str(tmp_path / "output")
        ).first()
        assert current.n_reviews == n_reviews
