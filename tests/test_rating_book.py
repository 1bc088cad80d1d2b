"""Test incremental rating book updates against a full recompute from the same sources."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from notchwork.models.dataset import get_latest_inputs
from notchwork.models.forest import ForestParams
from notchwork.plans.upkeep import refresh_rating_book
from notchwork.sources.folders import read_json
from notchwork.sources.schemas import SCHEMAS
from notchwork.sources.source_files import SourceFile
from notchwork.sources.tables import Tables
from notchwork.stores import intakes
from notchwork.stores.intakes import ALWAYS, FOREVER, plan_incremental_ingest
from notchwork.stores.rating_book import FEED_TABLES, RatingBook
from notchwork.stores.table_set import PendingSnapshot
from tests.support import Stop, make_arrow_table, index_by_key, day, stop

SMALL_FOREST = ForestParams(n_trees=10, max_depth=6)
CUTOFF = "2024-09-01"


def deliver(data_dir: Path, table: str, file_stem: str, rows: pa.Table) -> None:
    (data_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, data_dir / f"{table}.parquet" / f"{file_stem}.parquet")


@pytest.fixture(scope="module")
def given(small_data) -> dict[str, pa.Table]:
    return {table: pq.read_table(f"{small_data}/{table}.parquet") for table in SCHEMAS}


@pytest.fixture(scope="module")
def opened(spark, given, tmp_path_factory):
    """Build a rating book in three increments, split first by date within the initial files and then by new files.

    Tests share this fixture and modify its sources in sequence; each leaves the book up to date.
    """
    base_dir = tmp_path_factory.mktemp("book")
    data_dir = base_dir / "data"
    output_dir = str(base_dir / "book")
    second_batch = {}
    for table, rows in given.items():
        if table in FEED_TABLES:
            recent_mask = pc.fill_null(
                pc.greater_equal(rows["date"], day(CUTOFF)), False
            ).to_pylist()
            deferred_mask = pa.array(
                [is_recent and i % 2 == 0 for i, is_recent in enumerate(recent_mask)]
            )
            rows, second_batch[table] = rows.filter(
                pc.invert(deferred_mask)
            ), rows.filter(deferred_mask)
        deliver(data_dir, table, "first", rows)
    refresh_rating_book(
        spark,
        str(data_dir),
        output_dir,
        CUTOFF,
        until="2024-11-01",
        params=SMALL_FOREST,
    )
    for table, rows in second_batch.items():
        deliver(data_dir, table, "second", rows)
    result = index_by_key(
        refresh_rating_book(spark, str(data_dir), output_dir, CUTOFF), "company_id"
    )
    return RatingBook(spark, output_dir), data_dir, result


def test_terms_table_has_one_row_per_company_in_each_part(opened):
    snapshot = opened[0].tables.current()
    assert snapshot.parts("terms")
    for part in snapshot.parts("terms"):
        assert (
            snapshot.read("terms", [part])
            .groupBy("company_id")
            .count()
            .where("count > 1")
            .isEmpty()
        )


def test_update_is_atomic_and_rates_only_affected_companies(spark, opened, monkeypatch):
    book, data_dir, _ = opened
    before = index_by_key(book.read(), "company_id")
    filing = {
        "line_no": 10**6,
        "company_id": "COMP0003",
        "date": day("2025-03-31"),
        "debt_ratio": 0.99,
    }
    deliver(
        data_dir,
        "financial_metrics",
        "third",
        make_arrow_table("financial_metrics", [filing]),
    )
    with monkeypatch.context() as patched, pytest.raises(Stop):
        patched.setattr(PendingSnapshot, "write_manifest", stop)
        book.update(Tables(spark, str(data_dir)))
    assert index_by_key(book.read(), "company_id") == before

    assert book.update(Tables(spark, str(data_dir)))
    after = index_by_key(book.read(), "company_id")
    report = read_json(spark, f"{book.tables.current().version}/report.json")
    assert report["n_rated"] == sum(report["files_read"].values()) == 1
    old = before.pop("COMP0003")
    new = after.pop("COMP0003")
    assert after == before and (new["metric_line"], new["n_arrived"]) == (
        10**6,
        old["n_arrived"] + 1,
    )
    assert book.last_changes().collect() == [
        ("COMP0003", 1, old["calibrated_rating"], new["calibrated_rating"])
    ]
    *_, latest_part_path = book.tables.current().parts("book").values()
    assert spark.read.parquet(latest_part_path).select("company_id").collect() == [
        ("COMP0003",)
    ]


@pytest.mark.parametrize("as_a_whole", [False, True])
def test_ingest_batches_cover_every_file_exactly_once_and_count_stays_bounded(
    monkeypatch, as_a_whole
):
    monkeypatch.setattr(intakes, "MAX_INTAKES", 6)
    rng, files, batches = random.Random(1), {}, []
    for step in range(400):
        name = (
            rng.choice(list(files)) if files and rng.random() < 0.05 else f"file{step}"
        )
        files[name] = SourceFile(name, rng.randint(1, 100), step)
        if rng.random() < 0.03:
            del files[rng.choice(list(files))]
        until = f"{2000 + step // 7}-01-01" if step < 300 else FOREVER
        plan = plan_incremental_ingest(batches, files.values(), until, as_a_whole)
        assert sorted(plan.kept + plan.void) == sorted(batches)
        batches = plan.kept + plan.fresh
        assert {file for batch in batches for file in batch.files} == set(
            files.values()
        ) and len(batches) <= 12
        for file in files.values():
            date_ranges = [
                (batch.since, batch.until) for batch in batches if file in batch.files
            ]
            assert [start for start, _ in date_ranges] + [until] == [ALWAYS] + [
                end for _, end in date_ranges
            ]
        assert not plan_incremental_ingest(
            batches, files.values(), until, as_a_whole
        ).is_needed
