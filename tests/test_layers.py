"""Test replacing a stored table's rows by key against an in-memory list of synthetic rows."""

import math
import random

import pytest

from notchwork.sources.folders import create_local_df
from notchwork.stores.table_set import DEFAULT_PART, PendingSnapshot, TableSet
from tests.support import Stop, stop

INITIAL_ROWS = [(i, f"C{i % 40}") for i in range(60)]


def make_single_partition_df(spark, rows):
    return create_local_df(spark, rows, "figure int, company_id string").coalesce(1)


def replace(pending, keys, rows):
    keys_df = create_local_df(
        pending.spark, [[key] for key in keys], "company_id string"
    )
    pending.replace(
        "figures", keys_df.coalesce(1), make_single_partition_df(pending.spark, rows)
    )


def stored(snapshot):
    return sorted(map(tuple, snapshot.read("figures").collect()))


@pytest.fixture
def tables(spark, tmp_path):
    table_set = TableSet(spark, str(tmp_path))
    with table_set.commit("first") as pending:
        pending.put("figures", make_single_partition_df(spark, INITIAL_ROWS))
    return table_set


def test_repeated_replacements_keep_layer_count_bounded_and_preserve_snapshots(tables):
    rng, expected, history = random.Random(2), INITIAL_ROWS, []
    for step in range(1, 10):
        keys = {f"C{i}" for i in rng.sample(range(34, 44), rng.choice([1, 1, 4]))}
        rows = [
            (100 * step, key) for key in sorted(keys) for _ in range(rng.randrange(3))
        ]
        expected = sorted([row for row in expected if row[1] not in keys] + rows)
        with tables.commit("change") as pending:
            replace(pending, keys, rows)
        history.append((tables.current(), expected))
    for snapshot, rows in history:
        assert stored(snapshot) == rows
        assert 1 < len(snapshot.parts("figures")) <= math.log2(len(INITIAL_ROWS))
    assert (
        len({snapshot.parts("figures")[DEFAULT_PART] for snapshot, _ in history}) == 1
    )


def test_large_change_compacts_all_layers_without_restoring_deleted_keys(tables):
    other_keys = [f"C{i}" for i in range(2, 40)]
    with tables.commit("changes") as pending:
        replace(pending, ["C0"], [])
        replace(pending, other_keys, [(7, "C2")])
    assert stored(tables.current()) == [(1, "C1"), (7, "C2"), (41, "C1")]
    assert list(tables.current().parts("figures")) == [DEFAULT_PART]


def test_replace_handles_no_keys_null_keys_and_duplicate_keys(tables):
    with tables.commit("changes") as pending:
        replace(pending, [], [])
        replace(pending, [None, "C1", "C1"], [(-2, None), (-1, "C1")])
        replace(pending, [None], [])
    assert stored(tables.current()) == [
        (-2, None),
        (-1, "C1"),
        *(row for row in INITIAL_ROWS if row[1] != "C1"),
    ]


def test_failed_commit_has_no_effect_and_flattened_table_is_plain_parquet(
    spark, tables, monkeypatch
):
    with tables.commit("change") as pending:
        replace(pending, ["C39"], [(-1, "C39")])
    before = stored(tables.current())
    with monkeypatch.context() as patched, pytest.raises(Stop):
        patched.setattr(PendingSnapshot, "write_manifest", stop)
        with tables.commit("change") as pending:
            replace(pending, ["C38"], [])
    paths = tables.flatten("figures")
    assert (
        sorted(map(tuple, spark.read.parquet(*paths).collect()))
        == stored(tables.current())
        == before
    )
    assert tables.flatten("figures") == paths
