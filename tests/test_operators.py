"""Test the generic operators against pure Python references on data skewed toward one key."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from notchwork.operators import ordered
from notchwork.operators.joins import skewed_left_join, lookup_join
from notchwork.operators.split import Shares, split_by_hash, split_exactly
from notchwork.sources.folders import create_local_df
from tests.support import index_by_key, get_physical_plan, collect_dicts, settings


@pytest.fixture(scope="module")
def skewed(spark):
    """Return data skewed on the "hot" and null keys, with values so sparse they must carry across several slices."""
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(50)}"]),
            rng.choice([None, 1, 1, 1, 2]),
            line * 2**33,
        )
        + (line if rng.random() < 0.001 else None,)
        for line in rng.sample(range(-4000, 4000), 8000)
    ]
    return create_local_df(spark, rows, "key string, day int, line bigint, value int")


@pytest.mark.parametrize("by", ["key", None])
def test_row_numbers_and_previous_values_match_sequential_scan(skewed, by):
    sizes, last_values, expected = Counter(), {}, {}
    for row in sorted(
        collect_dicts(skewed), key=lambda row: (row["day"] or 0, row["line"])
    ):
        group = row.get(by)
        sizes[group] += 1
        expected[row["line"]] = (sizes[group], last_values.get(group))
        if row["value"] is not None:
            last_values[group] = row["value"]

    numbered = index_by_key(ordered.number_rows(skewed, ["day", "line"], by), "line")
    lagged = index_by_key(
        ordered.with_previous_values(
            skewed, {"earlier": F.col("value")}, ["day", "line"], by
        ),
        "line",
    )
    assert {
        line: (row["position"], lagged[line]["earlier"])
        for line, row in numbered.items()
    } == expected


def test_row_numbering_distributes_hot_key_across_tasks(spark, skewed):
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings(spark, shuffle_conf):
        numbered_df = ordered.number_rows(skewed, ["day", "line"], "key").withColumn(
            "task", F.spark_partition_id()
        )
        rows_per_task = Counter(
            row["task"] for row in collect_dicts(numbered_df) if row["key"] == "hot"
        )
    assert max(rows_per_task.values()) < rows_per_task.total() / 3


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_allows_aqe_skew_join_against_an_aggregate(spark, how):
    df = spark.range(0, 60_000, 1, 8).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings(spark, skew_join_conf):
        joined_df = lookup_join(df, lookup_df, "key", how=how)
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_lookup_join_never_broadcasts_the_skewed_side(spark, skewed):
    lookup_df = spark.range(10**9).select(F.col("id").cast("string").alias("key"))
    assert "BuildLeft" not in get_physical_plan(
        lookup_join(skewed, lookup_df, "key", how="inner")
    )


def test_skewed_left_join_matches_builtin_left_join(spark, skewed):
    left_df = create_local_df(
        spark,
        [("hot", 1), ("k1", 2), ("absent", 3), (None, 4)],
        "key string, detail int",
    )
    expected_df = left_df.join(skewed, "key", "left")
    assert Counter(
        skewed_left_join(left_df, skewed, "key").select(expected_df.columns).collect()
    ) == Counter(expected_df.collect())


@pytest.mark.parametrize("n_rows", [0, 1, 10, 2999])
def test_exact_split_has_exact_sizes_and_consecutive_positions(spark, n_rows):
    rows = sorted(
        collect_dicts(split_exactly(spark.range(n_rows), ["id"])),
        key=lambda row: row["position"],
    )
    n_train = 8 * n_rows // 10
    n_train_val = 9 * n_rows // 10
    assert [row["position"] for row in rows] == list(range(1, n_rows + 1))
    expected = (
        ["train"] * n_train
        + ["validation"] * (n_train_val - n_train)
        + ["test"] * (n_rows - n_train_val)
    )
    assert [row["split"] for row in rows] == expected


def test_exact_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = spark.range(2000)
    baseline = index_by_key(split_exactly(df, ["id"]), "id")
    assert baseline == index_by_key(
        split_exactly(df.orderBy(F.desc("id")).repartition(3), ["id"]), "id"
    )
    assert baseline != index_by_key(split_exactly(df, ["id"], seed=1), "id")
    assert (
        abs(
            np.corrcoef(list(baseline), [row["position"] for row in baseline.values()])[
                0, 1
            ]
        )
        < 0.1
    )


def test_shares_use_exact_decimals_and_are_validated(spark):
    """In floating point, 0.7 + 0.1 is just under 0.8, which would leave the validation set one row short."""
    sizes = Counter(
        row["split"]
        for row in collect_dicts(
            split_exactly(spark.range(10), ["id"], Shares(0.7, 0.1))
        )
    )
    assert sizes == {"train": 7, "validation": 1, "test": 2}
    with pytest.raises(ValueError):
        Shares(0.9, 0.2)


def test_hash_split_keeps_proportions_and_is_stable_as_rows_are_added(spark):
    small, large = (
        index_by_key(split_by_hash(spark.range(n_rows), ["id"]), "id")
        for n_rows in (500, 20_000)
    )
    assert all(large[key] == row for key, row in small.items())
    sizes = Counter(row["split"] for row in large.values())
    assert sizes == pytest.approx(
        {"train": 16_000, "validation": 2000, "test": 2000}, abs=200
    )
