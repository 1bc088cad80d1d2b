"""Mirror rating reviews from a CSV file that the provider fully overwrites on each delivery.

Line numbers in such a file are unstable: reviews may be reordered, and an insert at the top shifts all other rows.
Reviews are therefore keyed by content, and the store tracks how many copies of each the file contains. Diffing two
versions takes a single aggregation, in which duplicates are partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notchwork.operators.groups import union_all
from notchwork.operators.joins import lookup_join
from notchwork.sources.deliveries import load_file
from notchwork.sources.folders import materialize, temporary_folder_path
from notchwork.stores.table_set import TableSet

REVIEW_COLUMNS = ["company_id", "date", "rating", "outlook", "rationale"]


class ReviewMirror:
    """``tables`` holds ``reviews`` with their ``copies``, the change ``log``, and the current file's ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tables = TableSet(spark, folder)

    def log(self) -> DataFrame:
        """Return the before and after copy counts per ``version`` and changed review, plus company ``n_reviews``."""
        return self.tables.current().read("log")

    def take_in(self, path: str, version: int | None = None) -> bool:
        """Sync the store with the file. Return False if nothing changed, e.g. when rows were only reordered.

        Changes are logged under ``version``, which defaults to the last version plus one. Reviews and log are
        committed atomically. A file missing a required column raises an error and leaves both unchanged.
        """
        snapshot = self.tables.current()
        valid_df, quarantined_df = load_file(
            self.spark, path, "credit_ratings", temporary_folder_path(self.spark)
        )
        diff_inputs = [
            valid_df.selectExpr(*REVIEW_COLUMNS, "0 AS before", "1 AS after")
        ]
        if snapshot.has("reviews"):
            diff_inputs.append(
                snapshot.read("reviews").selectExpr(
                    *REVIEW_COLUMNS, "copies AS before", "0 AS after"
                )
            )
        count_aggs = [
            F.sum(side).alias(f"copies_{side}") for side in ("before", "after")
        ]
        counts_df = materialize(
            union_all(diff_inputs).groupBy(*REVIEW_COLUMNS).agg(*count_aggs)
        )
        changed_df = counts_df.where("copies_before != copies_after")
        quarantine_checksum = quarantined_df.agg(
            F.sum(F.xxhash64("record").cast("decimal(38, 0)")).cast("string")
        ).first()[0]
        if (
            snapshot.has("reviews")
            and changed_df.isEmpty()
            and quarantine_checksum == snapshot.notes["rejects"]
        ):
            return False

        last_version = snapshot.notes.get("version", 0)
        version = last_version + 1 if version is None else version
        if version <= last_version:
            raise ValueError(
                f"Version {version} does not follow version {last_version}, which the store holds"
            )
        # Wrap the join key in a struct to make the join null-safe.
        company_key = F.struct("company_id").alias("company")
        company_counts_df = counts_df.groupBy(company_key).agg(
            F.sum("copies_after").alias("n_reviews")
        )
        log_df = lookup_join(
            changed_df.select("*", company_key), company_counts_df, "company"
        ).withColumn("version", F.lit(version))
        with self.tables.commit("reviews") as pending:
            pending.put(
                "log",
                log_df.select("version", *changed_df.columns, "n_reviews"),
                str(version),
            )
            pending.put(
                "reviews",
                counts_df.where("copies_after > 0").selectExpr(
                    *REVIEW_COLUMNS, "copies_after AS copies"
                ),
            )
            pending.put("quarantine", quarantined_df)
            pending.notes |= {"version": version, "rejects": quarantine_checksum}
        return True
