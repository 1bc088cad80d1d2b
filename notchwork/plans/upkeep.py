"""Maintenance jobs that update stored sources, ratings and models. Reuse the same ``output`` across runs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notchwork.features.base import ROW_KEYS
from notchwork.features.table import FeatureInputs
from notchwork.models.cross_validation import split_by_company
from notchwork.models.forest import ForestParams
from notchwork.models.scoring import Rater
from notchwork.operators.ordered import number_rows
from notchwork.operators.split import DEFAULT_SEED
from notchwork.plans.periods import DEFAULT_CUTOFF, before
from notchwork.ratings.calibration import DEFAULT_RULES, CalibrationRules
from notchwork.sources.deliveries import FILE_KEYS
from notchwork.sources.folders import materialize, new_folder_path, write_table
from notchwork.sources.schemas import SOURCE_TABLES
from notchwork.sources.source_files import fingerprint_files
from notchwork.sources.tables import Tables
from notchwork.stores.model_registry import ModelRegistry
from notchwork.stores.rating_book import RatingBook
from notchwork.stores.review_mirror import ReviewMirror
from notchwork.stores.source_store import DATE_FORMATS, SourceStore


def apply_csv_deliveries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    date_formats: Sequence[str] = DATE_FORMATS,
    locations: Mapping[str, str] | None = None,
    n_commits: int = 2,
) -> DataFrame:
    """Ingest delivered CSV files into the four stored source tables and return the combined table.

    Dates are parsed with the first of ``date_formats`` that matches exactly and yields a valid date. Records that are
    malformed or missing their id or date are quarantined with the file name and reason. ``delivered`` flags filings
    loaded from a delivery; delivered rows sort after all original rows. New files are applied in ``n_commits`` batches
    to limit the work lost on failure. The job is idempotent, and the result is independent of how files are split
    across batches or runs.
    """
    tables = Tables(spark, data_dir, locations)
    store = SourceStore(
        spark, output or new_folder_path(spark, "source_store"), date_formats
    )
    store.store_originals(tables)
    pending_files = number_rows(store.pending_files(tables.csv_records), FILE_KEYS)
    for batch_index in range(n_commits):
        store.apply(
            tables.csv_records,
            pending_files.where(F.col("position") % n_commits == batch_index),
        )
    return store.tables.current().read("combined")


def refresh_rating_book(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = "2024-12-01",
    until: str | None = None,
    params: ForestParams = ForestParams(),
    rules: CalibrationRules = DEFAULT_RULES,
) -> DataFrame:
    """Rescore companies with new filings, reviews or news, and return the full rating book.

    The first run fits and saves a model on rows that are undated or dated before ``cutoff``, and initialises the book
    with them. Every run then ingests rows not yet in the book, up to ``until`` (exclusive) if given, without refitting.
    ``n_arrived`` counts a company's rows since the initial load, and ``previous_rating`` is its rating at that load.
    """
    tables = Tables(spark, data_dir)
    book = RatingBook(spark, output or new_folder_path(spark, "rating_book"), rules)
    if not book.has_model():
        book.use_model(
            Rater.fit(
                FeatureInputs.build(tables, known=before(cutoff) | F.isnull("date")),
                params,
            )
        )
    if not book.is_open():
        book.update(tables, until=cutoff)
    book.update(tables, until)
    return book.read()


def sync_reviews(
    spark: SparkSession, data_dir: str, output: str, version: int | None = None
) -> DataFrame:
    """Make the stored reviews equal to ``credit_ratings.csv``, which its sender overwrites, and give the change log."""
    mirror = ReviewMirror(spark, output)
    mirror.take_in(f"{data_dir}/credit_ratings.csv", version)
    return mirror.log()


def retrain_and_promote_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    locations: Mapping[str, str] | None = None,
    cutoff: str = DEFAULT_CUTOFF,
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Train a challenger model version in ``output`` and promote it only if it outperforms the current champion.

    Both are evaluated on a holdout of 20% of the rated companies; the challenger needs strictly higher row-level
    accuracy. An empty registry is first bootstrapped with a version trained on filings before ``cutoff``. Every row is
    returned with both predictions and that of the version now being served. Training is skipped if inputs are unchanged.
    """
    tables = Tables(spark, data_dir, locations)
    registry = ModelRegistry(spark, output or new_folder_path(spark, "models"))
    inputs = split_by_company(FeatureInputs.build(tables), seed=seed)
    train_inputs = inputs.where(F.col("split") == "train")

    def predict(version: int | None, output_col: str, *extra_cols: str) -> DataFrame:
        # A struct join key is null-safe, so companies without filings still match despite their null line number.
        scored_df = registry.load(version).rate(inputs)
        return scored_df.select(
            F.struct(*ROW_KEYS).alias("row"),
            *extra_cols,
            F.col("predicted_rating").alias(output_col),
        )

    fingerprint = f"{fingerprint_files(file for name in SOURCE_TABLES if tables.has(name) for file in tables.files(name))} {seed} {params}"
    if registry.last_decision().get("basis") != fingerprint:
        if not registry.n_versions():
            registry.add(Rater.fit(train_inputs.where(before(cutoff)), params, seed))
        champion = registry.in_service()
        challenger = registry.add(Rater.fit(train_inputs, params, seed))
        champion_df = predict(champion, "old_rating", "rating", "split")
        challenger_df = predict(challenger, "new_rating")
        predictions = materialize(champion_df.join(challenger_df, "row"))
        correct_counts = [
            F.count_if(F.col(name) == F.col("rating"))
            for name in ("old_rating", "new_rating")
        ]
        n_test, champion_correct, challenger_correct = (
            predictions.where("split = 'test'")
            .agg(F.count("*"), *correct_counts)
            .first()
        )
        accuracy = {
            champion: champion_correct / n_test,
            challenger: challenger_correct / n_test,
        }
        best_version = challenger if challenger_correct > champion_correct else champion
        with registry.decide(
            best_version,
            promoted=best_version == challenger,
            test_accuracy=accuracy,
            basis=fingerprint,
        ) as decision_dir:
            write_table(predictions, f"{decision_dir}/predictions")

    decision = registry.last_decision()
    comparison_df = spark.read.parquet(f"{decision['folder']}/predictions").join(
        predict(None, "served_rating"), "row"
    )
    promoted = F.lit(decision["promoted"]).alias("promoted")
    return comparison_df.select(
        "row.*",
        "rating",
        "split",
        "old_rating",
        "new_rating",
        promoted,
        "served_rating",
    )
