"""Incrementally maintained table of calibrated model ratings for all companies.

A company's rating depends only on the saved model and its own data. The rating book therefore keeps *materialized
views* of each source, sorted by company: filings and reviews as rows, news as term counts, scores as tones. An update
transforms only the new rows, identifies the affected companies, reads just those from the views, and re-rates them.
No text is processed twice. The views, rating book and ingestion state are committed atomically.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notchwork.features.base import ROW_KEYS
from notchwork.features.categories import CATEGORICAL_COLUMNS
from notchwork.features.filings import FILING_KEYS
from notchwork.features.table import PROFILE_FEATURES, FeatureInputs, NotFittedError
from notchwork.features.term_lists import sum_counts
from notchwork.features.tfidf import (
    build_term_lists,
    stop_words_checksum,
    load_word_lists,
)
from notchwork.models.dataset import get_latest_inputs
from notchwork.models.scoring import Rater
from notchwork.news.articles import deduplicate_articles, filter_has_company
from notchwork.news.sentiment import article_tones, company_sentiment
from notchwork.operators.groups import union_all
from notchwork.operators.joins import lookup_join
from notchwork.ratings import calibration
from notchwork.ratings.calibration import (
    CALIBRATION_COLUMNS,
    DEFAULT_RULES,
    CalibrationRules,
)
from notchwork.session import run_concurrently
from notchwork.sources.buckets import bucket_filter, bucket_and_sort
from notchwork.sources.folders import (
    VersionedFolder,
    create_local_df,
    materialize,
    write_job_report,
)
from notchwork.sources.register import companies
from notchwork.sources.schemas import METRICS, SCHEMAS
from notchwork.sources.source_files import SourceFile, fingerprint_files
from notchwork.sources.tables import Tables, repartition_small_scan
from notchwork.stores.intakes import (
    FOREVER,
    IngestPlan,
    IngestBatch,
    plan_incremental_ingest,
)
from notchwork.stores.table_set import PendingSnapshot, Snapshot, TableSet

# Sources with dated rows, which count toward n_arrived.
FEED_TABLES = ["financial_metrics", "credit_ratings", "news_articles"]
_INPUT_TABLES = [*FEED_TABLES, "company_profiles", "sentiment_logits"]
_FACTOR_TABLES = ["industry_adjustments", "market_conditions"]
# Columns stored per company so it can be recalibrated without rerunning the model.
_UNCALIBRATED_COLUMNS = [
    *ROW_KEYS,
    "original_rating",
    "confidence",
    "industry_name",
    "avg_sentiment",
]


class _MaterializedView(NamedTuple):
    """A view definition. ``tells_changes`` is false for aggregates, whose rows depend on the source file layout."""

    source: str
    condense: Callable[[DataFrame], DataFrame]
    key: str = "company_id"
    tells_changes: bool = True


class RatingBook:
    """A rating book stored in a folder. If a run is interrupted, the last committed version stays readable."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: CalibrationRules = DEFAULT_RULES
    ):
        self.spark = spark
        self.tables = TableSet(spark, folder)
        self._models = VersionedFolder(spark, f"{folder}/model")
        self._rules = rules

    def has_model(self) -> bool:
        return bool(self._models.all())

    def use_model(self, rater: Rater) -> None:
        """Save the model for all subsequent updates. The next update re-rates every company."""
        with self._models.publish("rater") as folder:
            rater.save(self.spark, folder)

    def model_folder(self) -> str:
        if not self.has_model():
            raise NotFittedError(f"{self._models.folder} holds no model")
        return self._models.latest()

    def is_open(self) -> bool:
        return self.tables.current().has("book")

    def read(self) -> DataFrame:
        """Return one row per company, with ``n_arrived`` and ``previous_rating`` relative to the book's first version.

        These columns are therefore independent of how rows were batched. Use ``last_changes`` for a single update.
        """
        snapshot = self.tables.current()
        return (
            snapshot.read("book")
            .join(snapshot.read("first_book"), "company_id", "left")
            .join(snapshot.read("arrivals"), "company_id", "left")
            .fillna({"n_arrived": 0})
            .select(
                "company_id",
                "n_arrived",
                "previous_rating",
                "metric_line",
                *CALIBRATION_COLUMNS,
            )
        )

    def last_changes(self) -> DataFrame:
        """Return the companies rated by the last update, with their new row counts and ratings before and after."""
        return self.tables.current().read("changes")

    def update(self, tables: Tables, until: str | None = None) -> bool:
        """Sync the book with the sources, or their rows dated before ``until``. Return False if already up to date.

        Handles added, replaced and removed files. New profiles and late sentiment scores trigger re-rating like feed
        rows, while new industry or market factors recalibrate all companies without rerunning the model. A stop word
        change is treated as a model change. The result always matches a full recompute. The ratings, news, score and
        factor tables are optional.
        """
        snapshot = self.tables.current()
        # The suffix identifies the storage format of the term counts. A book in another format reprocesses its news.
        model_version = f"{self.model_folder().rpartition('/')[2]} {stop_words_checksum(load_word_lists(tables))} lists"
        plans = {
            source: self._catch_up(snapshot, tables, source, until, model_version)
            for source in _INPUT_TABLES
        }
        factor_files = (
            file
            for table in _FACTOR_TABLES
            for file in _list_table_files(tables, table)
        )
        dependencies = {
            "model": model_version,
            "factors": fingerprint_files(factor_files),
            "rules": repr(self._rules),
        }
        dependencies_unchanged = dependencies.items() <= snapshot.notes.items()
        if dependencies_unchanged and not any(
            plan.is_needed for plan in plans.values()
        ):
            return False

        rater = Rater.load(self.spark, self.model_folder())
        with self.tables.commit("book") as pending:
            affected_df = materialize(
                self._take_in(pending, tables, plans, _define_views(tables, rater))
            )
            if snapshot.notes.get("model") != model_version:
                all_companies_df = companies(pending.read("profiles")).withColumn(
                    "n_arrived", F.lit(0)
                )
                affected_df = materialize(
                    _sum_arrival_counts(affected_df, all_companies_df)
                )
            rated_df = materialize(
                _rate_affected_companies(pending, affected_df, rater)
            )
            if dependencies_unchanged:
                updated_df = pending.replace(
                    "book",
                    affected_df.select("company_id"),
                    self._calibrated(rated_df, tables),
                )
            else:
                updated_df = pending.put(
                    "book",
                    self._calibrated(
                        _union_unaffected_rows(rated_df, snapshot, affected_df), tables
                    ),
                )
            _record_changes(pending, snapshot, affected_df, updated_df)
            pending.notes |= {
                **dependencies,
                **{source: plan.kept + plan.fresh for source, plan in plans.items()},
            }
            files_read = {
                source: sum(len(batch.files) for batch in plan.fresh)
                for source, plan in plans.items()
            }
            write_job_report(
                self.spark,
                pending.version,
                n_rated=rated_df.count(),
                files_read=files_read,
            )
        return True

    @staticmethod
    def _catch_up(
        snapshot: Snapshot,
        tables: Tables,
        source: str,
        until: str | None,
        model_version: str,
    ) -> IngestPlan:
        previous_batches = list(
            map(IngestBatch.from_json, snapshot.notes.get(source, []))
        )
        files = (
            tables.files(source)
            if source in ("company_profiles", "financial_metrics")
            else _list_table_files(tables, source)
        )
        until = max(
            [
                until if until and source in FEED_TABLES else FOREVER,
                *(batch.until for batch in previous_batches),
            ]
        )
        if source == "news_articles" and snapshot.notes.get("model") != model_version:
            # Re-ingest all news: the stored counts cover only the old vocabulary and exclude the old stop words.
            return plan_incremental_ingest([], files, until)._replace(
                void=previous_batches
            )
        assigns_line_numbers = (
            bool(files) and "line_no" in SCHEMAS[source].names and tables.is_csv(source)
        )
        return plan_incremental_ingest(
            previous_batches, files, until, as_a_whole=assigns_line_numbers
        )

    def _take_in(
        self,
        pending: PendingSnapshot,
        tables: Tables,
        plans: dict[str, IngestPlan],
        views: dict[str, _MaterializedView],
    ) -> DataFrame:
        """Refresh all views. Return each company whose data changed, with its net number of new feed rows."""

        def read_batch(source: str, batch: IngestBatch) -> DataFrame:
            return tables.read_files(source, batch.files).where(batch.in_span())

        new_batches = {
            source: {batch.name: read_batch(source, batch) for batch in plan.fresh}
            for source, plan in plans.items()
        }

        def refresh_view(name: str, view: _MaterializedView) -> DataFrame:
            empty_df = create_local_df(self.spark, [], SCHEMAS[view.source].toDDL())
            pending.declare(
                name, bucket_and_sort(view.condense(empty_df), view.key).schema
            )
            stale_parts = [batch.name for batch in plans[view.source].void]
            removed_df = pending.read(name, stale_parts)
            pending.leave_out(name, stale_parts)
            for part, batch_df in new_batches[view.source].items():
                pending.put(
                    name, bucket_and_sort(view.condense(batch_df), view.key), part
                )
            return _find_changed_keys(
                pending.read(name, new_batches[view.source]), removed_df, view.key
            )

        view_changes = run_concurrently(
            self.spark,
            *(partial(refresh_view, *item) for item in views.items()),
            at_once=len(views),
        )
        company_changes = []
        for view, changed_df in zip(views.values(), view_changes, strict=True):
            if view.tells_changes and plans[view.source].is_needed:
                if view.key == "article_id":
                    changed_df = lookup_join(
                        pending.read("articles"), changed_df, "article_id", how="inner"
                    )
                company_changes.append(
                    changed_df
                    if view.source in FEED_TABLES
                    else changed_df.withColumn("n_arrived", F.lit(0))
                )
        return _sum_arrival_counts(
            create_local_df(self.spark, [], "company_id string, n_arrived bigint"),
            *company_changes,
        )

    def _calibrated(self, df: DataFrame, tables: Tables) -> DataFrame:
        factors_df, conditions_df = (
            tables.read(name) if tables.has(name) else None for name in _FACTOR_TABLES
        )
        adjusted_df = (
            calibration.with_industry_factor(
                df.withColumn("industry", F.col("industry_name")),
                factors_df,
                self._rules,
            )
            .withColumn("industry", F.col("factor"))
            .withColumn(
                "sentiment", self._rules.sentiment_notches(F.col("avg_sentiment"))
            )
            .drop("factor", "is_default")
        )
        return calibration.apply_market(
            adjusted_df, calibration.latest_market(conditions_df, self._rules)
        )


def _union_unaffected_rows(
    rated_df: DataFrame, previous_snapshot: Snapshot, affected_df: DataFrame
) -> DataFrame:
    if not previous_snapshot.has("book"):
        return rated_df
    return (
        previous_snapshot.read("book")
        .join(affected_df, "company_id", "anti")
        .select(_UNCALIBRATED_COLUMNS)
        .unionByName(rated_df)
    )


def _record_changes(
    pending: PendingSnapshot,
    previous_snapshot: Snapshot,
    affected_df: DataFrame,
    updated_df: DataFrame,
) -> None:
    """Write this update's rating changes for the affected companies and increment their arrival counts."""

    def select_previous_rating(book_df: DataFrame) -> DataFrame:
        return book_df.select(
            "company_id", F.col("calibrated_rating").alias("previous_rating")
        )

    if previous_snapshot.has("book"):
        previous_df = select_previous_rating(previous_snapshot.read("book"))
        keys_df = affected_df.select("company_id")
        pending.replace(
            "arrivals",
            keys_df,
            _sum_arrival_counts(
                previous_snapshot.read("arrivals").join(keys_df, "company_id", "semi"),
                affected_df,
            ),
        )
    else:
        previous_df = pending.put(
            "first_book", select_previous_rating(updated_df)
        ).limit(0)
        pending.put("arrivals", affected_df.limit(0))
    changes_df = updated_df.join(affected_df, "company_id").join(
        previous_df, "company_id", "left"
    )
    pending.put(
        "changes",
        changes_df.select(
            "company_id", "n_arrived", "previous_rating", "calibrated_rating"
        ),
    )


def _list_table_files(tables: Tables, table: str) -> list[SourceFile]:
    return tables.files(table) if tables.has(table) else []


def _define_views(tables: Tables, rater: Rater) -> dict[str, _MaterializedView]:
    def select_columns(*names: str) -> Callable[[DataFrame], DataFrame]:
        return lambda df: df.select(*names)

    def build_terms_view(news_df: DataFrame) -> DataFrame:
        term_counts = build_term_lists(
            repartition_small_scan(news_df.select("company_id", "text")),
            load_word_lists(tables),
        )
        return rater.state.vocabulary.needed_counts(term_counts)

    def build_articles_view(news_df: DataFrame) -> DataFrame:
        return filter_has_company(news_df).select(
            "company_id", "article_id", F.xxhash64("text").alias("text_hash")
        )

    return {
        "terms": _MaterializedView(
            "news_articles", build_terms_view, tells_changes=False
        ),
        "articles": _MaterializedView("news_articles", build_articles_view),
        "tones": _MaterializedView("sentiment_logits", article_tones, key="article_id"),
        "filings": _MaterializedView(
            "financial_metrics", select_columns(*FILING_KEYS, *METRICS)
        ),
        "reviews": _MaterializedView(
            "credit_ratings", select_columns("line_no", "company_id", "date", "rating")
        ),
        "profiles": _MaterializedView(
            "company_profiles",
            select_columns(
                "line_no", "company_id", *CATEGORICAL_COLUMNS, *PROFILE_FEATURES
            ),
        ),
    }


def _find_changed_keys(
    added_df: DataFrame, removed_df: DataFrame, key: str
) -> DataFrame:
    """Return the keys whose rows changed, with their net row count change. Rows that only moved files are ignored."""
    row_hash = F.xxhash64(F.to_json(F.struct(*added_df.columns))).alias("content")
    signed_df = added_df.select(key, row_hash, F.lit(1).alias("sign")).union(
        removed_df.select(key, row_hash, F.lit(-1))
    )
    diff_df = (
        signed_df.groupBy(key, "content")
        .agg(F.sum("sign").alias("surplus"))
        .where("surplus != 0")
    )
    return diff_df.groupBy(key).agg(F.sum("surplus").alias("n_arrived"))


def _sum_arrival_counts(*count_dfs: DataFrame) -> DataFrame:
    return (
        union_all(count_dfs)
        .groupBy("company_id")
        .agg(F.sum("n_arrived").alias("n_arrived"))
    )


def _rate_affected_companies(
    snapshot: Snapshot, affected_df: DataFrame, rater: Rater
) -> DataFrame:
    """Return uncalibrated ratings for the affected companies, pruning buckets that contain none of them."""
    bucket_predicate = bucket_filter(affected_df, "company_id")

    def read_affected_rows(view: str) -> DataFrame:
        candidates_df = snapshot.read(view).where(bucket_predicate).drop("bucket")
        return lookup_join(
            candidates_df, affected_df.select("company_id"), "company_id", how="inner"
        )

    def read_article_tones() -> DataFrame:
        articles_df = materialize(
            deduplicate_articles(read_affected_rows("articles"), "company_id")
        )
        scores_df = snapshot.read("tones").where(
            bucket_filter(articles_df, "article_id")
        )
        return articles_df.join(
            deduplicate_articles(scores_df, "tone", "confidence"), "article_id"
        )

    def predict_ratings() -> DataFrame:
        filings_df = materialize(read_affected_rows("filings"))
        term_counts = sum_counts(read_affected_rows("terms"))
        inputs = get_latest_inputs(
            FeatureInputs.of(
                read_affected_rows("profiles"),
                filings_df,
                read_affected_rows("reviews"),
                term_counts,
            )
        )
        return rater.rate(
            FeatureInputs(
                inputs.rows.withColumn("industry_name", F.col("industry")), inputs.terms
            )
        )

    tones_df, predictions_df = run_concurrently(
        snapshot.spark, read_article_tones, predict_ratings
    )
    rated_df = predictions_df.withColumnRenamed("predicted_rating", "original_rating")
    return rated_df.join(company_sentiment(tones_df), "company_id", "left").select(
        _UNCALIBRATED_COLUMNS
    )
