"""Jobs that build the news vocabulary and compute TF-IDF weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notchwork.features import tfidf
from notchwork.features.base import count_rows_per_company
from notchwork.features.term_lists import explode_term_counts, sum_counts
from notchwork.features.tfidf import TextScaler, Vocabulary
from notchwork.news.frequent_terms import find_frequent_terms
from notchwork.plans.periods import DEFAULT_CUTOFF, before, since
from notchwork.session import run_concurrently
from notchwork.sources.folders import (
    VersionedFolder,
    materialize,
    new_folder_path,
    publish,
    write_json,
)
from notchwork.sources.register import companies
from notchwork.sources.source_files import write_source_manifest, read_source_manifest
from notchwork.sources.tables import Tables, repartition_small_scan


def _count_terms(tables: Tables, articles: DataFrame | None = None) -> DataFrame:
    articles = tables.news_articles if articles is None else articles
    return tfidf.build_term_lists(
        repartition_small_scan(articles.select("company_id", "text")),
        tfidf.load_word_lists(tables),
    )


def _fit_vocabulary(tables: Tables, counts: DataFrame) -> Vocabulary:
    return Vocabulary.fit(
        count_rows_per_company(tables.company_profiles, tables.financial_metrics),
        counts,
    )


def _compute_company_weights(tables: Tables) -> DataFrame:
    counts = materialize(_count_terms(tables))
    return _fit_vocabulary(tables, counts).weigh_companies(
        companies(tables.company_profiles), counts
    )


def tfidf_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a vocabulary of the 1000 most frequent news terms with their inverse document frequencies."""
    tables = Tables(spark, data_dir)
    vocabulary = _fit_vocabulary(tables, _count_terms(tables))
    with publish(spark, output, "vocabulary") as output_dir:
        vocabulary.save(spark, output_dir)
    return vocabulary.table(spark)


def tfidf_company_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights per company and vocabulary term, used as text features by the rating models."""
    return _compute_company_weights(Tables(spark, data_dir))


def tfidf_new_articles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Compute TF-IDF weights for articles on or after ``cutoff``, using a vocabulary fitted and saved on earlier ones."""
    tables = Tables(spark, data_dir)
    with publish(spark, output, "vocabulary") as output_dir:
        _fit_vocabulary(
            tables, _count_terms(tables, tables.news_articles.where(before(cutoff)))
        ).save(spark, output_dir)
    return Vocabulary.load(spark, output_dir).weigh_articles(
        tables.news_articles.where(since(cutoff))
    )


def scaled_text_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each company's text features as a dense standardised vector, and save the fitted scaler."""
    tables = Tables(spark, data_dir)
    counts = materialize(_count_terms(tables))
    vocabulary = _fit_vocabulary(tables, counts)
    row_counts = count_rows_per_company(
        tables.company_profiles, tables.financial_metrics
    )
    vectors = materialize(vocabulary.with_vectors(row_counts, counts))
    scaler = TextScaler.fit(vectors, len(vocabulary.terms))
    with publish(spark, output, "text_scaler") as output_dir:
        vocabulary.save(spark, output_dir)
        write_json(spark, f"{output_dir}/text_scaler.json", scaler.by_feature_name())
    return scaler.standardize(repartition_small_scan(vectors))


def industry_top_terms(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the top ``n`` news terms in each industry by mean TF-IDF weight."""
    tables = Tables(spark, data_dir)
    return tfidf.top_terms_by_industry(
        companies(tables.company_profiles, "industry"),
        _compute_company_weights(tables),
        n,
    )


def _update_term_counts(
    tables: Tables, counts_store: VersionedFolder, cutoff: str
) -> list[str]:
    """Count terms in unprocessed files and return directories of ``old`` and ``new`` counts covering each news file once."""
    label = f"cutoff_{cutoff}"
    pending_files = set(tables.files("news_articles"))
    count_dirs = []
    for version in reversed(counts_store.all()):
        if (
            version.label == label
            and (processed_files := read_source_manifest(tables.spark, version.path))
            <= pending_files
        ):
            pending_files -= processed_files
            count_dirs.append(version.path)
    if pending_files:
        articles = tables.read_files("news_articles", sorted(pending_files))
        is_old = F.coalesce(before(cutoff), F.lit(False))
        with counts_store.publish(label) as version_dir:
            explode_term_counts(
                _count_terms(tables, articles.where(is_old))
            ).write.parquet(f"{version_dir}/old")
            explode_term_counts(
                _count_terms(tables, articles.where(~is_old))
            ).write.parquet(f"{version_dir}/new")
            write_source_manifest(tables.spark, version_dir, pending_files)
        count_dirs.append(version_dir)
    return count_dirs


def refresh_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Merge new articles into the stored term counts and return the diff between the old and new vocabularies.

    The old vocabulary is fitted on articles before ``cutoff``. Counts are stored in ``output`` with a manifest of
    their source files, so a rerun reads only unprocessed files. Counts from a replaced or deleted file, or for a
    different cutoff, are ignored, so the result always matches a full recompute.
    """
    tables = Tables(spark, data_dir)
    count_dirs = _update_term_counts(
        tables,
        VersionedFolder(spark, output or new_folder_path(spark, "term_counts")),
        cutoff,
    )

    def fit_on_periods(*periods: str) -> Vocabulary:
        counts = spark.read.parquet(
            *(f"{count_dir}/{period}" for count_dir in count_dirs for period in periods)
        )
        return _fit_vocabulary(tables, sum_counts(counts))

    old_vocab, new_vocab = run_concurrently(
        spark, lambda: fit_on_periods("old"), lambda: fit_on_periods("old", "new")
    )
    return tfidf.diff_vocabularies(old_vocab.table(spark), new_vocab.table(spark))


def approx_vocabulary(
    spark: SparkSession, data_dir: str, n_terms: int = 1000
) -> DataFrame:
    """Find the most frequent terms using sketches, for when counting every distinct term is too expensive."""
    tables = Tables(spark, data_dir)
    return find_frequent_terms(
        repartition_small_scan(tables.news_articles.select("text")),
        tfidf.load_word_lists(tables),
        n_terms,
    )
