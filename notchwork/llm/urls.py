"""Allow or block pages by URL, before any content is read.

Manually maintained rules take precedence. URLs that match no rule are classified by a logistic regression
on hashed character n-grams of the host and path, which also catches hosts that are not on a blocklist yet.
The model is an array literal in the query plan, and the rules are a table joined on host suffixes, so the
number of rules has little effect on performance. Everything runs on built-in Spark functions.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notchwork.llm.columns import attach, indices, let, lower_ascii, text_or_empty
from notchwork.llm.scratch import store
from notchwork.operators.joins import lookup_join
from notchwork.sources.folders import create_local_df

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Return the part of the URL between ``://`` and the path, query or fragment, in ASCII lowercase."""
    return lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path``. Both are empty for a null ``url`` or one without ``://``."""
    url = text_or_empty("url")
    return pages.withColumns(
        {
            "host": extract_host(url),
            "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    )


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight per n-gram hash bucket."""

    weights: list[float]
    intercept: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        n_buckets: int = 2**16,
        reg_param: float = 0.001,
        max_examples: int = 200_000,
    ) -> UrlModel:
        """Train on the ``url`` and ``blocked`` columns, with L2 regularization strength ``reg_param``.

        Rows with a null in either column are dropped and the rest are deduplicated. Larger inputs are
        sampled by hash down to ``max_examples`` rows. If either class is missing, a constant model is
        returned: it blocks everything if all examples are blocked, and nothing otherwise.
        """
        examples_df = labelled_df.select(
            "url", F.col("blocked").cast("boolean").cast("double").alias("label")
        )
        sample_df = (
            examples_df.dropna()
            .distinct()
            .orderBy(F.xxhash64("url"), "url", "label")
            .limit(max_examples)
        )
        buckets = _ngram_buckets(n_buckets).cast("array<string>").alias("buckets")
        train_df = store(with_host_and_path(sample_df).select("label", buckets))
        blocked_fraction = train_df.agg(F.avg("label")).first()[0]
        weights = [0.0] * n_buckets
        if blocked_fraction in (None, 0, 1):
            return cls(weights, 1.0 if blocked_fraction == 1 else -1.0)
        vectorizer = CountVectorizer(
            inputCol="buckets", outputCol="features", vocabSize=n_buckets
        ).fit(train_df)
        estimator = LogisticRegression(
            regParam=reg_param, standardization=False, tol=1e-4
        )
        model = estimator.fit(vectorizer.transform(train_df))
        for bucket, weight in zip(
            vectorizer.vocabulary, model.coefficients.toArray().tolist(), strict=True
        ):
            weights[int(bucket)] = weight
        return cls(weights, model.intercept)

    def block_probability(self) -> Column:
        """Return the probability that a row should be blocked, based on its ``host`` and ``path``."""
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        margin = F.aggregate(
            _ngram_buckets(len(self.weights)),
            F.lit(self.intercept),
            lambda acc, bucket: acc + weights[bucket],
        )
        return 1 / (1 + F.exp(-margin))


def build_rule_table(spark: SparkSession, rules: Mapping[str, str]) -> DataFrame:
    return create_local_df(spark, rules.items(), "rule string, verdict string")


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: DataFrame | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` (null if none), ``block_probability`` and ``verdict``.

    ``rules`` maps each ``rule``, a host and path prefix such as ``example.org/ads/`` or ``org/``, to a ``verdict``
    of allow or block. Conflicting verdicts resolve to block, and rule rows containing a null are ignored. A rule
    matches URLs on its host or any subdomain whose path starts with its prefix. The longest match takes precedence,
    with ties broken by the longer host. If no rule matches, a URL is blocked when its probability exceeds
    ``threshold``. A null or malformed URL is treated as an empty host and path.
    """
    parsed_df = with_host_and_path(pages)
    if rules is None:
        with_rules_df = parsed_df.withColumns(
            dict.fromkeys(["rule", "verdict"], F.lit(None).cast("string"))
        )
    else:
        with_rules_df = attach(
            parsed_df,
            F.concat("host", "path"),
            _match_rules(parsed_df.select("host", "path"), rules),
        )
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    scored_df = with_rules_df.withColumn("block_probability", model.block_probability())
    return scored_df.withColumn("verdict", F.coalesce("verdict", model_verdict))


def _match_rules(urls_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` for each ``key`` (host + path) that has a match.

    Each host suffix is joined to the distinct path lengths of its rules, and the URL's path is truncated to those
    lengths. This generates only the candidates that could match, regardless of how many rules a host has.
    """
    rules = rules.select("rule", "verdict").dropna()
    if invalid_row := rules.where(
        ~F.col("rule").contains("/") | ~F.col("verdict").isin(ALLOW, BLOCK)
    ).first():
        raise ValueError(
            f"A rule maps 'host/path' to allow or block, not {invalid_row.rule!r} to {invalid_row.verdict!r}"
        )
    rules = store(rules.groupBy("rule").agg(F.max("verdict").alias("verdict")))
    domain = F.substring_index("rule", "/", 1)
    path_lengths = F.collect_set(F.length("rule") - F.length(domain)).alias("lengths")
    path_lengths_df = store(rules.groupBy(domain.alias("domain")).agg(path_lengths))
    max_labels = (
        path_lengths_df.agg(F.max(F.regexp_count("domain", F.lit("[.]")) + 1)).first()[
            0
        ]
        or 1
    )

    def host_suffix(n_dots: Column) -> Column:
        return F.call_function(
            "substring_index", F.col("host"), F.lit("."), -(n_dots + 1)
        )

    domains = F.array_distinct(F.transform(indices(F.lit(max_labels)), host_suffix))
    suffixes_df = urls_df.withColumn("domain", F.explode(domains))
    candidate_rule = F.explode(
        F.transform(
            "lengths", lambda length: F.concat("domain", F.left("path", length))
        )
    )
    matches_df = lookup_join(
        lookup_join(suffixes_df, path_lengths_df, "domain").withColumn(
            "rule", candidate_rule
        ),
        rules,
        "rule",
        how="inner",
    )
    longest_match = F.max(
        F.struct(F.length("rule"), F.length("domain"), "rule", "verdict")
    ).alias("longest")
    best_matches_df = matches_df.groupBy(F.concat("host", "path").alias("key")).agg(
        longest_match
    )
    # The result grows with the number of pages, so force a sort-merge join to prevent a broadcast.
    return store(best_matches_df.select("key", "longest.rule", "longest.verdict")).hint(
        "merge"
    )


def _ngram_buckets(n_buckets: int) -> Column:
    """Return the distinct hash buckets of a row's n-grams. Boundary markers make prefixes and suffixes features too."""

    def column_buckets(col_name: str, ngram_length: int) -> Column:
        def hash_ngrams(chars: Column) -> Column:
            def bucket_at(start: Column) -> Column:
                return F.pmod(
                    F.hash(F.lit(col_name), F.slice(chars, start + 1, ngram_length)),
                    F.lit(n_buckets),
                )

            return F.transform(indices(F.size(chars) - ngram_length + 1), bucket_at)

        # Use a character array: each substring call scans the string, which is quadratic for very long URLs.
        return let(
            F.split(F.concat(F.lit("^^"), col_name, F.lit("$")), ""), hash_ngrams
        )

    return F.array_distinct(
        F.concat(
            *(
                column_buckets(col_name, length)
                for col_name in ("host", "path")
                for length in NGRAM_LENGTHS
            )
        )
    )
