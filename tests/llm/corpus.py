"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notchwork.sources.folders import create_local_df
from tests.support import collect_dicts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = (
    "key _work0 _WORK1 _key_hash words word count group node digest bytes start length window hash signal value "
    "block packet shard training part draw rank position a.b"
).split()

_WORDS = [
    f"{syllable}{i}"
    for syllable in "ka lo mi ré su ta ve zo".split()
    for i in range(400)
]


def random_text(seed: int, n_words: int, n_distinct: int = len(_WORDS)) -> str:
    return " ".join(random.Random(seed).choices(_WORDS[:n_distinct], k=n_words))


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    lang: str = "en",
    source: str = "web",
) -> DataFrame:
    rows = [
        (doc_id, text, lang, source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_local_df(spark, rows, SCHEMA)


def edge_case_rows() -> list[tuple]:
    """Return ordinary rows mixed with nulls in every column, blank and very long texts, and duplicate rows and IDs."""
    duplicate_text = random_text(1, 120)
    shared_passage = random_text(2, 70)
    texts = [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, duplicate_text),
        (4, duplicate_text),
        (5, duplicate_text.upper().replace("É", "é")),
        (6, replace_words(duplicate_text, 60)),
        (7, random_text(3, 80)),
        (7, random_text(4, 90)),
        (None, random_text(5, 60)),
        (None, None),
        (-(2**63), f"{random_text(6, 100)} {shared_passage}\n{random_text(7, 30)}"),
        (
            2**63 - 1,
            f"{random_text(8, 20_000)}\n{shared_passage} {random_text(9, 10_000)}",
        ),
        (8, "x" * 70_000),
        (
            9,
            "Éa ÉA éa\u00a0b İ K \U0001f600 e\u0301 \x00 a|b #1, it's 3.5\u2028end.\r\n\r\nend.\nend.\n",
        ),
        (10, "one"),
        (11, "again and again and " * 40),
        *((20 + i, random_text(20 + i, 55 + 9 * i)) for i in range(12)),
    ]
    lang_source_by_id = {None: (None, None), 7: ("de", None), 9: (None, "web")}
    return [
        (
            doc_id,
            text,
            *lang_source_by_id.get(doc_id, ("en", "web")),
            len(text) if text else None,
        )
        for doc_id, text in texts
    ]


def with_internal_column_names(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in (*INTERNAL_COLUMN_NAMES, *extra_cols)}
    )


def collect_checked_rows(result_df: DataFrame, input_df: DataFrame) -> list[dict]:
    """Collect a column-adding operator's output, asserting that input rows are preserved and column names are unique."""
    rows = collect_dicts(result_df)
    preserved_cols = [
        name
        for name in input_df.columns
        if name in ("doc_id", "text", "page_id", "url", *INTERNAL_COLUMN_NAMES)
    ]
    assert row_multiset(rows, *preserved_cols) == row_multiset(
        collect_dicts(input_df), *preserved_cols
    )
    assert len(set(map(str.lower, result_df.columns))) == len(result_df.columns)
    return rows


def row_multiset(rows: Iterable[dict], *columns: str) -> Counter:
    return Counter(tuple(row[name] for name in columns) for row in rows)
