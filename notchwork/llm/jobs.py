"""Jobs that run the corpus operators with production settings on whole tables in a data folder.

Each job returns one row of metrics per document, page or piece. Call the operators directly for the texts and token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notchwork.llm import (
    decontamination,
    katz,
    near_duplicates,
    packing,
    periodic_runs,
    quality,
    repeats,
    templates,
    token_files,
)
from notchwork.llm.columns import text_or_empty
from notchwork.llm.hard_negatives import mine_hard_negatives
from notchwork.llm.subword_classifier import SubwordClassifier
from notchwork.llm.token_ids import Encoder, resolve_tokenizer_path
from notchwork.llm.urls import UrlModel, classify_urls
from notchwork.llm.word_pieces import (
    COUNT_COLUMNS,
    PieceAutomaton,
    count_tokens,
    load_sentencepiece_vocabulary,
)
from notchwork.sources.folders import temporary_folder_path


def read(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def katz_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a trigram model trained on 6/7 of the corpus, flagging the rest as ``held_out``.

    Documents with a null id are never held out.
    """
    held_out = F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 7, F.lit(2))
    scored = katz.fit_and_score(read(spark, folder), ~held_out).withColumn(
        "held_out", held_out
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def word_piece_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Count each document's words and word pieces, using greedy matching against a 32,000-piece vocabulary."""
    vocabulary = load_sentencepiece_vocabulary(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizers)
    )
    return count_tokens(
        read(spark, folder), PieceAutomaton.from_vocabulary(vocabulary)
    ).select("doc_id", *COUNT_COLUMNS)


def classify_pages(
    pages: DataFrame, rules: DataFrame, labelled_urls: DataFrame
) -> DataFrame:
    """Classify each page using the rules, falling back to a model trained on the labelled URLs."""
    classified = classify_urls(pages, UrlModel.fit(labelled_urls), rules)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using ``url_rules`` (rule, verdict) and a model trained on ``url_labels`` (url, blocked)."""
    return classify_pages(
        *(read(spark, folder, table) for table in ("pages", "url_rules", "url_labels"))
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content as plain text, removing site template boilerplate."""
    extracted = templates.extract_main_text(
        read(spark, folder, "pages").select("page_id", "url", "html")
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_template_blocks")


def pack_for_training(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack documents into sequences of 1,024 byte-level tokens, returning each piece's token ids and their checksum."""
    encoder = Encoder(resolve_tokenizer_path("byte_bpe_50k.json", tokenizers), end_id=0)
    return packing.pack_documents(documents, encoder).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = pack_for_training(read(spark, folder), tokenizers)
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def token_file_contents(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write the corpus as seekable token files to the new folder ``output``, then read them back and summarise them."""
    output = output or temporary_folder_path(spark)
    encoder = Encoder(resolve_tokenizer_path("word_bpe_49k.json", tokenizers), end_id=2)
    token_files.write_token_files(read(spark, folder), output, encoder)
    stored = token_files.read_token_files(spark, output)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of each document is covered by duplicated 200-byte passages, and hash the remaining bytes."""
    documents = read(spark, folder)
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return repeats.annotate_repeats(documents, repeats.find_repeats(documents)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the thresholds for its language and source."""
    metrics = quality.add_quality_metrics(
        read(spark, folder).select("doc_id", "lang", "source", "text")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return quality.apply_quality_rules(metrics.drop("text")).select(
        "doc_id", *count_cols, "base_failed", "kept", "unusual"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    documents = read(spark, folder)
    overlaps = decontamination.find_overlaps(
        documents, read(spark, folder, "benchmark")
    )
    return decontamination.annotate_contamination(documents, overlaps).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates, linking documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    documents = read(spark, folder)
    groups = near_duplicates.find_groups(
        documents, near_duplicates.Likeness(shingle_words=3, similarity=0.85)
    )
    return near_duplicates.annotate_near_duplicates(documents, groups).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def hard_negative_triplets(
    spark: SparkSession, folder: str, anchor_every: int = 50
) -> DataFrame:
    """Mine hard negatives from all ``embeddings`` for the anchors whose id is a multiple of ``anchor_every``."""
    return mine_hard_negatives(
        read(spark, folder, "embeddings"), F.col("vec_id") % anchor_every == 0
    )


def quality_scores(
    spark: SparkSession, folder: str, threshold: float = 0.7
) -> DataFrame:
    """Score every document with a classifier trained on 3/4 of ``labels``, flagging the rest as ``held_out``.

    Documents with a null id are never held out.
    """
    held_out = F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 4, F.lit(2))
    documents = read(spark, folder)
    labels = (
        read(spark, folder, "labels")
        .where(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    scored = SubwordClassifier.fit(documents, labels).score(documents)
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def summarise_runs(documents: DataFrame) -> DataFrame:
    """Return each document's periodic run count, its strongest run, and hashes of all runs and of the collapsed text."""
    annotated = periodic_runs.annotate_runs(documents)
    start, length, period = (
        F.col("strongest")[name].alias(name) for name in ("start", "length", "period")
    )
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    collapsed_text = periodic_runs.collapse_text(text_or_empty(), F.col("runs"))
    normalised_text = F.trim(
        F.regexp_replace(collapsed_text, r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return annotated.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start,
        length,
        period,
        F.call_function("div", 1000 * length, period).alias("exponent_milli"),
        F.sha2(F.concat_ws("", run_lines), 256).alias("runs_sha256"),
        F.sha2(normalised_text, 256).alias("collapsed_sha256"),
    )


def periodic_run_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document's periodic runs: spans of 24 or more words in which a pattern repeats at least three times."""
    return summarise_runs(read(spark, folder))


JOBS = {
    job.__name__: job
    for job in (
        url_verdicts,
        main_texts,
        quality_verdicts,
        quality_scores,
        periodic_run_summaries,
        near_duplicate_groups,
        repeated_passages,
        benchmark_overlap,
        katz_scores,
        word_piece_counts,
        packed_pieces,
        token_file_contents,
        hard_negative_triplets,
    )
}
