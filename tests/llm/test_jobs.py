"""Compare job outputs on the generated tables with brute-force reference results."""

import hashlib
import html
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from notchwork.llm import jobs
from notchwork.llm.token_ids import resolve_tokenizer_path
from notchwork.llm.word_pieces import load_sentencepiece_vocabulary
from tests.llm import brute_force
from tests.support import index_by_key, collect_dicts


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def load_texts(data_dir):
    return {row["doc_id"]: row["text"] for row in table(data_dir, "documents")}


def load_token_ids(data_dir, tokenizer_name, eos_id):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    encodings = {
        doc_id: tokenizer.encode(text, add_special_tokens=False)
        for doc_id, text in load_texts(data_dir).items()
    }
    return {
        doc_id: np.array([*encoding.ids, eos_id], "<u4")
        for doc_id, encoding in encodings.items()
    }


def test_katz_scores_beat_unigram_baseline_on_held_out_texts(spark, small_data):
    texts = load_texts(small_data)
    rows = index_by_key(jobs.katz_scores(spark, small_data), "doc_id")
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    model = brute_force.ReferenceKatzModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out]
    )
    for doc_id, text in texts.items():
        assert rows[doc_id] == pytest.approx(
            {"doc_id": doc_id, "held_out": doc_id in held_out, **model.figures(text)}
        )
    assert (
        sum(rows[doc_id]["score"] - rows[doc_id]["base_score"] for doc_id in held_out)
        > 0
    )


def test_word_piece_counts_match_reference_tokenizer(spark, small_data):
    pieces = [
        "[UNK]",
        *load_sentencepiece_vocabulary(resolve_tokenizer_path("piece_bpe_32k.model")),
    ]
    vocab = {piece: token_id for token_id, piece in enumerate(pieces)}
    tokenizer = Tokenizer(
        models.WordPiece(vocab, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    rows = index_by_key(jobs.word_piece_counts(spark, small_data), "doc_id")
    for doc_id, text in load_texts(small_data).items():
        encoding = tokenizer.encode(text)
        counts = {
            "n_words": len(set(encoding.word_ids)),
            "n_tokens": len(encoding.ids),
            "n_unknown": encoding.ids.count(0),
        }
        assert rows[doc_id] == {"doc_id": doc_id, **counts}


def test_main_texts_match_article_content(spark, medium_data):
    rows = index_by_key(jobs.main_texts(spark, medium_data), "page_id")
    for page in table(medium_data, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert {"url": page["url"], "text": text, "n_chars": len(text)}.items() <= rows[
            page["page_id"]
        ].items()


def test_packed_pieces_cover_all_tokens_with_little_padding(spark, small_data):
    ids_by_doc = load_token_ids(small_data, "byte_bpe_50k.json", 0)
    pieces = collect_dicts(jobs.packed_pieces(spark, small_data))
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids, start = ids_by_doc[piece["doc_id"]], packed_counts[piece["doc_id"]]
        checksum = zlib.crc32(token_ids[start : start + piece["length"]])
        assert (piece["start"], piece["ids_crc32"], piece["doc_tokens"]) == (
            start,
            checksum,
            len(token_ids),
        )
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert packed_counts.total() >= 0.99 * 1024 * max(
        piece["sequence_id"] for piece in pieces
    )


def test_token_file_contents(spark, small_data):
    expected, start = [], 0
    for doc_id, token_ids in sorted(
        load_token_ids(small_data, "word_bpe_49k.json", 2).items()
    ):
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert sorted(jobs.token_file_contents(spark, small_data).collect()) == expected


def test_repeated_passages(spark, small_data):
    texts, expected = load_texts(small_data), []
    for (doc_id, text), spans in zip(
        texts.items(), brute_force.find_repeated_spans(list(texts.values()), 200)
    ):
        deduplicated = brute_force.remove_spans(text, spans)
        n_bytes = len(text.encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    assert sorted(jobs.repeated_passages(spark, small_data).collect()) == sorted(
        expected
    )


def test_quality_verdicts_match_labels(spark, medium_data):
    rows = index_by_key(jobs.quality_verdicts(spark, medium_data), "doc_id")
    for doc_id, text in load_texts(medium_data).items():
        assert brute_force.quality_counts(text).items() <= rows[doc_id].items()
    labels = [
        label
        for label in table(medium_data, "labels")
        if not rows[label["doc_id"]]["base_failed"]
    ]
    assert sum(
        rows[label["doc_id"]]["kept"] == label["quality"] for label in labels
    ) >= 0.99 * len(labels)


def test_benchmark_overlap(spark, small_data):
    rows = index_by_key(jobs.benchmark_overlap(spark, small_data), "doc_id")
    items = [(item["item_id"], item["text"]) for item in table(small_data, "benchmark")]
    for doc_id, text in load_texts(small_data).items():
        expected = brute_force.find_benchmark_hits(text, items)
        matched_ids = expected.pop("items")
        digest = hashlib.sha256(",".join(matched_ids).encode()).hexdigest()
        assert rows[doc_id] == {
            "doc_id": doc_id,
            "n_items": len(matched_ids),
            "items_sha256": digest,
            **expected,
        }
    assert any(row["contaminated"] for row in rows.values())


def test_near_duplicate_groups(spark, medium_data):
    texts = load_texts(medium_data)
    rows = index_by_key(jobs.near_duplicate_groups(spark, medium_data), "doc_id")
    doc_ids = list(texts)
    for doc_id, members in zip(
        doc_ids,
        brute_force.find_similar_groups(list(texts.values()), 3, 85),
        strict=True,
    ):
        assert rows[doc_id]["component_id"] == min(
            doc_ids[member] for member in members
        )
