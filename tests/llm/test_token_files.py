"""Tests for token file round trips, random access by document and corruption detection."""

import io
import shutil
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from notchwork.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from notchwork.llm.token_files import read_token_files, write_token_files
from notchwork.llm.token_ids import Encoder, resolve_tokenizer_path
from tests.support import collect_dicts

VOCABULARY_FILE = "word_bpe_49k.json"
TOKEN_IDS_BY_DOC = {None: [1, 2], 5: list(range(70_000, 73_000)), 9: [7]}


def build_token_file_bytes() -> bytes:
    stream = io.BytesIO()
    writer = FrameWriter(stream, width=4)
    for doc_id, ids in TOKEN_IDS_BY_DOC.items():
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return stream.getvalue()


@pytest.fixture(scope="module")
def encoder():
    return Encoder(resolve_tokenizer_path(VOCABULARY_FILE), end_id=2)


@pytest.fixture(scope="module")
def folder(odd, encoder, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "odd rows"
    write_token_files(odd, str(path), encoder, tokens_per_file=2000)
    return path


@pytest.fixture(scope="module")
def expected(odd):
    rows = sorted(
        collect_dicts(odd),
        key=lambda row: (row["doc_id"] is not None, row["doc_id"], row["text"] or ""),
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY_FILE))
    encoded_docs = [
        tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [2]
        for row in rows
    ]
    starts = accumulate(map(len, encoded_docs), initial=0)
    return [
        (row["doc_id"], start, len(ids), np.array(ids, "<u4").tobytes())
        for row, start, ids in zip(rows, starts, encoded_docs)
    ]


def read(spark, folder, doc_ids=None):
    return sorted(
        read_token_files(spark, str(folder), doc_ids).collect(),
        key=lambda row: row.start,
    )


def test_edge_case_rows_round_trip_in_order_and_orphaned_file_is_ignored(
    spark, folder, expected
):
    files = sorted(folder.glob("*.zst"))
    assert len(files) > 3
    shutil.copy(files[0], folder / "tokens-0000000-0000000-leftover.zst")
    assert read(spark, folder) == expected


@pytest.mark.parametrize("wanted", [[4, 25, 12345, -(2**63)], []])
def test_reads_only_requested_documents(spark, folder, expected, wanted):
    assert read(spark, folder, wanted) == [row for row in expected if row[0] in wanted]


def test_standard_zstd_reader_returns_raw_token_ids():
    with zstandard.ZstdDecompressor().stream_reader(
        build_token_file_bytes(), read_across_frames=True
    ) as stream:
        assert np.frombuffer(stream.read(), "<u4").tolist() == [
            token_id for ids in TOKEN_IDS_BY_DOC.values() for token_id in ids
        ]


def test_corrupt_frame_is_detected_and_other_frames_remain_readable():
    # Deliberately flip one bit in the long document's frame.
    content = bytearray(build_token_file_bytes())
    content[len(content) // 2] ^= 1
    reader = FrameReader(io.BytesIO(content))
    assert reader.doc_ids == list(TOKEN_IDS_BY_DOC)
    assert (reader.ids(0).tolist(), reader.ids(2).tolist()) == ([1, 2], [7])
    with pytest.raises(CorruptFileError):
        reader.ids(1)


@pytest.mark.parametrize("length", [0, 5, -1])
def test_truncated_file_is_rejected(length):
    with pytest.raises(CorruptFileError):
        FrameReader(io.BytesIO(build_token_file_bytes()[:length]))


def test_empty_input_writes_empty_corpus_and_overwrite_is_rejected(
    spark, nothing, encoder, tmp_path
):
    write_token_files(nothing, str(tmp_path / "empty"), encoder)
    assert read(spark, tmp_path / "empty") == []
    with pytest.raises(FileExistsError):
        write_token_files(nothing, str(tmp_path / "empty"), encoder)
