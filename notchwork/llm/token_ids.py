"""Token ids of whole texts from a ``tokenizers`` file, several times faster than encoding each text.

A tokenizer never merges across the borders that its pre-tokenizer draws, and a corpus repeats its words. So
texts are cut at such borders, only the words not seen before go to the tokenizer, and the ids of the rest
are copied.
"""

from __future__ import annotations

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from notchwork.llm.arrays import borders, from_byte_buffer, hash_values, to_byte_buffer

ID_TYPE = np.dtype("<u4")
MAX_REMEMBERED_BYTES = 64 * 2**20

# The results of a small call stay in the processor's cache.
_WORDS_PER_CALL = 50
# UTF-8 lead bytes of the white space characters beyond ASCII.
_MAY_BEGIN_SPACE = b"\xc2\xe1\xe2\xe3"
# A text with every kind of border at which texts are cut.
_PROBE = " One,  two.\n\nIt's 3.5 e.g., x... <a>\tété \u00a0so \r\n done. "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class Encoder:
    """Encodes texts without special tokens and appends ``end_id`` to each.

    The file is read where the encoder is made. Broadcast the encoder: executors then need no copy of the
    file, and each worker remembers its words from one task to the next. A tokenizer that looks across
    words, as a probe text shows, is given whole texts instead.
    """

    def __init__(self, path: str, end_id: int):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.end_id = end_id
        self.largest_id = max(end_id, *self._tokenizer.get_vocab().values())
        self._memory = _WordCache()
        # White space ahead of a special token is encoded as if the text ended there, so it is not cut.
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._no_word_starts = {
            *_MAY_BEGIN_SPACE,
            *(token.content.encode()[0] for token in added),
        }
        probe = pa.array([_PROBE])
        self._splits_words = self._by_word(probe).equals(self._directly(probe))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts without nulls, end to end, and how many each text has."""
        data, edges = to_byte_buffer(
            self._by_word(texts) if self._splits_words else self._directly(texts)
        )
        edges = edges // ID_TYPE.itemsize
        return np.insert(data.view(ID_TYPE), edges[1:], self.end_id), np.diff(edges) + 1

    def _directly(self, texts: pa.Array) -> pa.Array:
        # A task has one core; left alone, the tokenizer would start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        strings = texts.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        ids, lengths = [np.empty(0, ID_TYPE)], []
        for start in range(0, len(strings), _WORDS_PER_CALL):
            batch = strings[start : start + _WORDS_PER_CALL].tolist()
            lists = [
                each.ids
                for each in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(lists), ID_TYPE))
            lengths += map(len, lists)
        return from_byte_buffer(
            np.concatenate(ids), borders(lengths) * ID_TYPE.itemsize
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        data, text_edges = to_byte_buffer(texts)
        is_edge = _find_word_boundaries(data, self._no_word_starts)
        # What follows a text's last byte belongs to the next text.
        is_edge[text_edges - 1] = False
        is_edge[text_edges] = True
        word_edges = np.flatnonzero(is_edge)
        coded = from_byte_buffer(data, word_edges).dictionary_encode()
        ids, id_edges = to_byte_buffer(
            self._ids_of(coded.dictionary).take(coded.indices)
        )
        return from_byte_buffer(ids, id_edges[np.searchsorted(word_edges, text_edges)])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        hashes = hash_values(words)
        places = self._memory.find(words, hashes)
        unknown = np.flatnonzero(places < 0)
        new = words.take(unknown)
        places[unknown] = self._memory.add(new, hashes[unknown], self._directly(new))
        ids = self._memory.ids.take(places)
        self._memory.trim()
        return ids


class _WordCache:
    """Words and their ids in the order in which they were first seen, with a sorted index of their hashes."""

    def __init__(self) -> None:
        self._words = self.ids = pa.array([b""], pa.large_binary())
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int64)

    def find(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Each word's place, or -1."""
        places = self._places[np.searchsorted(self._hashes, hashes)]
        return np.where(pc.equal(self._words.take(places), words), places, -1)

    def add(self, words: pa.Array, hashes: np.ndarray, ids: pa.Array) -> np.ndarray:
        places = len(self._words) + np.arange(len(words))
        order = np.argsort(hashes)
        at = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, at, hashes[order])
        self._places = np.insert(self._places, at, places[order])
        self._words, self.ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays([self.ids, ids])
        return places

    def trim(self) -> None:
        """Common words turn up first, so the later ones are those to forget."""
        while self._words.nbytes + self.ids.nbytes > MAX_REMEMBERED_BYTES:
            n_kept = len(self._words) * 3 // 4
            is_kept = self._places < n_kept
            self._words, self.ids = self._words[:n_kept], self.ids[:n_kept]
            self._hashes, self._places = self._hashes[is_kept], self._places[is_kept]


def _find_word_boundaries(data: np.ndarray, no_word_starts: set[int]) -> np.ndarray:
    """Where to cut: before the last white space ahead of a word, and before a comma or full stop after a letter."""
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_visible = data > ord(" ")
    for lead in no_word_starts:
        is_visible &= data != lead
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_stop = (data == ord(",")) | (data == ord("."))
    is_edge = np.zeros(len(data) + 1, bool)
    is_edge[:-2] = is_space[:-1] & is_visible[1:]
    is_edge[1:-1] |= is_letter[:-1] & is_stop[1:]
    return is_edge
