"""Brute-force reference implementations of the operators, for corpora that fit in memory."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

from notchwork.llm.good_turing import FIXED_POINT_SCALE, Discounts


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def ngrams(words: list[str], n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def quality_counts(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(ngrams(words, 3))
    repeated_positions = {
        i + offset
        for i, gram in enumerate(ngrams(words, 3))
        if trigram_counts[gram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(split_words(text, r"[#*$%&|<>]")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def find_benchmark_hits(text: str | None, items: list[tuple], n: int = 10) -> dict:
    def tokenize(raw_text: str | None) -> list[str]:
        return split_words(lower(raw_text), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    get_text_ngrams = cache(lambda length: ngrams(words, length))
    for item_id, item_text in items:
        if length := min(n, len(tokenize(item_text))):
            item_ngrams = set(ngrams(tokenize(item_text), length))
            for start, gram in enumerate(get_text_ngrams(length)):
                if gram in item_ngrams:
                    hit_positions |= set(range(start, start + length))
                    matched_ids.add(item_id)
    sorted_ids = sorted(map(str, matched_ids - {None}))
    return {
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "items": sorted_ids,
        "contaminated": bool(hit_positions),
    }


def shingles(text: str | None, n: int) -> frozenset:
    words = split_words(lower(text))
    return frozenset(ngrams(words, min(n, len(words))) if words else ())


def find_similar_groups(
    texts: list[str | None], n: int, threshold_pct: int
) -> list[set[int]]:
    """Return each text's connected component in the Jaccard similarity graph, as a set of indices."""
    shingle_sets = [shingles(text, n) for text in texts]
    components = [{i} for i in range(len(texts))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            n_common = len(left & right)
            if 100 * n_common >= threshold_pct * (len(left) + len(right) - n_common):
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
    return components


def find_repeated_spans(texts: list[str | None], n: int) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + n]
        for data in encoded
        for start in range(len(data) - n + 1)
    )
    spans = []
    for data in encoded:
        mask = bytearray(len(data))
        for start in range(len(data) - n + 1):
            if window_counts[data[start : start + n]] > 1:
                mask[start : start + n] = b"x" * n
        spans.append([match.span() for match in re.finditer(b"x+", mask)])
    return spans


def remove_spans(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)


def count_greedy_pieces(
    word: str, initial_pieces: set[str], continuation_pieces: set[str]
) -> int:
    n_pieces = 0
    while word:
        matches = [
            piece
            for piece in (continuation_pieces if n_pieces else initial_pieces)
            if word.startswith(piece)
        ]
        if not matches:
            return 0
        word, n_pieces = word[max(map(len, matches)) :], n_pieces + 1
    return n_pieces


class ReferenceKatzModel:
    """An in-memory Katz backoff trigram model. The empty string is the text boundary token."""

    def __init__(self, texts: list[str | None]):
        self.followers = defaultdict(Counter)
        for text in texts:
            for *context, word in self.trigrams(text):
                for start in range(3):
                    self.followers[tuple(context[start:])][word] += 1
        count_of_counts = Counter(
            (len(context), count)
            for context, counts in self.followers.items()
            for count in counts.values()
        )
        self.units = [
            Discounts.estimate(
                [count_of_counts[order, count] for count in range(1, 7)]
            ).units
            for order in range(3)
        ]
        self.left_over = cache(self._left_over)

    @staticmethod
    def trigrams(text: str | None) -> list[tuple]:
        return ngrams(["", "", *split_words(lower(text)), ""], 3)

    def probability(self, context: tuple, word: str) -> float:
        counts = self.followers.get(context, {})
        if word in counts:
            return (
                counts[word]
                - self.units[len(context)][min(counts[word], 6)] / FIXED_POINT_SCALE
            ) / self._total(context)
        if not context:
            return self.left_over((), ())
        backoff_weight = self.left_over(context, context) / self.left_over(
            context, context[1:]
        )
        return backoff_weight * self.probability(context[1:], word)

    def figures(self, text: str | None) -> dict:
        unigram_counts = self.followers[()]
        trigrams = self.trigrams(text)
        counts = [unigram_counts[word] for *_, word in trigrams]
        return {
            "n_tokens": len(counts),
            "n_known": sum(count > 0 for count in counts),
            "train_tokens": self._total(()),
            "base_score": sum(
                math.log10((count + 1) / (self._total(()) + len(unigram_counts) + 1))
                for count in counts
            ),
            "score": sum(
                math.log10(self.probability(trigram[:2], trigram[2]))
                for trigram in trigrams
            ),
        }

    @cache
    def _total(self, context: tuple) -> int:
        return self.followers[context].total()

    def _left_over(self, observed_context: tuple, context: tuple) -> float:
        return 1 - math.fsum(
            self.probability(context, word)
            for word in self.followers.get(observed_context, ())
        )
