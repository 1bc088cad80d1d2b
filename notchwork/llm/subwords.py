"""Executor-side feature hashing and embeddings for words, word bigrams and character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from notchwork.llm.arrays import (
    borders,
    changes,
    chunks,
    hash_values,
    splitmix64,
    concat_ranges,
    to_byte_buffer,
    split_words,
)

WEIGHT_DTYPE = np.dtype("<f4")

_TEXT_BATCH_BYTES = 2**20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_START_OF_TEXT = 1
_END_OF_TEXT = 0


@dataclass(frozen=True)
class FeatureBags:
    """The hashed features of a batch of texts, stored as bucket indices.

    Each word contributes itself, the character n-grams of its space-padded form, and its bigram with the previous word.
    Each text also has an end-of-text feature, which keeps its bag non-empty and has more weight in short texts.
    Word-level features are stored once per distinct word, at the offsets in ``word_edges``.
    """

    word_features: np.ndarray
    word_edges: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    text_edges: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, gram_lengths: tuple[int, ...], bucket_bits: int
    ) -> FeatureBags:
        """Extract features from non-null texts. Case and punctuation are kept as they are strong quality signals."""

        def to_buckets(hashes: np.ndarray) -> np.ndarray:
            return ((hashes * _HASH_MULTIPLIER) >> np.uint64(64 - bucket_bits)).astype(
                np.int32
            )

        words = split_words(texts)
        word_hashes = hash_values(words.distinct)
        text_offsets = borders(words.per_text)
        code_points, char_offsets = _to_padded_code_points(words.distinct)

        # One row per character: the n-grams that start there, plus the word itself in the first row of each word.
        feature_table = np.full((len(code_points), len(gram_lengths) + 1), -1, np.int32)
        feature_table[char_offsets[:-1], -1] = to_buckets(word_hashes)
        chars_remaining = np.repeat(
            char_offsets[1:], np.diff(char_offsets)
        ) - np.arange(len(code_points))
        ngram_hashes = np.ones(len(code_points), np.uint64)
        for length in range(1, max(gram_lengths) + 1):
            ngram_hashes = ngram_hashes * _HASH_MULTIPLIER + np.roll(
                code_points, 1 - length
            )
            if length in gram_lengths:
                feature_table[:, gram_lengths.index(length)] = np.where(
                    chars_remaining >= length, to_buckets(ngram_hashes), -1
                )
        is_feature = feature_table >= 0

        # A bigram is hashed by the difference of its word hashes, so all doubled words map to the same feature.
        token_hashes = word_hashes[words.codes]
        previous_hashes = np.roll(token_hashes, 1)
        previous_hashes[text_offsets[:-1][words.per_text > 0]] = _START_OF_TEXT
        word_offsets = borders(is_feature.sum(axis=1))[char_offsets]
        return cls(
            feature_table[is_feature],
            word_offsets,
            words.codes,
            to_buckets(splitmix64(token_hashes - previous_hashes)),
            text_offsets,
        )

    def means(self, values: np.ndarray) -> np.ndarray:
        """Return, for each text, the mean of the rows of ``values`` indexed by its features."""
        counts = (
            _segment_sums(np.diff(self.word_edges)[self.words] + 1, self.text_edges) + 1
        )
        totals = [
            _segment_sums(
                _segment_sums(column[self.word_features], self.word_edges)[self.words]
                + column[self.pairs],
                self.text_edges,
            )
            + column[_END_OF_TEXT]
            for column in np.ascontiguousarray(values.T)
        ]
        return np.column_stack(totals) / counts[:, None]

    def shares(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct buckets and their relative frequencies."""
        features_per_word = np.diff(self.word_edges)
        for start, end in zip(self.text_edges[:-1], self.text_edges[1:], strict=True):
            words = self.words[start:end]
            word_features = self.word_features[
                concat_ranges(self.word_edges[words], features_per_word[words])
            ]
            features = np.sort(
                np.concatenate(
                    [word_features, self.pairs[start:end], np.int32([_END_OF_TEXT])]
                )
            )
            group_starts = np.flatnonzero(changes(features))
            yield features[group_starts], (
                np.diff(group_starts, append=len(features)) / len(features)
            ).astype(np.float32)


@dataclass(frozen=True)
class EmbeddingConfig:
    """Defines ``2**bucket_bits`` embeddings of size ``dimensions`` for words, bigrams and ``gram_lengths`` n-grams."""

    n_classes: int = 2
    dimensions: int = 8
    bucket_bits: int = 18
    gram_lengths: tuple[int, ...] = (2, 3, 4)

    def bags(self, texts: pa.Array) -> Iterator[FeatureBags]:
        for chunk in chunks(texts, _TEXT_BATCH_BYTES):
            yield FeatureBags.of(texts[chunk], self.gram_lengths, self.bucket_bits)


@dataclass(frozen=True)
class Embeddings:
    """Model parameters. ``weights`` has one row per bucket (``vectors``), then one per class (the ``output`` layer)."""

    shape: EmbeddingConfig
    weights: np.ndarray

    @classmethod
    def untrained(cls, embedding_config: EmbeddingConfig, seed: int) -> Embeddings:
        """Create a model with zero embeddings, so unseen features contribute nothing and classes start equally likely."""
        weights = np.zeros(
            (
                2**embedding_config.bucket_bits + embedding_config.n_classes,
                embedding_config.dimensions,
            ),
            WEIGHT_DTYPE,
        )
        output_weights = np.random.default_rng(seed).standard_normal(
            (embedding_config.n_classes, embedding_config.dimensions)
        )
        weights[-embedding_config.n_classes :] = output_weights / np.linalg.norm(
            output_weights, axis=1, keepdims=True
        )
        return cls(embedding_config, weights)

    @property
    def vectors(self) -> np.ndarray:
        return self.weights[: -self.shape.n_classes]

    @property
    def output(self) -> np.ndarray:
        return self.weights[-self.shape.n_classes :]

    def logits_per_bucket(self) -> np.ndarray:
        """Precompute each bucket's logits. The output layer is linear, so it can be applied before averaging."""
        return np.einsum("bd,cd->bc", self.vectors, self.output)

    def step(
        self,
        buckets: np.ndarray,
        frequencies: np.ndarray,
        label: int,
        learning_rate: float,
    ) -> None:
        """Apply one in-place SGD update on the cross-entropy loss of a single example.

        The embedding update is scaled so that the mean embedding moves equally far for long and short texts.
        """
        vectors = self.vectors.take(buckets, axis=0)
        output = self.output
        mean = np.einsum("f,fd->d", frequencies, vectors)
        error = softmax(output @ mean)
        error[label] -= 1
        vectors -= np.outer(
            frequencies * (learning_rate / np.square(frequencies).sum()), error @ output
        )
        self.vectors[buckets] = vectors
        output -= learning_rate / (1 + mean @ mean) * np.outer(error, mean)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _to_padded_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides and return the concatenated code points and the word offsets."""
    padded = pc.binary_join_element_wise(b" ", words.cast(pa.binary()), b" ", b"")
    text = to_byte_buffer(padded)[0].tobytes().decode(errors="replace")
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return code_points, np.append(
        np.flatnonzero(code_points == ord(" "))[::2], len(code_points)
    )


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. Each segment is summed separately, so its neighbours cannot affect it."""
    sums = np.zeros(len(offsets) - 1)
    has_values = np.diff(offsets) > 0
    sums[has_values] = np.add.reduceat(values.astype(float), offsets[:-1][has_values])
    return sums
