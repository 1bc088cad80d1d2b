"""A minimal ONNX sentiment model for tests. Its logits are sums of per-word weights."""

from __future__ import annotations

import json
from collections.abc import Mapping
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers, processors

# Deliberately ordered differently from the library's logits.
LABELS = ["positive", "negative", "neutral"]
_FLOAT, _INT64 = 1, 7


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message. Field numbers come from ``onnx.proto``."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_tensor(name: str, values: np.ndarray, elem_type: int) -> bytes:
    return _encode_message(
        *[(1, size) for size in values.shape],
        (2, elem_type),
        (8, name),
        (9, values.tobytes()),
    )


def _encode_value_info(name: str, elem_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, elem_type)))))
    )


def write_word_model(model_dir: Path, word_labels: Mapping[str, str]) -> str:
    """Write a model in which each listed word adds 1 to its label's logit and each window adds 0.5 to neutral."""
    vocabulary = {
        token: index
        for index, token in enumerate(["[PAD]", "[UNK]", "[CLS]", *word_labels])
    }
    tokenizer = Tokenizer(models.WordLevel(vocabulary, "[UNK]"))
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 2)]
    )

    weights = np.zeros((len(vocabulary), len(LABELS)), np.float32)
    weights[vocabulary["[CLS]"], LABELS.index("neutral")] = 0.5
    for word, label in word_labels.items():
        weights[vocabulary[word], LABELS.index(label)] = 1.0

    keepdims_attr = _encode_message((1, "keepdims"), (3, 0), (20, 2))
    graph = _encode_message(
        (
            1,
            _encode_message(
                (1, "weights"), (1, "input_ids"), (2, "per_token"), (4, "Gather")
            ),
        ),
        (
            1,
            _encode_message(
                (1, "per_token"),
                (1, "axes"),
                (2, "logits"),
                (4, "ReduceSum"),
                (5, keepdims_attr),
            ),
        ),
        (2, "word_weights"),
        (5, _encode_tensor("weights", weights, _FLOAT)),
        (5, _encode_tensor("axes", np.array([1], np.int64), _INT64)),
        (11, _encode_value_info("input_ids", _INT64)),
        (11, _encode_value_info("attention_mask", _INT64)),
        (12, _encode_value_info("logits", _FLOAT)),
    )
    model_dir.mkdir(parents=True, exist_ok=True)
    (model_dir / "model.onnx").write_bytes(
        _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))
    )
    (model_dir / "config.json").write_text(
        json.dumps({"id2label": dict(enumerate(LABELS))})
    )
    tokenizer.save(str(model_dir / "tokenizer.json"))
    return str(model_dir)
