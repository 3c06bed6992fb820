"""Stylometric text features that need no word lists and therefore work across many languages."""

import math
import string
from collections import Counter
from itertools import pairwise
from operator import eq

import numpy as np
import pyarrow as pa

from waferline.llm.tasks import to_utf8_bytes

CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "line_breaks": b"\n",
    "full_stops": b".",
    "commas": b",",
    "exclamations": b"!?",
    "symbols": b"#*$%&|<>",
    "punctuation": string.punctuation.encode(),
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
CLASS_MEMBERS = np.array(
    [
        [byte in members for byte in range(256)]
        for members in CHARACTER_CLASSES.values()
    ],
    float,
)
FEATURES = (
    *CHARACTER_CLASSES,
    "log_words",
    "mean_word_length",
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_word_pairs",
    "repeated_lines",
)
SHORT_WORD_BYTES = 3


def feature_matrix(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text, without truncation. Null or empty texts give zeros."""
    rows = [_extract_features(text.as_py()) for text in to_utf8_bytes(texts)]
    return np.array(rows, float).reshape(len(texts), len(FEATURES))


def _extract_features(text: bytes) -> list[float]:
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.lower().split()
    word_count = max(1, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    frequencies = Counter(words)
    repeated_bigrams = max(0, len(words) - 1) - len(set(pairwise(words)))
    lines = [line for line in text.splitlines() if line.strip()]
    return [
        *(CLASS_MEMBERS @ byte_counts / max(1, len(text))).tolist(),
        math.log1p(len(words)),
        lengths.sum() / word_count,
        np.count_nonzero(lengths <= SHORT_WORD_BYTES) / word_count,
        len(frequencies) / word_count,
        max(frequencies.values(), default=0) / word_count,
        sum(map(eq, words, words[1:])) / word_count,
        repeated_bigrams / word_count,
        (len(lines) - len(set(lines))) / max(1, len(lines)),
    ]
