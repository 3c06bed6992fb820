"""Pre-tokenization of texts into independently tokenizable pieces, with a per-piece result cache.

A byte-level tokenizer splits its input with a regex and never merges across those boundaries. Most
boundaries can be detected from two adjacent bytes. Splitting there yields roughly words, and a
corpus has few distinct words, so each worker tokenizes a piece once and caches the result.
"""

import os
import string
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waferline.llm.tasks import to_utf8_bytes

CACHE_BYTES = 64 << 20
BYTES_PER_BATCH = 1 << 16
PIECES_PER_BATCH = 8192
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


def tokenizer_path(tokenizer_file: str) -> Path:
    """Return the tokenizer's path, resolving a bare file name against $TOKENIZER_DIR."""
    directory = (
        "" if os.path.dirname(tokenizer_file) else os.environ.get("TOKENIZER_DIR", "")
    )
    return Path(directory, tokenizer_file)


def read_definition(tokenizer_file: str) -> str:
    """Read a tokenizer's JSON file as a string."""
    return tokenizer_path(tokenizer_file).read_text(encoding="utf-8")


def is_plain_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer splits only on the standard regex and literal added tokens."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    has_context_sensitive_tokens = any(
        token.get(option)
        for token in definition["added_tokens"]
        for option in ("lstrip", "rstrip", "single_word")
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or has_context_sensitive_tokens)
        and not (definition.get("normalizer") or definition["model"].get("dropout"))
    )


def build_split_table(definition: dict) -> np.ndarray:
    """Build a lookup table where `table[a, b]` is true if text can be split between bytes a and b.

    There is always a boundary between non-whitespace and following whitespace, and between a letter
    and punctuation, except inside an added token. Text is never split unless the tokenizer is plain
    byte-level.
    """
    table = np.zeros((256, 256), bool)
    if is_plain_byte_level(definition):
        table[np.ix_(range(0x21, 0x100), list(b" \n"))] = True
        table[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = True
    for token in definition["added_tokens"]:
        for pair in pairwise(token["content"].encode()):
            table[pair] = False
    return table


def split_texts(
    texts: pa.Array, split_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all pieces, and the offsets that delimit each text's pieces in it."""
    texts = to_utf8_bytes(texts)
    _, offset_buffer, byte_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(byte_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    is_boundary = np.zeros(len(data) + 1, bool)
    for start in range(0, len(data), BYTES_PER_BATCH):
        window = data[start : start + BYTES_PER_BATCH + 1].astype(np.uint16)
        is_boundary[start + 1 : start + len(window)] = split_table.take(
            window[:-1] << 8 | window[1:]
        )
    after_multibyte = 1 + np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], UNICODE_SPACE_BYTES)]
    ] = False
    is_boundary[offsets] = True

    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
    return pieces, np.searchsorted(boundaries, offsets)


class PieceCache:
    """Memoizes `compute` per piece, evicting the least frequently used above `capacity` bytes."""

    def __init__(
        self,
        compute: Callable[[list[str]], list],
        kind: pa.DataType,
        capacity: int = CACHE_BYTES,
    ) -> None:
        self._compute, self._capacity = compute, capacity
        self._pieces = pa.array([], pa.large_string())
        self._results = pa.array([], kind)
        self._uses = np.zeros(0, np.int32)

    def __call__(self, pieces: pa.Array) -> pa.Array:
        encoded = pieces.dictionary_encode()
        slots = self._slots(encoded.dictionary)
        results = self._results.take(slots).take(encoded.indices)
        while self._pieces.nbytes + self._results.nbytes > self._capacity and len(
            self._uses
        ):
            self._forget_half()
        # The cache is copied as it grows, and the allocator would otherwise retain the old buffers.
        pa.default_memory_pool().release_unused()
        return results

    def _slots(self, distinct_pieces: pa.Array) -> np.ndarray:
        """Return each piece's cache slot, computing and storing the results for cache misses."""
        input_indices = (
            pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        self._uses[hits] += 1
        slots = np.full(len(distinct_pieces), -1)
        slots[input_indices[hits]] = hits

        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._pieces) + np.arange(len(misses))
        new_pieces = distinct_pieces.take(misses)
        new_results = [
            pa.array(
                self._compute(new_pieces[start : start + PIECES_PER_BATCH].to_pylist()),
                self._results.type,
            )
            for start in range(0, len(new_pieces), PIECES_PER_BATCH)
        ]
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._results = pa.concat_arrays([self._results, *new_results])
        self._uses = np.pad(self._uses, (0, len(new_pieces)))
        return slots

    def _forget_half(self) -> None:
        retained_slots = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
        self._pieces, self._results = self._pieces.take(
            retained_slots
        ), self._results.take(retained_slots)
        self._uses = self._uses[retained_slots] // 2
