"""Count byte-pair encoding (BPE) tokens without materializing them.

Each word starts as a linked list with one symbol per byte or character. A heap yields the adjacent
pair with the lowest merge rank, and each merge decrements the count. Token ids are never looked up.
"""

import json
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from heapq import heapify, heappop, heappush
from typing import AnyStr

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers.pre_tokenizers import ByteLevel

from waferline.llm.pieces import (
    PieceCache,
    split_texts,
    build_split_table,
    is_plain_byte_level,
    read_definition,
    tokenizer_path,
)
from waferline.llm.rows import as_id, as_text
from waferline.llm.tasks import cache_per_worker, text_slices

# Byte-level vocabularies map bytes to Latin-1 characters, except these, which map to U+0100 and up.
NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
CODEPOINT_TO_BYTE = dict(enumerate(NON_PRINTABLE_BYTES, 0x100))
# All current Unicode versions classify letters identically up to the end of the Cyrillic block.
LAST_STABLE_LETTER = "\u04ff"
UNSUPPORTED_OPTIONS = (
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
# SentencePiece encodes a space as U+2581, and each word includes its leading spaces.
SENTENCEPIECE_WORD_PATTERN = re.compile("\u2581*[^\u2581]+|\u2581+")


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int) -> DataFrame:
    """Return doc_id, n_bytes, n_tokens and over_limit (n_tokens > `limit`) for each row of `docs`.

    Null and empty texts have zero bytes and tokens; long texts are not truncated. Rows with a
    null or duplicate doc_id are preserved. Other columns are ignored, and empty input returns
    an empty result.
    """
    counts = docs.select(
        as_id("doc_id"),
        F.octet_length(as_text("text")).cast("bigint").alias("n_bytes"),
        token_count(docs.sparkSession, F.col("text"), tokenizer_file).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Return the number of BPE tokens in `text`, treating null as empty.

    With a byte-level `.json` tokenizer, the string of an added token, such as an end-of-text
    marker, counts as one token. A SentencePiece `.model` with byte fallback treats it as plain text.
    Other tokenizer types are rejected.
    """
    counter_cls = (
        SentencePieceCounter if tokenizer_file.endswith(".model") else TokenCounter
    )
    get_counter = cache_per_worker(
        spark, counter_cls, counter_cls.checked_source(tokenizer_file)
    )

    @F.arrow_udf("bigint")
    def byte_pair_count(texts: pa.Array) -> pa.Array:
        return pa.array(get_counter().count(texts))

    return byte_pair_count(text.cast("string"))


class BpeMerges:
    """BPE merge rules, applied in order of `ranks`, or in list order by default.

    Symbols in `alphabet` are assigned ids in order, then longer strings by first appearance. Each
    left symbol has a small lookup table that maps right symbols to their merge rank.
    """

    def __init__(
        self,
        pairs: Iterable[tuple[AnyStr, AnyStr]],
        ranks: Sequence[int] = (),
        alphabet: Sequence[AnyStr] = SINGLE_BYTES,
    ) -> None:
        symbol_ids = {symbol: symbol_id for symbol_id, symbol in enumerate(alphabet)}
        merges = [
            [
                symbol_ids.setdefault(part, len(symbol_ids))
                for part in (left, right, left + right)
            ]
            for left, right in pairs
        ]
        # The last table stays empty so that the sentinel symbol -1 never merges.
        self._ranks: list[dict[int, int]] = [{} for _ in range(len(symbol_ids) + 1)]
        # Merged symbols are looked up by rank, or by pair when several pairs share a rank.
        self._products: list[int | None] = [None] * (
            max(ranks, default=len(merges)) + 1
        )
        self._tied_products: dict[tuple[int, int], int] = {}
        rank_counts = Counter(ranks)
        for rank, (left, right, merged) in zip(
            ranks or range(len(merges)), merges, strict=True
        ):
            self._ranks[left][right] = rank
            if rank_counts[rank] > 1:
                self._tied_products[left, right] = merged
            else:
                self._products[rank] = merged

    def length_of(self, word: Sequence[int]) -> int:
        """Return the number of symbols left after all merges. Rank ties merge leftmost first."""
        ranks = self._ranks
        merged_by_rank = self._products
        count = size = len(word)
        # Heap entries are encoded as rank * size + position, which compares faster than a tuple.
        initial_ranks = map(dict.get, map(ranks.__getitem__, word), word[1:])
        heap = [
            rank * size + pos
            for pos, rank in enumerate(initial_ranks)
            if rank is not None
        ]
        heapify(heap)
        symbols = [*word, -1]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        while heap:
            entry = heappop(heap)
            pos, rank = entry % size, entry // size
            adjacent_pos = next_pos[pos]
            if ranks[symbols[pos]].get(symbols[adjacent_pos]) != rank:
                continue
            merged = (
                merged_by_rank[rank]
                or self._tied_products[symbols[pos], symbols[adjacent_pos]]
            )
            symbols[pos], symbols[adjacent_pos] = merged, -1
            count -= 1
            left = prev_pos[pos]
            right = next_pos[pos] = next_pos[adjacent_pos]
            prev_pos[right] = pos
            if (rank := ranks[symbols[left]].get(merged)) is not None:
                heappush(heap, rank * size + left)
            if (rank := ranks[merged].get(symbols[right])) is not None:
                heappush(heap, rank * size + pos)
        return count


class TokenCounter:
    """Per-worker byte-level BPE token counter for Arrow text arrays."""

    def __init__(self, source: str) -> None:
        definition = json.loads(source)
        merges = definition["model"]["merges"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._length_of = BpeMerges(
            tuple(map(_token_to_bytes, pair)) for pair in pairs
        ).length_of
        added_tokens = sorted(
            (token["content"] for token in definition["added_tokens"]), key=len
        )
        self._added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self._cuts = build_split_table(definition)
        self._memo = PieceCache(
            lambda pieces: list(map(self._count_piece, pieces)), pa.int32()
        )

    @staticmethod
    def checked_source(tokenizer_file: str) -> str:
        source = read_definition(tokenizer_file)
        definition = json.loads(source)
        model = definition["model"]
        is_plain_bpe = "merges" in model and not any(
            map(model.get, UNSUPPORTED_OPTIONS)
        )
        if not (is_plain_bpe and is_plain_byte_level(definition)):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer"
            )
        return source

    def count(self, texts: pa.Array) -> np.ndarray:
        counts = np.zeros(len(texts), np.int64)
        for chunk in text_slices(texts):
            pieces, offsets = split_texts(texts[chunk], self._cuts)
            counts[chunk] = _segment_sums(self._memo(pieces), offsets)
        return counts

    def _count_piece(self, piece: str) -> int:
        if piece.removeprefix(" ").isalpha() and max(piece) <= LAST_STABLE_LETTER:
            return self._length_of(piece.encode())
        segments = self._added.split(piece)
        words = [
            word
            for text in segments
            for word, _ in self._splitter.pre_tokenize_str(text)
        ]
        return (
            len(segments) - 1 + sum(map(self._length_of, map(_token_to_bytes, words)))
        )


class SentencePieceCounter:
    """Per-worker SentencePiece token counter. Counting uses the library only for normalisation.

    Two symbols merge if their concatenation is in the vocabulary, highest score first.
    Out-of-vocabulary characters never merge and count as one token per UTF-8 byte.
    """

    def __init__(self, source: bytes) -> None:
        model = self._model = SentencePieceProcessor(model_proto=source)
        scores = self._scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in range(len(model))
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        }
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        splits = (
            (piece[:pos], piece[pos:])
            for piece in scores
            for pos in range(1, len(piece))
        )
        pairs = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        ranks = [rank_by_score[scores[left + right]] for left, right in pairs]
        alphabet = [piece for piece in scores if len(piece) == 1]
        self._symbols = {char: symbol_id for symbol_id, char in enumerate(alphabet)}
        self._length_of = BpeMerges(pairs, ranks, alphabet).length_of
        self._memo = PieceCache(
            lambda words: list(map(self._count_word, words)), pa.int32()
        )

    @classmethod
    def checked_source(cls, tokenizer_file: str) -> bytes:
        """Read the model, validating that no piece spans words and that counts match the library's."""
        source = tokenizer_path(tokenizer_file).read_bytes()
        counter = cls(source)
        model = counter._model
        pieces = list(counter._scores)
        expected = [len(ids) for ids in model.encode(pieces, num_threads=1)]
        if not (
            model.is_byte(model.piece_to_id("<0x00>"))
            and all(map(SENTENCEPIECE_WORD_PATTERN.fullmatch, pieces))
            and counter.count(pa.array(pieces)).tolist() == expected
        ):
            raise ValueError(
                f"{tokenizer_file} is not a plain BPE model with byte fallback"
            )
        return source

    def count(self, texts: pa.Array) -> np.ndarray:
        counts = np.zeros(len(texts), np.int64)
        for chunk in text_slices(texts):
            normalized = map(
                self._model.normalize, texts[chunk].fill_null("").to_pylist()
            )
            words = pa.array(
                map(SENTENCEPIECE_WORD_PATTERN.findall, normalized),
                pa.large_list(pa.large_string()),
            )
            counts[chunk] = _segment_sums(
                self._memo(words.flatten()), words.offsets.to_numpy()
            )
        return counts

    def _count_word(self, word: str) -> int:
        unknown_chars = "".join(char for char in word if char not in self._symbols)
        symbols = [self._symbols.get(char, -1) for char in word]
        return (
            self._length_of(symbols) - len(unknown_chars) + len(unknown_chars.encode())
        )


def _segment_sums(values: pa.Array, offsets: np.ndarray) -> np.ndarray:
    prefix_sums = np.cumsum(values.to_numpy(), dtype=np.int64)
    return np.diff(np.pad(prefix_sums, (1, 0))[offsets])


def _token_to_bytes(spelling: str) -> bytes:
    return spelling.translate(CODEPOINT_TO_BYTE).encode("latin-1")
