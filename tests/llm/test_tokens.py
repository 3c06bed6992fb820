"""Check token counts and token files against the tokenizers library run on unsplit texts."""

from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.comparison import assert_rows_equal, collect_rows
from tests.llm import corpus
from tests.llm.corpus import make_doc, documents
from waferline.llm import queries, token_files
from waferline.llm.pieces import PieceCache, read_definition, tokenizer_path
from waferline.llm.queries import TOKENIZER
from waferline.llm.tasks import text_slices
from waferline.llm.token_counts import (
    BpeMerges,
    SentencePieceCounter,
    TokenCounter,
    count_tokens,
)
from waferline.llm.token_files import Encoder, read_token_files, write_token_files
from waferline.llm.token_shards import TokenShard

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u202f\u205f\u3000\u200b",
    *"'.,!<|>aZ7éß中😀\u0301",
    *["  ", "\n\n", "the", "'s", "'ll", "<|endoftext|>", "<|endoftext", "aaaaaaa"],
    *[" " * 19, "\u2581", "<s>", "<0x41>", "\x00"],
]
EDGE_CASE_TEXT = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)

tokenizer = cache(corpus.library_tokenizer)


@cache
def worker_side() -> tuple[TokenCounter, Encoder]:
    definition = read_definition(TOKENIZER)
    return TokenCounter(definition), Encoder(definition, end_id=0)


@cache
def ids_of(text: str | None, name: str = TOKENIZER) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def piece_model() -> tuple[SentencePieceCounter, SentencePieceProcessor]:
    model_bytes = tokenizer_path(SENTENCEPIECE_MODEL).read_bytes()
    return SentencePieceCounter(model_bytes), SentencePieceProcessor(
        model_proto=model_bytes
    )


def serialize_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_token_counts(rows: list[tuple], limit: int) -> list[tuple]:
    sizes = [
        (row[0], len((row[1] or "").encode()), len(ids_of(row[1]))) for row in rows
    ]
    return [(*record, record[2] > limit) for record in sizes]


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert BpeMerges([(b"b", b"c"), (b"a", b"b"), (b"ab", b"c")]).length_of(b"abc") == 2
    assert (
        BpeMerges([(b"a", b"a"), (b"a", b"b"), (b"aa", b"ab")]).length_of(b"aaab") == 1
    )
    assert BpeMerges([]).length_of(b"") == 0


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | EDGE_CASE_TEXT, min_size=1, max_size=6))
def test_pretokenization_preserves_token_counts_and_ids(texts):
    counter, encoder = worker_side()
    array = pa.array(["skipped", *texts], pa.string())[1:]
    assert counter.count(array).tolist() == [len(ids_of(text)) for text in texts]
    (encoded,) = encoder.encode(pa.array(range(len(texts))), array)
    assert encoded.ids.tolist() == [
        token for text in texts for token in [*ids_of(text), 0]
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | EDGE_CASE_TEXT, min_size=1, max_size=6))
def test_sentencepiece_counter_matches_library(texts):
    counter, processor = piece_model()
    expected = [len(processor.encode(text or "")) for text in texts]
    assert counter.count(pa.array(texts, pa.string())).tolist() == expected


def test_token_counts_match_library_for_code_points_through_cyrillic():
    texts = [f"a{chr(code)}b {chr(code)}{chr(code)}" for code in range(0x530)]
    assert worker_side()[0].count(pa.array(texts)).tolist() == [
        len(ids_of(text)) for text in texts
    ]


def test_piece_cache_evicts_rare_pieces_and_returns_correct_values():
    cache_misses = []
    piece_cache = PieceCache(
        lambda uncached: cache_misses.extend(uncached) or list(map(len, uncached)),
        pa.int32(),
        capacity=900,
    )
    for batch in range(40):
        pieces = [*[f"rare {batch} {i}" for i in range(10)], "common", "common"]
        assert piece_cache(pa.array(pieces, pa.large_string())).to_pylist() == list(
            map(len, pieces)
        )
    piece_cache(pa.array(["rare 20 5"], pa.large_string()))
    assert cache_misses.count("common") == 1 and cache_misses.count("rare 20 5") == 2


def test_slices_cover_all_texts_once():
    texts = pa.array(["abc", None, "x" * 50, "", "de", "fgh", "ijklm"])
    batches = [
        texts[text_slice].to_pylist() for text_slice in text_slices(texts, size=5)
    ]
    assert len(batches) > 2 and sum(batches, []) == texts.to_pylist()
    assert list(text_slices(texts[:0])) == []


def test_token_counts_for_sample_documents(spark, sample_dir):
    expected = reference_token_counts(
        corpus.read_sample_rows(sample_dir, "documents"), 1024
    )
    assert_rows_equal(queries.token_counts(spark, sample_dir), expected)


def test_token_counts_for_edge_case_documents(spark):
    rows = corpus.make_edge_case_docs()
    docs = corpus.with_conflicting_columns(documents(spark, rows))
    assert_rows_equal(
        count_tokens(docs, TOKENIZER, limit=1), reference_token_counts(rows, 1)
    )


def test_sentencepiece_counts_for_sample_and_edge_case_documents(spark, sample_dir):
    rows = [
        *corpus.make_edge_case_docs(),
        *corpus.read_sample_rows(sample_dir, "documents"),
    ]
    counts_df = count_tokens(documents(spark, rows), SENTENCEPIECE_MODEL, limit=1)
    expected = [(row[0], len(piece_model()[1].encode(row[1] or ""))) for row in rows]
    assert_rows_equal(counts_df.select("doc_id", "n_tokens"), expected)


def test_count_tokens_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), "word_bpe_49k.json", limit=1)


def test_sample_documents_round_trip_through_token_files(spark, sample_dir):
    expected, offset = [], 0
    for doc_id, text, *_ in sorted(corpus.read_sample_rows(sample_dir, "documents")):
        ids = [*ids_of(text), 0]
        expected.append((doc_id, offset, len(ids), crc32(serialize_token_ids(ids))))
        offset += len(ids)
    assert_rows_equal(queries.token_file_round_trip(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("name", "end_id"), [(TOKENIZER, 0), ("word_bpe_49k.json", 70_000)]
)
def test_edge_case_documents_round_trip_in_doc_id_order(spark, tmp_path, name, end_id):
    rows = [
        *corpus.make_edge_case_docs(),
        make_doc(20, "!"),
        make_doc(21, corpus.generate_text(21, 150_000)),
    ]
    docs = corpus.with_conflicting_columns(documents(spark, rows))
    write_token_files(
        docs, str(tmp_path), name, end_id=end_id, sequence_length=100, shards=2
    )
    stored = sorted(
        collect_rows(read_token_files(spark, str(tmp_path))), key=lambda row: row[1]
    )

    expected = [
        (row[0], serialize_token_ids([*ids_of(row[1], name), end_id])) for row in rows
    ]
    assert_rows_equal([(doc_id, ids) for doc_id, _, _, ids in stored], expected)
    non_null_ids = sorted(row[0] for row in rows if row[0] is not None)
    assert [row[0] for row in stored] == [*non_null_ids, None, None]
    assert [row[1] for row in stored] == [
        0,
        *np.cumsum([row[2] for row in stored[:-1]]),
    ]


def test_memory_mapped_shard_supports_zero_copy_random_access(spark, tmp_path):
    rows = [
        make_doc(doc_id, corpus.generate_text(doc_id % 7, 900)) for doc_id in range(300)
    ]
    manifest = write_token_files(
        documents(spark, rows),
        str(tmp_path),
        TOKENIZER,
        end_id=0,
        sequence_length=64,
        shards=1,
    )
    token_stream = [token for row in rows for token in [*ids_of(row[1]), 0]]
    (entry,) = corpus.records(manifest)
    shard = TokenShard(pa.memory_map(str(tmp_path / entry["file"])))
    assert len(shard) == entry["n_sequences"] == -(-len(token_stream) // 64) > 8192

    allocated = pa.total_allocated_bytes()
    sequences = {index: shard[index] for index in (len(shard) - 1, 0, 8191, 8192, 77)}
    assert pa.total_allocated_bytes() <= allocated
    for index, sequence in sequences.items():
        expected_ids = token_stream[index * 64 :][:64]
        assert not sequence.input_ids.flags.owndata
        assert sequence.input_ids.tolist() == expected_ids + [0] * (
            64 - len(expected_ids)
        )
        assert sequence.attention_mask.to_pylist() == [
            i < len(expected_ids) for i in range(64)
        ]
    assert shard[-1].doc_ids.to_pylist() == [299]
    with pytest.raises(IndexError):
        shard[len(shard)]


def test_empty_tables(spark, tmp_path):
    assert count_tokens(documents(spark, []), TOKENIZER, limit=1).isEmpty()
    write_token_files(documents(spark, []), str(tmp_path), TOKENIZER, end_id=0)
    assert token_files.read_manifest(spark, str(tmp_path)).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
