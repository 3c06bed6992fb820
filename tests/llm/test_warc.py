"""WARC read and write tests using synthetic pages and archives, some deliberately corrupted."""

import base64
import gzip
import hashlib
import tracemalloc
from io import BytesIO

import pytest
from pyspark.errors import PythonException

from tests.comparison import assert_rows_equal, collect_rows
from tests.llm import corpus
from waferline.llm import duckdb_sql, queries
from waferline.llm.warc_format import CorruptArchiveError, format_record, parse_records
from waferline.llm.warc_reader import read_warc
from waferline.llm.warc_writer import ArchiveOptions, write_warc
from waferline.schemas import BIGINT, TEXT, struct
from waferline.sources.tables import create_small_df

PAGES = struct(page_id=BIGINT, url=TEXT, html=TEXT)


def resource(target_uri: str, block: bytes, level: int | None = None) -> bytes:
    return format_record(
        {"WARC-Type": "resource", "WARC-Target-URI": target_uri}, block, level
    )


def expected_page_record(page_id, html, refers_to=None) -> tuple:
    digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
    record_type = "response" if refers_to is None else "revisit"
    return page_id, len(html.encode()), digest, record_type, refers_to


def test_sample_pages_match_sql(spark, sample_dir):
    result = queries.warc_round_trip(spark, sample_dir)
    corpus.assert_matches_corpus_sql(
        result, sample_dir, "pages", duckdb_sql.ARCHIVED_PAGES
    )


def test_edge_case_pages_round_trip_with_revisits_resolved(spark, tmp_path):
    long_text = corpus.generate_text(1, 300_000)
    embedded_warc = "\r\n\r\n" + resource("inner", b"x").decode()
    rows = [
        (1, "http://a.example/", "<p>é</p>"),
        (7, None, "<p>é</p>"),
        (7, None, "<p>é</p>"),
        (None, "http://b.example/\r\nContent-Length: 1\r\n\r\n", "<p>é</p>"),
        (2, "", None),
        (3, "http://c.example/ü", ""),
        (4, "http://d.example/", long_text),
        (5, "http://e.example/", embedded_warc),
        (5, "http://f.example/", embedded_warc),
    ]
    pages = corpus.with_conflicting_columns(create_small_df(spark, rows, PAGES))
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    expected = [
        *[expected_page_record(page_id, "<p>é</p>", 7) for page_id in (1, None)],
        *[expected_page_record(7, "<p>é</p>")] * 2,
        expected_page_record(2, "", 3),
        expected_page_record(3, ""),
        expected_page_record(4, long_text),
        expected_page_record(5, embedded_warc, 5),
        expected_page_record(5, embedded_warc),
    ]
    assert_rows_equal(
        queries.warc_round_trip(spark, str(tmp_path), f"{tmp_path}/my files"), expected
    )


def test_writes_standard_gzip_and_skips_deduplication_for_small_payloads(
    spark, tmp_path
):
    rows = [(i, f"http://x.example/{i}", "ab" * (1 + i % 2)) for i in range(6)]
    options = ArchiveOptions(min_revisit_bytes=3, file_bytes=700)
    pages = create_small_df(spark, rows, PAGES).coalesce(1)
    manifest = collect_rows(write_warc(pages, str(tmp_path), options))
    assert len(manifest) > 1 and sum(count for _, count, _ in manifest) == 6
    content = b"".join(
        gzip.decompress((tmp_path / name).read_bytes()) for name, *_ in manifest
    )
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    assert [
        content.count(b"WARC-Type: " + record_type)
        for record_type in (b"response", b"revisit")
    ] == [4, 2]
    with pytest.raises(FileExistsError):
        write_warc(pages, str(tmp_path))


@pytest.mark.parametrize("split_bytes", [41, 700, 1 << 20])
def test_records_embedded_in_payloads_are_not_read_as_rows(
    spark, tmp_path, split_bytes
):
    expected = []
    for name, level in (("plain.warc", None), ("stored.warc.gz", 0)):
        embedded = b"".join(
            resource("quoted", b"q" * size, level) for size in (0, 90, 5)
        )
        # Without its trailing CRLFs, an embedded record ends where the next top-level one starts.
        blocks = [
            embedded,
            b"",
            embedded[:-4],
            b"WARC/1.1\r\n" * 30,
            embedded * 3,
            b"\x1f\x8b\x08",
        ] * 2
        (tmp_path / name).write_bytes(
            b"".join(resource(name, block, level) for block in blocks)
        )
        expected += [(name, block) for block in blocks]
    records_df = read_warc(spark, str(tmp_path), split_bytes)
    assert_rows_equal(records_df.select("target_uri", "payload"), expected)


def test_parses_header_variants_from_other_writers(spark, tmp_path):
    header = (
        b"WARC/1.0\r\nwarc-type:metadata\r\nNote: one\r\n\ttwo\r\nCONTENT-LENGTH: 2\r\n"
    )
    (tmp_path / "other.warc").write_bytes(header + b"\r\nok\r\n\r\n")
    records_df = read_warc(spark, str(tmp_path)).select(
        "record_type", "headers.note", "payload"
    )
    assert collect_rows(records_df) == [("metadata", "one two", b"ok")]


@pytest.mark.parametrize(
    "tail", [b"junk" + resource("b", b"2"), resource("b", b"22")[:-5]]
)
def test_corrupt_archive_raises_with_byte_offset(spark, tmp_path, tail):
    first_record = resource("a", b"1")
    (tmp_path / "broken.warc").write_bytes(first_record + tail)
    with pytest.raises(
        PythonException, match=f"broken.warc is damaged at byte {len(first_record)}"
    ):
        read_warc(spark, str(tmp_path), split_bytes=100).collect()


@pytest.mark.parametrize("split_bytes", [100, 1 << 20])
def test_corruption_can_be_reported_alongside_valid_records(
    spark, tmp_path, split_bytes
):
    first_record = resource("a", b"1")
    unterminated = resource("b", b"2")[:-4] + b"????"
    truncated = resource("d", resource("quoted", b"q") + b"more")[:-6]
    (tmp_path / "broken.warc").write_bytes(
        first_record + unterminated + resource("c", b"3") + truncated
    )
    (tmp_path / "sound.warc.gz").write_bytes(resource("e", b"5", level=1))
    records_df = read_warc(spark, str(tmp_path), split_bytes, report_damage=True)
    expected = [
        (i * len(first_record), uri, not uri)
        for i, uri in enumerate(["a", None, "c", None])
    ]
    actual = records_df.selectExpr("offset", "target_uri", "damage IS NOT NULL")
    assert_rows_equal(actual, [*expected, (0, "e", False)])


def test_single_member_gzip_archive_is_read_in_bounded_memory():
    member = gzip.compress(resource("a", b"x" * 100_000) * 400, 1)
    tracemalloc.start()
    try:
        sizes = [
            len(block) for _, block in parse_records(BytesIO(member), len(member), True)
        ]
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sizes == [100_000] * 400 and peak < 2_000_000


def test_oversized_content_length_raises_corrupt_archive_error():
    member = gzip.compress(
        b"WARC/1.1\r\nContent-Length: " + b"9" * 18 + b"\r\n\r\nx\r\n\r\n"
    )
    with pytest.raises(CorruptArchiveError):
        list(parse_records(BytesIO(member), len(member), True))


def test_empty_table(spark, tmp_path):
    assert write_warc(create_small_df(spark, [], PAGES), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()
