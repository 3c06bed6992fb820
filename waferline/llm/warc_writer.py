"""Write web pages to WARC archives, deduplicating identical payloads."""

import re
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waferline.llm.rows import as_id, as_text
from waferline.llm.tasks import Batches, iter_records
from waferline.llm.warc_format import format_record
from waferline.scratch import materialize
from waferline.sources import files
from waferline.sources.store import Store, atomic_output

PAGE_ID_FIELD = "Page-ID"
UNKNOWN_URI = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
# Base-32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


@dataclass(frozen=True)
class ArchiveOptions:
    """Options for writing WARC archives.

    Payloads smaller than `min_revisit_bytes` are never deduplicated. Set `gzip_level` to None to
    disable compression.
    """

    min_revisit_bytes: int = 0
    gzip_level: int | None = 3
    file_bytes: int = 1 << 30
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC)


def write_warc(
    pages: DataFrame, folder: str, options: ArchiveOptions = ArchiveOptions()
) -> DataFrame:
    """Write one record per (page_id, url, html) row to the empty `folder`; return the file list.

    Among pages with identical payloads, the one with the highest page_id is written as a response
    and the rest as revisits. A null page_id sorts lowest, and ties are broken by url. Duplicate
    rows produce duplicate records.

    Null html becomes an empty payload, and long html is not truncated. A null url becomes
    about:blank; spaces and control characters in URLs are percent-encoded. Other columns are
    ignored, and empty input produces no files.
    """
    spark = pages.sparkSession
    uri = files.create_output_dir(spark, folder)
    payload = as_text("html").cast("binary")
    # Deduplicate on SHA-256 because SHA-1 collisions can be crafted.
    captures = pages.select(
        F.struct(as_id("page_id"), as_text("url")).alias("page"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
        payload.alias("payload"),
    )
    # List only duplicated payloads, so the join avoids shuffling the pages when there are few.
    originals = materialize(
        captures.filter(F.length("payload") >= options.min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    is_revisit = F.col("original") != F.col("page")
    records = captures.join(originals, "content", "left").select(
        "page",
        "content",
        F.when(is_revisit, F.col("original")).alias("original"),
        F.length("payload").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("stored"),
    )
    write = partial(_write_partition, Store.of(spark, uri), uri, options)
    return materialize(
        records.mapInArrow(write, "file string, n_pages bigint, n_bytes bigint")
    )


def sha1_base32(data: Column) -> Column:
    """Return the base-32 SHA-1 digest used in WARC. Ten hex digits map to eight base-32 digits."""
    hex_groups = F.regexp_extract_all(F.sha1(data), F.lit(".{10}"), 0)
    base32_groups = F.transform(
        hex_groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")
    )
    return F.translate(F.array_join(base32_groups, ""), CONV_DIGITS, BASE32_DIGITS)


def _write_partition(
    store: Store, folder: str, options: ArchiveOptions, batches: Batches
) -> Batches:
    """Write WARC files, named by partition ID so that a retried task overwrites its own output."""
    fs, root = store.locate(folder)
    partition_id = TaskContext.get().partitionId()
    suffix = "warc" if options.gzip_level is None else "warc.gz"
    date = options.captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = iter_records(batches)
    for file_index, first_capture in enumerate(captures):
        file_name = f"pages-{partition_id:06d}-{file_index:04d}.{suffix}"
        with atomic_output(fs, f"{root}/{file_name}") as sink:
            n_pages, n_bytes = 0, sink.write(
                format_record(
                    *_build_warcinfo_record(file_name, date), options.gzip_level
                )
            )
            for capture in chain([first_capture], captures):
                n_pages += 1
                n_bytes += sink.write(
                    format_record(
                        *_build_capture_record(capture, date), options.gzip_level
                    )
                )
                if n_bytes >= options.file_bytes:
                    break
        yield pa.record_batch(
            {"file": [file_name], "n_pages": [n_pages], "n_bytes": [n_bytes]}
        )


def _build_warcinfo_record(file_name: str, date: str) -> tuple[dict, bytes]:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return fields, b"software: waferline\r\nformat: WARC File Format 1.1\r\n"


def _build_capture_record(capture: dict, date: str) -> tuple[dict, bytes]:
    page = capture["page"]
    original = capture["original"]
    content_hash = capture["content"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], content_hash),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{capture['payload_digest']}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], content_hash
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return (
        fields,
        HTTP_HEADER.format(capture["payload_bytes"]).encode() + capture["stored"],
    )


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _target_uri(url: str) -> str:
    return UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url) or UNKNOWN_URI
