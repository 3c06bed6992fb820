"""Land delivered files in their site's raw zone, `<lake_root>/sites/<site_id>`.

Dimension files are last-write-wins; all other files are first-write-wins. A ledger records the
winning delivery for each key before any file is written, so an interrupted run can be completed
by rerunning it, and later runs stay consistent with earlier ones.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.operators.joins import join_aggregates
from waferline.schemas import BIGINT, TEXT, TIME, struct
from waferline.scratch import materialize
from waferline.sources import files
from waferline.sources.batched import UpsertTable
from waferline.sources.layout import Layout, RawZone, is_dimension_file, lake_key
from waferline.sources.store import Store, atomic_output

KEY = ["site_id", "lake_key"]
LEDGER = struct(
    site_id=TEXT,
    lake_key=TEXT,
    first_id=BIGINT,
    last=struct(delivered_at=TIME, delivery_id=BIGINT),
)


def site_zone(lake_root: str, site_id: str, layout: Layout = Layout.LAKE) -> RawZone:
    """Return the raw zone for a site's files."""
    return RawZone(f"{lake_root}/sites/{_escape_path_segment(site_id)}", layout)


def land(
    deliveries: DataFrame, lake_root: str, layout: Layout = Layout.LAKE
) -> DataFrame:
    """Write the deliveries to the lake and report each as landed, replaced or refused."""
    spark = deliveries.sparkSession
    keyed = deliveries.withColumn("lake_key", lake_key(layout))
    ledger = UpsertTable(spark, f"{lake_root}/ledger", LEDGER, KEY)
    ledger_entries = _update_key_ledger(keyed, ledger)

    winning_id = F.when(is_dimension_file("lake_key"), F.col("last.delivery_id"))
    accepted_ids = ledger_entries.select(
        winning_id.otherwise(F.col("first_id")).alias("delivery_id")
    )
    accepted = keyed.join(accepted_ids, "delivery_id", "left_semi").select(
        "delivery_id", *KEY, "file_text", is_dimension_file().alias("may_replace")
    )
    lake_uri = files.qualify_uri(spark, lake_root)
    write_files = partial(_store_files, Store.of(spark, lake_uri), lake_uri)
    write_results = materialize(
        accepted.mapInArrow(write_files, "delivery_id bigint, is_stored boolean")
    )

    # `is_stored` is false if the path already holds a different file not tracked by the ledger.
    is_first = (F.col("delivery_id") == F.col("first_id")) & ~F.col(
        "is_stored"
    ).eqNullSafe(False)
    outcome = (
        F.when(is_first, "landed")
        .when(is_dimension_file(), "replaced")
        .otherwise("refused")
    )
    with_size = keyed.withColumn(
        "size_bytes", F.octet_length("file_text").cast("bigint")
    )
    return join_aggregates(
        with_size.join(write_results, "delivery_id", "left"), ledger_entries, KEY
    ).select(
        "delivery_id",
        *KEY,
        outcome.alias("outcome"),
        F.col("is_stored").eqNullSafe(True).alias("is_stored"),
        "size_bytes",
    )


def _update_key_ledger(deliveries: DataFrame, ledger: UpsertTable) -> DataFrame:
    """Upsert the first and last delivery for each key in `deliveries` into the ledger."""
    arrival_order = F.struct("delivered_at", "delivery_id")
    incoming = deliveries.groupBy(*KEY).agg(
        F.min(arrival_order)["delivery_id"].alias("offered_first"),
        F.max(arrival_order).alias("offered_last"),
    )
    ledger_entries = incoming.join(
        ledger.read(matching=incoming.select(*KEY)), KEY, "left"
    ).select(
        *KEY,
        F.coalesce("first_id", "offered_first").alias("first_id"),
        F.greatest("last", "offered_last").alias("last"),
    )
    return ledger.upsert(ledger_entries)


def _store_files(
    store: Store, lake_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write files on executors. Spark's writers cannot name a file or omit its trailing newline."""
    system, root = store.locate(lake_uri)
    for batch in batches:
        stored_flags = [
            _store_file(system, root, delivery) for delivery in batch.to_pylist()
        ]
        yield pa.record_batch(
            {
                "delivery_id": batch["delivery_id"],
                "is_stored": pa.array(stored_flags, pa.bool_()),
            }
        )


def _store_file(system: fs.FileSystem, root: str, delivery: dict) -> bool:
    """Write the delivery, overwriting only if allowed; return whether its content is now stored."""
    segments = [delivery["site_id"], *delivery["lake_key"].split("/")]
    path = "/".join([root, "sites", *map(_escape_path_segment, segments)])
    content = delivery["file_text"].encode()
    if system.get_file_info(path).is_file:
        with system.open_input_file(path) as existing_file:
            is_identical = existing_file.read() == content
        if is_identical or not delivery["may_replace"]:
            return is_identical

    with atomic_output(system, path) as stream:
        stream.write(content)
    return True


def _escape_path_segment(name: str) -> str:
    """Escape a path segment taken from the data to prevent path traversal."""
    if name in ("", ".", ".."):
        return f"%{name}"
    return name.replace("%", "%25").replace("/", "%2F")
