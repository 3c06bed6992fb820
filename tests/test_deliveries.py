"""Tests for landing and parsing delivered files, using synthetic and often corrupted content."""

from pathlib import Path

import pytest

from tests.building import day, make_delivery, make_table_df
from tests.comparison import collect_rows
from waferline.plans import landing
from waferline.sources import queries
from waferline.sources.layout import YIELD, Layout
from waferline.sources.store import Store

YIELD_FILE_NAME = YIELD.file_name(day())
EQUIPMENT_FILE_NAME = "dim_equipment.csv"


def read_site_files(lake_root: Path) -> dict[str, bytes]:
    files = [path for path in (lake_root / "sites").rglob("*") if path.is_file()]
    return {
        str(path.relative_to(lake_root / "sites")): path.read_bytes() for path in files
    }


@pytest.fixture
def land(spark, tmp_path):
    def run_landing(*rows, layout=Layout.LAKE) -> list[tuple]:
        report_df = landing.land(
            make_table_df(spark, "feed_files", *rows), str(tmp_path), layout
        )
        return collect_rows(
            report_df.orderBy("delivery_id").select("outcome", "is_stored")
        )

    return run_landing


def test_landing_preserves_content_and_is_idempotent(land, tmp_path):
    deliveries = [
        make_delivery(1, YIELD_FILE_NAME, "second", second=9),
        make_delivery(2, YIELD_FILE_NAME, "first µ\r\nno final newline"),
        make_delivery(3, EQUIPMENT_FILE_NAME, "old"),
        make_delivery(4, EQUIPMENT_FILE_NAME, ""),
    ]
    for _ in range(2):
        outcomes = land(*deliveries)
        assert outcomes[:2] == [("refused", False), ("landed", True)]
        assert outcomes[2:] == [("landed", False), ("replaced", True)]
        assert read_site_files(tmp_path) == {
            f"S1/transactional/yield/dt={day()}/{YIELD_FILE_NAME}": deliveries[1][
                -1
            ].encode(),
            f"S1/dimensions/{EQUIPMENT_FILE_NAME}": b"",
        }


def test_stale_deliveries_do_not_overwrite_previously_landed_files(land, tmp_path):
    land(
        make_delivery(1, YIELD_FILE_NAME, "kept", second=5),
        make_delivery(2, EQUIPMENT_FILE_NAME, "newer", second=5),
    )
    stale_outcomes = land(
        make_delivery(3, YIELD_FILE_NAME, "too late"),
        make_delivery(4, EQUIPMENT_FILE_NAME, "older"),
    )
    assert stale_outcomes == [("refused", False), ("replaced", False)]
    assert land(make_delivery(5, EQUIPMENT_FILE_NAME, "newest", second=9)) == [
        ("replaced", True)
    ]
    assert set(read_site_files(tmp_path).values()) == {b"kept", b"newest"}


def test_retry_recovers_from_failure_before_write(land, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(landing, "materialize", lambda df: 1 / 0)
        land(make_delivery(1, YIELD_FILE_NAME, "text"))
    assert land(make_delivery(1, YIELD_FILE_NAME, "text")) == [("landed", True)]
    assert list(read_site_files(tmp_path).values()) == [b"text"]


def test_manually_added_file_is_not_overwritten(land, tmp_path):
    (tmp_path / "sites/S1").mkdir(parents=True)
    (tmp_path / "sites/S1" / YIELD_FILE_NAME).write_text("by hand")
    assert land(make_delivery(1, YIELD_FILE_NAME, "delivered"), layout=Layout.FLAT) == [
        ("refused", False)
    ]
    assert read_site_files(tmp_path) == {f"S1/{YIELD_FILE_NAME}": b"by hand"}


def test_landing_prevents_path_traversal(land, tmp_path):
    land(make_delivery(1, "../../escape", "text", site=".."), layout=Layout.FLAT)
    assert list(read_site_files(tmp_path).values()) == [b"text"]


def test_store_reads_s3_options_from_session_config(spark):
    """The endpoint and credentials are dummy values."""
    session = spark.newSession()
    fake_credentials = {
        "access.key": "general",
        "bucket.lake.access.key": "own",
        "secret.key": "hush",
    }
    for key, value in {
        **fake_credentials,
        "endpoint": "s3.example",
        "endpoint.region": "moon-1",
    }.items():
        session.conf.set(f"fs.s3a.{key}", value)
    store = Store.of(session, "s3a://lake/raw")
    expected = {
        "access_key": "own",
        "secret_key": "hush",
        "endpoint_override": "s3.example",
    }
    assert store.s3_options == expected | {"region": "moon-1"}
    assert "hush" not in repr(store)
