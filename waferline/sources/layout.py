"""Raw file path conventions, shared by landing, export and read jobs.

lake:  transactional/<kind>/dt=<yyyy-MM-dd>/<feed>_<yyyyMMdd>.<extension>
       dimensions/<dimension>.csv
flat:  the same file names, all in one directory
"""

from dataclasses import dataclass
from datetime import date
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waferline import schemas
from waferline.functions.text import compact_date

_FEED_DIR_TEMPLATE = "transactional/%s/dt=%s/"
_DIMENSION_DIR = "dimensions/"
_DIMENSION_FILE_MARKER = "dim_"


class Layout(StrEnum):
    LAKE = "lake"
    FLAT = "flat"


@dataclass(frozen=True)
class Feed:
    """A data feed delivered as one file per day."""

    name: str
    extension: str
    schema: StructType

    @property
    def kind(self) -> str:
        return self.name.partition("_")[0]

    def file_name(self, day: date) -> str:
        return f"{self.name}_{day.isoformat().replace('-', '')}.{self.extension}"

    def matches_any_day(self) -> Column:
        """Check whether `file_name` belongs to this feed."""
        return F.col("file_name").startswith(f"{self.name}_")

    def matches_own_day(self) -> Column:
        """Check whether `file_name` exactly matches this feed's file name for the row's `dt`."""
        suffix = F.lit(f".{self.extension}")
        return F.col("file_name") == F.concat(
            F.lit(f"{self.name}_"), compact_date("dt"), suffix
        )


SENSOR = Feed("sensor_readings", "csv", schemas.SENSOR_FEED)
YIELD = Feed("yield_results", "csv", schemas.YIELD_FEED)
WAFER = Feed("wafer_logs", "json", schemas.WAFER_FEED)
FEEDS = (SENSOR, YIELD, WAFER)


@dataclass(frozen=True)
class RawZone:
    """One site's raw files under any Hadoop URI. A "file" may also be a directory of part files."""

    root: str
    layout: Layout = Layout.LAKE

    def feed_path(self, feed: Feed, day: date) -> str:
        return self._path(_FEED_DIR_TEMPLATE % (feed.kind, day), feed.file_name(day))

    def dimension_path(self, name: str) -> str:
        return self._path(_DIMENSION_DIR, f"{name}.csv")

    def _path(self, lake_dir: str, file_name: str) -> str:
        return (
            f"{self.root}/{lake_dir if self.layout == Layout.LAKE else ''}{file_name}"
        )


def is_dimension_file(file_name_col: str = "file_name") -> Column:
    return F.col(file_name_col).contains(_DIMENSION_FILE_MARKER)


def lake_key(layout: Layout = Layout.LAKE) -> Column:
    """Build the file path relative to the raw zone root from the row's `file_name` and `dt`."""
    file_name = F.col("file_name")
    if layout == Layout.FLAT:
        return file_name
    partition_dir = F.format_string(
        _FEED_DIR_TEMPLATE,
        F.substring_index(file_name, "_", 1),
        F.col("dt").cast("string"),
    )
    return F.concat(
        F.when(is_dimension_file(), _DIMENSION_DIR).otherwise(partition_dir), file_name
    )
