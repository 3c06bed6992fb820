"""Executor-side file access for formats that Spark's readers and writers do not support."""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop S3A config keys to PyArrow option names.
S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
S3_URI = re.compile(r"s3a?://(?P<path>(?P<bucket>[^/]+).*)")


@dataclass(frozen=True)
class Store:
    """Connection settings for local, HDFS, S3 and GCS files, serialized with each task."""

    s3_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, uri: str) -> "Store":
        """Create a store with the connection settings the session would use for `uri`."""
        s3_match = S3_URI.fullmatch(uri)
        if not s3_match:
            return cls()
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        options = {
            option: hadoop_conf.get(f"fs.s3a.bucket.{s3_match['bucket']}.{key}")
            or hadoop_conf.get(f"fs.s3a.{key}")
            for key, option in S3_OPTIONS.items()
        }
        return cls({option: value for option, value in options.items() if value})

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve a percent-encoded URI with a scheme to its file system and path."""
        s3_match = S3_URI.fullmatch(uri)
        if s3_match and self.s3_options:
            return fs.S3FileSystem(**self.s3_options), unquote(s3_match["path"])
        return fs.FileSystem.from_uri(f"s3://{s3_match['path']}" if s3_match else uri)


@contextmanager
def atomic_output(system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it, so a failed task never exposes a partial file."""
    parent_dir = path.rpartition("/")[0]
    system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    with system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    system.move(temp_path, path)
