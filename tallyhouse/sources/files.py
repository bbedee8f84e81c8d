"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Iterable
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, unix_millis
from pyspark.sql.streaming import DataStreamReader

DRAFT_SUFFIX = ".draft"

# Shared Parquet write options. Version 2 uses delta encoding for ids and timestamps.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def list_files(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Return the `path`, `uri`, `size` and `modified` time (epoch ms) of each file under `path`.

    No file is opened. As with any Spark source, empty files and names that start with a dot or
    an underscore are skipped.
    """
    schema = "path string, modificationTime timestamp, length long, content binary"
    return reader.load(path, "binaryFile", schema, recursiveFileLookup=True).select(
        "path",
        col("_metadata.file_path").alias("uri"),
        col("length").alias("size"),
        unix_millis("modificationTime").alias("modified"),
    )


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob characters so that Spark readers treat the paths literally."""
    return [re.sub(r"([\[\]{}*?\\])", r"\\\1", path) for path in paths]


class Location:
    """A file or folder, accessed through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._hadoop_class("Path")(path)
        self._fs = self._path.getFileSystem(self._conf)

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def uri_path(self) -> str:
        """Return the absolute path, encoded as in the URIs of the files under it."""
        return self._fs.makeQualified(self._path).toUri().getRawPath()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        """Return the names of this folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def move_to(self, target: "Location") -> None:
        """Rename this entry to `target`, which must not exist yet."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def write_bytes(self, content: bytes) -> None:
        """Create this file, which must not exist yet."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(content)

    def read_json(self) -> Any:
        """Parse this file as JSON, or return None if it does not exist.

        Some file systems delete the target before an overwriting rename. During that window, fall
        back to the temporary file if it has been fully written.
        """
        if self.exists():
            return json.loads(self._read(self._path))
        temp_path = self._path.suffix(DRAFT_SUFFIX)
        try:
            return (
                json.loads(self._read(temp_path))
                if self._fs.exists(temp_path)
                else None
            )
        except json.JSONDecodeError:
            return None

    def write_json(self, document: Any) -> None:
        """Write a small JSON document via a temporary file so readers never see a partial write."""
        temp_path = self._path.suffix(DRAFT_SUFFIX)
        with closing(self._fs.create(temp_path, True)) as stream:
            stream.write(json.dumps(document).encode())
        rename_option = self._hadoop_class("Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_option, 1)
        options[0] = rename_option.OVERWRITE
        context = self._hadoop_class("FileContext").getFileContext(
            self._fs.getUri(), self._conf
        )
        context.rename(temp_path, self._path, options)

    def _read(self, path: Any) -> bytes:
        with closing(self._fs.open(path)) as stream:
            return stream.readAllBytes()

    def _hadoop_class(self, name: str) -> Any:
        return getattr(self._jvm, f"org.apache.hadoop.fs.{name}")


class TemporaryFolder(Location):
    """A new, uniquely named folder that is deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
