"""Stored tables: Parquet folders under the store root, written as immutable versions.

Each table is a folder ``<store>/<name>/`` holding version folders ``v<stamp>-<id>``
(a replace) or ``v<stamp>-<id>-append`` (an append). A replace writes its rows to a
staging folder first and renames it into place once it is complete, so readers see the
old table or the new one, never a half-written one, and a failed or empty load leaves
the old table readable. The current table is the newest replace plus every append made
after it. Nothing is ever overwritten or deleted in place.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..session import store_dir


def filesystem(spark: SparkSession, path: str):
    """(Hadoop FileSystem, Path) for ``path``, so local, HDFS and object-store folders
    are listed, checked and renamed the same way."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def rename(fs, source, target) -> None:
    """Commit a folder by renaming it; a file system reports failure only by its answer."""
    if not fs.rename(source, target):
        raise OSError(f"could not rename {source} to {target}")


def _stamp() -> str:
    return f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned Parquet tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or store_dir(spark)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Committed version folders of ``name``, oldest first."""
        fs, jpath = filesystem(self.spark, self.path(name))
        if not fs.exists(jpath):
            return []
        names = sorted(st.getPath().getName() for st in fs.listStatus(jpath)
                       if st.isDirectory() and st.getPath().getName().startswith("v"))
        return names

    def current_paths(self, name: str) -> list[str]:
        live: list[str] = []
        for v in self.versions(name):
            if v.endswith("-append"):
                live.append(v)
            else:
                live = [v]
        return [f"{self.path(name)}/{v}" for v in live]

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def read(self, name: str, schema: StructType | None = None,
             columns: list[str] | None = None) -> DataFrame:
        """The table's current rows (``schema`` gives an empty frame for a missing table;
        ``columns`` prunes the scan)."""
        paths = self.current_paths(name)
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"no stored table {name!r} under {self.root}")
            df = self.spark.createDataFrame([], schema)
        else:
            reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
            df = reader.parquet(*paths)
        return df.select(*columns) if columns else df

    def _write(self, df: DataFrame, name: str, suffix: str, allow_empty: bool,
               partition_by: list[str] | None, count: bool = True) -> tuple[int, str | None]:
        stamp = _stamp()
        staging = f"{self.path(name)}/_staging-{stamp}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(staging)
        rows = self.spark.read.schema(df.schema).parquet(staging).count() if count else 0
        fs, jstaging = filesystem(self.spark, staging)
        if rows == 0 and not allow_empty:
            fs.delete(jstaging, True)  # made by this call, never committed
            return 0, None
        final = f"{self.path(name)}/{stamp}{suffix}"
        rename(fs, jstaging, self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(final))
        return rows, final

    def replace(self, df: DataFrame, name: str, allow_empty: bool = False,
                partition_by: list[str] | None = None) -> tuple[int, str | None]:
        """Make ``df`` the table's content. An empty result keeps the old table unless
        ``allow_empty``. Returns the row count written and the new version folder."""
        return self._write(df, name, "", allow_empty, partition_by)

    def append(self, df: DataFrame, name: str) -> tuple[int, str | None]:
        """Add ``df``'s rows to the table (no dedupe against existing rows)."""
        return self._write(df, name, "-append", False, None)

    def load(self, written: str) -> DataFrame:
        """The rows of one version folder, as :meth:`replace` and :meth:`append` return it."""
        return self.spark.read.parquet(written)

    def create(self, name: str, schema: StructType) -> bool:
        """Create an empty table if the name has no version yet; existing rows stay."""
        if self.exists(name):
            return False
        self._write(self.spark.createDataFrame([], schema), name, "", True, None, count=False)
        return True
