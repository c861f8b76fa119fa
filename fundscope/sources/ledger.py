"""Processing a table of files in batches that are committed one by one.

A :class:`FileLedger` remembers, in one folder of the shared storage, which input files were
planned into which batch and the rows that each finished batch gave:

    plans/plan=<id>/    one row for each batch and file: batch, file, modified, low, high
    rows/batch=<id>/    the rows of a finished batch, with the file they come from

Both are written to a staging folder and renamed into place, so a batch is either there as a
whole or not at all. A run may be stopped at any point. The next one finds the planned batches,
works through those that are missing, and plans new batches for files that arrived since. Rows
of files that were replaced or removed stay in the ledger but are no longer read.

One run at a time may work on a ledger.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import filesystem, rename

_PLAN = "batch string, file string, modified timestamp, low long, high long"


def _source() -> list[Column]:
    """The file that a row was read from, and when that was written."""
    return [F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_modification_time").alias("_modified")]


@dataclass(frozen=True)
class FilePart:
    """A file, or the rows of it whose key lies between ``low`` and ``high``."""
    file: str
    modified: object
    low: int | None = None
    high: int | None = None


class LoadInterrupted(RuntimeError):
    """Raised when a run stops on request before all batches are done."""


class FileLedger:
    """Committed batches of one table's files, below one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _exists(self, folder: str) -> bool:
        fs, jpath = filesystem(self.spark, f"{self.path}/{folder}")
        return bool(fs.exists(jpath))

    def _commit(self, df: DataFrame, folder: str) -> None:
        staging = f"{self.path}/_staging-{uuid.uuid4().hex}"
        df.write.parquet(staging)
        fs, source = filesystem(self.spark, staging)
        _, target = filesystem(self.spark, f"{self.path}/{folder}")
        fs.mkdirs(target.getParent())
        rename(fs, source, target)

    def planned(self) -> dict[str, list[FilePart]]:
        """The parts of every planned batch, in the order of their planning."""
        if not self._exists("plans"):
            return {}
        rows = self.spark.read.schema(_PLAN).parquet(f"{self.path}/plans").orderBy(
            "batch", "file", "low").collect()
        return {batch: [FilePart(r.file, r.modified, r.low, r.high) for r in parts]
                for batch, parts in groupby(rows, lambda r: r.batch)}

    def plan(self, table: DataFrame, key: str, max_batches: int, min_bytes: int
             ) -> dict[str, list[FilePart]]:
        """Plan batches for the files of ``table`` that no batch has yet.

        Small files share a batch; a large file is cut into ranges of the whole-number column
        ``key``, which is never NULL. A batch holds about ``min_bytes`` or, in larger inputs, a ``max_batches``-th of
        the new bytes. Returns every batch with its parts, without files that are gone."""
        files = (table.groupBy(*_source(), F.col("_metadata.file_size").alias("_size"))
                 .agg(F.min(key).alias("low"), F.max(key).alias("high"))
                 .orderBy("_file").collect())
        planned = self.planned()
        known = {(p.file, p.modified) for parts in planned.values() for p in parts}
        new = [f for f in files if (f._file, f._modified) not in known]
        target = max(min_bytes, sum(f._size for f in new) / max_batches)
        batches: list[list[FilePart]] = []
        room = 0.0
        for f in new:
            if f._size > target and f.low is not None:
                n = min(math.ceil(f._size / target), f.high - f.low + 1)
                cuts = [f.low + k * (f.high - f.low + 1) // n for k in range(n + 1)]
                batches += [[FilePart(f._file, f._modified, a, b - 1)]
                            for a, b in zip(cuts, cuts[1:])]
                room = 0.0
                continue
            if f._size > room:
                batches.append([])
                room = target
            batches[-1].append(FilePart(f._file, f._modified))
            room -= f._size
        if batches:
            run = f"{len(known):08d}-{uuid.uuid4().hex[:8]}"
            rows = [(f"{run}-{k:05d}", p.file, p.modified, p.low, p.high)
                    for k, parts in enumerate(batches) for p in parts]
            self._commit(self.spark.createDataFrame(rows, _PLAN).coalesce(1),
                         f"plans/plan={run}")
            planned = self.planned()
        present = {(f._file, f._modified) for f in files}
        left = {b: [p for p in parts if (p.file, p.modified) in present]
                for b, parts in planned.items()}
        return {b: parts for b, parts in left.items() if parts}

    def process(self, table: DataFrame, work: Callable[[DataFrame], DataFrame], key: str,
                max_batches: int = 16, min_bytes: int = 64 << 20,
                stop_after: int | None = None) -> DataFrame:
        """``work`` applied to every row of ``table``, batch by batch; finished batches are kept.

        ``table`` must be a plain read of files. ``work`` must treat each row by itself and keep
        the columns ``_file`` and ``_modified``. The result has the rows of exactly the files that
        ``table`` has now. ``stop_after`` stops the
        run after that many batches."""
        needed = self.plan(table, key, max_batches, min_bytes)
        done = 0
        for batch, parts in needed.items():
            if self._exists(f"rows/batch={batch}"):
                continue
            if done == stop_after:
                raise LoadInterrupted(f"stopped before batch {batch}")
            self._commit(work(self._read(table, parts, key)), f"rows/batch={batch}")
            done += 1
        if not needed:
            return work(table.select("*", *_source()).limit(0)).drop("_file", "_modified")
        files = table.select(*_source()).distinct()
        rows = self.spark.read.option("basePath", f"{self.path}/rows").parquet(
            *[f"{self.path}/rows/batch={b}" for b in needed])
        return rows.join(files, ["_file", "_modified"], "left_semi").drop(
            "_file", "_modified", "batch")

    def _read(self, table: DataFrame, parts: list[FilePart], key: str) -> DataFrame:
        """The rows of one batch, with ``_file`` and ``_modified`` as further columns."""
        rows = table.select("*", *_source()).where(
            F.col("_metadata.file_path").isin([p.file for p in parts]))
        if parts[0].low is None:
            return rows
        return rows.where(F.col(key).between(parts[0].low, parts[0].high))
