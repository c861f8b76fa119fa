"""Stream plumbing: page tables as file streams, and append-only batch logs as sinks.

Streams are read with the file source and processed with ``foreachBatch``. Every sink is
a *batch log*: each micro-batch writes its rows to ``<log>/<part>/batch_id=<n>`` through
a staging folder that is renamed into place once complete. A micro-batch re-run after a
failure finds its folder already committed and skips it, so the logs hold every batch
exactly once; the stream's checkpoint (offsets and commits) records which input files
were consumed, so a restart neither loses nor repeats pages.

Current views (latest fetch per page, rows of that fetch, totals) are computed from the
logs when read, by aggregates over the log keyed by fetch time -- never by arrival
order -- so a late or repeated delivery cannot displace a newer fetch.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..session import checkpoint_dir
from ..sources.storage import filesystem, rename
from ..sources.tables import table_path


def read_stream(spark: SparkSession, root: str, name: str, schema: StructType,
                files_per_trigger: int = 32) -> DataFrame:
    """Stream the files of input table ``name`` (a Parquet file or folder).

    ``files_per_trigger`` bounds a micro-batch; each batch costs a few small writes to
    the logs, so batches of many files keep that overhead low when catching up."""
    path = table_path(root, name)
    fs, jpath = filesystem(spark, path)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    parent = path.rsplit("/", 1)[0]
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(parent)


def run_key(root: str, name: str) -> str:
    """Stable name of a stream's progress and logs for one input root."""
    return f"{name}-{hashlib.sha1(root.encode()).hexdigest()[:12]}"


def stream_dir(spark: SparkSession, key: str) -> str:
    """One folder for a stream's progress and its log: neither can exist without the other,
    so no session can take pages for read whose rows it doesn't have."""
    return f"{checkpoint_dir(spark)}/streams/{key}"


class BatchLog:
    """Append-only log of micro-batch outputs under one folder."""

    def __init__(self, spark: SparkSession, key: str):
        self.spark = spark
        self.path = f"{stream_dir(spark, key)}/log"

    def write(self, df: DataFrame, part: str, batch_id: int) -> None:
        final = f"{self.path}/{part}/batch_id={batch_id}"
        fs, jfinal = filesystem(self.spark, final)
        if fs.exists(jfinal):
            return  # this batch was committed before a restart
        staging = f"{self.path}/{part}/_staging-{batch_id}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(staging)
        _, jstaging = filesystem(self.spark, staging)
        rename(fs, jstaging, jfinal)

    def read(self, part: str, schema: StructType) -> DataFrame:
        path = f"{self.path}/{part}"
        fs, jpath = filesystem(self.spark, path)
        if not fs.exists(jpath) or not self._committed(fs, jpath):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path)

    @staticmethod
    def _committed(fs, jpath) -> bool:
        return any(st.getPath().getName().startswith("batch_id=")
                   for st in fs.listStatus(jpath))


def run_until_caught_up(stream: DataFrame, key: str,
                        handler: Callable[[DataFrame, int], None],
                        output_mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop.

    Progress (offsets, commits and any aggregation state) is checkpointed under the
    shared checkpoint folder, so running again later continues with files that arrived
    since. ``output_mode`` is ``update`` for streaming aggregations."""
    spark = stream.sparkSession
    location = f"{stream_dir(spark, key)}/progress"
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", location)
             .trigger(availableNow=True).start())
    query.awaitTermination()
