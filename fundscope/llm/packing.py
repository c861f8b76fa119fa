"""Best-fit packing of documents into token sequences of a fixed capacity.

Packing runs in bulk-synchronous rounds over documents and gaps that are sorted by size:

1. *Range-sort.* Document pieces are range-partitioned by length over the cluster and
   numbered within their length. Pieces of equal length are interchangeable, so they form
   one run: a length, and ranks 0 to n - 1. Sequences with equal free space form runs too.
2. *Successor sweep.* Each round takes the longest run still to be placed and sweeps the
   gap runs upwards from its length, so every piece gets the smallest gap that holds it.
3. *Conflicts by rank.* The ranks of a run are dealt over the gaps of a gap run in order,
   so no two pieces can claim one place.
4. *Update gaps* and repeat. Pieces that no gap holds open new sequences, which are gaps
   for the rounds that follow.

The rounds exchange runs, not rows. There are at most ``capacity`` piece runs; a round
splits at most one gap run and opens at most two, and a gap run that takes pieces keeps
less than half its free space. So a capacity of 2048 gives at most some 70,000 placed runs
for any number of documents, and that bounds what is broadcast. The rows meet their
places by length and rank in the sorted partitions.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from .arrays import bounded_slices
from .tokens import TokenEncoder


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int,
                 with_ids: bool = False) -> DataFrame:
    """Token pieces of ``docs`` (``doc_id``, ``text``), none longer than ``capacity``.

    A document is its ids and then ``end_id`` (a NULL or empty text: ``end_id`` alone). Only
    documents longer than ``capacity`` are cut; all pieces but the first are then full.
    Columns: doc_id, piece, start, length, ids_crc32 and, ``with_ids``, the ids."""
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder.shared(tokenizer)
        for batch in bounded_slices(batches, "text"):
            ids, offsets = encoder.encode(batch.column("text"))
            ids = np.insert(ids, offsets[1:], end_id).astype(np.uint32)
            size = np.diff(offsets) + 1
            pieces = -(-size // capacity)
            doc = np.repeat(np.arange(len(size)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            head = size - (pieces - 1) * capacity
            length = np.where(piece == 0, head[doc], capacity)
            start = np.where(piece == 0, 0, head[doc] + (piece - 1) * capacity)
            end = np.cumsum(length)
            columns = [batch.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()),
                       pa.array(start), pa.array(length),
                       pa.array([zlib.crc32(ids[b - n:b]) for b, n in
                                 zip(end.tolist(), length.tolist())], pa.int64())]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(
                    pa.array(np.append(0, end), pa.int32()), pa.array(ids.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(encode, schema + ", ids array<int>" * with_ids))


def place_runs(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Best-fit rounds over runs: ``counts`` has the number of pieces of each length.

    A row places the ranks from ``rank`` up to the next row of its length: ``per_gap``
    pieces one after the other into each sequence from ``sequence`` on, from ``offset``."""
    placed = []
    gaps: list[tuple[int, int, int]] = []  # (free, first sequence, sequences), sorted
    opened = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(gaps, (length,))
            if at < len(gaps):
                free, first, number = gaps.pop(at)
            else:
                free, first = capacity, opened
                number = -(-left // (capacity // length))
                opened += number
            fit = free // length
            full = min(number, left // fit)
            if full:
                placed.append((length, rank, first, fit, capacity - free))
                rank, left = rank + full * fit, left - full * fit
                if free > fit * length:
                    bisect.insort(gaps, (free - fit * length, first, full))
            if full < number:
                first, number = first + full, number - full
                if left:  # fewer pieces than one more gap holds
                    placed.append((length, rank, first, left, capacity - free))
                    if free > left * length:
                        bisect.insort(gaps, (free - left * length, first, 1))
                    first, number, left = first + 1, number - 1, 0
                if number:
                    bisect.insort(gaps, (free, first, number))
    return pd.DataFrame(placed, columns=["length", "rank", "sequence", "per_gap", "offset"],
                        dtype="int64")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Sequences have no gaps before their last token. Every row is placed, equal rows too.
    The pieces are computed once and written to the checkpoint folder (finding the ranges
    reads them twice), then written sorted by length, so that lost executors cannot
    renumber them."""
    spark = pieces.sparkSession
    path = scratch_path(spark, "packing")
    pieces.write.parquet(f"{path}/pieces")
    pieces, path = spark.read.parquet(f"{path}/pieces"), f"{path}/ranged"
    # The tie breaker splits a length that many pieces share over several partitions.
    (pieces.withColumn("_tie", F.xxhash64(*[c for c in pieces.columns if c != "ids"]))
     .repartitionByRange("length", "_tie").sortWithinPartitions("length", "_tie").drop("_tie")
     .withColumn("_part", F.spark_partition_id())
     .withColumn("_row", F.monotonically_increasing_id()).write.parquet(path))
    ranged = spark.read.parquet(path)
    # A row for each length in each partition; ranges of lengths barely overlap.
    runs = ranged.groupBy("length", "_part").agg(F.count("*").alias("n"),
                                                 F.min("_row").alias("first_row"))
    counts = {r.length: r.n for r in runs.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = place_runs(counts, capacity)
    if plan.empty:
        return (ranged.drop("_part", "_row").withColumn("sequence_id", F.lit(0).cast("long"))
                .withColumn("offset", F.lit(0).cast("long")))
    before = (Window.partitionBy("length").orderBy("_part")
              .rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("length", "_part", "first_row",
                       F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranks = (ranged.join(runs, ["length", "_part"])
             .withColumn("_rank", F.col("before") + F.col("_row") - F.col("first_row"))
             .drop("_part", "_row", "before", "first_row"))
    sent = spark.sparkContext.broadcast(
        {n: g.drop(columns="length").to_numpy().T for n, g in plan.groupby("length")})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("_rank").to_numpy()
            sequence, offset = np.zeros_like(rank), np.zeros_like(rank)
            for n in np.unique(length):
                here = np.flatnonzero(length == n)
                first, to, per_gap, begin = sent.value[int(n)]
                run = np.searchsorted(first, rank[here], side="right") - 1
                nth = rank[here] - first[run]
                sequence[here] = to[run] + nth // per_gap[run]
                offset[here] = begin[run] + nth % per_gap[run] * n
            yield pa.RecordBatch.from_arrays(
                [*batch.select(names).columns, pa.array(sequence), pa.array(offset)],
                [*names, "sequence_id", "offset"])

    names = pieces.columns
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return ranks.mapInArrow(place, types + ", sequence_id long, offset long")
