"""Removing long byte strings that occur earlier in the corpus, by induced suffix sorting.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier: in a
document with a smaller id, or earlier in the same one.

*Anchors.* In every window of ``length`` bytes the place with the least hash of its next 24
bytes is an anchor. Equal windows have the same anchor at the same place, so windows can
only be equal where anchors have equal hashes. Spark's external sort brings those together;
all that occurs once is out of the game after comparing hashes.

*Induced sorting.* The text around the anchors is laid side by side, anchor under anchor.
The order of the suffixes that start in one column, with the common prefix of neighbours,
induces both for the column before: suffixes are dealt by their new first byte and keep
their order within it, and the common prefix grows by one byte or starts anew. Suffixes of
a column with a common prefix of ``length`` are one repeated string; all but the first lose
their bytes. A task handles whole anchors in blocks of bounded size, and sorted runs wait on
disk in Spark's shuffle, so a task's data may be far larger than its memory. Of equal segments that
a task cuts, only the earliest is sent on: the others are repeated as a whole.

*Common anchors.* An anchor with more segments than a block takes is not laid side by side.
Its strings of ``length`` bytes are told apart by 128 bits of hash instead, and the earliest
place of each is found by an aggregation that every task begins on its own rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from .arrays import ODD, bounded_slices, mix, text_bytes

ANCHOR_BYTES = 24
BLOCK_SEGMENTS = 200_000
CUT_SEGMENTS = 40_000  # laid out at once when texts are cut


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, hashes) of the anchors of all windows of ``length`` bytes within texts."""
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    words = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), 0, (1,))
    size = len(data) - ANCHOR_BYTES + 1
    hashes = words[:size] * ODD
    for k in range(8, ANCHOR_BYTES, 8):
        hashes = (hashes ^ (hashes >> np.uint64(29)) ^ words[k:k + size]) * ODD
    hashes = mix(hashes)
    # The least hash of each window, by doubling the span compared.
    span, reach, least = length - ANCHOR_BYTES + 1, 1, hashes
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    inside = np.ones(n, bool)  # windows that stay within one text
    for end in offsets[1:-1].tolist():
        inside[max(0, end - length + 1):end] = False
    # No window's least hash is above that of a place inside of it, so a place is an anchor
    # if the greatest of the least hashes of the windows around it is its own.
    edge = np.zeros(span - 1, np.uint64)
    most, reach = np.concatenate([edge, np.where(inside, least, np.uint64(0)), edge]), 1
    while reach < span:
        step = min(reach, span - reach)
        most = np.maximum(most[:-step], most[step:])
        reach += step
    found = np.flatnonzero(most == hashes)
    return found, hashes[found]


def windows_around(place: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Where the windows of ``length`` bytes within texts start that hold an anchor at ``place``."""
    text = np.searchsorted(offsets, place, side="right") - 1
    change = np.zeros(int(offsets[-1]) + 1, np.int64)
    np.add.at(change, np.maximum(offsets[text], place - (length - ANCHOR_BYTES)), 1)
    np.add.at(change, np.minimum(place, offsets[text + 1] - length) + 1, -1)
    return np.flatnonzero(np.cumsum(change) > 0)


def window_hashes(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of the ``length`` bytes from each place of ``at``."""
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    words = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), 0, (1,))
    one, two = np.zeros(len(at), np.uint64), np.full(len(at), ODD)
    for k in [*range(0, length - 8, 8), length - 8]:
        one, two = mix(one * ODD + words[at + k]), mix(two * ODD + words[at + k])
    return one, two


def repeated_in_block(segments: np.ndarray, low: np.ndarray, high: np.ndarray,
                      order: np.ndarray, length: int) -> np.ndarray:
    """Which windows of a block of segments also start earlier.

    ``segments`` has a row of bytes for each anchor, sorted so that ``order`` of rows is that
    of their places in the corpus; windows may start in columns ``low`` to ``high``."""
    rows, width = segments.shape
    columns = width - length + 1
    again = np.zeros((rows, columns), bool)
    rank = np.arange(rows)
    common = np.zeros(rows, np.int32)  # with the suffix before, in the order of ranks
    for column in range(width - 1, -1, -1):
        first = segments[rank, column]
        dealt = np.argsort(first, kind="stable")
        byte = first[dealt]
        # Neighbours with the same first byte share the least prefix of all between them.
        fresh = np.ones(rows, bool)
        fresh[1:] = byte[1:] != byte[:-1]
        grown = np.empty(rows, np.int32)
        for a, b in zip(np.flatnonzero(fresh), np.append(np.flatnonzero(fresh)[1:], rows)):
            at = dealt[a:b]
            grown[a] = 0
            if b - a > 1:
                ends = np.minimum.reduceat(common[:at[-1] + 1], at[:-1] + 1)
                grown[a + 1:b] = ends + 1
        rank, common = rank[dealt], grown
        if column < columns:
            group = np.cumsum(common < length) - 1
            valid = (low[rank] <= column) & (column <= high[rank])
            place = np.where(valid, order[rank], rows)
            earliest = np.minimum.reduceat(place, np.flatnonzero(common < length))
            again[rank, column] = valid & (place > earliest[group])
    return again


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id",
                   text: str = "text", block_segments: int = BLOCK_SEGMENTS) -> DataFrame:
    """Per row of ``docs``: id_col, n_bytes, n_removed, n_spans and ``kept`` (binary).

    Texts are compared as UTF-8 bytes and as they came, not after removals. NULL is empty.
    ``kept`` may cut characters in two. Rows that share an id but not the text are in an arbitrary
    but fixed order; rows without an id come first. Rows that repeat both are one document: none
    is earlier than the other, and all get the same answer."""
    spark = docs.sparkSession
    path = scratch_path(spark, "substrings")
    before, width = length - ANCHOR_BYTES, 2 * length - ANCHOR_BYTES
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("version"),
                         F.col(text).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text", 2 << 20):
            data, offsets = text_bytes(batch.column("text"))
            place, hashes = anchors(data, offsets, length)
            row = np.searchsorted(offsets, place, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), batch.column("version").take(pa.array(row)),
                 pa.array((place - offsets[row]).astype(np.int32)), pa.array(hashes.view(np.int64))],
                ["id", "version", "place", "anchor"])

    same = Window.partitionBy("anchor")
    (source.mapInArrow(find, "id long, version long, place int, anchor long")
     .withColumn("n", F.count("*").over(same)).where("n > 1")
     .groupBy("id", "version")
     .agg(F.collect_set(F.when(F.col("n") <= block_segments, F.col("place"))).alias("places"),
          F.collect_set(F.when(F.col("n") > block_segments, F.col("anchor"))).alias("common"))
     .write.parquet(f"{path}/places"))
    places = spark.read.parquet(f"{path}/places")
    # Few: each has more than ``block_segments`` places in the corpus.
    common = spark.sparkContext.broadcast(np.array(
        [r[0] for r in places.select(F.explode("common")).distinct().collect()],
        np.int64).view(np.uint64))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text", 1 << 20):
            data, offsets = text_bytes(batch.column("text"))
            lists = batch.column("places")
            row = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(lists.offsets)))
            place = lists.flatten().to_numpy()
            for k in range(0, len(row), CUT_SEGMENTS):
                yield segments_at(batch, data, offsets, row[k:k + CUT_SEGMENTS],
                                  place[k:k + CUT_SEGMENTS])

    def segments_at(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, row: np.ndarray,
                    place: np.ndarray) -> pa.RecordBatch:
        # 0xFF stands for what lies outside of a text; UTF-8 never has it.
        size = np.diff(offsets)[row]
        at = place[:, None] + np.arange(-before, length)
        inside = (at >= 0) & (at < size[:, None])
        rows = np.where(inside, data[np.where(inside, at + offsets[row][:, None], 0)], 255)
        rows = np.ascontiguousarray(rows.astype(np.uint8))
        key = np.ascontiguousarray(rows[:, before:before + ANCHOR_BYTES]).view("<u8")
        anchor = np.zeros(len(rows), np.uint64)
        for k in range(key.shape[1]):
            anchor = mix(anchor * ODD + key[:, k])
        first = earliest_of_equal(rows, batch, row, place)
        later = first != np.arange(len(rows))
        # Of equal segments only the earliest goes on. The others have no segment and go anywhere.
        ends = np.concatenate([[0], np.cumsum(~later)]) * width
        anchor[later] = mix(place[later].astype(np.uint64) * ODD + row[later].astype(np.uint64))
        return pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(row)), batch.column("version").take(pa.array(row)),
             pa.array(place.astype(np.int32)), pa.array(size.astype(np.int32)),
             pa.array(anchor.view(np.int64)),
             pa.Array.from_buffers(pa.binary(), len(rows), [
                 None, pa.py_buffer(ends.astype(np.int32)),
                 pa.py_buffer(np.ascontiguousarray(rows[~later]))])],
            ["id", "version", "place", "size", "anchor", "segment"]).filter(
                pa.array(~later | ~same_place(batch, row, place, first)))

    def same_place(batch: pa.RecordBatch, row: np.ndarray, place: np.ndarray, first: np.ndarray
                   ) -> np.ndarray:
        ids, version = (batch.column(c).fill_null(-2 ** 63).to_numpy()[row]
                        for c in ("id", "version"))
        return (ids == ids[first]) & (version == version[first]) & (place == place[first])

    def earliest_of_equal(rows: np.ndarray, batch: pa.RecordBatch, row: np.ndarray,
                          place: np.ndarray) -> np.ndarray:
        """For each segment the earliest one that equals it."""
        words = np.pad(rows, ((0, 0), (0, -width % 8))).view("<u8")
        one, two = np.zeros(len(rows), np.uint64), np.full(len(rows), ODD)
        for k in range(words.shape[1]):
            one, two = mix(one * ODD + words[:, k]), mix(two * ODD + words[:, k])
        ids, version = (batch.column(c).fill_null(-2 ** 63).to_numpy()[row]
                        for c in ("id", "version"))
        order = np.lexsort((place, version, ids, two, one))
        new = np.ones(len(order), bool)
        new[1:] = (one[order][1:] != one[order][:-1]) | (two[order][1:] != two[order][:-1])
        first = np.empty(len(order), np.int64)
        first[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
        return first

    def windows(batches: Iterator[pa.RecordBatch], earliest: bool) -> Iterator[pa.RecordBatch]:
        """The windows around common anchors; with ``earliest`` one row for each different one."""
        for batch in bounded_slices(batches, "text", 1 << 20):
            data, offsets = text_bytes(batch.column("text"))
            place, hashes = anchors(data, offsets, length)
            at = windows_around(place[np.isin(hashes, common.value)], offsets, length)
            row = np.searchsorted(offsets, at, side="right") - 1
            start = at - offsets[row]
            one, two = window_hashes(data, at, length)
            n = np.ones(len(row), np.int64)
            if earliest and len(row):
                ids = batch.column("id").fill_null(-2 ** 63).to_numpy()[row]
                order = np.lexsort((start, batch.column("version").to_numpy()[row], ids, two, one))
                row, start, one, two = (x[order] for x in (row, start, one, two))
                first = np.flatnonzero(np.append(True, (one[1:] != one[:-1]) | (two[1:] != two[:-1])))
                n = np.diff(np.append(first, len(row)))
                row, start, one, two = (x[first] for x in (row, start, one, two))
            yield pa.RecordBatch.from_arrays(
                [pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), pa.array(n),
                 batch.column("id").take(pa.array(row)), batch.column("version").take(pa.array(row)),
                 pa.array(start)], ["h1", "h2", "n", "id", "version", "start"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Neighbouring windows of a text as one span, as far as they come together."""
        for batch in batches:
            ids, version, start = (batch.column(c) for c in ("id", "version", "start"))
            own, at = ids.fill_null(-2 ** 63).to_numpy(), start.to_numpy()
            text = version.to_numpy()
            order = np.lexsort((at, text, own))
            own, text, at = own[order], text[order], at[order]
            new = np.ones(len(at), bool)
            new[1:] = (own[1:] != own[:-1]) | (text[1:] != text[:-1]) | (at[1:] > at[:-1] + 1)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(at))[:len(first)] - 1
            rows = pa.array(order[first])
            yield pa.RecordBatch.from_arrays(
                [ids.take(rows), version.take(rows), pa.array(at[first]), pa.array(at[last] + length)],
                ["id", "version", "start", "stop"])

    def common_spans() -> DataFrame:
        """The repeated windows around common anchors, as (id, version, start, stop)."""
        schema = "h1 long, h2 long, n long, id long, version long, start long"
        (source.mapInArrow(lambda batches: windows(batches, True), schema)
         .groupBy("h1", "h2").agg(F.sum("n").alias("n"),
                                  F.min(F.struct("id", "version", "start")).alias("first"))
         .where("n > 1").select("h1", "h2", "first").write.parquet(f"{path}/earliest"))
        earliest = spark.read.parquet(f"{path}/earliest")
        return (source.mapInArrow(lambda batches: windows(batches, False), schema)
                .join(earliest, ["h1", "h2"])
                .where(F.struct("id", "version", "start") != F.col("first"))
                .select("id", "version", "start")
                .mapInArrow(joined, "id long, version long, start long, stop long"))

    def induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solve(block: pa.Table) -> pa.RecordBatch:
            block = block.combine_chunks()
            segments = np.frombuffer(b"".join(block.column("segment").to_pylist()),
                                     np.uint8).reshape(-1, width)
            place, size = block.column("place").to_numpy().astype(np.int64), block.column("size").to_numpy()
            ids = block.column("id").fill_null(-2 ** 63).to_numpy()
            version = block.column("version").to_numpy()
            sort = np.lexsort((place, version, ids))
            new = np.zeros(len(sort), bool)  # rows that repeat a document are in the same place
            for column in (ids, version, place):
                new[1:] |= column[sort][1:] != column[sort][:-1]
            order = np.empty(len(ids), np.int64)
            order[sort] = np.cumsum(new)
            again = repeated_in_block(segments, np.maximum(0, before - place),
                                      size - length - place + before, order, length)
            edge = np.diff(np.pad(again, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            row, start = np.nonzero(edge == 1)
            stop = np.nonzero(edge == -1)[1]
            return pa.RecordBatch.from_arrays(
                [block.column("id").combine_chunks().take(pa.array(row)),
                 block.column("version").combine_chunks().take(pa.array(row)),
                 pa.array(place[row] + start - before),
                 pa.array(place[row] + stop - before + length - 1)],
                ["id", "version", "start", "stop"])

        def all_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
            """The spans of segments that equal an earlier one."""
            place, size = (batch.column(c).to_numpy().astype(np.int64) for c in ("place", "size"))
            return pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("version"), pa.array(np.maximum(0, place - before)),
                 pa.array(np.minimum(place + length, size))], ["id", "version", "start", "stop"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            equal = pc.equal(pc.binary_length(batch.column("segment")), 0)
            yield all_windows(batch.filter(equal))
            batch = batch.filter(pc.invert(equal))
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(b.num_rows for b in held) >= block_segments:
                block = pa.Table.from_batches(held)
                anchor = block.column("anchor").to_numpy()
                whole = int(np.searchsorted(anchor, anchor[-1]))  # the last may go on
                if whole:
                    yield solve(block.slice(0, whole))
                    held = block.slice(whole).combine_chunks().to_batches()
        if held:
            yield solve(pa.Table.from_batches(held))

    key = ["id", "version"]
    spans = (source.join(places.where(F.size("places") > 0),
                         (source.id.eqNullSafe(places.id)) & (source.version == places.version))
             .select(source.id, source.version, "text", "places")
             .mapInArrow(cut, "id long, version long, place int, size int, anchor long, "
                              "segment binary")
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(induce, "id long, version long, start long, stop long"))
    if len(common.value):
        spans = spans.unionByName(common_spans())
    spans = spans.groupBy(*key).agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    spans.write.parquet(f"{path}/spans")
    spans = spark.read.parquet(f"{path}/spans")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            sizes, removed, runs, kept = [], [], [], []
            for k, found in enumerate(batch.column("spans").to_pylist()):
                own = data[offsets[k]:offsets[k + 1]]
                change = np.zeros(len(own) + 1, np.int64)
                for span in found or ():
                    change[span["start"]] += 1
                    change[span["stop"]] -= 1
                gone = np.cumsum(change)[:-1] > 0
                sizes.append(len(own))
                removed.append(int(gone.sum()))
                runs.append(int((gone & ~np.append(False, gone[:-1])).sum()) if len(own) else 0)
                kept.append(own[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                [id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    return (source.join(spans, source.id.eqNullSafe(spans.id) & (source.version == spans.version),
                        "left").select(source.id, "text", "spans")
            .mapInArrow(keep, f"{id_col} long, n_bytes long, n_removed long, n_spans long, "
                              "kept binary"))
