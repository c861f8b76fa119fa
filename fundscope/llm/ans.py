"""Token files: ids compressed with a static range asymmetric numeral system (rANS).

A token folder is a Parquet folder with one row per *segment*: some two million ids of
whole documents in ascending ``doc_id`` order. A segment has one frequency table, counted
over all its ids and shared by its blocks. Each block of 16,384 ids is encoded on its own
as 64 interleaved lanes, and the segment keeps, per block, a checkpoint (the place of its
first code word and the lanes' end states) and the checksum of its ids. So segments decode
in parallel tasks, blocks decode independently of each other, and a damaged block is
reported instead of read. numpy steps through all blocks of a segment together.

Columns of a segment: ``shard`` (the writing task, in document order), ``segment`` (its
number in the shard), ``start`` (ids of the shard before it), ``n_tokens``, ``doc_ids``,
``doc_lengths``, ``frequencies`` (zlib: the used ids as differences, then their
frequencies, 4 bytes each, little-endian), ``states`` (8 bytes a lane), ``words`` (code
words of each block), ``checksums`` (crc32 of each block's ids) and ``payload`` (code words
of 4 bytes, in reading order).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .arrays import bounded_slices
from .tokens import TokenEncoder

SEGMENT_TOKENS = 1 << 21
BLOCK_TOKENS = 1 << 14
LANES = 64
SCALE = 20  # frequencies of a table sum to 2 ** SCALE
LOW = np.uint64(1 << 31)  # a lane's state stays within [2 ** 31, 2 ** 63)
_TOP = np.uint64(63 - SCALE)
_SHIFT, _WORD = np.uint64(SCALE), np.uint64(32)
_SLOTS = np.uint64((1 << SCALE) - 1)

SEGMENT_SCHEMA = ("shard int, segment int, start long, n_tokens long, doc_ids array<long>, "
                  "doc_lengths array<long>, frequencies binary, states binary, "
                  "words array<long>, checksums array<long>, payload binary")


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(used ids, their frequencies), the frequencies at least 1 and summing to 2**SCALE."""
    count = np.bincount(ids)
    used = np.flatnonzero(count)
    if len(used) > 1 << (SCALE - 1):
        raise ValueError(f"{len(used)} different ids in a segment; at most {1 << (SCALE - 1)}")
    spare = (1 << SCALE) - len(used)
    share = 1 + count[used] * spare // len(ids)
    share[np.argmax(share)] += (1 << SCALE) - share.sum()
    return used.astype(np.uint32), share.astype(np.uint32)


def encode_ids(ids: np.ndarray) -> dict:
    """Encode a non-empty array of ids; the result has the coded columns of a segment."""
    used, share = frequency_table(ids)
    start = (np.cumsum(share) - share).astype(np.uint64)
    rank = np.zeros(int(used[-1]) + 1, np.uint32)
    rank[used] = np.arange(len(used))
    n_blocks = -(-len(ids) // BLOCK_TOKENS)
    # The last block is filled up with the cheapest id; n_tokens tells where it ends.
    filled = np.full(n_blocks * BLOCK_TOKENS, used[np.argmax(share)], np.uint32)
    filled[:len(ids)] = ids
    share = share.astype(np.uint64)
    words, sizes, states = [], [], []
    group = max(1, SEGMENT_TOKENS // BLOCK_TOKENS)
    for b in range(0, n_blocks, group):  # long documents: a bounded number of blocks at once
        part = rank[filled[b * BLOCK_TOKENS:(b + group) * BLOCK_TOKENS]]
        part = part.reshape(-1, BLOCK_TOKENS // LANES, LANES)
        state = np.full((len(part), LANES), LOW)
        out = np.zeros(part.shape, np.uint32)
        given = np.zeros(part.shape, bool)
        for step in range(part.shape[1] - 1, -1, -1):
            symbol = part[:, step]
            f = share[symbol]
            full = state >= f << _TOP
            given[:, step] = full
            out[:, step] = state  # the low 32 bits
            state = np.where(full, state >> _WORD, state)
            whole = state // f
            state = (whole << _SHIFT) + (state - whole * f) + start[symbol]
        words.append(out[given])
        sizes.append(given.sum((1, 2)))
        states.append(state)
    return {"frequencies": zlib.compress(np.diff(used, prepend=np.uint32(0)).tobytes()
                                         + share.astype(np.uint32).tobytes(), 1),
            "states": np.concatenate(states).tobytes(),
            "words": np.concatenate(sizes).tolist(),
            "checksums": [zlib.crc32(ids[k:k + BLOCK_TOKENS])
                          for k in range(0, len(ids), BLOCK_TOKENS)],
            "payload": np.concatenate(words).tobytes()}


def decode_ids(segment: dict) -> np.ndarray:
    """The ids of a segment; raises ``ValueError`` when a block's checksum is wrong."""
    table = np.frombuffer(zlib.decompress(segment["frequencies"]), np.uint32)
    used, share = np.cumsum(table[:len(table) // 2], dtype=np.uint32), table[len(table) // 2:]
    symbol = np.repeat(np.arange(len(used), dtype=np.uint32), share)
    slot_id, slot_share = used[symbol], share[symbol]
    slot_place = np.arange(1 << SCALE, dtype=np.uint32) - (np.cumsum(share) - share)[symbol]
    slot_place = slot_place.astype(np.uint32)
    stream = np.frombuffer(segment["payload"], np.uint32)
    stream = np.append(stream, np.uint32(0))
    sizes = np.array(segment["words"], np.int64)
    states = np.frombuffer(segment["states"], np.uint64).reshape(-1, LANES)
    begin = np.cumsum(sizes) - sizes
    parts, group = [], max(1, SEGMENT_TOKENS // BLOCK_TOKENS)
    for b in range(0, len(sizes), group):
        state, at = states[b:b + group].copy(), begin[b:b + group, None].copy()
        out = np.empty((len(state), BLOCK_TOKENS // LANES, LANES), np.uint32)
        for step in range(out.shape[1]):
            slot = (state & _SLOTS).astype(np.int64)
            out[:, step] = slot_id[slot]
            state = slot_share[slot] * (state >> _SHIFT) + slot_place[slot]
            need = state < LOW
            order = np.cumsum(need, axis=1)
            word = stream[np.minimum(at + order - 1, len(stream) - 1)]
            state = np.where(need, (state << _WORD) | word, state)
            at += order[:, -1:]
        parts.append(out.reshape(-1))
    ids = np.concatenate(parts)[:segment["n_tokens"]]
    for k, want in enumerate(segment["checksums"]):
        if zlib.crc32(ids[k * BLOCK_TOKENS:(k + 1) * BLOCK_TOKENS]) != want:
            raise ValueError(f"shard {segment['shard']}, segment {segment['segment']}: "
                             f"block {k} is damaged")
    return ids


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int, bounds: list[int]) -> DataFrame:
    """(shard, doc_id, wide, ids) of every document: its ids as bytes, two for each id or, if
    ``wide``, four. ``bounds`` are the doc_ids at which a new shard begins."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, starts = TokenEncoder.shared(tokenizer), np.array(bounds, np.int64)
        for batch in bounded_slices(batches, "text"):
            ids, offsets = encoder.encode(batch.column("text"))
            ended = np.insert(ids, offsets[1:], end_id)
            ends = offsets + np.arange(batch.num_rows + 1)
            wide = bool(ended.max() > 0xFFFF)
            ended = ended.astype("<u4" if wide else "<u2")
            doc_id = batch.column("doc_id")
            shard = np.searchsorted(starts, doc_id.fill_null(-1 << 63).to_numpy(), side="right")
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard.astype(np.int32)), doc_id, pa.array([wide] * batch.num_rows),
                 pa.Array.from_buffers(pa.binary(), batch.num_rows, [
                     None, pa.py_buffer((ends * ended.itemsize).astype(np.int32)),
                     pa.py_buffer(ended)])],
                ["shard", "doc_id", "wide", "ids"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text"))
            .mapInArrow(encode, "shard int, doc_id long, wide boolean, ids binary"))


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                 shards: int | None = None) -> None:
    """Write the token folder of ``docs`` (``doc_id``, ``text``) to the new folder ``path``.

    ``tokenizer`` is the path of a vocabulary file that every worker can read. Each
    document ends with ``end_id``; a NULL or empty text is that id alone, rows with equal
    ``doc_id`` are all kept, and rows without one come first. Texts are encoded where they are
    read; their ids are then dealt to ``shards`` tasks (by default as many as a shuffle has) by
    ranges of ``doc_id``. A task holds one segment at a time, or one text.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    inner = [k / shards for k in range(1, shards)]
    numbers = docs.select(F.col("doc_id").cast("long"))
    bounds = sorted({int(x) for x in numbers.approxQuantile("doc_id", inner, 0.25 / shards)})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        doc_ids, lengths, parts, start, segment = [], [], [], 0, 0

        def close() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            row = {"shard": shard, "segment": segment, "start": start, "n_tokens": len(ids),
                   "doc_ids": doc_ids, "doc_lengths": lengths, **encode_ids(ids)}
            return pa.RecordBatch.from_pylist([row], SEGMENT_ARROW)

        held = 0
        for batch in batches:
            for doc_id, wide, ids in zip(*(batch.column(c).to_pylist()
                                           for c in ("doc_id", "wide", "ids"))):
                part = np.frombuffer(ids, "<u4" if wide else "<u2").astype(np.uint32)
                if held and held + len(part) > SEGMENT_TOKENS:
                    yield close()
                    start, segment, held = start + held, segment + 1, 0
                    doc_ids, lengths, parts = [], [], []
                doc_ids.append(doc_id)
                lengths.append(len(part))
                parts.append(part)
                held += len(part)
        if held:
            yield close()

    (encode_documents(docs, tokenizer, end_id, bounds).repartitionById(shards, F.col("shard"))
     .drop("shard").sortWithinPartitions("doc_id")
     .mapInArrow(pack, SEGMENT_SCHEMA).write.parquet(path))


SEGMENT_ARROW = pa.schema([
    ("shard", pa.int32()), ("segment", pa.int32()), ("start", pa.int64()),
    ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_lengths", pa.list_(pa.int64())), ("frequencies", pa.binary()),
    ("states", pa.binary()), ("words", pa.list_(pa.int64())),
    ("checksums", pa.list_(pa.int64())), ("payload", pa.binary())])


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of a token folder: doc_id, start, n_tokens, ids_crc32 and, ``with_ids``, ids.

    ``start`` counts the ids of all documents before this one in the folder."""
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                ids = decode_ids(row)
                ends = np.cumsum(row["doc_lengths"])
                starts = ends - row["doc_lengths"]
                columns = [pa.array([row["shard"]] * len(ends), pa.int32()),
                           pa.array(row["doc_ids"], pa.int64()),
                           pa.array(starts + row["start"]),
                           pa.array(row["doc_lengths"], pa.int64()),
                           pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)],
                                    pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(
                        pa.array(np.append(starts, len(ids)), pa.int32()),
                        pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(
                    columns, ["shard", "doc_id", "start", "n_tokens", "ids_crc32", "ids"]
                    [:len(columns)])

    schema = "shard int, doc_id long, start long, n_tokens long, ids_crc32 long"
    documents = segments.mapInArrow(decode, schema + ", ids array<int>" * with_ids)
    # One row per writing task.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (segments.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return (documents.join(F.broadcast(shards), "shard")
            .withColumn("start", F.col("start") + F.col("before")).drop("shard", "before"))
