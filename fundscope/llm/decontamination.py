"""Benchmark passages in documents: SimHash windows, Hamming blocks, exact similarity.

For every benchmark item, documents are searched for windows of the item's size:

1. A window can only be similar enough if it shares a five-word shingle with an item, so
   windows are laid where a document has such a shingle, aligned with the item's own.
2. Each window gets a 64-bit SimHash of its words. The items' fingerprints are indexed by
   eight blocks of eight bits: two fingerprints that differ in at most 23 bits differ by at
   most two bits in some block, so looking up each block with up to two bits flipped finds
   every item within that radius.
3. The weighted Jaccard similarity of the shingles decides, exactly.

Items are sent to the tasks in blocks of bounded size; each block is searched against all
documents, which are never shuffled. Words are compared with A-Z as a-z.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import bounded_slices, shingles_of, words_of

SHINGLE_WORDS = 5
RADIUS = 23
BLOCK_ITEMS = 20_000
_FLIPS = np.array([0] + [sum(1 << b for b in bits) for n in (1, 2)
                         for bits in combinations(range(8), n)], np.uint8)
_BITS = np.arange(64, dtype=np.uint64)


def simhash(words: np.ndarray) -> np.uint64:
    """The sign of each bit's sum over the words' hashes."""
    ones = ((words[:, None] >> _BITS) & np.uint64(1)).sum(0)
    return np.bitwise_or.reduce((ones * 2 > len(words)).astype(np.uint64) << _BITS)


class ItemIndex:
    """Items with their shingles and the Hamming blocks of their fingerprints."""

    def __init__(self, ids: list, texts: list[str]):
        words = words_of(pa.array(texts, pa.string()), lower=True)
        owner, shingle = shingles_of(words, SHINGLE_WORDS)
        size = words.counts()
        long_enough = size[owner] >= SHINGLE_WORDS
        owner, shingle = owner[long_enough], shingle[long_enough]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        order = np.argsort(shingle, kind="stable")
        self.ids, self.size = ids, size
        self.shingle, self.owner, self.place = shingle[order], owner[order], place[order]
        self.bags = [Counter() for _ in ids]
        for k, h in zip(owner.tolist(), shingle.tolist()):
            self.bags[k][h] += 1
        prints = np.array([simhash(words.hash[a:b]) if b - a >= SHINGLE_WORDS else 0 for a, b in
                           zip(words.first[:-1], words.first[1:])], np.uint64)
        self.prints = prints
        self.blocks = [[[] for _ in range(256)] for _ in range(8)]
        for k, parts in enumerate(prints.view(np.uint8).reshape(-1, 8).tolist()):
            if size[k] >= SHINGLE_WORDS:
                for block, value in enumerate(parts):
                    self.blocks[block][value].append(k)

    def within(self, fingerprint: np.uint64) -> np.ndarray:
        """All items whose fingerprints differ from this one in at most ``RADIUS`` bits."""
        parts = np.array([fingerprint]).view(np.uint8)
        found = {k for block, value in enumerate(parts)
                 for near in (value ^ _FLIPS).tolist() for k in self.blocks[block][near]}
        found = np.array(sorted(found), np.int64)
        return found[np.bitwise_count(self.prints[found] ^ fingerprint) <= RADIUS]

    def search(self, column: pa.Array, threshold: float) -> Iterator[tuple]:
        """(text, item, first word, words, similarity) of each text's best window per item."""
        words = words_of(column, lower=True)
        n = words.counts()
        text, shingle = shingles_of(words, SHINGLE_WORDS)
        left = np.searchsorted(self.shingle, shingle, "left")
        hits = np.flatnonzero(self.shingle[np.minimum(left, len(self.shingle) - 1)] == shingle)
        hits = hits[n[text[hits]] >= SHINGLE_WORDS]
        if not len(hits):
            return
        per_text = np.maximum(n - SHINGLE_WORDS + 1, np.minimum(n, 1))
        base = np.cumsum(per_text) - per_text
        right = np.searchsorted(self.shingle, shingle[hits], "right")
        number = right - left[hits]
        at = np.repeat(left[hits] - np.cumsum(number) + number, number) + np.arange(number.sum())
        hit = np.repeat(hits, number)
        size = self.size[self.owner[at]]
        start = np.clip(hit - base[text[hit]] - self.place[at], 0,
                        np.maximum(n[text[hit]] - size, 0))
        best: dict[tuple[int, int], tuple] = {}
        for t, first, length in np.unique(np.stack([text[hit], start, size], 1), axis=0).tolist():
            length = min(length, int(n[t]) - first)
            w = words.first[t] + first
            bag = Counter(shingle[base[t] + first:base[t] + first + length - SHINGLE_WORDS + 1]
                          .tolist())
            for k in self.within(simhash(words.hash[w:w + length])).tolist():
                shared = (bag & self.bags[k]).total()
                near = shared / (bag.total() + self.bags[k].total() - shared)
                if near >= threshold and near > best.get((t, k), (0, 0, 0))[2]:
                    best[t, k] = (first, length, near)
        for (t, k), window in best.items():
            yield t, self.ids[k], *window


def find_passages(docs: DataFrame, items: DataFrame, threshold: float = 0.8,
                  id_col: str = "doc_id", text: str = "text", item_col: str = "item_id",
                  item_text: str = "text") -> DataFrame:
    """Windows of ``docs`` that are similar to an item by ``threshold`` or more.

    Columns: id_col, item_id, first_word, n_words, similarity; one row per document and item.
    NULL and empty texts match nothing, nor do items of fewer than five words. Rows are
    searched one by one, so equal rows are all found."""
    spark = docs.sparkSession
    schema = f"{id_col} long, item_id string, first_word long, n_words long, similarity double"
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    found = spark.createDataFrame([], schema)
    block: list = []

    def search(rows: list) -> DataFrame:
        sent = spark.sparkContext.broadcast(([r[0] for r in rows], [r[1] for r in rows]))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(*sent.value)
            for batch in bounded_slices(batches, "text"):
                rows = list(index.search(batch.column("text"), threshold)) if len(
                    index.shingle) else []
                cols = list(zip(*rows)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(cols[0], pa.int64())),
                     *map(pa.array, cols[1:], (pa.string(), pa.int64(), pa.int64(), pa.float64()))],
                    [id_col, "item_id", "first_word", "n_words", "similarity"])

        return source.mapInArrow(run, schema)

    for row in items.select(F.col(item_col).cast("string"), item_text).toLocalIterator():
        block.append((row[0], row[1] or ""))
        if len(block) == BLOCK_ITEMS:
            found, block = found.unionByName(search(block)), []
    return found.unionByName(search(block)) if block else found
