"""Near-duplicate documents by weighted word shingles: BagMinHash, bands, exact overlap.

*Signatures.* A document is a multiset of five-word shingles. The weight axis is cut at 1,
2, 4, 8 and so on, and every (shingle, interval) has its own random but reproducible Poisson
process, with a rate equal to the interval's length. A point has a time, a place in the
interval and one of the signature's components; it counts for a document if its place lies
below the shingle's weight there. Each component keeps its earliest point, so two documents
agree in a component with a probability of exactly their weighted Jaccard similarity.
Points come in order of time, and a process stops once it is later than all that its
document still needs, so most shingles take part in two or three rounds only.

*Candidates.* Components are banded, and documents that share a band meet in a bucket.

*Profiles.* Before any text is sent, pairs are compared by profile: the number of shingles and
one byte of each component. Numbers of shingles further apart than the threshold allows rule a
pair out for certain. So does an agreement of five standard deviations less than a pair at the
threshold has; that loses about one such pair in three million.

*Links.* Exact copies are one candidate. In a bucket, every text is compared with one hub, the
least id, and then with a second one unless both are linked already. What is still apart then
is compared with all members of its buckets, so a chain of links is
found whole, while a large group of copies costs its size and not its square. That last step
works on blocks of texts: a task indexes one block's shingles and counts each text of another
block against it, so no text is sent once for every pair. Only texts whose profile has a
plausible partner in the bucket take part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from .arrays import ODD, bounded_slices, mix, shingles_of, words_of

SHINGLE_WORDS = 5
#: A pair at similarity 0.8 shares one of 20 bands of 5 components with probability 0.9996.
BANDS, ROWS = 20, 5
#: Characters in a block of texts that one task compares with another block.
BLOCK_CHARS = 4_000_000
#: Profiles in a block that one task compares with another block.
BLOCK_PROFILES = 4096
#: Ids that are sent to every task to pick out rows there; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def shingle_weights(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, weight): each different shingle of each text and its count."""
    text, shingle = shingles_of(words_of(column), size)
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    at = np.flatnonzero(new)
    return text[at], shingle[at], np.diff(np.append(at, len(text)))


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_texts: int,
               components: int) -> np.ndarray:
    """The BagMinHash signature (times of the earliest points) of each text; texts without
    shingles have infinite times."""
    best = np.full(n_texts * components, np.inf)
    owner, seed, low, length, reach = [text], [shingle], [np.zeros(len(text))], \
        [np.ones(len(text))], [weight.astype(float)]
    start = 1
    while (over := weight > start).any():  # the intervals [1, 2), [2, 4), [4, 8) ...
        owner.append(text[over])
        seed.append(mix(mix(shingle[over]) ^ np.uint64(start)))
        low.append(np.full(over.sum(), float(start)))
        length.append(np.full(over.sum(), float(start)))
        reach.append(weight[over].astype(float))
        start *= 2
    owner, seed, low, length, reach = map(np.concatenate, (owner, seed, low, length, reach))
    time = np.zeros(len(owner))
    while len(owner):
        seed = mix(seed + ODD)
        time = time - np.log1p((seed >> np.uint64(11)) * -(2.0 ** -53)) / length
        draw = mix(seed ^ ODD)
        place = low + (draw >> np.uint64(32)) * 2.0 ** -32 * length
        slot = owner * components + (draw & np.uint64(0xFFFFFFFF)).astype(np.int64) % components
        counts = place < reach
        np.minimum.at(best, slot[counts], time[counts])
        latest = best.reshape(n_texts, components).max(axis=1)
        live = np.flatnonzero(time < latest[owner])
        owner, seed, low, length, reach, time = (
            x[live] for x in (owner, seed, low, length, reach, time))
    return best.reshape(n_texts, components)


def band_keys(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """id, copy (hashes that equal texts share), the keys of the signature's bands and the
    profile: the number of shingles and a byte of each component."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            n = batch.num_rows
            text, shingle, weight = shingle_weights(batch.column("text"), size)
            best = signatures(text, shingle, weight, n, bands * rows)
            key = np.tile(np.arange(bands, dtype=np.uint64), (n, 1))
            for r in range(rows):
                key = mix(key * ODD + best.view(np.uint64).reshape(n, bands, rows)[:, :, r])
            some = np.isfinite(best[:, 0])  # a text without words is like no other
            ends = np.concatenate([[0], np.cumsum(some * bands)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("h1"), batch.column("h2"),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                          pa.array(key[some].reshape(-1).view(np.int64))),
                 pa.array(np.bincount(text, weight, n).astype(np.int64)),
                 pa.Array.from_buffers(pa.binary(), n, [
                     None, pa.py_buffer((np.arange(n + 1) * bands * rows).astype(np.int32)),
                     pa.py_buffer(mix(best.view(np.uint64)).astype(np.uint8))])],
                ["id", "h1", "h2", "bands", "total", "bytes"])

    return (docs.select("id", F.xxhash64("text").alias("h1"),
                        F.xxhash64(F.lit(1), "text").alias("h2"), "text")
            .mapInArrow(sign, "id long, h1 long, h2 long, bands array<long>, total long, "
                              "bytes binary"))


def agreeing(total_a: np.ndarray, bytes_a: np.ndarray, total_b: np.ndarray, bytes_b: np.ndarray,
             threshold: float) -> np.ndarray:
    """Whether profiles leave a similarity of ``threshold`` possible (see the module's text)."""
    n = bytes_a.shape[-1]
    least = n * threshold - 5 * (n * threshold * (1 - threshold)) ** 0.5
    return ((np.minimum(total_a, total_b) >= threshold * np.maximum(total_a, total_b))
            & ((bytes_a == bytes_b).sum(axis=-1) >= least))


def _bytes(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def plausible(pairs: DataFrame, profiles: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose profiles agree well enough to compare their texts."""
    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = agreeing(*[f(batch.column(c)) for c, f in (
                    ("total_a", np.asarray), ("bytes_a", _bytes), ("total_b", np.asarray),
                    ("bytes_b", _bytes))], threshold)
                yield batch.select(["a", "b"]).filter(pa.array(near))

    return (pairs.join(profiles.toDF("a", "total_a", "bytes_a"), "a")
            .join(profiles.toDF("b", "total_b", "bytes_b"), "b")
            .select("a", "b", "total_a", "bytes_a", "total_b", "bytes_b")
            .mapInArrow(agree, "a long, b long"))


def overlaps(left: pa.Array, right: pa.Array, size: int) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts: shared over all shingles."""
    parts = [shingle_weights(c, size) for c in (left, right)]
    text = np.concatenate([p[0] for p in parts])
    shingle = np.concatenate([p[1] for p in parts])
    weight = np.concatenate([p[2] for p in parts])
    total = np.bincount(text, weight, len(left))
    order = np.lexsort((shingle, text))
    text, shingle, weight = text[order], shingle[order], weight[order]
    both = np.flatnonzero((text[1:] == text[:-1]) & (shingle[1:] == shingle[:-1]))
    shared = np.bincount(text[both], np.minimum(weight[both], weight[both + 1]), len(left))
    return shared / np.maximum(total - shared, 1)


def of_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` whose id is in ``ids`` (distinct, stored). Texts stay where they are
    read as long as the ids are few enough to be sent there."""
    few = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return df.join(F.broadcast(ids) if few else ids, "id", "left_semi")


def linked(pairs: DataFrame, texts: DataFrame, threshold: float, size: int, keep) -> DataFrame:
    """The pairs (a, b) whose texts overlap by ``threshold`` or more."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text_a"):
            near = overlaps(batch.column("text_a"), batch.column("text_b"), size) >= threshold
            yield batch.select(["a", "b"]).filter(pa.array(near))

    # Only these texts are sent at all.
    texts = of_ids(texts, keep(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()))
    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    return both.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def block_links(left: pa.Table, right: pa.Table, threshold: float, size: int) -> pa.Table:
    """Links (a, b) between texts of two blocks that are in different classes (``cls``), one for
    each pair of classes. The blocks have columns id, cls and text."""
    def multiset(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """(text, item): the n-th copy of a shingle is an item of its own."""
        text, shingle, weight = shingle_weights(table.column("text").combine_chunks(), size)
        copy = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
        return np.repeat(text, weight), mix(np.repeat(shingle, weight) + copy.astype(np.uint64) * ODD)

    (text_a, item_a), (text_b, item_b) = multiset(left), multiset(right)
    total_a = np.bincount(text_a, minlength=len(left))
    total_b = np.bincount(text_b, minlength=len(right))
    order = np.argsort(item_b, kind="stable")
    text_b, item_b = text_b[order], item_b[order]
    first = np.searchsorted(item_b, item_a, "left")
    found = np.searchsorted(item_b, item_a, "right") - first
    bounds = np.searchsorted(text_a, np.arange(len(left) + 1))
    cls_a, cls_b = (t.column("cls").to_numpy() for t in (left, right))
    links: dict[tuple[int, int], tuple[int, int]] = {}
    for a in range(len(left)):
        start, n = (x[bounds[a]:bounds[a + 1]] for x in (first, found))
        at = np.repeat(start - (np.cumsum(n) - n), n) + np.arange(n.sum())
        shared = np.bincount(text_b[at], minlength=len(right))
        near = (shared >= threshold * (total_a[a] + total_b - shared)) & (cls_b != cls_a[a])
        for b in np.flatnonzero(near):
            links.setdefault((cls_a[a], cls_b[b]), (a, b))
    a, b = np.array(list(links.values()), np.int64).reshape(-1, 2).T
    return pa.table({"a": left.column("id").take(pa.array(a)),
                     "b": right.column("id").take(pa.array(b))})


def plausible_in_blocks(left: pa.Table, right: pa.Table, threshold: float) -> pa.Table:
    """(key, id) of the texts of two blocks that have a plausible partner in another class."""
    (cls_a, total_a, bytes_a), (cls_b, total_b, bytes_b) = (
        (t.column("cls").to_numpy(), t.column("total").to_numpy(),
         _bytes(t.column("bytes").combine_chunks())) for t in (left, right))
    some_a, some_b = np.zeros(len(left), bool), np.zeros(len(right), bool)
    for a in range(len(left)):
        near = (cls_b != cls_a[a]) & agreeing(total_a[a], bytes_a[a], total_b, bytes_b, threshold)
        some_a[a] = near.any()
        some_b |= near
    return pa.concat_tables([side.select(["key", "id"]).filter(pa.array(some))
                             for side, some in ((left, some_a), (right, some_b))])


def in_blocks(placed: DataFrame, payload: DataFrame, block_size: int, compare, schema: str
              ) -> DataFrame:
    """``compare(left, right)`` for blocks of each bucket: every text that is ``apart`` from its
    bucket's hub meets all others of the bucket.

    ``payload`` has id, ``size`` and what the blocks need of a text. A large bucket is cut into
    blocks of about ``block_size``, and every two of them are a group."""
    placed = placed.join(payload.select("id", "size"), "id")
    blocks = (placed.groupBy("key")
              .agg(F.ceil(F.sum(F.when(F.col("apart"), F.col("size"))) / block_size).alias("rows"),
                   F.ceil(F.sum("size") / block_size).alias("cols"))
              .where("rows > 0"))
    placed = placed.join(blocks, "key")
    own = F.xxhash64("id")
    left = placed.where("apart").select(
        "key", F.pmod(own, "rows").alias("i"), F.explode(F.expr("sequence(0, cols - 1)")).alias("j"),
        "id", "cls")
    right = placed.select(
        "key", F.explode(F.expr("sequence(0, rows - 1)")).alias("i"), F.pmod(own, "cols").alias("j"),
        "id", "cls")
    needed = [c for c in payload.columns if c not in ("id", "size")]
    group = ["key", "i", "j"]
    # Both sides come from the same tables, so each names its columns anew.
    left, right = (side.join(payload, "id")
                   .select(*group, F.struct("key", "id", "cls", *needed).alias(name))
                   .select(*[F.col(c).alias(f"{name}_{c}") for c in group], f"{name}.*")
                   .groupBy(*[f"{name}_{c}" for c in group])
                   for name, side in (("left", left), ("right", right)))
    return left.cogroup(right).applyInArrow(compare, schema)


def plausible_members(placed: DataFrame, profiles: DataFrame, threshold: float) -> DataFrame:
    """The rows of ``placed`` that have a plausible partner in their bucket, by profile."""
    found = in_blocks(placed, profiles.withColumn("size", F.lit(1)), BLOCK_PROFILES,
                      lambda a, b: plausible_in_blocks(a, b, threshold), "key long, id long")
    return placed.join(found.distinct(), ["key", "id"], "left_semi")


def bucket_links(placed: DataFrame, texts: DataFrame, threshold: float, size: int,
                 block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Links (a, b) between every text that is ``apart`` from its bucket's hub and all others of
    the bucket."""
    return in_blocks(placed, texts.withColumn("size", F.length("text")), block_chars,
                     lambda a, b: block_links(a, b, threshold, size), "a long, b long")


class _Tables:
    """Intermediate tables of one run, below a new folder of the shared storage."""

    def __init__(self, spark):
        self.spark, self.path, self.n = spark, scratch_path(spark, "near"), 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.n += 1
        df.write.parquet(f"{self.path}/{self.n}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{self.n}")


def merge_classes(classes: DataFrame, links: DataFrame, keep) -> DataFrame:
    """(id, cls) after joining the classes of linked ids; a class is named by its least id.

    Each round every class takes the least name among its neighbours' and then that name's own
    new name, which halves long chains; it ends when nothing changes."""
    named = classes.select(F.col("id"), F.col("cls"))
    edges = (links.join(named.toDF("a", "x"), "a").join(named.toDF("b", "y"), "b")
             .where("x != y").select("x", "y"))
    edges = keep(edges.union(edges.select("y", "x")).distinct())
    names = keep(edges.select(F.col("x").alias("node"), F.col("x").alias("name")).distinct())
    while True:
        least = (edges.join(names.toDF("y", "other"), "y").groupBy("x")
                 .agg(F.min("other").alias("other")))
        step = names.join(least.withColumnRenamed("x", "node"), "node").select(
            "node", F.least("name", "other").alias("new"), "name")
        step = keep(step)
        if step.where("new != name").isEmpty():
            break
        jump = step.select(F.col("node").alias("new"), F.col("new").alias("next"))
        names = keep(step.join(jump, "new").select("node", F.least("new", "next").alias("name")))
    return keep(classes.join(names.withColumnRenamed("node", "cls"), "cls", "left")
                .select("id", F.coalesce("name", "cls").alias("cls")))


def place(members: DataFrame, classes: DataFrame, keep) -> DataFrame:
    """(key, id, cls, hub, apart) of the buckets that hold several classes. The hub is any text of
    the bucket, not the same one in all of a group's buckets; texts of other classes are apart."""
    placed = members.select("key", "id").join(classes, "id")
    hubs = (placed.groupBy("key")
            .agg(F.min(F.struct(F.xxhash64("id", "key").alias("o"), "id", "cls")).alias("hub"),
                 F.min("cls").alias("low"), F.max("cls").alias("high"))
            .where("low != high")
            .select("key", F.col("hub.id").alias("hub"), F.col("hub.cls").alias("hub_cls")))
    return keep(placed.join(hubs, "key")
                .select("key", "id", "cls", "hub", F.expr("cls != hub_cls").alias("apart")))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, size: int = SHINGLE_WORDS,
                    bands: int = BANDS, rows: int = ROWS, id_col: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(id_col, class_id) for every row of ``docs``: documents in one class are linked by
    similarities of ``threshold`` or more; ``class_id`` is the least id of the class.

    Texts shorter than ``size`` words are one shingle. Equal texts share a class, NULL and
    empty ones as well. Rows that repeat an id get an answer each; rows without an id have
    the class of their copies, or none."""
    keep = _Tables(docs.sparkSession).keep
    docs = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    signed = keep(band_keys(docs, size, bands, rows))
    # Copies are counted as one from here on; the partial minimum takes a hot text's rows.
    unique = keep(signed.where("id is not null").groupBy("h1", "h2")
                  .agg(F.min(F.struct("id", "bands", "total", "bytes")).alias("first"))
                  .select("h1", "h2", "first.*"))
    buckets = unique.select("id", F.explode("bands").alias("key"))
    crowded = (buckets.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("hub"))
               .where("n > 1"))
    members = keep(buckets.join(crowded, "key"))
    classes = keep(members.select("id", F.col("id").alias("cls")).distinct())
    texts = keep(of_ids(docs, classes.select("id")))
    profiles = keep(unique.select("id", "total", "bytes").join(classes, "id", "left_semi"))

    def join_linked(classes: DataFrame, pairs: DataFrame) -> DataFrame:
        pairs = keep(plausible(pairs.distinct(), profiles, threshold))
        links = keep(linked(pairs, texts, threshold, size, keep))
        return classes if links.isEmpty() else merge_classes(classes, links, keep)

    classes = join_linked(classes, members.where("id != hub")
                          .select(F.col("hub").alias("a"), F.col("id").alias("b")))
    # That settles buckets of two. Of the others, those with several classes go on.
    placed = place(members.where("n > 2"), classes, keep)
    classes = join_linked(classes, placed.where("apart").select(
        F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")))
    apart = keep(plausible_members(place(placed, classes, keep), profiles, threshold))
    links = keep(bucket_links(apart, of_ids(texts, keep(apart.select("id").distinct())),
                              threshold, size))
    if not links.isEmpty():
        classes = merge_classes(classes, links, keep)

    answer = keep(unique.select("h1", "h2", "id").join(classes, "id", "left")
                  .select("h1", "h2", F.coalesce("cls", "id").alias("class_id")))
    return (signed.select(F.col("id").alias(id_col), "h1", "h2").join(answer, ["h1", "h2"], "left")
            .select(id_col, "class_id"))
