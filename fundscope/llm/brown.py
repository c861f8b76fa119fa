"""Language model scores from Brown classes of words.

A word's class stands in for it when its neighbours are predicted:

    P(word | word before) = P(class | class before) * P(word | class)

Exchange clustering finds the classes of the most frequent words, the core: from all
class-to-class transitions in the training texts, each of them moves to the class in which its
own left and right neighbours are most likely, and the counts are taken anew. That ends when the
training texts' likelihood no longer rises. Each pass reads every training text; what it gathers
is a table of (word, class of a neighbour) counts.

Every other word that occurs a few times is then put into further classes, in the same way but by
the core's classes before it alone. Those words, their counts and their neighbours are a Spark
table, which grows with the corpus, and its passes read no text. As neighbours of others they
count as one class, so the core's classes stay as they are.

Words are smoothed by adding a half, and the class model is mixed with the plain word
frequencies, so unseen words and transitions keep some probability. Class models of texts
end with an end token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from .arrays import bounded_slices, words_of

CLASSES = 64
#: So many of the most frequent words are the core, whose classes are found by exchange.
CORE_WORDS = 1 << 15
#: Other words get a class if the training texts have them so often; all rarer ones share one.
MIN_COUNT = 3
#: The counts of so many words are sent to all tasks (24 bytes each); the others' are joined.
FREQUENT_WORDS = 1 << 18
EXCHANGES = 4
MIX = 0.9
END = np.uint64(0x656E64)  # the end token's place among the word hashes


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, word hash) of all tokens; each text's last one is the end token."""
    words = words_of(column, lower=True)
    text = np.insert(words.text, words.first[1:], np.arange(len(column)))
    return text, np.insert(words.hash, words.first[1:], END)


class Classes:
    """Frequent words (sorted hashes), their counts and classes, and the class that each counts as
    when it stands ``before`` another word. Class 0 starts a text, class 1 is the end token and
    class 2 takes all words without a class of their own."""

    def __init__(self, word: np.ndarray, count: np.ndarray, of: np.ndarray, before: np.ndarray):
        order = np.argsort(word)
        self.word, self.count, self.of, self.before = (x[order] for x in (word, count, of, before))

    def find(self, word: np.ndarray) -> np.ndarray:
        """Each word's place in the table, or -1."""
        at = np.minimum(np.searchsorted(self.word, word), len(self.word) - 1)
        return np.where(self.word[at] == word, at, -1)


def previous(text: np.ndarray, cls: np.ndarray) -> np.ndarray:
    """The class before each token; 0 at the start of a text."""
    before = np.concatenate([[0], cls[:-1]])
    before[np.concatenate([[True], text[1:] != text[:-1]])] = 0
    return before


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            word, n = np.unique(tokens(batch.column("text"))[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)],
                                             ["word", "n"])

    return (docs.select("text").mapInArrow(count, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def neighbour_counts(docs: DataFrame, core: Classes, n_classes: int
                     ) -> tuple[np.ndarray, np.ndarray]:
    """([side, word, class], [class, class before]): how often each core word has a class
    before and after it, and how often classes follow each other.

    The tables' size is set by the number of core words and classes."""
    sent, size = docs.sparkSession.sparkContext.broadcast(core), len(core.word) * n_classes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, total = sent.value, np.zeros(2 * size + n_classes ** 2, np.int32)
        for batch in bounded_slices(batches, "text"):
            text, word = tokens(batch.column("text"))
            at = own.find(word)
            cls = np.where(at >= 0, own.of[at], 2)
            before, some = previous(text, cls), at >= 0
            follows = some[:-1] & (text[1:] == text[:-1])
            total += np.bincount(np.concatenate([
                at[some] * n_classes + before[some],
                size + at[:-1][follows] * n_classes + cls[1:][follows],
                2 * size + cls * n_classes + before]), minlength=len(total)).astype(np.int32)
        key = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(total[key].astype(np.int64))],
                                         ["key", "n"])

    rows = (docs.select("text").mapInArrow(count, "key long, n long")
            .groupBy("key").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(2 * size + n_classes ** 2)
    out[rows.column("key").to_numpy()] = rows.column("n").to_numpy()
    return out[:2 * size].reshape(2, -1, n_classes), out[2 * size:].reshape(n_classes, -1)


def likelihood(follow: np.ndarray) -> float:
    """The training texts' log likelihood by [class, class before] counts, up to a constant."""
    def terms(n: np.ndarray) -> float:
        return float((n * np.log(np.maximum(n, 1))).sum())

    return terms(follow) - terms(follow.sum(axis=0)) - terms(follow.sum(axis=1))


def log_neighbours(joint: np.ndarray) -> np.ndarray:
    """log P(class of the neighbour | class), from [class, class of the neighbour] counts."""
    return np.log((joint + 0.1) / (joint + 0.1).sum(axis=1, keepdims=True))


def exchange(core: Classes, near: np.ndarray, n_classes: int) -> Classes:
    """Move every core word to the class that makes its neighbours most likely."""
    gain = np.zeros((len(core.word), n_classes))
    for side in near:
        joint = np.zeros((n_classes, n_classes))
        np.add.at(joint, core.of, side)
        gain += side @ log_neighbours(joint).T
    gain[:, :3] = -np.inf  # those classes are fixed
    of = np.where(core.word == END, 1, gain.argmax(axis=1))
    return Classes(core.word, core.count, of, of)


def cluster_core(docs: DataFrame, core: Classes, n_classes: int, exchanges: int
                 ) -> tuple[Classes, np.ndarray]:
    """The most likely classes met in up to ``exchanges`` passes, and their transitions."""
    near, follow = neighbour_counts(docs, core, n_classes)
    for _ in range(exchanges):
        moved = exchange(core, near, n_classes)
        near, moved_follow = neighbour_counts(docs, moved, n_classes)
        if likelihood(moved_follow) <= likelihood(follow):
            break
        core, follow = moved, moved_follow
    return core, follow


def other_words(docs: DataFrame, core: Classes, n_classes: int) -> DataFrame:
    """(word, near) of every word outside the core: the classes before it and how often each
    stands there."""
    sent = docs.sparkSession.sparkContext.broadcast(core)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        for batch in bounded_slices(batches, "text"):
            text, word = tokens(batch.column("text"))
            at = own.find(word)
            before = previous(text, np.where(at >= 0, own.before[at], 2))
            others, index = np.unique(word[at < 0], return_inverse=True)
            key, n = np.unique(index * n_classes + before[at < 0], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(others[key // n_classes].view(np.int64)),
                 pa.array((key % n_classes).astype(np.int32)), pa.array(n)], ["word", "before", "n"])

    # Dealt by word once: a word outside the core is too rare to burden one task.
    return (docs.select("text").mapInArrow(count, "word long, before int, n long")
            .repartition("word").groupBy("word", "before").agg(F.sum("n").alias("n"))
            .groupBy("word").agg(F.collect_list(F.struct("before", "n")).alias("near")))


def class_others(others: DataFrame, follow: np.ndarray, exchanges: int, min_count: int
                 ) -> tuple[DataFrame, np.ndarray]:
    """((word, n, class) of :func:`other_words`, [class, class before] counts of all words).

    ``follow`` has those counts for the core's classes; the others' classes are numbered after
    them. A word starts with the neighbour that it has most often for that neighbour's count."""
    n_classes = len(follow)

    def choose(batch: pa.RecordBatch, likely: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        near = batch.column("near")
        row, pairs = near.value_parent_indices().to_numpy(), near.flatten()
        table = np.zeros((batch.num_rows, n_classes))
        table[row, pairs.field("before").to_numpy()] = pairs.field("n").to_numpy()
        best = n_classes + (table @ likely.T).argmax(axis=1)
        return table, np.where(table.sum(axis=1) >= min_count, best, 2)

    def transitions(likely: np.ndarray) -> np.ndarray:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((2 * n_classes, n_classes))
            for batch in batches:
                table, cls = choose(batch, likely)
                np.add.at(total, cls, table)
            key = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(total.ravel()[key].astype(np.int64))], ["key", "n"])

        out = np.zeros(2 * n_classes * n_classes)
        rows = (others.select("near").mapInArrow(count, "key long, n long")
                .groupBy("key").agg(F.sum("n").alias("n")).toArrow())  # one for two classes at most
        out[rows.column("key").to_numpy()] = rows.column("n").to_numpy()
        return out.reshape(2 * n_classes, n_classes)

    total = follow.sum(axis=0)
    likely = np.diag(1 / (total + total.mean() + 1))
    joint = transitions(likely)
    for _ in range(exchanges):
        likely = log_neighbours(joint[n_classes:])
        joint = transitions(likely)
    joint[:n_classes] += np.where(np.arange(n_classes)[:, None] == 2, 0, follow)

    def classed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table, cls = choose(batch, likely)
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), pa.array(table.sum(axis=1).astype(np.int64)),
                 pa.array(cls.astype(np.int32))], ["word", "n", "class"])

    return others.mapInArrow(classed, "word long, n long, class int"), joint


def score_texts(docs: DataFrame, training: Column, n_classes: int = CLASSES,
                core_words: int = CORE_WORDS, frequent: int = FREQUENT_WORDS,
                exchanges: int = EXCHANGES, min_count: int = MIN_COUNT) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) by a model of the rows where ``training``.

    Columns: doc_id, n_tokens, n_known, train_tokens, base_score (the log10 probability by
    word frequencies alone) and score (by the class model). NULL is empty; equal rows get
    equal scores. Without training rows every word is unseen. ``core_words`` and ``frequent``
    bound what is sent to all tasks."""
    spark = docs.sparkSession
    path = scratch_path(spark, "brown")
    learn = docs.where(training)
    count_words(learn).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    totals = words.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    n_all, n_distinct = totals.n or 0, totals.v
    top = words.orderBy(F.col("word") != int(END), F.desc("n"), "word").limit(core_words).toArrow()
    word, count = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy()
    if not len(word):
        word, count = np.array([END]), np.array([0])
    of = np.where(word == END, 1, 3 + np.arange(len(word)) % (n_classes - 3))
    core, follow = cluster_core(learn, Classes(word, count, of, of), n_classes, exchanges)

    other_words(learn, core, n_classes).write.parquet(f"{path}/near")
    others, follow = class_others(spark.read.parquet(f"{path}/near"), follow, exchanges, min_count)
    others.write.parquet(f"{path}/others")
    others = spark.read.parquet(f"{path}/others")
    size = np.zeros(len(follow))
    size[2] = 0.5  # words that the training texts don't have
    np.add.at(size, core.of, core.count + 0.5)
    for r in others.groupBy("class").agg(F.sum(F.col("n") + 0.5).alias("n")).collect():
        size[r["class"]] += r.n
    change = (follow + 0.1) / (follow + 0.1).sum(axis=0)
    whole = n_all + 0.5 * (n_distinct + 1)
    # A word's probability is (count + 0.5) times a factor of its class and the one before.
    factor = np.log10(MIX * change / np.maximum(size, 0.5)[:, None] + (1 - MIX) / whole)

    more = others.orderBy(F.desc("n"), "word").select("word", "n", "class").limit(
        max(frequent - len(core.word), 0)).toArrow()
    table = Classes(*(np.concatenate(pair) for pair in (
        (core.word, more.column("word").to_numpy().view(np.uint64)),
        (core.count, more.column("n").to_numpy()), (core.of, more.column("class").to_numpy()),
        (core.of, np.full(len(more), 2)))))
    sent = spark.sparkContext.broadcast((table, factor))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, by_class = sent.value
        for batch in bounded_slices(batches, "text"):
            text, word = tokens(batch.column("text"))
            at, n = own.find(word), batch.num_rows
            known = at >= 0
            cls = np.where(known, own.of[at], 2)
            before = previous(text, np.where(known, own.before[at], 2))
            counted = np.where(known, np.log10(own.count[at] + 0.5), 0)
            rare = np.flatnonzero(~known)
            ends = np.concatenate([[0], np.cumsum(np.bincount(text[rare], minlength=n))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"),
                 pa.array(np.bincount(text, minlength=n)),
                 pa.array(np.bincount(text[known], minlength=n)),
                 pa.array(np.bincount(text, counted, n)),
                 pa.array(np.bincount(text, by_class[cls, before], n)),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                     [pa.array(word[rare].view(np.int64)), pa.array(before[rare].astype(np.int32))],
                     ["word", "before"]))],
                ["row", "doc_id", "n_tokens", "n_frequent", "counted", "by_class", "rare"])

    (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
     .mapInArrow(score, "row long, doc_id long, n_tokens long, n_frequent long, counted double, "
                        "by_class double, rare array<struct<word: long, before: int>>")
     .write.parquet(f"{path}/scored"))
    scored = spark.read.parquet(f"{path}/scored")
    # Words beyond the frequent ones were scored as unseen; a join makes up for their counts and
    # classes.
    steps = spark.createDataFrame(
        [(c, b, float(factor[c, b] - factor[2, b])) for c in range(len(follow))
         for b in range(n_classes)], "class int, before int, step double")
    rare = (scored.select("row", F.inline("rare")).join(others, "word")
            .join(F.broadcast(steps), ["class", "before"])
            .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum("step").alias("step"),
                                F.sum(F.log10((F.col("n") + 0.5) / 0.5)).alias("more")))
    base = F.col("counted") + F.coalesce("more", F.lit(0.0)) + F.size("rare") * float(np.log10(0.5))
    return (scored.join(rare, "row", "left")
            .select("doc_id", "n_tokens",
                    (F.col("n_frequent") * int(n_all > 0)
                     + F.coalesce("n_rare", F.lit(0))).cast("long").alias("n_known"),
                    F.lit(n_all).cast("long").alias("train_tokens"),
                    (base - F.col("n_tokens") * float(np.log10(whole))).alias("base_score"),
                    (base + F.col("by_class") + F.coalesce("step", F.lit(0.0))).alias("score")))
