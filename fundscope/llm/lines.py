"""Removing lines that many documents share, with an index that grows batch by batch.

The index counts, for each line key, the documents that The index counts, for each line key, the documents that hold it. a log-structured
set of *sorted runs*: Parquet folders of (key hash, number of documents), sorted by hash.
A new batch is merge-anti-joined with the runs: lines already known to be repeated need no
further counting. What is left is counted, sorted and added as a run of level 0. When a
level holds ``fanout`` runs they are compacted into one run of the next level, so an index
of n batches has only about ``fanout * log(n)`` runs to merge with.

An index may also note the first document of each line, the one with the least id, so that
the line can stay there. It then counts known lines on, as a later batch may have the least id.

A line's key is the line without white space at its ends (space and the ASCII controls 9
to 13), A-Z in lower case. Keys are told apart by 128 bits of hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path

WHITE_SPACE = " \t\n\x0b\x0c\r"
_KEY = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """The line stripped at both ends, with A-Z (and no other letters) in lower case."""
    stripped = F.btrim(line, F.lit(WHITE_SPACE))
    plain = F.length(stripped) == F.octet_length(stripped)
    return F.when(plain, F.lower(stripped)).otherwise(
        F.translate(stripped, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def _keyed_lines(docs: DataFrame, row: list[Column], text: str, min_chars: int) -> DataFrame:
    """(row, pos, h1, h2) of every line whose key has ``min_chars`` code points."""
    key = F.col("key")
    return (docs.select(F.struct(*row).alias("row"), F.posexplode(_lines(text)).alias("pos", "line"))
            .select("row", "pos", line_key(F.col("line")).alias("key"))
            .where(F.length(key) >= min_chars)
            .select("row", "pos", F.xxhash64(key).alias("h1"),
                    F.xxhash64(F.lit(1), key).alias("h2")))


def _row(id_col: str, text: str) -> list[Column]:
    """What tells rows apart: the id, and the text's hash where rows share an id."""
    return [F.col(id_col).alias("id"), F.xxhash64(text).alias("version")]


def _order(row: Column) -> Column:
    """Rows by id, those without one last."""
    return F.struct(row["id"].isNull().alias("unnamed"), row["id"].cast("long").alias("id"),
                    row["version"].alias("version"))


class LineIndex:
    """Levelled sorted runs of line hashes below one folder of the shared storage.

    With ``keep_first`` the runs also hold the first document of each line."""

    def __init__(self, spark: SparkSession, min_docs: int = 10, min_chars: int = 1,
                 fanout: int = 3, path: str | None = None, keep_first: bool = False):
        self.spark, self.min_docs, self.min_chars = spark, min_docs, min_chars
        self.fanout, self.keep_first = fanout, keep_first
        self.path = path or scratch_path(spark, "lines")
        self.levels: list[list[str]] = []
        self._written = 0

    def _write(self, counts: DataFrame, level: int) -> None:
        run = f"{self.path}/level{level}-run{self._written}"
        self._written += 1
        counts.sortWithinPartitions(*_KEY).write.parquet(run)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(run)

    def _merged(self, runs: list[str]) -> DataFrame:
        first = [F.min("first").alias("first")] if self.keep_first else []
        return (self.spark.read.schema(self._schema(", n long")).parquet(*runs)
                .groupBy(*_KEY).agg(F.sum("n").alias("n"), *first))

    def _schema(self, more: str = "") -> str:
        first = ", first struct<unnamed: boolean, id: long, version: long>" if self.keep_first else ""
        return f"h1 long, h2 long{more}{first}"

    def repeated(self) -> DataFrame | None:
        """Keys (h1, h2) found in at least ``min_docs`` documents so far, and their first
        document if the index notes it."""
        runs = [r for level in self.levels for r in level]
        if not runs:
            return None
        return self._merged(runs).where(F.col("n") >= self.min_docs).drop("n")

    def stored_repeated(self) -> DataFrame | None:
        """``repeated``, written out, so that a join may split the lines of a very common key."""
        repeated = self.repeated()
        if repeated is None:
            return None
        repeated.write.parquet(f"{self.path}/repeated")
        return self.spark.read.schema(self._schema()).parquet(f"{self.path}/repeated")

    def add(self, docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> None:
        """Count the lines of a new batch of documents, one row a document."""
        # A line counts once a document; its repeats are found within the document's row.
        keys = F.transform(_lines(text), line_key)
        row, first = [], []
        if self.keep_first:
            row = [F.struct(*_row(id_col, text)).alias("row")]
            first = [F.min(_order(F.col("row"))).alias("first")]
        new = (docs.select(*row, F.explode(F.array_distinct(keys)).alias("key"))
               .where(F.length("key") >= self.min_chars)
               .groupBy(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
               .agg(F.count("*").alias("n"), *first))
        known = None if self.keep_first else self.repeated()
        if known is not None:
            new = new.join(known, _KEY, "left_anti")
        self._write(new, 0)
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fanout:
                self._write(self._merged(runs), level + 1)
                self.levels[level] = []


def drop_repeated_lines(docs: DataFrame, index: LineIndex, id_col: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """``docs`` without the lines that ``index`` knows as repeated.

    All lines of a repeated key go, in every document but the first if ``index`` notes it; the
    others stay in order. A NULL or empty text is one empty line. Adds ``n_lines`` (before) and
    ``n_dropped``."""
    repeated = index.stored_repeated()
    lines = _lines(text)
    if repeated is None:
        return docs.withColumns({text: F.coalesce(F.col(text), F.lit("")),
                                 "n_lines": F.size(lines).cast("long"),
                                 "n_dropped": F.lit(0).cast("long")})
    row = _row(id_col, text)  # equal rows get equal answers
    keyed = _keyed_lines(docs, row, text, index.min_chars)
    found = (keyed.join(repeated, _KEY).where(_order(F.col("row")) != F.col("first"))
             if index.keep_first else keyed.join(repeated, _KEY, "left_semi"))
    hits = found.groupBy("row").agg(F.collect_set("pos").alias("_hits"))
    joined = (docs.withColumn("_row", F.struct(*row))
              .join(hits, F.col("_row") == F.col("row"), "left").drop("_row", "row"))
    kept = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_hits")),
        lambda at: F.get("_lines", at))
    return (joined.withColumn("_lines", lines)
            .withColumn(text, F.when(F.col("_hits").isNull(), F.coalesce(F.col(text), F.lit("")))
                        .otherwise(F.array_join(kept, "\n")))
            .withColumn("n_lines", F.size("_lines").cast("long"))
            .withColumn("n_dropped", F.coalesce(F.size("_hits"), F.lit(0)).cast("long"))
            .drop("_lines", "_hits"))


def dedup_lines(docs: DataFrame, batches: int = 4, min_docs: int = 10, min_chars: int = 1,
                id_col: str = "doc_id", text: str = "text", keep_first: bool = False) -> DataFrame:
    """Index all of ``docs`` in ``batches`` parts, then drop their repeated lines.

    With ``keep_first`` each repeated line stays in the document with the least id."""
    index = LineIndex(docs.sparkSession, min_docs, min_chars, keep_first=keep_first)
    part = F.pmod(F.xxhash64(id_col), F.lit(batches))
    for k in range(batches):
        index.add(docs.where(part == k), text, id_col)
    return drop_repeated_lines(docs, index, id_col, text)
