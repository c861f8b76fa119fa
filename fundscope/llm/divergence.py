"""How far the word use of a language's sources differs, between all pairs of them.

Terms are runs of letters. A language keeps the terms that enough of its documents hold, and
each source gives every kept term a smoothed frequency in whole billionths. The divergence of
two sources is the sum of the differences over all kept terms.

The pairs are computed over a cube: two axes are blocks of sources, the third is blocks of
terms. A task owns one (source block, source block, term block) cell; every slice of the
frequencies is copied to the cells that need it, and the cells' partial sums are added along
the term axis. A cell's size is set by the block sizes, however many sources or terms there are.
Terms that a source never uses all have the same frequency there, so they are never stored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from .arrays import bounded_slices, text_bytes

#: Sources and terms in one block of the cube.
SOURCE_BLOCK = 64
TERM_BLOCK = 2048

#: Frequencies count in parts of this.
UNIT = 1_000_000_000

#: Text bytes counted together.
SLICE_BYTES = 16 << 20

_IS_TERM = np.zeros(256, bool)
_IS_TERM[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_COUNTS = "lang string, source string, term string, n long, docs long"


def terms_of(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """(text each term belongs to, terms) of a string column, A-Z in lower case."""
    data, off = text_bytes(column)
    inside = _IS_TERM[data]
    edge = np.zeros(len(data) + 1, bool)  # a text starts here, whatever stands before
    edge[off] = True
    start = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    letters = data[inside]
    letters += ((letters >= 65) & (letters <= 90)).astype(np.uint8) * 32
    # Terms are all there is left, so each begins where the one before it ends.
    ends = np.append((np.cumsum(inside) - 1)[start], len(letters))
    terms = pa.LargeStringArray.from_buffers(
        len(start), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters))
    return np.searchsorted(off, start, side="right") - 1, terms


def _sum_equal(key: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order and the sum of each value over them."""
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)])
    return (key[first], *(np.add.reduceat(v[order], first) if len(first) else v[:0]
                          for v in values))


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of each (lang, source, term), in parts to add."""

    def count(batches):
        for part in bounded_slices(batches, "text", SLICE_BYTES):
            text, terms = terms_of(part.column("text"))
            if not len(terms):
                continue
            coded = terms.dictionary_encode()
            size = len(coded.dictionary)
            code = np.asarray(coded.indices, np.int64)
            lang = part.column("lang").dictionary_encode()
            source = part.column("source").dictionary_encode()
            group = (np.asarray(lang.indices, np.int64) * len(source.dictionary)
                     + np.asarray(source.indices, np.int64))
            in_text, n = _sum_equal(text * size + code, np.ones(len(code), np.int64))
            key, n, held = _sum_equal(group[in_text // size] * size + in_text % size, n,
                                      np.ones(len(n), np.int64))
            group, code = key // size, key % size
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(group // len(source.dictionary))),
                 source.dictionary.take(pa.array(group % len(source.dictionary))),
                 coded.dictionary.take(pa.array(code)).cast(pa.string()),
                 pa.array(n), pa.array(held)],
                names=["lang", "source", "term", "n", "docs"])

    return docs.select("lang", "source", "text").mapInArrow(count, _COUNTS)


def frequency(n: Column, total: Column, terms: Column, smoothing: int) -> Column:
    """1 + floor(UNIT * (n + smoothing) / (total + smoothing * terms)), exactly."""
    whole = "decimal(38,0)"
    part = (F.lit(UNIT).cast("decimal(10,0)")
            * (n + smoothing).cast("decimal(20,0)")).cast(whole)
    share = F.call_function("div", part, F.greatest(total + terms * smoothing, F.lit(1))
                            .cast(whole))
    return F.when(terms > 0, share + 1).otherwise(0)


def _cell(key: tuple, table: pa.Table) -> pa.Table:
    """Partial divergences of one cell: (lang, source, other, value), each pair once."""
    lang, a, b, term_block = (x.as_py() for x in key)
    is_source = table["term"].is_null()
    sources = table.filter(is_source)
    names = sources["source"].combine_chunks()
    rest, block = np.asarray(sources["p"]), np.asarray(sources["block"])
    used = table.filter(table["term"].is_valid())
    terms = used["term"].combine_chunks().dictionary_encode()
    p = np.repeat(rest[:, None], len(terms.dictionary), axis=1)
    row = pc.index_in(used["source"], value_set=names)
    p[np.asarray(row), np.asarray(terms.indices)] = np.asarray(used["p"])
    # Terms that no source of the cell uses are added once, in the first term block.
    unused = (sources["terms"][0].as_py() if term_block == 0 else 0) - p.shape[1]
    left, right = np.flatnonzero(block == a), np.flatnonzero(block == b)
    nothing = np.zeros(0, np.int64)
    out = [(nothing, nothing, nothing)]
    for i in left:
        others = right[right > i] if a == b else right
        value = (np.abs(p[others] - p[i]).sum(axis=1)
                 + unused * np.abs(rest[others] - rest[i]))
        out.append((np.full(len(others), i), others, value))
    i, j, value = (np.concatenate(x) for x in zip(*out))
    return pa.table({"lang": pa.array([lang] * len(i), pa.string()),
                     "source": names.take(pa.array(i)), "other": names.take(pa.array(j)),
                     "value": pa.array(value)})


def pair_divergences(sources: DataFrame, used: DataFrame) -> DataFrame:
    """(lang, source, other, value) for every two sources of a language, both ways round.

    ``sources`` has lang, source, terms (kept terms of the language) and rest (the frequency of
    unused terms); ``used`` has lang, source, term and p."""
    blocks = sources.groupBy("lang").agg(
        F.ceil(F.count("*") / SOURCE_BLOCK).alias("source_blocks"),
        F.greatest(F.lit(1), F.ceil(F.max("terms") / TERM_BLOCK)).alias("term_blocks"))
    markers = sources.join(blocks, "lang").select(
        "lang", "source", "source_blocks", F.lit(None).cast("string").alias("term"),
        F.col("rest").alias("p"), "terms",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("term_blocks") - 1)).alias("t"))
    slices = used.join(blocks, "lang").select(
        "lang", "source", "source_blocks", "term", "p", F.lit(0).cast("long").alias("terms"),
        F.pmod(F.xxhash64("term"), "term_blocks").alias("t"))
    block = F.pmod(F.xxhash64("source"), "source_blocks")
    copies = (markers.unionByName(slices).withColumn("block", block)
              .withColumn("facing", F.explode(F.sequence(F.lit(0).cast("long"),
                                                         F.col("source_blocks") - 1)))
              .select("lang", F.least("block", "facing").alias("a"),
                      F.greatest("block", "facing").alias("b"), "t", "block", "source", "term",
                      "p", "terms"))
    cells = copies.groupBy("lang", "a", "b", "t").applyInArrow(
        _cell, "lang string, source string, other string, value long")
    once = cells.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    both = F.array(F.struct("source", "other"),
                   F.struct(F.col("other").alias("source"), F.col("source").alias("other")))
    return once.select("lang", "value", F.inline(both))


def audit_sources(docs: DataFrame, min_docs: int = 30, smoothing: int = 5, top_terms: int = 50,
                  text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Compare the sources of each language with each other and with the whole language.

    Terms found in ``min_docs`` documents of a language or more count; repeated rows are
    documents of their own. NULL in any column is an empty string. Returns lang, source, part,
    item, value and rank (from 1, largest value first, then by item):

    * part ``pair``: item is another source of the language, value the divergence. A language
      without kept terms has divergences of 0; one with a single source has no such rows.
    * part ``term``: the ``top_terms`` terms that the source uses more often than the language
      does, value being by how much.

    An empty table gives no rows; other columns of ``docs`` are not read."""
    spark = docs.sparkSession
    path = scratch_path(spark, "divergence")
    docs = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(as_name)
                         for name, as_name in ((text, "text"), (lang, "lang"),
                                               (source, "source"))])
    count_terms(docs).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    (counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
     .where(F.col("docs") >= min_docs).select("lang", "term", "lang_n")
     .write.parquet(f"{path}/kept"))
    kept = spark.read.parquet(f"{path}/kept")
    (counts.join(kept, ["lang", "term"]).groupBy("lang", "source", "term")
     .agg(F.sum("n").alias("n"), F.first("lang_n").alias("lang_n"))
     .write.parquet(f"{path}/used"))
    used = spark.read.parquet(f"{path}/used")

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"),
                                     F.sum("lang_n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    none = F.lit(0).cast("long")
    (docs.select("lang", "source").distinct()
     .join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
     .na.fill(0, ["terms", "lang_total", "total"])
     .withColumn("rest", frequency(none, F.col("total"), F.col("terms"), smoothing))
     .write.parquet(f"{path}/sources"))
    sources = spark.read.parquet(f"{path}/sources")
    rates = used.join(sources, ["lang", "source"]).select(
        "lang", "source", "term",
        frequency(F.col("n"), F.col("total"), F.col("terms"), smoothing).alias("p"),
        frequency(F.col("lang_n"), F.col("lang_total"), F.col("terms"), smoothing).alias("q"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = (pair_divergences(sources.select("lang", "source", "terms", "rest"),
                              rates.drop("q"))
             .select("lang", "source", F.lit("pair").alias("part"),
                     F.col("other").alias("item"), "value")
             .withColumn("rank", F.row_number().over(order)))
    terms = (rates.where("p > q")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     (F.col("p") - F.col("q")).alias("value"))
             .withColumn("rank", F.row_number().over(order))
             .where(F.col("rank") <= top_terms))
    return pairs.unionByName(terms)
