"""Text quality from a generalised additive model with pairwise interactions.

A text is described by a few numbers (:data:`FEATURES`), each cut into bins. The model is one
table of scores for each feature and one for each chosen pair of features; a text's log-odds are
the sum of its bins' entries. The tables are learned by cyclic boosting: in turn, each feature
gets a shallow tree that fits what the model still gets wrong, and the tree's small corrections
are added to the feature's table. The pairs that explain most of the rest follow in the same way.

Fitting uses a bounded sample of labelled rows. Texts are read once: their features are stored,
and both fitting and scoring read those.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from .arrays import bounded_slices, hash_spans, text_bytes, words_of

#: What the model sees of a text; shares are between 0 and 1.
FEATURES = (
    "log_words",          # log10 of the number of words + 1
    "word_length",        # characters in a word
    "longest_word",       # log10 of the bytes of the longest word + 1
    "distinct_words",     # share of words that are distinct
    "words_per_line",     # log10
    "repeated_lines",     # share of lines equal to an earlier line
    "capitals",           # share of A-Z in all characters
    "digits",             # share of 0-9
    "sentence_marks",     # share of . , ; : ? ' " ( ) -
    "other_symbols",      # share of all other ASCII symbols
    "beyond_ascii",       # share of other characters
    "marked_words",       # share of words that end in an ASCII symbol
)

#: Distinct labelled texts used for fitting, about; chosen by a hash of their features.
FIT_ROWS = 20_000

_KIND = np.zeros(256, np.uint8)  # 1 capital, 2 digit, 3 sentence mark, 4 other symbol, 5 beyond
_KIND[0x21:0x7F] = 4
_KIND[0x61:0x7B] = 0
_KIND[0x41:0x5B] = 1
_KIND[0x30:0x3A] = 2
_KIND[list(b".,;:?'\"()-")] = 3
_KIND[0xC0:] = 5  # the first byte of a character of several bytes


def _distinct(text: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """How many different values each text has."""
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return np.bincount(text[new], minlength=n)


def text_features(column: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` for each text; NULL counts as empty."""
    data, off = text_bytes(column)
    n = len(column)
    kind = _KIND[data]

    def share(flags: np.ndarray, of: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return (total[off[1:]] - total[off[:-1]]) / np.maximum(of, 1)

    chars = share((data & 0xC0) != 0x80, np.ones(n))
    words = words_of(column)
    n_words = words.counts()
    length = words.end - words.start
    longest = np.zeros(n, np.int64)
    some = n_words > 0
    if some.any():
        longest[some] = np.maximum.reduceat(length, words.first[:-1][some])
    spaces = share(data <= 0x20, np.ones(n))
    # Lines: each text is cut at its line breaks and at its end.
    breaks = np.flatnonzero(data == 10)
    line_end = np.sort(np.concatenate([breaks, off[1:]]), kind="stable")
    line_start = np.sort(np.concatenate([breaks + 1, off[:-1]]), kind="stable")
    n_lines = np.searchsorted(breaks, off[1:]) - np.searchsorted(breaks, off[:-1]) + 1
    line_text = np.repeat(np.arange(n), n_lines)
    lines = hash_spans(data, line_start, line_end)
    marked = np.bincount(words.text[np.isin(kind[words.end - 1], (3, 4))], minlength=n)
    return np.column_stack([
        np.log10(n_words + 1), (chars - spaces) / np.maximum(n_words, 1), np.log10(longest + 1),
        _distinct(words.text, words.hash, n) / np.maximum(n_words, 1),
        np.log10(n_words / n_lines + 1), 1 - _distinct(line_text, lines, n) / n_lines,
        *[share(kind == k, chars) for k in (1, 2, 3, 4, 5)], marked / np.maximum(n_words, 1)])


def _tree(gradient: np.ndarray, hessian: np.ndarray, depth: int, penalty: float) -> np.ndarray:
    """The step of each bin from a tree over one row of bins: best cuts first, to ``depth``."""
    g, h = np.cumsum(gradient), np.cumsum(hessian)
    step = np.full(len(gradient), -g[-1] / (h[-1] + penalty))
    if depth == 0 or len(gradient) < 2:
        return step
    left_g, left_h = g[:-1], h[:-1]
    gain = (left_g ** 2 / (left_h + penalty)
            + (g[-1] - left_g) ** 2 / (h[-1] - left_h + penalty))
    cut = int(gain.argmax()) + 1
    if gain[cut - 1] <= g[-1] ** 2 / (h[-1] + penalty) + 1e-9:
        return step
    return np.concatenate([_tree(gradient[:cut], hessian[:cut], depth - 1, penalty),
                           _tree(gradient[cut:], hessian[cut:], depth - 1, penalty)])


def _pair_tree(gradient: np.ndarray, hessian: np.ndarray, penalty: float
               ) -> tuple[np.ndarray, float]:
    """(steps, gain) of the best tree that cuts a grid once each way, into four parts."""
    def quarters(x: np.ndarray) -> np.ndarray:
        s = x.cumsum(0).cumsum(1)
        top, left, all_ = s[:-1, -1:], s[-1:, :-1], s[-1, -1]
        a = s[:-1, :-1]
        return np.stack([a, top - a, left - a, all_ - top - left + a])

    g, h = quarters(gradient), quarters(hessian)
    gains = (g ** 2 / (h + penalty)).sum(axis=0)
    at = np.unravel_index(gains.argmax(), gains.shape)
    steps = -g[:, at[0], at[1]] / (h[:, at[0], at[1]] + penalty)
    rows = np.arange(len(gradient)) > at[0]
    cols = np.arange(gradient.shape[1]) > at[1]
    return steps[2 * rows[:, None] + cols[None, :]], float(gains[at])


@dataclass
class AdditiveModel:
    """Bin edges, one score table for each feature and one for each chosen pair."""
    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, features[:, f], side="right")
                for f, e in enumerate(self.edges)]

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        bins = self.bins(features)
        total = np.full(len(features), self.base)
        for b, table in zip(bins, self.tables):
            total += table[b]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-total))


def fit(features: np.ndarray, label: np.ndarray, weight: np.ndarray, bins: int = 32,
        rounds: int = 150, pairs: int = 8, rate: float = 0.1, depth: int = 2,
        penalty: float = 5.0) -> AdditiveModel:
    """Learn an additive model of 0/1 labels; ``weight`` is how often each row counts.

    Without rows every text scores 0.5, with one label only all score the same."""
    n = float(weight.sum())
    share = (float((weight * label).sum()) + 1) / (n + 2)
    inner = np.linspace(0, 1, bins + 1)[1:-1]
    edges = [np.unique(np.quantile(f, inner)) if len(label) else np.zeros(0)
             for f in features.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges,
                          [np.zeros(len(e) + 1) for e in edges], [], [])
    if len(np.unique(label)) < 2:
        return model
    code = model.bins(features)
    total = np.full(len(label), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return weight * (p - label), weight * p * (1 - p)

    for _ in range(rounds):
        for b, table in zip(code, model.tables):
            g, h = slopes()
            step = rate * _tree(np.bincount(b, g, len(table)), np.bincount(b, h, len(table)),
                                depth, penalty)
            table += step
            total += step[b]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shape = (len(model.tables[i]), len(model.tables[j]))
        cell = code[i] * shape[1] + code[j]
        g, h = slopes()
        return (cell, *(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape)
                        for x in (g, h)))

    wide = [f for f, table in enumerate(model.tables) if len(table) > 1]
    gains = {(i, j): _pair_tree(*grid(i, j)[1:], penalty)[1] for i, j in combinations(wide, 2)}
    model.pairs = sorted(gains, key=lambda p: (-gains[p], p))[:pairs]
    model.pair_tables = [np.zeros((len(model.tables[i]), len(model.tables[j])))
                         for i, j in model.pairs]
    for _ in range(rounds):
        for (i, j), table in zip(model.pairs, model.pair_tables):
            cell, g, h = grid(i, j)
            step = rate * _pair_tree(g, h, penalty)[0]
            table += step
            total += step.ravel()[cell]
    return model


def _as_lists(features: np.ndarray) -> pa.ListArray:
    ends = np.arange(len(features) + 1, dtype=np.int32) * features.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(features.ravel()))


def _fit_on(known: DataFrame, fit_rows: int) -> AdditiveModel:
    """Fit on about ``fit_rows`` distinct rows of (features, label)."""
    rows = known.groupBy("features", "label").agg(F.count("*").alias("weight"))
    parts = 1 << 30
    take = min(1.0, fit_rows / max(rows.count(), 1))
    sample = (rows.where(F.pmod(F.xxhash64("features"), F.lit(parts)) < int(take * parts))
              .orderBy("features", "label").collect())
    return fit(np.array([r.features for r in sample]).reshape(len(sample), len(FEATURES)),
               np.array([r.label for r in sample], float),
               np.array([r.weight for r in sample], float))


def score_quality(docs: DataFrame, labels: DataFrame, label_col: str, learn: Column,
                  fit_rows: int = FIT_ROWS, id_col: str = "doc_id", text: str = "text"
                  ) -> DataFrame:
    """The id and ``score`` of every row of ``docs``: how likely its text has label 1.

    ``labels`` holds ``id_col`` and the 0/1 column ``label_col``; only ids for which ``learn``
    is true are learned from. An id labelled both ways, a NULL label or any other value teaches
    nothing. Equal texts have equal scores. NULL texts count as empty, and both are scored.
    Repeated rows are scored each; other columns of ``docs`` are not read. An empty ``docs``
    gives no rows."""
    spark = docs.sparkSession
    path = scratch_path(spark, "quality")
    id_type = docs.schema[id_col].dataType.simpleString()

    def describe(batches):
        for part in bounded_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), _as_lists(text_features(part.column("text")))],
                names=["id", "features"])

    (docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
     .mapInArrow(describe, f"id {id_type}, features array<double>").write.parquet(path))
    described = spark.read.parquet(path)
    label = F.col(label_col)
    taught = (labels.where(learn & label.isin(0, 1)).groupBy(F.col(id_col).alias("id"))
              .agg(F.min(label).alias("label"), F.max(label).alias("most"))
              .where("label = most").drop("most"))
    model = _fit_on(described.join(taught, "id").select("features", "label"), fit_rows)

    def score(batches):
        for batch in batches:
            flat = batch.column("features").flatten().to_numpy()
            scores = model.score(flat.reshape(batch.num_rows, len(FEATURES)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores)],
                                             names=[id_col, "score"])

    return described.mapInArrow(score, f"`{id_col}` {id_type}, score double")
