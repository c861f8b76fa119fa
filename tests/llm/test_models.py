"""Source divergence, text quality and vector clusters on small rows made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundscope.llm import additive, centroids, divergence


def divergence_by_hand(rows, min_docs, smoothing, top_terms):
    """Every pair and every term, with Python's whole numbers."""
    def terms(text):
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]

    rows = [(terms(t), lang or "", source or "") for t, lang, source in rows]
    out = []
    for lang in {r[1] for r in rows}:
        held, by_source = collections.Counter(), collections.defaultdict(collections.Counter)
        for found, row_lang, source in rows:
            if row_lang == lang:
                held.update(set(found))
                by_source[source].update(found)
        kept = [t for t, n in held.items() if n >= min_docs]

        def rates(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10 ** 9 * (counts[t] + smoothing) // (total + smoothing * len(kept))
                    for t in kept}

        whole = rates(sum(by_source.values(), collections.Counter()))
        p = {s: rates(c) for s, c in by_source.items()}
        for s in by_source:
            pairs = [(o, sum(abs(p[s][t] - p[o][t]) for t in kept)) for o in by_source if o != s]
            more = [(t, p[s][t] - whole[t]) for t in kept
                    if by_source[s][t] and p[s][t] > whole[t]]
            for part, items, limit in (("pair", pairs, None), ("term", more, top_terms)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, rank)
                        for rank, (item, value) in enumerate(items[:limit], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def sourced():
    rng = random.Random(3)
    vocabulary = "alpha Beta gamma DELTA éclair Éclair ÉCLAIR naïve x1y 漢字 omega".split()
    rows = [(" ".join(rng.choices(vocabulary, k=rng.randrange(30))), lang, f"s{k % 7}")
            for k in range(90) for lang in ("en", "de")]
    rows += [(None, "en", "silent"), ("", "en", None), ("alpha\x00beta-gamma", None, "s1"),
             ("alone", "xx", "only"), ("rare", "yy", "a"), ("words", "yy", "b")]
    return rows + [rows[0]] * 5  # repeated rows are documents of their own


@pytest.mark.parametrize("blocks", [(64, 2048), (2, 3)])
def test_divergence_of_every_pair(spark, sourced, monkeypatch, blocks):
    monkeypatch.setattr(divergence, "SOURCE_BLOCK", blocks[0])
    monkeypatch.setattr(divergence, "TERM_BLOCK", blocks[1])
    docs = (spark.createDataFrame(sourced, "text string, lang string, source string")
            .withColumns({"term": F.lit(1), "value": F.lit("x")}).repartition(3))
    got = divergence.audit_sources(docs, min_docs=6, top_terms=4).collect()
    assert sorted(map(tuple, got)) == divergence_by_hand(sourced, 6, 5, 4)


def test_frequencies_stay_exact_for_huge_counts(spark):
    n, total = 7 * 10 ** 17, 9 * 10 ** 17
    row = spark.range(1).select(divergence.frequency(
        F.lit(n), F.lit(total), F.lit(3), 5).alias("p")).first()
    assert row.p == 1 + 10 ** 9 * (n + 5) // (total + 15)


def clusters_by_hand(rows, k, rounds, dims):
    """Plain rounds over all centroids, with Python's whole numbers."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dims
            and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted((i is None, hashlib.sha256(f"2:{i}".encode()).hexdigest(), v)
                   for i, v in kept)[:k]
    centers = [v for _, _, v in start]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centers))

    for _ in range(rounds):
        members = collections.defaultdict(list)
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centers = [[sum(x) // len(members[n]) for x in zip(*members[n])] if members[n] else c
                   for n, c in enumerate(centers)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = collections.Counter()
    for _, n, distance in found:
        inertia[n] += distance
    return collections.Counter((i, n, d, inertia[n], sum(inertia.values()), tuple(centers[n]))
                               for i, n, d in found)


@pytest.mark.parametrize("k, spread", [(6, 1.0), (6, 0.02), (500, 1.0)])
def test_clusters(spark, k, spread):
    """``spread`` 0.02 leaves few different values, so that many distances tie."""
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0, spread) for _ in range(5)]) for i in range(200)]
    rows += rows[:3] + [(None, [0.5] * 5), (300, None), (301, []), (302, [1.0] * 4),
                        (303, [None] * 5), (304, [float("nan")] * 5), (305, [math.inf] + [0.0] * 4)]
    df = (spark.createDataFrame(rows, "vec_id long, embedding array<double>")
          .withColumns({"cluster": F.lit("x"), "id": F.lit(0)}).repartition(3))
    got = centroids.cluster_vectors(df, k=k, rounds=3, dims=5).collect()
    assert (collections.Counter((*r[:5], tuple(r.centroid)) for r in got)
            == clusters_by_hand(rows, k, 3, 5))


def test_the_walk_may_end_before_all_centroids_are_met():
    """Far centroids are never compared, and the result is still the nearest one."""
    grid = np.array([[x * 1000, x * 1000] for x in range(50)])
    index = centroids.SortedCentroids(grid)
    number, distance = index.nearest(np.array([[7001, 6999], [500, 500], [-9, 10 ** 6]]))
    assert number.tolist() == [7, 0, 49]
    assert distance.tolist() == [2, 500_000, 49_009 ** 2 + 951_000 ** 2]


def invented_text(rng, good):
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(60)]
    if not good:
        kind = rng.randrange(3)
        words = ([w + "$$" for w in words] if kind == 0 else [w.upper() for w in words]
                 if kind == 1 else words[:2] * 30)
    return " ".join(words) + "."


def test_quality_is_learned_and_holds_on_unseen_texts(spark):
    rng = random.Random(4)
    good = {k: rng.random() < 0.7 for k in range(900)}
    rows = [(k, invented_text(rng, good[k])) for k in good]
    rows += [(2000, None), (2001, ""), (None, "no id"), (2002, "word " * 100_000), rows[0]]
    labels = [(k, int(g)) for k, g in good.items()] + [(0, 1 - good[0]), (5, None), (3000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x"))
    scores = additive.score_quality(
        docs, spark.createDataFrame(labels, "doc_id long, quality int"), "quality",
        F.col("doc_id") % 3 > 0).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    unseen = [r for r in scores if r.doc_id in good and r.doc_id % 3 == 0]
    right = sum((r.score >= 0.5) == good[r.doc_id] for r in unseen)
    assert right >= 0.97 * len(unseen)


def test_a_pair_of_features_can_decide():
    """Neither feature alone tells the label, which is 1 where both are high or both low."""
    x = np.random.default_rng(1).random((4000, 2))
    label = ((x[:, 0] > 0.5) == (x[:, 1] > 0.5)).astype(float)
    model = additive.fit(x[:3000], label[:3000], np.ones(3000), bins=16)
    assert ((model.score(x[3000:]) > 0.5) == label[3000:]).mean() > 0.95


def test_text_features():
    import pyarrow as pa
    rows = additive.text_features(pa.array(["Ab c1, é\nx\nx", None, "", " \n"]))
    one = dict(zip(additive.FEATURES, rows[0]))
    assert one["log_words"] == pytest.approx(math.log10(6))
    assert one["distinct_words"] == pytest.approx(4 / 5)
    assert one["repeated_lines"] == pytest.approx(1 / 3)
    assert one["capitals"] == one["digits"] == one["sentence_marks"] == pytest.approx(1 / 12)
    assert one["beyond_ascii"] == pytest.approx(1 / 12) and one["other_symbols"] == 0
    assert one["marked_words"] == pytest.approx(1 / 5)
    assert np.isfinite(rows).all()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert divergence.audit_sources(docs).collect() == []
    assert additive.score_quality(docs, labels, "quality", F.lit(True)).collect() == []
    assert centroids.cluster_vectors(vectors).collect() == []
    some = spark.createDataFrame([(1, "text without any labels")], "doc_id long, text string")
    assert additive.score_quality(some, labels, "quality", F.lit(True)).first().score == 0.5
