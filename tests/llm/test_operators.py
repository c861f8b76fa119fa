"""Corpus operators against brute-force versions on small made-up rows.

All texts here are invented for the tests, personal data included."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fundscope.llm import (ans, bagminhash, brown, decontamination, lines, packing,
                           personal_data, quality, substrings, templates)
from fundscope.llm.tokens import TokenEncoder, default_tokenizer

SCHEMA = "doc_id long, text string"
ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "one"), (904, "a  b \n\nc"), (905, "é ü ß 漢字")]


def words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("alpha beta gamma delta omega sigma".split())
                    + str(rng.randrange(60)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with copies, near copies, shared lines and passages, and odd rows."""
    rng = random.Random(5)
    shared, passage = words(rng, 8) + ".", words(rng, 40)
    out = [(k, f"{words(rng, 70)}.\n{shared}\n{words(rng, 40)}.") for k in range(14)]
    out += [(20 + k, out[3][1]) for k in range(5)]
    out += [(30 + k, out[4][1] + f"\nend{k}") for k in range(4)]
    out += [(40 + k, f"{words(rng, 30)} {passage} {words(rng, 9)}") for k in range(3)]
    return out + ODD + [(50, "long " * 6000)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def encode(text: str | None) -> list[int]:
    tokenizer = TokenEncoder.shared(default_tokenizer()).tokenizer
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_pieces_give_the_ids_of_whole_texts(rows):
    texts = [t for _, t in rows] + [" a", "a ", "a \nb", "x  y", "it's  ok", "<|endoftext|> a"]
    ids, offsets = TokenEncoder(default_tokenizer()).encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [encode(t) for t in texts]


def test_words_are_encoded_once_whatever_punctuation_follows(monkeypatch):
    given = []
    whole = TokenEncoder._whole
    monkeypatch.setattr(TokenEncoder, "_whole",
                        lambda self, texts: given.extend(texts) or whole(self, texts))
    names = [f"word{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(500)]
    texts = ["It is " + f"{mark} ".join(names) + mark for mark in ("", ",", ".", "!", "'s", "):")]
    encoder = TokenEncoder(default_tokenizer())
    for text in texts:
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == encode(text)
    assert sum(map(len, given)) < 1.1 * len(texts[0])


def test_forgotten_pieces_are_encoded_again(monkeypatch):
    monkeypatch.setattr("fundscope.llm.tokens.CACHE_PIECES", 20)
    encoder, rng = TokenEncoder(default_tokenizer()), random.Random(2)
    for _ in range(20):
        texts = [words(rng, 12) + rng.choice(["", "\n", "...", "'ll", "é,", " <|endoftext|>."])
                 for _ in range(5)]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [*map(encode, texts)]


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    ans.write_tokens(docs, str(tmp_path / "tokens"), default_tokenizer(), 2)
    got = ans.read_tokens(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    start = 0
    for row, (doc_id, text) in zip(got, sorted(rows), strict=True):
        ids = encode(text) + [2]
        assert (row.doc_id, row.start, row.ids) == (doc_id, start, ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


@pytest.mark.parametrize("ids", [[7], [1, 1, 1], list(range(40_000)), [5] * 30_000 + [9]])
def test_coded_blocks_and_damage(ids):
    ids = np.array(ids, np.uint32)
    segment = {"shard": 0, "segment": 0, "n_tokens": len(ids), **ans.encode_ids(ids)}
    assert (ans.decode_ids(segment) == ids).all()
    segment["checksums"][0] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        ans.decode_ids(segment)


def test_packing_places_everything_without_gaps(spark, docs, rows):
    got = packing.pack(packing.token_pieces(docs, default_tokenizer(), 256, 0), 256).collect()
    sequences, pieces = collections.defaultdict(list), collections.defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append(r)
        pieces[r.doc_id].append(r)
    for own in sequences.values():
        end = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 256
    for doc_id, text in rows:
        own = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert sum(r.length for r in own) == len(encode(text)) + 1
        assert all(r.length == 256 for r in own[1:])
    assert len(sequences) <= 1.1 * sum(r.length for r in got) / 256 + 1
    assert packing.pack(packing.token_pieces(empty(spark), default_tokenizer(), 256, 0),
                        256).count() == 0


def test_best_fit_takes_the_smallest_gap():
    plan = packing.place_runs({6: 1, 7: 1, 3: 1, 4: 1}, 10)
    places = {r.length: (r.sequence, r.offset) for r in plan.itertuples()}
    assert places == {7: (0, 0), 6: (1, 0), 4: (1, 6), 3: (0, 7)}


@pytest.mark.parametrize("batches", [1, 7])
def test_repeated_lines(spark, docs, rows, batches):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    held = collections.Counter(k for _, t in rows for k in {key(x) for x in (t or "").split("\n")})
    got = {r.doc_id: r for r in lines.dedup_lines(docs, batches).collect()}
    for doc_id, text in rows:
        every = (text or "").split("\n")
        kept = [x for x in every if not key(x) or held[key(x)] < 10]
        r = got[doc_id]
        assert (r.text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(every),
                                                    len(every) - len(kept))
    assert lines.dedup_lines(empty(spark)).count() == 0


def test_pipeline_keeps_one_copy_of_a_common_text(spark, tmp_path):
    rng = random.Random(8)
    shared = words(rng, 12) + "."
    copied = "\n".join([words(rng, 30) + ".", shared, words(rng, 30) + "."])
    texts = [(k, copied) for k in range(30, 5, -1)] + [(None, copied), (30, copied)]
    texts += [(100 + k, f"{words(rng, 40)}.\n{shared}") for k in range(12)]
    spark.createDataFrame(texts, SCHEMA).repartition(3).write.parquet(str(tmp_path / "in"))
    stored = spark.read.parquet(str(tmp_path / "in"))
    out = corpus_pipeline.drop_repeated_lines(spark, stored, "").collect()
    assert len(out) == len(texts)
    assert [r.doc_id for r in out if r.text == copied] == [6]
    assert sum(shared in r.text for r in out) == 1
    assert {r.text for r in out if (r.doc_id or 0) >= 100} == {
        t.split("\n")[0] for k, t in texts if (k or 0) >= 100}


def test_pipeline_with_missing_and_repeated_ids(spark, tmp_path):
    rng = random.Random(9)
    a, b, c, d, leak = (words(rng, 50) for _ in range(5))
    texts = [(None, a), (None, b), (7, b), (5, b), (1, c), (1, c), (1, d), (None, leak), (1, leak + "!")]
    spark.createDataFrame(texts, SCHEMA).repartition(3).write.parquet(str(tmp_path / "in"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.keep_one_of_each(spark, spark.read.parquet(str(tmp_path / "in")), "")
    kept = {(None, a), (5, b), (1, c), (1, d)}
    rows = [tuple(r) for r in out.collect()]
    assert len(rows) == 5 and set(rows) == kept | {(1, leak + "!")}
    out = corpus_pipeline.drop_benchmark_leaks(
        spark, spark.read.parquet(str(tmp_path / "in")), str(tmp_path))
    assert sorted(r.text for r in out.collect()) == sorted([a, b, b, b, c, c, d])


def test_quality_counts_and_rules(spark, docs, rows):
    got = {r.doc_id: r for r in quality.clean_lines(docs).collect()}
    for doc_id, text in rows:
        own = re.findall("[^\x20\x09-\x0D]+", text or "")
        places = collections.defaultdict(list)
        for k in range(len(own) - 7):
            places[tuple(own[k:k + 8])].append(k)
        covered = {j for p in places.values() if len(p) > 1 for k in p for j in range(k, k + 8)}
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(own), sum(map(len, own)),
                                                               len(covered))
    rng = random.Random(1)
    good = ".\n".join(words(rng, 12) for _ in range(5)) + "."
    menu = "\n".join(" | ".join(words(rng, 8).split()) for _ in range(5))
    mixed = good + "\nHome | News | Sport | About"
    out = quality.clean_lines(spark.createDataFrame([(1, good), (2, menu), (3, mixed)], SCHEMA))
    assert {r.doc_id: (r.kept, r.text) for r in out.collect()} == {
        1: (True, good), 2: (False, ""), 3: (True, good)}


def test_near_duplicate_classes(spark, docs, rows):
    bags = {}
    for doc_id, text in rows:
        own = (text or "").split()
        bags[doc_id] = collections.Counter(tuple(own[k:k + 5]) for k in
                                           range(max(len(own) - 4, min(len(own), 1))))
    parent = {i: i for i in bags}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a in sorted(bags):
        for b in sorted(bags):
            shared = (bags[a] & bags[b]).total()
            if a < b and shared and shared >= 0.8 * (bags[a].total() + bags[b].total() - shared):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    parent[901] = 900  # a NULL text counts as an empty one
    got = {r.doc_id: r.class_id for r in bagminhash.near_duplicates(docs).collect()}
    assert got == {i: find(i) for i in bags}
    assert bagminhash.near_duplicates(empty(spark)).count() == 0


def test_links_of_a_large_bucket_in_blocks(spark):
    """Every text that is apart meets all others, whichever blocks they fall into."""
    rng = random.Random(11)
    base = words(rng, 60).split() * 2  # repeated shingles: weights count
    texts = []
    for k in range(40):
        own = list(base)
        for at in rng.sample(range(len(own)), rng.randrange(1, 6)):
            own[at] = f"new{k}"
        texts.append((k, " ".join(own)))
    bags = {k: collections.Counter(zip(*(t.split()[j:] for j in range(5)))) for k, t in texts}

    def near(a, b):
        shared = (bags[a] & bags[b]).total()
        return shared >= 0.8 * (bags[a].total() + bags[b].total() - shared)
    expected = {(a, b) for a in range(0, 40, 3) for b in range(40) if a != b and near(a, b)}
    assert 0 < len(expected) < 14 * 39
    placed = spark.createDataFrame(
        [(7, k, k, k % 3 == 0) for k, _ in texts],
        "key long, id long, cls long, apart boolean")
    links = bagminhash.bucket_links(placed, spark.createDataFrame(texts, "id long, text string"),
                                    0.8, 5, block_chars=6000)
    assert {(r.a, r.b) for r in links.collect()} == expected


def test_signatures_estimate_weighted_similarity():
    shingle = np.arange(60, dtype=np.uint64)
    a, b = np.repeat([3, 1, 5], 20), np.repeat([1, 4, 5], 20)
    best = bagminhash.signatures(np.repeat([0, 1], 60), np.tile(shingle, 2),
                                 np.concatenate([a, b]), 2, 4000)
    true = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((best[0] == best[1]).mean() - true) < 0.04


def test_benchmark_passages(spark):
    rng = random.Random(3)
    items = [(k, words(rng, 20 + 5 * k)) for k in range(6)] + [(90, None), (91, "too short")]
    texts = [(k, f"{words(rng, 50)} {items[k][1].upper()}\n{words(rng, 3)}") for k in range(6)]
    texts += [(10, items[5][1].replace(items[5][1].split()[20], "changed", 1)),
              (11, words(rng, 200)), (12, " ".join(items[2][1].split()[:15]))] + ODD
    found = decontamination.find_passages(spark.createDataFrame(texts, SCHEMA),
                                          spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id): r.similarity for r in found.collect()}
    near = {k: v for k, v in got.items() if k[0] != 10}
    assert near == {(k, str(k)): 1.0 for k in range(6)}


def test_class_model_beats_word_frequencies(spark):
    rng = random.Random(2)
    one, two = [f"a{k}" for k in range(40)], [f"b{k}" for k in range(40)]
    texts = [(k, " ".join(rng.choice(one if j % 2 else two) for j in range(60)))
             for k in range(80)] + ODD
    got = brown.score_texts(spark.createDataFrame(texts, SCHEMA), F.col("doc_id") % 5 != 1,
                            n_classes=8, frequent=60).collect()
    counts = collections.Counter(w for i, t in texts if i % 5 != 1 for w in (t or "").split() + [0])
    total = sum(counts.values())
    text_of = dict(texts)
    for r in got:
        own = (text_of[r.doc_id] or "").split() + [0]
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.train_tokens) == (len(own), total)
        assert r.n_known == sum(counts[w] > 0 for w in own)
        assert r.base_score == pytest.approx(base)
    held_out = [r for r in got if r.doc_id % 5 == 1 and r.doc_id < 80]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 100


@pytest.mark.parametrize("frequent", [20, 10_000])
def test_words_outside_the_core_have_classes_too(spark, frequent):
    """The other words follow one half of the core's each."""
    rng = random.Random(7)
    sides = [(["a", "b", "c"], [f"p{k}" for k in range(40)]), (["x", "y", "z"], [f"q{k}" for k in range(40)])]
    texts = [(k, " ".join(" ".join([*rng.choices(heads, k=3), rng.choice(tails)]) for _ in range(40)
                          for heads, tails in [rng.choice(sides)])) for k in range(100)]
    docs, training = spark.createDataFrame(texts, SCHEMA), F.col("doc_id") % 5 != 1

    def held_out(min_count):
        rows = brown.score_texts(docs, training, n_classes=8, core_words=7, frequent=frequent,
                                 min_count=min_count).where(~training).collect()
        return sum(r.score for r in rows)

    # The 20 held-out texts have 800 such words: each is one of 40, not of 80.
    assert held_out(3) > held_out(10 ** 9) + 0.8 * 800 * np.log10(2)


def test_class_model_probabilities_stay_below_one(spark):
    rng = random.Random(8)
    names = [f"w{k}" for k in range(30)]
    texts = [(5 * k, " ".join(rng.choices(names, range(1, 31), k=30))) for k in range(20)]
    ones = [(5 * k + 1, name) for k, name in enumerate([*names, "", "unseen"])]
    got = brown.score_texts(spark.createDataFrame(texts + ones + [(3, "w1 " * 9)], SCHEMA),
                            F.col("doc_id") % 5 != 1, n_classes=6, core_words=9, frequent=15)
    pairs = {r.doc_id: r.score for r in got.collect()}
    # Texts of one word or none are a part of all texts.
    assert 0 < sum(10 ** pairs[i] for i, _ in ones) < 1


def test_class_model_without_rows_or_training_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert brown.score_texts(none, F.lit(True)).collect() == []
    rows = brown.score_texts(spark.createDataFrame(ODD * 2, SCHEMA), F.lit(False)).collect()
    assert len(rows) == 2 * len(ODD) and all(r.n_known == 0 and r.score < 0.001 for r in rows)


def test_personal_data_keeps_pattern_matches_and_adds_others(spark):
    rng = random.Random(4)
    texts = []
    for k in range(150):  # invented numbers and addresses
        phone = f"+1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}"
        texts.append((k, f"word call {phone} or mail u{k}@mail.example.com from "
                         f"10.0.{k}.{rng.randrange(255)} now"))
    texts += [(500, "word call (212) 555-0147 or"), (501, "built in 1999 with 25 rooms")] + ODD
    found = personal_data.find_personal_data(spark.createDataFrame(texts, SCHEMA)).collect()
    got = {r.doc_id: r for r in found}
    for doc_id, text in texts[:150]:
        assert [text[s.start:s.end][:2] for s in got[doc_id].base if s.kind == "phone"] == ["+1"]
        assert {s.kind for s in got[doc_id].base} == {"phone", "email", "ip"}
        assert set(got[doc_id].base) <= set(got[doc_id].spans)
    assert not got[500].base and [s.kind for s in got[500].spans] == ["phone"]
    assert all(not got[i].spans for i, _ in texts[151:])


@pytest.mark.parametrize("block", [substrings.BLOCK_SEGMENTS, 3])
def test_repeated_substrings(spark, docs, rows, block):
    """Blocks of three segments leave most anchors to the aggregation."""
    rows = rows + [(60, "a" * 3000), (61, "b" + "a" * 500)]
    docs = docs.union(spark.createDataFrame(rows[-2:], SCHEMA))
    seen, want = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            part = data[k:k + 100]
            if part in seen:
                gone[k:k + 100] = b"x" * 100
            seen.add(part)
        kept = bytes(c for c, g in zip(data, gone) if not g)
        want[doc_id] = (len(data), len(data) - len(kept), hashlib.sha256(kept).hexdigest())
    got = substrings.remove_repeats(docs, block_segments=block).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, hashlib.sha256(r.kept).hexdigest())
            for r in got} == want
    assert substrings.remove_repeats(empty(spark)).count() == 0


def test_main_text_of_pages(spark):
    page = ("<html><head><title>t</title><script>var a='<p>';</script></head><body>"
            "<header><h1>Site</h1></header><div class='menu-top'><ul><li><a href=x>A</a></ul></div>"
            "<div class=cookie-notice>We use cookies</div><article><h1>Title {0}</h1>"
            "<p>Caf&eacute; &amp;  text<p>more <a href=y>text</a> {0}<form><button>Go</button></form>"
            "<section id=comments><p>Nice</section></article><footer>end</footer></body></html>")
    pages = [(k, f"http://a.example/{k}", page.format(k)) for k in range(8)]
    pages += [(20, None, None), (21, "x", ""), (22, "y", "plain &lt; text"), (23, "z", "<p>open <b")]
    got = templates.extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in got}
    assert texts[3] == "Title 3\nCafé & text\nmore text 3"
    assert (texts[20], texts[21], texts[22], texts[23]) == ("", "", "plain < text", "open <b")
    assert all(r.n_chars == len(r.text) for r in got)


@pytest.mark.parametrize("wrapper", [
    "<body class='has-sidebar'>", "<body><form id=page>", "<body><div style='overflow:hidden'>",
    "<body><div aria-hidden=false class=overflow-hidden>", "<body data-x='is hidden'>"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_names_around_the_text_do_not_drop_it(wrapper, tag):
    page = (f"<html>{wrapper}<div class=sidebar>Links</div><p hidden>a</p><p aria-hidden='true'>b</p>"
            f"<p style='color:red; display: none'>c</p><{tag}><p>The text of this page, which is "
            f"longer than all else.</p><div class=comments>Nice</div></{tag}></html>")
    blocks = templates.read_page(page)[1]
    named = templates.furniture_paths(blocks)
    assert [text[:8] for path, text, _ in blocks if path not in named] == ["The text"]


def test_text_that_every_page_of_a_host_repeats_is_dropped(spark):
    page = ("<html><body><div id=page><div class=x1><p>Our shop has sold tea since 1901.</p></div><div class=x2>"
            "<p>Text {0} of the page.</p><p>Same {1} here.</p><p>Read it aloud.</p></div></div>"
            "</body></html>")
    pages = [(k, f"http://a.example/{k}", page.format(k, k % 2)) for k in range(8)]
    pages += [(20 + k, f"http://b.example/{k}", page.format("b", "b")) for k in range(6)]
    got = templates.extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in got}
    assert all(texts[k] == f"Text {k} of the page.\nSame {k % 2} here." for k in range(8))
    assert all(len(texts[20 + k].split("\n")) == 4 for k in range(6))  # copies keep their text


def texts_of(spark, pages):
    rows = templates.extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(rows) == len(pages)
    out = {r.page_id: r.text for r in rows}
    assert all(out[r.page_id] == r.text for r in rows)  # repeated rows have equal texts
    return out


def test_a_story_that_few_pages_carry_is_no_template(spark):
    usual = ("<html><body><div class=top><p>Tea since 1901.</p></div><div class=item><h2>Item {0}</h2>"
             "<p>All about item {0}.</p></div></body></html>")
    story = ("<html><body><div class=top><p>Tea since 1901.</p></div><section class=s><div class=t>"
             "<h3>A joint letter</h3><p>All shops print this letter.</p></div><i>Read {0} times</i>"
             "</section></body></html>")
    pages = [(k, f"http://a.example/{k}", (story if k < 5 else usual).format(k)) for k in range(35)]
    texts = texts_of(spark, pages)
    assert all(texts[k].split("\n")[-3:] == ["A joint letter", "All shops print this letter.",
                                             f"Read {k} times"] for k in range(5))
    assert texts[9] == "Item 9\nAll about item 9."
    # Rows that are read several times are still one page each, whatever their number.
    assert texts_of(spark, pages * 6) == texts == texts_of(spark, pages + pages[:1] * 99)


def test_cards_do_not_replace_the_story(spark):
    page = ("<html><body><div class=x2><h1>Story {0}</h1><p>What happened on day {0}, told at length."
            "</p></div><article><p>Next: day {1}</p></article><article><p>Win {1}</p></article>"
            "</body></html>")
    texts = texts_of(spark, [(k, f"http://a.example/{k}", page.format(k, k + 1)) for k in range(7)])
    assert all(t == f"Story {k}\nWhat happened on day {k}, told at length."
               for k, t in texts.items())


def test_pages_of_tags_that_are_never_closed(spark):
    page = "<div class=a><ul>" * 20_000 + "deep<div class=comments>Nice" + "<div>" * 9
    elements, blocks = templates.read_page(page)
    assert sum(map(len, elements)) < 100_000
    assert texts_of(spark, [(1, "http://a.example", page), (None, None, None)]) == {1: "deep", None: ""}


def test_no_pages(spark):
    assert texts_of(spark, []) == {}


def spans_by_plain_patterns(text):
    """The fixed patterns as such, leftmost and not overlapping within a kind."""
    def digits(s):
        return re.sub("[^0-9]", "", s)

    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
               lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+",
                 lambda s: 12 <= len(digits(s)) <= 19 and personal_data.passes_luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)}
    return sorted((m.start(), k, m.end()) for k, kind in enumerate(personal_data.KINDS)
                  for m in re.finditer(plain[kind][0], text) if plain[kind][1](m[0]))


def test_patterns_find_what_plain_patterns_find():
    rng = random.Random(2)
    for alphabet in ("a_@.b-", "0123456789. +-", "12.", "a1@.+ ()", "é@x.1"):
        for _ in range(3000):
            text = "".join(rng.choices(alphabet, k=rng.randrange(30)))
            assert personal_data.pattern_spans(text) == spans_by_plain_patterns(text), text


@pytest.mark.parametrize("text", ["1" * 10 ** 6 + ".1.1.1", "a" * 10 ** 6, "a." * 10 ** 5 + "@",
                                  "1 " * 10 ** 4, "a@b.cd 10.0.0.1 " * 20_000])
def test_personal_data_in_very_long_texts(spark, text):
    """Made-up texts of up to a million characters; the time grows with their length alone."""
    docs = spark.createDataFrame([(1, text), (1, text), (2, None)], SCHEMA)
    start = time.perf_counter()
    got = personal_data.find_personal_data(docs).collect()
    assert time.perf_counter() - start < 60
    assert sorted(len(r.base) for r in got) == [0, *[len(personal_data.pattern_spans(text))] * 2]


def test_fitting_takes_few_passages_to_the_driver(spark):
    """However the rows are spread, the sample is the same; repeated rows count once."""
    texts = [(k % 300, f"call {k % 300} now or write to u{k % 300}@mail.example.com") for k in range(900)]
    docs = spark.createDataFrame(texts, SCHEMA)
    samples = [personal_data.fit_sample(docs.repartition(n), "text", 50) for n in (1, 7)]
    assert samples[0] == samples[1] and 50 <= len(samples[0]) <= 100


def test_near_duplicates_of_given_documents(spark):
    """Links missed, over all pairs of a thousand documents that share a shingle."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    docs = spark.read.parquet(path).select("doc_id", "text")
    bags, holders = {}, collections.defaultdict(set)
    for r in docs.collect():
        tokens = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        bags[r.doc_id] = collections.Counter(
            zip(*(tokens[j:] for j in range(5))) if len(tokens) >= 5 else [tuple(tokens)])
        for shingle in bags[r.doc_id]:
            holders[shingle].add(r.doc_id)
    links = set()
    for a, bag in bags.items():
        for b in set().union(*(holders[s] for s in bag)):
            shared = (bag & bags[b]).total() if a < b else 0
            if a < b and shared >= 0.8 * (bag.total() + bags[b].total() - shared):
                links.add((a, b))
    got = {r.doc_id: r.class_id for r in bagminhash.near_duplicates(docs).collect()}
    assert links and sum(got[a] == got[b] for a, b in links) >= 0.99 * len(links)
    # Classes hold nothing but linked documents.
    joined = sum(n - 1 for n in collections.Counter(got.values()).values())
    assert joined <= len(links)


@pytest.mark.parametrize("block", [substrings.BLOCK_SEGMENTS, 1])
def test_repeated_rows_keep_their_text(spark, block):
    """Rows with the same id and text are one document, with or without an id."""
    rng = random.Random(3)
    text, other = words(rng, 60), words(rng, 60)
    docs = [(1, text), (1, text), (None, other), (None, other), (2, text), (2, text)]
    got = substrings.remove_repeats(spark.createDataFrame(docs, SCHEMA), 100,
                                    block_segments=block).collect()
    assert sorted(r.n_removed for r in got if r.doc_id != 2) == [0, 0, 0, 0]
    assert [r.n_removed for r in got if r.doc_id == 2] == [len(text)] * 2


def test_stages_keep_columns_of_any_name(spark):
    """A frame whose further columns are named like those that the operators add."""
    text = " ".join(f"word{k}" for k in range(30)) + "."
    docs = spark.createDataFrame([(5, text, 1, "own", -2)],
                                 "n_lines long, text string, doc_id long, kept string, n_words int")
    for stage in (corpus_pipeline.keep_good_text, corpus_pipeline.drop_repeated_lines):
        got = stage(spark, docs, "")
        assert got.dtypes == docs.dtypes and got.collect() == docs.collect()


@pytest.mark.parametrize("mark", [".", "।", "؟", "。"])
def test_lines_may_end_with_marks_of_any_script(spark, mark):
    text = "\n".join(" ".join(f"word{k}x{j}" for j in range(10)) + mark for k in range(4))
    assert quality.clean_lines(spark.createDataFrame([(1, text)], SCHEMA)).first().kept
