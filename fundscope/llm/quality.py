"""Line-first quality rules, in DataFrame functions only.

Each line is judged on its own: a line that lacks end punctuation, is made of menu
separators or symbols, shouts in capitals, repeats its words or carries boilerplate is
removed. A document that loses too much of its text that way is rejected, as is one that
is very short or repeats itself. Everything is computed inside a document's row, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .lines import WHITE_SPACE

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8

#: A document with fewer words, or a larger percentage of its words in repeated windows, fails.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: A document that loses more than this share of its characters to the line rules is rejected.
MAX_LOST = 0.3

#: End marks of Latin, Arabic, Hindi, Chinese and Japanese texts, and closing quotes and brackets.
END_PUNCTUATION = r"""[.!?:;…؟۔।॥。！？"'”’»)\]」』][\x20\x09-\x0D]*$"""

#: Phrases of legal notices, consent banners and page furniture.
BOILERPLATE = ("(?i)all rights reserved|cookie policy|accept cookies|privacy policy|"
               "terms of (use|service)|enable javascript|subscribe to our newsletter|"
               "click here to|lorem ipsum|powered by|skip to (main )?content")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def words_of(text: Column) -> Column:
    """Runs of characters other than space and the ASCII controls 9 to 13."""
    body = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(
        F.split(body, r"[\x20\x09-\x0D]+"))


def repeated_words(words: Column, size: int = WINDOW_WORDS) -> Column:
    """How many words lie in windows of ``size`` words that the text has twice or more."""
    def of_hashes(h: Column) -> Column:
        windows = F.transform(
            F.slice(h, F.lit(1), F.greatest(F.size(h) - (size - 1), F.lit(0))),
            lambda _, i: F.xxhash64(*[F.get(h, i + k) for k in range(size)]))
        return _let(windows, of_windows)

    def of_windows(w: Column) -> Column:
        # Sorted, equal windows are neighbours; only texts with repeats come to this.
        pairs = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(
            _let(pairs, of_pairs))

    def of_pairs(p: Column) -> Column:
        twice = F.filter(p, lambda q, k: F.coalesce(q.x == F.get(p, k - 1).x, F.lit(False))
                         | F.coalesce(q.x == F.get(p, k + 1).x, F.lit(False)))
        return _let(F.sort_array(F.transform(twice, lambda q: q.i)), covered)

    def covered(starts: Column) -> Column:
        each = F.transform(starts, lambda s, k: F.least(
            F.lit(size), F.coalesce(F.get(starts, k + 1) - s, F.lit(size))))
        return F.aggregate(each, F.lit(0), lambda a, b: a + b)

    return _let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes).cast("long")


def line_fails(line: Column) -> Column:
    """Whether a line breaks a rule; a line without words breaks none."""
    size = F.length(line)
    marks = size - F.length(_without(line, SYMBOLS))
    bars = size - F.length(_without(line, "|"))
    shouted = (line == F.upper(line)) & (line != F.lower(line)) & (size >= 20)
    words = F.split(line, " ")
    echoes = (F.size(words) >= 16) & (F.size(F.array_distinct(words)) * 3 < F.size(words))
    return (F.btrim(line, F.lit(WHITE_SPACE)) != "") & (
        echoes | (marks * 20 > size) | (bars >= 3) | shouted
        | ~F.rlike(line, F.lit(END_PUNCTUATION)) | F.rlike(line, F.lit(BOILERPLATE)))


def clean_lines(docs: DataFrame, text: str = "text", max_lost: float = MAX_LOST) -> DataFrame:
    """Remove failing lines from ``text`` and judge each document.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (all of the text as it
    came), base_failed, kept, n_removed_lines and lost_share. A NULL text is empty, and an
    empty text fails. Rows are judged one by one, so equal rows get equal verdicts."""
    names = docs.columns
    source, words, lines = F.col("_source"), F.col("_words"), F.col("_lines")
    filled = F.filter(lines, lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    out = (docs.withColumn("_source", F.coalesce(F.col(text), F.lit("")))
           .withColumns({"_words": words_of(source), "_lines": F.split(source, "\n")})
           .withColumns({
               "n_words": F.size(words).cast("long"),
               "word_chars": F.length(_without(source, WHITE_SPACE)).cast("long"),
               "n_symbols": (F.length(source) - F.length(_without(source, SYMBOLS))).cast("long"),
               "n_dup_lines": _let(filled, lambda x: F.size(x) - F.size(F.array_distinct(x)))
               .cast("long"),
               "n_repeat_words": repeated_words(words),
               "_good": F.filter(lines, lambda x: ~line_fails(x))})
           .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                       | (F.col("n_repeat_words") * 100
                          > F.col("n_words") * MAX_REPEAT_PERCENT))
           .withColumn(text, F.array_join("_good", "\n"))
           .withColumn("lost_share", F.when(F.length(source) == 0, F.lit(0.0)).otherwise(
               1 - F.length(text) / F.length(source)))
           .withColumn("n_removed_lines", (F.size(lines) - F.size("_good")).cast("long"))
           .withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= max_lost)))
    return out.select(*names, "n_words", "word_chars", "n_symbols", "n_dup_lines",
                      "n_repeat_words", "base_failed", "kept", "n_removed_lines", "lost_share")
