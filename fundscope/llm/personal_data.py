"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field.

The patterns find e-mail addresses, IP addresses, card and phone numbers as commonly written.
The field adds those that are written otherwise. It scores whole candidate spans: their
shape, number of digits, check digit and surroundings. Dynamic programming over spans of
bounded length then picks boundaries and kinds of all entities of a passage together. It
learns from passages that the patterns have labelled, also in rewritten forms that the
patterns themselves would miss.

Every text is looked at whole. All four kinds need a digit or an @, so texts without either
are done at once, and only passages around them are decoded.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import bounded_slices, text_bytes

KINDS = ("email", "ip", "card", "phone")
_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
PATTERNS = {
    # A match can only begin where a run of digits does; saying so keeps long runs cheap.
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: The field is fitted on passages of this many different documents at most, those with the
#: least hash of their text, and on at most ``FIT_PASSAGES`` of their passages, chosen likewise.
#: Of each passage it sees the first ``PASSAGE_CHARS`` characters then.
FIT_DOCUMENTS = 2_000
FIT_PASSAGES = 20_000
PASSAGE_CHARS = 300
MAX_TOKENS = 16  # of an entity
MAX_CHARS = 100  # of an entity that the field adds
MARGIN = 4.0  # an added entity must beat leaving it out by this much (log odds)

_PASSAGE = re.compile(r"(?:\S{0,80}[0-9@]\S{0,80}[ \t]?)+")
_TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|[^\sA-Za-z0-9]")
_DIGIT = re.compile(r"[0-9]+")
_LETTER = re.compile(r"[^\W0-9_]+")


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of e-mail addresses: a name, an @ and a host with a dot.

    Names are read backwards from each @, so a long run of letters costs its length once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _NAME:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        done = host.end() if host else at + 1
        at = text.find("@", done)


def is_byte(digits: str) -> bool:
    """Whether a number written in digits is at most 255."""
    digits = digits.lstrip("0")
    return len(digits) < 3 or len(digits) == 3 and digits <= "255"


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all pattern matches that pass their check, sorted."""
    out = [(start, KINDS.index("email"), end) for start, end in emails(text)]
    for k, kind in enumerate(KINDS):
        if kind == "email" or kind == "phone" and "+" not in text:
            continue
        for m in PATTERNS[kind].finditer(text):
            digits = "".join(_DIGIT.findall(m[0]))
            if (kind == "ip" and all(map(is_byte, m[0].split(".")))
                    or kind == "card" and 12 <= len(digits) <= 19 and passes_luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                out.append((m.start(), k, m.end()))
    return sorted(out)


def span_features(text: str, start: int, end: int) -> list[str]:
    """What the field sees of a whole candidate span."""
    span = text[start:end]
    digits = "".join(_DIGIT.findall(span))
    shape = _LETTER.sub("a", _DIGIT.sub("9", span))[:24]
    parts = _DIGIT.findall(span)
    before = text[max(0, start - 12):start].split()
    return [f"shape {shape}", f"digits {len(digits)}", f"at {span.count('@')}",
            f"luhn {len(digits) >= 12 and passes_luhn(digits)} {len(digits) >= 12}",
            f"bytes {len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)} "
            f"{span.count('.')}",
            f"letters {bool(_LETTER.search(span))}", f"groups {len(parts)} {len(digits)}",
            f"edge {text[start - 1:start].isalnum()} {text[end:end + 1].isalnum()}",
            f"word {before[-1].lower() if before else ''}"]


class SemiCrf:
    """Segments are entities of up to ``MAX_TOKENS`` tokens, or single other tokens (score 0)."""

    def __init__(self):
        self.weights: dict[tuple[int, str], float] = defaultdict(float)

    def lattice(self, text: str) -> tuple[list[tuple[int, int]], list[list[tuple]]]:
        """Tokens, and for each token the candidate spans that end with it, scored by kind."""
        tokens = [m.span() for m in _TOKEN.finditer(text)]
        ending: list[list[tuple]] = [[] for _ in tokens]
        for i, (start, _) in enumerate(tokens):
            if not (text[start].isalnum() or text[start] in "+("):
                continue
            for j in range(i, min(i + MAX_TOKENS, len(tokens))):
                end = tokens[j][1]
                if end - start > MAX_CHARS:
                    break
                if text[end - 1].isalnum() and (
                        "@" in text[start:end] or sum(map(str.isdigit, text[start:end])) >= 4):
                    features = span_features(text, start, end)
                    for k in range(len(KINDS)):
                        score = sum(self.weights.get((k, f), 0.0) for f in features)
                        ending[j].append((i, k, score, features))
        return tokens, ending

    def decode(self, text: str, margin: float = 0.0) -> list[tuple[int, int, int]]:
        """The best entities of a passage together, as (start, kind number, end)."""
        tokens, ending = self.lattice(text)
        best, back = [0.0], [None]
        for j, spans in enumerate(ending):
            score, choice = best[j], None
            for i, k, s, _ in spans:
                if best[i] + s - margin > score:
                    score, choice = best[i] + s - margin, (i, k)
            best.append(score)
            back.append(choice)
        out, j = [], len(tokens)
        while j:
            if back[j]:
                i, k = back[j]
                out.append((tokens[i][0], k, tokens[j - 1][1]))
                j = i
            else:
                j -= 1
        return out[::-1]

    def learn(self, text: str, entities: set[tuple[int, int, int]], rate: float) -> None:
        """A gradient step on the log-likelihood of a passage's entities."""
        tokens, ending = self.lattice(text)
        n = len(tokens)

        def add(a: float, b: float) -> float:
            return max(a, b) + log(1 + exp(-abs(a - b)))

        forward = [0.0]
        for j, spans in enumerate(ending):
            total = forward[j]
            for i, _, s, _ in spans:
                total = add(total, forward[i] + s)
            forward.append(total)
        backward = [0.0] * (n + 1)
        starting: list[list[tuple]] = [[] for _ in range(n)]
        for j, spans in enumerate(ending):
            for i, k, s, features in spans:
                starting[i].append((j, k, s, features))
        for i in range(n - 1, -1, -1):
            total = backward[i + 1]
            for j, _, s, _ in starting[i]:
                total = add(total, backward[j + 1] + s)
            backward[i] = total
        for i in range(n):
            for j, k, s, features in starting[i]:
                expected = exp(min(0.0, forward[i] + s + backward[j + 1] - forward[n]))
                step = rate * (((tokens[i][0], k, tokens[j][1]) in entities) - expected)
                if abs(step) > 1e-5:
                    for f in features:
                        self.weights[k, f] += step


def rewritten(text: str, spans: list[tuple[int, int, int]]) -> tuple[str, set]:
    """A passage with its entities in other common forms, and where they are then."""
    out, entities, at = "", set(), 0
    for start, k, end in spans:
        if start < at:
            continue
        form = text[start:end]
        if KINDS[k] == "phone":
            form = re.sub(r"^\+[0-9]{1,3}[\x20.-]*", "", form)
            form = form if sum(map(str.isdigit, form)) >= 9 else text[start:end]
        elif KINDS[k] == "card" and form.isdigit():
            form = ".".join(form[i:i + 4] for i in range(0, len(form), 4))
        out += text[at:start]
        entities.add((len(out), k, len(out) + len(form)))
        out, at = out + form, end
    return out + text[at:], entities


def fit(passages: list[str], rounds: int = 3) -> SemiCrf:
    """Fit the field on passages, labelled by the patterns."""
    model, examples = SemiCrf(), {}
    for passage in passages:
        spans = pattern_spans(passage)
        examples[passage] = {(a, k, b) for a, k, b in spans}
        if spans:
            other, entities = rewritten(passage, spans)
            examples[other] = entities
    for turn in range(rounds):
        for passage, entities in sorted(examples.items()):
            model.learn(passage, entities, 0.3 / (1 + turn))
    return model


def fit_sample(docs: DataFrame, text: str, documents: int) -> list[str]:
    """Passages to fit on. Documents are chosen by the hash of their text alone, so what reaches
    the driver is bounded by the parameters, however many or long the documents are."""
    some = docs.where(F.rlike(text, F.lit("[0-9@]"))).select(
        F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    least = [r[0] for r in some.select("hash").distinct().orderBy("hash").limit(documents).collect()]

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {m[0][:PASSAGE_CHARS] for own in batch.column("text").to_pylist()
                     for m in _PASSAGE.finditer(own)}
            yield pa.RecordBatch.from_pydict({"passage": pa.array(sorted(found), pa.string())})

    if not least:
        return []
    return [r[0] for r in some.where(F.col("hash") <= least[-1]).select("text")
            .mapInArrow(passages, "passage string").distinct()
            .orderBy(F.xxhash64("passage"), "passage").limit(FIT_PASSAGES).collect()]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                       fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """id_col, base and spans of every row of ``docs``.

    Both are arrays of (kind, start, end) in code points, the end exclusive, sorted by start
    and then kind: ``base`` has the patterns' matches, ``spans`` also what the field adds
    where no pattern matched. NULL and empty texts have none; equal rows get equal answers."""
    model = docs.sparkSession.sparkContext.broadcast(
        dict(fit(fit_sample(docs, text, fit_documents)).weights))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = SemiCrf()
        field.weights.update(model.value)
        wanted = np.zeros(256, bool)
        wanted[list(b"0123456789@")] = True
        for batch in bounded_slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            seen = np.concatenate([[0], np.cumsum(wanted[data])])[offsets]
            base, spans = [[] for _ in range(batch.num_rows)], [[] for _ in range(batch.num_rows)]
            for row in np.flatnonzero(np.diff(seen)).tolist():
                own = batch.column("text")[row].as_py()
                found = pattern_spans(own)
                added, blank, done = [], [], 0
                for a, _, b in found:  # what a pattern has found is not decoded again
                    if b > done:
                        a = max(a, done)
                        blank += [own[done:a], " " * (b - a)]
                        done = b
                left = "".join([*blank, own[done:]])
                for m in _PASSAGE.finditer(own):
                    at, end = m.span()
                    rest = left[at:end]
                    if sum(map(str.isdigit, rest)) >= 4 or "@" in rest:
                        added += [(a + at, k, b + at) for a, k, b in field.decode(rest, MARGIN)
                                  if "  " not in rest[a:b]]
                base[row] = [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in found]
                spans[row] = [{"kind": KINDS[k], "start": a, "end": b}
                              for a, k, b in sorted(found + added)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(base, _SPANS), pa.array(spans, _SPANS)],
                [id_col, "base", "spans"])

    kind = "array<struct<kind: string, start: int, end: int>>"
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
            .mapInArrow(find, f"{id_col} long, base {kind}, spans {kind}"))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
