"""Activity pages to trade rows, entirely with JVM expressions.

A fund's activity page lists quarters newest first. Each quarter opens with a header
cell ``<td colspan="5"><b>Q2</b> &nbsp<b>2024</b>``; splitting the page on
``colspan="5"><b>`` and dropping the preamble gives one *section* per quarter, whose 2nd
character is the quarter digit and whose 16th to 19th characters are the year. Within a
section, symbols come from the fund's own history links and share counts from the
side's cells (every second cell; the first of each pair is the action text).

A section is bad when its counts and symbols differ in number, a count is not a whole
number, or the quarter or year text is malformed. A page's first bad section and every
later one are dropped.

The whole page is judged inside its own row with higher-order array functions, so no
step shuffles page text: sections are split, paired and judged where the page was
read, and only the judged sections (symbols, counts, reasons) or trade rows leave the
scan's stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.spans import between, quote_column, split_literal, whole_number_text
from .pages import SECTION_MARKER, is_good, without_copies

HISTORY_LINK = "/m/hist/hist.php?f="
HISTORY_TAIL = '" title="Holding/activity history'
CELL_CLOSE = "</td>"
PRICE_OPEN = '<td class="price">$'
DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

PAGE_COLS = ["page_id", "fund_code", "transaction_type", "page"]


def sections_of(html: Column) -> Column:
    """The page's sections: split on the quarter marker, preamble dropped."""
    pieces = split_literal(html, SECTION_MARKER)
    return F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))


def symbol_pattern(fund_code: Column) -> Column:
    """Per-page pattern of the fund's history links (the fund code is quoted)."""
    return F.concat(F.lit("(?s)\\Q" + HISTORY_LINK + "\\E"), quote_column(fund_code),
                    F.lit("\\Q&s=\\E(.*?)\\Q" + HISTORY_TAIL + "\\E"))


def cell_pattern(side: Column) -> Column:
    """Per-page pattern of the side's cells, ``<td class="SIDE">..</td>``."""
    return F.concat(F.lit('(?s)\\Q<td class="\\E'), quote_column(side),
                    F.lit('\\Q">\\E(.*?)\\Q' + CELL_CLOSE + "\\E"))


def _details(section: Column, cells: Column, symbols: Column) -> list[Column]:
    """Action text and price of each symbol; no prices if their number differs."""
    texts = F.transform(between(section, PRICE_OPEN, CELL_CLOSE),
                        lambda t: F.replace(t, F.lit(","), F.lit("")))
    prices = F.transform(texts, lambda t: F.when(t.rlike(DECIMAL), t.try_cast("double")))
    n = F.size(symbols)
    return [F.slice(F.filter(cells, lambda x, i: i % 2 == 0), 1, n).alias("actions"),
            F.when(F.size(prices) == n, prices).alias("prices")]


def _judge(section: Column, sym_pat: Column, cell_pat: Column, details: bool) -> Column:
    symbols = F.regexp_extract_all(section, sym_pat, F.lit(1))
    cells = F.regexp_extract_all(section, cell_pat, F.lit(1))
    counts = F.filter(cells, lambda x, i: i % 2 == 1)
    numbers = F.transform(counts, lambda c: whole_number_text(F.replace(c, F.lit(","),
                                                                         F.lit(""))))
    quarter_text = F.substring(section, 2, 1)
    year_text = F.substring(section, 16, 4)
    mismatch = F.size(counts) != F.size(symbols)
    bad_number = F.exists(numbers, lambda n: n.isNull())
    bad_quarter = ~quarter_text.isin("1", "2", "3", "4")
    bad_year = ~((F.length(year_text) == 4) & year_text.rlike("^[0-9]{4}$"))
    reason = (F.when(mismatch, F.lit("count_mismatch"))
              .when(bad_number, F.lit("bad_number"))
              .when(bad_quarter, F.lit("bad_quarter"))
              .when(bad_year, F.lit("bad_year")))
    return F.struct(quarter_text.alias("quarter_text"), year_text.alias("year_text"),
                    symbols.alias("symbols"), counts.alias("counts"),
                    numbers.alias("numbers"), reason.alias("reason"),
                    *(_details(section, cells, symbols) if details else []))


def judged_pages(pages: DataFrame, keep: tuple[str, ...] = (),
                 details: bool = False) -> DataFrame:
    """Good pages with their judged sections (html dropped) and the first bad position.

    Columns: page_id, fund_code, transaction_type, page, fetched_at, those named in ``keep``,
    sections, first_bad.
    ``sections`` is an array of structs (quarter_text, year_text, symbols, counts,
    numbers, reason); ``first_bad`` is the 0-based index of the first bad section or
    NULL. With ``details`` they also hold actions and prices (see :func:`detailed_trades`).
    """
    sym_pat = symbol_pattern(F.col("fund_code"))
    cell_pat = cell_pattern(F.col("transaction_type"))
    judged = (pages.where(is_good())
              .select(*PAGE_COLS, "fetched_at", *keep,
                      F.transform(sections_of(F.col("html")),
                                  lambda s: _judge(s, sym_pat, cell_pat, details)).alias("sections")))
    first = F.array_position(F.transform("sections", lambda s: s["reason"].isNotNull()),
                             F.lit(True))
    return judged.withColumn("first_bad",
                             F.when(first > 0, (first - 1).cast("int")))


def activity_sections(pages: DataFrame) -> DataFrame:
    """One row per section of each good page (repeated fetch rows counted once)."""
    good = without_copies(pages.where(is_good()).select(*PAGE_COLS, "html"))
    return good.select(*PAGE_COLS, F.posexplode(sections_of(F.col("html")))
                       .alias("section_pos", "body")).select(
        *PAGE_COLS, "section_pos",
        F.substring("body", 2, 1).alias("quarter_text"),
        F.substring("body", 16, 4).alias("year_text"), "body")


def section_trades(pages: DataFrame) -> DataFrame:
    """Symbol/count pairs of every section whose counts and symbols match in number."""
    judged = judged_pages(pages)
    secs = judged.select("page_id", F.posexplode("sections").alias("section_pos", "s"))
    paired = secs.where(F.size("s.symbols") == F.size("s.counts")).select(
        "page_id", "section_pos",
        F.posexplode(F.arrays_zip(F.col("s.symbols").alias("symbol"),
                                  F.col("s.counts").alias("share_text"),
                                  F.col("s.numbers").alias("share_change")))
        .alias("row_pos", "p"))
    out = paired.select("page_id", "section_pos", "row_pos", "p.symbol", "p.share_text",
                        "p.share_change")
    return out.dropDuplicates(["page_id", "section_pos", "row_pos"])


def section_rejects(pages: DataFrame) -> DataFrame:
    """Sections the load rejects: a page's first bad section and all later ones."""
    return rejects_of(judged_pages(pages)).dropDuplicates(["page_id", "section_pos"])


def rejects_of(judged: DataFrame) -> DataFrame:
    """Rejected sections of already judged pages (see :func:`judged_pages`)."""
    judged = judged.where(F.col("first_bad").isNotNull())
    secs = judged.select(*PAGE_COLS, "first_bad",
                         F.posexplode(F.transform("sections", lambda s: s["reason"]))
                         .alias("section_pos", "own_reason"))
    return (secs.where(F.col("section_pos") >= F.col("first_bad"))
            .select(*PAGE_COLS, F.col("section_pos").cast("int"),
                    F.coalesce("own_reason", F.lit("after_bad_section")).alias("reason")))


def kept_trades(pages: DataFrame) -> DataFrame:
    """Trade rows of the sections before each page's first bad one.

    Columns: page_id, fund_code, transaction_type, page, section_pos, row_pos, symbol,
    share_change, quarter, year. Repeated fetch rows are not yet collapsed.
    """
    return kept_of(judged_pages(pages))


def kept_of(judged: DataFrame, details: bool = False) -> DataFrame:
    """Kept trade rows of already judged pages (see :func:`judged_pages`); ``details`` adds the
    action text and the price."""
    more = {"action_text": "actions", "price": "prices"} if details else {}
    n_kept = F.coalesce(F.col("first_bad"), F.size("sections"))
    kept = judged.select(*PAGE_COLS, F.posexplode(F.slice("sections", 1, n_kept))
                         .alias("section_pos", "s"))
    pairs = kept.select(
        *PAGE_COLS, "section_pos",
        F.col("s.quarter_text").cast("int").alias("quarter"),
        F.col("s.year_text").cast("int").alias("year"),
        *[F.col(f"s.{field}").alias(field) for field in more.values()],
        F.posexplode(F.arrays_zip(F.col("s.symbols").alias("symbol"),
                                  F.col("s.numbers").alias("share_change")))
        .alias("row_pos", "p"))
    return pairs.select(*PAGE_COLS, F.col("section_pos").cast("int"),
                        F.col("row_pos").cast("int"), "p.symbol", "p.share_change",
                        "quarter", "year",
                        *[F.get(field, F.col("row_pos")).alias(name)
                          for name, field in more.items()])


def detailed_trades(rows: DataFrame) -> DataFrame:
    """Kept trade rows with what the page says besides the share count.

    From ``action_text`` (such as ``Add 12.5%``) come ``action``, its first word, and
    ``change_pct``, the change relative to the holding before the trade. ``value`` is shares
    times price. ``held_after`` is the holding after the trade, worked out from the percentage;
    NULL where the page doesn't tell it."""
    shares = F.abs(F.col("share_change")).cast("double")
    percent = F.replace(F.regexp_extract("action_text", r"([+-]?[0-9][0-9,]*\.?[0-9]*)\s*%", 1),
                        F.lit(","), F.lit(""))
    before = shares * 100 / F.nullif("change_pct", F.lit(0.0))
    held = (F.when(F.col("action") == "Buy", shares)
            .when(F.col("action") == "Add", before + shares)
            .when(F.col("action").isin("Reduce", "Sell"), before - shares))
    return (rows.withColumn("action", F.nullif(F.regexp_extract("action_text", r"\S+", 0),
                                               F.lit("")))
            .withColumn("change_pct", percent.try_cast("double"))
            .withColumn("value", shares * F.col("price"))
            .withColumn("held_after", held).drop("action_text"))
