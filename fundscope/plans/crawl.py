"""Crawl bookkeeping and activity-page parsing jobs, each taking ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.spans import between
from ..operators import pages as pg
from ..operators import sections as sec
from ..sources import tables
from ..sources.storage import TableStore


def page_status_split(spark: SparkSession, root: str) -> DataFrame:
    """One row per fetch with its outcome. Usable pages (with their html) and failed
    fetches are written to the ``pages_ok`` and ``pages_failed`` tables."""
    pages = tables.activity_pages(spark, root)
    split = pg.page_status_split(pages)
    store = TableStore(spark)
    ok_pages = (pg.without_copies(pages.where(pg.is_good()))
                .withColumn("outcome", F.lit("ok")))
    store.replace(ok_pages, "pages_ok", allow_empty=True)
    store.replace(split.where(F.col("outcome") != "ok"), "pages_failed", allow_empty=True)
    return split


PAGE_STATUS_SPLIT_SQL = """
SELECT DISTINCT page_id, url, timezone('UTC', fetched_at) AS fetched_at, status,
       CASE WHEN status IS NULL THEN 'no_response' WHEN status <> 200 THEN 'http_error'
            WHEN html IS NULL THEN 'empty_body' ELSE 'ok' END AS outcome
FROM activity_pages
"""


def crawl_manifest(spark: SparkSession, root: str,
                   base_url: str = pg.DEFAULT_BASE_URL) -> DataFrame:
    """Activity page requests for every stored fund code: both sides, pages 0-4."""
    return pg.crawl_manifest(tables.stored_funds(spark, root), base_url)


CRAWL_MANIFEST_SQL = """
SELECT f.id AS fund_code, s.transaction_type, CAST(p.page AS INTEGER) AS page,
       'https://managers.example.com/m/m_activity.php?m=' || f.id || '&typ='
         || substr(s.transaction_type, 1, 1) || '&L=' || CAST(p.page AS VARCHAR) || '&o=a' AS url
FROM (SELECT DISTINCT id FROM stored_funds WHERE id IS NOT NULL) AS f,
     (VALUES ('buy'), ('sell')) AS s(transaction_type), range(0, 5) AS p(page)
"""


def refetch_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Expected activity requests without a good fetch, with their last attempt."""
    return pg.refetch_manifest(tables.stored_funds(spark, root),
                               tables.activity_pages(spark, root))


REFETCH_MANIFEST_SQL = """
WITH e AS (
  SELECT f.id AS fund_code, s.transaction_type, CAST(p.page AS INTEGER) AS page
  FROM (SELECT DISTINCT id FROM stored_funds WHERE id IS NOT NULL) AS f,
       (VALUES ('buy'), ('sell')) AS s(transaction_type), range(0, 5) AS p(page)),
a AS (SELECT fund_code, transaction_type, page, count(DISTINCT page_id) AS n_attempts,
             bool_or(status = 200 AND html IS NOT NULL) AS any_good,
             arg_max(status, (fetched_at, page_id)) AS last_status,
             timezone('UTC', max(fetched_at)) AS last_fetched_at
      FROM activity_pages GROUP BY ALL)
SELECT e.fund_code, e.transaction_type, e.page, coalesce(a.n_attempts, 0) AS n_attempts,
       a.last_status, a.last_fetched_at
FROM e LEFT JOIN a USING (fund_code, transaction_type, page)
WHERE NOT coalesce(a.any_good, false)
"""


def crawl_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per fund: how many of its ten activity requests were fetched well and how many
    carried quarter sections."""
    return pg.crawl_coverage(tables.activity_pages(spark, root))


CRAWL_COVERAGE_SQL = """
WITH r AS (
  SELECT fund_code, transaction_type, page, count(DISTINCT page_id) AS n_fetches,
         coalesce(bool_or(status = 200 AND html IS NOT NULL), false) AS ok,
         arg_max(contains(html, 'colspan="5"><b>'), (fetched_at, page_id))
           FILTER (WHERE status = 200 AND html IS NOT NULL) AS sections
  FROM activity_pages GROUP BY ALL)
SELECT fund_code, CAST(sum(n_fetches) AS BIGINT) AS n_fetches,
       count(*) FILTER (WHERE ok) AS n_ok, count(*) FILTER (WHERE NOT ok) AS n_failed,
       count(*) FILTER (WHERE ok AND sections) AS n_with_sections
FROM r GROUP BY fund_code
"""


def marker_spans(spark: SparkSession, root: str, open_marker: str = 'href="',
                 close_marker: str = '"') -> DataFrame:
    """All texts between two literal markers in each web page, in order."""
    pages = tables.read_table(spark, root, "pages", ["page_id", "html"])
    return pages.select("page_id", F.posexplode(between(F.col("html"), open_marker,
                                                        close_marker)).alias("pos", "value"))


MARKER_SPANS_SQL = """
WITH s AS (SELECT page_id, regexp_extract_all(html, '(?s)\\Qhref="\\E(.*?)"', 1) AS v
           FROM pages WHERE html IS NOT NULL)
SELECT page_id, CAST(i - 1 AS INTEGER) AS pos, v[i] AS value
FROM s, LATERAL (SELECT unnest(range(1, len(v) + 1)) AS i) AS r
"""


def activity_sections(spark: SparkSession, root: str) -> DataFrame:
    """Quarter sections of each good activity page with the quarter and year texts."""
    return sec.activity_sections(tables.activity_pages(spark, root))


# Good activity pages (one row per fetch) split into their quarter sections.
_SECTIONS_CTE = """
p AS (SELECT DISTINCT ON (page_id) page_id, fund_code, transaction_type, page, fetched_at, html
      FROM activity_pages WHERE status = 200 AND html IS NOT NULL),
sp AS (SELECT *, string_split(html, 'colspan="5"><b>') AS parts FROM p),
secs AS (SELECT page_id, fund_code, transaction_type, page, fetched_at,
                CAST(i - 1 AS INTEGER) AS section_pos, parts[i + 1] AS body
         FROM sp, LATERAL (SELECT unnest(range(1, len(parts))) AS i) AS r)"""

ACTIVITY_SECTIONS_SQL = f"""
WITH {_SECTIONS_CTE}
SELECT page_id, fund_code, transaction_type, page, section_pos,
       substr(body, 2, 1) AS quarter_text, substr(body, 16, 4) AS year_text, body
FROM secs
"""

# Each section's symbols, counts and first failing rule.
_JUDGED_CTE = f"""{_SECTIONS_CTE},
ex AS (SELECT *,
         regexp_extract_all(body, '(?s)\\Q/m/hist/hist.php?f=\\E\\Q' || fund_code
           || '\\E\\Q&s=\\E(.*?)\\Q" title="Holding/activity history\\E', 1) AS symbols,
         list_filter(regexp_extract_all(body, '(?s)\\Q<td class="\\E\\Q' || transaction_type
           || '\\E\\Q">\\E(.*?)\\Q</td>\\E', 1), lambda x, i: i % 2 = 0) AS counts
       FROM secs),
judged AS (SELECT *,
  CASE WHEN len(counts) <> len(symbols) THEN 'count_mismatch'
       WHEN NOT list_bool_and(list_transform(counts,
              lambda c: regexp_full_match(replace(c, ',', ''), '[+-]?[0-9]+')
                        AND TRY_CAST(replace(c, ',', '') AS BIGINT) IS NOT NULL))
            AND len(counts) > 0 THEN 'bad_number'
       WHEN substr(body, 2, 1) NOT IN ('1', '2', '3', '4') THEN 'bad_quarter'
       WHEN NOT regexp_full_match(substr(body, 16, 4), '[0-9]{{4}}') THEN 'bad_year'
  END AS reason
  FROM ex)"""


def section_trades(spark: SparkSession, root: str) -> DataFrame:
    """Symbol/count pairs of every section whose counts match its symbols."""
    return sec.section_trades(tables.activity_pages(spark, root))


SECTION_TRADES_SQL = f"""
WITH {_JUDGED_CTE}
SELECT page_id, section_pos, CAST(j - 1 AS INTEGER) AS row_pos, symbols[j] AS symbol,
       counts[j] AS share_text,
       CASE WHEN regexp_full_match(replace(counts[j], ',', ''), '[+-]?[0-9]+')
            THEN TRY_CAST(replace(counts[j], ',', '') AS BIGINT) END AS share_change
FROM judged, LATERAL (SELECT unnest(range(1, len(symbols) + 1)) AS j) AS r
WHERE len(counts) = len(symbols)
"""


def section_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Sections the activity load rejects, with reasons; also written to the
    ``section_rejects`` quarantine table."""
    rejects = sec.section_rejects(tables.activity_pages(spark, root))
    _, path = TableStore(spark).replace(rejects, "section_rejects", allow_empty=True)
    return spark.read.parquet(path)


SECTION_REJECTS_SQL = f"""
WITH {_JUDGED_CTE},
fb AS (SELECT page_id, min(section_pos) AS first_bad FROM judged WHERE reason IS NOT NULL
       GROUP BY page_id)
SELECT j.page_id, j.fund_code, j.transaction_type, j.page, j.section_pos,
       coalesce(j.reason, 'after_bad_section') AS reason
FROM judged AS j JOIN fb ON j.page_id = fb.page_id AND j.section_pos >= fb.first_bad
"""

# Rows the activity load keeps: latest good fetch per stored fund, side and page 0-4;
# sections before the page's first bad one; every symbol/count pair of those.
LOAD_ACTIVITY_ROWS_CTE = f"""{_JUDGED_CTE},
funds AS (SELECT DISTINCT id FROM stored_funds WHERE id IS NOT NULL),
latest AS (SELECT fund_code, transaction_type, page,
                  arg_max(page_id, (fetched_at, page_id)) AS page_id
           FROM p WHERE page BETWEEN 0 AND 4 AND fund_code IN (SELECT id FROM funds)
           GROUP BY ALL),
fb AS (SELECT page_id, min(section_pos) AS first_bad FROM judged WHERE reason IS NOT NULL
       GROUP BY page_id),
kept AS (SELECT j.* FROM judged AS j JOIN latest USING (page_id)
         LEFT JOIN fb USING (page_id)
         WHERE fb.first_bad IS NULL OR j.section_pos < fb.first_bad),
rows AS (SELECT page_id, fund_code, transaction_type, page, section_pos,
                CAST(j - 1 AS INTEGER) AS row_pos, symbols[j] AS symbol,
                CAST(replace(counts[j], ',', '') AS BIGINT) AS share_change,
                CAST(substr(body, 2, 1) AS INTEGER) AS quarter,
                CAST(substr(body, 16, 4) AS INTEGER) AS year
         FROM kept, LATERAL (SELECT unnest(range(1, len(symbols) + 1)) AS j) AS r)"""

LOAD_ACTIVITY_SQL = f"""
WITH {LOAD_ACTIVITY_ROWS_CTE}
SELECT row_number() OVER (ORDER BY fund_code, transaction_type, page, section_pos, row_pos)
         AS id,
       symbol, share_change, transaction_type, quarter, year, fund_code
FROM rows
"""


def fetch_and_store(spark: SparkSession, requests: DataFrame, transport,
                    concurrency: int = 8, table: str = "fetched_pages") -> DataFrame:
    """Fetch every request once and store the result as a new version of ``table``.

    Returns the stored rows, so later actions read the stored pages instead of
    fetching again."""
    from ..sources.fetch import fetch_pages
    _, path = TableStore(spark).replace(fetch_pages(requests, transport, concurrency), table,
                                        allow_empty=True)
    return spark.read.parquet(path)


def history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """How far back each fund's loaded trades are complete, and what cuts off older ones."""
    from ..operators.activity import history_gaps as gaps
    return gaps(tables.stored_funds(spark, root), tables.activity_pages(spark, root))


HISTORY_GAPS_SQL = f"""
WITH {_JUDGED_CTE},
sides AS (SELECT DISTINCT id AS fund_code, t AS transaction_type, CAST(g AS INTEGER) AS page
          FROM stored_funds, unnest(['buy', 'sell']) AS s(t), range(5) AS r(g)
          WHERE id IS NOT NULL),
latest AS (SELECT fund_code, transaction_type, page,
                  arg_max(page_id, (fetched_at, page_id)) AS page_id FROM p GROUP BY ALL),
steps AS (  -- every section, and the end of every page
  SELECT s.*, j.section_pos AS pos, j.reason IS NOT NULL AS bad, NULL AS gap, body
  FROM sides AS s JOIN latest USING (fund_code, transaction_type, page)
  JOIN judged AS j USING (page_id)
  UNION ALL
  SELECT s.*, 1000000, false,
         CASE WHEN l.page_id IS NULL THEN 'missing_page'
              WHEN page = 4 AND EXISTS (SELECT 1 FROM judged AS j WHERE j.page_id = l.page_id)
              THEN 'page_limit' END, NULL
  FROM sides AS s LEFT JOIN latest AS l USING (fund_code, transaction_type, page)),
gaps AS (SELECT fund_code, transaction_type,
                min((page, pos, coalesce(gap, 'bad_section'))) FILTER (WHERE bad OR gap IS NOT NULL)
                  AS first
         FROM steps GROUP BY ALL),
oldest AS (
  SELECT fund_code, transaction_type,
         min(CAST(substr(body, 16, 4) AS INTEGER) * 4 + CAST(substr(body, 2, 1) AS INTEGER) - 1) AS q
  FROM steps JOIN gaps USING (fund_code, transaction_type)
  WHERE body IS NOT NULL AND (first IS NULL OR (page, pos) < (first[1], first[2])) GROUP BY ALL)
SELECT fund_code, transaction_type, first[3] AS gap, CAST(q // 4 AS INTEGER) AS oldest_year,
       CAST(q % 4 + 1 AS INTEGER) AS oldest_quarter
FROM gaps LEFT JOIN oldest USING (fund_code, transaction_type)
"""
