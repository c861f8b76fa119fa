"""Streaming jobs, ``(spark, root)``: each consumes the pages available now as a stream,
then returns its current view (see :mod:`fundscope.streaming.pages`)."""

from __future__ import annotations

from ..streaming.pages import (stream_activity_load, stream_fetch_health,
                               stream_fund_listing, stream_latest_fetch,
                               stream_quarter_totals)

__all__ = ["stream_activity_load", "stream_fetch_health", "stream_fund_listing",
           "stream_latest_fetch", "stream_quarter_totals"]

from .crawl import LOAD_ACTIVITY_ROWS_CTE

# Final state of the activity stream: the load's rows with their page.
STREAM_ACTIVITY_LOAD_SQL = f"""
WITH {LOAD_ACTIVITY_ROWS_CTE}
SELECT page_id, fund_code, transaction_type, page, year, quarter, symbol, share_change
FROM rows
"""

STREAM_QUARTER_TOTALS_SQL = f"""
WITH {LOAD_ACTIVITY_ROWS_CTE}
SELECT fund_code, year, quarter,
       CAST(coalesce(sum(abs(share_change)) FILTER (WHERE transaction_type = 'buy'), 0)
            AS BIGINT) AS bought,
       CAST(coalesce(sum(abs(share_change)) FILTER (WHERE transaction_type = 'sell'), 0)
            AS BIGINT) AS sold,
       count(*) AS n_trades
FROM rows GROUP BY fund_code, year, quarter
"""

STREAM_LATEST_FETCH_SQL = """
WITH d AS (SELECT DISTINCT page_id, url, status, fetched_at,
                  coalesce(status = 200 AND html IS NOT NULL, false) AS ok
           FROM activity_pages)
SELECT url, arg_max(page_id, (fetched_at, page_id)) AS page_id,
       arg_max(status, (fetched_at, page_id)) AS status,
       timezone('UTC', max(fetched_at)) AS fetched_at,
       count(*) AS n_fetches, count(*) FILTER (WHERE ok) AS n_ok
FROM d GROUP BY url
"""

STREAM_FETCH_HEALTH_SQL = """
WITH d AS (SELECT DISTINCT page_id, fetched_at,
                  CASE WHEN status IS NULL THEN 'no_response' WHEN status <> 200 THEN 'http_error'
                       WHEN html IS NULL THEN 'empty_body' ELSE 'ok' END AS outcome
           FROM activity_pages)
SELECT date_trunc('hour', timezone('UTC', fetched_at)) AS window_start, outcome,
       count(*) AS n_fetches
FROM d GROUP BY ALL
"""
