"""Plan shape and order independence of the page loads and reports."""

from __future__ import annotations
from fundscope.operators.pages import without_copies
from fundscope.plans import loads, reports
from fundscope.sources import tables

from .conftest import roots


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_a_bounded_sort(spark):
    plan = _plan(reports.top_funds(spark, roots()[0]))
    assert "TakeOrderedAndProject" in plan


def test_ranked_reports_limit_before_the_shuffle(spark):
    df = reports.top_investors(spark, roots()[0])
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_repeated_pages_count_once(spark, tmp_path):
    path = str(tmp_path / "pages")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, None)], "page_id long, html string")
    rows.union(rows).repartition(3).write.parquet(path)
    assert sorted(map(tuple, without_copies(spark.read.parquet(path)).collect())) == [
        (1, "a"), (2, "b"), (3, None)]


def test_sector_reports_sum_before_the_join(spark):
    root = roots()[0]
    for job in (reports.industry_activity, reports.sector_quarter_trend,
                reports.fund_industry_focus, reports.sub_industry_leaders, reports.sector_rotation):
        plan = job(spark, root)._jdf.queryExecution().optimizedPlan().toString().splitlines()
        at = next(k for k, line in enumerate(plan) if "Join LeftOuter" in line)
        assert ":- Aggregate" in plan[at + 1], job.__name__
