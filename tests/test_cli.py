"""The command-line runner finds every job and runs one."""

from __future__ import annotations

import pytest

from fundscope.__main__ import main

from .conftest import roots


def test_cli_passes_chosen_funds_and_symbols(spark, tmp_path):
    out = str(tmp_path / "charts")
    trades = spark.read.parquet(f"{roots()[0]}/stored_activity.parquet")
    fund, symbol = trades.where("symbol <> ''").select("fund_code", "symbol").first()
    main(["chart_data", roots()[0], "--fund-codes", fund, "--symbols", f"{symbol},none",
          "--show", "0", "--write", out])
    rows = spark.read.parquet(out).collect()
    assert {r.series for r in rows if r.chart == "fund_quarters"} == {fund}
    assert {r.panel for r in rows if r.chart == "top_investors"} == {symbol}
    assert sum(r.chart == "top_funds" for r in rows) > 1
    with pytest.raises(SystemExit, match="takes no symbols"):
        main(["top_funds", roots()[0], "--symbols", symbol])
