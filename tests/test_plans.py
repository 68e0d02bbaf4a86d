"""Plan checks and order properties of the daily job."""

import os
import random

from pyspark.sql import functions as F

from candela.plans import queries
from candela.plans.daily import daily_metrics
from candela.sources.tables import read_table
from candela.sources.vendor import ingest_vendor_bars
from tests.bars import bar_rows, panel
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_plan_shape(spark):
    root = os.path.join(data_root(), "sf0.01")
    plan = _plan(queries.daily_metrics_run(spark, root))
    # No row-at-a-time Python: the only Python step is the grouped Arrow stage.
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("FlatMapGroupsInPandas") == 1
    # One Ticker exchange feeds every window and the grouped stage: none in between.
    lines = plan.split("\n")
    stage = next(i for i, line in enumerate(lines) if "FlatMapGroupsInPandas" in line)
    windows = [i for i, line in enumerate(lines) if "Window [" in line]
    assert windows and windows[0] > stage
    assert not any("Exchange" in line for line in lines[stage:windows[-1]])
    below = lines[windows[-1] + 1:windows[-1] + 3]
    assert "Sort [Ticker" in below[0] and "Exchange hashpartitioning(Ticker#" in below[1]
    assert all("windowspecdefinition(Ticker#" in lines[i] for i in windows)
    # The small sides are broadcast.
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") >= 3


def test_scans_read_only_needed_columns(spark):
    root = os.path.join(data_root(), "sf0.01")
    plan = _plan(queries.sector_lookup(spark, root))
    assert "ReadSchema: struct<line_no:bigint,Ticker:string,Sector:string>" in plan
    plan = _plan(queries.index_coverage_gaps(spark, root))
    assert "ReadSchema: struct<Ticker:string,Date:date>" in plan


def test_results_ignore_input_order_and_partitioning(spark):
    rng = random.Random(11)
    rows = []
    for t in ["600519.SH", "000001.SZ", "300750.SZ"]:
        rows += bar_rows(t, [round(rng.uniform(10, 20), 2) for _ in range(230)], volume=lambda i, c: 100.0 + i % 7)
    shuffled = rows[:]
    rng.shuffle(shuffled)
    a = daily_metrics(panel(spark, rows).coalesce(1))
    b = daily_metrics(panel(spark, shuffled).repartition(7))
    cols = a.columns
    key = lambda r: (r.Ticker, r.Date)
    ra = sorted(a.select(*cols).collect(), key=key)
    rb = sorted(b.select(*cols).collect(), key=key)
    assert ra == rb


def test_appending_bars_changes_only_the_lagging_close_of_older_rows(spark):
    rng = random.Random(5)
    closes = [round(rng.uniform(10, 20), 2) for _ in range(240)]
    rows = bar_rows("600519.SH", closes, volume=lambda i, c: 100.0 + i % 5)
    short = daily_metrics(panel(spark, rows[:230])).drop("Ichimoku_Chikou")
    full = daily_metrics(panel(spark, rows)).drop("Ichimoku_Chikou")
    key = lambda r: r.Date
    older = sorted(short.collect(), key=key)
    newer = sorted(full.where(F.col("Date") <= rows[229][1]).collect(), key=key)
    assert older == newer


def test_ingest_pre_aggregates_landings_and_prunes_the_scan(spark):
    root = os.path.join(data_root(), "sf0.01")
    plan = _plan(ingest_vendor_bars(read_table(spark, root, "vendor_bars"), read_table(spark, root, "universe")))
    # Repeated landings of a hot code collapse before the shuffle.
    assert "partial_max(" in plan
    # The vendor extras are never read.
    assert "amplitude_pct" not in plan and "turnover_rate_pct" not in plan
    assert "SortMergeJoin" not in plan
