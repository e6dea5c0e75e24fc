"""Physical plan checks: pruning, no Python on the hot path, aggregate before join."""

from __future__ import annotations

import contextlib
import io
import re

from fxtally.operators.joins import rates_left_join
from fxtally.plans.volume import daily_project_volume, event_usd_values
from fxtally.sources.parquet import read_events, read_rates


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def events_and_rates(spark, data_dir):
    return (
        read_events(spark, f"{data_dir}/sf0.001/market_events.parquet"),
        read_rates(spark, f"{data_dir}/sf0.001/fx_rates.parquet"),
    )


def test_flagship_plan(spark, data_dir):
    plan = plan_of(daily_project_volume(*events_and_rates(spark, data_dir)))
    assert "EvalPython" not in plan
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert "struct<ts:timestamp,project_id:bigint,props:string,nums:string>" in schemas
    assert "PushedFilters: [IsNotNull(date), IsNotNull(symbol)]" in plan
    tree = plan.split("\n\n")[0]
    lines = tree.splitlines()
    join = next(i for i, line in enumerate(lines) if "BroadcastHashJoin" in line)
    # The per-currency aggregate sits under the join, the per-project one above it.
    assert any("HashAggregate" in line for line in lines[join + 1:])
    assert any("HashAggregate" in line for line in lines[:join])


def test_per_event_join_does_not_shuffle_events(spark, data_dir):
    plan = plan_of(event_usd_values(*events_and_rates(spark, data_dir)))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_spark_chooses_the_rates_join_by_size(spark, data_dir):
    events, rates = events_and_rates(spark, data_dir)
    totals = events.selectExpr("cast(ts as date) as date", "'SFL' as currency_symbol")
    assert "BroadcastHashJoin" in plan_of(rates_left_join(totals, rates))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" in plan_of(rates_left_join(totals, rates))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
