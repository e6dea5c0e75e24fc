"""What refetched exchange rates change in results already published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtally.operators.aggregates import ordered_sum
from fxtally.operators.joins import rates_left_join, with_usd
from fxtally.plans.volume import currency_totals
from fxtally.sources.rate_responses import rate_records, rates_flatten, rates_project


def rate_revision_impact(events: DataFrame, responses: DataFrame) -> DataFrame:
    """Day-project results before and after days were fetched again.

    The old rates are those of each day's first response, the new ones those
    of its latest.  A pair is listed when one of its events has a day and
    symbol whose rates, repeats counted, differ between the two.  Events are
    reduced to currency groups once; only the groups are priced twice.
    """
    first = responses.groupBy("fetch_date").agg(F.min_by("body", "fetched_at").alias("body"))
    old = rates_project(rates_flatten(first, ["fetch_date"]), ["fetch_date"])
    rates = old.withColumn("version", F.lit("old")).unionByName(
        rate_records(responses).withColumn("version", F.lit("new"))
    )

    def of(version: str, column: str):
        return F.when(F.col("version") == version, F.col(column))

    listed = {v: F.array_sort(F.collect_list(of(v, "rate"))).alias(v) for v in ("old", "new")}
    revised = rates.groupBy(F.col("date").alias("_date"), F.col("symbol").alias("_symbol")).agg(*listed.values())
    revised = revised.where("old != new").select("_date", "_symbol", F.lit(True).alias("revised"))

    totals = currency_totals(events)
    same = (totals["date"] == revised["_date"]) & (totals["currency_symbol"] == revised["_symbol"])
    both = totals.join(revised, same, "left").drop("_date", "_symbol").withColumn(
        "version", F.explode(F.array(F.lit("old"), F.lit("new")))
    )
    priced = with_usd(rates_left_join(both, rates, also=["version"]))
    results = priced.groupBy("date", "project_id").agg(
        F.sum(of("old", "num_transactions")).alias("old_transactions"),
        F.sum(of("new", "num_transactions")).alias("new_transactions"),
        ordered_sum(of("old", "usd")).alias("old_volume_usd"),
        ordered_sum(of("new", "usd")).alias("new_volume_usd"),
        F.max("revised").alias("revised"),
    )
    return results.where("revised").drop("revised")
