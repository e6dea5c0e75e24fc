"""Checks of exchange rates: wrong quotes, and symbols that miss their rate by a spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxtally.functions.symbols import folded_symbol
from fxtally.operators.amounts import with_symbol


def _median(values: Column) -> Column:
    """Median of an array; the mean of the middle two when their number is even."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def rate_outliers(rates: DataFrame, days: int = 7, neighbours: int = 5, times: float = 5.0) -> DataFrame:
    """Rates far from those of the same symbol on the days around them.

    A rate is compared with the median of all rates up to ``days`` before and
    after, its own day left out.  It is listed when it has enough ``neighbours``
    and lies further from their median than ``times`` their own median distance.
    Equal rows count once; rows with a NULL are ignored.
    """
    rows = rates.select("date", "symbol", "rate").dropna().distinct().withColumn("day", F.unix_date("date"))
    around = Window.partitionBy("symbol").orderBy("day").rangeBetween(-days, days)
    near = F.filter(F.collect_list(F.struct("day", "rate")).over(around), lambda r: r["day"] != F.col("day"))
    compared = rows.withColumn("near", near).where(F.size("near") >= neighbours).withColumn("near", F.col("near.rate"))
    measured = compared.withColumn("median_rate", _median(F.col("near"))).withColumn(
        "spread", _median(F.transform("near", lambda rate: F.abs(rate - F.col("median_rate"))))
    )
    far = F.abs(F.col("rate") - F.col("median_rate")) > times * F.col("spread")
    return measured.where(far).select("date", "symbol", "rate", "median_rate", "spread")


def _shortened(text: Column) -> Column:
    """A text and all texts that lack one of its characters."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    shorter = F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.array_append(shorter, text))


def symbol_suggestions(events: DataFrame, rates: DataFrame) -> DataFrame:
    """For each event currency that never has a rate, the rated symbols at most one edit away.

    Spellings are compared in Unicode form NFKC, trimmed and in upper case.  Two
    texts are at most one edit apart only if they, or what is left of them without
    one character, are equal somewhere; so they meet in an equality join.
    """
    rated = rates.select(F.col("symbol").alias("suggestion")).where("suggestion is not null").distinct()
    used = with_symbol(events.select("ts", "props")).where("currency_symbol is not null").groupBy("currency_symbol").agg(F.count(F.lit(1)).alias("events"))
    unrated = used.join(rated, used["currency_symbol"] == rated["suggestion"], "left_anti")

    def keyed(symbols: DataFrame, name: str, folded: str) -> DataFrame:
        spelled = symbols.withColumn(folded, folded_symbol(F.col(name), aliases={}))
        return spelled.withColumn("key", F.explode(_shortened(F.col(folded))))

    met = keyed(unrated, "currency_symbol", "used").join(keyed(rated, "suggestion", "known"), "key").drop("key").distinct()
    near = met.withColumn("edits", F.levenshtein("used", "known")).where("edits <= 1")
    return near.select("currency_symbol", "suggestion", "edits", "events")
