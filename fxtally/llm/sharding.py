"""Contiguous shards of nearly equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxtally.llm.common import documents, stored, text_bytes


def balanced_shards(rows: DataFrame, shards: int, size_col: str, order_cols: list[str]) -> DataFrame:
    """Cut rows, in the order of ``order_cols``, into contiguous shards of equal size.

    Returns ``row`` (all columns), ``shard`` (0 to ``shards`` - 1) and ``slot``,
    the row's place in its shard, without gaps.  Rows are range-partitioned
    and stored once; a running sum inside each partition plus the total of the
    partitions before it is the global prefix sum.  A row goes to the shard
    that holds the middle of its bytes, so no shard is off the equal share by
    more than its two border rows.  Only one total per partition is gathered.
    Rows equal in all of ``order_cols`` keep their input order, so even a
    single repeated key is spread over partitions.  A null or negative size
    counts as 0; when all sizes are 0 every row is in shard 0.
    """
    size = F.greatest(F.coalesce(F.col(size_col).cast("long"), F.lit(0)), F.lit(0))
    keyed = rows.select(
        F.struct("*").alias("row"), size.alias("size"), F.monotonically_increasing_id().alias("tie"), *[F.col(c).alias(f"key{i}") for i, c in enumerate(order_cols)]
    )
    order = [*[f"key{i}" for i in range(len(order_cols))], "tie"]
    dealt = stored(keyed.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "shards")
    totals = dealt.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    # One row per partition: few enough for a single ordered window.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    starts = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(everything).alias("total"),
    )
    inside = Window.partitionBy("part").orderBy(*order)
    placed = (
        dealt.withColumn("end", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("place", F.row_number().over(inside) - 1)
        .join(F.broadcast(starts), "part")
        .withColumn("middle", (F.col("bytes_before") + F.col("end")) * 2 - F.col("size"))
        .withColumn("cut", F.expr(f"cast(cast(middle as decimal(38,0)) * {shards} div (2 * nullif(total, 0)) as int)"))
        .withColumn("shard", F.coalesce(F.least("cut", F.lit(shards - 1)), F.lit(0)))
        .select("row", "shard", (F.col("rows_before") + F.col("place")).alias("position"))
    )
    firsts = placed.groupBy("shard").agg(F.min("position").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select("row", "shard", (F.col("position") - F.col("first")).alias("slot"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write the result of :func:`balanced_shards` as one folder of Parquet files per shard.

    A large shard gets several files, each a run of consecutive slots.
    """
    spread = placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    spread.select("row.*", F.col("shard").alias("_shard"), F.col("slot").alias("_slot")).write.partitionBy("_shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among 40 shards of nearly equal bytes."""
    text = text_bytes(F.col("text"))
    docs = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return balanced_shards(docs, 40, "size", ["doc_id"]).select(
        "row.*", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )
