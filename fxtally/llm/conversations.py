"""Chat logs rendered as training text, without snapshots of longer chats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxtally.llm.common import stored

#: Turn numbers rendered into one row at most.
PART_TURNS = 256


def identified_turns(turns: DataFrame) -> DataFrame:
    """Turns with their ``chat``, the ``part`` of it they are rendered in, and a hash of their ``content``.

    A turn without a conversation id is a chat by itself, so missing ids
    never pile up in one conversation.  A null turn number counts as 0.
    """
    turn = F.coalesce("turn", F.lit(0)).alias("turn")
    content = F.xxhash64(F.col("role").isNull(), "role", F.col("text").isNull(), "text")
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", content))
    # Named chats sort before turns without an id, since nulls come first.
    chat = F.struct(alone.alias("alone"), "conv_id").alias("chat")
    return turns.select(chat, F.floor(turn / PART_TURNS).alias("part"), turn, content.alias("content"), "role", "text")


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Number the turns of every chat and hash all turns up to each one.

    ``turns`` comes from ``identified_turns``; texts are not moved, only their
    hashes.  Returns ``chat``, ``part``, ``place`` (from 1), ``prefix`` and
    ``before``, the prefix that the turn continues.  Turns that share a number
    are ordered by ``content``; a row logged twice counts once.  A chat may be
    larger than a task: rows are range-partitioned and stored, each partition
    numbers and hashes its own stretch, and the stretches' totals are carried over.
    """
    order = ["turn", "content"]
    rows = turns.select("chat", "part", *order).distinct()
    dealt = stored(rows.repartitionByRange("chat", *order).withColumn("stretch", F.spark_partition_id()), "turns")
    running = Window.partitionBy("chat", "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("chat").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)

    def carried(df: DataFrame, total: Column, combine: Column, name: str) -> DataFrame:
        """Add what the chat's earlier stretches amount to; only chats cut by a partition's end have any."""
        totals = df.groupBy("chat", "stretch").agg(total.alias("total"))
        before = totals.select("chat", "stretch", combine.over(earlier).alias(name)).where(F.col(name).isNotNull())
        return df.join(before, ["chat", "stretch"], "left").withColumn(name, F.coalesce(name, F.lit(0)))

    counted = carried(dealt.withColumn("seen", F.count("*").over(running)), F.count("*"), F.sum("total"), "rows_before")
    # A turn's hash holds its place, so the turns' hashes can be combined in any order.
    placed = counted.withColumn("place", F.col("rows_before") + F.col("seen")).withColumn("own", F.xxhash64("place", "content"))
    hashed = carried(placed.withColumn("hash", F.bit_xor("own").over(running)), F.bit_xor("own"), F.bit_xor("total"), "hash_before")
    prefix = F.col("hash_before").bitwiseXOR(F.col("hash"))
    return hashed.select("chat", "part", "place", prefix.alias("prefix"), prefix.bitwiseXOR(F.col("own")).alias("before"))


def maximal_chats(prefixes: DataFrame) -> DataFrame:
    """Chats that no longer one continues, with their number of ``turns``; of equal ones the smallest id."""
    ends = prefixes.groupBy("chat").agg(F.max(F.struct("place", "prefix")).alias("end"))
    whole = ends.groupBy("end").agg(F.min("chat").alias("chat")).select("chat", F.col("end.place").alias("turns"), "end.prefix")
    continued = prefixes.where("place > 1").select((F.col("place") - 1).alias("turns"), F.col("before").alias("prefix")).distinct()
    return whole.join(continued, ["turns", "prefix"], "left_anti").select("chat", "turns")


def rendered_turn(role: Column, text: Column) -> Column:
    """A turn between control marks; marks inside the text are broken up."""
    safe = lambda c, other: F.replace(F.coalesce(c, F.lit(other)), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|"), safe(role, "unknown"), F.lit("|>\n"), safe(text, ""), F.lit("<|end|>\n"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render the maximal conversations of a log as training text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  A conversation that another continues, as logged after
    every turn, is left out.  Returns ``conv_id``, ``turns`` (in all),
    ``part`` and ``text``.  A long conversation is rendered in parts of
    ``PART_TURNS`` turn numbers; ``whole_conversations`` joins them.  Turns with a null
    ``conv_id`` are conversations of one turn.  An empty log gives no rows.
    """
    rows = identified_turns(turns)
    prefixes = stored(turn_prefixes(rows), "prefixes")
    kept = prefixes.select("chat", "part").distinct().join(maximal_chats(prefixes), "chat")
    # Texts are shuffled once: the join takes over the grouping's partitions.
    parts = rows.groupBy("chat", "part").agg(F.array_sort(F.collect_set(F.struct("turn", "content", "role", "text"))).alias("rows"))
    text = F.array_join(F.transform("rows", lambda row: rendered_turn(row["role"], row["text"])), "")
    return parts.join(kept, ["chat", "part"]).select("chat.conv_id", "turns", "part", text.alias("text"))


def whole_conversations(parts: DataFrame) -> DataFrame:
    """One row per conversation of ``format_conversations``: ``conv_id``, ``turns`` and the whole ``text``.

    Each text is put together in one task, so it has to fit in memory and,
    as any value of a column, in 2 GB.  Turns without an id stay apart.
    """
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("part", "text")).alias("alone")
    joined = parts.groupBy("conv_id", alone, "turns").agg(F.array_sort(F.collect_list(F.struct("part", "text"))).alias("parts"))
    return joined.select("conv_id", "turns", F.array_join("parts.text", "").alias("text"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Training text of every maximal conversation in the log."""
    return format_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))
