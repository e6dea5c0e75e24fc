"""Training data mixed from several sources by weight."""

from __future__ import annotations

import itertools
import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxtally.llm.common import WORD, documents, word_count
from fxtally.llm.running import dealt_in_order, with_running

#: Blocks that an output shard draws, from all sources together.
SHARD_BLOCKS = 256
_FACTS = [("source_size", T.LongType), ("target", T.DoubleType), ("words", T.LongType), ("blocks", T.LongType), ("stride", T.LongType), ("first_block", T.LongType)]


def source_targets(sizes: np.ndarray, weights: np.ndarray, share: float, most: float) -> np.ndarray:
    """Words that a mix of ``share`` times all words takes from each source.

    Sources share by weight.  None gives more than ``most`` times its size;
    what it can't give is shared among the others, by weight again.
    """
    targets, open_ = np.zeros(len(sizes)), sizes > 0
    left = min(share, most) * sizes.sum()
    while open_.any():
        targets[open_] = left * weights[open_] / weights[open_].sum()
        over = open_ & (targets > most * sizes)
        if not over.any():
            break
        targets[over] = most * sizes[over]
        left -= targets[over].sum()
        open_ &= ~over
    return targets


def shard_quotas(blocks: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal every source's blocks among shards at random, equally many to each shard.

    A tree of splits: half of the shards get a random half of the blocks, drawn
    without replacement, and each half is split again.  One row a shard; the rows
    add up to ``blocks``.
    """
    if shards == 1:
        return blocks[None]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(blocks, int(blocks.sum()) * left // shards, method="marginals")
    return np.concatenate([shard_quotas(drawn, left, rng), shard_quotas(blocks - drawn, shards - left, rng)])


def _stride(blocks: int, rng: np.random.Generator) -> int:
    """A random step that visits each of ``blocks`` blocks once before it returns."""
    blocks = max(blocks, 1)
    return next(s for s in iter(lambda: int(rng.integers(1, blocks + 1)), None) if math.gcd(s, blocks) == 1)


def mix_sources(docs: DataFrame, size: Column, weights: list[float], share: float = 1.5, most: float = 2.0, shards: int = 16, seed: int = 1) -> DataFrame:
    """Draw a mix of ``share`` times all words from ``docs``, in ``shards`` of nearly equal size.

    ``docs`` has ``doc_id`` and ``source``; ``size`` gives a row's number of words
    (null: 0).  Sources, in order and null last, take the ``weights`` in turn.
    Returns ``row`` (all columns of ``docs``), ``size``, ``source_size``, ``target``
    (words to take from the source) and ``copies``: an array that holds
    ``copy``, ``words``, ``shard`` and ``place`` of each time the row is taken.

    Every source's documents are put in a random order and read over and
    over until its target is met, so only the last one can be cut short.  The
    words read are cut into blocks of equal length; a document belongs to the
    block that it begins in.  Each shard draws as many blocks as any other.
    The driver holds one number for every source and shard, and nothing
    about documents.  Rows with equal ids are ordered by all their columns.
    Empty documents are never taken; without any word there are no targets.
    """
    sized = docs.select(F.struct("*").alias("row"), F.struct("source").alias("group"), F.coalesce(size.cast("long"), F.lit(0)).alias("size"))
    ordered = sized.withColumn("draw", F.xxhash64(F.lit(seed), "row.doc_id")).withColumn("tie", F.xxhash64("row"))
    order = ["draw", "tie"]
    placed = with_running(dealt_in_order(ordered, "group", order, "mixed"), "group", order, "end", F.sum, F.col("size"))

    sources = placed.groupBy("group").agg(F.sum("size").alias("size")).orderBy(F.col("group.source").asc_nulls_last()).collect()
    sizes = np.array([s["size"] for s in sources], np.int64)
    targets = source_targets(sizes, np.resize(np.array(weights, float), len(sizes)), share, most)
    words = np.round(targets).astype(np.int64)
    block = max(int(words.sum()) // (shards * SHARD_BLOCKS), 1)
    blocks = -(-words // block)
    rng = np.random.default_rng(seed)
    # Blocks are numbered source by source, and within a source shard by shard.
    ends = docs.sparkSession.sparkContext.broadcast(np.cumsum(shard_quotas(blocks, shards, rng).T.ravel()))
    facts = [(s["group"], s["size"], float(t), int(w), int(b), _stride(int(b), rng), int(f)) for s, t, w, b, f in zip(sources, targets, words, blocks, np.cumsum(blocks) - blocks)]
    schema = T.StructType([placed.schema["group"], *(T.StructField(n, t()) for n, t in _FACTS)])
    found = placed.join(docs.sparkSession.createDataFrame(facts, schema), "group")

    @F.pandas_udf("int")
    def shard_of(block: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(ends.value, block.to_numpy(), side="right") % shards)

    copies = []
    for copy in range(math.ceil(most)):
        begin = F.col("source_size") * copy + F.col("end") - F.col("size")
        taken = F.greatest(F.least(F.col("words") - begin, F.col("size")), F.lit(0))
        drawn = F.col("first_block") + F.pmod(F.floor(begin / block) * F.col("stride"), F.greatest("blocks", F.lit(1)))
        place = F.xxhash64("draw", "tie", F.lit(copy))
        copies.append(F.struct(F.lit(copy).alias("copy"), taken.alias("words"), shard_of(drawn).alias("shard"), place.alias("place")))
    return found.select("row", "size", "source_size", "target", F.filter(F.array(*copies), lambda c: c["words"] > 0).alias("copies"))


def _first_words(text: pd.Series, words: pd.Series) -> pd.Series:
    """The text up to the end of its n-th word; null where the text is null."""
    ends = [t and next(itertools.islice(re.finditer(WORD, t), int(n) - 1, None)).end() for t, n in zip(text, words)]
    return pd.Series([t and t[:end] for t, end in zip(text, ends)], dtype=object)


def write_mix(mixed: DataFrame, path: str) -> None:
    """Write the result of :func:`mix_sources` as one folder of Parquet files per shard, shuffled inside.

    ``mixed`` must have a ``text`` whose words were counted; the last document
    taken from a source ends with the last word taken.
    """
    rows = mixed.select("row", "size", F.explode("copies").alias("taken"))
    cut = F.col("taken.words") < F.col("size")
    text = F.when(cut, F.pandas_udf(_first_words, "string")(F.when(cut, F.col("row.text")), "taken.words")).otherwise(F.col("row.text"))
    texts = rows.select(F.col("row").withField("text", text).alias("row"), "taken")
    ordered = texts.repartition("taken.shard").sortWithinPartitions("taken.shard", "taken.place")
    ordered.select("row.*", F.col("taken.shard").alias("_shard")).write.partitionBy("_shard").parquet(path)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents takes from each, its sources weighing 3, 1 and 2 in turn."""
    docs = documents(spark, folder).select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mixed = mix_sources(docs, docs["words"], [3, 1, 2])
    taken = F.aggregate("copies.words", F.lit(0).cast("long"), lambda total, words: total + words)
    return mixed.select("row.doc_id", "size", "source_size", "target", taken.alias("taken"), F.col("copies.shard").alias("shards"))
