"""Near-duplicate documents by SimHash, with exact search inside a Hamming ball."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxtally.llm.common import documents, stored, text_bytes
from fxtally.llm.components import connected_components

#: Shingles whose bits are unpacked at once.
BLOCK = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a UTF-8 text over its word shingles.

    ASCII letters are lower-cased and words split at ASCII white space.  A
    bit is set when it is set in more than half of the shingles' XXH64
    hashes (seed 42), repeats included.  A text with fewer words than a
    shingle is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles: Iterator[bytes] = map(b" ".join, zip(*(words[i:] for i in range(width))))
    left = total = len(words) - width + 1
    counts = np.zeros(64, np.int64)
    while left:
        n = min(left, BLOCK)
        hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), islice(shingles, n)), "<u8", n)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        left -= n
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def simhash_column(text: Column, shingle_words: int) -> Column:
    """SimHash of a text column as a long; a null text gives 0."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text_bytes(text))


def close_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links that join all distinct fingerprints at most ``max_distance`` bits apart.

    Every fingerprint emits all its variants within half the distance, so two
    close ones meet in a common variant.  All that meet there are close to
    each other; each is linked to the smallest, which keeps them connected
    without listing pairs.  A variant has at most as many members as its ball
    has points (65 for a distance of 2), however large the table is.
    """
    if max_distance < 0 or max_distance % 2:
        raise ValueError("max_distance must be even: close fingerprints meet halfway")
    flips = [sum(1 << i for i in bits) for k in range(max_distance // 2 + 1) for bits in combinations(range(64), k)]
    flips = [x - (1 << 64) if x >> 63 else x for x in flips]
    balls = fingerprints.select("fingerprint", F.explode(F.lit(flips).cast("array<long>")).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant")
    )
    return (
        balls.withColumn("hub", F.min("fingerprint").over(Window.partitionBy("variant")))
        .where("fingerprint != hub")
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("hub"))) <= max_distance)
        .select("fingerprint", "hub")
        .distinct()
    )


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Documents with their ``fingerprint``, and the ``component`` of every fingerprint that has a link."""
    rows = stored(
        docs.select(
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("row_id"),
            simhash_column(docs[text_col], shingle_words).alias("fingerprint"),
        ),
        "simhash",
    )
    links = close_fingerprints(rows.select("fingerprint").distinct(), max_distance)
    return rows, connected_components(links).withColumnRenamed("node", "fingerprint")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose SimHashes are linked by small bit distances.

    Returns one row per document: ``row`` (all its columns), ``row_id``,
    ``fingerprint`` and ``component``, the smallest fingerprint reachable over
    links of at most ``max_distance`` bits.  Texts that are null, empty or
    blank have fingerprint 0.  Equal rows stay apart.  No column of ``docs``
    can clash with those added.
    """
    rows, groups = _grouped(docs, shingle_words, max_distance, text_col)
    return rows.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicate_ids(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and the smallest ``doc_id`` of each document's group.

    The smallest id is found per fingerprint first, so a large group of equal
    texts is one row wherever groups are joined.
    """
    rows, groups = _grouped(docs.select("doc_id", "text"), shingle_words, max_distance, "text")
    rows = rows.select("row.doc_id", "fingerprint")
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).join(groups, "fingerprint", "left")
    prints = prints.withColumn("component", F.coalesce("component", "fingerprint"))
    first = prints.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = stored(prints.join(first, "component").select("fingerprint", "component_id"), "groups")
    return rows.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Keep one document of each near-duplicate group: the smallest ``doc_id``.

    A null id loses to any other.  Of rows with the same id one stays.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    order = F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "row_id")
    kept = groups.groupBy("component").agg(F.min(order)["row_id"].alias("row_id"))
    return groups.join(kept.select("row_id"), "row_id", "left_semi").select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, 2 bits."""
    groups = near_duplicate_ids(documents(spark, folder), shingle_words=3, max_distance=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
