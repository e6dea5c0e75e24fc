"""Documents that hold passages of a benchmark."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally.llm.common import documents, stored, text_bytes

#: Words of a shingle, least similarity, and bits that fingerprints may differ in.
SHINGLE_WORDS, SIMILARITY, RADIUS = 5, 0.8, 20
#: Bytes of benchmark text searched for in one pass over the documents.
PASS_BYTES = 16 << 20
#: Slots of the table of shingles that occur in the benchmark; windows handled at once.
SLOTS, WINDOWS = 1 << 20, 1 << 13

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _shingles(words: np.ndarray, width: int) -> np.ndarray:
    """64-bit hash of every run of ``width`` words, given the words' hashes."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    mixed = words[:n].copy()
    for i in range(1, width):
        mixed *= _MIX
        mixed ^= mixed >> np.uint64(29)
        mixed += words[i : i + n]
    mixed *= _MIX
    return mixed ^ (mixed >> np.uint64(32))


def _words(text: bytes) -> np.ndarray:
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of two bags: shared over total occurrences."""
    shared = sum((a & b).values())
    return shared / max(1, sum(a.values()) + sum(b.values()) - shared)


@dataclass
class _SameLength:
    """Benchmark items with equally many shingles, and their fingerprints by byte."""

    items: list[int] = field(default_factory=list)
    bags: list[Counter] = field(default_factory=list)
    prints: np.ndarray | None = None
    #: near[block, value, item]: the item's byte there differs in few enough bits.
    near: np.ndarray | None = None


class PassageIndex:
    """Finds windows of a text that resemble any of the given passages.

    A window as long as a passage slides over the text word by word.  Its
    SimHash is compared with those of the passages of that length: if two
    fingerprints differ in at most ``radius`` of 64 bits, then one of their
    eight bytes differs in at most ``radius // 8``, so a look-up by byte
    misses none.  What it finds is verified by the weighted similarity of the
    shingles.  Windows that share no shingle with any passage have similarity
    0 and are not fingerprinted.
    """

    def __init__(self, passages: list[tuple[int, bytes]], width: int = SHINGLE_WORDS, similarity: float = SIMILARITY, radius: int = RADIUS):
        self.similarity, self.radius = similarity, radius
        self.groups: dict[tuple[int, int], _SameLength] = {}
        self.slots: dict[int, np.ndarray] = {}
        shingles: dict[int, list[np.ndarray]] = {}
        for item, text in passages:
            words = _words(text)
            if len(words):
                own = min(width, len(words))
                hashes = _shingles(words, own)
                group = self.groups.setdefault((own, len(hashes)), _SameLength())
                group.items.append(item)
                group.bags.append(Counter(hashes.tolist()))
                fingerprint = np.packbits(2 * _bits(hashes).sum(axis=0, dtype=np.int64) > len(hashes))
                group.prints = fingerprint[None] if group.prints is None else np.vstack([group.prints, fingerprint])
                self.slots.setdefault(own, np.zeros(SLOTS, bool))[hashes % np.uint64(SLOTS)] = True
                shingles.setdefault(own, []).append(hashes)
        self.known = {own: np.unique(np.concatenate(parts)) for own, parts in shingles.items()}
        values = np.arange(256, dtype=np.uint8)
        for group in self.groups.values():
            apart = np.bitwise_count(values[None, :, None] ^ group.prints.T[:, None, :])
            group.near = apart <= radius // 8

    def find(self, text: bytes) -> dict[int, tuple[float, int]]:
        """Best similarity and first word of each passage's match in ``text``."""
        words, best = _words(text), {}
        for width, slots in self.slots.items():
            hashes = _shingles(words, width)
            at = np.flatnonzero(slots[hashes % np.uint64(SLOTS)])
            known = self.known[width]
            at = at[known.take(np.searchsorted(known, hashes[at]), mode="clip") == hashes[at]]
            if len(at):
                for (own, size), group in self.groups.items():
                    if own == width and len(hashes) >= self.similarity * size:
                        self._match(hashes, at, min(size, len(hashes)), group, best)
        return best

    def _match(self, hashes: np.ndarray, at: np.ndarray, size: int, group: _SameLength, best: dict) -> None:
        """``size``: shingles in a window; ``at``: where shingles of the benchmark are."""
        edge = np.zeros(len(hashes) + 1, np.int32)
        np.add.at(edge, np.maximum(at - size + 1, 0), 1)
        np.add.at(edge, at + 1, -1)
        starts = np.flatnonzero(np.cumsum(edge[: len(hashes) - size + 1]) > 0)
        for i in range(0, len(starts), WINDOWS):
            some = starts[i : i + WINDOWS]
            # Windows of one pass may lie far apart: sum the bits of each stretch alone.
            for run in np.split(some, np.flatnonzero(np.diff(some) > size) + 1):
                sums = np.zeros((run[-1] - run[0] + size + 1, 64), np.int32)
                np.cumsum(_bits(hashes[run[0] : run[-1] + size]), axis=0, out=sums[1:])
                first = run - run[0]
                prints = np.packbits(2 * (sums[first + size] - sums[first]) > size, axis=1)
                close = np.zeros((len(run), len(group.items)), bool)
                for block in range(8):
                    close |= group.near[block, prints[:, block]]
                window, item = np.nonzero(close)
                apart = np.bitwise_count(prints[window] ^ group.prints[item]).sum(axis=1)
                for w, i in zip(window[apart <= self.radius].tolist(), item[apart <= self.radius].tolist()):
                    start = int(run[w])
                    found = weighted_similarity(Counter(hashes[start : start + size].tolist()), group.bags[i])
                    if found >= self.similarity and found > best.get(group.items[i], (0.0, 0))[0]:
                        best[group.items[i]] = (found, start)


def _matches(text: Column, passages: list[tuple[int, bytes]]) -> Column:
    """Array of (item_id, similarity, first_word) for one block of passages."""
    index: list[PassageIndex] = []

    @F.pandas_udf("item_id array<long>, similarity array<double>, first_word array<long>")
    def find(texts: pd.Series) -> pd.DataFrame:
        if not index:
            index.append(PassageIndex(passages))
        found = [sorted(index[0].find(t).items()) for t in texts]
        return pd.DataFrame(
            {
                "item_id": [[k for k, _ in f] for f in found],
                "similarity": [[v[0] for _, v in f] for f in found],
                "first_word": [[v[1] for _, v in f] for f in found],
            }
        )

    got = find(text_bytes(text))
    return F.arrays_zip(got["item_id"], got["similarity"], got["first_word"])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """Add to each document the benchmark items it holds.

    Returns ``row`` (all columns of ``docs``) and ``matches``, an array of
    ``item_id``, ``similarity`` and ``first_word`` (where the best window
    begins).  An item matches when a window of its length has at least 0.8
    weighted similarity in shingles of five words; an item or document of
    fewer words is compared whole.  Items with equal texts count as one under
    the smallest id; null, empty and blank items match nothing, and neither
    does anything in an empty document or against an empty benchmark.  A large
    benchmark is searched for in blocks: every block meets every document, and
    what it finds is written before the next one comes to the driver.
    """
    items = benchmark.where("text is not null and item_id is not null").groupBy("text").agg(F.min("item_id").cast("long").alias("item_id"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / PASS_BYTES)
    none = F.array().cast("array<struct<item_id: bigint, similarity: double, first_word: bigint>>")
    found = docs.select(F.struct("*").alias("row"), none.alias("matches"))
    for block in range(blocks):
        if block:
            found = stored(found, "matches")
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block) if blocks > 1 else items
        passages = [(r.item_id, r.text.encode()) for r in part.collect()]
        found = found.select("row", F.concat("matches", _matches(F.col("row")[text_col], passages)).alias("matches"))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return benchmark_matches(docs, benchmark).where(F.size("matches") == 0).select("row.*")


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The table of benchmark items: item_id, text."""
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its similarity and place."""
    found = benchmark_matches(documents(spark, folder).select("doc_id", "text"), read_benchmark(spark, folder))
    return found.select("row.doc_id", F.explode("matches").alias("match")).select("doc_id", "match.*")
