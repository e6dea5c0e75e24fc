"""Packing of tokenized documents into sequences of a fixed length."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxtally.llm.common import documents, stored, text_bytes

#: Words whose ids a worker remembers for sure (it holds up to twice as many), and the longest such word.
CACHED_WORDS, CACHED_BYTES = 400_000, 64
#: Bytes of text tokenized together.
GROUP = 8 << 20

PIECES = "doc_id long, piece int, start long, length long, ids binary, part int, nth long"


def folded(text: bytes) -> bytes:
    """The text in lower case, but for words that may hold a special token, where case counts."""
    if b"<|" not in text:
        return text.lower()
    return re.sub(rb"\S+", lambda word: word[0] if b"<|" in word[0] else word[0].lower(), text)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> Callable[[list[bytes]], list[bytes]]:
    """Encoder of UTF-8 texts into little-endian 32-bit ids, one byte string each.

    For tokenizers that drop white space, never join across it and ignore
    case outside special tokens: each different word of the texts is encoded once.  The ids of recent
    words are remembered, also for the worker's next tasks.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    recent: dict[bytes, bytes] = {}
    older: dict[bytes, bytes] = {}

    def ids_of(words: list[bytes]) -> list[bytes]:
        nonlocal recent, older
        if len(recent) > CACHED_WORDS:
            recent, older = {}, recent
        found = [recent.get(w) for w in words]
        new = []
        for i, ids in enumerate(found):
            if ids is None:
                if (ids := older.get(words[i])) is None:
                    new.append(i)
                else:
                    found[i] = recent[words[i]] = ids
        for start in range(0, len(new), 4096):
            some = new[start : start + 4096]
            encoded = tokenizer.encode_batch_fast([words[i].decode("utf-8", "replace") for i in some], add_special_tokens=False)
            for i, one in zip(some, encoded):
                found[i] = array("I", one.ids).tobytes()
                if len(words[i]) <= CACHED_BYTES:
                    recent[words[i]] = found[i]
        return found

    def encode(texts: list[bytes]) -> list[bytes]:
        if not texts:
            return []
        lower = pa.array([folded(t) for t in texts], pa.binary()).cast(pa.string(), safe=False)
        split = pc.ascii_split_whitespace(lower)
        words = split.values.dictionary_encode()
        ids = ids_of(words.dictionary.cast(pa.binary()).to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        pool, starts = np.frombuffer(b"".join(ids), np.uint32), np.cumsum(sizes) - sizes
        order = words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[order])])
        line = pool[np.repeat(starts[order] - ends[:-1], sizes[order]) + np.arange(ends[-1])]
        cuts = ends[split.offsets.to_numpy()].tolist()
        return [line[i:j].tobytes() for i, j in zip(cuts, cuts[1:])]

    return encode


def by_size(texts: list[bytes], limit: int) -> Iterator[slice]:
    """Slices of neighbouring texts of about ``limit`` bytes; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, size: int, end_id: int) -> DataFrame:
    """Token ids of every document with ``end_id`` behind them, cut only where longer than ``size``.

    Besides the piece and its ids, ``part`` is the writing task and ``nth``
    counts the task's pieces of the same length from 0.
    """
    end = array("I", [end_id]).tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_encoder(tokenizer_file)
        part, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            texts = batch["text"].tolist()
            for some in by_size(texts, GROUP):
                out = []
                for doc_id, ids in zip(batch["doc_id"].iloc[some], encode(texts[some])):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * size)):
                        cut = ids[at : at + 4 * size]
                        length = len(cut) // 4
                        out.append((doc_id, piece, at // 4, length, cut, part, seen[length]))
                        seen[length] += 1
                yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids", "part", "nth"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", text_bytes(F.col("text")).alias("text")).mapInPandas(pieces, PIECES)


def _exact_fill(free: np.ndarray, gap: int) -> list[int] | None:
    """Up to three available lengths whose sum is ``gap``, or None."""

    def pair(total: int, taken: int = 0) -> list[int] | None:
        if total < 2:
            return None
        low = np.arange(1, total // 2 + 1)
        high = total - low
        need_low = 1 + (low == high) + (low == taken)
        fits = np.flatnonzero((free[low] >= need_low) & (free[high] >= 1 + (low == high) + (high == taken)))
        if not len(fits):
            return None
        best = fits[np.argmax(np.minimum(free[low[fits]], free[high[fits]]))]  # the most plentiful pair
        return [int(high[best]), int(low[best])]

    if free[gap] > 0:
        return [gap]
    if found := pair(gap):
        return found
    for first in np.flatnonzero(free[: max(gap - 1, 0)])[::-1]:
        if first * 3 < gap:  # the largest of three is at least a third
            return None
        if found := pair(gap - int(first), int(first)):
            return [int(first), *found]
    return None


def packing_plan(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """Pack pieces, given as a count per length, into sequences of the largest length.

    ``counts[n]`` is the number of pieces of length n; the last index is the
    capacity.  Returns (repeats, lengths) for each kind of sequence.  The
    longest piece opens a sequence.  One, two or three lengths that fill the
    rest exactly are looked up by their sum; failing that, the longest piece
    that fits is added and the lookup repeats.  A kind is used as often as its
    scarcest length allows, so there are about as many kinds as lengths.
    """
    free, plan = counts.astype(np.int64), []
    capacity = len(counts) - 1
    while len(lengths := np.flatnonzero(free)):
        chosen = [int(lengths[-1])]
        free[chosen[0]] -= 1
        gap = capacity - chosen[0]
        while gap:
            found = _exact_fill(free, gap)
            if not found:
                fitting = np.flatnonzero(free[: gap + 1])
                if not len(fitting):
                    break
                found = [int(fitting[-1])]
            for n in found:
                free[n] -= 1
            chosen += found
            gap -= sum(found)
        kinds, each = np.unique(chosen, return_counts=True)
        more = int((free[kinds] // each).min())
        free[kinds] -= more * each
        plan.append((1 + more, sorted(chosen, reverse=True)))
    return plan


def _places(plan: list[tuple[int, list[int]]]) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, as ranges of their ranks, sorted by length and rank."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for repeats, lengths in plan:
        offset = 0
        for n in dict.fromkeys(lengths):
            each = lengths.count(n)
            rows.append(((n << 44) + used.get(n, 0), used.get(n, 0), each, sequence, offset))
            used[n] = used.get(n, 0) + each * repeats
            offset += n * each
        sequence += repeats
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("key", "rank", "each", "sequence", "offset"), table.T.copy()))


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents into as few sequences of at most ``size`` tokens as possible.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per piece:
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids`` (little-endian 32-bit),
    ``sequence_id`` and ``offset``.  A null or empty text is the end id alone;
    repeated rows are packed each on their own; no documents give no rows.
    The plan is made from one count per length, at most ``size`` numbers.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer_file, size, end_id).withColumn("ids_crc32", F.crc32("ids")), "tokens")
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(size + 1, np.int64)
    for length, n in by_part.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    places = _places(packing_plan(counts))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        at = np.searchsorted(places["key"], (length << 44) + rank, side="right") - 1
        inside = rank - places["rank"][at]
        each = places["each"][at]
        return pd.DataFrame(
            {"sequence_id": places["sequence"][at] + inside // each, "offset": places["offset"][at] + inside % each * length}
        )

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (
        pieces.join(ranks, ["part", "length"])
        .withColumn("place", placed("length", F.col("before") + F.col("nth")))
        .select("doc_id", "piece", "start", "length", "ids", "ids_crc32", "place.sequence_id", "place.offset")
    )


def packed_sequences(packed: DataFrame) -> DataFrame:
    """Token ids of every sequence, its pieces joined in order: ``sequence_id``, ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b"").cast("binary"), lambda all_, p: F.concat(all_, p["ids"])).alias("ids")
    )


def word_tokenizer() -> str:
    """The word tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2048."""
    return pack_documents(documents(spark, folder), word_tokenizer()).drop("ids")
