"""Document fingerprints from locally consistent parsing.

A text is cut into phrases by looking at a few neighbouring symbols only, the
phrases are named by their content, and the row of names is cut again.  Equal
passages therefore get equal phrases on every level, except near their ends,
wherever they stand.  A fingerprint samples the names of two levels.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally.llm.common import documents

#: Levels whose phrases are sampled (about 10 and 30 bytes long), and slots for each.
LEVELS, SLOTS = (2, 3), 64
#: Bytes of text parsed together, and bytes of text in one bucket of documents.
BLOCK, BUCKET = 1 << 18, 32 << 20

#: Stand before every text on every level, so that no phrase depends on another text.
_EDGES = {np.dtype(np.uint8): [0xA5, 0x3C, 0xC3, 0x5A], np.dtype(np.uint64): [0x1F83D9ABFB41BD6B, 0x5BE0CD19137E2179, 0x3C6EF372FE94F82A, 0x510E527FADE682D1]}
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def _toss(before: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Place and value of the lowest bit in which a symbol differs from the one before it."""
    apart = before ^ own
    one = apart.dtype.type(1)
    place = np.bitwise_count((apart & (~apart + one)) - one)
    return 2 * place + (own >> np.minimum(place, 8 * own.itemsize - 1).astype(own.dtype) & one).astype(np.uint8)


#: The same for all pairs of bytes, and names of bytes and of places in a phrase.
_BYTES = np.arange(256, dtype=np.uint8)
_TOSSED = _toss(np.repeat(_BYTES, 256), np.tile(_BYTES, 256))
_BYTE_NAMES = _mixed(_BYTES + np.uint64(1))
_PLACES = _mixed(np.arange(1000, 1064, dtype=np.uint64)) | np.uint64(1)


def parse(symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level of parsing: names of the phrases, and how many each text has.

    ``symbols`` are those of several texts in turn (bytes or names), ``sizes``
    their numbers.  In three rounds, a symbol is replaced by the place and
    value of the lowest bit in which it differs from the one before it.  That
    leaves a handful of labels, and a phrase starts at every local maximum.
    Repeats of one symbol have no maximum among them and stay in one phrase.
    """
    if not len(symbols):
        return np.zeros(0, np.uint64), sizes
    starts = np.cumsum(sizes) - sizes
    edges = np.array(_EDGES[symbols.dtype], symbols.dtype)
    line = np.empty(len(symbols) + len(edges) * len(sizes) + 1, symbols.dtype)
    line[-1] = edges[0]
    own = np.ones(len(line), bool)
    own[-1] = False
    edge = ((starts + len(edges) * np.arange(len(sizes)))[:, None] + np.arange(len(edges))).ravel()
    own[edge] = False
    line[edge] = np.tile(edges, len(sizes))
    line[own] = symbols
    for _ in range(3):
        if line.dtype == np.uint8:
            tossed = _TOSSED.take((line[:-1].astype(np.uint16) << 8) | line[1:])
        else:
            tossed = _toss(line[:-1], line[1:])
        line = np.concatenate([tossed[:1], tossed])
    peak = np.zeros(len(line), bool)
    peak[1:-1] = (line[1:-1] > line[:-2]) & (line[1:-1] >= line[2:])
    peak = peak[own]
    peak[starts[sizes > 0]] = True

    phrase = np.flatnonzero(peak)
    inside = np.arange(len(symbols)) - np.repeat(phrase, np.diff(phrase, append=len(symbols)))
    names = _BYTE_NAMES.take(symbols) if symbols.dtype == np.uint8 else symbols
    counts = np.diff(np.searchsorted(phrase, starts), append=len(phrase))
    return _mixed(np.add.reduceat(names * _PLACES.take(inside, mode="clip"), phrase)), counts


def fingerprints(texts: list[bytes]) -> list[str]:
    """Fingerprint of each UTF-8 text: two hexadecimal digits for each slot of each level.

    Names fall into slots, and a slot keeps one byte of its smallest name; 00
    is an empty slot.  Equal texts have equal fingerprints, and an empty text
    has only empty slots.
    """
    out: list[str] = []
    start = 0
    while start < len(texts):
        stop, size = start, 0
        while stop < len(texts) and (size < BLOCK or stop == start):
            size += len(texts[stop])
            stop += 1
        group = texts[start:stop]
        names, sizes = np.frombuffer(b"".join(group), np.uint8), np.array([len(t) for t in group])
        sampled = []
        for level in range(1, max(LEVELS) + 1):
            names, sizes = parse(names, sizes)
            if level in LEVELS:
                owner = np.repeat(np.arange(len(group)), sizes)
                least = np.full(len(group) * SLOTS, np.iinfo(np.uint64).max, np.uint64)
                np.minimum.at(least, owner * SLOTS + (names % np.uint64(SLOTS)).astype(np.int64), names // np.uint64(SLOTS))
                code = np.where(least == np.iinfo(np.uint64).max, 0, 1 + _mixed(least) % np.uint64(255))
                sampled.append(code.astype(np.uint8).reshape(len(group), SLOTS))
        out += [row.tobytes().hex() for row in np.concatenate(sampled, axis=1)]
        start = stop
    return out


def likeness(a: str, b: str) -> float:
    """Estimated share of common phrases, 0 to 1; equal fingerprints give 1."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(s), np.uint8).reshape(len(LEVELS), SLOTS) for s in (a, b))
    used = ((x > 0) | (y > 0)).sum(axis=1)
    same = ((x == y) & (x > 0)).sum(axis=1)
    share = (same / np.maximum(used, 1) - 1 / 255) / (1 - 1 / 255)  # unequal names share a byte by chance
    return float(np.clip(share[used > 0].mean(), 0, 1))


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by as much from the start of another."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def in_order(docs: DataFrame) -> DataFrame:
    """Deal documents into buckets so that each meets the next by descending id.

    Returns ``bucket``, ``extra``, ``doc_id`` and ``text``, partitioned by bucket
    and sorted.  A bucket ends with an extra copy of the document that follows
    its last; the smallest id is followed by the largest.  Only the limits of
    the buckets are gathered.  A null id comes after all others.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(12, size // BUCKET)
    limits = docs.agg(F.percentile_approx("key", [i / parts for i in range(1, parts)], 100 * parts)).first()[0] or []
    limits = np.unique(np.array(limits, np.int64))

    @F.pandas_udf("int")
    def bucket(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits, keys.to_numpy(), side="left").astype(np.int32))

    tops = sorted((r.bucket, r.top) for r in docs.select(bucket("key").alias("bucket"), "key").groupBy("bucket").agg(F.max("key").alias("top")).collect())
    # The top of a bucket follows the last document of the next higher one.
    needed_in = {top: tops[(i + 1) % len(tops)][0] for i, (_, top) in enumerate(tops)}

    @F.pandas_udf("array<int>")
    def copies(keys: pd.Series) -> pd.Series:
        return pd.Series([[needed_in[k]] if k in needed_in else [] for k in keys], dtype=object)

    own = F.array(F.struct(bucket("key").alias("bucket"), F.lit(False).alias("extra")))
    more = F.transform(copies("key"), lambda b: F.struct(b.alias("bucket"), F.lit(True).alias("extra")))
    dealt = docs.select("doc_id", "text", "key", F.inline(F.concat(own, more)))
    order = ["bucket", "extra", F.desc("key"), "text"]
    return dealt.repartitionById(parts, "bucket").sortWithinPartitions(*order).select("bucket", "extra", "doc_id", "text")


RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each document with its edited text and with the one after it."""
    held = None
    for batch in batches:
        for i in range(0, len(batch), 256):
            rows = batch.iloc[i : i + 256]
            rows = rows if held is None else pd.concat([held, rows])
            held = rows.iloc[-1:]
            texts, extra = rows["text"].tolist(), rows["extra"].tolist()
            changed = [edited(a, b) for a, b in zip(texts, texts[1:])]
            coded = [t.encode() for t in changed]
            prints = fingerprints([*[t.encode() for t in texts], *coded])
            own, after = prints[: len(texts)], prints[len(texts) :]
            yield pd.DataFrame(
                [
                    (doc_id, len(texts[j]), hashlib.sha256(coded[j]).hexdigest(), own[j], after[j], likeness(own[j], after[j]), likeness(own[j], own[j + 1]))
                    for j, doc_id in enumerate(rows["doc_id"].iloc[:-1])
                    if not extra[j]
                ],
                columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            ).astype({"doc_id": "Int64"})


def compare_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint documents and edited texts, and compare neighbours.

    ``docs`` has ``doc_id`` and ``text``; a null text counts as empty, a null
    id comes last, and repeated rows are neighbours of each other.  A single
    document is its own neighbour.
    """
    return in_order(docs).mapInPandas(_compared, RESULT)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, held against an edited text and the next document."""
    return compare_fingerprints(documents(spark, folder))
