"""Removal of passages that occur in more than one place of a corpus."""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally.llm.common import documents, stored, text_bytes

#: A run has at least so many sentences and so many words.
MIN_SENTENCES, MIN_WORDS = 2, 12
#: Sentences of more words are cut, before words whose hash is the least among so many neighbours on each side.
LONG_SENTENCE, NEIGHBOURS = 16, 3
#: A part has at most so many words, but for the last of a sentence.
MAX_PART = 30

_END = re.compile(rb"(?<=[.!?])\s+|\n\s*")
_WORD = re.compile(rb"\S+\s*|^\s+")


def _cut(sentence: bytes) -> list[bytes]:
    """Parts of a long sentence.

    A cut depends on the words around it alone, so a passage is cut alike in
    whatever sentence it stands.  Only where no such cut comes, as in a word
    said over and over, the part's length decides.
    """
    words = _WORD.findall(sentence)
    marks = list(map(crc32, sentence.lower().split()))
    if len(marks) < len(words):  # white space before the first word
        marks.insert(0, 0)
    parts, start = [], 0
    for i in range(NEIGHBOURS, len(words) - NEIGHBOURS):
        mark = marks[i]
        least = marks[i - 1] > mark <= marks[i + 1] and mark < min(marks[i - NEIGHBOURS : i]) and mark <= min(marks[i + 1 : i + 1 + NEIGHBOURS])
        if least or i - start == MAX_PART:
            parts.append(b"".join(words[start:i]))
            start = i
    return [*parts, b"".join(words[start:])]


def sentences(text: bytes) -> list[bytes]:
    """Sentences of a text, long ones in parts, with the white space behind them.

    Joined they are the text.
    """
    ends = [0, *[m.end() for m in _END.finditer(text)], len(text)]
    found = []
    for a, b in zip(ends, ends[1:]):
        if b > a:
            sentence = text[a:b]
            if len(sentence) > 2 * LONG_SENTENCE and len(sentence.split()) > LONG_SENTENCE:
                found += _cut(sentence)
            else:
                found.append(sentence)
    return found


def runs(text: bytes) -> tuple[list[int], list[tuple[int, int]]]:
    """Hash and place, as first sentence and end, of all runs in a text.

    From each sentence one run goes on, and one goes back, until it has enough
    sentences and enough words.  So equal passages give equal runs wherever
    they stand, and these reach both ends of the passage.  Case and the kind
    of white space do not count.  A text shorter than a run has none.
    """
    words = [s.lower().split() for s in sentences(text)]
    counts = np.concatenate([[0], np.cumsum([len(w) for w in words], dtype=np.int64)])
    at = np.arange(len(words))
    ends = np.maximum(np.searchsorted(counts, counts[:-1] + MIN_WORDS), at + MIN_SENTENCES).tolist()
    starts = np.minimum(np.searchsorted(counts, counts[1:] - MIN_WORDS, side="right"), at + 2 - MIN_SENTENCES) - 1
    found = {(i, end) for i, end in enumerate(ends) if end <= len(words)}
    found.update((start, i + 1) for i, start in enumerate(starts.tolist()) if start >= 0)
    places = sorted(found)
    own = b"".join([xxhash.xxh3_64_digest(b" ".join(w)) for w in words])
    hashes = [xxhash.xxh3_64_intdigest(own[8 * i : 8 * end]) for i, end in places]
    return [h - (1 << 64) if h >> 63 else h for h in hashes], places


def without(text: bytes, before: set[int]) -> tuple[str, int]:
    """The text without sentences covered by known runs, and the number taken out.

    ``before`` holds runs that stand in an earlier text; a run that already
    occurred in this text counts too.
    """
    parts, before = sentences(text), set(before)
    drop = np.zeros(len(parts), bool)
    for run, (start, end) in zip(*runs(text)):
        if run in before:
            drop[start:end] = True
        before.add(run)
    return b"".join([p for p, d in zip(parts, drop) if not d]).decode("utf-8", "replace"), int(drop.sum())


def remove_repeated_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Remove every sentence covered by a run that occurred before.

    Returns ``row`` (all columns of ``docs``), ``clean`` (the text left) and
    ``removed`` (the number of sentences taken out).  The first place of a run
    in the order of the table keeps it, so a passage stays once.  Texts
    shorter than a run stay as they are; a null text counts as empty.  Only
    hashes of runs are matched with each other, each counted before it is
    joined, so a passage that stands in every document is no larger a group
    than any other.
    """

    @F.pandas_udf("runs array<long>, repeats boolean")
    def hashed(texts: pd.Series) -> pd.DataFrame:
        found = [runs(t)[0] for t in texts]
        distinct = [list(dict.fromkeys(f)) for f in found]
        return pd.DataFrame({"runs": distinct, "repeats": [len(d) < len(f) for d, f in zip(distinct, found)]})

    @F.pandas_udf("clean string, removed int")
    def cleaned(texts: pd.Series, before: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        found = [
            (t.decode("utf-8", "replace"), 0) if b is None and not r else without(t, () if b is None else b.tolist())
            for t, b, r in zip(texts, before, repeats)
        ]
        return pd.DataFrame(found, columns=["clean", "removed"])

    found = docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_id"), hashed(text_bytes(docs[text_col])).alias("found"))
    rows = stored(found.select("row", "row_id", "found.*"), "runs")
    places = rows.select("row_id", F.explode("runs").alias("run"))
    repeated = places.groupBy("run").agg(F.min("row_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = places.join(repeated, "run").where("row_id > first").groupBy("row_id").agg(F.collect_list("run").alias("before"))
    text = text_bytes(F.col("row")[text_col])
    return rows.join(later, "row_id", "left").select("row", cleaned(text, "before", "repeats").alias("result")).select("row", "result.*")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every document without passages that stood in an earlier one."""
    found = remove_repeated_spans(documents(spark, folder).select("doc_id", "text"))
    return found.select("row.doc_id", "removed", F.col("clean").alias("text"))
