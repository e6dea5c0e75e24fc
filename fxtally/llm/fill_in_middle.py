"""Texts rearranged so that a model learns to fill in their middle."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxtally.llm.common import documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Characters of a text that travel in one piece at most.
PIECE_CHARS = 1 << 16
#: Texts that a task cuts at once.
TEXTS_AT_ONCE = 500
#: Of 100 texts, how many are rearranged; and of 100 of those, how many begin with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20

Batches = Iterator[pa.RecordBatch]


def cut_text(doc_id: str, text: str, seed: int) -> tuple[str, int, int]:
    """Form of a text, and where its prefix and its middle end.

    All three follow from the document's id, so reruns agree.  A text that is
    empty or holds a mark stays plain.
    """
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    first, second, kind, order = (int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4))
    start, end = sorted((first % (len(text) + 1), second % (len(text) + 1)))
    if not text or kind % 100 >= REARRANGED or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return "plain", 0, 0
    return ("spm" if order % 100 < SUFFIX_FIRST else "psm"), start, end


def arranged(form: str, text: str, start: int, end: int) -> list[tuple[int, str]]:
    """Parts of a text as they are read, each with its mark and its place in the output."""
    if form == "plain":
        return [(0, text)]
    prefix, suffix = (0, 1) if form == "psm" else (1, 0)
    return [(prefix, PREFIX + text[:start]), (2, MIDDLE + text[start:end]), (suffix, SUFFIX + text[end:])]


def original(form: str, text: str) -> list[tuple[int, str]]:
    """Parts of a rearranged text as they are read, each with its place in the original."""
    if form == "plain":
        return [(0, text)]
    first, second = (PREFIX, SUFFIX) if form == "psm" else (SUFFIX, PREFIX)
    one, rest = text[len(first) :].split(second, 1)
    two, middle = rest.split(MIDDLE, 1)
    return [(0 if form == "psm" else 2, one), (2 if form == "psm" else 0, two), (1, middle)]


def _small(batches: Batches) -> Batches:
    for batch in batches:
        yield from (batch.slice(i, TEXTS_AT_ONCE) for i in range(0, batch.num_rows, TEXTS_AT_ONCE))


def _pieces(parts: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """The same parts in short pieces, each with its place; an empty text is one empty piece."""
    sizes = {rank: -(-len(part) // PIECE_CHARS) for rank, part in parts}
    starts = {rank: sum(n for other, n in sizes.items() if other < rank) for rank in sizes}
    return [(starts[rank] + i, part[i * PIECE_CHARS : (i + 1) * PIECE_CHARS]) for rank, part in parts for i in range(sizes[rank])] or [(0, "")]


def _piece_batch(batch: pa.RecordBatch, texts: list[list[tuple[int, str]]], extra: dict[str, pa.Array]) -> pa.RecordBatch:
    """One row a piece, with its place; the document's columns stand at its first place only."""
    pieces = [(i, place, piece) for i, parts in enumerate(texts) for place, piece in _pieces(parts)]
    of = pa.array([i for i, _, _ in pieces], pa.int64())
    first = pa.array([i if place == 0 else None for i, place, _ in pieces], pa.int64())
    columns = {name: batch[name].take(of) for name in ("row_id", "spread")}
    columns |= {"place": pa.array([p for _, p, _ in pieces], pa.int64()), "piece": pa.array([p for _, _, p in pieces], pa.string())}
    return pa.RecordBatch.from_pydict(columns | {name: values.take(first) for name, values in {"row": batch["row"], **extra}.items()})


def _assembled(columns: list[str]) -> Callable[[Batches], Batches]:
    """Join sorted pieces into texts, digesting each piece as it comes."""

    def assemble(batches: Batches) -> Batches:
        parts, digest, held, names = [], hashlib.sha256(), None, [*columns, "text", "sha256"]
        for batch in batches:
            texts, digests = [], []
            for place, piece in zip(batch["place"].to_pylist(), batch["piece"].to_pylist()):
                if place == 0:
                    texts.append("".join(parts))
                    digests.append(digest.hexdigest())
                    parts, digest = [], hashlib.sha256()
                parts.append(piece)
                digest.update(piece.encode())
            starts = pa.table(batch.select(columns).filter(pa.compute.equal(batch["place"], 0)))
            if held is None:  # nothing came before the first text
                held, texts, digests = starts.slice(0, 0), texts[1:], digests[1:]
            held = pa.concat_tables([held, starts])
            done, held = held.slice(0, len(texts)), held.slice(len(texts))
            yield from done.append_column("text", pa.array(texts, pa.string())).append_column("sha256", pa.array(digests, pa.string())).select(names).combine_chunks().to_batches()
        if held is not None:
            yield from held.append_column("text", pa.array(["".join(parts)])).append_column("sha256", pa.array([digest.hexdigest()])).combine_chunks().to_batches()

    return assemble


_PIECE = [T.StructField("row_id", T.LongType()), T.StructField("spread", T.LongType()), T.StructField("place", T.LongType()), T.StructField("piece", T.StringType())]
_TEXT = [T.StructField("text", T.StringType()), T.StructField("sha256", T.StringType())]
_FORM = [T.StructField("form", T.StringType()), *(T.StructField(c, T.LongType()) for c in ("n_chars", "prefix_chars", "middle_chars"))]


def _keyed(docs: DataFrame) -> DataFrame:
    """``row`` (all columns but the text), the ``text``, and what tells rows apart.

    Rows are dealt out by their content and told apart by a number only inside
    a partition, so a task that runs again cannot lose or double a row.
    """
    text = F.coalesce(docs["text"], F.lit("")).alias("text")
    others = [docs[c] for c in docs.columns if c != "text"]
    row = F.struct(*others) if others else F.struct(F.lit(None).alias("none"))
    return docs.select(row.alias("row"), text, F.monotonically_increasing_id().alias("row_id"))


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Rearrange texts so that their middle comes last.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``row`` (all columns but the
    text), ``form`` (``psm``, ``spm`` or ``plain``), ``n_chars``, ``prefix_chars``
    and ``middle_chars`` (null if plain), the new ``text`` and its ``sha256``.
    Pieces of texts are sorted by document and place in the output, so no
    task sorts a text as a whole.  A null text counts as empty and stays plain; a
    null id counts as an empty one; repeated rows are all kept.
    """

    def cut(batches: Batches) -> Batches:
        for batch in _small(batches):
            texts = batch["text"].to_pylist()
            cuts = [cut_text(i or "", t, seed) for i, t in zip(batch["doc_id"].to_pylist(), texts)]
            numbers = {
                "n_chars": [len(t) for t in texts],
                "prefix_chars": [None if form == "plain" else start for form, start, _ in cuts],
                "middle_chars": [None if form == "plain" else end - start for form, start, end in cuts],
            }
            extra = {"form": pa.array([c[0] for c in cuts], pa.string())} | {c: pa.array(v, pa.int64()) for c, v in numbers.items()}
            yield _piece_batch(batch, [arranged(f, t, i, j) for t, (f, i, j) in zip(texts, cuts)], extra)

    keyed = _keyed(docs).withColumn("doc_id", F.col("row.doc_id").cast("string")).withColumn("spread", F.xxhash64("doc_id", "text"))
    pieces = keyed.mapInArrow(cut, T.StructType([*_PIECE, T.StructField("row", keyed.schema["row"].dataType), *_FORM]))
    ordered = pieces.repartition("spread").sortWithinPartitions("row_id", "place")
    return ordered.mapInArrow(_assembled(["row", *(f.name for f in _FORM)]), T.StructType([T.StructField("row", keyed.schema["row"].dataType), *_FORM, *_TEXT]))


def restore_texts(formed: DataFrame) -> DataFrame:
    """Rebuild the original texts from ``text`` and ``form``.

    Returns ``row`` (all other columns of ``formed``), the original ``text`` and
    its ``sha256``.  Pieces are sorted again where they are, without a shuffle.
    """

    def cut(batches: Batches) -> Batches:
        for batch in _small(batches):
            yield _piece_batch(batch, [original(f, t) for f, t in zip(batch["form"].to_pylist(), batch["text"].to_pylist())], {})

    keyed = _keyed(formed).withColumn("form", F.col("row.form")).withColumn("spread", F.lit(0).cast("long"))
    pieces = keyed.mapInArrow(cut, T.StructType([*_PIECE, T.StructField("row", keyed.schema["row"].dataType)]))
    return pieces.sortWithinPartitions("row_id", "place").mapInArrow(_assembled(["row"]), T.StructType([T.StructField("row", keyed.schema["row"].dataType), *_TEXT]))


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digests of every rearranged document, and of the text restored from it."""
    restored = restore_texts(fill_in_middle(documents(spark, folder).select("doc_id", "text")))
    return restored.select(
        "row.row.doc_id", F.col("row.n_chars").alias("n"), "row.form", "row.prefix_chars", "row.middle_chars",
        F.col("row.sha256").alias("output_sha256"), F.col("sha256").alias("restored_sha256"),
    )
