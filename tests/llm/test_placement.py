from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fxtally.llm.packing import pack_documents, packed_sequences, packing_plan, word_encoder, word_tokenizer
from fxtally.llm.sharding import balanced_shards, write_shards


def test_shards_are_contiguous_and_balanced(spark, scratch):
    rows = spark.range(3000).selectExpr("id", "(id * 7919) % 100 as size", "id as shard")
    placed = balanced_shards(rows, 7, "size", ["id"])
    got = sorted((r.row.id, r.shard, r.slot, r.row.size) for r in placed.collect())
    assert [s for _, s, _, _ in got] == sorted(s for _, s, _, _ in got)
    for shard in range(7):
        own = [r for r in got if r[1] == shard]
        assert [r[2] for r in own] == list(range(len(own)))
        assert abs(sum(r[3] for r in own) - sum(r[3] for r in got) / 7) <= 100
    write_shards(placed, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == 3000


def test_shards_of_odd_rows(odd_docs, no_docs):
    sized = odd_docs.withColumn("size", F.length("text"))
    placed = balanced_shards(sized, 4, "size", ["doc_id"])
    assert placed.select("row.*").columns == sized.columns
    assert placed.count() == odd_docs.count()
    assert balanced_shards(no_docs.withColumn("size", F.lit(1)), 4, "size", ["doc_id"]).count() == 0


def test_plan_uses_every_piece_once_and_fills_exactly():
    counts = np.zeros(101, np.int64)
    counts[[100, 60, 40, 25, 15, 7]] = [3, 50, 20, 30, 30, 1]  # all but the last fill 53 sequences
    plan = packing_plan(counts)
    used = np.zeros_like(counts)
    for repeats, lengths in plan:
        assert sum(lengths) <= 100
        np.add.at(used, lengths, repeats)
    assert (used == counts).all()
    assert sum(r for r, _ in plan) == 54


def test_packed_documents_hold_their_tokens(odd_docs, no_docs):
    packed = pack_documents(odd_docs, word_tokenizer(), size=256)
    rows = packed.collect()
    tokenizer = Tokenizer.from_file(word_tokenizer())
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in packed_sequences(packed).collect()}
    assert all(len(ids) <= 256 for ids in sequences.values())
    for doc in odd_docs.where("doc_id between 1 and 17").collect():
        pieces = sorted((r.piece, r.start, r.length, r.sequence_id, r.offset) for r in rows if r.doc_id == doc.doc_id)
        ids = [t for _, _, n, s, at in pieces for t in sequences[s][at : at + n]]
        assert ids == [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0]
        assert all(p[2] == 256 for p in pieces[:-1])
    assert sum(r.length for r in rows) == sum(map(len, sequences.values()))
    assert pack_documents(no_docs, word_tokenizer()).count() == 0


def test_special_tokens_are_told_apart_by_case():
    texts = ["", "One <|endoftext|> TWO", "One <|ENDOFTEXT|> TWO<|endoftext|>Three <|", "THREE<|EndofText|>\n\u00c9T\u00c9 a<|b " + "X" * 50_000]
    tokenizer, encode = Tokenizer.from_file(word_tokenizer()), word_encoder(word_tokenizer())
    for text, ids in zip(texts, encode([t.encode() for t in texts])):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
