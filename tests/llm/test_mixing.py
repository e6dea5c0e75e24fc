from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from fxtally.llm.common import word_count
from fxtally.llm.mixing import mix_sources, shard_quotas, source_targets, write_mix
from tests.llm.conftest import prose


def test_targets_stop_at_twice_the_size_and_share_the_rest():
    targets = source_targets(np.array([100, 1000, 0, 1000]), np.array([3.0, 1, 2, 3]), 1.5, 2)
    assert targets[0] == 200 and targets[2] == 0
    assert np.isclose(targets.sum(), 3150) and np.isclose(targets[3], 2000)  # the last one is full, too
    assert source_targets(np.array([0, 0]), np.array([1.0, 1]), 1.5, 2).tolist() == [0, 0]


def test_quotas_use_every_block_once_and_fill_shards_alike():
    blocks = np.array([1000, 3, 0, 417])
    quotas = shard_quotas(blocks, 7, np.random.default_rng(1))
    assert quotas.shape == (7, 4) and (quotas >= 0).all()
    assert (quotas.sum(axis=0) == blocks).all()
    assert np.ptp(quotas.sum(axis=1)) <= 1


def test_mix_meets_its_targets(spark, scratch):
    # A third of all rows come from one source; some have none.
    sources = [None, "a", "b", "é", "c"]
    rows = [(i, prose(i, 1 + i % 60), "a" if i % 3 == 0 else sources[i % 5], "r") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row string")
    mixed = mix_sources(docs, word_count(F.col("text")), [3, 1, 2], shards=4)
    found = mixed.collect()
    again = {r.row.doc_id: r.copies for r in mix_sources(docs.repartition(5), word_count(F.col("text")), [3, 1, 2], shards=4).collect()}
    sizes, taken, targets = {}, {}, {}
    for r in found:
        assert r.size == len(r.row.text.split())
        own = sum(c.words for c in r.copies)
        assert own <= 2 * r.size and again[r.row.doc_id] == r.copies
        sizes[r.row.source] = sizes.get(r.row.source, 0) + r.size
        taken[r.row.source] = taken.get(r.row.source, 0) + own
        targets[r.row.source] = r.target
    order = ["a", "b", "c", "é", None]
    want = source_targets(np.array([sizes[s] for s in order]), np.array([3.0, 1, 2, 3, 1]), 1.5, 2)
    assert np.allclose([targets[s] for s in order], want)
    assert all(abs(taken[s] - targets[s]) <= 1 for s in order)

    write_mix(mixed, f"{scratch}/mix")
    written = spark.read.parquet(f"{scratch}/mix").collect()
    assert sum(len(r.text.split()) for r in written) == sum(taken.values())
    assert {r._shard for r in written} == {0, 1, 2, 3}


def test_odd_rows(odd_docs, no_docs, scratch):
    sized = odd_docs.withColumn("source", F.when(F.col("doc_id") > 3, "s"))
    mixed = mix_sources(sized, word_count(F.col("text")), [1])
    assert mixed.count() == odd_docs.count()
    assert mixed.where("size = 0 and size(copies) > 0").count() == 0
    write_mix(mixed, f"{scratch}/odd")
    assert mix_sources(no_docs.withColumn("source", F.lit("s")), F.lit(1), [1]).count() == 0
