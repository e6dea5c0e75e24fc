from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from fxtally.llm.components import connected_components
from fxtally.llm.simhash import close_fingerprints, drop_near_duplicates, near_duplicate_ids, simhash


def plain_simhash(text: str, width: int) -> int:
    words = text.encode().lower().split()
    grams = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def components(links, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_simhash_equals_a_plain_count(odd_docs):
    for text in [r.text or "" for r in odd_docs.collect()]:
        if len(text) < 5000:
            assert simhash(text.encode(), 3) == plain_simhash(text, 3)


def test_all_close_fingerprints_are_connected(spark):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) - (1 << 63) for _ in range(60)]
    for p in list(prints):
        for bits in (1, 2, 3):
            q = p & ((1 << 64) - 1)
            for b in rng.sample(range(64), bits):
                q ^= 1 << b
            prints.append(q - (1 << 64) if q >> 63 else q)
    prints = sorted(set(prints))
    expected = components([(a, b) for a in prints for b in prints if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2], prints)
    links = close_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 2)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {p: found.get(p, p) for p in prints} == expected
    with pytest.raises(ValueError):
        close_fingerprints(links, 3)


def test_long_chains_and_loops_are_one_component(spark):
    edges = [(i, i + 1) for i in range(40)] + [(7, 7), (100, 101), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_groups_of_odd_rows(odd_docs, no_docs):
    rows = near_duplicate_ids(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    groups = {r.doc_id: r.component_id for r in rows if r.doc_id is not None}
    assert groups[0] == groups[1] == 0 and groups[3] == groups[4] == groups[5] == 3
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(0) == 1 and 1 not in ids and ids.count(3) == 1 and ids.count(None) == 1
    assert drop_near_duplicates(no_docs).count() == 0
    assert kept.where(F.col("row") == "r").count() > 0
