from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from fxtally.llm.fill_in_middle import fill_in_middle, restore_texts
from tests.llm.conftest import prose


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_middles_come_last_and_texts_come_back(spark):
    # Made-up texts; the last ones hold marks or outer characters.
    texts = {i: prose(i, 5 + 37 * (i % 9)) for i in range(150)} | {150: "a <P> b", 151: "", 152: "\U0001f600ñ<<S" * 50, 153: prose(1, 30_000)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = restore_texts(fill_in_middle(docs)).collect()
    assert len(rows) == len(texts)
    forms = set()
    for r in rows:
        text, made = texts[r.row.row.doc_id], r.row
        hashes = hashlib.sha256(f"1:{made.row.doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(hashes[i : i + 8], 16) for i in range(0, 32, 8))
        start, end = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
        want = text
        if made.form == "psm":
            want = "<P>" + text[:start] + "<S>" + text[end:] + "<M>" + text[start:end]
        elif made.form == "spm":
            want = "<S>" + text[end:] + "<P>" + text[:start] + "<M>" + text[start:end]
        plain = not text or "<P>" in text or h3 % 100 >= 90
        assert made.form == ("plain" if plain else "spm" if h4 % 100 < 20 else "psm")
        assert (made.prefix_chars, made.middle_chars) == ((None, None) if plain else (start, end - start))
        assert made.sha256 == sha(want)
        assert (r.text, r.sha256) == (text, sha(text))
        forms.add(made.form)
    assert forms == {"plain", "psm", "spm"}


def test_odd_rows_keep_their_columns(odd_docs, no_docs):
    made = fill_in_middle(odd_docs)
    assert made.select("row.*").columns == [c for c in odd_docs.columns if c != "text"]
    back = restore_texts(made).select("row.row.doc_id", "text")
    want = odd_docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    assert sorted(map(str, back.collect())) == sorted(map(str, want.collect()))
    assert made.where("text is null or sha256 is null").count() == 0
    assert restore_texts(fill_in_middle(no_docs)).count() == 0
