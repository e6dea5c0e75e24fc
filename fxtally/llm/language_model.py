"""Language-model scores of documents: bits of words, predicted by contexts whose weights follow each text."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally.llm.common import doc_fold, documents, stored, text_bytes

#: Bits of a word's code, which are predicted one by one.
CODE_BITS = 12
#: Contexts that predict a bit: the corpus, the word before, and the text so far.
PREDICTORS = 3
#: Sets of weights, one for each magnitude of the count of the word before.
GATES = 24
#: Weights that every text starts with, and words before they are refined first.
START, REFINE = (-0.3, 0.8, 0.6), 16
#: Step of a refinement, and how many bits at once halve it.
STEP, CAUTION = 2.0, 200
#: Weight of the corpus where the word before, or the text so far, is seldom seen.
BACKING_WORD, BACKING_TEXT = 1.0, 12.0
#: Share of new words expected where a text begins.
NEW_WORDS = 0.03
#: Bytes of text whose contexts are looked up together, and texts scored side by side.
BLOCK_BYTES, SIDE_BY_SIDE = 8 << 20, 1000
#: Bytes before a byte that predict it at most, and weight of the next shorter context.
SPELL_BYTES, BACKING = 4, 1.0
#: Steps of a share, as sent from counts to texts.
SHARES = 62
#: Marks the end of a text, as a word of its own.
END = b"\0"


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space, ASCII letters in lower case."""
    return text.lower().split()


def grams_of(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the words and of the spaces behind them, after up to ``SPELL_BYTES`` bytes of its word.

    One row for each length of context holds the length, a 16-bit hash of the
    context, and the byte, as one number.  Also returns the sizes of the words.
    """
    x = np.frombuffer(b" ".join([*words, b""]), np.uint8).astype(np.uint32)
    size = np.fromiter(map(len, words), np.int64, len(words)) + 1
    inside = np.arange(len(x)) - np.repeat(np.cumsum(size) - size, size)
    context, grams = np.zeros(len(x), np.uint32), np.empty((SPELL_BYTES + 1, len(x)), np.uint32)
    for n in range(SPELL_BYTES + 1):
        if n:
            # Words are told from their middles, so what stands before a word is a byte 0.
            context = (context + np.where(inside >= n, np.roll(x, n), 0) + np.uint32(1)) * np.uint32(0x9E3779B1)
        grams[n] = np.uint32(n << 24) | context >> np.uint32(16) << np.uint32(8) | x
    return grams, size


class Spelling:
    """Predicts each byte of a word from the bytes before it.

    A context's counts are completed by the prediction of the next shorter one.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        order = np.argsort(grams)
        self.grams, self.n = grams[order], counts[order]
        self.contexts, of = np.unique(self.grams >> np.uint32(8), return_inverse=True)
        self.total = np.bincount(of, self.n, len(self.contexts))

    def bits(self, words: list[bytes]) -> np.ndarray:
        """Bits that it takes to spell each word."""
        grams, size = grams_of(words)
        chance = np.full(grams.shape[1], 1 / 256)
        for gram in grams:
            chance = (_looked_up(gram, self.grams, self.n) + BACKING * chance) / (_looked_up(gram >> np.uint32(8), self.contexts, self.total) + BACKING)
        return np.add.reduceat(-np.log2(chance), np.cumsum(size) - size)


def _looked_up(wanted: np.ndarray, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def codes_of(hashes: np.ndarray) -> np.ndarray:
    """Codes of words, from the low bits of their hashes."""
    return (hashes & np.uint64((1 << CODE_BITS) - 1)).astype(np.int64)


def learn_corpus(texts: DataFrame) -> tuple[Spelling, np.ndarray]:
    """Learn from every text how words are spelled, and how often each code occurs.

    The driver gets one count for every code, and for every hash of a context and
    a byte behind it: at most 2^24 for each length, of which text uses few.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = Counter()
            for text in batch["text"]:
                words.update(words_of(text))
            words[END] = len(batch)
            grams, size = grams_of(list(words))
            seen, n = np.unique(grams, return_counts=True)
            codes = np.bincount(codes_of(word_hashes(list(words))), np.fromiter(words.values(), np.int64, len(words)))
            used = np.flatnonzero(codes)
            yield pd.DataFrame({"gram": np.append(seen.astype(np.int64), -1 - used), "n": np.append(n, codes[used]).astype(np.int64)})

    sums = texts.mapInPandas(counted, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    grams, codes = sums[sums["gram"] >= 0], sums[sums["gram"] < 0]
    counts = np.bincount(-1 - codes["gram"].to_numpy(np.int64), codes["n"], 1 << CODE_BITS)
    return Spelling(grams["gram"].to_numpy(np.uint32), grams["n"].to_numpy(np.float64)), counts


def context_keys(texts: list[list[bytes]], key_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Keys of all words, keys of all words before with the codes that follow them, the codes, and the words.

    Ends are words, too.  A key keeps the upper ``key_bits`` bits of a word's hash;
    in the second kind the lowest hold the code, so codes after a word are neighbours.
    """
    flat = [word for words in texts for word in (*words, END)]
    hashes = word_hashes(flat)
    codes = codes_of(hashes)
    before = np.roll(hashes, 1) >> np.uint64(64 - key_bits + CODE_BITS)  # a text begins after an end
    return hashes >> np.uint64(64 - key_bits), before << np.uint64(CODE_BITS) | codes.astype(np.uint64), codes, flat


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in ascending order, and the place of every key among them."""
    codes, different = pd.factorize(keys)
    order = np.argsort(different)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return different[order], rank[codes]


def _packed(keys: np.ndarray) -> bytes:
    """Ascending keys as differences, bytes of equal rank together, which compress well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def packed_path(path: np.ndarray) -> bytes:
    """Counts of codes that agree in the first 0, 1, 2 and so on bits, as a first count and shares.

    Shares are rounded to one of ``SHARES`` steps, but never to none or all, and
    those of both ways at a bit still add up to one.
    """
    with np.errstate(divide="ignore", invalid="ignore"):
        exact = np.where(path[:-1] > 0, path[1:] / path[:-1], 0)
    # Rounding halves to even would favour neither way: SHARES is even, so one half is a step.
    steps = np.where((exact == 0) | (exact == 1), exact * SHARES, np.clip(np.rint(exact * SHARES), 1, SHARES - 1))
    return zlib.compress(path[0].astype(np.uint32).tobytes() + steps.astype(np.uint8).tobytes(), 1)


def unpacked_path(data: bytes) -> np.ndarray:
    data = zlib.decompress(data)
    n = len(data) // (4 + CODE_BITS)
    first, steps = np.frombuffer(data, np.uint32, n), np.frombuffer(data, np.uint8, offset=4 * n).reshape(CODE_BITS, n)
    return np.cumprod(np.concatenate([first[None], steps / np.float32(SHARES)]), axis=0, dtype=np.float32)


def context_counts(rows: DataFrame, key_bits: int, range_bits: int) -> DataFrame:
    """Counts over all texts learned from, for every context that occurs in a block of texts.

    A row holds the answers for one block and one range of keys, in the order of
    the keys: how often each word occurs (``word``), and for each word before and code
    (``pair``) what share of the codes after that word goes the same way at each bit
    (see ``packed_path``).  ``distinct`` adds up to the number of different words learned.
    """
    kinds = ("word", "pair")

    def asked(block: pd.DataFrame) -> pd.DataFrame:
        texts = [words_of(t) for t in block["text"]]
        learned = np.repeat(block["learned"].to_numpy(np.float64), [len(t) + 1 for t in texts])
        out = {}
        for kind, keys in zip(kinds, context_keys(texts, key_bits)):
            keys, place = _ranked(keys)
            n = np.bincount(place, learned).astype(np.uint32)
            ranges, first = np.unique(keys >> np.uint64(key_bits - range_bits), return_index=True)
            for r, i, j in zip(ranges.tolist(), first, [*first[1:], len(keys)]):
                out.setdefault(r, {"range": r, "block": block["block"].iloc[0], "word": b"", "word_n": b"", "pair": b"", "pair_n": b""})
                out[r] |= {kind: _packed(keys[i:j]), f"{kind}_n": n[i:j].tobytes()}
        return pd.DataFrame(list(out.values()))

    def summed(asked: pd.DataFrame) -> pd.DataFrame:
        found = asked[["block", "range"]].copy()
        for kind in kinds:
            parts = [_unpacked(k) for k in asked[kind]]
            keys, place = _ranked(np.concatenate(parts))
            n = np.bincount(place, np.concatenate([np.frombuffer(c, np.uint32) for c in asked[f"{kind}_n"]]), len(keys)).astype(np.uint32)
            if kind == "word":
                answers = lambda at: n[at].tobytes()
                found["distinct"] = [int((n > 0).sum())] + [0] * (len(found) - 1)
            else:
                path = np.empty((CODE_BITS + 1, len(keys)), np.uint32)
                for shared in range(CODE_BITS + 1):
                    same = np.cumsum(np.diff(keys >> np.uint64(CODE_BITS - shared), prepend=keys[:1]) != 0)
                    path[shared] = np.bincount(same, n)[same] if len(keys) else 0
                answers = lambda at: packed_path(path[:, at])
            places = np.split(place, np.cumsum([len(p) for p in parts])[:-1])
            found[kind] = [answers(at) for at in places]
        return found

    # Grouped just as for scoring, so that Spark shuffles the texts once for both.
    requests = rows.groupBy("block").applyInPandas(
        asked, "range long, block long, word binary, word_n binary, pair binary, pair_n binary"
    )
    return requests.groupBy("range").applyInPandas(summed, "block long, range long, distinct long, word binary, pair binary")


class Coder:
    """Adds up the bits of words: is it known, which code has it, which word of that code is it.

    Every bit is predicted by several contexts, whose log odds are summed by weight.
    """

    def __init__(self, codes: np.ndarray):
        # All beginnings of codes, as a binary heap: the node of a beginning is 1 and its bits.
        nodes = np.concatenate([[0], *[codes.reshape(1 << bits, -1).sum(axis=1) for bits in range(CODE_BITS + 1)]])
        chance = (nodes + 0.4) / (nodes[np.arange(len(nodes)) // 2] + 0.8)
        self.chance = chance.astype(np.float32)
        self.odds = np.log(chance / np.maximum(1 - chance, 1e-9)).astype(np.float32)

    def bits(self, text: np.ndarray, place: np.ndarray, code: np.ndarray, path: np.ndarray, known: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """Bits of each text, given its words' codes.

        ``text`` and ``place`` tell where a word stands, ``path`` counts the codes after the
        word before, and ``rest`` is what a word costs once its code (or that it is new) is known.
        Weights follow each text after every stretch of words; stretches grow as it goes on.
        """
        texts = int(text.max()) + 1
        weights = np.tile(np.array(START, np.float32), (texts * GATES, 1))
        history = np.zeros(texts * len(self.chance), np.float32)
        new, seen, cost = np.zeros(texts), np.zeros(texts), np.bincount(text, rest, texts)
        stretch = np.sqrt(place / REFINE).astype(np.int64)
        order = np.argsort(stretch, kind="stable")
        bounds = np.append(np.flatnonzero(np.diff(stretch[order], prepend=-1)), len(order))
        for i, j in zip(bounds, bounds[1:]):
            at = order[i:j]
            of = text[at]
            chance = (new[of] + 5 * NEW_WORDS) / (seen[of] + 5)
            cost += np.bincount(of, -np.log2(np.where(known[at], 1 - chance, chance)), texts)
            new += np.bincount(of, ~known[at], texts)
            seen += np.bincount(of, minlength=texts)

            at = at[known[at]]
            of, own, ways = text[at], code[at], path[:, at]
            cell = of * GATES + np.minimum(np.log2(ways[0] + 1), GATES - 1).astype(np.int64)
            w, slope = weights[cell].T.copy(), np.zeros((PREDICTORS, len(at)), np.float32)
            start, right = of * len(self.chance), np.ones(len(at))
            so_far = history[start + 1]
            for bit in range(CODE_BITS):
                node = (1 << bit + 1) | own >> CODE_BITS - bit - 1
                corpus, here = self.chance[node], history[start + node]
                # Odds of two ways are those of their counts, each with its share of the corpus's.
                before, after = ways[bit + 1] + np.float32(BACKING_WORD) * corpus, here + np.float32(BACKING_TEXT) * corpus
                odds = (
                    self.odds[node],
                    np.log(before / np.maximum(ways[bit] + np.float32(BACKING_WORD) - before, np.float32(1e-5))),
                    np.log(after / np.maximum(so_far + np.float32(BACKING_TEXT) - after, np.float32(1e-5))),
                )
                chance = 1 / (1 + np.exp(-np.clip(w[0] * odds[0] + w[1] * odds[1] + w[2] * odds[2], -15, 15)))
                right *= chance
                for k in range(PREDICTORS):
                    slope[k] += (1 - chance) * odds[k]
                so_far = here
            cost += np.bincount(of, -np.log2(right), texts)
            n = np.bincount(cell, minlength=len(weights))[:, None] * CODE_BITS
            weights += STEP * np.stack([np.bincount(cell, s, len(weights)) for s in slope], axis=1) / (n + CAUTION)
            for bit in range(CODE_BITS + 1):
                np.add.at(history, start + (1 << bit | own >> CODE_BITS - bit), np.float32(1))
        return cost


SCORES = "key long, other_key long, n_tokens long, n_known long, logs double, n_bytes long, bits double, distinct long"


def score_blocks(rows: DataFrame, counts: DataFrame, spelling: Spelling, codes: np.ndarray, key_bits: int) -> DataFrame:
    """Score every text of every block; a row without ``key`` carries the block's ``distinct``."""
    held = rows.sparkSession.sparkContext.broadcast((spelling, codes))

    def scored(block: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        spelling, codes = held.value
        coder, counts = Coder(codes), counts.sort_values("range")
        texts = [words_of(t) for t in block["text"]]
        size = np.array([len(t) + 1 for t in texts])
        words, pairs, code, flat = context_keys(texts, key_bits)
        different, place = _ranked(words)
        n = np.frombuffer(b"".join(counts["word"]), np.uint32)[place]
        path = np.concatenate([unpacked_path(p) for p in counts["pair"]], axis=1)
        path_at = _ranked(pairs)[1]

        known = n > 0
        rest = np.zeros(len(flat))
        rest[known] = np.log2(codes[code[known]] / n[known])
        if not known.all():
            unknown = np.flatnonzero(~known)
            once, again = np.unique(place[unknown], return_inverse=True)
            example = np.zeros(len(different), np.int64)
            example[place[unknown]] = unknown
            rest[unknown] = spelling.bits([flat[i] for i in example[once]])[again]

        ends = np.cumsum(size)
        bits = []
        for i in range(0, len(texts), SIDE_BY_SIDE):
            some = slice(ends[i] - size[i], ends[min(i + SIDE_BY_SIDE, len(texts)) - 1])
            own = size[i : i + SIDE_BY_SIDE]
            of = np.repeat(np.arange(len(own)), own)
            within = np.arange(len(of)) - np.repeat(np.cumsum(own) - own, own)
            bits.append(coder.bits(of, within, code[some], path[:, path_at[some]], known[some], rest[some]))
        found = block[["key", "other_key"]].astype("Int64").assign(
            n_tokens=size,
            n_known=np.add.reduceat(known, ends - size, dtype=np.int64),
            logs=np.add.reduceat(np.log10(n + 0.5), ends - size),
            n_bytes=[sum(map(len, t)) + len(t) for t in texts],
            bits=np.concatenate(bits),
            distinct=0,
        )
        last = pd.DataFrame({"key": [None], "distinct": [int(counts["distinct"].sum())]}).astype({"key": "Int64"})
        return pd.concat([found, last]).astype({c: "Int64" for c in ("n_tokens", "n_known", "n_bytes", "other_key")})

    return rows.groupBy("block").cogroup(counts.groupBy("block")).applyInPandas(scored, SCORES)


def score_documents(docs: DataFrame, learned_from: Column) -> DataFrame:
    """Score all texts with a model of those that ``learned_from`` selects.

    Returns ``row`` (all columns of ``docs`` but the text), ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` (a unigram model of words with half a count
    added to each) and ``score``, both log10 probabilities of the text's words
    and its end, and ``n_bytes``, these words' length with single spaces.  A
    null text counts as empty, which is an end mark alone.  Without any text
    to learn from, all words are unknown.

    A word is a row of bits: whether it is known, and its code.  Each bit is
    predicted from counts of the whole corpus, of what follows the word before, and
    of the text so far; their log odds are summed by weights that follow the text.
    Texts meet the counts of their contexts in blocks, dealt out by content, so
    neither counts nor texts are held whole anywhere.
    """
    text, learned = text_bytes(docs["text"]), F.coalesce(learned_from, F.lit(False))
    keys = {"key": F.xxhash64(*docs.columns), "other_key": F.xxhash64(F.lit(1), *docs.columns)}
    rows = docs.select(text.alias("text"), learned.alias("learned"), *[k.alias(name) for name, k in keys.items()])
    n_bytes = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = n_bytes // BLOCK_BYTES + 1
    # Keys are long enough to tell contexts apart in a corpus of this size.
    key_bits = min(24 + n_bytes.bit_length(), 64)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("key", "other_key"), F.lit(blocks)))
    spelling, codes = learn_corpus(rows.where("learned").select("text"))
    total = int(codes.sum())
    counts = context_counts(rows, key_bits, blocks.bit_length() + 1)
    scores = stored(score_blocks(rows, counts, spelling, codes, key_bits), "scores")

    distinct = scores.where("key is null").agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]
    share = math.log10(total + 0.5 * (distinct + 1))
    # Rows that are equal in all columns have equal keys, and one score.
    once = scores.where("key is not null").dropDuplicates(["key", "other_key"])
    # Texts stay out of this join, which would shuffle them a second time.
    row = F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("row")
    return docs.select(row, *[k.alias(name) for name, k in keys.items()]).join(once, list(keys)).select(
        "row",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * share).alias("base_score"),
        (F.col("bits") * -math.log10(2)).alias("score"),
        "n_bytes",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learned outside the held-out fold."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = doc_fold(F.col("doc_id")) == 1
    scored = score_documents(docs.withColumn("held_out", held_out), ~F.col("held_out"))
    bits = (F.col("score") / -math.log10(2) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte")
    return scored.select("row.doc_id", "row.held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", bits)
