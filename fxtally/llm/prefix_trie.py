"""A trie of the turns that conversations have in common at their start."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtally.llm.common import stored, word_count
from fxtally.llm.running import dealt_in_order, with_running

#: Turns that a container holds at most, its conversations counted in.
CONTAINER_TURNS = 100_000
#: Rows that a node shared by many conversations is spread over when it is looked up.
SALTS = 32
#: Conversation ids that are digested as one piece of text.
ID_BLOCK = 10_000

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Number the turns of every conversation and hash all turns up to each one.

    Texts are not moved, only their hashes.  Returns ``conv_id``, ``depth``,
    ``words`` of the turn, 128-bit hashes of the turns up to it (``a``, ``b``) and
    before it (``pa``, ``pb``), and ``left``, the number of turns behind it.
    Every conversation begins with depth 0, which stands for no turn.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("real"), "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), role, text).alias("y"), word_count(text).alias("words")
    )
    starts = rows.select("conv_id").union(conversations.select("conv_id")).where("conv_id is not null").distinct()
    rows = rows.unionByName(starts.withColumn("real", F.lit(0)), allowMissingColumns=True)
    order = ["real", "turn", "x", "y"]
    placed = with_running(dealt_in_order(rows, "conv_id", order, "turns"), "conv_id", order, "depth", F.sum, F.col("real"))
    # A turn's hash holds its place, so turns can be combined in any order.
    for name, turn in (("a", "x"), ("b", "y")):
        own = F.when(F.col("real") == 1, F.xxhash64("depth", turn)).otherwise(F.lit(0))
        placed = with_running(placed.withColumn(turn, own), "conv_id", order, name, F.bit_xor, F.col(turn))
        placed = placed.withColumn(f"p{name}", F.col(name).bitwiseXOR(F.col(turn)))
    ends = placed.groupBy("conv_id").agg(F.max("depth").alias("turns"))
    found = placed.join(ends, "conv_id").withColumn("left", F.col("turns") - F.col("depth"))
    return stored(found.select("conv_id", "depth", F.coalesce("words", F.lit(0)).alias("words"), "a", "b", "pa", "pb", "left"), "prefixes")


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of every container, from its conversations in the order of their turns.

    A conversation opens nodes for the turns that it does not share with the one
    before; a node is closed when a conversation leaves it.
    """
    nodes, open_, path, key = [], [], [], None

    def close(depth: int) -> None:
        while len(open_) > depth:
            node = open_.pop()
            least, n, leaves = min([*node["ends"][:1], *node["least"]]), node["n"] + len(node["ends"]), node["leaves"] or 1
            saved = node["saved"] + (n - 1) * node["words"]
            for child in node["children"]:
                nodes[child][2] = least
            ends = ",".join(map(str, node["ends"])).encode()
            top = (*key[3:], node["before"]) if not open_ else (None, None, None)
            nodes.append([least, node["depth"], key[2] if not open_ else None, n, len(node["children"]), leaves, saved, hashlib.sha256(ends).hexdigest(), *top])
            if open_:
                above = open_[-1]
                above["n"] += n
                above["leaves"] += leaves
                above["saved"] += saved
                above["least"].append(least)
                above["children"].append(len(nodes) - 1)

    def closed() -> pd.DataFrame:
        names = [c.split()[0] for c in NODE.split(", ")] + ["pa", "pb", "head_depth"]
        # Columns of objects keep all digits beside nulls.
        found = pd.DataFrame(nodes, columns=names, dtype=object).astype({c: "Int64" for c in names if c != "ends_sha256"})
        nodes.clear()
        return found

    for batch in batches:
        for conv_id, a, b, least, pa_, pb, depth, turns, words in batch.itertuples(index=False):
            turns = turns.tolist()
            if key is None or key[:2] != (a, b):
                if key is not None:
                    close(0)
                path, key = [], (a, b, least, pa_, pb)
                if len(nodes) > CONTAINER_TURNS:
                    yield closed()
            same = next((i for i, (x, y) in enumerate(zip(path, turns)) if x != y), min(len(path), len(turns)))
            close(same)
            for i in range(same, len(turns)):
                open_.append({"depth": depth + i + 1, "before": depth, "words": int(words[i]), "n": 0, "ends": [], "least": [], "leaves": 0, "saved": 0, "children": []})
            open_[-1]["ends"].append(conv_id)
            path = turns
    if key is not None:
        close(0)
    yield closed()


def _ends_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of all conversations that end at each node, in ascending order.

    Ids are joined into blocks of text first, so that the task that digests a
    node where very many conversations end reads few rows.
    """

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), ID_BLOCK):
                groups = batch.iloc[start : start + ID_BLOCK].groupby(["depth", "a", "b"], sort=False)["conv_id"]
                yield groups.agg(first="first", ids=lambda ids: ",".join(map(str, ids))).reset_index()

    def digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, digest = None, None
        for batch in batches:
            done = []
            for depth, a, b, _, ids in batch.itertuples(index=False):
                if key != (depth, a, b):
                    done += [] if key is None else [(*key, digest.hexdigest())]
                    key, digest = (depth, a, b), hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=["depth", "a", "b", "ends_sha256"])
        if key is not None:
            yield pd.DataFrame([(*key, digest.hexdigest())], columns=["depth", "a", "b", "ends_sha256"])

    order = ["depth", "a", "b", "conv_id"]
    blocks = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(joined, "depth long, a long, b long, first long, ids string")
    return blocks.repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "first").mapInPandas(digested, "depth long, a long, b long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """Every distinct start of a conversation, as a node of a trie.

    ``turns`` has ``conv_id`` (a number), ``turn``, ``role`` and ``text``; other
    columns are ignored.  ``conversations`` may list further ids (``conv_id``), as
    of conversations without turns.  A null role or text counts as empty, a null
    turn number comes first, and turns that share a number are ordered by a hash of
    their content.  Repeated rows are turns of their own.  Turns without a
    ``conv_id`` belong to no conversation.  Without conversations there are no nodes.

    Returns ``conv_id`` (the smallest that starts this way), ``depth`` (turns),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without
    children in the subtree), ``saved_tokens`` (words that need not be read again
    when the subtree's common turns are read once) and ``ends_sha256`` (digest of
    the ids of the conversations that end here).

    Conversations lie in containers under the nodes that they start with.  A
    container of over ``container_turns`` turns bursts: its node becomes a head,
    with a container for each next turn.  The others are sorted and swept into
    nodes, each by one task.  Heads are counted by Spark, however many
    conversations share them.
    """
    rows = turn_prefixes(turns, turns.select("conv_id") if conversations is None else conversations)
    key = ["depth", "a", "b"]
    sizes = rows.groupBy(*key).agg(
        F.sum(F.col("left") + 1).alias("turns"), F.count("*").alias("n_convs"), F.min("conv_id").alias("least"), *[F.first(c).alias(c) for c in ("words", "pa", "pb")]
    )
    heads = stored(sizes.where((F.col("turns") > container_turns) | (F.col("depth") == 0)).drop("turns"), "heads")

    # A head may be shared by most conversations, so its lookup is salted.
    salted = heads.select(*key, "least", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    found = stored(rows.withColumn("salt", F.pmod(F.xxhash64("conv_id"), F.lit(SALTS)).cast("int")).join(salted, [*key, "salt"], "left"), "burst")
    in_head = F.col("least").isNotNull()

    # What is left of a conversation below its last head goes to the container of its next turn.
    rest = found.groupBy("conv_id").agg(
        F.max(F.when(in_head, F.struct("depth", "least"))).alias("head"),
        F.min(F.when(~in_head, F.struct("depth", "a", "b", "pa", "pb"))).alias("next"),
        F.array_sort(F.collect_list(F.when(~in_head, F.struct("depth", "a", "words")))).alias("rest"),
    )
    suffixes = rest.where("next is not null").select(
        "conv_id", "next.a", "next.b", "head.least", "next.pa", "next.pb", "head.depth", F.col("rest.a").alias("turns"), F.col("rest.words").alias("words")
    )
    sorted_ = suffixes.repartition("a", "b").sortWithinPartitions("a", "b", "turns", "conv_id")
    swept = stored(sorted_.mapInPandas(_sweep, f"{NODE}, pa long, pb long, head_depth long"), "nodes")

    tops = swept.where("head_depth is not null").select("conv_id", F.col("head_depth").alias("depth"), F.col("pa").alias("a"), F.col("pb").alias("b"), "n_leaves", "saved_tokens")
    below = heads.where("depth > 0").select((F.col("depth") - 1).alias("depth"), F.col("pa").alias("a"), F.col("pb").alias("b"))
    children = tops.select(*key).union(below.select(*key)).groupBy(*key).agg(F.count("*").alias("n_children"))
    ends = _ends_digests(found.where(in_head & (F.col("left") == 0)))
    known = heads.join(children, key, "left").join(ends, key, "left").fillna({"n_children": 0, "ends_sha256": NO_ENDS})
    known = stored(known.withColumn("parent", F.col("depth") - 1), "heads")

    # Each node counts for its smallest conversation, which passes through all nodes above it.
    own = known.select(F.col("least").alias("conv_id"), "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    counts = own.unionByName(tops.select(*own.columns)).groupBy("conv_id", "depth").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    passed = found.where(in_head).join(counts, ["conv_id", "depth"], "left").select("conv_id", (-F.col("depth")).alias("up"), "a", "b", F.coalesce("n_leaves", F.lit(0)).alias("leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved"))
    summed = dealt_in_order(passed, "conv_id", ["up"], "subtrees")
    for name, value in (("n_leaves", "leaves"), ("saved_tokens", "saved")):
        summed = with_running(summed, "conv_id", ["up"], name, F.sum, F.col(value))
    subtrees = summed.groupBy((-F.col("up")).alias("depth"), "a", "b").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    parents = known.select(F.col("depth").alias("parent"), F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("least").alias("parent_conv_id"))
    whole = known.join(subtrees, key).join(parents, ["parent", "pa", "pb"], "left").withColumn("conv_id", F.col("least"))
    columns = [c.split()[0] for c in NODE.split(", ")]
    return whole.select(*columns).unionByName(swept.select(*columns))
