"""Conversations as a trie of common beginnings, with totals of every subtree.

A node stands for the turns that some conversations begin with; the root has none.
Its id is its smallest conversation and its depth. Beginnings are told apart by 128
bits: the hashes of each turn and its place, joined by exclusive or, which a running
window adds up.

Subtree totals come from parallel tree contraction. Each round takes away all leaves,
whose sums go to their parents (rake), and then nodes with a single child, whose sums
the child carries along (compress). Of two neighbours in a chain only one goes at a
time: the one whose depth has a bit that the other's lacks, a different bit in each
round, so that a chain halves and rounds grow with the logarithm of its length. At
the end the rounds are undone in reverse, and every contracted node gets its total
from the child that outlived it. All steps are joins and grouped sums of short rows;
a node with very many children or conversations costs partial sums, not one task.

Null roles and texts count as empty. Turns are ordered by their number, null first;
turns with equal numbers follow each other in an order that their content fixes.
Rows with a null conversation id are left out. Other columns are not read. Without
conversations there is no node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.ordered import EMPTY_SHA256, ordered_digests
from carelake.session import checkpointed

NODE, PARENT, PREFIX = ["conv_id", "depth"], ["up_id", "up_depth"], ["depth", "a", "b"]
SUMS = ("leaves", "tokens")


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b) of every beginning of every conversation, from depth 0;
    `up_a` and `up_b` of the one before, `chars` of its last text, and whether it
    `ends` the conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    short = turns.where("conv_id is not null").select("conv_id", "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), role, text).alias("y"), F.length(text).alias("chars"))
    roots = conversations.where("conv_id is not null").select("conv_id").distinct()
    ordered = Window.partitionBy("conv_id").orderBy("depth")
    numbered = short.withColumn("depth", F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "x", "y")).cast("long"))
    numbered = numbered.unionByName(roots.withColumn("depth", F.lit(0).cast("long")), allowMissingColumns=True)
    of_turn = {c: F.when(F.col("depth") > 0, F.xxhash64(F.lit(c), "depth", "x", "y")).otherwise(0) for c in ("a", "b")}
    so_far = {c: F.bit_xor(value).over(ordered) for c, value in of_turn.items()}
    return numbered.select(
        *NODE,
        *(value.alias(c) for c, value in so_far.items()),
        *(value.bitwiseXOR(of_turn[c]).alias(f"up_{c}") for c, value in so_far.items()),
        F.coalesce("chars", F.lit(0)).cast("long").alias("chars"),
        F.lead("depth").over(ordered).isNull().alias("ends"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node of the trie of `turns` (conv_id, turn, role, text), for all
    `conversations` (conv_id), with turns or without: `conv_id`, its smallest
    conversation; `depth`; `parent_conv_id`; `n_convs` that begin with it; `n_children`;
    `n_leaves` below it; `saved_tokens`, the characters that its subtree stores once
    instead of once per conversation; and `ends_sha256`, a digest of the ids of the
    conversations that end with it, in ascending order with commas between."""
    begun = prefixes(turns, conversations)
    unique = begun.groupBy(*PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *(F.min(c).alias(c) for c in ("chars", "up_a", "up_b"))
    )
    unique = checkpointed(unique)
    above = unique.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("up_id"))
    linked = unique.join(above, ["depth", "up_a", "up_b"], "left").withColumn("up_depth", F.col("depth") - 1)
    children = linked.groupBy(F.col("up_id").alias("conv_id"), F.col("up_depth").alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = checkpointed(linked.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    ends = ordered_digests(begun.where("ends").withColumn("id", F.col("conv_id").cast("string")), PREFIX, ["conv_id"], "id", ",").drop("spelled")
    totals = subtree_totals(
        nodes.select(*NODE, *PARENT, "n_children", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("tokens"))
    )
    return nodes.join(ends, PREFIX, "left").join(totals, NODE).select(
        *NODE,
        F.col("up_id").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        F.col("leaves").alias("n_leaves"),
        F.col("tokens").alias("saved_tokens"),
        F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"),
    )


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """(conv_id, depth, leaves, tokens) of every node, summed over its subtree. `nodes`
    have those columns of their own, their parent (up_id, up_depth) and `n_children`."""
    bits = max(1, (nodes.agg(F.max("depth")).first()[0] or 0).bit_length())
    active = nodes.withColumns({f"carried_{c}": F.lit(0).cast("long") for c in SUMS})
    done: list[tuple[DataFrame, DataFrame]] = []
    while True:
        leaves = active.where("n_children = 0").select(*NODE, *SUMS)
        contracted = checkpointed(_contracted(active, len(done) % bits))
        done.append((leaves, contracted.where("via_depth is not null")))
        active = contracted.where("not goes").drop("goes", "via_id", "via_depth", *(f"via_{c}" for c in SUMS))
        if active.isEmpty():
            break
    totals = done.pop()[0]
    for leaves, chained in reversed(done):
        outlived = chained.select(F.col("via_id").alias("of_id"), F.col("via_depth").alias("of_depth"), *NODE, *(f"via_{c}" for c in SUMS)).join(totals, NODE)
        resolved = outlived.select(F.col("of_id").alias("conv_id"), F.col("of_depth").alias("depth"), *((F.col(f"via_{c}") + F.col(c)).alias(c) for c in SUMS))
        totals = checkpointed(totals.unionByName(resolved).unionByName(leaves))
    return totals


def _contracted(active: DataFrame, bit: int) -> DataFrame:
    """The nodes left after their leaves are raked. Those that `goes` marks are
    compressed into their child, which takes their place under their parent; the child
    holds as `via_` what its total lacks of that of the node it replaced."""
    raked = active.where("n_children = 0").groupBy(*(F.col(p).alias(n) for n, p in zip(NODE, PARENT))).agg(
        F.count(F.lit(1)).alias("raked"), *(F.sum(F.col(c) + F.col(f"carried_{c}")).alias(f"raked_{c}") for c in SUMS)
    )
    inner = active.where("n_children > 0").join(raked, NODE, "left").select(
        *NODE,
        *PARENT,
        (F.col("n_children") - F.coalesce("raked", F.lit(0))).alias("n_children"),
        *((F.col(c) + F.coalesce(f"raked_{c}", F.lit(0))).alias(c) for c in SUMS),
        *(f"carried_{c}" for c in SUMS),
    )
    goes = (F.col("n_children") == 1) & (F.col("depth") > 0) & _has(bit, "depth") & ~_has(bit, "up_depth")
    inner = inner.withColumn("goes", goes)
    replaced = inner.where("goes").select(
        F.col("conv_id").alias("up_id"),
        F.col("depth").alias("up_depth"),
        F.col("up_id").alias("new_id"),
        F.col("up_depth").alias("new_depth"),
        *(F.col(c).alias(f"own_{c}") for c in SUMS),
        *(F.col(f"carried_{c}").alias(f"further_{c}") for c in SUMS),
    )
    joined = inner.join(replaced, PARENT, "left")
    moves = F.col("new_depth").isNotNull()
    return joined.select(
        *NODE,
        *(F.when(moves, F.col(new)).otherwise(F.col(old)).alias(old) for new, old in (("new_id", "up_id"), ("new_depth", "up_depth"))),
        "n_children",
        *SUMS,
        *((F.col(f"carried_{c}") + F.coalesce(F.col(f"own_{c}") + F.col(f"further_{c}"), F.lit(0))).alias(f"carried_{c}") for c in SUMS),
        "goes",
        *(F.when(moves, F.col(p)).alias(v) for v, p in (("via_id", "up_id"), ("via_depth", "up_depth"))),
        *((F.col(f"own_{c}") + F.col(f"carried_{c}")).alias(f"via_{c}") for c in SUMS),
    )


def _has(bit: int, depth: str) -> Column:
    return F.shiftright(depth, bit).bitwiseAND(F.lit(1)) == 1
