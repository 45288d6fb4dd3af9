"""The trie of all prefixes that conversations share.

Conversations may begin with turns of another one (their base) before their
own turns follow.  Such texts are never put together.  A sequence of turns is
identified by the product of its turns' 128-bit hashes, each salted with the
turn's depth; the product is xor, so the products of a base's head and of an
own suffix combine to that of the whole sequence, and each stored turn is
hashed once for every place it takes.

Sequences with equal products are one node.  To be certain, the stored turns
that the members of a node end with are compared in full; should any differ,
the whole is done again with other hashes.

Sums over subtrees double their reach with every step, so their number grows
with the logarithm of the longest conversation.

Defined results for odd rows: a null role or text counts as empty, a null turn
comes first, and turns with the same number are ordered by role and text; an
empty table gives an empty trie.  Other columns are left out.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.store import stored
from vitrine.llm.turns import joined_sha256, ordered_turns

BLOCK = 4096  # turns of a conversation that one window takes
HASH = ["a", "b"]


def xor(x: str | Column, y: str | Column) -> Column:
    return (F.col(x) if isinstance(x, str) else x).bitwiseXOR(F.col(y) if isinstance(y, str) else y)


def turn_hashes(depth: Column, seed: int) -> list[Column]:
    """A turn's 128-bit hash at a depth, as two columns."""
    return [F.xxhash64(F.lit(2 * seed + i), depth, "role", "text").alias(h) for i, h in enumerate(HASH)]


def running_products(rows: DataFrame) -> DataFrame:
    """Replace the hashes of turns by the products from a conversation's first row on.

    Adds ``before_a`` and ``before_b``, the products without the row's own
    hash.  Blocks of a long conversation are multiplied apart and then joined.
    """
    blocks = rows.withColumn("block", F.floor(F.col("depth") / BLOCK))
    within = Window.partitionBy("conv_id", "block").orderBy("depth")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = blocks.groupBy("conv_id", "block").agg(*[F.bit_xor(h).alias(h) for h in HASH])
    carried = totals.select(
        "conv_id", "block", *[F.coalesce(F.bit_xor(h).over(earlier), F.lit(0)).alias(f"carried_{h}") for h in HASH]
    )
    local = blocks.select("*", *[F.bit_xor(h).over(within).alias(f"local_{h}") for h in HASH])
    return local.join(carried, ["conv_id", "block"]).select(
        *[c for c in rows.columns if c not in HASH],
        *[xor(f"local_{h}", f"carried_{h}").alias(h) for h in HASH],
        *[xor(xor(f"local_{h}", f"carried_{h}"), h).alias(f"before_{h}") for h in HASH],
    )


def placed_turns(
    turns: DataFrame, base: Column, head: Column, max_head: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """One row per turn that a conversation has once its head is replaced.

    Columns: conv_id, depth, node and parent (products up to this turn and the
    one before), turn_id, n_bytes, and last (no turn follows).  Also returns
    one row per conversation with its ``length`` in turns.
    """
    columns = ["conv_id", F.col("position").alias("depth"), "turn_id", F.octet_length("text").alias("n_bytes")]
    heads = running_products(
        turns.where(F.col("position") <= max_head).select(*columns, *turn_hashes(F.col("position"), seed))
    )
    heads = stored(heads.withColumnRenamed("conv_id", "base_id"), "heads")
    lengths = turns.groupBy("conv_id").agg(F.max("position").alias("n_own"))
    n_head = F.least("head", F.coalesce("n_base", F.lit(0)))
    plans = (
        lengths.select("conv_id", "n_own", base.alias("base_id"), head.cast("long").alias("head"))
        .join(lengths.select(F.col("conv_id").alias("base_id"), F.col("n_own").alias("n_base")), "base_id", "left")
        .select("conv_id", "base_id", "head", n_head.alias("n_head"), (F.col("n_own") - F.col("head")).alias("n_suffix"))
        .withColumn("length", F.col("n_head") + F.greatest("n_suffix", F.lit(0)))
    )
    plans = stored(plans, "conversation-plans")
    from_base = plans.join(heads, "base_id").where(F.col("depth") <= F.col("n_head"))
    whole_head = heads.select("base_id", F.col("depth").alias("n_head"), *[F.col(h).alias(f"head_{h}") for h in HASH])
    joints = plans.where("n_suffix > 0").join(whole_head, ["base_id", "n_head"], "left")
    joints = joints.select(
        "conv_id", "head", "n_head", "length", *[F.coalesce(f"head_{h}", F.lit(0)).alias(f"head_{h}") for h in HASH]
    )
    depth = F.col("position") - F.col("head") + F.col("n_head")
    suffixes = (
        turns.join(joints, "conv_id")
        .where(F.col("position") > F.col("head"))
        .select(
            "conv_id", depth.alias("depth"), "turn_id", F.octet_length("text").alias("n_bytes"), "length",
            *[f"head_{h}" for h in HASH], *turn_hashes(depth, seed),
        )
    )
    suffixes = running_products(suffixes)
    suffixes = suffixes.select(
        "conv_id", "depth", "turn_id", "n_bytes", "length",
        *[xor(c, f"head_{h}").alias(c) for h in HASH for c in (h, f"before_{h}")],
    )
    placed = from_base.select(*suffixes.columns).unionByName(suffixes)
    return placed.select(
        "conv_id", "depth", F.struct(*HASH).alias("node"),
        F.struct(*[F.col(f"before_{h}").alias(h) for h in HASH]).alias("parent"),
        "turn_id", "n_bytes", (F.col("depth") == F.col("length")).alias("last"),
    ), plans


def any_node_mixed(members: DataFrame, nodes: DataFrame, turns: DataFrame) -> bool:
    """Whether members of some node end with different turns or parents."""
    if nodes.where(F.col("parent") != F.col("other_parent")).limit(1).count():
        return True
    unsure = nodes.where("turn_id != other_turn").select("depth", "node")
    ends = members.join(unsure, ["depth", "node"]).select("depth", "node", "turn_id").distinct()
    texts = ends.join(turns.select("turn_id", "role", "text"), "turn_id").groupBy("depth", "node", "role", "text").count()
    return bool(texts.groupBy("depth", "node").count().where("count > 1").limit(1).count())


def subtree_sums(nodes: DataFrame) -> DataFrame:
    """Replace ``leaves`` and ``saved`` of each node by their sums over its subtree.

    After step k a node has the sums of its descendants less than 2^k below
    it, and ``above`` names the conversation of its ancestor 2^k above.
    """
    reach = 1
    rest = [c for c in nodes.columns if c not in ("leaves", "saved")]
    state = nodes.select("*", F.when(F.col("depth") > 1, F.col("parent_conv_id")).alias("above"))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    while reach < deepest:
        below = (
            state.where("above is not null")
            .groupBy(F.col("above").alias("conv_id"), (F.col("depth") - reach).alias("depth"))
            .agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        )
        further = state.where(F.col("above").isNotNull()).select(
            F.col("conv_id").alias("above"), F.col("depth").alias("above_depth"), F.col("above").alias("further")
        )
        state = (
            state.join(below, ["conv_id", "depth"], "left")
            .withColumn("above_depth", F.col("depth") - reach)
            .join(further, ["above", "above_depth"], "left")
            .select(
                *rest,
                (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
                (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"),
                F.col("further").alias("above"),
            )
        )
        state = stored(state, "subtree-sums")
        reach *= 2
    return state.drop("above")


def ending_here(members: DataFrame, places: DataFrame, plans: DataFrame, smallest: int | None) -> DataFrame:
    """Per node (conv_id, depth), a digest of the conversations with no further turn."""
    ends = members.where("last").join(places, ["depth", "node"]).select("smallest", "depth", "conv_id")
    turnless = plans.where("length = 0").select(F.lit(smallest).cast("long").alias("smallest"), F.lit(0).alias("depth"), "conv_id")
    ids = ends.unionByName(turnless).withColumn("id_text", F.col("conv_id").cast("string"))
    digests = joined_sha256(ids, ["smallest", "depth"], "conv_id", "id_text", ",")
    return digests.withColumnRenamed("smallest", "conv_id")


def prefix_trie(conversations: DataFrame, base: Column, head: Column, max_head: int) -> DataFrame:
    """One row per distinct prefix of the conversations.

    A conversation starts with up to ``head`` turns of the conversation
    ``base`` and goes on with its own turns after its first ``head``.  Both are
    expressions of ``conv_id``; ``head`` is ``max_head`` at most.

    Returns conv_id (the smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens (bytes of the texts that members share,
    counted once less than there are members, over the subtree) and ends_sha256
    (of the ids of the conversations that end here).
    """
    turns = ordered_turns(conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]))
    turns = stored(turns, "placed-turns")
    for seed in count():
        members, plans = placed_turns(turns, base, head, max_head, seed)
        members = stored(members, "members")
        nodes = members.groupBy("depth", "node").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_bytes").alias("n_bytes"),
            F.min("parent").alias("parent"), F.max("parent").alias("other_parent"),
            F.min("turn_id").alias("turn_id"), F.max("turn_id").alias("other_turn"),
        )
        nodes = stored(nodes, "nodes")
        if not any_node_mixed(members, nodes, turns):
            break

    places = nodes.select("depth", "node", F.col("conv_id").alias("smallest"))
    totals = plans.agg(F.min("conv_id"), F.count("*")).first()
    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # The root has no row yet: its children may be a large part of all nodes.
    nodes = (
        nodes.join(children, ["depth", "node"], "left")
        .join(parents, ["depth", "parent"], "left")
        .select(
            "conv_id", "depth",
            F.coalesce("parent_conv_id", F.lit(totals[0]).cast("long")).alias("parent_conv_id"),
            "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.col("n_children").isNull().cast("long").alias("leaves"),
            ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"),
        )
    )
    nodes = stored(nodes, "linked-nodes")
    root = nodes.agg(
        F.lit(totals[0]).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), F.lit(totals[1]).cast("long").alias("n_convs"),
        F.count_if(F.col("depth") == 1).alias("n_children"),
        F.greatest(F.coalesce(F.sum("leaves"), F.lit(0)), F.lit(1)).alias("leaves"),
        F.coalesce(F.sum("saved"), F.lit(0)).alias("saved"),
    ).where(F.lit(totals[1] > 0))
    all_nodes = root.unionByName(subtree_sums(nodes))
    return all_nodes.join(ending_here(members, places, plans, totals[0]), ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
