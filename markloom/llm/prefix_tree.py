"""The tree of shared conversation openings, with totals for every subtree.

Conversations that start with the same turns share a path from the root; training
on each shared turn once saves its tokens.  A node is named by the smallest
conversation that runs through it and by its depth.

Totals over subtrees come from a centroid decomposition, so the work does not
depend on how deep or how lopsided the tree is.  In every component of the tree,
the centroid is the deepest node whose subtree holds more than half of the
component's turns.  The subtree's totals are added to all nodes between the
centroid and the component's top; then the centroid is taken out, and what hangs
below and above it falls into components of at most half the turns.  All large
components are split at once, and those small enough for a task are summed there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markloom.llm.common import MAX_BROADCAST, look_up, prepare
from markloom.operators.extract import sized_broadcast

# Turns of a conversation that one task orders; ids that one row lists.
CHUNK = 1024
# Nodes that one task sums up.
TASK_NODES = 50_000
# A node with more conversations than this is looked up by broadcast.
CROWD = 10_000

_NODE = ["node_conv", "depth"]


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """(conv, depth, turns, k1, k2, bytes): each turn with a 128-bit key of the conversation up to it.

    ``turns`` counts the conversation's turns and ``bytes`` those of the text.  The
    key combines hashes of (depth, role, text), so a conversation is ordered and
    hashed in chunks and may be longer than a task can hold.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv"), F.col("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / CHUNK), F.lit(-(2**62))).alias("chunk"),
    ).filter("conv is not null")
    within = Window.partitionBy("conv", "chunk")
    ordered = rows.select(
        "conv", "chunk", F.octet_length("text").cast("long").alias("bytes"),
        F.row_number().over(within.orderBy(F.asc_nulls_first("turn"), "role", "text")).alias("place"),
        *[F.xxhash64(F.lit(i), "role", "text").alias(f"t{i}") for i in (1, 2)],
    ).checkpoint(eager=True)

    def before(sums: DataFrame, column, name: str):
        earlier = Window.partitionBy("conv").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(column(name).over(earlier), F.lit(0)).alias(f"before_{name}")

    sizes = ordered.groupBy("conv", "chunk").agg(F.count("*").alias("n"))
    sizes = sizes.select("conv", "chunk", before(sizes, F.sum, "n"), F.sum("n").over(Window.partitionBy("conv")).alias("turns"))
    placed = ordered.join(sizes, ["conv", "chunk"]).withColumn("depth", F.col("place") + F.col("before_n"))
    placed = placed.select("conv", "chunk", "depth", "turns", "bytes", *[F.xxhash64("depth", f"t{i}").alias(f"h{i}") for i in (1, 2)])
    so_far = within.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keyed = placed.select("*", *[F.bit_xor(f"h{i}").over(so_far).alias(f"x{i}") for i in (1, 2)])
    ends = placed.groupBy("conv", "chunk").agg(*[F.bit_xor(f"h{i}").alias(f"h{i}") for i in (1, 2)])
    ends = ends.select("conv", "chunk", *[before(ends, F.bit_xor, f"h{i}") for i in (1, 2)])
    return keyed.join(ends, ["conv", "chunk"]).select(
        "conv", "depth", "turns", "bytes", *[F.col(f"x{i}").bitwiseXOR(F.col(f"before_h{i}")).alias(f"k{i}") for i in (1, 2)]
    )


def _steps(prefixes: DataFrame, root: int) -> DataFrame:
    """Each turn with its node, the node's parent and the node's counts: (conv, depth, turns, node_conv, parent_conv, ...)."""
    nodes = prefixes.groupBy("k1", "k2").agg(
        F.min("conv").alias("node_conv"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"),
        F.sum(F.col("turns") - F.col("depth") + 1).alias("weight"),
    ).checkpoint(eager=True)
    named = look_up(prefixes.drop("bytes"), nodes, ["k1", "k2"], F.col("n_convs") > CROWD, "conv")
    named = named.select("conv", "depth", "turns", "found.*").checkpoint(eager=True)
    above = named.select("conv", (F.col("depth") + 1).alias("depth"), F.col("node_conv").alias("parent_conv"))
    return named.join(above, ["conv", "depth"], "left").withColumn(
        "parent_conv", F.when(F.col("depth") == 1, F.lit(root)).otherwise(F.col("parent_conv"))
    )


def _hash_ends(ends: DataFrame) -> DataFrame:
    """(node_conv, depth, ends_sha256): SHA-256 of the ids of the conversations that end at a node, in order."""
    listed = ends.groupBy(*_NODE, F.floor(F.col("conv") / CHUNK).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for conv, depth, ids in zip(*(batch.column(c).to_pylist() for c in (*_NODE, "ids"))):
                if (conv, depth) == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv, depth), hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*_NODE, "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, digest.hexdigest())], [*_NODE, "ends_sha256"])

    return listed.repartition(*_NODE).sortWithinPartitions(*_NODE, "part").mapInArrow(
        run, "node_conv long, depth long, ends_sha256 string"
    )


def _sum_components(components: DataFrame) -> DataFrame:
    """Add the values below each node of its component, deepest nodes first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, below = None, {}
        for batch in batches:
            done = []
            columns = ("top_conv", "top_depth", *_NODE, "parent_conv", "leaves", "saved", "more_leaves", "more_saved")
            for t_conv, t_depth, conv, depth, parent, leaves, saved, more_leaves, more_saved in zip(
                *(batch.column(c).to_pylist() for c in columns)
            ):
                if (t_conv, t_depth) != top:
                    top, below = (t_conv, t_depth), {}
                more = below.pop((conv, depth), (0, 0))
                leaves, saved = leaves + more[0], saved + more[1]
                so_far = below.get((parent, depth - 1), (0, 0))
                below[parent, depth - 1] = (so_far[0] + leaves, so_far[1] + saved)
                done.append((conv, depth, leaves + more_leaves, saved + more_saved))
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*_NODE, "n_leaves", "saved_tokens"])

    return components.repartition("top_conv", "top_depth").sortWithinPartitions(
        "top_conv", "top_depth", F.desc("depth")
    ).mapInArrow(run, "node_conv long, depth long, n_leaves long, saved_tokens long")


def subtree_totals(nodes: DataFrame, steps: DataFrame, task_nodes: int = TASK_NODES) -> DataFrame:
    """(node_conv, depth, n_leaves, saved_tokens): ``leaves`` and ``saved`` summed over each node's subtree.

    ``nodes`` has them beside node_conv, depth, parent_conv and ``weight``, the
    turns of all conversations in the subtree; ``steps`` gives the node of each
    turn.  Components of more than ``task_nodes`` nodes are split at their centroid.
    """
    top = ["top_conv", "top_depth"]
    root = nodes.agg(F.min_by("node_conv", "depth")).first()[0]
    zero = F.lit(0).cast("long")
    state = nodes.withColumns({
        "top_conv": F.lit(root).cast("long"), "top_depth": zero, "more_leaves": zero, "more_saved": zero,
    })
    finished = []
    while True:
        large = state.groupBy(*top).agg(F.count("*").alias("n"), F.max("weight").alias("total")).filter(
            F.col("n") > task_nodes
        ).drop("n").checkpoint(eager=True)
        if large.isEmpty():
            break
        finished.append(_sum_components(state.join(sized_broadcast(large, MAX_BROADCAST), top, "left_anti")))
        active = state.join(sized_broadcast(large, MAX_BROADCAST), top)
        # The nodes with more than half of the turns form the path from the top to the centroid.
        on_path = 2 * F.col("weight") > F.col("total")
        centroids = active.filter(on_path).groupBy(*top).agg(
            F.max(F.struct("depth", "node_conv", "weight")).alias("centroid")
        ).checkpoint(eager=True)
        active = active.join(sized_broadcast(centroids, MAX_BROADCAST), top)
        branch = steps.select(
            F.col("conv").alias("node_conv"), F.col("depth").alias("branch_depth"),
            F.col("node_conv").alias("branch_conv"), F.col("parent_conv").alias("branch_parent"),
        )
        deeper = F.col("depth") > F.col("centroid.depth")
        active = active.withColumn("branch_depth", F.when(deeper, F.col("centroid.depth") + 1)).join(
            branch, ["node_conv", "branch_depth"], "left"
        )
        is_centroid = (F.col("depth") == F.col("centroid.depth")) & (F.col("node_conv") == F.col("centroid.node_conv"))
        below = F.coalesce(F.col("branch_parent") == F.col("centroid.node_conv"), F.lit(False))
        active = active.select(
            "*", is_centroid.alias("is_centroid"), below.alias("below"), (on_path & ~is_centroid).alias("above")
        ).checkpoint(eager=True)
        sums = active.filter("below or is_centroid").groupBy(*top).agg(
            F.sum("leaves").alias("sum_leaves"), F.sum("saved").alias("sum_saved")
        ).checkpoint(eager=True)
        active = active.join(sized_broadcast(sums, MAX_BROADCAST), top)
        finished.append(active.filter("is_centroid").select(
            *_NODE, (F.col("more_leaves") + F.col("sum_leaves")).alias("n_leaves"),
            (F.col("more_saved") + F.col("sum_saved")).alias("saved_tokens"),
        ))
        state = active.filter("not is_centroid").select(
            F.when(F.col("below"), F.col("branch_conv")).otherwise(F.col("top_conv")).alias("top_conv"),
            F.when(F.col("below"), F.col("branch_depth")).otherwise(F.col("top_depth")).alias("top_depth"),
            *_NODE, "parent_conv", "leaves", "saved",
            (F.col("weight") - F.when(F.col("above"), F.col("centroid.weight")).otherwise(0)).alias("weight"),
            *[(F.col(f"more_{v}") + F.when(F.col("above"), F.col(f"sum_{v}")).otherwise(0)).alias(f"more_{v}")
              for v in ("leaves", "saved")],
        )
    totals = _sum_components(state)
    for part in finished:
        totals = totals.union(part)
    return totals


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, task_nodes: int = TASK_NODES) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, nulls first, equal ones by role and text; a null
    role or text is empty, and repeated rows are turns of their own.
    ``conversations`` (conv_id) may name further conversations, which have no
    turns.  Rows without a conv_id and other columns are ignored.  Returns, as
    longs unless said otherwise:

    - conv_id, depth: the node's name, its smallest conversation and its length in turns
    - parent_conv_id: the parent's conv_id, null for the root, which has depth 0
    - n_convs: conversations that start with it
    - n_children, n_leaves: nodes one turn longer, and childless nodes in its subtree
    - saved_tokens: over its subtree, bytes of each last text times the conversations that repeat it
    - ends_sha256 (string): of the ids of the conversations that end here, ascending and comma-joined

    Without any conversation there is no root and no row.
    """
    prepare(turns.sparkSession)
    prefixes = turn_prefixes(turns).checkpoint(eager=True)
    members = prefixes.filter("depth = 1").select("conv")
    if conversations is not None:
        members = members.union(conversations.select(F.col("conv_id").cast("long"))).dropna().distinct()
    first, n_members = members.agg(F.min("conv"), F.count("*")).first()
    steps = _steps(prefixes, first or 0).checkpoint(eager=True)
    nodes = steps.filter("conv = node_conv").select(*_NODE, "parent_conv", "n_convs", "bytes", "weight")
    weight = steps.count() + n_members
    root = turns.sparkSession.createDataFrame(
        [(first, 0, None, n_members, 0, weight)] if n_members else [],
        "node_conv long, depth long, parent_conv long, n_convs long, bytes long, weight long",
    )
    nodes = nodes.union(root)
    children = nodes.filter("depth > 0").groupBy(F.col("parent_conv").alias("node_conv"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children")
    )
    nodes = nodes.join(children, _NODE, "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)),
        "leaves": F.col("n_children").isNull().cast("long"),
        "saved": (F.col("n_convs") - 1) * F.col("bytes"),
    }).checkpoint(eager=True)
    silent = members.join(prefixes.filter("depth = 1"), "conv", "left_anti").select(
        F.lit(first).cast("long").alias("node_conv"), F.lit(0).cast("long").alias("depth"), "conv"
    )
    ends = _hash_ends(steps.filter("depth = turns").select(*_NODE, "conv").union(silent))
    totals = subtree_totals(nodes.select(*_NODE, "parent_conv", "weight", "leaves", "saved"), steps, task_nodes)
    return nodes.join(totals, _NODE).join(ends, _NODE, "left").select(
        F.col("node_conv").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id"), "n_convs",
        F.col("n_children").cast("long").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
