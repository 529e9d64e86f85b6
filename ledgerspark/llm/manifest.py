"""A Merkle manifest of a dataset, with a proof for every row.

Rows are the leaves. Each source has a tree of its own: its leaves stand in order, and
every 16 neighbours become the digest of their concatenated digests until one is left,
the source's subroot. The subroots, in order of their sources, form the last tree,
whose top is the root. A proof lists, from a leaf upwards, the sibling digests on its
left and on its right; whoever holds a row and its proof can recompute the root.

Proofs are found by pointer jumping. Every inner node first knows its parent and its
siblings. A self-join then gives it what its ancestor knows, which doubles the distance
it sees, and appends the ancestor's siblings to its own; a tree of height h takes about
log2(h) joins. Leaves join last, as whole runs, so the long proofs are only copied for
the result and never shuffled per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.ranking import with_position
from ledgerspark.llm.rows import sized

FAN = 16
BROADCAST_PROOFS = 10_000  # at most about 1 kB for each level of the trees
STEP = "struct<left: string, right: string>"


def digest_of(*columns: Column) -> Column:
    """Lower-case hex SHA-256 of a row: each value as its UTF-8 length, a colon and the value; a null as a dash."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all siblings of a proof, level by level and left to right; of nothing if there are none."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def manifest(leaves: DataFrame, order: list[str]) -> DataFrame:
    """`leaves` with the columns subroot, root and proof: an array of (left, right) sibling digests.

    `leaves` has the columns source and leaf (a `digest_of` the row); others are kept.
    Sources stand by code point with the null source first, and a source's leaves by the
    columns `order`, nulls first, then by leaf. Rows that are equal in all of these may
    swap their places, which changes no digest. An only leaf is its source's subroot, and
    an only subroot is the root. An empty table gives an empty result.
    """
    own = [c for c in leaves.columns if c != "source"]
    keys = [F.col("source"), *[F.col(c) for c in order], F.col("leaf")]
    placed = with_position(leaves.checkpoint(), keys, name="_at")
    sources = placed.groupBy("source").agg(F.min("_at").alias("_first"), F.count("*").alias("_leaves"))
    sources = with_position(sources, [F.col("source")], name="_tree").withColumnRenamed("source", "_source")
    runs = (
        placed.join(sized(sources), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_at", F.col("_at") - F.col("_first"))
        .groupBy("_tree", "_leaves", F.expr(f"_at div {FAN}").alias("at"))
        .agg(F.first("source").alias("source"), F.sort_array(F.collect_list(F.struct("_at", *own))).alias("members"))
        .select(
            F.concat_ws("/", "_tree", F.lit(1), "at").alias("node"),
            F.col("_tree").alias("tree"),
            "at",
            F.ceil(F.col("_leaves") / FAN).alias("width"),
            F.when(F.col("_leaves") == 1, F.col("members")[0]["leaf"]).otherwise(_joined(F.col("members.leaf"))).alias("digest"),
            F.col("_leaves").alias("leaves"),
            "source",
            "members",
        )
        .checkpoint()
    )
    steps, tops = _climb(runs.select("node", "tree", "at", "width", "digest"), 1)
    subroots = tops.select(
        "node", F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("at"), F.lit(sources.count()).alias("width"), "digest"
    )
    last, root = _climb(subroots, 0)
    top = root.first()
    if top is None:
        return leaves.select("*", *[F.lit(None).cast(t).alias(c) for c, t in (("subroot", "string"), ("root", "string"), ("proof", f"array<{STEP}>"))])
    subroot = F.lit(None).cast("string").alias("subroot")
    steps = steps.select("*", subroot).union(last.join(subroots.select("node", F.col("digest").alias("subroot")), "node", "left"))
    proofs = _jumped(steps, top["node"])

    sibling = F.col("members.leaf")
    place = F.col("place")
    first = F.struct(
        F.array_join(F.slice(sibling, F.lit(1), place), "").alias("left"),
        F.array_join(F.slice(sibling, place + 2, F.lit(FAN)), "").alias("right"),
    )
    above = F.coalesce("path", F.array().cast(f"array<{STEP}>"))
    return (
        runs.join(proofs, "node", "left")
        .select("*", F.posexplode("members").alias("place", "row"))
        .select(
            *[F.col("source") if c == "source" else F.col(f"row.{c}") for c in leaves.columns],
            F.coalesce("subroot", F.lit(top["digest"])).alias("subroot"),
            F.lit(top["digest"]).alias("root"),
            F.when(F.col("leaves") == 1, above).otherwise(F.concat(F.array(first), above)).alias("proof"),
        )
    )


def _joined(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _climb(nodes: DataFrame, level: int) -> tuple[DataFrame, DataFrame]:
    """Build the levels above `nodes` (node, tree, at, width, digest), where a tree has `width` nodes.

    Returns every node's step to its parent, (node, up, path), and the top node of each tree.
    """
    steps = nodes.sparkSession.createDataFrame([], f"node string, up string, path array<{STEP}>")
    tops = nodes.where("width = 1")
    while not (nodes := nodes.where("width > 1")).isEmpty():
        level += 1
        parents = (
            nodes.groupBy("tree", F.expr(f"at div {FAN}").alias("at"), F.ceil(F.col("width") / FAN).alias("width"))
            .agg(F.sort_array(F.collect_list(F.struct("at", "node", "digest"))).alias("below"))
            .withColumn("digest", _joined(F.col("below.digest")))
            .withColumn("up", F.concat_ws("/", "tree", F.lit(level), "at"))
            .checkpoint()
        )
        siblings, place = F.col("below.digest"), F.col("place")
        left = F.array_join(F.slice(siblings, F.lit(1), place), "").alias("left")
        right = F.array_join(F.slice(siblings, place + 2, F.lit(FAN)), "").alias("right")
        below = parents.select("*", F.posexplode("below").alias("place", "child"))
        steps = steps.union(below.select("child.node", "up", F.array(F.struct(left, right))))
        nodes = parents.select(F.col("up").alias("node"), "tree", "at", "width", "digest")
        tops = tops.union(nodes.where("width = 1"))
    return steps, tops


def _jumped(steps: DataFrame, root: str) -> DataFrame:
    """(node, path, subroot) with the whole path to the root, from (node, up, path, subroot) with one step."""
    steps = steps.withColumn("up", F.when(F.col("up") != root, F.col("up"))).checkpoint()
    while not (waiting := steps.where("up is not null")).isEmpty():
        wanted = waiting.select(F.col("up").alias("node")).distinct()
        ancestors = steps.join(wanted, "node", "left_semi").toDF("_node", "_up", "_path", "_subroot")
        if wanted.count() <= BROADCAST_PROOFS:
            ancestors = F.broadcast(ancestors)
        further = waiting.join(ancestors, F.col("up") == F.col("_node")).select(
            "node", F.col("_up").alias("up"), F.concat("path", "_path").alias("path"), F.coalesce("subroot", "_subroot").alias("subroot")
        )
        steps = steps.where("up is null").union(further).checkpoint()
    return steps.drop("up")
