"""Merkle manifests of tables: one digest for a whole data set, and proofs that a row belongs to it.

Every row is a leaf. The leaves of a group stand in the order of their key and are hashed in runs of eight, the
resulting nodes likewise, until one is left: the group's root. The groups' roots are joined to the root of the data set
in the same way. Whoever keeps that one digest can check any single row with a few siblings' digests.

Nodes are labelled with the interval of leaf ranks that they cover, so no node refers to another. A node's
parent is the one of the next level whose interval contains its own: the two meet in a join on the interval's
bucket, which deals every level evenly, however large one group is. What the parent's interval has beyond the node's
own are the siblings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.llm.common import small_side, stored

FAN_OUT = 8


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the values in lower-case hex: each as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def ranked(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Stored ``rows`` with the interval ``[lo, hi)`` of each one's rank in its ``tree``, and the tree's ``size``.

    Ranges of the order, and not trees, are dealt to the tasks, and equal rows are told apart by a number: so
    neither a large tree nor a row repeated many times ends in one task.
    """
    rows = stored(rows.withColumn("_copy", F.monotonically_increasing_id()), f"{name}-rows")
    keys = [F.col(c).asc_nulls_first() for c in ("tree", *order, "_copy")]
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(rows.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys)
                    .withColumn("_place", F.monotonically_increasing_id()), name)
    # The number's upper bits are the task's, and the lower ones count its rows.
    task = F.shiftright("_place", 33)
    slices = placed.groupBy("tree", task.alias("_task")).agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"))
    tree = Window.partitionBy("tree")
    before = F.sum("_rows").over(tree.orderBy("_task")) - F.col("_rows")
    slices = stored(slices.select("tree", "_task", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("size")),
                    f"{name}-slices")
    lo = F.col("_place") + F.col("_shift")
    return (placed.withColumn("_task", task).join(small_side(slices), ["tree", "_task"])
            .withColumns({"lo": lo, "hi": lo + 1}).drop("_copy", "_place", "_task", "_shift"))


def bucket(level: int) -> Column:
    """The number of the interval of this level that a node lies in."""
    return F.floor(F.col("lo") / FAN_OUT**level)


def grown(leaves: DataFrame, name: str) -> tuple[list[DataFrame], DataFrame]:
    """The levels above the leaves, each node with its ``children``, and every tree's top ``(tree, digest)``."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, nodes = [], leaves
    tops = leaves.where("size = 1").select("tree", "digest")
    while FAN_OUT**len(levels) < largest:
        level = len(levels) + 1
        child = F.struct("lo", *[c for c in nodes.columns if c not in ("tree", "size", "lo", "children")])
        parents = (nodes.where(F.col("size") > FAN_OUT**(level - 1)).groupBy("tree", "size", bucket(level).alias("_bucket"))
                   .agg(F.sort_array(F.collect_list(child)).alias("children")))
        nodes = stored(parents.select("tree", "size", F.col("children")[0]["lo"].alias("lo"), F.element_at("children", -1)["hi"].alias("hi"),
                                      F.sha2(F.array_join("children.digest", ""), 256).alias("digest"), "children"), f"{name}-{level}")
        levels.append(nodes)
        tops = tops.unionByName(nodes.where(F.col("size") <= FAN_OUT**level).select("tree", "digest"))
    return levels, tops


def siblings(children: Column, lo: Column, hi: Column) -> Column:
    """The digests of the parent's children outside the interval: those before it and those after."""
    def joined(nodes: Column) -> Column:
        return F.array_join(F.transform(nodes, lambda c: c["digest"]), "")

    return F.struct(joined(F.filter(children, lambda c: c["hi"] <= lo)).alias("left"),
                    joined(F.filter(children, lambda c: c["lo"] >= hi)).alias("right"))


def with_proofs(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Adds ``proof``, each leaf's siblings level by level, and the columns of ``tops``.

    ``tops`` has one row for each tree, with the ``proof`` of its top node.
    """
    known = [c for c in tops.columns if c not in ("tree", "proof")]
    above = None
    for level in range(len(levels), 0, -1):
        nodes = levels[level - 1]
        reached = nodes.where(F.col("size") <= FAN_OUT**level).join(tops, "tree")
        if above is not None:
            parents = above.select(F.col("tree").alias("_tree"), bucket(level + 1).alias("_bucket"), F.col("lo").alias("_lo"), F.col("hi").alias("_hi"),
                                   F.col("children").alias("_children"), F.col("proof").alias("_proof"), *known)
            inside = ((F.col("tree") == F.col("_tree")) & (bucket(level + 1) == F.col("_bucket"))
                      & (F.col("lo") >= F.col("_lo")) & (F.col("hi") <= F.col("_hi")))
            proof = F.concat(F.array(siblings(F.col("_children"), F.col("lo"), F.col("hi"))), F.col("_proof"))
            lower = nodes.where(F.col("size") > FAN_OUT**level).join(parents, inside)
            reached = reached.unionByName(lower.select(*nodes.columns, proof.alias("proof"), *known))
        above = reached
    single = leaves.where("size = 1").join(tops, "tree").drop("size", "lo", "hi")
    if above is None:
        return single
    # The lowest nodes hold the leaves themselves.
    leaf = above.select("tree", "children", "proof", *known, F.explode("children").alias("_leaf"))
    payload = [c for c in leaves.columns if c not in ("tree", "size", "lo", "hi")]
    proof = F.concat(F.array(siblings(F.col("children"), F.col("_leaf.lo"), F.col("_leaf.hi"))), F.col("proof"))
    return leaf.select("tree", *[F.col(f"_leaf.{c}").alias(c) for c in payload], proof.alias("proof"), *known).unionByName(single)


def folded(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to with the siblings of its proof."""
    return F.aggregate(proof, digest, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def prove_rows(rows: DataFrame, columns: Sequence[str], key: str, group: str,
               received: Mapping[str, str] | None = None) -> DataFrame:
    """One row for each row of a table: its digest, its proof, and whether its copy is unchanged.

    ``columns`` are hashed, in this order. ``received`` maps some of them to columns that hold the values of a copy
    to be checked; the rest is taken as received unchanged. Returns ``key``, ``leaf`` (the row's digest), ``subroot``
    (its group's root), ``root``, ``proof`` (the digests left and right of its node at each level, from the bottom),
    ``folded_root`` (what the copy leads to) and ``verified`` (that this is the root).

    Groups are in the order of their UTF-8 bytes, and rows without a group come first. Within a group, rows are in the order of
    their keys, null first, and those with equal keys in the order of their digests. Repeated rows are leaves of
    their own with equal digests. An empty table gives no rows. Other columns are ignored.
    """
    copy = [F.col((received or {}).get(c, c)) for c in columns]
    tree = F.coalesce(F.concat(F.lit("-"), F.hex(F.col(group).cast("string"))), F.lit(""))
    digests = rows.select(tree.alias("tree"), F.col(key).alias("key"), row_digest([F.col(c) for c in columns]).alias("digest"),
                          row_digest(copy).alias("received"))
    leaves = ranked(digests, ["key", "digest"], "manifest-leaves")
    levels, tops = grown(leaves, "manifest-level")

    groups = ranked(tops.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["group"], "manifest-groups")
    upper, whole = grown(groups, "manifest-upper")
    whole = whole.select("tree", F.col("digest").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("proof"))
    subroots = with_proofs(groups, upper, whole).select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")

    proven = with_proofs(leaves, levels, stored(subroots, "manifest-subroots"))
    found = proven.withColumn("folded_root", folded(F.col("received"), F.col("proof")))
    return found.select(F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "proof", "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
