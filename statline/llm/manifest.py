"""A tree of digests over all documents, and what its root becomes when single documents change.

Every source has a tree of its own, whose leaves are its documents by id; the roots of the sources are the
leaves of one more tree. Three neighbouring nodes have one parent. The tree never changes: a changed document
makes a new version, which has copies of the leaf's ancestors only and shares all other nodes.

Aligned blocks of 3^7 nodes are one task's work, which climbs seven levels. Their roots are the nodes of the
next floor, and so on up to the root. On the way down each block learns which nodes stand beside its path to
the root, so versions that begin in a block go on above it without other blocks.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statline.llm.words import saved

#: Children of a node.
WIDTH = 3
#: The columns that a leaf covers.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")
#: A node: its tree, its place in its floor, how many nodes that floor has, and its digest.
NODE = "tree long, place long, nodes long, digest string"
#: The nodes beside a path, level by level: digests to the left and to the right, each joined.
BESIDE = "array<struct<before string, after string>>"
#: A node and what it needs to go on to the root.
PATH = f"{NODE}, subroot string, root string, beside {BESIDE}"


def leaf(*values: Column) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its text, or - for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def placed(rows: DataFrame, tree: list[str], order: list[str]) -> DataFrame:
    """Number the rows of each tree in order, from 0, and count them; no task holds a whole tree.

    Rows are dealt by ranges of the order, so a row's number is its number in its range and the size of all earlier ones.
    """
    ranged = saved(rows.repartitionByRange(*[F.col(c).asc_nulls_first() for c in tree + order]).withColumn("range", F.spark_partition_id()))
    sizes = ranged.groupBy("range", *tree).agg(F.count("*").alias("size"))
    whole = Window.partitionBy(*tree)
    sizes = sizes.select("range", *tree, (F.sum("size").over(whole.orderBy("range")) - F.col("size")).alias("earlier"), F.sum("size").over(whole).alias("nodes"))
    inside = F.row_number().over(Window.partitionBy("range", *tree).orderBy(*[F.col(c).asc_nulls_first() for c in order])) - 1
    left, right = ranged.withColumn("inside", inside).alias("l"), sizes.alias("r")
    same = F.lit(True)
    for c in ["range", *tree]:
        same &= F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}"))
    return left.join(right, same).select("l.*", (F.col("inside") + F.col("earlier")).alias("place"), "nodes").drop("range", "inside")


def _climb(group: pa.Table, levels: int) -> tuple[pa.Table, list[list[str]]]:
    """The nodes of a block in order, and the digests of each level above them, as many as their floor needs."""
    group = group.sort_by("place")
    climbed, nodes = [group["digest"].to_pylist()], group["nodes"][0].as_py()
    while nodes > 1 and len(climbed) <= levels:
        below, nodes = climbed[-1], -(-nodes // WIDTH)
        climbed.append([sha256("".join(below[i:i + WIDTH]).encode()).hexdigest() for i in range(0, len(below), WIDTH)])
    return group, climbed


def _root(levels: int):
    def run(group: pa.Table) -> pa.Table:
        group, climbed = _climb(group, levels)
        block = WIDTH ** levels
        place, nodes = group["place"][0].as_py() // block, -(-group["nodes"][0].as_py() // block)
        return pa.table({"tree": group["tree"][:1], "place": [place], "nodes": [nodes], "digest": climbed[-1]})
    return run


def _beside(levels: list[list[str]], place: int) -> list[dict[str, str]]:
    """What stands beside the path from a node to the root of its block."""
    path = []
    for level in levels[:-1]:
        first = place - place % WIDTH
        path.append({"before": "".join(level[first:place]), "after": "".join(level[place + 1:first + WIDTH])})
        place //= WIDTH
    return path


def version(digest: str, beside: list[dict[str, str]]) -> list[str]:
    """The nodes that a version has of its own: the changed leaf, its ancestors' copies and the new root."""
    copies = [digest]
    for level in beside:
        copies.append(sha256((level["before"] + copies[-1] + level["after"]).encode()).hexdigest())
    return copies


def _descend(levels: int):
    """Give each node of a block its path to the root, and each leaf that was found again its version."""
    def run(group: pa.Table, above: pa.Table) -> pa.Table:
        group, climbed = _climb(group, levels)
        beside = above["beside"][0].as_py()
        paths = [_beside(climbed, i) + beside for i in range(len(group))]
        out = {name: group[name] for name in group.column_names if name != "found"}
        out |= {name: pa.repeat(above[name][0], len(group)) for name in ("subroot", "root")}
        out["beside"] = pa.array(paths, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
        if "found" in group.column_names:
            found = group["found"].to_pylist()
            out["version"] = pa.array([None if new is None else version(new, path) for new, path in zip(found, paths)], pa.list_(pa.string()))
        return pa.table(out)
    return run


def _floors(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, their blocks' roots, the roots of these blocks, and so on, until each tree has one node."""
    floors, most = [nodes], nodes.agg(F.max("nodes")).first()[0] or 0
    while most > 1:
        block = F.floor(F.col("place") / WIDTH ** levels)
        floors.append(saved(floors[-1].select("tree", "place", "nodes", "digest").groupBy("tree", block).applyInArrow(_root(levels), NODE)))
        most = -(-most // WIDTH ** levels)
    return floors


def _down(nodes: DataFrame, above: DataFrame, levels: int, schema: str = PATH) -> DataFrame:
    """Hand the paths of the blocks' roots down to the nodes of the blocks."""
    block = F.floor(F.col("place") / WIDTH ** levels).alias("block")
    pairs = nodes.groupBy("tree", block).cogroup(above.select("tree", "place", "subroot", "root", "beside").groupBy("tree", F.col("place").alias("block")))
    return pairs.applyInArrow(_descend(levels), schema)


def manifest(documents: DataFrame, found: Column | None = None, columns: tuple[str, ...] = COVERED, id_column: str = "doc_id", source_column: str = "source", levels: int = 7) -> DataFrame:
    """Each document's leaf, the roots above it and its proof; and the version of the tree that the document as found later makes.

    ``found`` is the digest of a document as it was found later (see ``leaf``), or null for one that is not checked. Returns
    the id as ``doc_id``, ``leaf``, ``subroot`` (of its source), ``root``, ``beside`` (the nodes beside the path from leaf
    to root, which prove the leaf) and ``version`` (the nodes copied for what was found, from the leaf to the new root,
    which equals ``root`` if nothing changed). Each row of the input gives one row. Rows without an id come first in
    their source; rows that share an id are in the order of their digests. Null is a source of its own, and the first.
    An empty table gives no rows. ``levels`` says how many levels one task climbs: it holds 3^levels nodes.
    """
    found = F.lit(None).cast("string") if found is None else found
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), leaf(*[F.col(c) for c in columns]).alias("digest"), found.alias("found"))
    leaves = placed(saved(rows), ["source"], ["doc_id", "digest"])
    sources = saved(placed(leaves.select("source").distinct(), [], ["source"]).select(F.col("source").alias("name"), F.col("place").alias("tree"), F.col("nodes").alias("sources")))
    leaves = saved(leaves.join(sources, F.col("source").eqNullSafe(F.col("name"))).select("tree", "place", "nodes", "digest", "found", "doc_id"))

    lower = _floors(leaves, levels)
    # The roots of the sources are the leaves of the upper tree.
    tops = lower[-1].join(sources, "tree").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("sources").alias("nodes"), "digest")
    upper = _floors(saved(tops), levels)

    above = upper[-1].select("tree", "place", F.lit("").alias("subroot"), F.col("digest").alias("root"), F.array().cast(BESIDE).alias("beside"))
    for nodes in reversed(upper[:-1]):
        above = _down(nodes, above, levels)
    above = above.join(tops.select("place", F.col("digest").alias("top")), "place")
    above = above.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("top").alias("subroot"), "root", "beside")
    for nodes in reversed(lower[1:-1]):
        above = _down(nodes, above, levels)
    kind = documents.select(id_column).dtypes[0][1]
    proven = _down(leaves, above, levels, f"{PATH}, doc_id {kind}, version array<string>")
    return proven.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "beside", "version")
