"""A hash tree over the rows of a table, with a proof for every row.

Rows are leaves. In each group (one language, say) they are ordered by id, and
every ``WIDTH`` neighbouring nodes have one parent until a single node is
left, the root of the group. Group roots, in the order of their names, have a
common root in the same way.

Spark works on superblocks of ``WIDTH ** HEIGHT`` neighbouring nodes. On the
way up each superblock is reduced to its top, and the tops are the nodes of the
next, far smaller table. On the way down the nodes of a superblock meet the
siblings above it in one cogroup, which completes every path, joins the proof
and folds the row's present digest up to the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstat.session import settled

WIDTH, HEIGHT = 8, 4
# The way from a node to the root: text of its siblings on the left and on the right, and the way from its parent.
Path = tuple[str, str, "Path"] | None


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row in hexadecimal: each value as ``<bytes>:<value>``, and ``-`` for a null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def runs(nodes: list[str]) -> list[list[str]]:
    return [nodes[i : i + WIDTH] for i in range(0, len(nodes), WIDTH)]


def levels(nodes: list[str], total: int, height: int) -> list[list[str]]:
    """The nodes of a superblock and up to ``height`` levels above them; ``total`` is the number of nodes in the group."""
    out = [nodes]
    while total > 1 and len(out) <= height:
        out.append([digest("".join(run)) for run in runs(out[-1])])
        total = -(-total // WIDTH)
    return out


def paths(nodes: list[str], total: int, height: int, above: Path) -> list[Path]:
    """The way of each node of a superblock to the root, given that of its top."""
    out = [above]
    for row in reversed(levels(nodes, total, height)[:-1]):
        out = [("".join(run[:i]), "".join(run[i + 1 :]), up) for run, up in zip(runs(row), out, strict=True) for i in range(len(run))]
    return out


def fold(node: str, path: Path, known: dict) -> str:
    """The root that follows from a node and its siblings; nodes on a way seen before are looked up."""
    if path is None:
        return node
    key = node, id(path)
    if key not in known:
        known[key] = fold(digest(path[0] + node + path[1]), path[2], known)
    return known[key]


def _sides(path: Path) -> Iterator[tuple[str, str]]:
    while path:
        yield path[:2]
        path = path[2]


def _path(outer: pd.DataFrame) -> Path:
    path = None
    for left, right in zip(reversed(outer["left"][0]), reversed(outer["right"][0]), strict=True):
        path = left, right, path
    return path


def _top(height: int):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        total, blocks = int(block["total"].iloc[0]), WIDTH**height
        top = levels(block["node"].tolist(), total, height)[-1]
        return pd.DataFrame({"key": block["key"].iloc[:1], "pos": block["pos"].iloc[:1] // blocks, "total": -(-total // blocks), "node": top})

    return run


def _inner(height: int):
    def run(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        ways = paths(block["node"].tolist(), int(block["total"].iloc[0]), height, _path(outer))
        left, right = ([[side[i] for side in _sides(p)] for p in ways] for i in (0, 1))
        return block[["key", "pos"]].assign(left=left, right=right, subroot=outer["subroot"][0], root=outer["root"][0])

    return run


def _proofs(height: int):
    def run(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        known: dict = {}
        ways = paths(block["node"].tolist(), int(block["total"].iloc[0]), height, _path(outer))
        return block[["id"]].assign(
            leaf=block["node"],
            subroot=outer["subroot"][0],
            root=outer["root"][0],
            proof_sha256=[digest("".join(left + right for left, right in _sides(p))) for p in ways],
            folded_root=[fold(node, p, known) for node, p in zip(block["found"], ways, strict=True)],
        )

    return run


PLACE = "key string, pos long, left array<string>, right array<string>, subroot string, root string"


def _placed(rows: DataFrame) -> DataFrame:
    """Rows (key, id, node, ...) with ``pos``, their number within the key in the order of id and node, and ``total``, the rows of the key."""
    order = "key", "id", "node"
    ranges = settled(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))
    ranges = ranges.withColumn("range", F.shiftright("at", 33))
    firsts = ranges.groupBy("key", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    of_key = Window.partitionBy("key")
    before = F.sum("n").over(of_key.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    firsts = firsts.select("key", "range", "first", before.alias("before"), F.sum("n").over(of_key).alias("total"))
    return ranges.join(firsts, ["key", "range"]).withColumn("pos", F.col("at") - F.col("first") + F.col("before")).drop("range", "at", "first", "before")


def _blocks(nodes: DataFrame, height: int):
    return nodes.groupBy("key", F.expr(f"pos div {WIDTH**height}"))


def _climb(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The node tables from the given one up to that with a single node for each key."""
    tables = [nodes]
    while (tables[-1].agg(F.max("total")).first()[0] or 0) > 1:
        tables.append(settled(_blocks(tables[-1].select("key", "pos", "total", "node"), height).applyInPandas(_top(height), "key string, pos long, total long, node string")))
    return tables


def _descend(tables: list[DataFrame], outer: DataFrame, height: int) -> DataFrame:
    """The ways to the root from all nodes of the lowest of these tables, given those from the nodes above the highest."""
    for nodes in reversed(tables):
        outer = settled(_blocks(nodes.select("key", "pos", "total", "node"), height).cogroup(outer.groupBy("key", "pos")).applyInPandas(_inner(height), PLACE))
    return outer


def verify(docs: DataFrame, columns: list[str], found: dict[str, Column], ident: str = "doc_id", group: str = "lang", height: int = HEIGHT) -> DataFrame:
    """One row per document: its leaf, the roots above it, a digest of its proof, and whether its present content has that proof.

    The tree is built over ``columns`` as they are in ``docs``; ``found`` has
    the columns whose content is another one now. ``folded_root`` follows from
    the row as found and the recorded siblings, and ``verified`` tells whether
    it is the ``root``. Nulls are values of their own: rows without a group
    come first, as do those without an id. Rows with the same id are ordered by
    their digest, and exact repeats are leaves of their own. Columns that are
    not named take no part. An empty table has no root and no rows.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    now = row_digest(*[found.get(c, F.col(c)) for c in columns])
    leaves = settled(docs.select(name.alias("key"), F.col(ident).alias("id"), row_digest(*map(F.col, columns)).alias("node"), now.alias("found")))
    leaves = settled(_placed(leaves))
    in_groups = _climb(leaves, height)
    tops = settled(_placed(in_groups[-1].select(F.lit("").alias("key"), F.col("key").alias("id"), "node")))
    over_groups = _climb(tops, height)
    none = F.array().cast("array<string>")
    outer = over_groups[-1].select("key", "pos", none.alias("left"), none.alias("right"), F.lit("").alias("subroot"), F.col("node").alias("root"))
    outer = _descend(over_groups[:-1], outer, height).drop("key", "subroot").join(tops.select("pos", F.col("id").alias("key"), F.col("node").alias("subroot")), "pos")
    outer = outer.select("key", F.lit(0).cast("long").alias("pos"), "left", "right", "subroot", "root")
    outer = _descend(in_groups[1:-1], outer, height)
    id_type = leaves.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    proofs = _blocks(leaves.select("key", "pos", "total", "node", "id", "found"), height).cogroup(outer.groupBy("key", "pos")).applyInPandas(_proofs(height), schema)
    return proofs.withColumnRenamed("id", ident).withColumn("verified", F.col("folded_root") == F.col("root"))
