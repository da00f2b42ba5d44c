"""A Merkle manifest of a document table: one root digest, and a proof for every row.

Rows are the leaves. Those of a group (a source) form a tree in the order of their ids, and the groups' roots
form one more tree in the order of their names. In every tree ``FANOUT`` neighbours are hashed into their parent
until one node is left. Whoever holds the root can check a row with its proof, the siblings on its way up.

Trees are cut into superblocks of ``FANOUT ** HEIGHT`` leaves. Each is first folded into its top node, and the tops are
treated as leaves of the tree above, until one node is left. Going down again, the nodes of a superblock meet
the one outer node above them in a cogroup, which finishes the reduction inside, joins the
siblings inside and outside, and folds the leaves up to the root. So no task ever holds more than one
superblock, however large a group is, and nothing is gathered on the driver.

Defined results for odd input: null values have a digest of their own, differing from that of any text; rows without
a group form the first one; rows with one id are leaves of their own in the order of their digests;
an empty table gives no rows; further columns are not part of a leaf, whatever their names.
"""

from __future__ import annotations

import string
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.llm.tables import stored

FANOUT = 16
# Levels of a superblock, which thus has up to 4096 leaves.
HEIGHT = 3
# A tree is named by two columns without nulls, which sort the null group first.
TREE = ["named", "name"]


def row_digest(columns: list[str]) -> Column:
    """SHA-256 over the columns: ``-`` for null, else the UTF-8 length, a colon and the value as text."""
    parts = []
    for c in columns:
        value = F.col(f"`{c}`").cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _joined_digest(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def fold_levels(nodes: list[str], n: int, height: int) -> list[list[str]]:
    """The levels above some neighbouring ``nodes`` of a tree with ``n`` nodes, themselves first.

    A superblock of a larger tree always climbs ``height`` levels, so that all tops are on one level.
    """
    levels = [nodes]
    while len(levels) <= height if n > FANOUT**height else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_joined_digest(below[i : i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return levels


def sibling_paths(levels: list[list[str]], outer: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """Per node of the lowest level, the siblings before and after it on every level up to the root."""
    paths = [outer]
    for level in reversed(levels[:-1]):
        below = []
        for i in range(len(level)):
            run = i - i % FANOUT
            own = "".join(level[run:i]), "".join(level[i + 1 : run + FANOUT])
            below.append([own, *paths[i // FANOUT]])
        paths = below
    return paths


def fold_up(node: str, path: list[tuple[str, str]]) -> str:
    """The root that a node and its siblings lead to."""
    for before, after in path:
        node = _joined_digest([before, node, after])
    return node


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's place ``pos`` in its tree and the tree's size ``n``.

    Rows are dealt out by ranges of the whole order, so a tree of any size is spread over many tasks.
    """
    dealt = rows.repartitionByRange(*TREE, *order).withColumn("part", F.spark_partition_id())
    dealt = stored(dealt, "ordered-leaves")
    sizes = dealt.groupBy(*TREE, "part").agg(F.count("*").alias("size"))
    tree = Window.partitionBy(*TREE)
    sizes = sizes.withColumn("n", F.sum("size").over(tree)).withColumn("first", F.sum("size").over(tree.orderBy("part")) - F.col("size"))
    place = F.row_number().over(Window.partitionBy(*TREE, "part").orderBy(*order))
    numbered = dealt.withColumn("place", place).join(sizes, [*TREE, "part"])
    return numbered.withColumn("pos", F.col("first") + F.col("place") - 1).drop("part", "place", "size", "first")


def _block(height: int) -> Column:
    return F.floor(F.col("pos") / FANOUT**height).cast("long").alias("block")


def _tops(nodes: DataFrame, height: int) -> DataFrame:
    """The top node of every superblock, numbered like its superblock."""

    def fold(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        n = int(rows["n"].iloc[0])
        top = fold_levels(rows.sort_values("pos")["node"].tolist(), n, height)[-1][0]
        return pd.DataFrame({"named": [key[0]], "name": [key[1]], "pos": [key[2]], "n": [-(-n // FANOUT**height)], "node": [top]})

    narrow = nodes.select(*TREE, "pos", "n", "node")
    return narrow.groupBy(*TREE, _block(height)).applyInPandas(fold, "named boolean, name string, pos long, n long, node string")


def _climb(leaves: DataFrame, height: int) -> list[DataFrame]:
    """``leaves`` and the levels of superblock tops above them; each tree has one node in the last."""
    levels = [leaves, stored(_tops(leaves, height), "merkle-tops")]
    while levels[-1].where("n > 1").limit(1).count():
        levels.append(stored(_tops(levels[-1], height), "merkle-tops"))
    return levels


def _descend(nodes: DataFrame, outer: DataFrame, height: int) -> DataFrame:
    """The siblings on the way from each of the ``nodes`` to the root, given those of their superblocks."""

    def extend(key: tuple, rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows, top = rows.sort_values("pos"), above.iloc[0]
        levels = fold_levels(rows["node"].tolist(), int(rows["n"].iloc[0]), height)
        paths = sibling_paths(levels, list(zip(top["before"], top["after"], strict=True)))
        out = rows[[*TREE, "pos"]].copy()
        out["before"] = [[b for b, _ in path] for path in paths]
        out["after"] = [[a for _, a in path] for path in paths]
        out["subroot"], out["root"] = top["subroot"], top["root"]
        return out

    return _cogrouped(nodes.select(*TREE, "pos", "n", "node"), outer, height).applyInPandas(extend, outer.schema)


def _cogrouped(nodes: DataFrame, outer: DataFrame, height: int):
    return nodes.groupBy(*TREE, _block(height)).cogroup(outer.groupBy(*TREE, "pos"))


def _outer_nodes(tops: DataFrame, height: int) -> DataFrame:
    """For the root of every group its siblings on the way to the common root, and both roots."""
    groups = tops.select(F.lit(True).alias("named"), F.lit("").alias("name"), F.struct(*TREE).alias("of"), "node")
    groups = stored(_numbered(groups, ["of"]), "merkle-groups")
    levels = _climb(groups, height)
    none = F.array().cast("array<string>")
    paths = levels[-1].select(*TREE, "pos", none.alias("before"), none.alias("after"), F.lit("").alias("subroot"), F.col("node").alias("root"))
    for nodes in reversed(levels[:-1]):
        paths = _descend(nodes, paths, height)
    placed = paths.select("pos", "before", "after", "root").join(groups.select("pos", "of", F.col("node").alias("subroot")), "pos")
    return placed.select("of.*", F.lit(0).cast("long").alias("pos"), "before", "after", "subroot", "root")


def merkle_manifest(
    rows: DataFrame, id_col: str, group_col: str, digest: Column, presented: Column | None = None, height: int = HEIGHT
) -> DataFrame:
    """Per row: ``id_col``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified``.

    ``digest`` makes a row's leaf. ``presented`` is the digest of the row as someone else holds it, by default the same:
    it is folded with the row's siblings, and ``verified`` tells whether that gives the root.
    """
    group = F.col(f"`{group_col}`").cast("string")
    leaves = rows.select(
        group.isNotNull().alias("named"), F.coalesce(group, F.lit("")).alias("name"), F.col(f"`{id_col}`").alias("id"),
        digest.alias("node"), (digest if presented is None else presented).alias("presented"),
    )
    leaves = stored(_numbered(leaves, ["id", "node", "presented"]), "merkle-leaves")
    levels = _climb(leaves, height)
    outer = stored(_outer_nodes(levels[-1], height), "merkle-outer")
    for nodes in reversed(levels[1:-1]):
        outer = _descend(nodes, outer, height)

    def prove(key: tuple, rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows, top = rows.sort_values("pos"), above.iloc[0]
        levels = fold_levels(rows["node"].tolist(), int(rows["n"].iloc[0]), height)
        paths = sibling_paths(levels, list(zip(top["before"], top["after"], strict=True)))
        folded = [fold_up(node, path) for node, path in zip(rows["presented"], paths, strict=True)]
        out = pd.DataFrame({"id": rows["id"].array, "leaf": rows["node"].array, "subroot": top["subroot"], "root": top["root"]})
        out["proof_sha256"] = [_joined_digest([x for pair in path for x in pair]) for path in paths]
        out["folded_root"] = folded
        out["verified"] = out["folded_root"] == top["root"]
        return out

    kind = leaves.schema["id"].dataType.simpleString()
    schema = f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _cogrouped(leaves, outer, height).applyInPandas(prove, schema).withColumnRenamed("id", id_col)


def tamper_report(docs: DataFrame, height: int = HEIGHT) -> DataFrame:
    """The manifest of a document table, checked against a copy in which a fifth of the texts lost their capitals."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    lowered = docs.select(*columns, F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, changed).alias("changed"))
    digest, tampered = row_digest(columns), row_digest([*columns[:-1], "changed"])
    return merkle_manifest(lowered, "doc_id", "source", digest, F.when(F.col("changed").isNull(), digest).otherwise(tampered), height)
