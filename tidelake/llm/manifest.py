"""A Merkle tree over a dataset: one hash for the whole, and a short proof for every row.

Rows are leaves. Within a group, successive nodes form runs, and each run is hashed into its parent
until one node is left; the groups' nodes form a tree of their own in the same way, up to the root.

A parent keeps a copy of its running SHA-256 state from before each child's slot. To see which root
a changed row leads to, folding resumes the state of the row's slot with the new hash and the
siblings to its right only, then does the same one level up. Siblings to the left are never hashed again.

Nodes are numbered by range partitions and prefix sums. A task holds one block of the tree, so no
group is ever in one place, however large: each pass turns blocks into single nodes until one is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.llm.storage import new_folder, stored

#: Children of a parent.
FAN = 2


def row_hash(columns: Sequence[Column]) -> Column:
    """The SHA-256 of a row's values, each as its length in bytes, a colon and itself, or as ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


class Parent:
    """A hashed run of nodes. ``before[i]`` is the hash state from before child ``i``."""

    def __init__(self, children: Sequence[str]):
        self.children, self.before, state = children, [], hashlib.sha256()
        for child in children:
            self.before.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def fold(self, slot: int, digest: str) -> str:
        """This parent's hash with ``digest`` in place of the child in ``slot``."""
        state = self.before[slot].copy()
        state.update("".join([digest, *self.children[slot + 1:]]).encode())
        return state.hexdigest()


def levels_over(nodes: list[str], n_levels: int | None) -> list[list[Parent]]:
    """The parents over ``nodes``, level by level: ``n_levels`` of them, or up to a single node if None."""
    levels: list[list[Parent]] = []
    while len(nodes) > 1 if n_levels is None else len(levels) < n_levels:
        levels.append([Parent(nodes[i:i + FAN]) for i in range(0, len(nodes), FAN)])
        nodes = [p.digest for p in levels[-1]]
    return levels


def path_from(levels: list[list[Parent]], place: int) -> list[tuple[Parent, int]]:
    """The parents above the node at ``place``, nearest first, each with the slot it is reached from."""
    path = []
    for parents in levels:
        place, slot = divmod(place, FAN)
        path.append((parents[place], slot))
    return path


def _numbered(nodes: DataFrame, order: list[str], folder: str, name: str) -> DataFrame:
    """``nodes`` with ``place``, their number from 0 in their ``tree`` by ``order``, and the tree's ``size``."""
    ranged = nodes.repartitionByRange("tree", *order).withColumn("split", F.spark_partition_id())
    ranged = stored(ranged, folder, f"{name}-ranges")
    splits, tree = ranged.groupBy("tree", "split").count(), Window.partitionBy("tree")
    before = tree.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("tree", "split", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"), F.sum("count").over(tree).alias("size"))
    within = F.row_number().over(Window.partitionBy("tree", "split").orderBy(*order)) - 1
    numbered = ranged.withColumn("within", within).join(splits, ["tree", "split"])
    numbered = numbered.withColumn("place", F.col("base") + F.col("within")).drop("split", "base", "within")
    return stored(numbered, folder, f"{name}-numbered")


def _in_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with their ``block`` and the ``height`` of the tree over it, null where it holds a whole tree, up to one node."""
    width = FAN**levels
    return nodes.withColumns({"block": F.floor(F.col("place") / width), "height": F.when(F.col("size") > width, levels)})


def _block(table: pa.Table) -> tuple[pa.Table, list[list[Parent]]]:
    """A block's nodes in order, and the parents over them."""
    table = table.sort_by("place")
    return table, levels_over(table["node"].to_pylist(), table["height"][0].as_py())


def _block_node(table: pa.Table) -> pa.Table:
    table, levels = _block(table)
    first = table.slice(0, 1)
    node = levels[-1][0].digest if levels else first["node"][0].as_py()
    return pa.table({"tree": first["tree"], "place": first["block"], "size": first["size"], "node": pa.array([node], pa.string())})


def _passes(nodes: DataFrame, levels: int, folder: str, name: str) -> list[DataFrame]:
    """The numbered ``nodes``, the nodes of their blocks, the nodes of those nodes' blocks, and so on until each tree has one."""
    passes = [_in_blocks(nodes, levels)]
    while len(passes) == 1 or not passes[-1].where("size > 1").isEmpty():
        schema = f"tree {nodes.schema['tree'].dataType.simpleString()}, place long, size long, node string"
        up = passes[-1].groupBy("tree", "block").applyInArrow(_block_node, schema)
        up = stored(up.withColumn("size", F.ceil(F.col("size") / FAN**levels)), folder, f"{name}-{len(passes)}")
        passes.append(_in_blocks(up, levels))
    return passes


_STEPS = pa.list_(pa.struct([("slot", pa.int32()), ("children", pa.list_(pa.string()))]))
_STEPS_SQL = "array<struct<slot: int, children: array<string>>>"


def _pass_down(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The steps from each node of a block to the top of its tree: those in the block, then those of the block itself."""
    nodes, levels = _block(nodes)
    rest = above["path"][0].as_py()
    paths = [[{"slot": slot, "children": parent.children} for parent, slot in path_from(levels, i)] + rest for i in range(len(nodes))]
    over = pa.array([above["over"][0].as_py()] * len(nodes), _STEPS)
    return pa.table({"tree": nodes["tree"], "place": nodes["place"], "path": pa.array(paths, _STEPS), "over": over})


def _with_paths(passes: Iterable[DataFrame], above: DataFrame, folder: str, name: str) -> DataFrame:
    """``path`` and ``over`` for the nodes of the last of ``passes``, which descend from those in ``above``."""
    for i, nodes in enumerate(passes):
        schema = f"tree {nodes.schema['tree'].dataType.simpleString()}, place long, path {_STEPS_SQL}, over {_STEPS_SQL}"
        down = nodes.groupBy("tree", "block").cogroup(above.groupBy("tree", "place")).applyInArrow(_pass_down, schema)
        above = stored(down, folder, f"{name}-paths-{i}")
    return above


def _parents(steps: list[dict]) -> list[tuple[Parent, int]]:
    return [(Parent(step["children"]), step["slot"]) for step in steps]


def _fold_rows(rows: pa.Table, above: pa.Table) -> pa.Table:
    """Proof and folded root of each row in a block; the parents above the block are hashed once for all its rows."""
    rows, levels = _block(rows)
    to_top, over = (_parents(above[c][0].as_py()) for c in ("path", "over"))
    found: dict[str, list[str]] = {"subroot": [], "root": [], "proof_sha256": [], "folded_root": []}
    for i, (leaf, digest) in enumerate(zip(rows["node"].to_pylist(), rows["received"].to_pylist())):
        in_tree = path_from(levels, i) + to_top
        proof = hashlib.sha256()
        for parent, slot in in_tree + over:
            digest = parent.fold(slot, digest)
            proof.update("".join(parent.children[:slot] + parent.children[slot + 1:]).encode())
        subroot = in_tree[-1][0].digest if in_tree else leaf
        for name, value in zip(found, (subroot, over[-1][0].digest if over else subroot, proof.hexdigest(), digest)):
            found[name].append(value)
    return pa.table({"key": rows["key"], "leaf": rows["node"], **{name: pa.array(values, pa.string()) for name, values in found.items()}})


def prove_rows(rows: DataFrame, columns: Sequence[str], key: str, group: str, received: Mapping[str, str] | None = None,
               block_levels: int = 12) -> DataFrame:
    """Hash ``rows`` into a tree and check each row, as it was received, against the root.

    A leaf hashes the values of ``columns``. Leaves are ordered by ``key`` within ``group``; the groups' nodes are ordered
    by ``group``. ``received`` names, for some of the columns, another column of ``rows`` with the value to check; the
    others are taken as they are. A task works on a block of up to 2 to the power of ``block_levels`` rows. Returns ``key``, ``leaf``, ``subroot`` (the group's node), ``root``, ``proof_sha256`` (of all
    siblings on the way up, from left to right), ``folded_root`` and ``verified``.

    Null is a value of its own in every column, comes first in order and forms a group. Rows that repeat a key are
    ordered by their hash. A single row is its own root. No rows give no rows. Columns not named are ignored.
    """
    folder, sources = new_folder(rows.sparkSession, "manifest"), received or {}
    leaves = rows.select(
        F.struct(F.col(group).alias("name")).alias("tree"), F.col(key).alias("key"), row_hash([F.col(c) for c in columns]).alias("node"),
        row_hash([F.col(sources.get(c, c)) for c in columns]).alias("received"))
    passes = _passes(_numbered(leaves, ["key", "node"], folder, "rows"), block_levels, folder, "rows")
    groups = passes[-1].select(F.struct(F.lit("all").alias("name")).alias("tree"), F.col("tree").alias("group"), "node")
    groups = _numbered(groups, ["group"], folder, "groups")
    group_passes, none = _passes(groups, block_levels, folder, "groups"), F.lit([]).cast(_STEPS_SQL)
    top = group_passes[-1].select("tree", "place", none.alias("path"), none.alias("over"))
    over = _with_paths(group_passes[-2::-1], top, folder, "groups").join(groups.select("place", "group"), "place")
    above = over.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), none.alias("path"), F.col("path").alias("over"))
    above = _with_paths(passes[-2:0:-1], above, folder, "rows")
    schema = f"key {rows.schema[key].dataType.simpleString()}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    proved = passes[0].groupBy("tree", "block").cogroup(above.groupBy("tree", "place")).applyInArrow(_fold_rows, schema)
    return proved.withColumnRenamed("key", key).withColumn("verified", F.col("folded_root") == F.col("root"))
