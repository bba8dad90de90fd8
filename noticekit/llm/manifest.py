"""A Merkle manifest of a dataset: one root hash for all rows, and a proof for each row that it belongs to it.

The rows of each group form a hash tree in a fixed order, and the groups' roots form the tree above. Only every
fourth level of a tree is stored. To extract proofs, the levels between are computed anew from the stored
nodes of each aligned subtree, which give every node its siblings and are then dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noticekit.session import new_work_dir

FAN_OUT = 3
STORED_EVERY = 4
_SUBTREE = FAN_OUT ** STORED_EVERY


def row_hash(columns: list[Column]) -> Column:
    """SHA-256 of the values, each as its length in bytes, ``:`` and its text; ``-`` stands for null."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(part, columns)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root hash that a leaf leads to, given the siblings along its path."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def _numbered(rows: DataFrame, order: list[Column], folder: str) -> DataFrame:
    """``rows`` with their place ``index`` (from 0) within their ``tree`` and its size ``n``.

    Rows are sorted over all tasks and stored with their place in the sorted whole. A tree's places in one task
    follow each other, so they are shifted by what earlier tasks hold of the tree: no tree is gathered in one task.
    """
    spark = rows.sparkSession
    sorted_rows = rows.orderBy("tree", *order).withColumn("place", F.monotonically_increasing_id())
    sorted_rows.write.parquet(folder)
    placed = spark.read.schema(sorted_rows.schema).parquet(folder).withColumn("task", F.shiftright("place", 33))
    runs = placed.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
    up_to_here = F.sum("rows").over(Window.partitionBy("tree").orderBy("task"))
    runs = runs.select("tree", "task", (up_to_here - F.col("rows") - F.col("first")).alias("shift"),
                       F.sum("rows").over(Window.partitionBy("tree")).alias("n"))
    return placed.join(runs, ["tree", "task"]).withColumn("index", F.col("place") + F.col("shift")).drop("place", "shift", "task")


def _subtrees(nodes: DataFrame) -> DataFrame:
    """Aligned subtrees of the stored ``nodes`` with their levels ``l0``, ``l1`` and so on.

    A tree that fits into one subtree ends at its root; ``up0``, ``up1`` and so on tell whether a level has one above it.
    """
    def parents(level: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(level), F.lit(FAN_OUT))
        return F.transform(firsts, lambda at: F.sha2(F.array_join(F.slice(level, at, F.lit(FAN_OUT)), ""), 256))

    trees = (nodes.groupBy("tree", "n", F.floor(F.col("index") / _SUBTREE).alias("subtree"))
             .agg(F.array_sort(F.collect_list(F.struct("index", "hash", "row"))).alias("nodes"))
             .withColumn("l0", F.col("nodes.hash")))
    for level in range(STORED_EVERY):
        below = F.col(f"l{level}")
        trees = trees.withColumn(f"up{level}", (F.col("n") > _SUBTREE) | (F.size(below) > 1))
        trees = trees.withColumn(f"l{level + 1}", F.when(F.col(f"up{level}"), parents(below)).otherwise(below))
    return trees


def _siblings(place: Column) -> Column:
    """What stands before and after a node and its ancestors in their runs, for the node at ``place`` of a subtree."""
    levels = []
    for level in range(STORED_EVERY):
        at = F.floor(place / FAN_OUT ** level).cast("int")
        inner = at % FAN_OUT
        nodes = F.col(f"l{level}")
        levels.append(F.when(F.col(f"up{level}"), F.struct(
            F.array_join(F.slice(nodes, at - inner + 1, inner), "").alias("before"),
            F.array_join(F.slice(nodes, at + 2, FAN_OUT - 1 - inner), "").alias("after"))))
    return F.filter(F.array(*levels), lambda level: level.isNotNull())


class _HashTrees:
    """One hash tree for each ``tree`` of ``leaves`` (``tree``, ``index``, ``n``, ``hash``, and ``row`` for what else is known)."""

    def __init__(self, leaves: DataFrame, folder: str):
        self.stored = [leaves]
        while True:
            tops = _subtrees(self.stored[-1]).select(
                "tree", F.ceil(F.col("n") / _SUBTREE).alias("n"), F.col("subtree").alias("index"),
                F.col(f"l{STORED_EVERY}")[0].alias("hash"), F.lit(None).cast("boolean").alias("row"))
            path = f"{folder}/{len(self.stored)}"
            tops.write.parquet(path)
            self.stored.append(leaves.sparkSession.read.schema(tops.schema).parquet(path))
            if self.stored[-1].where("n > 1").isEmpty():
                break
        self.roots = self.stored[-1].select("tree", F.col("hash").alias("root"))

    def paths(self, above: DataFrame) -> DataFrame:
        """``row`` and ``path`` of every leaf; ``above`` has for each ``tree`` the ``path`` that goes on from its root and ``known``."""
        above = above.withColumn("subtree", F.lit(0).cast("long"))
        for nodes in reversed(self.stored[:-1]):
            found = _subtrees(nodes).join(above, ["tree", "subtree"])
            each = F.transform("nodes", lambda node, place: F.struct(
                node["index"].alias("subtree"), node["row"].alias("row"), F.concat(_siblings(place), F.col("path")).alias("path")))
            above = found.select("tree", "known", F.inline(each))
        return above.select("known", "row", "path")


class DatasetManifest:
    """Hashes over all ``rows``, grouped by the column ``group`` and in the order of ``key`` within each group.

    ``leaf`` is the hash of a row, usually ``row_hash`` of its columns. Groups are ordered by name, the null group first;
    rows without a key come first in theirs, and rows with equal keys are ordered by their hash. ``root`` is a table of one
    row with the hash of the whole dataset, and of none if there are no rows.
    """

    def __init__(self, rows: DataFrame, group: str, key: str, leaf: Column):
        folder = new_work_dir(rows.sparkSession, "dataset-manifest")
        # "=" keeps an empty name apart from a missing one, and both before all others.
        tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
        hashed = rows.select(tree.alias("tree"), F.col(key).alias("key"), leaf.alias("hash"), F.struct(*rows.columns).alias("row"))
        hashed.write.parquet(f"{folder}/rows")
        hashed = rows.sparkSession.read.schema(hashed.schema).parquet(f"{folder}/rows")
        order = [F.col("key").asc_nulls_first(), F.col("hash")]
        self._groups = _HashTrees(_numbered(hashed, order, f"{folder}/numbered-rows").drop("key"), f"{folder}/groups")
        tops = self._groups.roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("root").alias("hash"), F.struct("tree", "root").alias("row"))
        self._top = _HashTrees(_numbered(tops, [F.col("group")], f"{folder}/numbered-groups").drop("group"), f"{folder}/top")
        self.root = self._top.roots.select("root")

    def proofs(self) -> DataFrame:
        """Every row with its ``leaf``, its group's ``subroot``, the ``root``, and the ``path`` of siblings that leads there."""
        end = self._top.roots.select("tree", F.array().cast("array<struct<before:string,after:string>>").alias("path"), F.col("root").alias("known"))
        groups = self._top.paths(end).select("row.tree", "path", F.struct(F.col("row.root").alias("subroot"), F.col("known").alias("root")).alias("known"))
        return self._groups.paths(groups).select("row", "known.subroot", "known.root", "path")


def verified_documents(documents: DataFrame) -> DataFrame:
    """The manifest of ``documents``, put to the test on rows of which some lost their line breaks after it was made.

    Every row is checked by its own proof. Rows whose ``doc_id`` has an even CRC-32 are hashed without line breaks in their
    text; ``verified`` tells whether what the row now leads to is still the root. Repeated rows each have their
    own leaf, and null values take part as such.
    """
    values = lambda text: row_hash([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])
    altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    rows = documents.select("doc_id", "source", values(F.col("text")).alias("leaf"),
                            F.when(altered & F.contains("text", F.lit("\n")), values(F.replace("text", F.lit("\n"), F.lit("")))).alias("found"))
    proofs = DatasetManifest(rows, "source", "doc_id", F.col("leaf")).proofs()
    siblings = F.array_join(F.transform("path", lambda level: F.concat(level["before"], level["after"])), "")
    folded = proofs.select("row.doc_id", "row.leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                           fold(F.coalesce("row.found", "row.leaf"), F.col("path")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
