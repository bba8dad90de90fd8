"""Link documents whose shingle sets have a high Jaccard similarity, and group them.

Small and large sets are joined in different ways. A small set has few subsets of the size
that a partner must share, so all of them are enumerated and met by equality. For a large
set, inverted lists of its rarest shingles are scanned and the sets they hold are compared.
The boundary is the size up to which enumeration writes fewer rows than the lists.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticekit.llm.components import connected_components
from noticekit.llm.words import NOT_SPACE, small_batches, split_words, stir, window_hashes
from noticekit.operators.common import broadcast_if, is_small
from noticekit.session import new_work_dir

# A set is looked up by its lowest shingles by hash, this percentage more than a partner must share one of;
# the more, the surer that sets with a common passage only are told apart early.
EXTRA_PERCENT = 10
# Sets compared at once in a task; larger groups are dealt into tiles of two such parts.
TILE_SETS = 512
_TILE_COLUMNS = 4096
# Inverted lists are keyed by the upper 48 bits of a shingle. Two shingles may meet in one list; sets are compared whole.
_KEY_SHIFT = 16

# Up to this many ids are sent to the texts or sets that they choose; with more, these are shuffled by id.
IDS_SENT = 1_000_000

_SET_KEY = ["n", "k1", "k2"]


def missing(n: int, percent: int) -> int:
    """How many of ``n`` shingles a partner may lack at a similarity of ``percent`` or more."""
    return n - -(-n * percent // 100)


def subsets_of(n: int, percent: int) -> int:
    return sum(math.comb(n, k) for k in range(missing(n, percent) + 1))


def largest_small(percent: int) -> int:
    """Largest size whose subsets are no more than the rows written when scanning lists.

    Scanning writes a set's lookup shingles and then all of its shingles.
    """
    n = 1
    while subsets_of(n + 1, percent) <= 2 + (n + 1) * (100 + 100 - percent + EXTRA_PERCENT) // 100:
        n += 1
    return n


def _shingle_sets(texts: list[bytes | None], size: int) -> Iterator[np.ndarray]:
    """Distinct shingle hashes of each text, ascending; a text of fewer words is one shingle."""
    words = split_words(texts, NOT_SPACE, fold_case=True)
    for i in range(len(texts)):
        own = words.hashes[words.of(i)]
        yield np.unique(window_hashes(own, min(size, max(1, len(own)))).view(np.int64))


def _signatures(size: int, percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    small, turns = largest_small(percent), np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            n, keys, lookups, subsets = [], [], [], []
            for own in _shingle_sets(batch.column("text").to_pylist(), size):
                mixed = [stir(own.view(np.uint64) * turn) for turn in turns]
                n.append(len(own))
                keys.append([int(m.sum(dtype=np.uint64).astype(np.int64)) for m in mixed])
                lack = missing(len(own), percent)
                lookups.append(own[: lack + 1 + len(own) * EXTRA_PERCENT // 100])
                subsets.append([(len(own) - k, int(mixed[0][list(rest)].sum(dtype=np.uint64).astype(np.int64)))
                                for k in range(lack + 1) for rest in combinations(range(len(own)), len(own) - k)]
                               if 0 < len(own) <= small else [])
            pairs = [pair for own in subsets for pair in own]
            offsets = lambda rows: pa.array(np.cumsum([0, *map(len, rows)], dtype=np.int32))
            shared = pa.StructArray.from_arrays([pa.array([a for a, _ in pairs], pa.int64()), pa.array([b for _, b in pairs], pa.int64())], ["size", "hash"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.int64()),
                 pa.ListArray.from_arrays(offsets(lookups), pa.array(np.concatenate(lookups) if lookups else [], pa.int64())),
                 pa.ListArray.from_arrays(offsets(subsets), shared)],
                names=["doc_id", *_SET_KEY, "lookup", "subsets"])

    return sign


def _full_sets(size: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = list(_shingle_sets(batch.column("text").to_pylist(), size))
            offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows) if rows else [], pa.int64()))],
                names=["doc_id", "shingles"])

    return sets


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between two lists of sets, some thousand shingles at a time."""
    a, b = (np.concatenate(side) for side in (left, right))
    rows, columns = (np.repeat(np.arange(len(side)), [len(s) for s in side]) for side in (left, right))
    common = np.intersect1d(a, b)
    out = np.zeros((len(left), len(right)), np.float32)
    places = [np.minimum(common.searchsorted(side), max(len(common) - 1, 0)) for side in (a, b)]
    for low in range(0, len(common), _TILE_COLUMNS):
        part = []
        for side, owner, place, count in ((a, rows, places[0], len(left)), (b, columns, places[1], len(right))):
            held = (place >= low) & (place < low + _TILE_COLUMNS)
            held[held] = common[place[held]] == side[held]
            table = np.zeros((count, min(_TILE_COLUMNS, len(common) - low)), np.float32)
            table[owner[held], place[held] - low] = 1
            part.append(table)
        out += part[0] @ part[1].T
    return out


def _link_tile(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def link(tile: pd.DataFrame) -> pd.DataFrame:
        """Links that connect the tile's sets as all links between its two parts would."""
        first, second = int(tile["left_part"].iloc[0]), int(tile["right_part"].iloc[0])
        sides = [tile[tile["part"] == part] for part in (first, second)]
        if sides[0].empty or sides[1].empty:
            return pd.DataFrame({"a": [], "b": []})
        ids = [side["doc_id"].to_numpy(np.int64) for side in sides]
        sizes = [side["n"].to_numpy(np.int64) for side in sides]
        shared = np.rint(_overlaps(*([np.asarray(s) for s in side["shingles"]] for side in sides))).astype(np.int64)
        linked = 100 * shared >= percent * (sizes[0][:, None] + sizes[1][None, :] - shared)
        # One link per newly joined group is enough: a spanning forest has the same components.
        root = {int(i): int(i) for i in np.concatenate(ids)}

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        forest = []
        for x, y in zip(*np.nonzero(linked)):
            a, b = top(int(ids[0][x])), top(int(ids[1][y]))
            if a != b:
                root[max(a, b)] = min(a, b)
                forest.append((int(ids[0][x]), int(ids[1][y])))
        return pd.DataFrame(forest, columns=["a", "b"])

    return link


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _chosen(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` whose ``doc_id`` is among the stored ``ids``."""
    return rows.join(broadcast_if(ids, is_small(ids, IDS_SENT)), "doc_id", "left_semi")


def _small_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links among small sets, from the subsets that they share.

    Whichever two sets are similar enough through a subset, the smallest set with that subset
    is similar to both, so linking to it keeps all components.
    """
    entries = sets.where(F.size("subsets") > 0).select("doc_id", "n", F.explode("subsets").alias("subset"))
    smallest = entries.groupBy("subset").agg(F.min(F.struct("n", "doc_id")).alias("to"), F.count(F.lit(1)).alias("holders")).where("holders > 1")
    size = F.col("subset.size")
    return (entries.join(smallest, "subset").where(100 * size >= percent * (F.col("n") + F.col("to.n") - size))
            .select(F.col("doc_id").alias("a"), F.col("to.doc_id").alias("b")).where("a != b"))


def _large_links(texts: DataFrame, sets: DataFrame, size: int, percent: int, folder: str) -> DataFrame:
    """Links among sets too large for subsets, from inverted lists of their rarest shingles."""
    spark = texts.sparkSession
    lack = F.col("n") - F.ceil(F.col("n") * percent / 100)
    least = -(-(largest_small(percent) + 1) * percent // 100)
    large = sets.where(F.col("n") >= least)
    # Both sets of a pair look up the shingles up to some hash, and one of them shares all but `lack` of its own
    # up to there. The smallest possible partner therefore leaves this many repeated ones.
    needed = 1 + F.floor(F.ceil(F.col("n") * percent / 100) * EXTRA_PERCENT / 100)
    lookups = large.select("doc_id", F.explode("lookup").alias("shingle")).withColumn("shingle", F.shiftright("shingle", _KEY_SHIFT))
    repeated = lookups.groupBy("shingle").agg(F.count(F.lit(1)).alias("df")).where("df > 1").select("shingle")
    hits = lookups.join(repeated, "shingle").groupBy("doc_id").agg(F.count(F.lit(1)).alias("hits"))
    possible = _stored(large.select("doc_id", "n").join(hits, "doc_id").where(F.col("hits") >= needed).select("doc_id"), f"{folder}/ids")
    (_chosen(texts, possible).dropDuplicates(["doc_id"])
     .mapInArrow(_full_sets(size), "doc_id long, shingles array<long>")
     .withColumn("n", F.size("shingles").cast("long")).write.parquet(f"{folder}/possible"))
    full = spark.read.schema("doc_id long, shingles array<long>, n long").parquet(f"{folder}/possible")

    # Rarest first: a set and its partner share one of their `lack` + 1 rarest shingles. Shingles of one set
    # only come first but are never written back; a set with more than `lack` of them has no partner.
    held = full.select("doc_id", "n", F.explode("shingles").alias("shingle")).withColumn("shingle", F.shiftright("shingle", _KEY_SHIFT))
    counts = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    rarest = (held.join(counts, "shingle").groupBy("doc_id", "n").agg(F.array_sort(F.collect_list(F.struct("df", "shingle"))).alias("common"))
              .withColumn("open", (lack + 1 - (F.col("n") - F.size("common"))).cast("int")).where("open > 0")
              .select("doc_id", F.slice("common", F.lit(1), F.col("open")).alias("common")))
    rarest.select("doc_id", F.explode(F.col("common.shingle")).alias("shingle")).write.parquet(f"{folder}/lists")
    lists = spark.read.schema("doc_id long, shingle long").parquet(f"{folder}/lists")
    # All sets of a list meet in the group of the list's first set.
    groups = lists.groupBy("shingle").agg(F.min("doc_id").alias("group"), F.count(F.lit(1)).alias("df")).where("df > 1")
    lists.join(groups, "shingle").select("group", "doc_id").distinct().write.parquet(f"{folder}/members")
    members = spark.read.schema("group long, doc_id long").parquet(f"{folder}/members")
    sizes = members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / TILE_SETS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    low, high = (f(F.col("part"), F.col("other")) for f in (F.least, F.greatest))
    tiles = (members.join(sizes, "group").withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("group", "doc_id", "part", low.alias("left_part"), high.alias("right_part")))
    return (tiles.join(full, "doc_id").groupBy("group", "left_part", "right_part")
            .applyInPandas(_link_tile(percent), "a long, b long"))


def similar_documents(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of ``percent`` or more.

    A document's set has its distinct shingles of ``size`` words, split at ASCII white space with A-Z in
    lower case; fewer words make one shingle. Returns ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest id that the document reaches over links. Documents without words and rows without
    an id are linked with nothing. Equal sets are joined as one, whatever their number; rows that
    share an id count as one document.
    """
    spark, folder = documents.sparkSession, new_work_dir(documents.sparkSession, "similar-documents")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    schema = "doc_id long, n long, k1 long, k2 long, lookup array<long>, subsets array<struct<size: long, hash: long>>"
    texts.mapInArrow(_signatures(size, percent), schema).write.parquet(f"{folder}/sets")
    signed = spark.read.schema(schema).parquet(f"{folder}/sets")
    known = signed.where((F.col("n") > 0) & F.col("doc_id").isNotNull())
    firsts = _stored(known.groupBy(*_SET_KEY).agg(F.min("doc_id").alias("first")), f"{folder}/firsts")
    sets = _chosen(known, firsts.select(F.col("first").alias("doc_id")))
    links = _small_links(sets, percent).unionByName(_large_links(texts, sets, size, percent, folder))
    components = connected_components(links).withColumnRenamed("node", "first")
    classes = firsts.join(components, "first", "left").withColumn("component_id", F.coalesce("component", "first"))
    return (signed.select("doc_id", *_SET_KEY).join(classes, _SET_KEY, "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def one_per_group(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without those that reach one with a smaller id; each group keeps its first."""
    repeats = similar_documents(documents, size, percent).where("component_id < doc_id").select("doc_id").distinct()
    return documents.join(repeats, "doc_id", "left_anti").select(documents.columns)
