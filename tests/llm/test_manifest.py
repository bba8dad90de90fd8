"""The dataset manifest against trees built in plain Python; all texts are made up for the tests."""

import zlib
from hashlib import sha256

from noticekit.llm.manifest import DatasetManifest, fold, row_hash, verified_documents
from pyspark.sql import functions as F

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, path string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row, text):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def climb(nodes):
    """The root of these nodes and, for each node, its siblings before and after it on every level."""
    place, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, at in zip(paths, place):
            first = at - at % 3
            path.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + 3])))
        place = [at // 3 for at in place]
        nodes = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def made_up_rows():
    rows = [(i, "big", "en", i, f"line {i}\nnext\n") for i in range(250)]
    rows += [(1000 + i, "edge", None, None, "" if i % 2 else None) for i in range(82)]
    rows += [(2000 + i, f"site {i}", "fr", 1, "é\n" * i) for i in range(12)]
    rows += [(3000, None, "en", 2, "no source\n"), (3001, "", "en", 2, "empty source\n"), (None, "big", "en", 3, "no id\n")]
    rows += [(5, "big", "en", 5, "line 5\nnext\n"), (3002, "long", "en", 4, "word\n" * 200_000)]
    return [(*row, "clash", "clash") for row in rows]


def test_every_proof(spark):
    rows = made_up_rows()
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    sources = sorted(by_source, key=lambda name: (name is not None, (name or "").encode()))
    trees = {}
    for name in sources:
        by_source[name].sort(key=lambda row: (row[0] is not None, row[0], leaf(row, row[4])))
        trees[name] = climb([leaf(row, row[4]) for row in by_source[name]])
    root, above = climb([trees[name][0] for name in sources])
    expected = []
    for name, rest in zip(sources, above):
        for row, path in zip(by_source[name], trees[name][1]):
            text = row[4]
            if text is not None and row[0] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            node = leaf(row, text)
            for before, after in path + rest:
                node = digest(before + node + after)
            proof = digest("".join(before + after for before, after in path + rest))
            expected.append((row[0], leaf(row, row[4]), trees[name][0], root, proof, node, node == root))
    got = [tuple(r) for r in verified_documents(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert {r[-1] for r in got} == {True, False}


def test_extra_columns_and_other_trees(spark):
    """Proofs keep all columns of their rows, and one changed value changes the root."""
    rows = spark.createDataFrame([(i, i % 3, "x") for i in range(30)], "index int, hash int, row string")
    def made(rows):
        return DatasetManifest(rows, "hash", "index", row_hash([F.col("index"), F.col("row")]))
    manifest = made(rows)
    proofs = manifest.proofs().select("row.*", fold(row_hash([F.col("row.index"), F.col("row.row")]), F.col("path")).alias("found"), "root")
    assert proofs.count() == 30 and proofs.where("found != root").isEmpty() and proofs.columns[:3] == rows.columns
    assert manifest.root.first() == made(rows.repartition(4)).root.first()
    assert manifest.root.first() != made(rows.replace("x", "y")).root.first()


def test_no_rows(spark):
    assert verified_documents(spark.createDataFrame([], SCHEMA)).count() == 0
