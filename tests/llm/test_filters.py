"""The corpus filters that drop whole documents; all texts are made up for the tests."""

import pytest

from noticekit.llm.leakage import without_leaks
from noticekit.llm.toxicity import ToxicityModel, without_toxic

SCHEMA = "doc_id long, text string, toxicity double, item_id string"
LEAK = "How many apples does Anna have left after she gave 7 of her 30 apples to Peter"


@pytest.fixture(scope="module")
def documents(spark):
    texts = ["A calm day by the sea.", "You are an idiot.", "plain words " * 50_000 + ". You idiot", None, "", LEAK, f"First line.\n{LEAK}? Answer: 23",
             "A calm day by the sea."]
    return spark.createDataFrame([(i, text, 0.1, "kept") for i, text in enumerate(texts)], SCHEMA).repartition(3)


def ids(rows):
    assert rows.schema.simpleString() == f"struct<{SCHEMA.replace(' long', ':bigint').replace(' string', ':string').replace(' double', ':double').replace(', ', ',')}>"
    return sorted(r.doc_id for r in rows.collect())


def test_toxic_documents_go(spark, documents):
    assert ids(without_toxic(documents, spark.createDataFrame([], "doc_id long, toxic int"))) == [0, 3, 4, 5, 6, 7]


def test_documents_with_questions_go(spark, documents):
    benchmark = spark.createDataFrame([(1, LEAK + "?"), (2, None), (3, "")], "item_id long, text string")
    assert ids(without_leaks(documents, benchmark)) == [0, 1, 2, 3, 4, 7]
    assert ids(without_leaks(documents, benchmark.limit(0))) == list(range(8))


def test_a_clause_is_read_whole():
    far = "she said that " + "one after the other of the " * 10 + "men was an idiot, and more"
    found = ToxicityModel().text_findings([b"An idiot! Then", far.encode(), b"no end"])
    assert [dict(f) for f in found] == [{"insult": 1}, {"reported insult": 1}, {}]
