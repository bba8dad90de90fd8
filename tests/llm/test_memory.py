"""Working memory of the corpus operators; all texts are made up for the tests."""

import random
import tracemalloc

import pyarrow as pa
import pytest

import corpus_pipeline
from noticekit.llm import bpe, jaccard, passages, words

MB = 1_000_000


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    words = [f"word{i}" for i in range(5000)]
    return [" ".join(pick.choices(words, k=1000)) for _ in range(1300)]


@pytest.mark.parametrize("operator", [passages._profile(50), jaccard._full_sets(5)])
def test_word_arrays_do_not_grow_with_the_batch(texts, operator):
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": [text.encode() for text in texts]})
    assert batch.nbytes > 10 * MB
    tracemalloc.start()
    try:
        assert sum(out.num_rows for out in operator([batch])) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 50 * MB
    finally:
        tracemalloc.stop()


def traced_peak(work):
    """What ``work`` returns, the most memory that it took and what was still held afterwards, in bytes."""
    tracemalloc.start()
    try:
        out = work()
        held, most = tracemalloc.get_traced_memory()
        return out, most, held
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("operator", [passages._profile(50), jaccard._signatures(5, 80)])
def test_workers_need_little_memory_beside_the_batch(texts, operator):
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": [text.encode() for text in texts]})
    rows, most, _ = traced_peak(lambda: sum(out.num_rows for out in operator([batch])))
    assert rows == len(texts)
    assert most < 20 * MB
    assert words._UP.nbytes + words._DOWN.nbytes < 4 * MB


def test_encoding_remembers_a_bounded_number_of_words():
    coder = bpe.BytePairCoder(bpe.read_vocabulary())
    groups = [[" ".join(f"w{i}" for i in range(start, start + 20_000))] for start in range(0, 300_000, 20_000)]
    coded, _, held = traced_peak(lambda: sum(len(ids) for group in groups for ids in coder.encode(group)))
    assert coded == sum(len(ids) for group in groups for ids in bpe.BytePairCoder(bpe.read_vocabulary()).encode(group))
    assert max(len(coder.words), len(coder.pieces)) <= 100_000
    assert held < 25 * MB


def test_stages_hand_out_small_batches(spark, texts, tmp_path):
    def sizes(batches):
        for batch in batches:  # each ends with the row that fills it, however long that is
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows], "bytes": [batch.slice(0, batch.num_rows - 1).nbytes]})

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    large = "x" * 6 * MB
    docs = spark.createDataFrame([(i, text) for i, text in enumerate([*texts, large])], "doc_id long, text string").coalesce(1)
    docs.write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs").coalesce(1)
    try:
        for _, stage in corpus_pipeline.STAGES[1:3]:
            spark.conf.set(setting, before)
            assert stage(spark, docs, "").count() == len(texts) + 1
            parts = docs.mapInArrow(sizes, "n long, bytes long").collect()
            assert sum(part.n for part in parts) == len(texts) + 1
            assert max(part.bytes for part in parts) < 5 * MB
    finally:
        spark.conf.set(setting, before)
