"""Piece encoding against the public library; all texts are made up for the tests."""

import os
import random
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece

from noticekit.llm.pieces import PieceVocabulary, decode_ids, encode_texts, piece_digests


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    letters = ["the", "ing", " ", "  ", "\t", "\n", "▁", "é", "é", "😀", "<s>", "</s>", "\x00", "字", "123", "ﬁ", "-", "*", "a", "b", " "]
    texts = ["".join(pick.choice(letters) for _ in range(pick.randint(0, 40))) for _ in range(300)]
    texts += [None, "", " ", "-" * 190 + "a", "tha" * 60, "▁▁ ▁", "a" * 3000, " " * 3000, "xyz" * 100_000, "word " * 100_000, "same", "same"]
    return [(i, text, "clash", b"clash") for i, text in enumerate(texts)]


def test_ids_and_texts_equal_the_library(spark, rows):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string, token_ids binary").repartition(3)
    vocabulary = PieceVocabulary()
    coded = decode_ids(encode_texts(docs, vocabulary), vocabulary)
    expected = {}
    for number, text, *_ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        expected[number] = np.array(ids, "<u4").tobytes(), library.decode(ids)
    assert {r.doc_id: (bytes(r.token_ids), r.decoded) for r in coded.collect()} == expected
    assert {tuple(r) for r in piece_digests(docs, vocabulary).collect()} == {
        (number, len(ids) // 4, sha256(ids).hexdigest(), sha256(text.encode()).hexdigest()) for number, (ids, text) in expected.items()}


def test_no_texts(spark):
    assert piece_digests(spark.createDataFrame([], "doc_id long, text string"), PieceVocabulary()).count() == 0
