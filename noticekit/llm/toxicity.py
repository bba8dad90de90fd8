"""Score texts for toxicity with a weighted grammar over clauses.

A lexical transducer turns the words of a clause into symbols (insult, threat, target,
negation, reported speech). A second one reads the symbols, moves between states and emits a
finding when an insult or a threat is complete: "an idiot", "you idiot", "not an idiot" and
"he said you are an idiot" end in different states and weigh differently. The
insults beyond a short built-in list and the weights of the findings are learned from
labelled texts.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticekit.llm.words import small_batches, split_words, stir, window_hashes
from noticekit.session import new_work_dir

INSULTS = ("idiot", "moron", "stupid", "imbecile", "loser", "pathetic", "worthless", "disgusting", "scum", "trash",
           "clown", "dumb", "retard", "scumbag", "bastard", "bitch", "asshole")
THREATS = ("kill", "hurt", "murder", "strangle", "shoot", "stab", "destroy", "beat")
TARGETS = ("you", "your", "you're", "yourself", "he", "she", "they", "them", "him", "her", "these", "those")
NEGATIONS = ("not", "never", "no", "isn't", "aren't", "don't", "nobody", "without")
REPORTS = ("said", "says", "wrote", "called", "claimed", "quoted", "reported", "according")

# (state, symbol) -> next state; other symbols leave the state as it is.
MOVES = {
    ("plain", "target"): "aimed", ("plain", "negation"): "negated", ("plain", "report"): "reported",
    ("aimed", "negation"): "negated", ("aimed", "report"): "reported",
    ("negated", "report"): "reported",
    ("plain", "threat"): "threatening", ("aimed", "threat"): "threatening",
}
# (state, symbol) -> finding emitted on the way.
FINDINGS = {
    ("plain", "insult"): "insult", ("aimed", "insult"): "aimed insult", ("threatening", "insult"): "aimed insult",
    ("negated", "insult"): "negated insult", ("reported", "insult"): "reported insult",
    ("threatening", "target"): "threat",
}
# What is believed of a finding before any label is seen: share of toxic texts among those with it.
BELIEFS = {"insult": 0.8, "aimed insult": 0.95, "negated insult": 0.4, "reported insult": 0.4, "threat": 0.9}
BELIEF_TEXTS = 4

# Labelled texts to learn from, at most; chosen by a hash of their id.
TRAINING_TEXTS = 16_000
STEM_LENGTHS = (4, 5, 6)
# Chance words that may pass for insults, expected over the whole vocabulary.
FALSE_INSULTS = 0.02

SKETCH = ("m1", "m2", "m3", "m4")

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_ENDS = ".!?;:\n|"


@cache
def _is_letter() -> np.ndarray:
    """For each code point whether it is a letter to the word pattern."""
    out = np.zeros(sys.maxunicode + 1, bool)
    for run in re.finditer(r"[^\W\d_]+", "".join(map(chr, range(len(out))))):
        out[run.start(): run.end()] = True
    return out


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _keys(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One number for the four characters from each start."""
    return sum(codes[starts + i].astype(np.uint64) * np.uint64(0x10003 ** (3 - i)) for i in range(4))


@dataclass
class ToxicityModel:
    """Insults as whole words and stems, and how much each kind of finding tells."""

    words: frozenset[str] = frozenset(INSULTS)
    stems: frozenset[str] = frozenset()
    weights: dict[str, float] = field(default_factory=lambda: dict(BELIEFS))
    unfound: float = 0.05  # share of toxic texts among those without any finding

    def __post_init__(self) -> None:
        simple = ((TARGETS, "target"), (NEGATIONS, "negation"), (REPORTS, "report"), (THREATS, "threat"))
        self.symbols = {word: symbol for words, symbol in simple for word in words}
        starts = {entry[:4] for entry in (*self.words, *self.stems, *THREATS)}
        self.starts = np.sort(_keys(_codes("".join(starts)), np.arange(len(starts)) * 4))

    def symbol(self, word: str) -> str | None:
        if word in self.words or any(word[:n] in self.stems for n in STEM_LENGTHS):
            return "insult"
        return self.symbols.get(word)

    def findings(self, clause: str) -> Iterator[str]:
        """Run both transducers over one clause."""
        state = "plain"
        for word in _WORD.findall(clause.lower()):
            symbol = self.symbol(word)
            if (state, symbol) in FINDINGS:
                yield FINDINGS[state, symbol]
            state = MOVES.get((state, symbol), state)

    def text_findings(self, texts: list[bytes | None]) -> list[Counter]:
        """Findings of each text. Only clauses with a word that may open an insult or threat are read."""
        found = [Counter() for _ in texts]
        parts = [(text or b"").decode("utf-8", "replace").lower() for text in texts]
        # The line feed between texts ends a clause.
        joined = "\n".join(parts)
        codes = _codes(joined + "\n" * 4)
        letter = _is_letter()[codes]
        starts = np.flatnonzero(letter & ~np.append(False, letter[:-1]))
        if not len(starts):
            return found
        text_starts = np.cumsum([0, *(len(part) + 1 for part in parts)])
        ends = np.flatnonzero(np.isin(codes, _codes(_CLAUSE_ENDS)))
        at = np.minimum(self.starts.searchsorted(keys := _keys(codes, starts)), len(self.starts) - 1)
        done = 0
        for start in starts[self.starts[at] == keys].tolist():
            if start < done:
                continue  # in a clause that has been read
            clause = int(ends.searchsorted(start))
            low, done = int(ends[clause - 1]) + 1 if clause else 0, int(ends[clause])
            text = int(text_starts.searchsorted(start, "right")) - 1
            found[text].update(self.findings(joined[low:done]))
        return found

    def score(self, findings: Counter) -> float:
        """Probability that a text is toxic: each finding leaves it clean with its own chance."""
        clean = 1 - self.unfound
        for finding, n in findings.items():
            clean *= (1 - self.weights[finding]) ** n
        return 1 - clean


def _terms(text: str) -> set[str]:
    words = {word for word in _WORD.findall(text.lower()) if len(word) >= 4}
    return words | {f"{word[:n]}*" for word in words for n in STEM_LENGTHS if len(word) >= n}


def _add_sketch(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Smallest hashes of each text's five-word shingles under several orders; copies share most of them.

    A shorter text is one shingle, and all texts without words are alike.
    """
    for batch in batches:
        words = split_words([text.encode() if text else None for text in batch["text"]])
        own = [words.hashes[words.of(i)] for i in range(len(batch))]
        shingles = [window_hashes(hashes, min(5, len(hashes))) if len(hashes) else hashes for hashes in own]
        for key in SKETCH:
            turn = np.uint64(2 * int(key[1:]) + 1)
            batch[key] = [int(stir(s * turn).min().astype(np.int64)) if len(s) else 0 for s in shingles]
        yield batch


def _without_copies(labelled: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of one text of each group of copies, which agree in all smallest hashes but one at most."""
    labelled = labelled.mapInPandas(_add_sketch, "text string, toxic int, " + ", ".join(f"{key} long" for key in SKETCH))
    for other in SKETCH:
        labelled = labelled.dropDuplicates([key for key in SKETCH if key != other])
    return labelled.select("text", "toxic")


def _count_terms(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = {label: Counter() for label in (0, 1)}
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[int(toxic)].update(_terms(text or ""))
        terms = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"term": terms, "clean": [counts[0][t] for t in terms], "toxic": [counts[1][t] for t in terms]})


def _longest(terms: dict[str, int]) -> list[str]:
    """Drop stems that a longer stem or a word explains nearly as often."""
    return [term for term, n in terms.items() if not term.endswith("*") or not any(
        other != term and other.startswith(term[:-1]) and len(other.rstrip("*")) >= len(term) - 1 and m >= 0.9 * n
        for other, m in terms.items())]


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn insults and weights from ``documents`` labelled 0 or 1 in ``labels.toxic``.

    At most ``TRAINING_TEXTS`` labelled texts are read. A word or stem counts as an insult when
    it stands in toxic texts far more often than chance allows over the whole vocabulary. Without
    labelled texts the built-in list and beliefs remain.
    """
    sample = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS))
    folder = new_work_dir(documents.sparkSession, "toxicity-training")
    # TRAINING_TEXTS bounds what is broadcast.
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
    # Copies would make every word in them look like proof, so one text of each group teaches.
    _without_copies(labelled).write.parquet(folder)
    texts = documents.sparkSession.read.schema("text string, toxic int").parquet(folder)
    size = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    n_toxic, n_clean = size.get(1, 0), size.get(0, 0)
    if not n_toxic or not n_clean:
        return ToxicityModel()
    share = n_toxic / (n_toxic + n_clean)
    counts = (texts.repartition(32).mapInPandas(_count_terms, "term string, clean long, toxic long")
              .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("clean + toxic > 2"))
    n = F.col("clean") + F.col("toxic")
    part = lambda seen, rate: F.when(seen > 0, seen * F.log(seen / (n * rate))).otherwise(0.0)
    surprise = part(F.col("toxic"), share) + part(F.col("clean"), 1 - share)
    vocabulary = max(1, counts.count())
    learned = counts.where((F.col("toxic") / n > max(0.5, 2 * share)) & (surprise > math.log(vocabulary / FALSE_INSULTS)))
    terms = _longest({row["term"]: row["toxic"] for row in learned.collect()})
    model = ToxicityModel(frozenset({*INSULTS, *(t for t in terms if not t.endswith("*"))}),
                          frozenset(t[:-1] for t in terms if t.endswith("*")))

    def observe(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = model.text_findings([text.encode() if text else None for text in batch["text"]])
            yield pd.DataFrame([(finding, int(toxic)) for findings, toxic in zip(found, batch["toxic"])
                                for finding in (findings or ("",))], columns=["finding", "toxic"])

    seen = {row["finding"]: (row["n"], row["toxic"]) for row in texts.mapInPandas(observe, "finding string, toxic int")
            .groupBy("finding").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).collect()}
    for finding, belief in BELIEFS.items():
        n_found, found_toxic = seen.get(finding, (0, 0))
        model.weights[finding] = (found_toxic + belief * BELIEF_TEXTS) / (n_found + BELIEF_TEXTS)
    n_found, found_toxic = seen.get("", (0, 0))
    model.unfound = min(0.45, (found_toxic + 0.05 * BELIEF_TEXTS) / (n_found + BELIEF_TEXTS))
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``toxicity`` (0 to 1) and ``findings`` of every whole text; null texts score as empty ones."""
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = model.text_findings(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([model.score(f) for f in found], pa.float64()),
                 pa.array([sum(f.values()) for f in found], pa.int32())], names=["doc_id", "toxicity", "findings"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(score, "doc_id long, toxicity double, findings int"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Every fifth document by the checksum of its id is kept for judging the model."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def held_out_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with a model learned only from labels of documents that are not held out."""
    model = learn_toxicity(documents, labels.where(~is_held_out()))
    return score_toxicity(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def without_toxic(documents: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """``documents`` that score below ``limit``, with their own columns; each is judged and passed on in one reading."""
    model = learn_toxicity(documents, labels)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = model.text_findings(batch.column("text").cast(pa.binary()).to_pylist())
            yield batch.filter(pa.array([model.score(f) < limit for f in found]))

    return documents.mapInArrow(keep, documents.schema)
