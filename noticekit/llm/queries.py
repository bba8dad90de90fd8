"""The corpus operators applied to whole tables with their production settings.

Each job takes the session and the folder that holds ``documents.parquet``, ``pages.parquet`` and so on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticekit.llm import bpe, chat, jaccard, leakage, licenses, main_text, manifest, nearest, passages, phrases, pieces, sharding, toxicity


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest.nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract_main_text(_table(spark, tables_dir, "pages"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by four-word shingles at a similarity of 0.85."""
    return jaccard.similar_documents(_table(spark, tables_dir, "documents"), size=4, percent=85)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document by a model learned from four fifths of the labels."""
    return toxicity.held_out_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and round-trip checksums of each document, with the vocabulary in ``$TOKENIZER_DIR``."""
    return bpe.token_digests(_table(spark, tables_dir, "documents"), bpe.read_vocabulary())


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each document in sixteen shards."""
    return sharding.shard_documents(_table(spark, tables_dir, "documents"))


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged conversations without snapshots of longer ones, as chat markup."""
    return chat.render_conversations(_table(spark, tables_dir, "conversations"))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without 50-word passages of earlier ones."""
    return passages.passage_digests(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark questions found in documents."""
    return leakage.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of two and three words in each language of the documents."""
    return phrases.collocations(_table(spark, tables_dir, "documents"))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the dataset's manifest, checked after some texts lost their line breaks."""
    return manifest.verified_documents(_table(spark, tables_dir, "documents"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece counts and round-trip checksums of each document, with the model in ``$TOKENIZER_DIR``."""
    return pieces.piece_digests(_table(spark, tables_dir, "documents"), pieces.PieceVocabulary())
