"""Corpus jobs over a folder of tables, ``job(spark, base_dir)``.

Each takes ``documents``, ``labels`` or ``embeddings`` whole.  Tokenizer files
come from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from . import (bpe_codec, centroid_clusters, embedding_dedup, hash_forest, minhash_dedup, quality_votes, source_mix,
               token_counts, token_records, toxicity)
from .shared import read_documents

# Ends each document in the token records.
END_ID = 2


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every 50th one, by cosine."""
    vectors = _embeddings(spark, base_dir)
    return hash_forest.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), neighbours=5)


def embedding_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings with one label and a cosine of 0.93 or more."""
    return embedding_dedup.near_duplicate_vectors(_embeddings(spark, base_dir), least_cosine=0.93)


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """16 clusters of all embeddings with 64 components, after 3 rounds."""
    return centroid_clusters.cluster_vectors(_embeddings(spark, base_dir), clusters=16, rounds=3)


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes from each document."""
    return source_mix.mix_sources(read_documents(spark, base_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds a context of 4,096."""
    return token_counts.count_tokens(read_documents(spark, base_dir), _tokenizer("piece_bpe_32k.model"), limit=4096)


def document_token_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token records, read them back and give each one's place and checksum."""
    docs, folder = read_documents(spark, base_dir), scratch_path(spark, "token-records")
    token_records.write_token_records(docs, _tokenizer("byte_bpe_50k.json"), folder, END_ID,
                                      files=int(spark.conf.get("spark.sql.shuffle.partitions")))
    return token_records.read_token_records(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode all documents; digests of the ids and of the decoded text."""
    path = _tokenizer("word_bpe_49k.json")
    decoded = bpe_codec.decode_documents(bpe_codec.encode_documents(read_documents(spark, base_dir), path), path)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from the labelled ones."""
    labels = spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")
    return toxicity.score_toxicity(read_documents(spark, base_dir), labels)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts behind each document's quality, and whether it stays."""
    return quality_votes.judge_quality(read_documents(spark, base_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their 3-word shingles."""
    return minhash_dedup.near_duplicates(read_documents(spark, base_dir), words_per_shingle=3, percent=85)
