"""Raw documents to token ids: drop toxic texts and near copies, mix sources, encode.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame; all but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlift.llm import bpe_codec, minhash_dedup, source_mix, toxicity
from retainlift.llm.shared import read_documents, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose text the toxicity models don't reject."""
    labels = spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")
    return toxicity.without_toxic(docs, labels)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its 5-word shingles."""
    return minhash_dedup.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Whole documents, left out or repeated so that sources reach their target weights."""
    return source_mix.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``doc_id``, token ``ids`` and the text ``decoded`` from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe_codec.decode_documents(bpe_codec.encode_documents(docs, path), path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``, each one's result written before the next begins."""
    docs = read_documents(spark, base_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), f"stage-{name}")
    return STAGES[-1][1](spark, docs, base_dir)
