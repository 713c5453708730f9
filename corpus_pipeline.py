"""Prepare a text corpus for training: from the documents table to packed sequences.

``run(spark, sf_dir)`` applies the stages in order. Each stage's result is written as
Parquet under the shared checkpoint folder and read again by the next stage, so a
failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlane.llm.exact_copies import without_copies
from ledgerlane.llm.mixing import mixed_documents
from ledgerlane.llm.near_copies import without_near_copies
from ledgerlane.llm.packing import packed_sequences
from ledgerlane.llm.quality import without_low_quality
from ledgerlane.llm.queries import documents, held_out, tokenizer_path
from ledgerlane.llm.tables import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    return without_low_quality(docs, labels)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each text."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target weights."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return packed_sequences(docs, tokenizer_path())


STAGES = [
    ("quality", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
