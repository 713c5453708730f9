"""The corpus jobs over the ``documents`` table: one function per job.

Each takes a session and the folder that holds the tables, and applies an operator
to the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.llm.exact_copies import exact_copies
from ledgerlane.llm.licenses import license_mentions
from ledgerlane.llm.mixing import mixture, words_taken
from ledgerlane.llm.near_copies import near_copies
from ledgerlane.llm.packing import packed_sequences
from ledgerlane.llm.quality import quality_scores
from ledgerlane.llm.repeated_passages import without_repeated_passages
from ledgerlane.llm.resampling import resembling_documents
from ledgerlane.llm.secrets import labelled_samples, secret_spans, trained_ratios
from ledgerlane.llm.sharding import document_shards


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def held_out() -> Column:
    """A third of the documents, from whose labels nothing is learned."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs."""
    return near_copies(documents(spark, sf_dir), shingle_words=2)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out third."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    scores = quality_scores(documents(spark, sf_dir), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document go into the mix of sources."""
    return words_taken(*mixture(documents(spark, sf_dir)))


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal up to white space."""
    return exact_copies(documents(spark, sf_dir))


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every token of the corpus lies in the training sequences."""
    pieces = packed_sequences(documents(spark, sf_dir), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def shared_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of each document without the passages of 50 words that an earlier one has."""
    rows = without_repeated_passages(documents(spark, sf_dir))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["first"])
    return rows.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents in 24 shards of nearly equal bytes."""
    rows = document_shards(documents(spark, sf_dir), 24)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return rows.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that each document names."""
    rows = license_mentions(documents(spark, sf_dir))
    words = F.transform("phrases", lambda phrase: phrase["word"])
    base = F.transform("phrases", lambda phrase: phrase["label"])
    every = F.concat(base, F.transform("detections", lambda found: found["label"]))
    certainty = F.array_max(F.concat(F.transform("phrases", lambda _: F.lit(1.0)), F.transform("detections", lambda found: found["certainty"])))
    return rows.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(every)), ",").alias("labels"),
        F.coalesce(certainty, F.lit(0.0)).alias("score"),
    )


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of passwords, keys and random strings in each document."""
    docs = documents(spark, sf_dir)
    rows = secret_spans(docs, trained_ratios(labelled_samples(docs)))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return rows.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark texts, with every document's score."""
    return resembling_documents(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
