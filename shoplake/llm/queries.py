"""The corpus operators applied to a folder of tables, ``documents`` and ``labels`` among them.

Each function takes a Spark session and the folder, and returns one row per
document unless it says otherwise.  ``held_out`` marks documents that a model
did not learn from.
"""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (benchmark_overlap, exact_dedup, language_id, mixing, ngram_model, packing, quality_classifier,
                          quality_rules, repeated_passages, secret_scan, simhash, vector_codes)
from shoplake.llm.text import id_bucket, saved


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/labels.parquet")


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every text, learnt from three quarters of the documents."""
    docs, held_out = _documents(spark, sf_dir), id_bucket("doc_id", 4) == 2
    model = language_id.learn(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts behind it."""
    return quality_rules.judge_quality(_documents(spark, sf_dir), _labels(spark, sf_dir))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the one that stays of those with the same text."""
    return exact_dedup.exact_duplicates(_documents(spark, sf_dir)).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets found in every document: counts by kind and the places, as ``kind:start:end``."""
    found, base = secret_scan.scan(_documents(spark, sf_dir)), secret_scan.KINDS[:3]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(listed(of(*base)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is a good one, learnt from the labels of four fifths of the documents."""
    rows = saved(quality_classifier.features(_documents(spark, sf_dir), "text", "doc_id"))
    held_out = id_bucket("doc_id", 5) == 0
    labels = _labels(spark, sf_dir).select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.learn(rows.where(~held_out).join(labels, "doc_id"))
    return rows.select("doc_id", held_out.alias("held_out"), model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def ids_crc32(ids: np.ndarray) -> int:
    """crc32 of token ids as little-endian unsigned 32-bit numbers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per piece of a document: its tokens' checksum and its place in a sequence of 1024 tokens."""
    pieces = saved(packing.tokenise(docs, tokenizer, size=1024, end_id=2, summary=ids_crc32))
    return packing.pack(pieces, size=1024).select(
        F.col("id").alias("doc_id"), "piece", "start", "length", F.col("summary").alias("ids_crc32"), "sequence_id",
        "offset")


def tokenizer_file() -> str:
    """The tokenizer used for packing, from the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document goes when all are packed into sequences; one row per piece."""
    return pack_documents(_documents(spark, sf_dir), tokenizer_file())


def repeated_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages to remove because an earlier document, or place, has them; one row per span.

    Offsets are those of the original text; ``first_doc_id`` names an earlier document with the passage.
    """
    return repeated_passages.repeated_passages(_documents(spark, sf_dir)).select(
        F.col("id").alias("doc_id"), "start", "end", F.col("first_id").alias("first_doc_id"), "first_start")


def text_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How usual each document's words are, under a model counted over four fifths of the documents."""
    docs, held_out = _documents(spark, sf_dir), id_bucket("doc_id", 5) == 1
    model = ngram_model.train(docs.where(~held_out))
    return ngram_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "perplexity")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix by source weights takes from each document."""
    return mixing.mix(_documents(spark, sf_dir)).select(
        F.col("id").alias("doc_id"), "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return simhash.near_duplicates(_documents(spark, sf_dir)).select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def compressed_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The short code of every whole vector of ``embeddings``, what it loses, and what its label loses in all."""
    codes, books = vector_codes.compress(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), carry=("label",))
    codes = saved(codes)
    of_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    written = F.array_join(F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return codes.join(of_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias("vec_id"), written.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items too, and in how many."""
    found = benchmark_overlap.find_overlap(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
