"""Named jobs over the stored tables: each takes (spark, base_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.llm import (archives, class_model, decontamination, exact_dedup, fill_in_middle, licenses, near_duplicates,
                           quality, secrets, segmentation, token_counts, toxicity)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.classify_quality(read_table(spark, base_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return decontamination.benchmark_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return exact_dedup.exact_duplicates(read_table(spark, base_dir, "documents"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return token_counts.count_tokens(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    return near_duplicates.near_duplicates(read_table(spark, base_dir, "documents"))


def sampled_segmentations(spark: SparkSession, base_dir: str) -> DataFrame:
    return segmentation.sample_segmentations(read_table(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, then read every record back for its digest columns."""
    index = archives.write_archives(read_table(spark, base_dir, "pages"))
    return archives.read_records(index, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_log_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    return class_model.score_texts(read_table(spark, base_dir, "documents"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    return toxicity.score_toxicity(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    return licenses.scan_licences(read_table(spark, base_dir, "documents"))


def fill_in_middle_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents rearranged, with digests of the result and of the text restored from it."""
    rearranged = fill_in_middle.fill_in_middle(read_table(spark, base_dir, "documents"))
    return rearranged.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                             F.sha2(fill_in_middle.restored(), 256).alias("restored_sha256"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets per document: counts of those that a pattern finds, a digest of these spans, and all spans."""
    found = F.col("secrets")
    patterns = F.filter(found, lambda s: s.kind != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter(found, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return secrets.scan_secrets(read_table(spark, base_dir, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(secrets.listed(patterns), 256).alias("base_sha256"), secrets.listed(found).alias("spans"))
