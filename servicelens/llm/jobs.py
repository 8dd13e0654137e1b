"""Jobs over a folder of input tables: each takes a session and the folder
that holds ``documents.parquet`` and its companions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import (decontamination, divergence, fuzzy_lines, mixing, near_duplicates, ngram_classifier, quality,
               repeats, secret_scan, sharding, tokens, toxicity)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return decontamination.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds a context of 4096."""
    return tokens.token_counts(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the target mix takes of each document."""
    return mixing.mixture(table(spark, folder, "documents")).drop("source")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from the labelled ones."""
    return toxicity.toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for each document."""
    return quality.quality_report(table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), size=4)


def similar_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document that nearly repeat an earlier line."""
    return fuzzy_lines.repeated_lines(table(spark, folder, "documents"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate secrets in the documents, judged as people judged findings."""
    return secret_scan.judged_runs(table(spark, folder, "documents"), table(spark, folder, "secret_labels"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of earlier documents."""
    return repeats.without_repeats(table(spark, folder, "documents")).selectExpr(
        "doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) AS kept_sha256")


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and slot along the Hilbert curve."""
    return sharding.along_curve(table(spark, folder, "documents"), shards=16).selectExpr(
        "doc_id", "size", "text_crc32", "'rows' AS law", "shard", "slot", "CAST(NULL AS int) AS grown_shard", "cell")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned from the labelled ones. Ids whose
    crc32 leaves no remainder on division by 5 are held out."""
    docs = table(spark, folder, "documents")
    held_out = "crc32(CAST(doc_id AS string)) % 5 = 0"
    labels = table(spark, folder, "labels").where(f"NOT ({held_out})").selectExpr("doc_id", "quality AS label")
    return ngram_classifier.scores(docs, ngram_classifier.trained(docs, labels)).selectExpr(
        "doc_id", f"{held_out} AS held_out", "score", "CAST(score >= 0.3 AS int) AS predicted")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's vocabulary is from the others of its language."""
    return divergence.source_divergence(table(spark, folder, "documents"))
