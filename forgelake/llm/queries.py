"""The corpus operators as functions of ``(spark, data_dir)``, over a folder that holds ``documents.parquet``."""

from __future__ import annotations

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, expr

from forgelake.llm import packing
from forgelake.llm.language import train_language_model
from forgelake.llm.licenses import scan_licenses
from forgelake.llm.mixing import mix_sources
from forgelake.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from forgelake.llm.quality import evaluate_quality
from forgelake.llm.repeats import remove_repeats
from forgelake.llm.tokens import count_tokens, vocabulary_path
from forgelake.llm.toxicity import train_toxicity_model
from forgelake.session import configure

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SEQUENCE_TOKENS = 1024


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document corpus from ``data_dir``."""
    return configure(spark).read.parquet(f"{data_dir}/documents.parquet")


def repeating_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source, cycling through 5, 2, 1."""
    return list(islice(cycle((5, 2, 1)), len(sources)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mixture the same size as the corpus."""
    mixture = mix_sources(read_documents(spark, data_dir), repeating_weights)
    return mixture.taken().select(
        "key.doc_id", "size", "source_size", "target", "taken", "source"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate passages of at least 400 bytes, and hash the remaining text.

    Duplicate passages of more than 50 words are often under 400 bytes, so their bytes are also reported.
    """
    texts = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeats(texts, min_bytes=400, passage_words=51).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "n_passage_bytes",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_documents(spark, data_dir).withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = train_language_model(documents.filter("NOT held_out"))
    return model.identify(documents).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates at a similarity threshold of 0.85 and flag the id retained for each group."""
    groups = group_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(0.85)
    )
    return groups.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1024-token sequences and return each chunk's position and token id checksum."""
    documents = read_documents(spark, data_dir)
    chunks = packing.chunk_documents(documents, vocabulary_path(), SEQUENCE_TOKENS)
    checksummed = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_items(
        checksummed, SEQUENCE_TOKENS, packing.estimate_partition_count(documents)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a grammar model, holding out a fifth of the labels from training."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = train_toxicity_model(
        documents, spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    )
    predicted = expr("int(score >= 0.5) AS predicted")
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rule and its language and source thresholds."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = evaluate_quality(read_documents(spark, data_dir))
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        array_join("failed_signals", ",").alias("reasons"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents with more than 512 tokens."""
    counts = count_tokens(read_documents(spark, data_dir), vocabulary_path())
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", "n_tokens > 512 AS over_limit"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and where the three base phrases match, including suppressed matches."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    return scanned.withColumn(
        "base", expr("filter(detections, found -> found.kind = 'phrase')")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_union(base.label, licenses)), ',') AS labels",
        "score",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test whether ``doc_id`` hashes to ``fold`` among ``of`` deterministic folds. A null id matches no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
