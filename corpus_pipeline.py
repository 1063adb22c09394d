"""Build packed training sequences from raw documents: language ID, deduplication, source mixing and packing.

Each stage consumes the previous stage's output, and all but the last preserve the input columns, including extra
ones. Long texts are not truncated, and empty input produces empty output.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``, where ``DATA_DIR`` contains ``documents.parquet``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from forgelake.llm.frames import settle
from forgelake.llm.language import train_language_model
from forgelake.llm.mixing import mix_sources
from forgelake.llm.near_duplicates import without_near_duplicates
from forgelake.llm.packing import pack_documents
from forgelake.llm.queries import SEQUENCE_TOKENS, read_documents, repeating_weights
from forgelake.llm.repeats import deduplicate_substrings
from forgelake.llm.tokens import vocabulary_path
from forgelake.session import get_session
from forgelake.storage.staging import staging

PASSAGE_WORDS = 51


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the corpus's labelled languages.

    Null and empty texts are dropped. Duplicate rows and rows with nulls in other columns are classified like any
    other document.
    """
    return train_language_model(docs).keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity of at least 0.8).

    The smallest id is kept, with nulls ordered last. Duplicate rows collapse to one. All texts without words are kept.
    """
    return without_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove remaining duplicate substrings of over 50 words, or of 400 bytes, and drop documents left empty.

    Every occurrence is removed, including across duplicate rows. Null, empty and short texts are unchanged.
    """
    return deduplicate_substrings(docs, min_words=PASSAGE_WORDS).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so that each source reaches its target weight.

    Null is treated as a separate source. Texts without words are dropped, and duplicate rows count individually.
    """
    return mix_sources(docs, repeating_weights).resample(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning the token ids and sequence position of each chunk.

    Every copy of a duplicated document is packed. A null or empty text produces only the end token.
    """
    return pack_documents(docs, vocabulary_path(), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", cut_repeats),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    *intermediate_steps, final_step = (step for _, step in STAGES)
    with staging(spark) as stage:
        for step in intermediate_steps:
            docs = settle(step(spark, docs, sf_dir), stage)
        return settle(final_step(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(get_session(), arguments.data_dir).write.parquet(arguments.output)
