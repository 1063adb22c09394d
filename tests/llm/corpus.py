"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forgelake.llm.queries import DOCUMENTS
from tests.builders import make_arrow_table, make_input_df

# Output and intermediate column names used by the operators, plus one that needs quoting.
_CONFLICTING_COLUMNS = "key row size score kept spans length offset bin node group taken n_words n_bytes fingerprint x.y".split()


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéß"
) -> str:
    """Generate random text with about ten words per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )
    return "".join(word + rng.choice(" " * 9 + "\n") for word in words).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or 0,
    }


def make_numbered_documents(
    texts: Iterable[str | None], first: int = 0, **columns
) -> list[dict]:
    return [
        make_document(doc_id, text, **columns)
        for doc_id, text in enumerate(texts, first)
    ]


def make_edge_case_rows() -> list[dict]:
    """Build rows covering nulls in every column, empty and very long texts, a duplicate row and a duplicate ID."""
    return [
        make_document(-1, None),
        make_document(-2, ""),
        make_document(-3, " \t\n\x0b\x0c\r"),
        make_document(-4, generate_text(1004, 90), lang=None),
        make_document(-5, generate_text(1005, 90), source=None),
        make_document(None, generate_text(1006, 90)),
        make_document(-7, generate_text(1007, 120_000)),
        *[make_document(-8, generate_text(1008, 90))] * 2,
        make_document(-9, generate_text(1009, 90)),
        make_document(-9, generate_text(1010, 95)),
        make_document(2**62, "\x00 😀 a b İ"),
        dict.fromkeys(make_document(0, "")),
    ]


def make_corpus_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to expose name collisions."""
    return (
        make_input_df(spark, DOCUMENTS, rows)
        .withColumns({name: lit("extra") for name in _CONFLICTING_COLUMNS})
        .repartition(3)
    )


def write_corpus(
    output_dir: Path, rows: Iterable[dict], labels: Iterable[dict] = ()
) -> str:
    pq.write_table(make_arrow_table(DOCUMENTS, rows), output_dir / "documents.parquet")
    pq.write_table(
        make_arrow_table("doc_id bigint, toxic int", labels),
        output_dir / "labels.parquet",
    )
    return str(output_dir)


def read_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
