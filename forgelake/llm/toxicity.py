"""Toxicity scoring with a weighted finite-state clause grammar.

Each text is split into clauses, each token is mapped to its class, and the grammar assigns each clause a weight.
Training on labelled documents learns insult stems missing from the built-in lexicon, and the evidence threshold
for classifying a document as toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, explode, length, xxhash64

from forgelake.llm.abuse_grammar import (
    HARM,
    INSULT,
    LEXICON,
    SUSPECT,
    WORD,
    build_clause_grammar,
)
from forgelake.llm.frames import make_text_udf, expand_struct
from forgelake.operators.grouping import summarize
from forgelake.storage.staging import Stage, staging

_CLAUSE = re.compile(r"[^.!?;\n]+")
_TOKEN = re.compile(r"[^\W\d_]+(?:(?<=n)'t|'(?:s|re|ll)\b)?|[\"“”„«»,:–—]")
# A word's stems are all its prefixes within these limits on stem length and stripped suffix length.
_MIN_STEM_LETTERS = 4
_MAX_ENDING_LETTERS = 4
# Minimum precision (share of a stem's uses in toxic documents) and log-likelihood ratio against the base rate.
_PRECISIONS = {INSULT: 0.98, SUSPECT: 0.7}
_MIN_SIGNIFICANCE = 8
_MAX_CANDIDATE_STEMS = 5000
_EVIDENCE_SCHEMA = (
    "evidence double, clauses array<struct<start: int, end: int, weight: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity scorer. ``stems`` maps learned stems to token classes; evidence equal to ``threshold`` scores 0.5."""

    stems: Mapping[str, str] = field(default_factory=dict)
    threshold: float = 0.5

    def score(self, documents: DataFrame) -> DataFrame:
        """Add the matched ``clauses`` with their character ranges and weights, their ``evidence``, and a ``score``.

        Evidence is the highest clause weight, plus half of the second, a quarter of the third and so on, so that weak
        matches do not accumulate in long texts. Scoring uses only the text, without truncation. Null or empty text
        scores 0. Rows are scored independently, so duplicates are preserved and no shuffle is needed.
        """
        evidence_df = expand_struct(
            documents,
            make_text_udf(_ClauseMatcher(self.stems).weigh, _EVIDENCE_SCHEMA)("text"),
        )
        odds = F.pow(col("evidence") / self.threshold, 4)
        return evidence_df.withColumn("score", odds / (1 + odds))


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, sample_size: int = 5000
) -> ToxicityModel:
    """Train on at most ``sample_size`` labelled documents. ``labels`` must have ``doc_id`` and ``toxic`` columns.

    Null labels and null ids are ignored, and conflicting labels resolve to 1. Returns the built-in model unless the
    sample contains both classes. At most 5000 stems are learned, in descending order of significance.
    """
    valid_labels = summarize(
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)"),
        ["doc_id"],
        toxic="max(toxic) = 1",
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id")).limit(sample_size)
    with staging(documents.sparkSession) as stage:
        labelled_docs = documents.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        deduped_docs = summarize(labelled_docs, ["doc_id", "toxic"], text="min(text)")
        sample = stage(summarize(deduped_docs, ["text", "toxic"], doc_id="min(doc_id)"))
        if sample.select("toxic").distinct().count() < 2:
            return ToxicityModel()
        model = ToxicityModel(_learn_stems(sample, stage))
        scored = model.score(sample).select("evidence", "toxic").toPandas()
    return replace(
        model,
        threshold=_best_threshold(
            scored["evidence"].to_numpy(), scored["toxic"].to_numpy()
        ),
    )


def _learn_stems(sample: DataFrame, stage: Stage) -> dict[str, str]:
    """Greedily select stems by significance, keeping those that cover enough additional toxic documents.

    This excludes rare words that only happen to appear in a heavily duplicated toxic document.
    """
    baseline_hits = ToxicityModel().score(sample.where("toxic")).where("score >= 0.5")
    covered_ids = {row["doc_id"] for row in baseline_hits.select("doc_id").collect()}
    learned_stems = {}
    for candidate in _candidate_stems(sample, stage).collect():
        doc_ids = {use["doc_id"] for use in candidate["toxic_uses"]}
        if len(doc_ids - covered_ids) > len(doc_ids) / 20:
            covered_ids |= {
                use["doc_id"] for use in candidate["toxic_uses"] if use["forms"] > 1
            }
            if candidate["precision"] >= _PRECISIONS[INSULT]:
                covered_ids |= doc_ids
            learned_stems[candidate["stem"]] = (
                INSULT
                if candidate["sure_precision"] >= _PRECISIONS[INSULT]
                else SUSPECT
            )
    return learned_stems


def _candidate_stems(sample: DataFrame, stage: Stage) -> DataFrame:
    """Return stems significantly overrepresented in toxic documents. Each word form counts once per document."""
    stems = explode(
        make_text_udf(_count_stems, "stems map<string, int>")("text")["stems"]
    ).alias("stem", "forms")
    stem_counts = summarize(
        sample.select("doc_id", "toxic", stems),
        ["stem"],
        toxic_uses="collect_list(if(toxic, struct(doc_id, forms), NULL))",
        in_toxic="sum(if(toxic, forms, 0))",
        uses="sum(forms)",
    )
    stem_counts = stage(stem_counts)
    base_rate = stem_counts.selectExpr("(sum(in_toxic) + 1) / (sum(uses) + 2)").scalar()
    stem_stats = stem_counts.withColumn("chance", base_rate).selectExpr(
        "*",
        "in_toxic / uses AS precision",
        "in_toxic / (uses + 1) AS sure_precision",
        "in_toxic * ln(precision / chance) + nvl((uses - in_toxic) * ln((1 - precision) / (1 - chance)), 0) AS ratio",
    )
    is_predictive = f"size(toxic_uses) > 1 AND precision >= greatest({_PRECISIONS[SUSPECT]}, chance)"
    significant = stem_stats.where(f"{is_predictive} AND ratio >= {_MIN_SIGNIFICANCE}")
    return significant.orderBy(desc("ratio"), desc(length("stem")), "stem").limit(
        _MAX_CANDIDATE_STEMS
    )


def _best_threshold(evidence: np.ndarray, is_toxic: np.ndarray) -> float:
    """Return the midpoint between adjacent evidence values that minimizes misclassifications."""
    values = np.union1d(evidence, [0, ToxicityModel.threshold])
    thresholds = (values[:-1] + values[1:]) / 2
    false_negatives = np.sort(evidence[is_toxic]).searchsorted(thresholds)
    true_negatives = np.sort(evidence[~is_toxic]).searchsorted(thresholds)
    return float(thresholds[np.argmin(false_negatives - true_negatives)])


class _ClauseMatcher:
    """Matches clauses against the grammar. Clauses without an attack word cannot match, so a prefilter skips them."""

    def __init__(self, stems: Mapping[str, str]):
        self._stems = stems
        self._grammar = build_clause_grammar()
        attack_words = [
            word
            for word, token_class in LEXICON.items()
            if token_class in (INSULT, HARM)
        ]
        self._any_attack = "|".join([*attack_words, *stems])

    def weigh(self, texts: pa.Array) -> Sequence:
        texts_with_flags = zip(texts, self._may_attack(texts))
        clauses = [
            list(self._matches(text.as_py())) if is_candidate else []
            for text, is_candidate in texts_with_flags
        ]
        sorted_weights = (
            sorted((weight for _, _, weight in matches), reverse=True)
            for matches in clauses
        )
        return [
            math.fsum(w * 0.5**rank for rank, w in enumerate(weights))
            for weights in sorted_weights
        ], clauses

    def _matches(self, text: str) -> Iterator[tuple[int, int, float]]:
        clauses = list(_CLAUSE.finditer(text))
        for clause, is_candidate in zip(
            clauses, self._may_attack(pa.array([clause[0] for clause in clauses]))
        ):
            if is_candidate and (
                weight := self._grammar.total_weight(
                    map(self._class_of, _tokenize(clause[0]))
                )
            ):
                yield *clause.span(), weight

    def _may_attack(self, texts: pa.Array) -> list[bool | None]:
        return pc.match_substring_regex(
            texts, self._any_attack, ignore_case=True
        ).to_pylist()

    def _class_of(self, token: str) -> str:
        return LEXICON.get(token) or next(
            filter(None, map(self._stems.get, _get_stems(token))), WORD
        )


def _tokenize(text: str) -> list[str]:
    return _TOKEN.findall(text.lower().replace("’", "'"))


def _get_stems(word: str) -> list[str]:
    return [
        word[:end]
        for end in range(
            len(word), max(_MIN_STEM_LETTERS, len(word) - _MAX_ENDING_LETTERS) - 1, -1
        )
    ]


def _count_stems(texts: pa.Array) -> list[list[Counter]]:
    """Count the distinct words per stem in each text."""
    return [
        [
            Counter(
                stem for word in set(_tokenize(text or "")) for stem in _get_stems(word)
            )
            for text in texts.tolist()
        ]
    ]
