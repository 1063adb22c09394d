"""License detection using prioritized signature rules.

A single Aho-Corasick pass prefilters each text by keyword, and only rules with a matching keyword run their
regular expressions. Overlapping detections are then resolved. A detection contained in a longer one is
suppressed, so the LGPL is not also reported as the GPL. For partial overlaps, the earlier rule takes
precedence. The rules are defined in ``license_rules.txt``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from importlib.resources import files

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    expr,
    lit,
)

from forgelake.llm.frames import make_text_udf, expand_struct

_BEFORE_VERSION = "(?: (?:v|ver|version) ?| )"
# Translation table that lowercases ASCII letters, keeps digits and non-ASCII bytes, and maps the rest to spaces.
_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_DETECTION = "struct<label: string, kind: string, confidence: double, start: long, end: long, suppressed: boolean>"


@dataclass(frozen=True)
class Rule:
    """A regex ``pattern`` over whole lowercase words, evaluated only on texts that contain one of the ``keywords``."""

    label: str
    kind: str
    confidence: float
    keywords: tuple[str, ...]
    pattern: str


def standard_rules() -> list[Rule]:
    """Load the built-in rules in priority order."""
    rules, kind, confidence = [], "", ""
    for line in (
        files("forgelake.llm")
        .joinpath("license_rules.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    ):
        if line.startswith("["):
            kind, confidence = line.strip("[]").split()
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(": ", 2)
            pattern = pattern.replace("~", _BEFORE_VERSION)
            rules.append(
                Rule(
                    label, kind, float(confidence), tuple(keywords.split(", ")), pattern
                )
            )
    return rules


def scan_licenses(
    documents: DataFrame, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Add ``n_words``, ``detections``, and the ``licenses`` and highest ``score`` among unsuppressed detections.

    Each detection has its rule's label, kind and confidence, a word range ``[start, end)`` and a ``suppressed`` flag.
    A rule with confidence 0 only suppresses other detections. For identical ranges, the earlier rule takes precedence.
    Null or empty texts have no detections and score 0. Long texts are not truncated. Rows are processed
    independently, so duplicates are preserved and no shuffle is needed.
    """
    scanner = _LicenseScanner(standard_rules() if rules is None else rules)
    scanned = expand_struct(
        documents,
        make_text_udf(scanner.scan, f"n_words long, detections array<{_DETECTION}>")(
            "text"
        ),
    )
    accepted = expr(
        "filter(detections, found -> NOT found.suppressed AND found.confidence > 0)"
    )
    return scanned.withColumns(
        {
            "licenses": array_sort(array_distinct(accepted["label"])),
            "score": coalesce(array_max(accepted["confidence"]), lit(0.0)),
        }
    )


class _LicenseScanner:
    def __init__(self, rules: Sequence[Rule]):
        if not rules:
            raise ValueError("a scan needs at least one rule")
        self._rules = rules
        self._gate = ahocorasick.Automaton()
        for priority, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._gate.add_word(keyword, (*self._gate.get(keyword, ()), priority))
        self._gate.make_automaton()

    def scan(self, texts: pa.Array) -> Sequence:
        word_counts, detections = [], []
        for text in texts.cast(pa.large_binary()).to_pylist():
            words = (text or b"").translate(_WORD_BYTES).split()
            word_counts.append(len(words))
            detections.append(
                list(
                    self._detect(b" ".join([b"", *words, b""]).decode(errors="replace"))
                )
            )
        return word_counts, detections

    def _detect(self, normalized_text: str) -> Iterator[tuple]:
        """Yield the detections in a normalized text, where every word has a single space on each side."""
        candidate_priorities = {
            priority
            for _, priorities in self._gate.iter(normalized_text)
            for priority in priorities
        }
        matches = [
            (*regex_match.span(), priority)
            for priority in candidate_priorities
            for regex_match in re.finditer(
                f" (?:{self._rules[priority].pattern})(?= )", normalized_text
            )
        ]
        accepted = _resolve_overlaps(matches)
        start_word = char_offset = 0
        for match in sorted(matches):
            start = match[0]
            end = match[1]
            rule = self._rules[match[2]]
            start_word = start_word + normalized_text.count(" ", char_offset, start)
            char_offset = start
            end_word = start_word + normalized_text.count(" ", start, end)
            yield rule.label, rule.kind, rule.confidence, start_word, end_word, match not in accepted


def _resolve_overlaps(matches: list[tuple[int, int, int]]) -> set[tuple[int, int, int]]:
    """Return the ``(start, end, priority)`` matches that are not suppressed.

    A match is suppressed if another match contains it, or if it overlaps an accepted match from an earlier rule.
    """
    outermost, max_end = [], 0
    for start, end, priority in sorted(
        matches, key=lambda match: (match[0], -match[1], match[2])
    ):
        if end > max_end:
            outermost.append((priority, start, end))
            max_end = end
    accepted, covered = set(), np.zeros(max_end, bool)
    for priority, start, end in sorted(outermost):
        if not covered[start:end].any():
            covered[start:end] = True
            accepted.add((start, end, priority))
    return accepted
