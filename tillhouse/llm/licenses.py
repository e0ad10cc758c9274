"""Detect license statements in text using the prioritized rules in `license_rules`."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    lit,
)

from tillhouse.llm import batches
from tillhouse.llm.license_rules import RULES, Rule

# Words are runs of ASCII letters, digits and non-ASCII bytes. Every other byte maps to a space.
_WORD_BYTE_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)
_KEYWORDS = re.compile(r"<([^<>]+)>")

_SCAN_SCHEMA = (
    "n_words long, detections array<struct<first_word: long, last_word: long, label: string,"
    " priority: int, pinned: boolean, suppressed: boolean>>"
)


class Detection(NamedTuple):
    """A rule match. Word offsets are zero-based and inclusive at both ends."""

    first_word: int
    last_word: int
    label: str
    priority: int
    pinned: bool
    suppressed: bool


class LicenseScanner:
    """Match compiled rules against text, skipping rules whose keywords do not appear in it."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._patterns = []
        self._gated: dict[bytes, list[int]] = defaultdict(list)
        for rule_idx, rule in enumerate(rules):
            if not (keyword_match := _KEYWORDS.search(rule.pattern)):
                raise ValueError(f"The rule {rule.pattern!r} marks no <keyword>.")
            for keyword in keyword_match[1].encode().split(b"|"):
                self._gated[keyword].append(rule_idx)
            # Keywords only match whole words, so the prefilter cannot cause false negatives.
            pattern = _KEYWORDS.sub(r"(?<= )(?:\1)(?= )", rule.pattern)
            self._patterns.append(re.compile(f" (?:{pattern})(?= )".encode()))
        self._keywords = frozenset(self._gated)

    def _spans(self, rule_idx: int, text: bytes) -> Iterator[tuple[int, int]]:
        offset = spaces_seen = 0
        while match := self._patterns[rule_idx].search(text, offset):
            first_word = spaces_seen + text.count(b" ", offset, match.start())
            yield first_word, first_word + match[0].count(b" ") - 1
            offset = match.start() + 1
            spaces_seen = first_word + 1

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the word count and all detections, ordered by position.

        A match is suppressed if it is contained in another of equal or higher priority. Ties on
        both span and priority go to the earlier rule. Pinned rules are never suppressed.
        """
        words = text.lower().translate(_WORD_BYTE_TABLE).split()
        keywords = self._keywords.intersection(words)
        candidate_rules = {
            rule_idx for keyword in keywords for rule_idx in self._gated[keyword]
        }
        normalized_text = b" %b " % b" ".join(words) if candidate_rules else b""
        matches = sorted(
            (first, -last, -self._rules[rule_idx].priority, rule_idx)
            for rule_idx in candidate_rules
            for first, last in self._spans(rule_idx, normalized_text)
        )
        # Highest end offset seen so far for each priority. Matches are sorted by start offset,
        # so comparing end offsets is enough to check containment.
        max_ends: dict[int, int] = {}
        detections = []
        for first, neg_last, _, rule_idx in matches:
            (label, _, priority, pinned), last = self._rules[rule_idx], -neg_last
            is_contained = any(
                other >= priority and end >= last for other, end in max_ends.items()
            )
            max_ends[priority] = max(max_ends.get(priority, last), last)
            suppressed = is_contained and not pinned
            detections.append(
                Detection(first, last, label, priority, pinned, suppressed)
            )
        return len(words), detections


def distinct_labels(detections: Column) -> Column:
    """Return the sorted, distinct, non-null labels from an array of detections."""
    return array_sort(array_distinct(array_compact(detections["label"])))


def scan_licenses(docs_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return `doc_id`, `n_words`, `detections`, `labels` and `score` for each document.

    `labels` comes from the unsuppressed detections, and `score` is the highest priority behind
    those labels divided by 100. Texts are never truncated, and matching ignores punctuation and
    ASCII case. Null or empty text has no words or labels and scores 0. Rows are processed
    independently, so null and duplicate IDs pass through.
    """
    scanner = batches.WorkerSingleton(
        docs_df.sparkSession, partial(LicenseScanner, rules)
    )
    scan_batch = batches.vectorize_row_function(
        lambda text: scanner.get().scan(text), _SCAN_SCHEMA
    )
    scanned_df = batches.map_texts(
        docs_df, lambda texts: scan_batch(texts.cast("binary")), _SCAN_SCHEMA
    )
    valid_detections = F.filter(
        "detections", lambda d: ~d.suppressed & d.label.isNotNull()
    )
    score = coalesce(array_max(valid_detections["priority"]), lit(0)) / 100
    return scanned_df.withColumns(
        {"labels": distinct_labels(valid_detections), "score": score}
    )
