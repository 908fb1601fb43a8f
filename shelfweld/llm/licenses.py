"""Scanning documents for license statements with ordered signature rules.

One pass of an Aho-Corasick automaton finds the keywords in a text, and only the signatures behind those are
tried; for most texts that is none. Overlapping matches are then resolved: a match gives way to one of higher
priority that it touches, and to one of its own priority that contains it. So "GNU Lesser General Public License,
version 3" is LGPL 3.0, and not also GPL 3.0 or a bare mention. The scan needs no shuffle.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    concat,
    create_map,
    lit,
    sort_array,
    try_element_at,
)

from shelfweld.llm.license_signatures import (
    BASE_PHRASES,
    CONFIDENCE,
    SIGNATURES,
    MatchKind,
    Signature,
)
from shelfweld.llm.steps import select_id_and_text
from shelfweld.llm.texts import ALPHANUMERIC_TABLE, Columns, TextBatch, map_texts

_DETECTIONS_SCHEMA = (
    "array<struct<label: string, priority: int, start: long, stop: long>>"
)


class Detection(NamedTuple):
    """A match from word ``start``, counted from 0, up to but excluding word ``stop``."""

    label: str
    priority: int
    start: int
    stop: int


def scan_licenses(
    docs: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per input row: ``doc_id``, ``n_words``, ``base`` and ``detections``, their ``labels``, and a ``score``.

    ``base`` lists every place of the ``BASE_PHRASES``, which nothing suppresses, and ``detections`` the signature
    matches that are left after resolving overlaps. The score is the confidence of the strongest of those, or 0.

    Words are runs of ASCII letters and digits and of characters beyond ASCII. A null text is empty. Each row is
    scanned on its own, so repeated rows and rows without an id come out like any other.
    """
    schema = f"doc_id long, n_words long, base {_DETECTIONS_SCHEMA}, detections {_DETECTIONS_SCHEMA}"
    scanned = map_texts(
        select_id_and_text(docs, id_col, text_col),
        LicenseScanner(signatures).scan_batch,
        schema,
    )
    confidence = create_map(
        *(
            lit(each)
            for kind, value in CONFIDENCE.items()
            for each in (int(kind), value)
        )
    )
    score = coalesce(
        try_element_at(confidence, array_max("detections.priority")), lit(0.0)
    )
    return scanned.withColumns(
        {"labels": distinct_labels(concat("base", "detections")), "score": score}
    )


def distinct_labels(detections: Column) -> Column:
    """The distinct labels of a list of detections, sorted."""
    return sort_array(array_distinct(detections["label"]))


class LicenseScanner:
    """The signatures behind their keywords. The automaton and the patterns are built on first use, in the task."""

    def __init__(self, signatures: Sequence[Signature]):
        base = [
            Signature(MatchKind.MENTION, label, phrase, phrase)
            for phrase, label in BASE_PHRASES.items()
        ]
        self._rules = [*base, *signatures]
        self._patterns: dict[int, re.Pattern] = {}

    def scan_batch(self, rows: pa.RecordBatch, texts: TextBatch) -> Columns:
        n_words, base, detections = zip(*map(self.scan, texts.each), strict=True)
        return {
            "doc_id": rows["doc_id"],
            "n_words": n_words,
            "base": base,
            "detections": detections,
        }

    def scan(self, text: bytes) -> tuple[int, list[Detection], list[Detection]]:
        """The number of words, the base phrases and the resolved matches of one text."""
        words = text.translate(ALPHANUMERIC_TABLE).split()
        plain = b" ".join([b"", *words, b""]).decode(errors="replace")
        gated = sorted(
            {number for _, numbers in self._keywords.iter(plain) for number in numbers}
        )
        matches = [
            (number, match.span())
            for number in gated
            for match in self._pattern(number).finditer(plain)
        ]
        spaces = [space.start() for space in re.finditer(" ", plain)] if matches else []
        base, others = [], []
        for number, span in matches:
            rule = self._rules[number]
            detection = Detection(
                rule.label,
                int(rule.kind),
                *(bisect_left(spaces, edge) for edge in span),
            )
            (base if number < len(BASE_PHRASES) else others).append(detection)
        return (
            len(words),
            sorted(base, key=lambda found: found.start),
            resolve_overlaps(others, len(words)),
        )

    @cached_property
    def _keywords(self) -> ahocorasick.Automaton:
        behind = defaultdict(list)
        for number, rule in enumerate(self._rules):
            behind[rule.keyword].append(number)
        automaton = ahocorasick.Automaton()
        for keyword, numbers in behind.items():
            automaton.add_word(keyword, numbers)
        automaton.make_automaton()
        return automaton

    def _pattern(self, number: int) -> re.Pattern:
        if number not in self._patterns:
            self._patterns[number] = re.compile(
                f" (?:{self._rules[number].pattern})(?= )"
            )
        return self._patterns[number]


def resolve_overlaps(detections: Sequence[Detection], n_words: int) -> list[Detection]:
    """What is left, in text order, after priority and containment. Of two alike, the earlier signature wins."""
    taken, kept = bytearray(n_words), []
    in_order = sorted(
        detections, key=lambda found: (-found.priority, found.start, -found.stop)
    )
    for _, peers in groupby(in_order, key=lambda found: found.priority):
        survivors, reach = [], 0
        for found in peers:
            if found.stop > reach and not any(taken[found.start : found.stop]):
                survivors.append(found)
            reach = max(reach, found.stop)
        for found in survivors:
            taken[found.start : found.stop] = b"\1" * (found.stop - found.start)
        kept += survivors
    return sorted(
        (found for found in kept if found.priority != MatchKind.DECOY),
        key=lambda found: found.start,
    )
