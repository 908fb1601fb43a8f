"""Select the best matching book for each edition.

A book is a *candidate* for an edition if their raw titles are similar, ignoring case and word
order, and its author list contains the edition's author.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from shelfweld.functions.similarity import word_set_key
from shelfweld.operators.matching import (
    BOOK_LINK_SPEC,
    LinkSpec,
    LinkSource,
    link_by_author_rule,
)
from shelfweld.operators.similarity_join import TrigramJoin
from shelfweld.operators.skew import lookup_join
from shelfweld.session import run_concurrently
from shelfweld.sources.scratch import materialize


@dataclass(frozen=True)
class TitleIndex:
    """A source with signatures of its raw titles. The book index is built once and reused across edition batches."""

    side: LinkSource
    signed: DataFrame

    @classmethod
    def of(
        cls,
        source: DataFrame,
        name: str,
        spec: LinkSpec = BOOK_LINK_SPEC,
        carry: Sequence[str] = (),
    ) -> TitleIndex:
        side = LinkSource.of(source, name, spec, word_set_key, carry)
        return cls(
            side,
            materialize(
                TrigramJoin(spec.title_threshold).sign(
                    side.groups.dropna(), side.key, side.hand
                )
            ),
        )

    def parts(self) -> dict[str, DataFrame]:
        """Return the index as named DataFrames that can be saved for a later run."""
        return {
            "rows": self.side.rows,
            "groups": self.side.groups,
            "signed": self.signed,
        }

    @classmethod
    def from_parts(cls, name: str, parts: Mapping[str, DataFrame]) -> TitleIndex:
        return cls(LinkSource(name, parts["rows"], parts["groups"]), parts["signed"])


def build_title_indexes(
    books: DataFrame,
    editions: DataFrame,
    spec: LinkSpec = BOOK_LINK_SPEC,
    carry: Sequence[str] = (),
) -> list[TitleIndex]:
    return run_concurrently(
        books.sparkSession,
        lambda: TitleIndex.of(books, "l1", spec, carry),
        lambda: TitleIndex.of(editions, "l2", spec, carry),
    )


def candidate_links(
    books: TitleIndex, editions: TitleIndex, spec: LinkSpec = BOOK_LINK_SPEC
) -> DataFrame:
    """Return the links from each edition to all its candidate books."""
    title_matches = TrigramJoin(spec.title_threshold).match(
        books.signed, editions.signed, "l1_key", "l2_key"
    )
    return link_by_author_rule(
        title_matches, books.side, editions.side, spec.names_author
    )


def with_best_book(
    links: DataFrame, editions: LinkSource, how: str = "inner"
) -> DataFrame:
    """Add each edition's best linked book (``l1_id``, ``sim``) and its candidate count (``n_candidates``).

    Selects the highest score, breaking ties by lowest id. A ``left`` join keeps unmatched editions.
    """
    best_matches = links.groupBy(*editions.identity).agg(
        min_by("l1_group", struct(-col("sim"), "l1_group")).alias("l1_id"),
        F.max("sim").alias("sim"),
        F.sum("n_left").alias("n_candidates"),
    )
    return lookup_join(editions.rows, best_matches, editions.identity, how).drop(
        *editions.identity
    )


def best_candidates(
    books: TitleIndex,
    editions: TitleIndex,
    spec: LinkSpec = BOOK_LINK_SPEC,
    keep_misses: bool = False,
) -> DataFrame:
    """Return each edition's best candidate as ``l2_id, l1_id, sim``.

    With ``keep_misses``, unmatched editions are included with nulls.
    """
    best_matches = with_best_book(
        candidate_links(books, editions, spec),
        editions.side,
        "left" if keep_misses else "inner",
    )
    return best_matches.select("l2_id", "l1_id", "sim")
