"""Document fingerprints from closed syncmers, using only built-in Spark SQL functions.

A k-mer is a closed syncmer if its smallest s-mer by hash (leftmost on ties) is its first or last (Edgar,
"Syncmers are more sensitive than minimizers", 2021). Selection depends only on the k-mer, so a copied
passage has the same anchors wherever it occurs, and every passage of 2k - s bytes has at least one.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bateia.functions.columns import ColumnOrName
from bateia.llm.batches import select_id_and_text, text_or_empty
from bateia.operators.joins import splittable_join
from bateia.operators.shape import aggregate, project


@dataclass(frozen=True)
class Syncmers:
    """Selects anchors of `k` UTF-8 bytes by their `s`-byte substrings, at a density of about 2 / (k - s + 1)."""

    k: int = 28
    s: int = 8

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("s must be positive and smaller than k")

    def anchors(self, text: ColumnOrName) -> Column:
        """Return the text's anchors in order, each with a zero-based byte `position` and a 64-bit `hash`."""

        def build_anchor(kmer: Column, position: Column) -> Column:
            return F.struct(position.alias("position"), F.xxhash64(kmer).alias("hash"))

        return self._each_anchor(text, build_anchor)

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return the distinct 32-bit anchor hashes, in order of first occurrence.

        A text without anchors (null, empty or short) falls back to its full-text hash, so no fingerprint is empty.
        """
        hashes = F.array_distinct(self._each_anchor(text, lambda kmer, _: F.hash(kmer)))
        fallback = F.array(F.hash(text_or_empty(text)))
        return _evaluate_once(
            hashes,
            lambda values: F.when(F.size(values) > 0, values).otherwise(fallback),
        )

    def locate(
        self, passages: DataFrame, documents: DataFrame, min_anchors: int = 2
    ) -> DataFrame:
        """Locate passages (`passage_id`, `text`) in documents by matching anchors with the same relative offset.

        Returns one row per `passage_id`, `doc_id` and `shift`, with `n_anchors` and the document byte range
        `start` to `end` that they span. Anchors repeated within a passage are ambiguous and are skipped.
        Texts without anchors match nothing, duplicate rows count once, and other columns are ignored.
        """
        query_anchors = passages.select(
            "passage_id", F.inline_outer(self.anchors("text"))
        )
        positions = aggregate(
            query_anchors,
            ["passage_id", "hash"],
            origin=F.min("position"),
            last=F.max("position"),
        )
        doc_anchors = select_id_and_text(documents).select(
            "doc_id", F.inline_outer(self.anchors("text"))
        )
        matches = splittable_join(
            doc_anchors, positions.filter("origin = last"), "hash", "inner"
        )
        return aggregate(
            project(
                matches,
                "passage_id",
                "doc_id",
                "position",
                shift=F.col("position") - F.col("origin"),
            ),
            ["passage_id", "doc_id", "shift"],
            n_anchors=F.count_distinct("position"),
            start=F.min("position"),
            end=F.max("position") + self.k,
        ).filter(F.col("n_anchors") >= min_anchors)

    def _each_anchor(
        self, text: ColumnOrName, func: Callable[[Column, Column], Column]
    ) -> Column:
        def map_anchors(data: Column) -> Column:
            def rank_smer(start: Column) -> Column:
                """Pack the s-mer's hash into the high 32 bits and its start into the low 32 as a tiebreaker."""
                return (
                    F.shiftleft(
                        F.hash(F.substring(data, start, F.lit(self.s))).cast("long"), 32
                    )
                    + start
                )

            ranks = F.transform(
                F.sequence(F.lit(1), F.length(data) - self.s + 1), rank_smer
            )
            starts = F.when(
                F.length(data) >= self.k, _evaluate_once(ranks, self._closed_starts)
            )
            starts = starts.otherwise(F.array().cast("array<int>"))
            return F.transform(
                starts,
                lambda start: func(F.substring(data, start, F.lit(self.k)), start - 1),
            )

        return _evaluate_once(text_or_empty(text).cast("binary"), map_anchors)

    def _closed_starts(self, ranks: Column) -> Column:
        """Return the sorted one-based start positions of k-mers whose smallest s-mer is their first or last."""
        max_offset = self.k - self.s

        def find_starts(direction: int, offset: int) -> Column:
            def is_minimum(rank: Column, index: Column) -> Column:
                # Nest the conditions to the right, so most s-mers short-circuit after a few comparisons.
                conditions = [
                    rank < F.get(ranks, index + direction * step)
                    for step in range(max_offset, 0, -1)
                ]
                return reduce(lambda acc, condition: condition & acc, conditions)

            return F.transform(
                F.filter(ranks, is_minimum),
                lambda x: x.bitwiseAND(2**32 - 1).cast("int") - offset,
            )

        return F.sort_array(F.concat(find_starts(1, 0), find_starts(-1, max_offset)))


def jaccard_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two fingerprints: 1 for equal texts, 0 for texts that share no anchor."""
    return _evaluate_once(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (F.size(left) + F.size(right) - overlap),
    )


def fingerprint_to_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as a hex string, with eight digits per anchor."""
    return F.array_join(
        F.transform(
            fingerprint, lambda value: F.substring(F.hex(value + (3 << 32)), 2, 8)
        ),
        "",
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would recompute it at every reference."""
    return F.transform(F.array(value), func)[0]
