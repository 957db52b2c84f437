"""Detect benchmark items in documents, including paraphrased copies.

Every document passage is compared with the item passages by cosine similarity in a latent space. Surrounding
text can dilute a short item's similarity, so an exact join on rare words adds all other possible match locations.
Each candidate is then verified at the word level, using the longest common subsequence (LCS) and the item's answer.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bateia.llm import latent
from bateia.llm.anchors import AnchorIndex, Probe
from bateia.llm.batches import Packed, select_id_and_text, apply_text_udf, text_or_empty
from bateia.operators.shape import project
from bateia.storage.scratch import materialize

_LEAKS_SCHEMA = (
    "array<struct<item_id: long, overlap: double, has_answer: boolean, cosine: double>>"
)
_TRAILING_WORDS = 5
_QUERIES_PER_BATCH = 512


@dataclass(frozen=True)
class Decontamination:
    """Flag or drop documents that contain leaked benchmark items.

    An item has leaked into a text if a window of twice its length contains `min_overlap` of its words in order.
    If its answer appears nearby, `min_overlap_with_answer` is enough. The answer comes from the benchmark's
    `answer` column and defaults to the item's last five words. A long item also counts as leaked if
    `min_excerpt_words` of any 32 consecutive words match. Case and punctuation are ignored.

    A match requires `min_words` words, so shorter, empty and null items never match, and neither do empty or null
    texts. Items are deduplicated; duplicate documents get the same result. IDs are never compared.
    """

    min_cosine: float = 0.55
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_excerpt_words: int = 24
    min_words: int = 8
    rank: int = 128
    block_bytes: int = 4 << 20
    """Benchmarks above this size are split into blocks of items, each with its own latent space."""

    def mark(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add or replace the `leaks` column, listing the benchmark items (`item_id`, `text`) found in each document.

        Each leak has `item_id`, `overlap`, `has_answer` and `cosine`. Leaks are sorted by descending overlap.
        """
        return documents.withColumn("leaks", self._leaks(documents, benchmark))

    def drop(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Filter out documents that contain a leak, preserving all columns."""
        return documents.filter(F.size(self._leaks(documents, benchmark)) == 0)

    def indexes(
        self, documents: DataFrame, benchmark: DataFrame
    ) -> Iterator["ItemIndex"]:
        """Yield one index per item block, fitted on all passages with equal total weight for items and corpus."""
        corpus_df = materialize(
            latent.extract_terms(select_id_and_text(documents).select("text"))
        )
        idf, num_passages = latent.compute_idf(corpus_df)
        for items in self._blocks(benchmark):
            words = latent.hash_normalized_words(items["text"].combine_chunks())
            queries = latent.Passages.of(words).terms()
            weights = np.full(
                len(queries), math.sqrt(max(num_passages, 1) / max(len(queries), 1))
            )
            queries_df = documents.sparkSession.createDataFrame(
                pa.table({"terms": queries, "weight": weights})
            )
            training_df = latent.coalesce_by_passage_count(
                corpus_df.withColumn("weight", F.lit(1.0)).union(queries_df),
                num_passages + len(queries),
            )
            yield ItemIndex(
                items,
                words,
                idf,
                latent.fit_term_vectors(training_df, idf, self.rank),
                self,
            )

    def _blocks(self, benchmark: DataFrame) -> Iterator[pa.Table]:
        answer = text_or_empty("answer") if "answer" in benchmark.columns else F.lit("")
        items = project(
            benchmark, "item_id", text=text_or_empty("text"), answer=answer
        ).distinct()
        total_bytes = items.select(
            F.sum(F.octet_length("text") + F.octet_length("answer") + 8)
        ).first()[0]
        num_blocks = math.ceil((total_bytes or 1) / self.block_bytes)
        for block_id in range(num_blocks):
            yield items.filter(
                F.pmod(F.xxhash64(*items.columns), F.lit(num_blocks)) == block_id
            ).toArrow()

    def _leaks(self, documents: DataFrame, benchmark: DataFrame) -> Column:
        def search_index(index: Broadcast) -> Column:
            return apply_text_udf(
                "text",
                lambda texts: index.value.leaks(texts),
                _LEAKS_SCHEMA,
                max_bytes=1 << 19,
            )

        broadcasts = map(
            documents.sparkSession.sparkContext.broadcast,
            self.indexes(documents, benchmark),
        )
        return F.array_sort(
            F.concat(*map(search_index, broadcasts)),
            lambda a, b: F.signum(b.overlap - a.overlap).cast("int"),
        )


class ItemIndex:
    """Search index over a block of benchmark items. Each worker loads the block's latent space once."""

    def __init__(
        self,
        items: pa.Table,
        words: Packed,
        idf: np.ndarray,
        basis: latent.Basis,
        settings: Decontamination,
    ):
        self._ids = items["item_id"].to_pylist()
        self._settings = settings
        self._basis = basis
        self._words = _as_lists(words)
        answers = _as_lists(
            latent.hash_normalized_words(items["answer"].combine_chunks())
        )
        self._answers = [
            answer or item_words[-_TRAILING_WORDS:]
            for answer, item_words in zip(answers, self._words)
        ]
        self._queries = latent.Passages.of(words)
        min_overlap = min(settings.min_overlap, settings.min_overlap_with_answer)
        self._needed = [
            max(math.ceil(min_overlap * len(item_words)), settings.min_words, 1)
            for item_words in self._words
        ]
        self._anchors = AnchorIndex(list(self._probes(words, idf)))

    @cached_property
    def _term_vectors(self) -> np.ndarray:
        return self._basis()

    @cached_property
    def _vectors(self) -> np.ndarray:
        return self._queries.embed(self._term_vectors)

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the best match for every leaked item in each text."""
        words = latent.hash_normalized_words(texts)
        passages = latent.Passages.of(words)
        vectors = passages.embed(self._term_vectors)
        best_matches: list[dict] = [{} for _ in range(len(texts))]
        for row, item, start, end in chain(
            self._close_regions(passages, vectors), self._anchors.regions(words)
        ):
            current_best = best_matches[row].get(item, (0,))
            if (
                current_best[0] < 1
                and len(self._words[item]) >= self._settings.min_words
            ):
                if leak := self._judge(
                    item,
                    words.data[words.offsets[row] : words.offsets[row + 1]],
                    start,
                    end,
                ):
                    item_vectors = self._vectors[
                        self._queries.touching(item, 0, len(self._words[item]))
                    ]
                    cosine = (
                        vectors[passages.touching(row, start, end)] @ item_vectors.T
                    ).max()
                    best_matches[row][item] = max(current_best, (*leak, float(cosine)))
        return [
            [(self._ids[item], *match) for item, match in sorted(matches.items())]
            for matches in best_matches
        ]

    def _probes(self, words: Packed, idf: np.ndarray) -> Iterator[Probe]:
        """Yield a probe for each item long enough to match, plus an excerpt probe if that requires fewer words."""
        word_idf = idf[latent.to_term_ids(words.data)]
        min_excerpt_words = self._settings.min_excerpt_words
        for item, (start, end) in enumerate(pairwise(words.offsets.tolist())):
            make_probe = partial(
                Probe.of, item, words.data[start:end], word_idf[start:end]
            )
            required_words = self._needed[item]
            window_size = min(end - start, latent.PASSAGE_WORDS)
            if required_words <= end - start:
                yield make_probe(end - start, required_words)
            if min_excerpt_words < required_words and min_excerpt_words <= window_size:
                yield make_probe(window_size, min_excerpt_words)

    def _close_regions(
        self, passages: latent.Passages, vectors: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the text index, item index and candidate word range for each passage pair that meets `min_cosine`."""
        item_lengths = np.array(list(map(len, self._words)))
        for offset in range(0, len(self._vectors), _QUERIES_PER_BATCH):
            cosines = vectors @ self._vectors[offset : offset + _QUERIES_PER_BATCH].T
            candidates = np.flatnonzero(cosines >= self._settings.min_cosine)
            candidates = candidates[np.argsort(-cosines.take(candidates))]
            passage_ids, query_ids = np.divmod(candidates, cosines.shape[1])
            items = self._queries.row[offset + query_ids]
            starts = (
                passages.start[passage_ids] - self._queries.start[offset + query_ids]
            )
            columns = (
                passages.row[passage_ids],
                items,
                *_context_window(starts, item_lengths[items]),
            )
            yield from zip(*(column.tolist() for column in columns))

    def _judge(
        self, item: int, text: np.ndarray, start: int, end: int
    ) -> tuple[float, bool] | None:
        """Verify a candidate word range, returning `(overlap, has_answer)` for a leak and None otherwise."""
        words = self._words[item]
        required_words = self._needed[item]
        settings = self._settings
        context = text[start:end].tolist()
        min_length = min(required_words, settings.min_excerpt_words)
        if sum(map(set(context).__contains__, words)) < min_length:
            return None
        if (max_length := common_subsequence_length(words, context)) < min_length:
            return None
        full_matches, partial_matches = [], []
        for lcs_length, match_end in _find_lcs_matches(words, context, min_length):
            overlap = lcs_length / len(words)
            has_answer = self._has_answer(item, text, match_end)
            is_full_match = lcs_length >= required_words and (
                has_answer or overlap >= settings.min_overlap
            )
            (full_matches if is_full_match else partial_matches).append(
                (overlap, has_answer)
            )
            if is_full_match and lcs_length == max_length:
                break
        if full_matches:
            return max(full_matches)
        return (
            max(partial_matches)
            if partial_matches and self._has_excerpt(words, context)
            else None
        )

    def _has_answer(self, item: int, text: np.ndarray, match_end: int) -> bool:
        """Return whether the item's answer appears near a match ending at `match_end`."""
        answer = self._answers[item]
        length = len(self._words[item])
        context = text[slice(*_context_window(match_end - length, length))].tolist()
        return any(
            context[i : i + len(answer)] == answer
            for i, word in enumerate(context)
            if word == answer[0]
        )

    def _has_excerpt(self, words: list[int], context: list[int]) -> bool:
        min_length = self._settings.min_excerpt_words
        is_present = list(map(set(context).__contains__, words))
        starts = range(max(len(words) - latent.PASSAGE_WORDS, 0) + 1)
        windows = (slice(start, start + latent.PASSAGE_WORDS) for start in starts)
        excerpts = (
            words[window] for window in windows if sum(is_present[window]) >= min_length
        )
        return any(
            any(_find_lcs_matches(excerpt, context, min_length)) for excerpt in excerpts
        )


def _context_window(start: np.ndarray | int, length: np.ndarray | int) -> tuple:
    """Return the word range of an item of `length` words at `start`, with a margin on both sides."""
    margin = latent.PASSAGE_WORDS + length // 2
    return np.maximum(start - margin, 0), start + length + margin


def _find_lcs_matches(
    words: list[int], text: list[int], min_length: int
) -> Iterator[tuple[int, int]]:
    """Yield the LCS length and end position for each window of `2 * len(words)` words that reaches `min_length`."""
    masks = _build_position_masks(words)
    positions = [position for position, word in enumerate(text) if word in masks]
    match_masks = [masks[text[position]] for position in positions]
    next_end = 0
    for start in range(len(positions) - min_length + 1):
        end = bisect_left(positions, positions[start] + 2 * len(words))
        if end >= max(next_end, start + min_length):
            lengths = _running_lcs_lengths(match_masks[start:end], len(words))
            # Each additional word extends the LCS by at most one.
            next_end = end + min_length - lengths[-1]
            if lengths[-1] >= min_length:
                yield lengths[-1], positions[start + lengths.index(lengths[-1])] + 1


def common_subsequence_length(left: list, right: list) -> int:
    """Return the length of the longest common subsequence."""
    return max(
        _running_lcs_lengths(
            filter(None, map(_build_position_masks(left).get, right)), len(left)
        ),
        default=0,
    )


def _build_position_masks(words: list) -> dict:
    """Map each distinct word to a bitmask of its positions."""
    masks: dict = {}
    for position, word in enumerate(words):
        masks[word] = masks.get(word, 0) | 1 << position
    return masks


def _running_lcs_lengths(match_masks: Iterable[int], width: int) -> list[int]:
    """Return the LCS length after each word's mask, using bit-parallel dynamic programming with one integer per row."""
    row = full_mask = (1 << width) - 1
    lengths = []
    for mask in match_masks:
        matched_bits = row & mask
        row = (row + matched_bits | row - matched_bits) & full_mask
        lengths.append(width - row.bit_count())
    return lengths


def _as_lists(values: Packed) -> list[list[int]]:
    return [values.data[start:end].tolist() for start, end in pairwise(values.offsets)]
