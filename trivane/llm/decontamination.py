"""Benchmark contamination detection that tolerates word substitutions, insertions and deletions.

Candidate matches between item-sized windows and benchmark items are generated with ``cgk`` hashes, then verified
by exact edit distance. The corpus is scanned without a shuffle: the size-bounded index is sent to the executors.

Matching ignores case and punctuation. Null or empty texts never match.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trivane.llm.arrays import GOLDEN_GAMMA, ragged_range, mix64
from trivane.llm.cgk import WalkHashes, find_best_match, calibrate_hashes
from trivane.llm.words import (
    PUNCTUATION_TRANSLATION,
    TokenizedTexts,
    chunks,
    normalize_unicode,
    split_words,
)
from trivane.session import materialize

MAX_PASSAGE_WORDS = 64
# Each passage is hashed with the largest window width that does not exceed its length.
_WINDOW_WIDTHS = np.array([2, 3, 4, 5, 6, 8, 10, 12, 15, 20, 25, 30, 35, 45, 55])
_KEYS_PER_BLOCK = 1 << 17
_LEAK_FIELDS = {
    "item_id": pa.int64(),
    "edit_distance": pa.int32(),
    "end_word": pa.int32(),
}
_LEAKS_TYPE = "array<struct<item_id: bigint, edit_distance: int, end_word: int>>"


@dataclass(frozen=True)
class LeakDetectionSettings:
    """Match thresholds and search settings for leak detection.

    A leak is a document span that differs from a benchmark item in at most ``max_edit_share`` of the item's words.
    Items longer than ``MAX_PASSAGE_WORDS`` are split into equal passages, and matching any passage counts as a leak;
    a near-duplicate of the whole item always contains such a match. Items shorter than ``min_words`` are ignored
    because they would match ordinary text by chance. ``recall`` is the target recall at the maximum edit distance.
    Benchmarks larger than ``bytes_per_pass`` are indexed in parts, with one corpus scan per part.
    """

    max_edit_share: float = 0.2
    recall: float = 0.99
    min_words: int = 5
    bytes_per_pass: int = 4 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.max_edit_share <= 0.3 or self.min_words < 2:
            raise ValueError(
                "max_edit_share must lie between 0 and 0.3, and min_words be at least 2"
            )

    def edits(self, length: int) -> int:
        return int(self.max_edit_share * length + 1e-9)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakDetectionSettings = LeakDetectionSettings(),
) -> DataFrame:
    """Return one row per document row and matching benchmark item (``item_id``, ``text``); duplicate items count once.

    The output columns are ``doc_id``, ``item_id``, ``edit_distance`` (in words) and ``end_word``, the exclusive
    word offset at which the best match ends in the document. Ties go to the earliest match.
    """
    leak_dfs = [
        docs.select("doc_id", F.inline(index.leaks_in("text")))
        for index in _build_indexes(benchmark, settings)
    ]
    return reduce(DataFrame.unionByName, leak_dfs)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakDetectionSettings = LeakDetectionSettings(),
) -> DataFrame:
    """Drop the rows matched by ``find_leaks`` and return the rest unchanged. An empty benchmark keeps all rows."""
    for pass_idx, index in enumerate(_build_indexes(benchmark, settings)):
        docs = (materialize(docs) if pass_idx else docs).filter(
            F.size(index.leaks_in("text")) == 0
        )
    return docs


@dataclass(frozen=True)
class _Passage:
    item_id: int | None
    words: list[int]
    max_edits: int


@dataclass(frozen=True)
class _PassageGroup:
    """Passages with the same window width, indexed by sorted hash keys.

    A near-duplicate of any passage preserves at least ``min_pairs`` of its bigrams within ``span`` words.
    """

    hashes: WalkHashes
    keys: np.ndarray
    passage_numbers: np.ndarray
    min_pairs: int
    span: int

    @classmethod
    def of(
        cls, width: int, passages: dict[int, _Passage], settings: LeakDetectionSettings
    ) -> _PassageGroup:
        max_length = max(len(passage.words) for passage in passages.values())
        hashes = calibrate_hashes(
            width,
            max_length,
            settings.edits(max_length),
            settings.recall,
            settings.seed,
        )
        windows = np.array(
            [passage.words[:width] for passage in passages.values()], np.uint64
        ).ravel()
        blocks = _blocks(np.arange(len(passages)) * width, hashes)
        keys = np.hstack(
            [hashes.keys(windows, starts, starts + width) for starts in blocks]
        ).ravel()
        order = np.argsort(keys)
        passage_ids = np.array(list(passages), np.int32)[order % len(passages)]
        min_pairs = min(
            len(passage.words) - 1 - 2 * passage.max_edits
            for passage in passages.values()
        )
        return cls(
            hashes,
            keys[order],
            passage_ids,
            min_pairs,
            max_length + settings.edits(max_length),
        )

    def windows(self, words: TokenizedTexts, bigram_hits: np.ndarray) -> np.ndarray:
        """Return candidate window starts to embed. An edit breaks at most two bigrams, so no match is filtered out."""
        last_words = bigram_hits[self.min_pairs - 1 :] + 1
        within_span = np.flatnonzero(
            last_words - bigram_hits[: len(last_words)] < self.span
        )
        text_starts = words.bounds[words.text_at(last_words[within_span])]
        after_prev_hit = np.concatenate([[0], bigram_hits + 1])[within_span]
        min_starts = np.maximum.reduce(
            [last_words[within_span] + 1 - self.span, text_starts, after_prev_hit]
        )
        range_ids, offsets = ragged_range(
            np.maximum(bigram_hits[within_span] + 1 - min_starts, 0)
        )
        return min_starts[range_ids] + offsets

    def collisions(
        self, words: TokenizedTexts, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, passage index, window start) for each window and passage that share a hash key."""
        for block in _blocks(starts, self.hashes):
            text_ids = words.text_at(block)
            keys = self.hashes.keys(
                words.hashes, block, words.bounds[text_ids + 1]
            ).ravel()
            left = np.searchsorted(self.keys, keys)
            hits = np.flatnonzero(self.keys.take(left, mode="clip") == keys)
            hit_ids, offsets = ragged_range(
                np.searchsorted(self.keys, keys[hits], side="right") - left[hits]
            )
            passage_ids = self.passage_numbers[left[hits][hit_ids] + offsets].astype(
                np.int64
            )
            passage_ids, windows = np.divmod(
                np.unique(passage_ids * len(block) + hits[hit_ids] % len(block)),
                len(block),
            )
            yield from zip(
                text_ids[windows].tolist(),
                passage_ids.tolist(),
                block[windows].tolist(),
            )


class _BenchmarkIndex:
    def __init__(
        self, items: Sequence[tuple[int | None, bytes]], settings: LeakDetectionSettings
    ):
        words = _normalize_and_tokenize([text for _, text in items])
        self.passages = [
            _Passage(item_id, part.tolist(), settings.edits(len(part)))
            for (item_id, _), hashes in zip(
                items, np.split(words.hashes, words.bounds[1:-1])
            )
            if len(hashes) >= settings.min_words
            for part in np.array_split(hashes, -(-len(hashes) // MAX_PASSAGE_WORDS))
        ]
        by_width = defaultdict(dict)
        for passage_id, passage in enumerate(self.passages):
            by_width[int(_WINDOW_WIDTHS[_WINDOW_WIDTHS <= len(passage.words)][-1])][
                passage_id
            ] = passage
        self.size_classes = [
            _PassageGroup.of(width, passages, settings)
            for width, passages in by_width.items()
        ]
        # Padding tokens to prepend to each text. A match at the start of a text with its leading words deleted
        # needs windows that start before the text, so pad by the maximum lookback of any window.
        pad_length = max(
            (group.span - group.min_pairs - 1 for group in self.size_classes), default=0
        )
        self.padding = mix64(np.arange(pad_length))
        # Bigram bitmask table: each passage group sets its bit in the slot of every bigram in its passages.
        self.slot_bits = len(words.hashes).bit_length() + 4
        self.pair_classes = np.zeros(1 << self.slot_bits, np.uint16)
        for bit, passages in enumerate(by_width.values()):
            for passage in passages.values():
                self.pair_classes[
                    self._pair_slots(np.array(passage.words, np.uint64))
                ] |= (1 << bit)

    def leaks_in(self, text_col: str) -> Column:
        def search(texts: pa.Array) -> pa.Array:
            leaks = [
                matches
                for chunk in chunks(texts)
                for matches in self._search(_normalize_and_tokenize(chunk))
            ]
            return pa.array(leaks, pa.list_(pa.struct(_LEAK_FIELDS)))

        # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in a filter for empty results.
        return F.arrow_udf(search, _LEAKS_TYPE).asNondeterministic()(text_col)

    def _search(self, words: TokenizedTexts) -> list[list[tuple]]:
        group_masks = self.pair_classes[self._pair_slots(words.hashes)]
        bigram_hits = np.flatnonzero(group_masks)
        padded = self._padded(words)
        pad_length = len(self.padding)
        padded_hits = bigram_hits + pad_length * (words.text_at(bigram_hits) + 1)
        candidates = defaultdict(list)
        for bit, group in enumerate(self.size_classes):
            starts = group.windows(
                padded, padded_hits[group_masks[bigram_hits] & (1 << bit) != 0]
            )
            for text_id, passage_id, start in group.collisions(padded, starts):
                candidates[text_id, passage_id].append(
                    max(start - pad_length - int(padded.bounds[text_id]), 0)
                )

        best_matches = [{} for _ in words.bounds[1:]]
        for (text_id, passage_id), starts in candidates.items():
            passage, (text_start, text_end) = (
                self.passages[passage_id],
                words.bounds[text_id : text_id + 2].tolist(),
            )
            match = _verify_candidates(
                passage, words.hashes[text_start:text_end], starts
            )
            if match[0] <= passage.max_edits:
                best_matches[text_id][passage.item_id] = min(
                    match, best_matches[text_id].get(passage.item_id, match)
                )
        return [
            [(item_id, *match) for item_id, match in matches.items()]
            for matches in best_matches
        ]

    def _padded(self, words: TokenizedTexts) -> TokenizedTexts:
        num_texts = len(words.bounds) - 1
        pad_length = len(self.padding)
        hashes = np.insert(
            words.hashes,
            np.repeat(words.bounds[:-1], pad_length),
            np.tile(self.padding, num_texts),
        )
        return TokenizedTexts(
            hashes, words.bounds + pad_length * np.arange(num_texts + 1)
        )

    def _pair_slots(self, hashes: np.ndarray) -> np.ndarray:
        return (
            (hashes[:-1] * GOLDEN_GAMMA + hashes[1:]) >> (64 - self.slot_bits)
        ).view(np.int64)


def _build_indexes(
    benchmark: DataFrame, settings: LeakDetectionSettings
) -> Iterator[_BenchmarkIndex]:
    items = (
        benchmark.select("item_id", F.col("text").cast("binary"))
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    total_bytes = items.agg(F.sum(F.length("text"))).first()[0] or 1
    num_passes = -(-total_bytes // settings.bytes_per_pass)
    for pass_idx in range(num_passes):
        yield _BenchmarkIndex(
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), num_passes) == pass_idx
            ).collect(),
            settings,
        )


def _verify_candidates(
    passage: _Passage, word_hashes: np.ndarray, starts: list[int]
) -> tuple[int, int]:
    """Return (edit distance, end offset) of the best match near ``starts``, which must be in ascending order.

    CGK walks from nearby starts converge, so a hash hit may be offset from the actual match.
    """
    max_match_length = len(passage.words) + passage.max_edits
    spans = []
    for start in starts:
        if spans and start - max_match_length <= spans[-1][1]:
            spans[-1][1] = start + 2 * max_match_length
        else:
            spans.append(
                [max(start - max_match_length, 0), start + 2 * max_match_length]
            )
    matches = (
        (offset, find_best_match(passage.words, word_hashes[offset:end].tolist()))
        for offset, end in spans
    )
    return min((distance, offset + end) for offset, (distance, end) in matches)


def _normalize_and_tokenize(texts: Sequence[bytes]) -> TokenizedTexts:
    return split_words(
        [normalize_unicode(text) for text in texts], PUNCTUATION_TRANSLATION
    )


def _blocks(starts: np.ndarray, hashes: WalkHashes) -> Iterator[np.ndarray]:
    block_size = _KEYS_PER_BLOCK // hashes.tables
    return (
        starts[offset : offset + block_size]
        for offset in range(0, len(starts), block_size)
    )
