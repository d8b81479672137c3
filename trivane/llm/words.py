"""Tokenize batches of texts into word hashes without allocating a Python object per word."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from trivane.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    ragged_range,
    mix64,
    slice_by_budget,
)

# Texts are processed in chunks of this many bytes to keep the working arrays in the CPU cache.
CHUNK_BYTES = 1 << 19
# Fixed overhead added to each text's size in bytes, limiting a chunk to 2,048 texts.
_TEXT_OVERHEAD = 256

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# UTF-8 sequences for Latin-1 symbols and the General Punctuation block: typographic quotes, dashes and spaces.
_MULTIBYTE_PUNCTUATION = re.compile(rb"\xc2[\xa0-\xbf]"), re.compile(
    rb"\xe2\x80[\x80-\xbf]"
)


def _make_translation_table(separators: str) -> bytes:
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


# Byte translation tables that lowercase A-Z and replace word separators with spaces.
WHITESPACE_TRANSLATION = _make_translation_table(string.whitespace)
PUNCTUATION_TRANSLATION = _make_translation_table(
    string.whitespace + string.punctuation
)


@dataclass(frozen=True)
class TokenizedTexts:
    """64-bit word hashes for a batch of texts. Text ``i`` spans ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def chunk_slices(*columns: pa.Array) -> Iterator[slice]:
    """Return row slices of about ``CHUNK_BYTES`` each across aligned text columns. Texts are never split."""
    row_sizes = _TEXT_OVERHEAD
    for texts in columns:
        binary = texts.cast(pa.large_binary())
        row_sizes = row_sizes + np.diff(
            np.frombuffer(
                binary.buffers()[1], np.int64, len(binary) + 1, 8 * binary.offset
            )
        )
    return slice_by_budget(row_sizes.tolist(), CHUNK_BYTES)


def chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    return (as_bytes(texts[row_slice]) for row_slice in chunk_slices(texts))


def normalize_unicode(text: bytes) -> bytes:
    """Casefold non-ASCII text and map multibyte punctuation to spaces, complementing ``PUNCTUATION_TRANSLATION``."""
    if text.isascii():
        return text
    normalized = text.decode(errors="replace").casefold().encode()
    for pattern in _MULTIBYTE_PUNCTUATION:
        normalized = pattern.sub(b" ", normalized)
    return normalized


def split_words(
    texts: Sequence[bytes], folding: bytes = WHITESPACE_TRANSLATION
) -> TokenizedTexts:
    """Tokenize the texts and hash each word in 8-byte blocks."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(folding)
    is_word_byte = np.frombuffer(data, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        blocks = (
            uint64_windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return mix64(blocks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_blocks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    parent_idx, block_idx = ragged_range((lengths[long_word_idx] - 1) // 8)
    word_idx = long_word_idx[parent_idx]
    byte_offsets = 8 * (block_idx + 1)
    np.add.at(
        hashes,
        word_idx,
        hash_blocks(starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets),
    )
    return TokenizedTexts(
        hashes,
        np.searchsorted(starts, counts_to_offsets([len(text) + 1 for text in texts])),
    )
