"""Compression-based language identification: predict the language whose dictionary compresses the text best."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trivane.llm.rows import bounded_sample, pack_rows, unpack_rows
from trivane.llm.words import WHITESPACE_TRANSLATION, chunks, normalize_unicode

UNDETERMINED = "und"
MAX_LANGUAGES = 512
MIN_MARGIN = 0.02

_EXCERPT_CHARS = 512
# Compress in blocks; otherwise a long text soon matches its own content instead of the dictionary.
_BLOCK_BYTES = 4096
_FRAME_OVERHEAD = 5
# A negative level stores literals uncompressed. Entropy coding would compress a text with few distinct letters
# equally well without any matches, favoring the wrong dictionaries.
_FAST_ZSTD_PARAMS = {"level": -1, "min_match": 5, "hash_log": 17}
# A smaller margin may be just the cost of a single match, so fall back to the thorough pass.
_EARLY_EXIT_MARGIN_BYTES = 8
_THOROUGH_ZSTD_PARAMS = {"level": 6, "min_match": 4}
# Zstandard does not search for matches in a block's last bytes, and stores the block raw unless it saves several
# bytes. Compressible padding makes every match count, even in a text of one or two words.
_TAIL_PADDING = bytes(32)
_NON_LETTER_BYTES = (string.punctuation + string.digits).encode()


@dataclass(frozen=True)
class LanguageDictionaries:
    """Per-language compression dictionaries of sample text, ordered by descending language frequency."""

    languages: list[str]
    contents: list[bytes]

    def compressors(
        self, level: int, **search_params: int
    ) -> list[zstandard.ZstdCompressor]:
        params = zstandard.ZstdCompressionParameters.from_level(
            level,
            source_size=_BLOCK_BYTES,
            dict_size=max(map(len, self.contents)),
            write_content_size=0,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            **search_params,
        )
        compressors = []
        for content in self.contents:
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=params
                )
            )
        return compressors


def fit_dictionaries(
    labelled: DataFrame,
    dictionary_bytes: int = 1 << 17,
    sample_rows: int = 1000,
    seed: int = 0,
) -> LanguageDictionaries:
    """Build a raw-content dictionary for each ``lang`` value from excerpts of ``text``.

    At most ``sample_rows`` excerpts are sampled per language. Rows with a null language or no letters are ignored,
    and duplicate texts contribute one excerpt. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    valid_df = labelled.select("lang", "text").filter(
        F.col("lang").isNotNull() & _has_letter()
    )
    lang_counts = (
        valid_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not lang_counts:
        return LanguageDictionaries([], [])

    population_size = F.create_map(
        *[F.lit(value) for row in lang_counts for value in row]
    )[F.col("lang")]
    start = 1 + F.pmod(
        F.hash("text"), F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(1))
    )
    sample_df = bounded_sample(valid_df, sample_rows, population_size, seed, ["lang"])
    sample_df = sample_df.select(
        "sample_no", "lang", F.substring("text", start, _EXCERPT_CHARS).cast("binary")
    )
    excerpts = {language: [] for language, _ in lang_counts}
    for _, language, excerpt in sorted(sample_df.collect()):
        excerpts[language].append(_normalize_text(excerpt))
    # Zstandard ignores dictionaries smaller than eight bytes.
    contents = [
        b" ".join(parts)[:dictionary_bytes].ljust(8) for parts in excerpts.values()
    ]
    return LanguageDictionaries(list(excerpts), contents)


def identify_language(
    docs: DataFrame, model: LanguageDictionaries, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` columns, computed from the full ``text`` alone without a shuffle.

    ``score`` is the margin: the fraction of bytes the best dictionary saves over the second best, or 1 for a
    single-language model. A prediction is accepted if its score is at least ``min_margin``. If the fast pass is
    inconclusive, as with short or repetitive texts, a thorough pass over the text's distinct words is used instead.
    Ties go to the more frequent language and score 0. Texts that are null or contain no letters are labelled
    ``und``, scored 0 and rejected, as are all texts if the model has no languages.
    """

    def classify(texts: pa.Array) -> pa.Array:
        fast = model.compressors(**_FAST_ZSTD_PARAMS)
        thorough = model.compressors(**_THOROUGH_ZSTD_PARAMS)
        sizes = np.array(
            [
                _compute_language_sizes(text, fast, thorough)
                for chunk in chunks(texts)
                for text in chunk
            ]
        )
        ranked = np.sort(np.column_stack([sizes, np.full(len(sizes), np.inf)]), axis=1)
        labels = pa.array(model.languages).take(sizes.argmin(axis=1))
        return pa.StructArray.from_arrays(
            [labels, pa.array(1 - ranked[:, 0] / ranked[:, 1])], ["language", "margin"]
        )

    result_type = "struct<language: string, margin: double>"
    if model.languages:
        # Mark the UDF nondeterministic so downstream filters reuse its result instead of recompressing the texts.
        prediction = F.arrow_udf(classify, result_type).asNondeterministic()("text")
    else:
        prediction = F.lit(None).cast(result_type)
    return unpack_rows(
        pack_rows(docs, verdict=F.when(_has_letter(), prediction)),
        lang_pred=F.coalesce("verdict.language", F.lit(UNDETERMINED)),
        score=F.coalesce("verdict.margin", F.lit(0.0)),
        accepted=F.coalesce(F.col("verdict.margin") >= min_margin, F.lit(False)),
    )


def filter_identified(
    docs: DataFrame, model: LanguageDictionaries, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return the unmodified input rows whose ``identify_language`` prediction is accepted."""
    return unpack_rows(
        identify_language(
            pack_rows(docs, text=F.col("text")), model, min_margin
        ).filter("accepted")
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _normalize_text(text: bytes) -> bytes:
    return normalize_unicode(text).translate(WHITESPACE_TRANSLATION, _NON_LETTER_BYTES)


def _compute_language_sizes(
    text: bytes,
    fast_compressors: list[zstandard.ZstdCompressor],
    thorough_compressors: list[zstandard.ZstdCompressor],
) -> list[int]:
    normalized = _normalize_text(text)
    sizes = _compressed_sizes(normalized, fast_compressors)
    size_threshold = min(sizes) + _EARLY_EXIT_MARGIN_BYTES
    if sum(size < size_threshold for size in sizes) == 1:
        return sizes
    return _compressed_sizes(
        b" ".join([b"", *dict.fromkeys(normalized.split()), _TAIL_PADDING]),
        thorough_compressors,
    )


def _compressed_sizes(
    text: bytes, compressors: list[zstandard.ZstdCompressor]
) -> list[int]:
    blocks = [
        text[start : start + _BLOCK_BYTES]
        for start in range(0, len(text), _BLOCK_BYTES)
    ]
    overhead = _FRAME_OVERHEAD * len(blocks)
    return [
        max(1, sum(map(len, map(compressor.compress, blocks))) - overhead)
        for compressor in compressors
    ]
