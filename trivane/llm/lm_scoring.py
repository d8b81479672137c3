"""Score texts with a hidden Markov model (HMM) language model trained on the corpus.

Texts are split on whitespace, A-Z is lowercased, and an end-of-sequence (EOS) token is appended; null is treated as
empty. Tokens are identified by 64-bit hashes. Each sufficiently frequent token has its own emission symbol. All
others map to a single rare symbol and split its probability in proportion to their smoothed counts (count + 0.5).
Unseen tokens are treated as one additional rare token, so the next-token probabilities sum to 1.

Emissions for the most frequent tokens are sent to every task. The rest stay in a DataFrame, and each *block* of texts
is joined to the emissions of the tokens it contains, so the vocabulary size is not limited. The training data is
bucketed by block, so each iteration shuffles only emissions and counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trivane.llm.arrays import counts_to_offsets, ragged_range, slice_by_budget
from trivane.llm.hmm import (
    HiddenMarkovModel,
    PackedSequences,
    init_emission_weights,
    prior_token_count,
)
from trivane.llm.rows import pack_rows, unpack_rows
from trivane.llm.words import TokenizedTexts, chunks, split_words
from trivane.operators.relational import lookup_join
from trivane.session import (
    materialize,
    materialize_bucketed,
    short_lived_work_folders,
    temporary_settings,
)
from trivane.sources.progress import StateTable

_EOS_TOKEN = 0
_RARE_TOKEN = 1
_CHUNKS_PER_COUNT = 48
_TOKENS_PER_HMM_BATCH = 1 << 18
_TOKENS_PER_BLOCK = 1 << 22
# Each task pre-aggregates the expected counts of its bucket's blocks before the shuffle.
_TOKENS_PER_BUCKET = 2 * _TOKENS_PER_BLOCK
# Fixed cost per sequence, in tokens. This also limits the number of rows per block.
_SEQUENCE_OVERHEAD = 16
_PARTIAL_SCORE_TYPE = (
    "struct<n_tokens: bigint, log_counts: double, gain: double, "
    "block: bigint, symbols: binary, unlisted: array<bigint>>"
)
# Without this, shuffle files from every pass over the texts stay on disk until garbage collection.
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# Arrow batches use off-heap memory, so transfer blocks and their counts between Spark and Python in small batches.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}
_COUNTS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class CommonTokens:
    """The most frequent tokens, sorted by descending count. The first ``symbols`` tokens each have their own symbol."""

    tokens: pd.Index
    counts: np.ndarray
    symbols: int

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each token hash in ``tokens``, or -1 if it is missing."""
        return self.tokens.get_indexer(hashes.view(np.int64))

    def symbols_of(self, ranks: np.ndarray) -> np.ndarray:
        return np.minimum(ranks.view(np.uint64), self.symbols).astype(np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """A trained HMM language model and its unigram statistics.

    ``common`` is sent to every task; ``other_counts`` (``token``, ``count``) grows with the corpus and stays a
    DataFrame. A token's unigram probability is ``(count + 0.5) / mass``. ``unigram`` and ``chain`` cover the common
    symbols and the rare symbol. ``other_symbols`` (``token``, ``count``, ``emissions``) holds any remaining symbols;
    when it is set, every common token has its own symbol.
    """

    common: CommonTokens
    other_counts: DataFrame
    train_tokens: int
    mass: float
    unigram: np.ndarray
    chain: HiddenMarkovModel
    other_symbols: DataFrame | None = None


def train_language_model(
    docs: DataFrame,
    states: int = 8,
    rounds: int = 6,
    max_symbols: int = 1 << 18,
    min_symbol_count: int = 4,
    max_common_tokens: int = 1 << 19,
    piece_tokens: int = 256,
    seed: int = 0,
) -> LanguageModel:
    """Count tokens, then run ``rounds`` Baum-Welch iterations over all texts. Rows are not deduplicated.

    Texts are split into pieces of at most ``piece_tokens`` tokens to bound task memory regardless of text length.
    Expected counts are summed per task and then aggregated by Spark. Every token seen at least ``min_symbol_count``
    times gets its own symbol. ``max_symbols`` and ``max_common_tokens`` limit how many emissions and counts are sent to
    the tasks rather than joined, and do not change the model. With no training texts, every token is unknown and has
    probability 1.
    """
    if min(max_symbols, max_common_tokens) < 0:
        raise ValueError("max_symbols and max_common_tokens must not be negative")
    spark = docs.sparkSession
    texts = docs.select("text")
    count = F.col("count")
    partial_counts = texts.mapInArrow(_count_tokens, "token bigint, count bigint")
    with temporary_settings(spark, _RELEASE_SHUFFLES):
        counts = materialize(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
    vocabulary = counts.filter(count >= min_symbol_count)
    total_symbols, symbol_mass = vocabulary.agg(
        F.count("*"), F.zeroifnull(F.sum(count + 0.5))
    ).first()
    limit = (
        min(max_symbols, max_common_tokens)
        if total_symbols > max_symbols
        else max_common_tokens
    )
    total_tokens, distinct_tokens, min_common_count = _compute_count_stats(
        counts, limit
    )

    common_table = counts.filter(count >= min_common_count).toArrow()
    common_table = common_table.sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    common_counts = common_table["count"].to_numpy()
    num_common_symbols = int(np.sum(common_counts >= min_symbol_count))
    common = CommonTokens(
        pd.Index(common_table["token"].to_numpy()), common_counts, num_common_symbols
    )

    mass = total_tokens + 0.5 * (distinct_tokens + 1)
    unigram = compute_unigram_probs(common, mass, (mass - symbol_mass) / mass)
    other_symbols = (
        vocabulary.filter(count < min_common_count)
        if total_symbols > num_common_symbols
        else None
    )
    emissions, other_symbols = _init_emissions(
        common, other_symbols, unigram, mass, states, seed
    )
    hmm = HiddenMarkovModel.untrained(emissions)
    model = LanguageModel(
        common,
        counts.filter(count < min_common_count),
        total_tokens,
        mass,
        unigram,
        hmm,
        other_symbols,
    )

    checkpoint = StateTable(spark, None)
    block_symbols = None
    with short_lived_work_folders(spark), temporary_settings(
        spark, _RELEASE_SHUFFLES | _SMALL_ARROW_BATCH_CONF
    ):
        pieces = _encode_pieces(texts, model, piece_tokens)
        if other_symbols is None:
            pieces = materialize(pieces)
        else:
            pieces = materialize_bucketed(
                pieces, "block", _bucket_count(spark, total_tokens)
            )
            block_symbols = _lookup_block_symbols(pieces, vocabulary)
        for _ in range(rounds):
            expected_counts = _expectation_step(pieces, block_symbols, model)
            if other_symbols is not None:
                checkpoint.replace(expected_counts, symbols=total_symbols)
                expected_counts = checkpoint.read()
            model = _maximization_step(
                model, expected_counts, prior_token_count(total_symbols + 1)
            )
    return model


def compute_unigram_probs(
    common: CommonTokens, mass: float, rare_prob: float | None = None
) -> np.ndarray:
    """Return each common symbol's unigram probability, followed by ``rare_prob`` (by default, the remainder)."""
    smoothed_counts = common.counts[: common.symbols] + 0.5
    return np.append(
        smoothed_counts / mass,
        (mass - smoothed_counts.sum()) / mass if rare_prob is None else rare_prob,
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace the ``text`` column with scores computed in a single forward pass over each full text.

    ``score`` is the log10 probability of the tokens under the HMM, and ``base_score`` under the unigram model.
    ``n_tokens`` is the token count, and ``n_known`` counts those seen in training. A null or empty text consists of
    only the EOS token.
    """
    common = model.common
    hmm = model.chain
    log_unigram = np.log10(model.unigram)
    has_all_symbols = model.other_symbols is None

    def score_common(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        assigner = _BlockAssigner()
        for texts in text_batches:
            yield _compute_partial_scores(
                texts, common, hmm if has_all_symbols else None, log_unigram, assigner
            )

    # The placeholder column prevents an empty row struct when text is the only input column.
    scored = pack_rows(
        docs.withColumn("n_tokens", F.lit(0)),
        part=F.arrow_udf(score_common, _PARTIAL_SCORE_TYPE)("text"),
    )
    row_columns = {
        "row": F.col("row").dropFields("text"),
        "row_no": F.monotonically_increasing_id(),
    }
    scored = materialize(scored.withColumns(row_columns))

    unlisted = scored.select("row_no", F.explode("part.unlisted").alias("token"))
    matched = lookup_join(unlisted, model.other_counts, ["token"], "inner").groupBy(
        "row_no"
    )
    matched = matched.agg(
        F.count("*").alias("found"),
        F.sum(F.log10(F.col("count") + 0.5)).alias("found_log_counts"),
    )
    # Count before the joins to avoid shuffling the token arrays.
    scored = scored.withColumn("n_unlisted", F.size("part.unlisted"))
    num_unknown = F.col("n_unlisted") - F.zeroifnull("found")
    log_counts = (
        F.col("part.log_counts")
        + F.zeroifnull("found_log_counts")
        + num_unknown * float(np.log10(0.5))
    )
    base_score = log_counts - F.col("part.n_tokens") * float(np.log10(model.mass))
    with temporary_settings(docs.sparkSession, _RELEASE_SHUFFLES):
        matched = materialize(matched)
        if has_all_symbols:
            scored = scored.withColumn("gain", F.col("part.gain"))
        else:
            scored = scored.join(_compute_gains_with_join(scored, model), "row_no")
    return unpack_rows(
        scored.join(matched, "row_no", "left"),
        n_tokens=F.col("part.n_tokens"),
        n_known=F.col("part.n_tokens") - num_unknown,
        base_score=base_score,
        score=F.least(base_score + F.col("gain"), F.lit(0.0)),
    )


def _tokenize(text_batches: Iterable[pa.Array]) -> Iterator[TokenizedTexts]:
    for texts in text_batches:
        for words in map(split_words, chunks(texts)):
            hashes_with_eos = np.insert(words.hashes, words.bounds[1:], _EOS_TOKEN)
            yield TokenizedTexts(
                hashes_with_eos, words.bounds + np.arange(len(words.bounds))
            )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in batched(
        _tokenize(batch["text"] for batch in batches), _CHUNKS_PER_COUNT
    ):
        tokens, counts = np.unique(
            np.concatenate([words.hashes for words in group]), return_counts=True
        )
        yield pa.record_batch({"token": tokens.view(np.int64), "count": counts})


def _compute_count_stats(counts: DataFrame, limit: int) -> tuple[int, int, int]:
    """Return the total token count, the distinct token count and the minimum count for a common token.

    The minimum is the smallest power-of-two threshold that selects at most ``limit`` distinct tokens.
    """
    bit_length = F.length(F.bin("count")).alias("octave")
    histogram = counts.groupBy(bit_length).agg(F.sum("count"), F.count("*")).collect()
    total, distinct, min_common_count = 0, 0, 1
    for bits, bin_total, bin_distinct in sorted(histogram, reverse=True):
        if distinct <= limit < distinct + bin_distinct:
            min_common_count = 1 << bits
        total = total + bin_total
        distinct = distinct + bin_distinct
    return total, distinct, min_common_count


class _BlockAssigner:
    """Assigns block IDs to a task's sequences, with about ``_TOKENS_PER_BLOCK`` tokens per block."""

    def __init__(self) -> None:
        self._first = TaskContext.get().partitionId() << 32
        self._used = 0

    def of(self, lengths: np.ndarray) -> np.ndarray:
        offsets = self._used + counts_to_offsets(lengths + _SEQUENCE_OVERHEAD)
        self._used = offsets[-1]
        return self._first + offsets[:-1] // _TOKENS_PER_BLOCK


def _encode_pieces(
    texts: DataFrame, model: LanguageModel, piece_tokens: int
) -> DataFrame:
    """Split texts into symbol-encoded pieces so they are read and tokenized only once.

    The ``unlisted`` column holds the tokens whose symbols must be looked up with a join.
    """
    common = model.common
    has_other_symbols = model.other_symbols is not None
    common_symbols = CommonTokens(
        common.tokens[: common.symbols], common.counts[: common.symbols], common.symbols
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assigner = _BlockAssigner()
        for words in _tokenize(batch["text"] for batch in batches):
            text_indices, piece_indices = ragged_range(
                -(-np.diff(words.bounds) // piece_tokens)
            )
            offsets = np.append(
                words.bounds[text_indices] + piece_indices * piece_tokens,
                len(words.hashes),
            )
            ranks = common_symbols.ranks(words.hashes)
            symbols = _serialize_sequences(
                np.split(common_symbols.symbols_of(ranks), offsets[1:-1])
            )
            unlisted = _select_tokens(
                TokenizedTexts(words.hashes, offsets), (ranks < 0) & has_other_symbols
            )
            yield pa.record_batch(
                {
                    "block": assigner.of(np.diff(offsets)),
                    "symbols": symbols,
                    "unlisted": unlisted,
                }
            )

    return texts.mapInArrow(
        encode, "block bigint, symbols binary, unlisted array<bigint>"
    )


def _select_tokens(words: TokenizedTexts, mask: np.ndarray) -> pa.Array:
    indices = np.flatnonzero(mask)
    offsets = np.searchsorted(indices, words.bounds).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, words.hashes[indices].view(np.int64))


def _serialize_sequences(sequences: list[np.ndarray]) -> pa.Array:
    """Serialize each sequence with byte stream split encoding so that the symbols' high bytes compress well."""
    return pa.array(
        [sequence.view(np.uint8).reshape(-1, 4).tobytes("F") for sequence in sequences],
        pa.binary(),
    )


def _deserialize_sequences(rows: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    byte_planes = (
        np.frombuffer(sequence.as_py(), np.uint8).reshape(4, -1)
        for sequence in rows["symbols"]
    )
    return [planes.ravel("F").view(np.uint32) for planes in byte_planes]


def _batch_by_length(
    sequences: list[np.ndarray],
) -> Iterator[tuple[np.ndarray, PackedSequences]]:
    """Yield batches of similar-length sequences along with their indices in ``sequences``."""
    lengths = np.array([len(sequence) for sequence in sequences])
    order = np.argsort(-lengths, kind="stable")
    for rows in slice_by_budget(lengths[order].tolist(), _TOKENS_PER_HMM_BATCH):
        yield order[rows], PackedSequences([sequences[index] for index in order[rows]])


def _state_column_names(states: int) -> list[str]:
    return [f"state_{state}" for state in range(states)]


def _state_schema(keys: str, states: int) -> str:
    return ", ".join(
        [keys, *(f"{name} double" for name in _state_column_names(states))]
    )


def _init_emissions(
    common: CommonTokens,
    other_symbols: DataFrame | None,
    unigram: np.ndarray,
    mass: float,
    states: int,
    seed: int,
) -> tuple[np.ndarray, DataFrame | None]:
    def init_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch["token"].to_numpy()
            counts = batch["count"].to_numpy()
            weights = init_emission_weights(tokens, (counts + 0.5) / mass, states, seed)
            yield pa.record_batch(
                [tokens, counts, *weights],
                ["token", "count", *_state_column_names(states)],
            )

    if other_symbols is not None:
        other_symbols = other_symbols.mapInArrow(
            init_weights, _state_schema("token bigint, count bigint", states)
        )
    symbol_tokens = np.append(common.tokens[: common.symbols], _RARE_TOKEN)
    return _normalize_emissions(
        init_emission_weights(symbol_tokens, unigram, states, seed), other_symbols
    )


def _normalize_emissions(
    weights: np.ndarray, other_symbols: DataFrame | None
) -> tuple[np.ndarray, DataFrame | None]:
    """Normalize each state's emissions to sum to 1 across ``weights`` and ``other_symbols``."""
    state_columns, totals = _state_column_names(len(weights)), weights.sum(axis=1)
    if other_symbols is not None:
        totals = totals + other_symbols.agg(*map(F.sum, state_columns)).first()
        probs = [
            F.col(name) / total for name, total in zip(state_columns, totals.tolist())
        ]
        other_symbols = other_symbols.select(
            "token", "count", F.array(*probs).alias("emissions")
        )
    return np.ascontiguousarray(weights / totals[:, None]), other_symbols


def _bucket_count(spark: SparkSession, num_tokens: int) -> int:
    target_buckets = max(
        spark.sparkContext.defaultParallelism, -(-num_tokens // _TOKENS_PER_BUCKET)
    )
    return min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def _lookup_block_symbols(sequences: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return each block's unlisted tokens found in ``symbols``, materialized so the shuffle files can be cleaned up."""
    unlisted = sequences.select(
        "block", F.explode("unlisted").alias("token")
    ).distinct()
    return materialize(lookup_join(unlisted, symbols, ["token"], "left_semi"))


def _apply_per_block(
    sequences: DataFrame,
    symbols: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    symbols = symbols.withColumnRenamed("block", "needed_by")
    return (
        sequences.groupBy("block")
        .cogroup(symbols.groupBy("needed_by"))
        .applyInArrow(func, schema)
    )


def _extend_vocabulary(
    hmm: HiddenMarkovModel, joined: pa.Table
) -> tuple[HiddenMarkovModel, Callable[[pa.Table], list]]:
    """Append the ``joined`` symbols to the HMM's vocabulary, after the rare symbol.

    Return the extended HMM and a function that deserializes sequences using the extended symbol IDs.
    """
    (states, num_symbols), tokens = hmm.emissions.shape, pd.Index(
        joined["token"].to_numpy()
    )

    def read_sequences(rows: pa.Table) -> list[np.ndarray]:
        sequences = _deserialize_sequences(rows)
        symbols = np.concatenate(sequences)
        # Unmatched tokens get index -1, which maps them back to the rare symbol.
        symbols[symbols == num_symbols - 1] = num_symbols + tokens.get_indexer(
            pc.list_flatten(rows["unlisted"]).to_numpy()
        )
        return np.split(
            symbols, counts_to_offsets([len(sequence) for sequence in sequences])[1:-1]
        )

    new_emissions = [
        chunk.flatten().to_numpy().reshape(-1, states)
        for chunk in joined["emissions"].chunks
    ]
    emissions = np.concatenate(
        [hmm.emissions.T, *new_emissions],
        out=np.empty((num_symbols + len(joined), states)),
    )
    return replace(hmm, emissions=emissions.T), read_sequences


def _expectation_step(
    pieces: DataFrame, block_symbols: DataFrame | None, model: LanguageModel
) -> DataFrame:
    """Compute the expected counts per state for each ``event``.

    ``event`` is a token hash when ``joined`` is true, and otherwise a row index into the HMM's count matrix.
    """
    hmm, (num_base_events, states) = model.chain, model.chain.counts_shape
    state_columns = _state_column_names(states)
    schema = _state_schema("joined boolean, event bigint", states)

    def sum_counts(
        local_hmm: HiddenMarkovModel,
        batches: Iterable[list[np.ndarray]],
        tokens: np.ndarray,
    ) -> pa.RecordBatch:
        counts = np.zeros(local_hmm.counts_shape, order="F")
        for sequences in batches:
            for _, packed in _batch_by_length(sequences):
                local_hmm.expected_counts(packed, counts)
        rows = np.flatnonzero(counts.any(axis=1))
        events = np.append(np.arange(num_base_events), tokens)[rows]
        columns = [column[rows] for column in counts.T]
        return pa.record_batch(
            [rows >= num_base_events, events, *columns],
            ["joined", "event", *state_columns],
        )

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield sum_counts(
            hmm, map(_deserialize_sequences, batches), np.empty(0, np.int64)
        )

    def compute_block_counts(block: pa.Table, joined: pa.Table) -> pa.Table:
        local_hmm, read_sequences = _extend_vocabulary(hmm, joined)
        lengths = pc.binary_length(block["symbols"]).to_numpy() // 4
        batches = (
            read_sequences(block[rows])
            for rows in slice_by_budget(lengths.tolist(), _TOKENS_PER_HMM_BATCH)
        )
        counts = pa.table(sum_counts(local_hmm, batches, joined["token"].to_numpy()))
        return pa.Table.from_batches(
            counts.to_batches(_COUNTS_PER_BATCH), counts.schema
        )

    if block_symbols is None:
        partial_counts = pieces.select("symbols").mapInArrow(
            compute_partition_counts, schema
        )
    else:
        symbols = lookup_join(
            block_symbols, model.other_symbols.drop("count"), ["token"], "inner"
        )
        partial_counts = _apply_per_block(pieces, symbols, compute_block_counts, schema)
    return partial_counts.groupBy("joined", "event").agg(
        *[F.sum(name).alias(name) for name in state_columns]
    )


def _maximization_step(
    model: LanguageModel, expected_counts: DataFrame, prior: float
) -> LanguageModel:
    """Re-estimate the model from ``expected_counts``, adding ``prior`` unigram-distributed pseudocounts per state."""
    state_columns = _state_column_names(len(model.chain.first))
    other_symbols = None
    if model.other_symbols is not None:
        # State posteriors sum to 1 for each occurrence, so a token's expected counts sum to its corpus count.
        count = F.rint(sum(map(F.col, state_columns))).cast("bigint")
        weights = [
            (F.col(name) + prior * (count + 0.5) / model.mass).alias(name)
            for name in state_columns
        ]
        other_symbols = expected_counts.filter("joined").select(
            F.col("event").alias("token"), count.alias("count"), *weights
        )
    base_counts = expected_counts.filter(~F.col("joined")).toArrow()
    counts = np.zeros(model.chain.counts_shape)
    counts[base_counts["event"].to_numpy()] = np.column_stack(
        [base_counts[name].to_numpy() for name in state_columns]
    )
    emissions, other_symbols = _normalize_emissions(
        counts[1 + len(state_columns) :].T + prior * model.unigram, other_symbols
    )
    return replace(
        model,
        chain=HiddenMarkovModel.from_counts(counts, emissions),
        other_symbols=other_symbols,
    )


def _compute_gains(
    sequences: list[np.ndarray], hmm: HiddenMarkovModel, log_unigram: np.ndarray
) -> np.ndarray:
    """Compute each sequence's gain: its log10 likelihood under the HMM minus that under the unigram model.

    A rare token has the same probability given its symbol in both models, so the gain depends only on the symbols.
    """
    gains = np.empty(len(sequences))
    for indices, packed in _batch_by_length(sequences):
        gains[indices] = hmm.log10_likelihoods(packed) - packed.sum_per_sequence(
            log_unigram[packed.symbols]
        )
    return gains


def _compute_gains_with_join(scored: DataFrame, model: LanguageModel) -> DataFrame:
    hmm = model.chain
    unigram = model.unigram
    mass = model.mass

    def score_block(block: pa.Table, joined: pa.Table) -> pa.Table:
        local_hmm, read_sequences = _extend_vocabulary(hmm, joined)
        log_unigram = np.log10(
            np.append(unigram, (joined["count"].to_numpy() + 0.5) / mass)
        )
        return pa.table(
            {
                "row_no": block["row_no"],
                "gain": _compute_gains(read_sequences(block), local_hmm, log_unigram),
            }
        )

    texts = scored.select("row_no", "part.block", "part.symbols", "part.unlisted")
    symbols = lookup_join(
        _lookup_block_symbols(texts, model.other_symbols),
        model.other_symbols,
        ["token"],
        "inner",
    )
    return _apply_per_block(texts, symbols, score_block, "row_no bigint, gain double")


def _compute_partial_scores(
    texts: pa.Array,
    common: CommonTokens,
    hmm: HiddenMarkovModel | None,
    log_unigram: np.ndarray,
    assigner: _BlockAssigner,
) -> pa.Array:
    """Return each text's task-local score components and the ``unlisted`` tokens whose counts require a join.

    If ``hmm`` is given, it must cover all symbols and ``gain`` is computed here. Otherwise the serialized ``symbols``
    are returned so the gain can be computed later.
    """
    log_count_by_rank = np.append(np.log10(common.counts + 0.5), 0.0)
    sequences, log_counts, unlisted = [], [], []
    for words in _tokenize([texts]):
        ranks = common.ranks(words.hashes)
        sequences += np.split(common.symbols_of(ranks), words.bounds[1:-1])
        log_counts.append(np.add.reduceat(log_count_by_rank[ranks], words.bounds[:-1]))
        unlisted.append(_select_tokens(words, ranks < 0))
    if hmm is None:
        gains = pa.nulls(len(sequences), pa.float64())
        symbols = _serialize_sequences(sequences)
    else:
        gains = _compute_gains(sequences, hmm, log_unigram)
        symbols = pa.nulls(len(sequences), pa.binary())
    lengths = np.array([len(sequence) for sequence in sequences])
    return pa.StructArray.from_arrays(
        [
            lengths,
            np.concatenate(log_counts),
            gains,
            assigner.of(lengths),
            symbols,
            pa.concat_arrays(unlisted),
        ],
        ["n_tokens", "log_counts", "gain", "block", "symbols", "unlisted"],
    )
