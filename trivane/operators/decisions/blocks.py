"""Block-partitioned transition model for repeated policy evaluation.

States are range-partitioned by id into *blocks* with roughly equal outcome counts, and each block's outcomes are packed
into one row of arrays. The value dependencies between blocks are computed once. Blocks and their values then stay
cached and co-partitioned, and a sweep shuffles only *messages*: one per pair of blocks, holding the XOR deltas of the
required values in a precomputed order. Changing the policy never reshuffles the model.

Sweeps run on RDDs because they preserve partitioning through a Python function, whereas a DataFrame would also
reshuffle each block's local values.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from types import SimpleNamespace
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trivane.functions.actions import TIE_TOLERANCE
from trivane.operators.decisions.backup import (
    choose_partition_count,
    validate_discount,
    create_sweep_session,
)
from trivane.operators.decisions.model import (
    STATE_ACTION_KEYS,
    filter_possible_outcomes,
)
from trivane.session import materialize
from trivane.sources.progress import StateTable

# A link maps one of a block's state-action pairs to a slot, an index into the array of values that the block needs.
# ``offsets`` holds the first slot of each block's message, and ``picks`` the indices of the states to send to each of
# the ``readers``.
_ARRAY_DTYPES = {
    "states": np.int64,
    "pair_reward": np.float64,
    "link_weight": np.float64,
    **dict.fromkeys(["pair_state", "link_pair", "link_slot", "own_slots"], np.int32),
    **dict.fromkeys(["offsets", "readers", "first_picks", "picks"], np.int32),
}
_BLOCK_SCHEMA = "block int, arrays array<binary>"
_SLOTS_SCHEMA = "block int, slots binary"
_PACKED_VALUES_SCHEMA = "states binary, values binary, changed binary"
# Bounds the lineage of the values, which limits recomputation after an executor is lost.
_SWEEPS_PER_CHECKPOINT = 40


class _BlockValues(NamedTuple):
    """A block's value ``slots``, outgoing messages and maximum change per sweep.

    The slots do not yet reflect the updates pending in other blocks' ``outbox``.
    """

    slots: np.ndarray
    outbox: tuple[tuple[int, tuple[int, bytes]], ...] = ()
    changes: tuple[float, ...] = ()


class StateBlocks:
    """Context manager that caches the blocks of a materialized model, along with the current policy and its values."""

    def __init__(
        self, model: DataFrame, discount: float, partitions: int | None = None
    ):
        validate_discount(discount)
        spark = model.sparkSession
        outcomes = filter_possible_outcomes(model)
        self._count = partitions or choose_partition_count(spark, model.count())
        self.session = create_sweep_session(spark, self._count)
        quantiles = [n / self._count for n in range(self._count)]
        lower_bounds = model.agg(
            F.percentile_approx("state_id", quantiles, 100 * self._count)
        ).first()[0]
        self._bounds = (lower_bounds or [])[1:]

        source_block = self._block_of("state_id")
        next_state = F.col("next_state_id")
        merged = outcomes.groupBy(*STATE_ACTION_KEYS, next_state).agg(
            F.sum("prob").alias("prob"), F.expr("sum(prob * reward) AS paid")
        )
        requests = outcomes.select(
            self._block_of("next_state_id").alias("owner"),
            source_block.alias("reader"),
            next_state,
        )
        requests = requests.filter(
            next_state.isNotNull() & (F.col("owner") != F.col("reader"))
        ).distinct()
        bounds = np.array(self._bounds, np.int64)
        arrow_schema = to_arrow_schema(StructType.fromDDL(_BLOCK_SCHEMA))

        def pack_group(block_outcomes: pa.Table, block_requests: pa.Table) -> pa.Table:
            return (
                _pack_block(block_outcomes, block_requests, bounds, discount)
                if len(block_outcomes)
                else arrow_schema.empty_table()
            )

        outcomes_by_block = self._grouped(
            merged.withColumn("block", source_block), "block"
        )
        packed = materialize(
            outcomes_by_block.cogroup(self._grouped(requests, "owner")).applyInArrow(
                pack_group, _BLOCK_SCHEMA
            )
        )
        self._cache: list[RDD] = []
        self._blocks = self._cached(
            self._placed(
                packed.rdd.map(lambda row: (row.block, _deserialize_block(*row)))
            )
        )

    def __enter__(self) -> StateBlocks:
        return self

    def __exit__(self, *_) -> None:
        self._keep_only()

    def start_from(self, values: DataFrame | None) -> None:
        """Initialize each state to its ``state_value`` in ``values``, defaulting to 0."""
        initial_rdds = []
        if values is not None:
            rows = materialize(values.select("state_id", "state_value"), self.session)
            values_by_block = self._grouped(
                rows.withColumn("block", self._block_of("state_id")), "block"
            )
            packed = values_by_block.applyInArrow(
                _pack_values, "block int, states binary, values binary"
            )
            initial_rdds.append(
                self._placed(packed.rdd.map(lambda row: (row.block, row[1:])))
            )
        self._values = self._cached(
            _map_blocks(_init_block_values, self._blocks, *initial_rdds)
        )
        self._table = StateTable(self.session, None)

    def follow(self, best_only: bool) -> None:
        """Switch to a uniform policy over the currently greedy actions if ``best_only``, otherwise over all actions."""
        # The policy is recomputed from these values if its cache is lost, so later values go to a separate table.
        self._store()
        self._table = StateTable(self.session, None)
        self._policy = self._cached(
            _map_blocks(
                partial(_build_policy_block, best_only=best_only),
                self._blocks,
                self._values,
            )
        )
        self._keep_only(self._blocks, self._policy)

    def sweep(self, max_sweeps: int, tolerance: float) -> list[float]:
        """Advance by up to ``max_sweeps`` sweeps and return the maximum change of each.

        Sweeps after the first one with a maximum change below ``tolerance`` are discarded.
        """
        if self._unstored + max_sweeps > _SWEEPS_PER_CHECKPOINT:
            self._store()
        values_by_sweep = [self._values]
        for _ in range(max_sweeps):
            values_by_sweep.append(
                self._cached(
                    self._exchanged(_sweep_block, values_by_sweep[-1], self._policy)
                )
            )
        block_changes = (
            values_by_sweep[-1]
            .map(lambda held: held[1].changes[-max_sweeps:])
            .collect()
        )
        changes = np.max([np.zeros(max_sweeps), *block_changes], axis=0).tolist()
        sweeps_needed = next(
            (
                sweep_no
                for sweep_no, change in enumerate(changes, 1)
                if change < tolerance
            ),
            max_sweeps,
        )
        self._values, self._unstored = (
            values_by_sweep[sweeps_needed],
            self._unstored + sweeps_needed,
        )
        self._keep_only(self._blocks, self._policy, self._values)
        return changes[:sweeps_needed]

    def values(self) -> DataFrame:
        """Return each state's ``state_value`` and whether its greedy actions ``changed`` from the current policy."""
        compared = self._exchanged(
            _compared, self._values, self._blocks, self._policy
        ).values()
        packed = self.session.createDataFrame(compared, _PACKED_VALUES_SCHEMA)
        return packed.mapInArrow(
            _unpack_state_rows, "state_id bigint, state_value double, changed boolean"
        )

    def _store(self) -> None:
        slots = self._exchanged(_apply_messages, self._values, self._blocks).mapValues(
            np.ndarray.tobytes
        )
        checkpoint = self._table.replace(
            self.session.createDataFrame(slots, _SLOTS_SCHEMA)
        )
        self._values = self._placed(
            checkpoint.rdd.map(
                lambda row: (row.block, _BlockValues(np.frombuffer(row.slots)))
            )
        )
        self._unstored = 0

    def _exchanged(self, func: Callable[..., Any], values: RDD, *layouts: RDD) -> RDD:
        """Shuffle pending messages, then call ``func`` on each block's ``layouts``, ``values`` and incoming messages."""
        return _map_blocks(
            func,
            *layouts,
            values,
            self._placed(values.flatMap(lambda held: held[1].outbox)),
        )

    def _block_of(self, state_col: str) -> Column:
        bounds = F.lit(self._bounds).cast("array<bigint>")
        return F.size(F.filter(bounds, lambda bound: bound <= F.col(state_col)))

    def _grouped(self, rows: DataFrame, block: str) -> GroupedData:
        return rows.repartitionById(self._count, block).groupBy(block)

    def _placed(self, rdd: RDD) -> RDD:
        return rdd.partitionBy(self._count)

    def _cached(self, rdd: RDD) -> RDD:
        self._cache.append(rdd.persist(StorageLevel.MEMORY_AND_DISK))
        return rdd

    def _keep_only(self, *retained_rdds: RDD) -> None:
        for rdd in self._cache:
            if rdd not in retained_rdds:
                rdd.unpersist()
        self._cache = list(retained_rdds)


def _map_blocks(func: Callable[..., Any], *rdds: RDD) -> RDD:
    """Call ``func`` with the records of each non-empty block, in RDD order. The first RDD must hold the blocks.

    The RDDs are co-partitioned, so their union needs no shuffle.
    """

    def map_partition(records: Iterable[tuple[int, Any]]) -> Iterator[tuple[int, Any]]:
        records_by_block = defaultdict(list)
        for block_id, record in records:
            records_by_block[block_id].append(record)
        return (
            (block_id, func(*args))
            for block_id, args in records_by_block.items()
            if isinstance(args[0], SimpleNamespace)
        )

    return reduce(RDD.union, rdds).mapPartitions(
        map_partition, preservesPartitioning=True
    )


def _serialize_block(block: int, arrays: dict[str, np.ndarray]) -> pa.Table:
    buffers = [
        np.asarray(arrays[name], dtype).tobytes()
        for name, dtype in _ARRAY_DTYPES.items()
    ]
    return pa.table({"block": pa.array([block], pa.int32()), "arrays": [buffers]})


def _deserialize_block(block_id: int, buffers: list[bytes]) -> SimpleNamespace:
    arrays = [
        np.frombuffer(buffer, dtype)
        for buffer, dtype in zip(buffers, _ARRAY_DTYPES.values())
    ]
    return SimpleNamespace(number=block_id, **dict(zip(_ARRAY_DTYPES, arrays)))


def _pack_block(
    outcomes: pa.Table, requests: pa.Table, bounds: np.ndarray, discount: float
) -> pa.Table:
    block_id = outcomes["block"][0].as_py()
    outcomes = outcomes.sort_by(
        [(name, "ascending") for name in (*STATE_ACTION_KEYS, "next_state_id")]
    )
    state, action = (outcomes[name].to_numpy() for name in STATE_ACTION_KEYS)
    is_pair_start = np.r_[True, (state[1:] != state[:-1]) | (action[1:] != action[:-1])]
    pair_indices, (states, pair_state) = np.cumsum(is_pair_start) - 1, np.unique(
        state[is_pair_start], return_inverse=True
    )
    has_next = outcomes["next_state_id"].is_valid().to_numpy()
    next_states = outcomes["next_state_id"].drop_null().to_numpy()
    required_states = np.union1d(states, next_states)
    offsets = np.r_[0, np.searchsorted(required_states, bounds), len(required_states)]
    reader = requests["reader"].to_numpy()
    requested_states = requests["next_state_id"].to_numpy()
    order = np.lexsort([requested_states, reader])
    readers, reader_offsets = np.unique(reader[order], return_index=True)
    arrays = {
        "states": states,
        "pair_state": pair_state,
        "pair_reward": np.bincount(pair_indices, outcomes["paid"].to_numpy()),
        "link_pair": pair_indices[has_next],
        "link_slot": np.searchsorted(required_states, next_states),
        "link_weight": discount * outcomes["prob"].to_numpy()[has_next],
        "own_slots": np.searchsorted(required_states, states),
        "offsets": offsets,
        "readers": readers,
        "first_picks": reader_offsets,
        "picks": pd.Index(states).get_indexer(requested_states[order]),
    }
    return _serialize_block(block_id, arrays)


def _pack_values(rows: pa.Table) -> pa.Table:
    states, values = (
        rows[name].to_numpy().tobytes() for name in ("state_id", "state_value")
    )
    return pa.table(
        {"block": rows["block"][:1], "states": [states], "values": [values]}
    )


def _update_block_values(
    block: SimpleNamespace,
    slots: np.ndarray,
    values: np.ndarray,
    changes: tuple[float, ...],
) -> _BlockValues:
    """Write the block's local ``values`` into ``slots`` and build an XOR delta message for each reader.

    The high bytes of a converging value do not change, so the deltas compress well when grouped by byte plane.
    """
    # An unknown state id has index -1, which selects the appended zero delta, so its value stays 0.
    deltas = np.append(values.view(np.int64) ^ slots[block.own_slots].view(np.int64), 0)
    slots[block.own_slots] = values
    outbox = tuple(
        (
            reader,
            (
                block.number,
                zlib.compress(
                    deltas[indices].view(np.uint8).reshape(-1, 8).tobytes("F"), 1
                ),
            ),
        )
        for reader, indices in zip(
            block.readers.tolist(), np.split(block.picks, block.first_picks[1:])
        )
    )
    return _BlockValues(slots, outbox, changes)


def _apply_messages(
    block: SimpleNamespace, held: _BlockValues, *messages: tuple[int, bytes]
) -> np.ndarray:
    bits = held.slots.view(np.int64).copy()
    for sender, payload in messages:
        byte_planes = np.frombuffer(zlib.decompress(payload), np.uint8).reshape(8, -1)
        bits[block.offsets[sender] : block.offsets[sender + 1]] ^= byte_planes.ravel(
            "F"
        ).view(np.int64)
    return bits.view(np.float64)


def _compute_action_values(block: SimpleNamespace, slots: np.ndarray) -> np.ndarray:
    future_values = np.bincount(
        block.link_pair,
        block.link_weight * slots[block.link_slot],
        len(block.pair_reward),
    )
    return block.pair_reward + future_values


def _greedy_pair_mask(block: SimpleNamespace, slots: np.ndarray) -> np.ndarray:
    q = _compute_action_values(block, slots)
    max_q = np.maximum.reduceat(
        q, np.flatnonzero(np.diff(block.pair_state, prepend=-1))
    )
    return (q >= max_q[block.pair_state] - TIE_TOLERANCE) | np.isnan(q)


def _init_block_values(
    block: SimpleNamespace, given: tuple[bytes, bytes] = (b"", b"")
) -> _BlockValues:
    indices = pd.Index(np.frombuffer(given[0], np.int64)).get_indexer(block.states)
    return _update_block_values(
        block,
        np.zeros(block.offsets[-1]),
        np.append(np.frombuffer(given[1]), 0.0)[indices],
        (),
    )


def _build_policy_block(
    block: SimpleNamespace, stored: _BlockValues, best_only: bool
) -> SimpleNamespace:
    """Collapse each state's ``chosen`` pairs into one averaged action, dropping the arrays that sweeps do not read."""
    chosen = (
        _greedy_pair_mask(block, stored.slots)
        if best_only
        else np.ones(len(block.pair_state), bool)
    )
    action_probs = chosen / np.bincount(block.pair_state, chosen)[block.pair_state]
    link_mask = chosen[block.link_pair]
    policy_arrays = {
        "states": None,
        "pair_state": None,
        "pair_reward": np.bincount(
            block.pair_state[chosen], action_probs[chosen] * block.pair_reward[chosen]
        ),
        "link_pair": block.pair_state[block.link_pair[link_mask]],
        "link_slot": block.link_slot[link_mask],
        "link_weight": block.link_weight[link_mask]
        * action_probs[block.link_pair[link_mask]],
    }
    return SimpleNamespace(**vars(block) | policy_arrays, chosen=chosen)


def _sweep_block(
    policy: SimpleNamespace, held: _BlockValues, *messages: tuple[int, bytes]
) -> _BlockValues:
    slots = _apply_messages(policy, held, *messages)
    values = _compute_action_values(policy, slots)
    max_change = float(np.abs(values - slots[policy.own_slots]).max())
    return _update_block_values(policy, slots, values, (*held.changes, max_change))


def _compared(
    block: SimpleNamespace,
    policy: SimpleNamespace,
    held: _BlockValues,
    *messages: tuple[int, bytes],
) -> tuple[bytes, bytes, bytes]:
    slots = _apply_messages(block, held, *messages)
    changed = (
        np.bincount(block.pair_state, _greedy_pair_mask(block, slots) != policy.chosen)
        > 0
    )
    return block.states.tobytes(), slots[block.own_slots].tobytes(), changed.tobytes()


def _unpack_state_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(*batch.columns):
            arrays = [
                np.frombuffer(packed.as_buffer(), dtype)
                for packed, dtype in zip(row, (np.int64, float, bool))
            ]
            yield pa.record_batch(arrays, ["state_id", "state_value", "changed"])
