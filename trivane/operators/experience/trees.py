"""Fitted Q iteration with one regression tree per action, on frames that are binned only once.

Only the labels change between iterations, but a standalone MLlib fit would read, bin and cache all frames again. This
module keeps the binned frames cached as packed rows. For each tree level, Spark aggregates label statistics per node
and bin, and the best splits are chosen from those histograms. Binning and splitting match ``DecisionTreeRegressor``.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.ml import Predictor
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trivane.functions.vectors import to_matrix
from trivane.operators.decisions.backup import (
    choose_partition_count,
    create_sweep_session,
)
from trivane.operators.experience.frames import ACTION_VALUES, FRAME, READINGS
from trivane.session import materialize, new_scratch_dir
from trivane.sources.progress import StateTable
from trivane.sources.tables import create_local_dataframe

# These limits bound the histogram size per level and let a bin index fit in one byte.
MAX_DEPTH, MAX_BINS = 10, 256

_NUM_ACTIONS = len(ACTION_VALUES)
_BATCHES_PER_ROW = 8
_ROUNDS_PER_CHECKPOINT = 5
_METRICS = ["loss", "drift", "size"]
_FRAME_DTYPE = np.dtype(
    [
        ("targets", np.float64, _NUM_ACTIONS),
        ("reward", np.float64),
        ("bins", np.uint8, READINGS),
        ("next_bins", np.uint8, (_NUM_ACTIONS, READINGS)),
        ("action", np.uint8),
        ("done", bool),
    ],
    align=True,
)
_MLLIB_NODE_SCHEMA = (
    "id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, gain double, "
    "leftChild int, rightChild int, "
    "split struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>"
)


@dataclass
class _Node:
    """A tree node. ``sums`` holds the count, sum and sum of squares of its labels; the right child is at ``left + 1``.

    In a leaf, ``left`` is the node's own index and every bin is routed left.
    """

    action: int
    left: int
    sums: np.ndarray
    reading: int = 0
    last_bin: int = MAX_BINS - 1
    gain: float = -1.0

    @property
    def value(self) -> float:
        return self.sums[1] / max(self.sums[0], 1)


class _TreeArrays:
    """Array representation of all actions' trees. Each tree's root index equals its action number."""

    def __init__(self, nodes: list[_Node], depth: int):
        self._depth = depth
        self.values = np.array([node.value for node in nodes])
        self._left = np.array([node.left for node in nodes])
        self._reading = np.array([node.reading for node in nodes])
        self._last_bin = np.array([node.last_bin for node in nodes], np.uint8)

    def leaves(self, actions: np.ndarray | int, bins: np.ndarray) -> np.ndarray:
        flat_bins = bins.ravel()
        offsets = np.arange(len(bins)) * READINGS
        node_ids = np.zeros(len(bins), np.intp) + actions
        for _ in range(self._depth):
            node_ids = self._left.take(node_ids) + (
                flat_bins.take(offsets + self._reading.take(node_ids))
                > self._last_bin.take(node_ids)
            )
        return node_ids


def is_plain_tree(regressor: Predictor) -> bool:
    """Return whether ``regressor`` is a decision tree within the size limits that sets only depth, bins or seed."""
    if type(regressor) is not DecisionTreeRegressor:
        return False
    explicit_params = {
        param.name for param in regressor.params if regressor.isSet(param)
    }
    is_bounded = (
        regressor.getMaxDepth() <= MAX_DEPTH and 2 <= regressor.getMaxBins() <= MAX_BINS
    )
    return (
        explicit_params <= {"maxDepth", "maxBins", "seed"}
        and regressor.getMaxDepth() > 0
        and is_bounded
    )


class TreeTrainer:
    """Context manager that holds the cached frames, their targets and the trees from the latest iteration."""

    def __init__(
        self,
        valid_frames: DataFrame,
        regressor: DecisionTreeRegressor,
        discount: float,
        target_rate: float,
    ):
        self._spark = valid_frames.sparkSession
        self._regressor = regressor
        self._discount = discount
        self._target_rate = target_rate
        sample_key = (
            F.shiftrightunsigned(F.xxhash64(F.lit(regressor.getSeed()), *FRAME), 11)
            / 2.0**53
        ).alias("draw")
        outcome_cols = (
            F.col("outcome.observation").alias("reached"),
            "outcome.reward",
            "outcome.done",
        )
        frames = materialize(
            valid_frames.select("observation", "action_no", *outcome_cols, sample_key)
        )
        self._counts = dict(frames.groupBy("action_no").count().collect())
        self._edges = _compute_bin_edges(frames, self._counts, regressor.getMaxBins())
        self._tasks = choose_partition_count(self._spark, sum(self._counts.values()))
        self._table = StateTable(
            create_sweep_session(self._spark, -(-self._tasks // 4)), None
        )
        self._rows = self._saved(_bin_frames(frames, self._edges))
        self._nodes, self._rounds = [], 0

    def __enter__(self) -> TreeTrainer:
        return self

    def __exit__(self, *_) -> None:
        self._rows.unpersist()

    def refit(self) -> dict[str, float]:
        """Grow the trees, update the targets and return the iteration's mean ``loss``, ``drift`` and ``size``."""
        self._nodes = _grow_trees(
            self._rows, self._edges, self._regressor.getMaxDepth(), self._discount
        )
        previous_df = self._rows
        trees = _TreeArrays(self._nodes, self._regressor.getMaxDepth())
        self._rows, self._rounds = (
            _update_targets(previous_df, trees, self._discount, self._target_rate),
            self._rounds + 1,
        )
        try:
            self._rows = (
                self._rows.persist()
                if self._rounds % _ROUNDS_PER_CHECKPOINT
                else self._saved(self._rows)
            )
            totals = self._rows.agg(
                *[F.zeroifnull(F.sum(name)) for name in _METRICS]
            ).collect()[0]
        finally:
            previous_df.unpersist()
        return {
            name: total / max(sum(self._counts.values()), 1)
            for name, total in zip(_METRICS, totals)
        }

    def models(self) -> dict[int, DecisionTreeRegressionModel]:
        """Return the latest tree for each action present in the data."""
        return {action: self._model(action) for action in self._counts}

    def _model(self, action: int) -> DecisionTreeRegressionModel:
        node_ids = [
            node_id for node_id, node in enumerate(self._nodes) if node.action == action
        ]
        mllib_ids = {node_id: mllib_id for mllib_id, node_id in enumerate(node_ids)}
        rows = []
        for node_id, mllib_id in mllib_ids.items():
            node, split_fields = self._nodes[node_id], (-1, -1, (-1, [], -1))
            if node.left != node_id:
                threshold = self._edges[action][node.reading][node.last_bin]
                split_fields = (
                    mllib_ids[node.left],
                    mllib_ids[node.left + 1],
                    (node.reading, [threshold], -1),
                )
            rows.append(
                (
                    mllib_id,
                    node.value,
                    _variance(node.sums),
                    node.sums,
                    int(node.sums[0]),
                    node.gain,
                    *split_fields,
                )
            )
        params = {
            name: self._regressor.getOrDefault(name)
            for name in ("impurity", "maxDepth", "maxBins", "seed")
        }
        return _load_mllib_tree(
            self._spark,
            rows,
            self._regressor.uid,
            {**params, "predictionCol": ACTION_VALUES[action]},
        )

    def _saved(self, df: DataFrame) -> DataFrame:
        return self._table.replace(df).repartition(self._tasks).persist()


def _load_mllib_tree(
    spark: SparkSession, nodes: list[tuple], uid: str, params: dict
) -> DecisionTreeRegressionModel:
    """Write the nodes as a saved model and load it, since MLlib has no other way to build a model from given nodes."""
    model_dir = new_scratch_dir(spark, "tree")
    header = {
        "class": "org.apache.spark.ml.regression.DecisionTreeRegressionModel",
        "sparkVersion": spark.version,
    }
    metadata = {
        **header,
        "timestamp": 0,
        "uid": uid,
        "paramMap": params,
        "defaultParamMap": {},
        "numFeatures": READINGS,
    }
    create_local_dataframe(spark, [(json.dumps(metadata),)], "value string").write.text(
        f"{model_dir}/metadata"
    )
    create_local_dataframe(spark, nodes, _MLLIB_NODE_SCHEMA).write.parquet(
        f"{model_dir}/data"
    )
    return DecisionTreeRegressionModel.load(model_dir)


def _compute_bin_edges(
    frames: DataFrame, counts: dict[int, int], max_bins: int
) -> list[list[np.ndarray]]:
    """Compute bin edges per action and feature. As in MLlib, sample about ``max(max_bins ** 2, 10_000)`` frames."""
    population = F.lit([counts.get(action, 0) for action in ACTION_VALUES])[
        F.col("action_no")
    ]
    sample = frames.filter(
        F.col("draw") * population < max(max_bins**2, 10_000)
    ).select("action_no", "observation")
    sample = sample.toArrow()
    features = (
        sample["observation"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(-1, READINGS)
    )
    actions = sample["action_no"].to_numpy()
    return [
        [
            _equal_frequency_edges(values, max_bins)
            for values in features[actions == action].T
        ]
        for action in ACTION_VALUES
    ]


def _equal_frequency_edges(samples: np.ndarray, max_bins: int) -> np.ndarray:
    values, counts = np.unique(samples, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    cumulative_counts = np.cumsum(counts).tolist()
    if len(values) <= max_bins:
        return midpoints
    edges, target_count = [], len(samples) / max_bins
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            edges.append(midpoint)
            target_count += len(samples) / max_bins
    return np.array(edges)


def _bin_frames(frames: DataFrame, edges: list[list[np.ndarray]]) -> DataFrame:
    def assign_bins(observations: pa.ChunkedArray) -> np.ndarray:
        features = to_matrix(observations).T
        return np.array(
            [
                list(map(np.searchsorted, action_edges, features))
                for action_edges in edges
            ]
        ).transpose(2, 0, 1)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_ROW)):
            packed = np.zeros(len(table), _FRAME_DTYPE)
            for field, name in (
                ("action", "action_no"),
                ("reward", "reward"),
                ("done", "done"),
            ):
                packed[field] = table[name].to_numpy()
            if not np.isfinite(packed["reward"]).all():
                raise ValueError("rewards must be finite")
            packed["bins"] = assign_bins(table["observation"])[
                np.arange(len(table)), packed["action"]
            ]
            packed["next_bins"] = assign_bins(table["reached"])
            yield pa.record_batch({"frames": [packed.tobytes()]})

    return frames.drop("draw").mapInArrow(pack_batches, "frames binary")


def _unpack_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(row.as_buffer(), _FRAME_DTYPE)
        for batch in batches
        for row in batch["frames"]
    )


def _compute_td_labels(
    frames: np.ndarray, next_q: np.ndarray, discount: float
) -> np.ndarray:
    return frames["reward"] + np.where(frames["done"], 0.0, discount) * np.maximum(
        *next_q
    )


def _grow_trees(
    df: DataFrame, edges: list[list[np.ndarray]], max_depth: int, discount: float
) -> list[_Node]:
    """Grow the trees level by level, choosing the split with the largest variance reduction at each node."""
    nodes = [_Node(action, action, np.zeros(3)) for action in ACTION_VALUES]
    frontier = list(ACTION_VALUES)
    num_bins = 1 + max(
        len(feature_edges) for action_edges in edges for feature_edges in action_edges
    )
    for level in range(max_depth):
        if not frontier:
            break
        left_stats = _aggregate_label_stats(
            df, _TreeArrays(nodes, level), frontier, num_bins, discount
        ).cumsum(axis=-1)
        right_stats = left_stats[..., -1:] - left_stats
        parents = frontier
        frontier = []
        for i, node_id in enumerate(parents):
            node, child_stats = nodes[node_id], (left_stats[:, i], right_stats[:, i])
            if not level:
                node.sums = child_stats[0][:, 0, 0] + child_stats[1][:, 0, 0]
            left_impurity, right_impurity = (
                stats[0] / max(node.sums[0], 1) * _variance(stats)
                for stats in child_stats
            )
            gains = np.where(
                child_stats[0][0] * child_stats[1][0] > 0,
                _variance(node.sums) - left_impurity - right_impurity,
                0,
            )
            if gains.max() <= 0:
                continue
            node.left, node.gain, (node.reading, node.last_bin) = (
                len(nodes),
                gains.max(),
                divmod(gains.argmax(), num_bins),
            )
            for stats in child_stats:
                nodes.append(
                    _Node(
                        node.action,
                        len(nodes),
                        stats[:, node.reading, node.last_bin].copy(),
                    )
                )
                if abs(_variance(nodes[-1].sums)) >= np.finfo(float).eps:
                    frontier.append(len(nodes) - 1)
    return nodes


def _variance(stats: np.ndarray) -> np.ndarray:
    count = np.maximum(stats[0], 1)
    return (stats[2] - stats[1] * stats[1] / count) / count


def _aggregate_label_stats(
    df: DataFrame,
    trees: _TreeArrays,
    frontier: list[int],
    num_bins: int,
    discount: float,
) -> np.ndarray:
    """Compute the count, sum and sum of squares of the labels per frontier node, feature and bin."""
    # Frames in finalized leaves accumulate in one extra histogram slot, which is discarded.
    node_offsets = np.full(len(trees.values), len(frontier) * num_bins)
    width = (len(frontier) + 1) * num_bins
    node_offsets[frontier] = np.arange(len(frontier)) * num_bins
    stat_cols = ["frames", "total", "squares"]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats = np.zeros((len(stat_cols), READINGS, width))
        for frames in _unpack_frames(batches):
            labels = _compute_td_labels(frames, frames["targets"].T, discount)
            bins = frames["bins"].copy()
            offsets, stat_weights = node_offsets.take(
                trees.leaves(frames["action"], bins)
            ), (None, labels, labels * labels)
            for feature in range(READINGS):
                cells = offsets + bins[:, feature]
                stats[:, feature] += [
                    np.bincount(cells, weights, width) for weights in stat_weights
                ]
        stats = stats[..., :-num_bins].reshape(len(stat_cols), -1)
        cells = np.flatnonzero(stats[0])
        yield pa.record_batch([cells, *stats[:, cells]], ["cell", *stat_cols])

    partial_df = df.select("frames").mapInArrow(
        aggregate_partition, "cell bigint, frames double, total double, squares double"
    )
    totals = partial_df.groupBy("cell").sum(*stat_cols).toArrow()
    stats = np.zeros((len(stat_cols), READINGS * len(frontier) * num_bins))
    stats[:, totals["cell"].to_numpy()] = [
        column.to_numpy() for column in totals.columns[1:]
    ]
    return stats.reshape(len(stat_cols), READINGS, len(frontier), num_bins).swapaxes(
        1, 2
    )


def _update_targets(
    df: DataFrame, trees: _TreeArrays, discount: float, target_rate: float
) -> DataFrame:
    def update_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frames in _unpack_frames(batches):
            frames = frames.view(np.uint8).copy().view(_FRAME_DTYPE)
            targets, predictions = (
                frames["targets"].T,
                trees.values[trees.leaves(frames["action"], frames["bins"])],
            )
            next_q = trees.values[
                np.array(
                    [trees.leaves(n, frames["next_bins"][:, n]) for n in ACTION_VALUES]
                )
            ]
            labels, td_targets = _compute_td_labels(
                frames, targets, discount
            ), _compute_td_labels(frames, next_q, discount)
            targets += target_rate * (next_q - targets)
            totals = [
                [metric.sum()]
                for metric in (
                    (labels - predictions) ** 2,
                    td_targets - predictions,
                    np.abs(td_targets),
                )
            ]
            yield pa.record_batch([[frames.tobytes()], *totals], ["frames", *_METRICS])

    return df.select("frames").mapInArrow(
        update_partition, "frames binary, loss double, drift double, size double"
    )
