"""Connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trivane.operators.relational import lookup_join
from trivane.session import materialize

# Once the graph is down to this many edges (8 MB), further shuffles are not worth the overhead.
LINKS_PER_TASK = 500_000


def merge_labels(
    labels: DataFrame, edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Replace each ``label`` with the minimum label in its connected component of ``edges`` (``left``, ``right``).

    Each iteration maps every label to the minimum of itself and its neighbours, then relabels the edges. If labels
    are independent of the graph structure, the graph shrinks by a roughly constant factor per iteration. Adjacency
    lists are never collected, so components can be arbitrarily large. Once at most ``edges_per_task`` edges
    remain, a single task finishes the contraction.
    """
    edges, mappings = materialize(edges), []
    while (num_edges := edges.count()) > edges_per_task:
        directed_edges = edges.select(
            F.greatest("left", "right").alias("old"),
            F.least("left", "right").alias("new"),
        )
        mappings.append(
            materialize(directed_edges.groupBy("old").agg(F.min("new").alias("new")))
        )
        contracted_edges = _relabel(
            _relabel(edges, "left", mappings[-1]), "right", mappings[-1]
        ).filter(F.col("left") != F.col("right"))
        edges = materialize(contracted_edges.distinct())
    if num_edges:
        mappings.append(
            materialize(
                edges.coalesce(1).mapInArrow(
                    _contract_components, "old bigint, new bigint"
                )
            )
        )
    for mapping_df in mappings:
        labels = _relabel(labels, "label", mapping_df)
    return materialize(labels) if mappings else labels


def _relabel(df: DataFrame, label_col: str, mapping_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        df, mapping_df.withColumnRenamed("old", label_col), [label_col]
    )
    return joined_df.withColumn(label_col, F.coalesce("new", label_col)).drop("new")


def _contract_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(list(batches))
    labels, endpoints = np.unique(
        [edges["left"].to_numpy(), edges["right"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(labels))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_changed = labels != labels[roots]
    yield pa.record_batch({"old": labels[is_changed], "new": labels[roots[is_changed]]})
