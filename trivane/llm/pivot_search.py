"""Exact top-k search by inner product, over a pivot-distance index (iDistance; Jagadish et al., 2005).

An extra coordinate lifts all vectors onto a sphere, where a higher inner product means a smaller distance. Each
vector is keyed by its nearest pivot and its distance from that pivot. By the triangle inequality, a vector within r
of a query lies in the annulus whose radii are the query's distance from the pivot plus and minus r. A search scans
the annuli nearest first, shrinks r as it finds better matches, and stops when the next annulus is farther than r.

Vectors hold integers, so scores are exact. Floating-point distances are only used for pruning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trivane.functions.cleaning import null_as_false, is_finite
from trivane.llm.arrays import counts_to_offsets, ragged_range
from trivane.llm.rows import bounded_sample
from trivane.operators.relational import top_k
from trivane.session import materialize

ANNULUS_ROWS = 256
TASK_BYTES = 64 << 20
_QUERIES_PER_BLOCK = 1024
_PAGE_GROUPS_PER_ROUTER = 8
_MIN_PIVOTS = 8
_KMEANS_ITERATIONS = 5
_ROUNDING_TOLERANCE = 1e-6
_INT64 = np.iinfo(np.int64)
_NO_HITS = np.empty((0, 3), np.int64)


@dataclass(frozen=True)
class PivotGeometry:
    """The pivots on the unit sphere, and the maximum vector norm (``reach``) used to scale all vectors."""

    pivots: np.ndarray
    reach: float

    @property
    def width(self) -> int:
        return self.pivots.shape[1] - 1

    @property
    def record(self) -> np.dtype:
        """The record dtype for pages and query blocks. ``floor`` is a query's current minimum score threshold."""
        return np.dtype(
            [
                ("id", "<i8"),
                ("distance", "<f8"),
                ("floor", "<i8"),
                ("vector", "<i8", (self.width,)),
            ]
        )

    def records(self, batch: pa.Table | pa.RecordBatch) -> np.ndarray:
        records = np.zeros(batch.num_rows, self.record)
        records["id"], records["vector"] = batch["vec_id"].to_numpy(), _padded(
            batch["vector"], self.width
        )
        return records

    def distances(self, points: np.ndarray) -> np.ndarray:
        sq_distances = (
            (points**2).sum(axis=1)[:, None]
            + (self.pivots**2).sum(axis=1)
            - 2 * points @ self.pivots.T
        )
        return np.sqrt(np.maximum(sq_distances, 0))

    def radii(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's search radius: the maximum distance at which a vector can meet its score threshold."""
        scale = np.maximum(_l2_norms(queries["vector"]), 1) * self.reach
        return (
            np.sqrt(np.maximum(2 - 2 * (queries["floor"] / scale), 0))
            + _ROUNDING_TOLERANCE
        )


@dataclass(frozen=True)
class PageDirectory:
    """Per-pivot page counts and min/max vector distances. Each page holds about ``page_rows`` vectors."""

    geometry: PivotGeometry
    page_rows: int
    page_counts: np.ndarray
    inner_radii: np.ndarray
    outer_radii: np.ndarray

    def pivots_for(
        self, queries: np.ndarray, at_home: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query-to-pivot distances and a mask of the pivots to scan, both of shape (queries, pivots).

        The mask selects the nearest pivot if ``at_home`` is set, otherwise all pivots that overlap the search radius.
        """
        directions = (
            queries["vector"] / np.maximum(_l2_norms(queries["vector"]), 1)[:, None]
        )
        distances = self.geometry.distances(np.pad(directions, [(0, 0), (0, 1)]))
        distances[:, self.page_counts == 0] = np.inf
        if at_home:
            return distances, distances.argmin(axis=1)[:, None] == np.arange(
                len(self.page_counts)
            )
        lower_bounds = np.maximum(
            self.inner_radii - distances, distances - self.outer_radii
        )
        return distances, lower_bounds <= self.geometry.radii(queries)[:, None]


@dataclass(frozen=True)
class PivotIndex:
    """A pivot-distance index. ``pages`` stores each pivot's vectors in bounded-size pages, each sorted by distance."""

    directory: PageDirectory
    pages: DataFrame


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` component to ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Rows are dropped if the id or the embedding is null, or if a component is null or not finite. Duplicate ids are
    resolved by keeping the greatest vector.
    """
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        "embedding", lambda value: null_as_false(is_finite(value))
    )
    vector = F.transform(
        "embedding", lambda value: F.floor(value.cast("double") * scale)
    )
    return (
        embeddings.filter(is_valid).groupBy("vec_id").agg(F.max(vector).alias("vector"))
    )


def build_index(
    vectors: DataFrame,
    page_rows: int = 4096,
    max_pivots: int = 1024,
    sample_rows: int = 10_000,
    seed: int = 0,
) -> PivotIndex:
    """Build a pivot index over the output of ``quantize``. Shorter vectors are zero-padded.

    Pivots are fitted by k-means on at most ``sample_rows`` vectors; they affect search speed but not the results.
    Each pivot gets as many pages as it needs, so even heavily duplicated vectors are spread across tasks.
    """
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    num_rows, dim, max_norm = vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.sqrt(F.max(squared_norm))
    ).first()
    dim, max_norm = dim or 1, max_norm or 1.0
    sample = (
        bounded_sample(vectors.select("vector"), sample_rows, F.lit(num_rows), seed)
        .toArrow()
        .sort_by("sample_no")
    )
    num_pivots = min(max_pivots, _MIN_PIVOTS + num_rows // page_rows)
    geometry = _fit_pivots(
        _lift_to_unit_sphere(_padded(sample["vector"], dim), max_norm),
        num_pivots,
        max_norm,
    )

    def find_nearest_pivot(batch: pa.Array) -> pa.Array:
        distances = geometry.distances(
            _lift_to_unit_sphere(_padded(batch, dim), max_norm)
        )
        return pa.StructArray.from_arrays(
            [distances.argmin(axis=1), distances.min(axis=1)], ["pivot", "distance"]
        )

    key = F.arrow_udf(find_nearest_pivot, "struct<pivot: bigint, distance: double>")(
        "vector"
    )
    keyed = materialize(vectors.select("vec_id", "vector", key.alias("key"))).select(
        "vec_id", "vector", "key.*"
    )
    pivot_stats = np.zeros((len(geometry.pivots), 3))
    for pivot, *stats in (
        keyed.groupBy("pivot")
        .agg(F.count("*"), F.min("distance"), F.max("distance"))
        .collect()
    ):
        pivot_stats[pivot] = stats
    page_counts = np.ceil(pivot_stats[:, 0] / page_rows).astype(np.int64)

    def build_page(group: pa.Table) -> pa.Table:
        records = geometry.records(group)
        records["distance"] = group["distance"].to_numpy()
        serialized = records[np.argsort(records["distance"])].tobytes()
        return (
            group.select(["pivot", "page"])
            .slice(0, 1)
            .append_column("vectors", pa.array([serialized]))
        )

    paged = keyed.withColumn(
        "page", F.pmod(F.xxhash64("vec_id"), F.lit(page_counts)[F.col("pivot")])
    )
    pages = paged.groupBy("pivot", "page").applyInArrow(
        build_page, "pivot bigint, page bigint, vectors binary"
    )
    return PivotIndex(
        PageDirectory(
            geometry, page_rows, page_counts, pivot_stats[:, 1], pivot_stats[:, 2]
        ),
        materialize(pages),
    )


def search(
    index: PivotIndex, queries: DataFrame, k: int = 5, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query (``vec_id``, ``vector``), excluding its own id.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the smaller id, a
    query gets fewer rows if the index is too small, and scores are clipped to 64 bits. Queries are deduplicated.

    The first pass scans one page of each query's nearest pivot. The k-th score found there becomes the threshold for
    the second pass, which searches the whole index and prunes pivots and annuli that cannot meet it. Each task holds
    at most about ``task_bytes`` of pages and the same amount of queries.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = materialize(queries.select("vec_id", "vector").distinct())
    num_buckets = (
        1 + queries.count() * index.directory.geometry.record.itemsize // task_bytes
    )
    initial_hits = _run_search_pass(
        index,
        queries.withColumn("floor", F.lit(_INT64.min)),
        k,
        num_buckets,
        task_bytes,
        at_home=True,
    )
    kth_score = F.when(F.count("*") >= k, F.min("score")).alias("score")
    thresholds = initial_hits.groupBy(F.col("query_id").alias("vec_id")).agg(kth_score)
    with_thresholds = queries.join(thresholds, "vec_id", "left").withColumn(
        "floor", F.coalesce("score", F.lit(_INT64.min))
    )
    candidates = _run_search_pass(
        index, with_thresholds, k, num_buckets, task_bytes, at_home=False
    )
    ranked = top_k(
        candidates, ["query_id"], [F.desc("score"), F.col("vec_id")], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def scan_page(
    geometry: PivotGeometry, page: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, int]:
    """Return each query's top ``k`` in a page as (query index, id, score) rows, and the number of products computed."""
    starts = np.arange(0, len(page), ANNULUS_ROWS)
    inner = page["distance"][starts]
    outer = np.maximum.reduceat(page["distance"], starts)
    lower_bounds = np.maximum(
        inner - queries["distance"][:, None], queries["distance"][:, None] - outer
    )
    queries = queries.copy()
    top_hits = _NO_HITS
    num_products = 0
    for next_annuli in np.argsort(lower_bounds, axis=1).T:
        active = np.flatnonzero(
            lower_bounds[np.arange(len(queries)), next_annuli]
            <= geometry.radii(queries)
        )
        if not len(active):
            break
        hit_batches = [top_hits]
        for annulus in np.unique(next_annuli[active]):
            query_indices = active[next_annuli[active] == annulus]
            batch = queries[query_indices]
            candidates = page[starts[annulus] : starts[annulus] + ANNULUS_ROWS]
            scores = _inner_products(
                batch["vector"], candidates["vector"], geometry.reach
            )
            rows, cols = np.nonzero(
                (scores >= batch["floor"][:, None])
                & (batch["id"][:, None] != candidates["id"])
            )
            hit_batches.append(
                np.column_stack(
                    [query_indices[rows], candidates["id"][cols], scores[rows, cols]]
                )
            )
            num_products += scores.size
        top_hits = _update_top_k(hit_batches, queries, k)
    return top_hits, num_products


def _update_top_k(
    hit_batches: list[np.ndarray], queries: np.ndarray, k: int
) -> np.ndarray:
    """Return each query's top ``k`` hits, raising its threshold in place to the k-th score if it has that many."""
    hits = np.vstack(hit_batches)
    hits = hits[np.lexsort((hits[:, 1], ~hits[:, 2], hits[:, 0]))]
    ranks = np.arange(len(hits)) - np.searchsorted(hits[:, 0], hits[:, 0])
    queries["floor"][hits[ranks == k - 1, 0]] = hits[ranks == k - 1, 2]
    return hits[ranks < k]


def _run_search_pass(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    num_buckets: int,
    task_bytes: int,
    at_home: bool,
) -> DataFrame:
    """Scan the first page of each query's nearest pivot if ``at_home``, otherwise all pages its threshold allows.

    Consecutive pages form a page group (``shelf``), queries are hashed into ``num_buckets`` buckets (``lane``), and a
    task handles one page group and one bucket. A query is therefore shuffled once per page group it needs rather than
    once per page, and its score threshold keeps rising across the pages of a group.
    """
    directory = index.directory
    geometry = index.directory.geometry
    page_offsets = counts_to_offsets(
        np.minimum(directory.page_counts, 1) if at_home else directory.page_counts
    )
    pages_per_core = (
        int(page_offsets[-1])
        * num_buckets
        // queries.sparkSession.sparkContext.defaultParallelism
    )
    pages_per_group = max(
        1,
        min(
            pages_per_core,
            task_bytes // (directory.page_rows * geometry.record.itemsize),
        ),
    )
    group_starts = np.arange(0, page_offsets[-1], pages_per_group)
    start_pivots = np.searchsorted(page_offsets, group_starts, side="right") - 1
    end_pivots = np.searchsorted(page_offsets, group_starts + pages_per_group)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (rows for batch in batches for rows in _blocks(batch)):
            block = geometry.records(rows)
            block["floor"] = rows["floor"].to_numpy()
            _, pivot_mask = directory.pivots_for(block, at_home)
            query_buckets = rows["lane"].to_numpy()
            for group_id, (start, end) in enumerate(zip(start_pivots, end_pivots)):
                needs_group = pivot_mask[:, start:end].any(axis=1)
                for bucket in np.unique(query_buckets[needs_group]).tolist():
                    serialized = block[
                        needs_group & (query_buckets == bucket)
                    ].tobytes()
                    yield pa.RecordBatch.from_pylist(
                        [{"shelf": group_id, "lane": bucket, "queries": serialized}]
                    )

    def scan_cogroup(page_group: pa.Table, query_batches: pa.Table) -> pa.Table:
        records = np.frombuffer(
            b"".join(query_batches["queries"].to_pylist()), geometry.record
        )
        hits = np.vstack(
            [
                _NO_HITS,
                *(
                    _scan_page_group(directory, page_group, block, k, at_home)
                    for block in _blocks(records)
                ),
            ]
        )
        return pa.table(list(hits.T), ["query_id", "vec_id", "score"])

    # Routing fans each bucket out across the page groups, so more page groups require more tasks per bucket.
    tasks_per_bucket = 1 + len(group_starts) // _PAGE_GROUPS_PER_ROUTER
    bucketed = queries.withColumn(
        "lane", F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets))
    )
    bucketed = bucketed.repartition(
        num_buckets * tasks_per_bucket,
        "lane",
        F.pmod(F.hash("vec_id"), F.lit(tasks_per_bucket)),
    )
    routed = bucketed.sortWithinPartitions("lane").mapInArrow(
        route_queries, "shelf bigint, lane bigint, queries binary"
    )
    pages = index.pages.filter(F.col("page") == 0) if at_home else index.pages
    keyed_pages = pages.withColumn(
        "shelf",
        F.floor(
            (F.lit(page_offsets)[F.col("pivot")] + F.col("page")) / pages_per_group
        ),
    )
    keyed_pages = keyed_pages.withColumn(
        "lane", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_buckets - 1)))
    )
    cogrouped = keyed_pages.groupBy("shelf", "lane").cogroup(
        routed.groupBy("shelf", "lane")
    )
    return cogrouped.applyInArrow(
        scan_cogroup, "query_id bigint, vec_id bigint, score bigint"
    )


def _scan_page_group(
    directory: PageDirectory,
    page_group: pa.Table,
    queries: np.ndarray,
    k: int,
    at_home: bool,
) -> np.ndarray:
    """Return each query's top ``k`` in a page group as (query id, vector id, score) rows."""
    queries, top_hits = queries.copy(), _NO_HITS
    distances, pivot_mask = directory.pivots_for(queries, at_home)
    for pivot, serialized in zip(
        page_group["pivot"].to_pylist(), page_group["vectors"]
    ):
        query_indices = np.flatnonzero(pivot_mask[:, pivot])
        queries["distance"] = distances[:, pivot]
        page = np.frombuffer(serialized.as_buffer(), directory.geometry.record)
        hits, _ = scan_page(directory.geometry, page, queries[query_indices], k)
        top_hits = _update_top_k(
            [top_hits, np.column_stack([query_indices[hits[:, 0]], hits[:, 1:]])],
            queries,
            k,
        )
    return np.column_stack([queries["id"][top_hits[:, 0]], top_hits[:, 1:]])


def _blocks[Rows: (pa.RecordBatch, np.ndarray)](queries: Rows) -> Iterator[Rows]:
    return (
        queries[start : start + _QUERIES_PER_BLOCK]
        for start in range(0, len(queries), _QUERIES_PER_BLOCK)
    )


def _fit_pivots(points: np.ndarray, num_pivots: int, max_norm: float) -> PivotGeometry:
    """Fit pivots with k-means, initialized from the first ``num_pivots`` of the already shuffled points."""
    geometry = PivotGeometry(
        points[:num_pivots].copy() if len(points) else np.zeros((1, points.shape[1])),
        max_norm,
    )
    for _ in range(_KMEANS_ITERATIONS):
        assignments = geometry.distances(points).argmin(axis=1)
        for pivot in np.unique(assignments):
            geometry.pivots[pivot] = points[assignments == pivot].mean(axis=0)
    return geometry


def _padded(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert lists to zero-padded matrix rows. Query components beyond ``dim`` only multiply zeros and are dropped."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows, columns = ragged_range(vectors.value_lengths().to_numpy())
    matrix = np.zeros((len(vectors), max(dim, columns.max(initial=0) + 1)), np.int64)
    matrix[rows, columns] = vectors.flatten().to_numpy()
    return matrix[:, :dim]


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(np.float64), axis=1)


def _lift_to_unit_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    return np.column_stack(
        [
            vectors / max_norm,
            np.sqrt(np.maximum(1 - (_l2_norms(vectors) / max_norm) ** 2, 0)),
        ]
    )


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, max_norm: float
) -> np.ndarray:
    """Compute exact inner products, using float64 if it represents every partial sum exactly, otherwise Python ints."""
    if _l2_norms(queries).max() * max_norm < 2**52:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(
            np.int64
        )
    return np.clip(
        queries.astype(object) @ vectors.astype(object).T, _INT64.min, _INT64.max
    ).astype(np.int64)
