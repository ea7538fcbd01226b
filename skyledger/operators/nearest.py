"""An exact k-nearest-neighbour join.

A k-d tree partitions space into cells with similar point counts, using sampled splits as in range partitioning.
Each query point first searches its own cell to get an upper bound on the neighbour distance, then searches only
the other cells within that bound. Dense areas get smaller cells.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, col, get, inline, lit
from pyspark.sql.types import ArrayType

from skyledger.operators.arrays import as_list_array, as_matrix, row_slices
from skyledger.operators.joins import salted_cogroup
from skyledger.operators.ranking import top_k_per_group
from skyledger.schemas import DOUBLE, LONG, struct_of
from skyledger.storage.scratch import checkpoint_reliably

MAX_CELL_POINTS = 1024

# These two limits cap the sample size and the size of the tree sent to every task, regardless of input size.
_MAX_DEPTH = 17
_SAMPLE_PER_CELL = 16

_QUERIES_PER_CANDIDATE = 16

_POINT_SCHEMA = struct_of(id=LONG, point=ArrayType(DOUBLE))
_PROBE_SCHEMA = struct_of(_POINT_SCHEMA, reach=DOUBLE, cell=LONG)
_NEIGHBOURS_SCHEMA = struct_of(
    _POINT_SCHEMA, neighbours=ArrayType(LONG), distances=ArrayType(DOUBLE)
)


@dataclass(frozen=True)
class KDTree:
    """A k-d tree stored as a complete binary tree, where node ``n`` has children ``2n`` and ``2n + 1``."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def halving(cls, sample: np.ndarray, depth: int) -> Self:
        """Build a tree with ``depth`` levels of median splits, each along the node's highest-variance axis."""
        axes = np.zeros(1 << depth, dtype=int)
        cuts = np.full(1 << depth, np.inf)
        points_by_node = {1: sample}
        for node in range(1, 1 << depth):
            points = points_by_node.pop(node)
            if len(points):
                axes[node] = points.var(axis=0).argmax()
                values = points[:, axes[node]]
                below_max = values[values < values.max()]
                cuts[node] = (
                    min(np.median(values), below_max.max())
                    if len(below_max)
                    else np.inf
                )
            right_mask = points[:, axes[node]] > cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~right_mask],
                points[right_mask],
            )
        return cls(depth, axes, cuts)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf cell containing each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=int)
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes

    def others_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and cell ids for the cells within each point's search radius, excluding its own."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=int)
        sq_offsets = np.zeros_like(points)
        for _ in range(self.depth):
            offsets = points[rows, self.axes[nodes]] - self.cuts[nodes]
            far_sq_offsets = sq_offsets.copy()
            far_sq_offsets[np.arange(len(rows)), self.axes[nodes]] = np.square(offsets)
            crosses_split = np.isfinite(offsets) & (
                np.sqrt(far_sq_offsets.sum(axis=1)) <= radii[rows]
            )
            near_children = 2 * nodes + (offsets > 0)
            rows = np.concatenate([rows, rows[crosses_split]])
            nodes = np.concatenate([near_children, near_children[crosses_split] ^ 1])
            sq_offsets = np.concatenate([sq_offsets, far_sq_offsets[crosses_split]])
        return rows[len(points) :], nodes[len(points) :]


def nearest_neighbours(
    seekers: DataFrame,
    candidates: DataFrame,
    k: int,
    within: float = math.inf,
    decimals: int | None = None,
    cell_points: int = MAX_CELL_POINTS,
) -> DataFrame:
    """Find the ``k`` nearest candidates for each query point in ``seekers``.

    Both inputs need a unique long ``id`` and a ``point`` array of doubles. Distance is Euclidean and at
    most ``within``. Ties, after rounding to ``decimals`` places if given, are broken by the smaller id.
    Self-matches are excluded. Returns the columns ``id``, ``neighbour_id``, ``distance`` and ``rank``.
    """
    is_self_join = seekers is candidates
    seekers = checkpoint_reliably(seekers.select("id", "point"))
    # Candidates with identical coordinates tie, so only the k smallest ids matter. Keep one extra for the self-match.
    pruned = top_k_per_group(
        seekers if is_self_join else candidates, ["point"], ["id"], k + 1
    )
    candidates = checkpoint_reliably(pruned.select("id", "point"))

    tree = _build_kd_tree(candidates, cell_points)
    assign_cells = partial(_assign_home_cells, tree, within)
    indexed_candidates = candidates.mapInArrow(assign_cells, _PROBE_SCHEMA)

    def search(probes: DataFrame) -> DataFrame:
        search_fn = partial(_search_cell, k=k, within=within, decimals=decimals)
        return salted_cogroup(
            probes,
            indexed_candidates,
            ["cell"],
            search_fn,
            _NEIGHBOURS_SCHEMA,
            cell_points * _QUERIES_PER_CANDIDATE,
        )

    matches = search(seekers.mapInArrow(assign_cells, _PROBE_SCHEMA))
    if tree.depth:
        matches = checkpoint_reliably(matches)
        upper_bound = coalesce(get("distances", k - 1), lit(within))
        tolerance = 0.0 if decimals is None else 10.0**-decimals
        queries = matches.select(
            "id", "point", (upper_bound * (1 + 1e-12) + tolerance).alias("reach")
        )
        matches = matches.unionByName(
            search(
                queries.mapInArrow(
                    partial(_replicate_to_nearby_cells, tree), _PROBE_SCHEMA
                )
            )
        )

    pairs = matches.select(
        "id",
        inline(arrays_zip("neighbours", "distances")).alias("neighbour_id", "distance"),
    )
    sort_distance = (
        col("distance") if decimals is None else F.round("distance", decimals)
    )
    return top_k_per_group(pairs, ["id"], [sort_distance, "neighbour_id"], k)


def _build_kd_tree(candidates: DataFrame, cell_points: int) -> KDTree:
    count = candidates.count()
    depth = min(_MAX_DEPTH, max(0, math.ceil(math.log2(max(count, 1) / cell_points))))
    if not depth:
        return KDTree.halving(np.empty((0, 0)), 0)
    fraction = min(1.0, (_SAMPLE_PER_CELL << depth) / count)
    sample = candidates.select("point").sample(fraction, seed=0).toArrow()["point"]
    return KDTree.halving(as_matrix(sample), depth)


def _assign_home_cells(
    cells: KDTree, within: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        with_radius = batch.append_column(
            "reach", pa.repeat(float(within), batch.num_rows)
        )
        yield with_radius.append_column(
            "cell", pa.array(cells.home(as_matrix(batch["point"])))
        )


def _replicate_to_nearby_cells(
    cells: KDTree, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, target_cells = cells.others_within(
            as_matrix(batch["point"]), batch["reach"].to_numpy()
        )
        yield batch.take(rows).append_column("cell", pa.array(target_cells))


def _search_cell(
    seekers: pa.Table, stock: pa.Table, k: int, within: float, decimals: int | None
) -> pa.Table:
    """Return each query point with the ids and distances of its nearest candidates in this cell, nearest first."""
    query_ids = seekers["id"].to_numpy()
    query_points = as_matrix(seekers["point"])
    ids, points = (
        (stock["id"].to_numpy(), as_matrix(stock["point"]))
        if len(stock)
        else (query_ids[:0], query_points[:0])
    )
    query_rows, candidate_rows = _find_candidate_pairs(
        query_points, points, seekers["reach"].to_numpy(), k + 1
    )

    distances = np.sqrt(
        np.square(query_points[query_rows] - points[candidate_rows]).sum(axis=1)
    )
    order = np.lexsort(
        (
            ids[candidate_rows],
            distances if decimals is None else distances.round(decimals),
            query_rows,
        )
    )
    order = order[
        ((distances <= within) & (query_ids[query_rows] != ids[candidate_rows]))[order]
    ]
    nearest = order[
        np.arange(len(order)) - np.searchsorted(query_rows[order], query_rows[order])
        < k
    ]
    lengths = np.bincount(query_rows[nearest], minlength=len(query_ids))
    return (
        seekers.select(["id", "point"])
        .append_column(
            "neighbours", as_list_array(ids[candidate_rows[nearest]], lengths)
        )
        .append_column("distances", as_list_array(distances[nearest], lengths))
    )


def _find_candidate_pairs(
    seekers: np.ndarray, candidates: np.ndarray, radii: np.ndarray, n_nearest: int
) -> np.ndarray:
    """Return query and candidate row indices for pairs that may be within the query's radius and top ``n_nearest``.

    A matrix product computes all distances at once but loses precision, so the result may include extra pairs.
    """
    centre = seekers.mean(axis=0)
    seekers = seekers - centre
    candidates = candidates - centre
    query_sq_norms = np.square(seekers).sum(axis=1)
    candidate_sq_norms = np.square(candidates).sum(axis=1)
    pairs = []
    for rows in row_slices(len(seekers), len(candidates)):
        approx_sq_distances = (
            query_sq_norms[rows, None]
            + candidate_sq_norms
            - 2 * seekers[rows] @ candidates.T
        )
        thresholds = np.square(radii[rows])
        if len(candidates) > n_nearest:
            thresholds = np.minimum(
                thresholds,
                np.partition(approx_sq_distances, n_nearest - 1)[:, n_nearest - 1],
            )
        thresholds += 1e-6 * thresholds + 1e-12 * (1 + query_sq_norms[rows])
        pairs.append(
            np.argwhere(approx_sq_distances <= thresholds[:, None]) + [rows.start, 0]
        )
    return np.concatenate(pairs).T
