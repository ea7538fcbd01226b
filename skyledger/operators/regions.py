"""Connected components of points linked by a distance threshold, without a pairwise join of the points.

Space is partitioned into cubic cells small enough that all points in a cell are within the threshold of each other.
This reduces the points to a graph of occupied cells, whose size is bounded by the area covered, not the point count.
"""

import math
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    first,
    floor,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from skyledger.functions.geo import squared_distance
from skyledger.operators.joins import join_null_safe
from skyledger.schemas import LONG, struct_of
from skyledger.storage.scratch import checkpoint_reliably

MAX_CHUNK_POINTS = 256

# A cell's three indices are packed into one long as digits in this base, so each neighbour is at a fixed offset.
_BASE = 1 << 20
# Linked points can be up to two cells apart. Only forward offsets are listed, so each cell pair is checked once.
_NEIGHBOUR_OFFSETS = [
    (x * _BASE + y) * _BASE + z
    for x, y, z in product(range(-2, 3), repeat=3)
    if (x, y, z) > (0, 0, 0)
]
# Clearing the low five bits of each index gives a cell's zone: a cube of 32 cells per side.
_ZONE_MASK = ~((31 * _BASE + 31) * _BASE + 31)

_AXES = range(3)


def find_connected_regions(
    points: DataFrame, scope: str, radius: float, chunk_size: int = MAX_CHUNK_POINTS
) -> DataFrame:
    """Return ``scope``, ``id``, ``region_id`` (the region's smallest id) and ``region_size`` for every point.

    ``points`` needs a long ``id`` and a three-dimensional ``point``, with one row per id and value of the
    ``scope`` column. Two points in the same scope are linked if they lie within ``radius``, inclusive.
    """
    cell_width = radius / math.sqrt(3) * (1 - 1e-9)
    x, y, z = (floor(col("point")[axis] / cell_width) + _BASE // 2 for axis in _AXES)
    binned_points = checkpoint_reliably(
        points.select(scope, "id", "point", ((x * _BASE + y) * _BASE + z).alias("cell"))
    )

    cells = checkpoint_reliably(_summarise_cells(binned_points, scope))
    roots = _find_region_roots(
        _link_cells(binned_points, cells, scope, radius, chunk_size), scope
    )
    cells_with_roots = checkpoint_reliably(
        cells.join(roots, [scope, "cell"], "left").select(
            scope, "cell", "first_id", "size", coalesce("root", "cell").alias("root")
        )
    )
    regions = cells_with_roots.groupBy(scope, "root").agg(
        F.min("first_id").alias("region_id"), F.sum("size").alias("region_size")
    )
    labelled = join_null_safe(
        binned_points,
        join_null_safe(cells_with_roots, regions, ["root", scope]),
        ["cell", scope],
    )
    return labelled.select(scope, "id", "region_id", "region_size")


def _summarise_cells(binned_points: DataFrame, scope: str) -> DataFrame:
    """Compute each occupied cell's point count, smallest id, bounding box and extreme points along each axis."""
    coordinates = [col("point")[axis] for axis in _AXES]
    extreme_points = [
        agg_fn("point", value) for value in coordinates for agg_fn in (min_by, max_by)
    ]
    return binned_points.groupBy(scope, "cell").agg(
        count("*").alias("size"),
        F.min("id").alias("first_id"),
        array([F.min(value) for value in coordinates]).alias("low"),
        array([F.max(value) for value in coordinates]).alias("high"),
        array_distinct(array(extreme_points)).alias("outposts"),
    )


def _link_cells(
    binned_points: DataFrame,
    cells: DataFrame,
    scope: str,
    radius: float,
    chunk_size: int,
) -> DataFrame:
    """Return the pairs of cells ``a`` and ``b`` that have points within ``radius`` of each other.

    Bounding boxes prune most pairs, and extreme points confirm most of the rest. Only the unresolved pairs
    need a pairwise comparison, limited to points within ``radius`` of the other cell's bounding box.
    """

    def select_cell_summaries(side: str) -> DataFrame:
        summary = struct("cell", "size", "low", "high", "outposts")
        return cells.select(
            scope, col("cell").alias(f"{side}_cell"), summary.alias(side)
        )

    # Most neighbouring cells are empty, so probe for them by cell id alone. The join hint stops Spark
    # from broadcasting the probe side, whose size estimate does not account for the explode.
    probes = cells.select(
        scope,
        col("cell").alias("a_cell"),
        explode(lit(np.array(_NEIGHBOUR_OFFSETS))).alias("offset"),
    )
    pairs = checkpoint_reliably(
        probes.withColumn("b_cell", col("a_cell") + col("offset"))
        .join(select_cell_summaries("b").hint("shuffle_hash"), [scope, "b_cell"])
        .join(select_cell_summaries("a"), [scope, "a_cell"])
        .filter(
            _squared_box_distance(col("a.low"), col("a.high"), col("b")) <= radius**2
        )
        .select(
            scope,
            "a",
            "b",
            _any_pair_within(col("a.outposts"), col("b.outposts"), radius).alias(
                "linked"
            ),
        )
    )
    has_unchecked_points = (col("a.size") > size("a.outposts")) | (
        col("b.size") > size("b.outposts")
    )
    unresolved_pairs = pairs.filter(~col("linked") & has_unchecked_points)
    distinct_points = binned_points.select(scope, "cell", "point").distinct()
    endpoints = [col("a.cell").alias("a"), col("b.cell").alias("b")]

    def build_chunks(side: str, other_side: str) -> DataFrame:
        """Split one side's points into bounded-size chunks, replicated for each chunk of the other side."""
        n_chunks, n_other_chunks = (
            ceil(col(f"{name}.size") / chunk_size) for name in (side, other_side)
        )
        point = col("point")
        return (
            join_null_safe(
                distinct_points,
                unresolved_pairs.withColumn("cell", col(f"{side}.cell")),
                ["cell", scope],
            )
            .filter(_squared_box_distance(point, point, col(other_side)) <= radius**2)
            .groupBy(
                scope, *endpoints, pmod(xxhash64(point), n_chunks).alias(f"{side}_pack")
            )
            .agg(
                collect_list(point).alias(f"{side}_points"),
                first(n_other_chunks).alias("others"),
            )
            .withColumn(
                f"{other_side}_pack", explode(sequence(lit(0), col("others") - 1))
            )
        )

    chunk_pairs = build_chunks("a", "b").join(
        build_chunks("b", "a"), [scope, "a", "b", "a_pack", "b_pack"]
    )
    confirmed_edges = chunk_pairs.filter(
        _any_pair_within(col("a_points"), col("b_points"), radius)
    ).select(scope, "a", "b")
    return (
        pairs.filter("linked")
        .select(scope, *endpoints)
        .unionByName(confirmed_edges.distinct())
    )


def _find_region_roots(edges: DataFrame, scope: str) -> DataFrame:
    """Map each linked ``cell`` to the ``root`` of its region.

    Connected components are first computed per zone. Cells that appear in several zones create a small set
    of edges between the zones' roots, which are merged in a second pass.
    """
    local_roots = _connected_components(
        edges.withColumn("zone", col("a").bitwiseAND(_ZONE_MASK)), scope, "zone"
    )
    cells = checkpoint_reliably(
        local_roots.groupBy(scope, "cell").agg(
            F.min("root").alias("a"), collect_set("root").alias("roots")
        )
    )
    root_edges = (
        cells.select(scope, "a", explode("roots").alias("b"))
        .filter(col("a") != col("b"))
        .distinct()
    )
    merged = _connected_components(root_edges, scope).withColumnRenamed("cell", "a")
    return join_null_safe(cells, merged, ["a", scope], "left").select(
        scope, "cell", coalesce("root", "a").alias("root")
    )


def _connected_components(
    edges: DataFrame, scope: str, *partition_keys: str
) -> DataFrame:
    """Label each cell with the smallest cell id in its connected component, separately for each group of edges."""

    def label_components(group: pa.Table) -> pa.Table:
        cells, endpoints = np.unique(
            [group["a"].to_numpy(), group["b"].to_numpy()], return_inverse=True
        )
        a, b = endpoints.reshape(2, -1)
        parent = np.arange(len(cells))
        while (parent[a] != parent[b]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[a], parent[b]),
                np.minimum(parent[a], parent[b]),
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        return pa.table(
            {
                scope: pa.repeat(group[scope][0], len(cells)),
                "cell": cells,
                "root": cells[parent],
            }
        )

    schema = struct_of(edges.select(scope).schema, cell=LONG, root=LONG)
    return edges.groupBy(scope, *partition_keys).applyInArrow(label_components, schema)


def _squared_box_distance(low: Column, high: Column, cell: Column) -> Column:
    """Return the squared distance between the box from ``low`` to ``high`` and a cell's bounding box."""
    gaps = [
        greatest(
            low[axis] - cell["high"][axis], cell["low"][axis] - high[axis], lit(0.0)
        )
        for axis in _AXES
    ]
    return gaps[0] * gaps[0] + gaps[1] * gaps[1] + gaps[2] * gaps[2]


def _any_pair_within(left: Column, right: Column, radius: float) -> Column:
    return exists(
        left, lambda a: exists(right, lambda b: squared_distance(a, b) <= radius**2)
    )
