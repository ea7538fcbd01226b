"""Exact median of a value over each point's neighbours, without materialising a row per neighbour pair.

Space is partitioned into cubic tiles, and each point is replicated to the tiles within its radius. Small tiles are
processed in one pass. Large tiles are split into blocks by value: the first pass counts each point's neighbours
per block to locate the block containing its median, and the second pass searches only that block. Both passes
classify most points for a whole cell of queries at once and compute pairwise distances only near the radius boundary,
so a tile of m points costs about m^1.5 regardless of their distribution.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    get,
    least,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType

from skyledger.operators.arrays import (
    as_list_array,
    as_matrix,
    row_slices,
    squared_distances,
)
from skyledger.operators.groups import (
    MAX_TASK_ROWS,
    split_groups_by_size,
    with_position,
)
from skyledger.operators.joins import join_null_safe
from skyledger.schemas import DOUBLE, LONG, struct_of
from skyledger.storage.scratch import checkpoint_reliably

# Tiles with more points than this use the two-pass algorithm.
MAX_TILE_POINTS = 4096

# Tile width in radii. Narrower tiles replicate each point more often; wider tiles waste more distance checks.
_TILE_RADII = 4
_TILE_KEY = ("tile_x", "tile_y", "tile_z")

# Number of middle values needed per location to compute the median after excluding a point's own value.
_NUM_MIDDLE_VALUES = 3

# A cell of query points is bisected until it needs at most this many distance computations.
_MAX_CELL_DISTANCES = 1 << 15


def neighbour_medians(
    points: DataFrame, scope: str, radius: float, max_tile_points: int = MAX_TILE_POINTS
) -> DataFrame:
    """Return each point's ``scope``, ``id``, ``value``, number of ``neighbours`` and their ``median`` value.

    ``points`` needs a long ``id``, a three-dimensional ``point`` and a non-null ``value``, with one row per id
    and value of the ``scope`` column. Neighbours are the other points in the same scope within ``radius``,
    inclusive. Points with no neighbours are omitted.
    """
    replicas = _replicate_to_tiles(
        checkpoint_reliably(points.select(scope, "id", "point", "value")), radius
    )
    tiles = split_groups_by_size(replicas, [scope, *_TILE_KEY], max_tile_points)
    return tiles.map(
        lambda df: _compute_small_tile_medians(df, scope, radius),
        lambda df: _compute_large_tile_medians(
            df, scope, radius, max_tile_points, tiles.n_large_rows
        ),
    ).rows()


def _replicate_to_tiles(points: DataFrame, radius: float) -> DataFrame:
    """Replicate each point to every tile within ``radius`` on each axis. ``home`` flags the replica in its own tile."""
    tile_width = _TILE_RADII * radius
    is_home = lit(True)
    for axis, tile_column in enumerate(_TILE_KEY):
        coord = col("point")[axis]
        tile_range = sequence(
            floor((coord - radius) / tile_width), floor((coord + radius) / tile_width)
        )
        points = points.withColumn(tile_column, explode(tile_range))
        is_home &= col(tile_column) == floor(coord / tile_width)
    return points.withColumn("home", is_home)


def _compute_small_tile_medians(
    replicas: DataFrame, scope: str, radius: float
) -> DataFrame:
    members = sort_array(collect_list(struct("value", "id", "home", "point")))
    tiles = replicas.groupBy(scope, *_TILE_KEY).agg(
        members.alias("members"), F.max("home").alias("inhabited")
    )
    schema = struct_of(
        replicas.select(scope).schema,
        id=LONG,
        value=DOUBLE,
        neighbours=LONG,
        median=DOUBLE,
    )
    eligible_tiles = tiles.where(col("inhabited") & (size("members") > 1)).select(
        scope, "members"
    )
    return eligible_tiles.mapInArrow(partial(_compute_batch_medians, radius), schema)


def _compute_batch_medians(
    radius: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute medians from cumulative neighbour counts. Each input row holds one tile's points, sorted by value."""
    for batch in batches:
        members = batch["members"].flatten()
        values = members.field("value").to_numpy()
        points = as_matrix(members.field("point"))
        is_home = members.field("home").to_numpy(zero_copy_only=False)
        counts = np.zeros(len(values), dtype=np.int64)
        medians = np.zeros(len(values))
        sizes = batch["members"].value_lengths().to_numpy()
        for start, end in zip(sizes.cumsum() - sizes, sizes.cumsum()):
            home_rows = start + np.flatnonzero(is_home[start:end])
            for chunk in row_slices(len(home_rows), end - start):
                rows = home_rows[chunk]
                is_neighbour = (
                    squared_distances(points[rows], points[start:end]) <= radius**2
                )
                is_neighbour[np.arange(len(rows)), rows - start] = False
                running_counts = is_neighbour.cumsum(axis=1, dtype=np.int32)
                counts[rows] = total = running_counts[:, -1]
                low = start + _nth_match_index(running_counts, (total - 1) // 2)
                high = start + _nth_match_index(running_counts, total // 2)
                medians[rows] = (values[low] + values[high]) / 2
        scopes = batch.column(0).take(np.repeat(np.arange(len(sizes)), sizes))
        columns = [scopes, members.field("id"), values, counts, medians]
        names = [batch.schema.names[0], "id", "value", "neighbours", "median"]
        yield pa.record_batch(columns, names=names).filter(counts > 0)


def _compute_large_tile_medians(
    replicas: DataFrame, scope: str, radius: float, max_tile_points: int, n_rows: int
) -> DataFrame:
    """Compute medians with one search per location. Co-located points share a neighbourhood that includes them all."""
    tile_key = [scope, *_TILE_KEY]
    location_key = [*tile_key, "point"]
    cogroup_key = [*tile_key, "block", "lane"]
    # Each location is counted against every block and then searches one. Scaling the block size with the square root
    # of the tile's point count keeps both costs low. Locations are split by coordinates into chunks (``lane``) of that size.
    block_size = least(ceil(sqrt(col("crowd") * max_tile_points)), lit(MAX_TASK_ROWS))
    chunk_id = floor(col("position") / block_size)
    all_chunk_ids = sequence(lit(0), floor((col("crowd") - 1) / block_size))
    ordered = checkpoint_reliably(
        with_position(replicas, tile_key, ["value", "id"], n_rows).withColumnRenamed(
            "group_rows", "crowd"
        )
    )
    candidates = ordered.select(
        *tile_key,
        chunk_id.alias("block"),
        explode(all_chunk_ids).alias("lane"),
        "point",
        "value"
    )
    home_points = ordered.where("home")

    def query_blocks(
        questions: DataFrame, query_fn: Callable, **extra_fields: DataType
    ) -> DataFrame:
        schema = struct_of(questions.schema, **extra_fields)

        def process_cogroup(queries: pa.Table, block: pa.Table) -> pa.Table:
            return (
                query_fn(queries, block, radius)
                if queries.num_rows
                else to_arrow_schema(schema).empty_table()
            )

        # Re-alias the columns to avoid ambiguous references, since both sides derive from the same DataFrame.
        blocks = candidates.toDF(*candidates.columns).groupBy(cogroup_key)
        return (
            questions.groupBy(cogroup_key)
            .cogroup(blocks)
            .applyInArrow(process_cogroup, schema)
        )

    locations = with_position(
        home_points.select(*location_key, "crowd").distinct(),
        tile_key,
        ["point"],
        n_rows,
    )
    block_counts = query_blocks(
        locations.select(
            *location_key, chunk_id.alias("lane"), explode(all_chunk_ids).alias("block")
        ),
        _count_in_block,
        count=LONG,
    )

    # The rank of the first middle value is relative to the start of each block, so it can be negative.
    location_window = Window.partitionBy(*location_key)
    count = col("count")
    rank = col("rank")
    preceding_count = F.sum(count).over(location_window.orderBy("block")) - count
    rank_queries = (
        block_counts.withColumn("total", F.sum(count).over(location_window))
        .withColumn("rank", floor(col("total") / 2) - 1 - preceding_count)
        .where((col("total") > 1) & (rank > -_NUM_MIDDLE_VALUES) & (rank < count))
    )
    selected = query_blocks(
        checkpoint_reliably(rank_queries),
        _select_ranks_in_block,
        picked=ArrayType(DOUBLE),
    )
    middle_exprs = [
        F.max(when((rank + n).between(0, count - 1), col("picked")[n]))
        for n in range(_NUM_MIDDLE_VALUES)
    ]
    middle_values = selected.groupBy(*location_key, "total").agg(
        array(middle_exprs).alias("middles")
    )

    def get_middle_value(index: Column) -> Column:
        """Return the middle value at ``index`` after excluding the point's own value."""
        candidate = get("middles", index)
        return when(candidate < col("value"), candidate).otherwise(
            get("middles", index + 1)
        )

    median = (
        get_middle_value(lit(0)) + get_middle_value((col("total") % 2).cast("int"))
    ) / 2
    return join_null_safe(home_points, middle_values, location_key).select(
        scope,
        "id",
        "value",
        (col("total") - 1).alias("neighbours"),
        median.alias("median"),
    )


def _partition_query_points(
    queries: np.ndarray, points: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Partition the query points into compact cells and find the points within ``radius`` of each query.

    For each cell, yields its row indices in ``queries``, a mask of points in range of all its queries, the sorted
    indices of boundary points, and a mask of the boundary points in range of each query. By the triangle inequality,
    a point is on the boundary only if its distance from the cell's centre differs from the radius by at most the
    cell's extent. When a cell is split, its halves only check its boundary points.
    """
    stack = [
        (np.arange(len(queries)), np.zeros(len(points), bool), np.arange(len(points)))
    ]
    while stack:
        rows, interior_mask, boundary = stack.pop()
        cell = queries[rows]
        low, high = cell.min(axis=0), cell.max(axis=0)
        extent = np.linalg.norm(high - low) / 2 + radius * 1e-9
        signed_distances = (
            np.sqrt(squared_distances((low + high)[None] / 2, points[boundary])[0])
            - radius
        )
        interior_mask[boundary[signed_distances < -extent]] = True
        boundary = boundary[np.abs(signed_distances) <= extent]
        if len(rows) == 1 or len(rows) * len(boundary) <= _MAX_CELL_DISTANCES:
            yield rows, interior_mask, boundary, squared_distances(
                cell, points[boundary]
            ) <= radius**2
        else:
            sorted_rows = rows[cell[:, (high - low).argmax()].argsort()]
            stack += [
                (half, interior_mask.copy(), boundary)
                for half in np.array_split(sorted_rows, 2)
            ]


def _count_in_block(spots: pa.Table, block: pa.Table, radius: float) -> pa.Table:
    """Add the count of block points within ``radius`` of each location, dropping locations with no matches."""
    counts = np.zeros(spots.num_rows, np.int64)
    for rows, interior_mask, _, in_range in _partition_query_points(
        as_matrix(spots["point"]), as_matrix(block["point"]), radius
    ):
        counts[rows] = np.count_nonzero(interior_mask) + in_range.sum(axis=1)
    return spots.append_column("count", pa.array(counts)).filter(counts > 0)


def _select_ranks_in_block(
    questions: pa.Table, block: pa.Table, radius: float
) -> pa.Table:
    """Add the three values starting at ``rank`` among the block points within ``radius`` of each location.

    Ranks are zero-based. A rank outside the block yields an arbitrary value.
    """
    block = block.sort_by("value")
    ranks = questions["rank"].to_numpy()
    values = block["value"].to_numpy()
    last_index = block.num_rows - 1
    selected = np.empty((len(ranks), _NUM_MIDDLE_VALUES))
    for rows, interior_mask, boundary, in_range in _partition_query_points(
        as_matrix(questions["point"]), as_matrix(block["point"]), radius
    ):
        interior = np.flatnonzero(interior_mask)
        boundary_counts = np.zeros((len(rows), len(boundary) + 1), np.int32)
        np.cumsum(in_range, axis=1, out=boundary_counts[:, 1:])
        running_counts = boundary_counts[:, 1:] + np.searchsorted(
            interior, boundary
        ).astype(np.int32)
        target_ranks = (ranks[rows, None] + np.arange(_NUM_MIDDLE_VALUES)).astype(
            np.int32
        )
        # The point at a target rank is the next boundary point, unless an interior point reaches that rank first.
        n_skipped = np.count_nonzero(
            running_counts[:, None] <= target_ranks[..., None], axis=2
        )
        next_interior = np.append(interior, last_index).take(
            target_ranks - np.take_along_axis(boundary_counts, n_skipped, axis=1),
            mode="clip",
        )
        selected[rows] = values[
            np.minimum(next_interior, np.append(boundary, last_index)[n_skipped])
        ]
    return questions.append_column(
        "picked",
        as_list_array(selected.ravel(), np.full(len(ranks), _NUM_MIDDLE_VALUES)),
    )


def _nth_match_index(running_counts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return, for each row of running counts, the column index of the match with the given zero-based rank."""
    return (running_counts > ranks[:, None].astype(running_counts.dtype)).argmax(axis=1)
