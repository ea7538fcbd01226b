"""Compare spatial operators with brute-force results on point clouds with a dense cluster and many duplicates."""

import numpy as np
import pyarrow as pa
import pytest

from skyledger.operators.nearest import nearest_neighbours
from skyledger.operators.regions import find_connected_regions
from skyledger.operators.vicinity import neighbour_medians
from tests.builders import make_df
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


def generate_point_cloud(seed: int, dimensions: int = 3) -> np.ndarray:
    rng = np.random.default_rng(seed)
    parts = [
        rng.uniform(-200, 200, (150, dimensions)),
        rng.integers(-2, 3, (60, dimensions)) * 30.0,
        rng.normal(20, 2, (100, dimensions)),
        np.full((80, dimensions), 60.0),
    ]
    return rng.permutation(np.vstack(parts))


def points_to_rows(points: np.ndarray, first_id: int = 0, **extra_fields) -> list[dict]:
    return [
        {"id": first_id + index, "point": point.tolist()} | extra_fields
        for index, point in enumerate(points)
    ]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.linalg.norm(a[:, None] - b, axis=2)


def brute_force_knn(distance_matrix: np.ndarray, k: int, first_id: int = 0) -> pa.Table:
    return pa.Table.from_pylist(
        [
            {
                "id": first_id + index,
                "neighbour_id": neighbour_id,
                "distance": row[neighbour_id],
                "rank": rank,
            }
            for index, row in enumerate(distance_matrix)
            for rank, neighbour_id in enumerate(row.argsort(kind="stable")[:k], start=1)
            if np.isfinite(row[neighbour_id])
        ]
    )


def brute_force_regions(
    points: np.ndarray, max_distance: float, day: int
) -> list[dict]:
    adjacency, labels = distances(points, points) <= max_distance, np.arange(
        len(points)
    )
    while (
        new_labels := np.where(adjacency, labels, len(points)).min(axis=1)
    ).sum() < labels.sum():
        labels = new_labels
    return [
        {
            "day": day,
            "id": index,
            "region_id": label,
            "region_size": (labels == label).sum(),
        }
        for index, label in enumerate(labels)
    ]


@pytest.mark.parametrize("dimensions, cell_points", [(7, 3), (2, 20), (7, 1000)])
def test_knn_self_join_matches_brute_force(spark, dimensions, cell_points):
    points = generate_point_cloud(1, dimensions)
    distance_matrix = distances(points, points)
    np.fill_diagonal(distance_matrix, np.inf)
    df = make_df(spark, points_to_rows(points))
    assert_same_rows(
        nearest_neighbours(df, df, 5, cell_points=cell_points),
        brute_force_knn(distance_matrix, 5),
    )


def test_knn_respects_max_distance(spark):
    query_points = generate_point_cloud(2)
    candidates = generate_point_cloud(3)
    distance_matrix = distances(query_points, candidates)
    actual_df = nearest_neighbours(
        make_df(spark, points_to_rows(query_points, 1000)),
        make_df(spark, points_to_rows(candidates)),
        1,
        within=30,
        cell_points=4,
    )
    assert_same_rows(
        actual_df,
        brute_force_knn(
            np.where(distance_matrix <= 30, distance_matrix, np.inf), 1, 1000
        ),
    )


def test_knn_with_fewer_than_k_candidates(spark):
    df = make_df(spark, points_to_rows(np.eye(3)))
    assert nearest_neighbours(df, df, 5, cell_points=1).count() == 6


@pytest.mark.parametrize("tile_points", [7, 100, 10_000])
def test_neighbour_medians(spark, tile_points):
    rows, expected = [], []
    for day in (1, 2):
        points = generate_point_cloud(day)
        values = (
            np.random.default_rng(day).integers(
                0, 5 if day == 1 else 10_000, len(points)
            )
            / 2
        )
        adjacency = (distances(points, points) <= 60) & ~np.eye(len(points), dtype=bool)
        rows += [
            row | {"value": value}
            for row, value in zip(points_to_rows(points, day=day), values)
        ]
        expected += [
            {
                "day": day,
                "id": index,
                "value": values[index],
                "neighbours": mask.sum(),
                "median": np.median(values[mask]),
            }
            for index, mask in enumerate(adjacency)
            if mask.any()
        ]
    assert_same_rows(
        neighbour_medians(make_df(spark, rows), "day", 60, tile_points),
        pa.Table.from_pylist(expected),
    )


@pytest.mark.parametrize("pack_points", [3, 256])
def test_connected_regions(spark, pack_points):
    angles = np.random.default_rng(0).permutation(np.arange(400)) * 0.015
    long_chain = np.column_stack(
        [3000 * np.cos(angles), 3000 * np.sin(angles), 100 * angles]
    )
    # Two grid cells connected only by points that are not the minimum or maximum on any axis.
    corner = np.array(
        [[28, 1, 1], [1, 28, 1], [1, 1, 28], [0.5, 0.5, 0.5], [27, 27, 27]]
    )
    daily_points = [
        generate_point_cloud(4),
        generate_point_cloud(5) * 1.7,
        long_chain,
        np.vstack([corner, [86.4, 86.4, 57.6] - corner]),
    ]

    df = make_df(
        spark,
        [
            row
            for day, points in enumerate(daily_points)
            for row in points_to_rows(points, day=day)
        ],
    )
    expected = [
        row
        for day, points in enumerate(daily_points)
        for row in brute_force_regions(points, 50, day)
    ]
    assert expected[-1]["region_size"] == 10
    assert_same_rows(
        find_connected_regions(df, "day", 50, pack_points),
        pa.Table.from_pylist(expected),
    )
