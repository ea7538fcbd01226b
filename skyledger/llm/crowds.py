"""Find links that depend only on frequent shingles, as in large near-duplicate groups, without emitting every pair.

Only sets that consist mostly of frequent shingles can have such links. Sets with the same size and the same frequent
shingles, such as copies that differ in a date, are equivalent and are collapsed into one profile. Profiles are grouped
into clusters of likely neighbours, and the clusters are split into blocks of bounded size. Two clusters are compared
only if the prefix filter allows a link between them, so the result does not depend on the clustering. Each task
compares two blocks, one fragment of the shingle order at a time, and returns link counts and a spanning forest.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from skyledger.llm.components import find_component_roots
from skyledger.llm.text import segment_ids
from skyledger.operators.joins import join_null_safe
from skyledger.storage.scratch import (
    new_scratch_path,
    checkpoint_reliably,
    materialise_to_parquet,
)

# Approximate maximum number of sets per block. Blocks of large sets contain fewer.
BLOCK_SETS = 512
_SHINGLES_PER_SET = 512

_FRAGMENT_SHINGLES = 2048


def crowd_links(
    sets: DataFrame, threshold_pct: int, count_links: bool, block_sets: int = BLOCK_SETS
) -> DataFrame:
    """Return rows of ``set_id``, a connected ``root``, and a partial ``links`` count to be summed per set.

    ``sets`` has ``set_id``, ``size``, ``copies`` and the sorted ``frequent`` shingles. Profiles appear in the result as
    additional nodes. Counting links requires comparing all blocks of a group. Without ``count_links``, blocks are first
    merged along a tree, and then only distinct components are compared, so the cost of a connected group is linear in
    its size. In that case ``links`` only indicates whether any links exist.
    """
    size = col("size")
    n_frequent = F.size("frequent").cast("long")
    profile_id = xxhash64("size", "frequent")
    candidates = sets.filter(100 * n_frequent >= threshold_pct * size)
    profiles = candidates.groupBy("size", "frequent").agg(
        F.sum("copies").alias("copies")
    )
    profiles = checkpoint_reliably(profiles.withColumn("set_id", profile_id))
    inter_links = _find_profile_links(profiles, threshold_pct, count_links, block_sets)
    inter_links = materialise_to_parquet(
        inter_links, new_scratch_path(sets.sparkSession, "crowd-links")
    )

    has_intra_links = 100 * n_frequent >= threshold_pct * (2 * size - n_frequent)
    intra_links = profiles.select(
        "set_id", when(has_intra_links, col("copies")).alias("alike")
    )
    totals = inter_links.unionByName(intra_links, allowMissingColumns=True).groupBy(
        col("set_id").alias("root")
    )
    totals = totals.agg(F.sum("links").alias("others"), F.sum("alike").alias("alike"))
    link_count = zeroifnull("others") + zeroifnull(col("alike") - col("copies"))
    members = join_null_safe(
        candidates.select("set_id", "copies", profile_id.alias("root")),
        totals,
        ["root"],
    )
    return (
        members.select("set_id", "root", link_count.alias("links"))
        .filter(col("links") > 0)
        .unionByName(inter_links)
    )


def _find_profile_links(
    profiles: DataFrame, threshold_pct: int, count_links: bool, block_sets: int
) -> DataFrame:
    prefixes = checkpoint_reliably(_build_prefixes(profiles, threshold_pct))
    # Cluster by MinHash: similar sets tend to have the same minimum hash.
    profiles = profiles.withColumn("cluster", array_min("frequent"))
    blocks = _build_blocks(profiles, block_sets)
    if count_links or blocks.filter(col("block") > 1).isEmpty():
        return _compare_block_pairs(
            _build_block_pairs(
                _find_candidate_cluster_pairs(profiles, prefixes), blocks
            ),
            blocks,
            threshold_pct,
        )

    parent_block = floor(col("block") / 2)
    tree_edges = blocks.select(
        "cluster",
        "block",
        col("cluster").alias("other_cluster"),
        parent_block.alias("other_block"),
    )
    roots = find_component_roots(
        _compare_block_pairs(tree_edges, blocks, threshold_pct).select("set_id", "root")
    ).toDF("set_id", "root")
    # Sets that are still unlinked keep their cluster, and are also compared with each other.
    connected = roots.unionByName(
        roots.select(col("root").alias("set_id"), "root").distinct()
    )
    profiles = profiles.join(connected, "set_id", "left").withColumn(
        "cluster", coalesce("root", "cluster")
    )
    resolved_pairs = roots.select(
        col("root").alias("cluster"), col("root").alias("other_cluster")
    )
    pairs = _find_candidate_cluster_pairs(profiles, prefixes).join(
        resolved_pairs.distinct(), ["cluster", "other_cluster"], "left_anti"
    )
    blocks = _build_blocks(profiles, block_sets)
    return _compare_block_pairs(
        _build_block_pairs(pairs, blocks), blocks, threshold_pct
    ).unionByName(connected.withColumn("links", lit(1)))


def _build_prefixes(profiles: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each set's rarest shingles as a ``prefix``, long enough that the prefixes of linked sets must overlap."""
    postings = profiles.select("set_id", "size", explode("frequent").alias("shingle"))
    with_counts = join_null_safe(
        postings, postings.groupBy("shingle").count(), ["shingle"]
    )
    rarest_first = sort_array(collect_list(struct("count", "shingle")))
    ordered = with_counts.groupBy("set_id", "size").agg(rarest_first.alias("all"))
    min_overlap = floor((threshold_pct * col("size") + 99) / 100)
    return ordered.select(
        "set_id",
        F.slice("all.shingle", 1, (F.size("all") - min_overlap + 1).cast("int")).alias(
            "prefix"
        ),
    )


def _find_candidate_cluster_pairs(
    profiles: DataFrame, prefixes: DataFrame
) -> DataFrame:
    postings = (
        profiles.join(prefixes, "set_id")
        .select("cluster", explode("prefix").alias("shingle"))
        .distinct()
    )
    pairs = join_null_safe(
        postings, postings.withColumnRenamed("cluster", "other_cluster"), ["shingle"]
    )
    return (
        pairs.filter(col("cluster") <= col("other_cluster"))
        .select("cluster", "other_cluster")
        .distinct()
    )


def _build_blocks(profiles: DataFrame, block_sets: int) -> DataFrame:
    """Split clusters into blocks, returning one row per ``cluster`` and ``block`` with its ``sets``."""
    weighted_count = F.sum(greatest(lit(1), F.size("frequent") / _SHINGLES_PER_SET))
    block_counts = profiles.groupBy("cluster").agg(
        ceil(weighted_count / block_sets).alias("blocks")
    )
    bucketed = join_null_safe(profiles, block_counts, ["cluster"]).withColumn(
        "block", pmod("set_id", "blocks")
    )
    member = struct("set_id", "size", "copies", "frequent")
    return checkpoint_reliably(
        bucketed.groupBy("cluster", "block").agg(
            sort_array(collect_list(member)).alias("sets")
        )
    )


def _build_block_pairs(cluster_pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Expand cluster pairs into unique block pairs."""
    keys = blocks.select("cluster", "block")
    block_pairs = cluster_pairs.join(keys, "cluster").join(
        keys.toDF("other_cluster", "other_block"), "other_cluster"
    )
    return block_pairs.filter(
        (col("cluster") != col("other_cluster")) | (col("block") <= col("other_block"))
    )


def _compare_block_pairs(
    block_pairs: DataFrame, blocks: DataFrame, threshold_pct: int
) -> DataFrame:
    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["sets"], batch["other_sets"]):
                yield _find_block_links(left.values, right.values, threshold_pct)

    other_blocks = blocks.toDF("other_cluster", "other_block", "other_sets")
    with_sets = join_null_safe(
        join_null_safe(block_pairs, blocks, ["cluster", "block"]),
        other_blocks,
        ["other_cluster", "other_block"],
    )
    return with_sets.select("sets", "other_sets").mapInArrow(
        compare_blocks, "set_id long, root long, links long"
    )


def _find_block_links(
    left: pa.StructArray, right: pa.StructArray, threshold_pct: int
) -> pa.RecordBatch:
    left_ids, left_sizes, left_copies = (
        left.field(name).to_numpy() for name in ("set_id", "size", "copies")
    )
    right_ids, right_sizes, right_copies = (
        right.field(name).to_numpy() for name in ("set_id", "size", "copies")
    )
    overlaps = _compute_intersection_sizes(
        left.field("frequent"), right.field("frequent")
    )
    adjacency = (100 + threshold_pct) * overlaps >= threshold_pct * np.add.outer(
        left_sizes, right_sizes
    )
    if left_ids[0] == right_ids[0]:
        adjacency = np.triu(adjacency, 1)

    degrees = np.concatenate([adjacency @ right_copies, left_copies @ adjacency])
    roots = left_ids[_label_components(adjacency)[degrees > 0]]
    return pa.record_batch(
        {
            "set_id": np.append(left_ids, right_ids)[degrees > 0],
            "root": roots,
            "links": degrees[degrees > 0],
        }
    )


def _compute_intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes by summing one matrix product per fragment of the common shingles."""
    common = np.intersect1d(left.flatten().to_numpy(), right.flatten().to_numpy())

    def iter_incidence_matrices(sets: pa.ListArray) -> Iterator[np.ndarray]:
        shingle_indices = (
            pc.index_in(sets.flatten(), value_set=pa.array(common))
            .fill_null(-1)
            .to_numpy()
        )
        rows, (fragment_ids, columns) = segment_ids(sets.offsets.to_numpy()), np.divmod(
            shingle_indices, _FRAGMENT_SHINGLES
        )
        for fragment_id, start in enumerate(range(0, len(common), _FRAGMENT_SHINGLES)):
            incidence = np.zeros(
                (len(sets), min(_FRAGMENT_SHINGLES, len(common) - start)), np.float32
            )
            in_fragment = fragment_ids == fragment_id
            incidence[rows[in_fragment], columns[in_fragment]] = 1
            yield incidence

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for left_incidence, right_incidence in zip(
        iter_incidence_matrices(left), iter_incidence_matrices(right)
    ):
        overlaps += (left_incidence @ right_incidence.T).astype(np.int64)
    return overlaps


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row, then each column, of an adjacency matrix with its component's first row, or -1 if unlinked."""
    row_roots = np.full(adjacency.shape[0], -1)
    column_roots = np.full(adjacency.shape[1], -1)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        rows = [root] if row_roots[root] < 0 else []
        while len(rows):
            row_roots[rows] = root
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & (column_roots < 0))
            column_roots[columns] = root
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (row_roots < 0))
    return np.append(row_roots, column_roots)
