"""An exact n-gram Jaccard self-join using vertical partitioning (based on FS-Join, Rong et al., 2017).

All shingles are put into one global order, which is split into fragments. Each fragment independently counts how many
of its shingles each pair of sets shares, and these partial overlaps are summed per pair. Sets are not replicated, and
texts are never compared directly.

* Documents with identical sets are deduplicated into one set, so exact duplicates add no join cost.
* Rare shingles come first, ordered by the first set that contains them. This co-locates the shingles shared by two
  near-duplicates in a few fragments.
* Frequent shingles make up the last fragment, where enumerating pairs would be quadratic. Its partial overlap is
  counted for the pairs found by the other fragments, and ``crowds`` finds the pairs linked by this fragment alone.

The result is exact except for 64-bit hash collisions.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    sort_array,
    stack,
    struct,
    xxhash64,
)

from skyledger.llm.components import find_component_roots
from skyledger.llm.crowds import BLOCK_SETS, crowd_links
from skyledger.llm.shingles import SHARD_POSTINGS, describe_sets, find_shared_shingles
from skyledger.llm.text import segment_ids, segment_positions
from skyledger.operators.joins import join_null_safe, deduplicate_new_rows
from skyledger.storage.scratch import (
    new_scratch_path,
    temporary_folder,
    materialise_to_parquet,
)

# Maximum number of set pairs counted per fragment.
_FRAGMENT_PAIRS = 1_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose ``width``-word shingle sets have a Jaccard index of at least ``percent``.

    Words are compared with A-Z lower-cased. A text shorter than ``width`` has its whole word sequence as its only
    shingle, and a text without words has no shingles and no links. ``max_holders`` (the maximum number of sets that
    contain a rare shingle) and ``block_sets`` only tune performance and do not affect the result.
    """

    width: int = 5
    percent: int = 80
    max_holders: int = 24
    block_sets: int = BLOCK_SETS

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.width, self.max_holders, self.block_sets) < 1
        ):
            raise ValueError(f"Out of range: {self}")

    def links(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets meet the Jaccard threshold, using integer arithmetic."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def similarity_classes(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, the set size ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    ``component_id`` is the smallest ``doc_id`` in the document's connected component, and is null only if all IDs in
    the component are null. ``n_links`` counts the other rows it links to directly. Without ``count_links`` that column
    is omitted, which avoids comparing all members of a large near-duplicate group.
    """
    return _assign_components(docs, config, count_links).select(
        "doc_id",
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        *["n_links"] * count_links,
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each connected component, unchanged.

    Ties are broken by text hash. Rows without words are only deduplicated on ID and text. Texts are not shuffled if
    the number of dropped rows is small enough to broadcast.
    """
    duplicates = _assign_components(docs, config, count_links=False).filter(
        col("keeper") != _rank()
    )
    rows = docs.select(
        struct("*").alias("row"), col("doc_id").cast("long"), _text_hash()
    )
    return deduplicate_new_rows(rows, ["doc_id", "text_hash"], taken=duplicates).select(
        "row.*"
    )


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def _rank() -> Column:
    """Return the sort key used to choose a component's canonical document."""
    return struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")


def _assign_components(
    docs: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each document's ``doc_id``, ``text_hash``, ``n_shingles``, ``n_links`` and canonical document (``keeper``)."""
    spark = docs.sparkSession
    with temporary_folder(spark) as temp_dir:
        members = materialise_to_parquet(
            describe_sets(docs, config.width, _text_hash()), f"{temp_dir}/members"
        )
        n_postings = members.agg(F.sum("n_shingles")).first()[0] or 0
        n_shards = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(n_postings / SHARD_POSTINGS),
        )
        index = materialise_to_parquet(
            find_shared_shingles(docs, config.width, config.max_holders, n_shards),
            f"{temp_dir}/index",
        )
        sets = materialise_to_parquet(
            _distinct_sets(members, index), f"{temp_dir}/sets"
        )

        overlaps = _count_rare_overlaps(
            index.filter(col("set_id").isNull()), config.max_holders
        )
        frequent_links = crowd_links(
            sets, config.percent, count_links, config.block_sets
        )
        links = materialise_to_parquet(
            _find_pair_links(overlaps, sets, config).unionByName(frequent_links),
            f"{temp_dir}/links",
        )

        roots = find_component_roots(links.select("set_id", "root")).toDF(
            "set_id", "root"
        )
        degrees = links.groupBy("set_id").agg(F.sum("links").alias("links"))
        labelled_sets = (
            sets.join(roots, "set_id", "left")
            .join(degrees, "set_id", "left")
            .withColumn("root", coalesce("root", "set_id"))
            .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
        )
        canonical_docs = labelled_sets.groupBy("root").agg(
            F.min("rank").alias("keeper")
        )
        set_assignments = join_null_safe(
            labelled_sets, canonical_docs, ["root"]
        ).select("set_id", "keeper", "n_links")
        doc_assignments = join_null_safe(
            members, set_assignments, ["set_id"], "left"
        ).withColumns(
            {
                "keeper": coalesce("keeper", _rank()),
                "n_links": coalesce("n_links", lit(0)),
            }
        )
        return materialise_to_parquet(
            doc_assignments.drop("set_id"), new_scratch_path(spark, "classes")
        )


def _distinct_sets(members: DataFrame, index: DataFrame) -> DataFrame:
    """Return each non-empty set's ``size``, number of ``copies``, minimum ``rank`` and ``frequent`` shingles."""
    sets = members.filter(col("n_shingles") > 0).groupBy("set_id")
    sets = sets.agg(
        F.max("n_shingles").alias("size"),
        count("*").alias("copies"),
        F.min(_rank()).alias("rank"),
    )
    postings = index.filter(col("set_id").isNotNull()).select(
        "set_id", explode("items").alias("shingle")
    )
    frequent = postings.groupBy("set_id").agg(collect_set("shingle").alias("frequent"))
    return sets.join(frequent, "set_id", "left").withColumn(
        "frequent", sort_array(coalesce("frequent", array()))
    )


def _count_rare_overlaps(
    rare_postings: DataFrame, max_sets_per_shingle: int
) -> DataFrame:
    """Count the shared rare shingles of each overlapping pair of sets as ``overlap``, with ``set_id < other_id``."""
    fragment_rows = max(1, 2 * _FRAGMENT_PAIRS // max_sets_per_shingle**2)

    def count_fragment_overlaps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, fragment_rows):
                yield _count_partial_overlaps(batch.slice(start, fragment_rows))

    # Shingles with the same posting list are adjacent in the global order, and are counted together.
    runs = rare_postings.groupBy(col("items").alias("holders")).count()
    sorted_runs = runs.repartition(get("holders", 0)).sortWithinPartitions(
        get("holders", 0), "holders"
    )
    partial_overlaps = sorted_runs.mapInArrow(
        count_fragment_overlaps, "set_id long, other_id long, overlap long"
    )
    return partial_overlaps.groupBy("set_id", "other_id").agg(
        F.sum("overlap").alias("overlap")
    )


def _count_partial_overlaps(fragment: pa.RecordBatch) -> pa.RecordBatch:
    offsets = fragment["holders"].offsets.to_numpy()
    set_ids, set_indices = np.unique(
        fragment["holders"].flatten().to_numpy(), return_inverse=True
    )
    run_ids = segment_ids(offsets)
    n_following = np.diff(offsets)[run_ids] - segment_positions(np.diff(offsets)) - 1
    left = np.repeat(np.arange(len(set_indices)), n_following)
    pair_keys, pair_indices = np.unique(
        set_indices[left] * len(set_ids)
        + set_indices[left + 1 + segment_positions(n_following)],
        return_inverse=True,
    )
    overlaps = np.bincount(
        pair_indices, weights=fragment["count"].to_numpy()[run_ids[left]]
    ).astype(np.int64)
    low, high = np.divmod(pair_keys, len(set_ids))
    return pa.record_batch(
        {"set_id": set_ids[low], "other_id": set_ids[high], "overlap": overlaps}
    )


def _find_pair_links(
    overlaps: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the links that depend on rare shingles, in both directions, with the same schema as ``crowd_links``."""
    left = sets.select("set_id", "size", "copies", "frequent")
    right = left.toDF("other_id", "other_size", "other_copies", "other_frequent")
    can_meet_threshold = 100 * (
        col("overlap") + F.size("frequent")
    ) >= config.percent * col("size")
    pairs = (
        overlaps.join(left, "set_id").filter(can_meet_threshold).join(right, "other_id")
    )

    frequent_overlap = F.size(array_intersect("frequent", "other_frequent"))
    sizes = (col("size"), col("other_size"))
    is_frequent_link = config.links(frequent_overlap, *sizes)
    linked_pairs = pairs.filter(
        config.links(col("overlap") + frequent_overlap, *sizes) & ~is_frequent_link
    )
    symmetric_links = stack(
        lit(2), "set_id", "other_id", "other_copies", "other_id", "set_id", "copies"
    )
    return linked_pairs.select(symmetric_links.alias("set_id", "root", "links"))
