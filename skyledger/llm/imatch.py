"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kolcz et al., 2004).

Very common terms are uninformative, and very rare ones are mostly typos, dates and serial numbers. The lexicon keeps
the terms in between, within a band of inverse document frequency (IDF). A text's signature is the hash of its sorted
distinct lexicon terms, so it ignores order, repetition, case, punctuation and edits outside the band.

Changing a single lexicon term changes that hash, so a fingerprint has several signatures, each over a random subset of
the lexicon. The first subset is the whole lexicon and each subsequent one is smaller: the larger an edit, the fewer
signatures still match. Only built-in Spark expressions are used.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    explode_outer,
    isnull,
    lit,
    log,
    lower,
    lpad,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    spark_partition_id,
    split,
    when,
    xxhash64,
    zip_with,
)

from skyledger.llm.text import text_or_empty
from skyledger.storage.scratch import new_scratch_path, materialise_to_parquet

TERM = r"[\p{L}\p{M}\p{N}]+"

# IDF = ln(document count / document frequency). The band covers terms found in 1 in 5 to 1 in 2,000 documents.
IDF_BAND = (math.log(5), math.log(2000))

# Fraction of the lexicon sampled for each subset, from 100% down to less than 1%.
SUBSET_SHARES = tuple(0.72**number for number in range(16))

# Maximum number of terms (eight bytes each) in a broadcast lexicon. Larger lexicons use a shuffle join.
_BROADCAST_TERMS = 2_000_000

_SEPARATOR = "-"


@dataclass(frozen=True)
class Lexicon:
    """The hashes of the selected terms, in the ``term`` column, and their count."""

    terms: DataFrame
    size: int


def build_lexicon(docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND) -> Lexicon:
    """Build a lexicon of the terms whose IDF over all rows is within ``idf_band``, inclusive."""
    words = docs.select(explode(_terms(text_or_empty())).alias("word"))
    doc_frequencies = words.groupBy(xxhash64("word").alias("term")).count()
    in_band = log(docs.count() / col("count")).between(*idf_band)
    terms = materialise_to_parquet(
        doc_frequencies.filter(in_band).select("term"),
        new_scratch_path(docs.sparkSession, "lexicon"),
    )
    return Lexicon(terms, terms.count())


def compute_fingerprints(
    docs: DataFrame,
    lexicon: Lexicon,
    keep: Sequence[str] = ("doc_id",),
    subset_shares: Sequence[float] = SUBSET_SHARES,
) -> DataFrame:
    """Return the ``keep`` columns, the lexicon term count ``n_terms`` and the ``fingerprint`` for each row.

    The fingerprint has one hexadecimal signature per subset, joined by dashes. A signature is empty if the text has no
    term in that subset. A text with no lexicon terms at all, such as an empty one, falls back to a hash of the whole
    text, so it matches only exact duplicates. With a broadcast lexicon, rows that are partitioned by ``keep`` columns
    are not shuffled. Duplicate input rows are preserved.
    """
    # Salt with the partition ID so that a heavily duplicated row does not create one skewed group.
    group_keys = [*keep, "_text_hash", "_task"]
    rows = docs.select(*keep, text_or_empty().alias("_text"))
    rows = rows.withColumns(
        {"_text_hash": xxhash64("_text"), "_task": spark_partition_id()}
    )
    # Append one null sentinel per row to retain texts without terms and to count duplicate rows.
    terms_with_sentinel = array_append(_terms(col("_text")), lit(None).cast("string"))
    terms = rows.select(*group_keys, explode_outer(terms_with_sentinel).alias("_word"))

    lexicon_terms = lexicon.terms.select(col("term").alias("_term"))
    lexicon_terms = (
        broadcast(lexicon_terms) if lexicon.size <= _BROADCAST_TERMS else lexicon_terms
    )
    sorted_terms = sort_array(collect_set("_term"))
    doc_terms = (
        terms.join(lexicon_terms, xxhash64("_word") == col("_term"), "left")
        .filter(col("_word").isNull() | col("_term").isNotNull())
        .groupBy(*group_keys)
        .agg(sorted_terms.alias("_terms"), count_if(isnull("_term")).alias("_rows"))
    )

    signatures = [
        _signature(col("_terms"), number, share)
        for number, share in enumerate(subset_shares)
    ]
    fingerprint = when(
        F.size("_terms") > 0, concat_ws(_SEPARATOR, *signatures)
    ).otherwise(concat(F.hex("_text_hash"), lit(_SEPARATOR * (len(subset_shares) - 1))))
    output_columns = F.size("_terms").cast("long").alias("n_terms"), lower(
        fingerprint
    ).alias("fingerprint")
    return doc_terms.withColumn(
        "_copy", explode_outer(sequence(lit(1), "_rows"))
    ).select(*keep, *output_columns)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures, from 0 to 1, ignoring those that are empty in both fingerprints."""
    matches = zip_with(
        split(left, _SEPARATOR),
        split(right, _SEPARATOR),
        lambda x, y: when((x != "") | (y != ""), x == y),
    )
    return F.size(F.filter(matches, lambda is_match: is_match)) / F.size(
        array_compact(matches)
    )


def _terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(TERM), 0))


def _signature(terms: Column, number: int, share: float) -> Column:
    """Hash the sorted terms that belong to subset ``number``, or return an empty string if there are none."""
    subset = F.filter(
        terms, lambda term: F.hash(lit(number), term) < round(share * 2**32) - 2**31
    )
    # An empty array hashes to the same value as null.
    return replace(
        lpad(F.hex(xxhash64(subset)), 16, "0"),
        lpad(F.hex(xxhash64(lit(None))), 16, "0"),
    )
