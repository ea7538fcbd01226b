"""Reconstruct conversation threads from quoted text, for mail archives and forums with missing reply links.

A reply quotes its parent with a ``>`` prefix, and often includes the parent's own quotes at deeper levels.
Each message is parsed into its body and its quoted passages by level. Passages are normalised, hashed sentences, so
matching is robust to re-wrapping, trimming and case changes. A reply's parent is found by matching its quoted hashes,
together with any nested quotes, against earlier messages.
The output is chat turns in reply order, with quotes removed.
"""

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    first,
    format_string,
    inline,
    lit,
    make_valid_utf8,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from skyledger.llm.text import text_or_empty
from skyledger.operators.groups import BLOCK, in_blocks, with_position
from skyledger.operators.joins import join_null_safe
from skyledger.storage.scratch import (
    new_scratch_path,
    checkpoint_reliably,
    materialise_to_parquet,
)

# Format string for one chat turn; takes the role, then the text.
TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_QUOTE_MARKS = re.compile(r" {0,3}>[> \t]*")
_ATTRIBUTION = re.compile(r"\b(wrote|writes|schrieb|a écrit|escribió)\b.{0,80}:\s*$")
_PASSAGE_END = re.compile(r"(?<=[.!?])\s+|\n\s*\n")
_WORD_PATTERN = re.compile(r"\w+")

_PARSED_SCHEMA = (
    "body string, passages array<struct<level: int, digest: long, chars: int>>"
)
_PASSAGE_TYPE = pa.struct(
    {"level": pa.int32(), "digest": pa.int64(), "chars": pa.int32()}
)


def build_conversations(
    messages: DataFrame, template: str = TURN_TEMPLATE
) -> DataFrame:
    """Link messages into threads by their quotes and format them as chat turns.

    ``messages`` has the columns ``forum`` (quotes are only matched within a forum), ``message_id`` (increasing with
    posting time), ``role`` and ``text``. Returns one row per message, so no conversation has to fit in a single row:

    ====================  ==========================================================================================
    ``conversation_id``   shared by all messages with the same root message
    ``position``          zero-based, ordered by ``depth`` and then time, so every reply follows its parent
    ``parent_id``         the parent's ``message_id``; null for a root message
    ``depth``             the number of reply links from the root message
    ``quote_levels``      the maximum quote nesting level
    ``body``, ``turn``    the text without quotes or attribution lines; the same text formatted with ``template``
    ``copies``            the number of identical input rows deduplicated into this one
    ====================  ==========================================================================================

    These are preceded by ``forum``, ``message_id`` and ``role``. The parent is the latest earlier message whose entire
    body matches the outermost quote and whose own quote matches the nested quote, if any. Without an exact match, it
    is the message with the most overlap with the outermost traceable quote, with passages weighted by inverse document
    frequency. Ties are broken by nested quote overlap, then by recency.
    Null forums are grouped together, null ids sort first, null text is treated as empty and a null role is rendered as
    ``unknown``. Distinct messages with the same id are ordered by hash.
    """
    text = make_valid_utf8(text_or_empty())
    columns = [col("forum"), col("message_id").cast("long"), col("role").cast("string")]
    node_id = xxhash64(*columns, *(column.isNull() for column in columns), text)
    parsed = messages.select(
        node_id.alias("node"),
        *columns,
        arrow_udf(_parse_messages, _PARSED_SCHEMA)(text).alias("parsed"),
    )
    deduplicated = parsed.groupBy("node").agg(
        count("*").alias("copies"), first(struct("*")).alias("message")
    )
    nodes = (
        deduplicated.select("copies", "message.*")
        .select("*", "parsed.*")
        .drop("parsed")
    )
    nodes = materialise_to_parquet(
        nodes, new_scratch_path(messages.sparkSession, "messages")
    )

    threads = _with_roots(
        nodes.select("node", "message_id").join(_find_parents(nodes), "node", "left")
    )
    ordered = with_position(threads, ["ancestor"], ["depth", "message_id", "node"])
    return nodes.join(ordered.drop("message_id"), "node").select(
        *("forum", "message_id", "role"),
        col("ancestor").alias("conversation_id"),
        "position",
        col("parent.message_id").alias("parent_id"),
        "depth",
        coalesce(array_max("passages.level"), lit(0)).alias("quote_levels"),
        "body",
        format_string(template, coalesce("role", lit("unknown")), "body").alias("turn"),
        "copies",
    )


def quote_levels(text: str) -> Iterator[tuple[int, str]]:
    """Split a message into ``(quote level, text)`` segments, where level 0 is unquoted text.

    Quote markers and attribution lines are stripped. A ``>`` inside a code fence is not treated as a quote.
    """
    lines, in_code_fence = [], False
    for line in text.split("\n"):
        prefix = None if in_code_fence else _QUOTE_MARKS.match(line)
        in_code_fence ^= line.startswith("```")
        lines.append(
            (prefix[0].count(">"), line[prefix.end() :]) if prefix else (0, line)
        )
    segments = [
        (level, "\n".join(line for _, line in group))
        for level, group in groupby(lines, lambda line: line[0])
    ]
    for (level, segment), (next_level, _) in zip(segments, [*segments[1:], (0, "")]):
        head, _, last_line = segment.rstrip().rpartition("\n")
        yield level, (
            head if next_level > level and _ATTRIBUTION.search(last_line) else segment
        )


def _parse_messages(texts: pa.Array) -> pa.Array:
    bodies, passages = [], []
    for text in texts.to_pylist():
        segments = list(quote_levels(text))
        bodies.append(
            "\n\n".join(
                stripped
                for level, segment in segments
                if not level and (stripped := segment.strip())
            )
        )
        unique_passages = {
            (
                level,
                xxhash.xxh3_64_intdigest(normalised.encode()) - 2**63,
                len(normalised),
            )
            for level, segment in segments
            for passage in _PASSAGE_END.split(segment.casefold())
            if (normalised := " ".join(_WORD_PATTERN.findall(passage)))
        }
        passages.append(sorted(unique_passages))
    columns = {
        "body": pa.array(bodies, pa.string()),
        "passages": pa.array(passages, pa.list_(_PASSAGE_TYPE)),
    }
    return pa.record_batch(columns).to_struct_array()


def _find_parents(nodes: DataFrame) -> DataFrame:
    """Return each reply's ``node`` and ``parent``, falling back to per-passage matching if there is no exact match."""
    level = col("level")

    def get_passages_at(target_level: Column) -> Column:
        return F.filter("passages", lambda passage: passage["level"] == target_level)

    levels = array_distinct("passages.level")
    segments = nodes.select("*", explode(levels).alias("level")).select(
        "forum",
        struct("message_id", "node").alias("posted"),
        *("node", "level"),
        (level == array_min(array_remove(levels, 0))).alias("outermost"),
        get_passages_at(level).alias("passages"),
        get_passages_at(level + 1)["digest"].alias("nested"),
    )
    bodies = segments.filter(level == 0)
    text_key = _passage_match_key("passages.digest")
    context_key = _passage_match_key("passages.digest", "nested")
    quotes = segments.filter("outermost").withColumn("cues", array(context_key))
    exact_matches = checkpoint_reliably(
        _find_nearest_originals(
            quotes, bodies.withColumn("cues", array(text_key, context_key))
        ).drop("level")
    )
    unmatched = checkpoint_reliably(
        segments.filter(level > 0).join(exact_matches, "node", "left_anti")
    )
    matches = (
        exact_matches
        if unmatched.isEmpty()
        else exact_matches.unionByName(_find_best_originals(unmatched, bodies))
    )
    return matches.withColumnRenamed("original", "parent")


def _passage_match_key(digests: Column | str, *nested_digests: Column | str) -> Column:
    """Hash the forum, one or more passage digests and any nested digests. Empty arrays do not affect the hash."""
    return xxhash64("forum", col("forum").isNull(), digests, lit(">"), *nested_digests)


def _find_nearest_originals(quotes: DataFrame, bodies: DataFrame) -> DataFrame:
    """As-of join each match key in a quote's ``cues`` to the latest earlier message body with the same key.

    Returns the quote's ``node`` and ``level`` and the matched ``original``. Quotes and bodies are sorted together and
    split into blocks, and the latest body from preceding blocks is carried forward. This avoids both task skew and
    pairwise row explosion on hot keys.
    """
    columns = [explode(array_distinct("cues")).alias("cue"), "posted", "level"]
    blocks = in_blocks(
        quotes.select(columns).union(bodies.select(columns)), ["cue"], ["posted"]
    )
    body_posted = when(col("level") == 0, col("posted"))
    preceding_rows = (Window.unboundedPreceding, -1)
    cross_block_window = (
        Window.partitionBy("cue").orderBy(BLOCK).rowsBetween(*preceding_rows)
    )
    carry_forward = blocks.groupBy("cue", BLOCK).agg(F.max(body_posted).alias("last"))
    carry_forward = carry_forward.withColumn(
        "last", F.max("last").over(cross_block_window)
    )
    # Sort a message's quotes before its body so that it cannot match itself.
    in_block_window = (
        Window.partitionBy("cue", BLOCK)
        .orderBy("posted", desc("level"))
        .rowsBetween(*preceding_rows)
    )
    quote_rows = blocks.withColumn(
        "near", F.max(body_posted).over(in_block_window)
    ).filter(col("level") > 0)
    matches = join_null_safe(quote_rows, carry_forward, ["cue", BLOCK]).withColumn(
        "original", coalesce("near", "last")
    )
    return matches.filter(col("original").isNotNull()).select(
        "posted.node", "level", "original"
    )


def _find_best_originals(quotes: DataFrame, bodies: DataFrame) -> DataFrame:
    """Find the best-matching ``original`` for each ``node`` whose quotes are trimmed, spliced or partly missing."""
    quote_keys = ["node", "level"]
    weight = col("weight")
    body_passages = bodies.select(
        "forum",
        col("posted").alias("original"),
        explode("passages.digest").alias("digest"),
    )
    doc_frequencies = body_passages.groupBy("forum", "digest").agg(
        count("*").alias("writers")
    )
    matched_passages = join_null_safe(
        quotes.select("forum", "posted", "node", inline("passages")),
        doc_frequencies,
        ["forum", "digest"],
    )
    matched_passages = checkpoint_reliably(
        matched_passages.withColumn(
            "weight", ceil(col("chars") / col("writers") * 1000)
        )
    )
    weighted_quotes = matched_passages.groupBy(*quote_keys).agg(
        collect_list(struct("digest", "weight")).alias("weights")
    )
    weighted_quotes = weighted_quotes.join(
        quotes.select(*quote_keys, "nested"), quote_keys
    )
    originals = bodies.select("posted", "passages.digest", "nested").toDF(
        "original", "said", "quoted"
    )

    def score_candidates(candidates: DataFrame) -> DataFrame:
        overlap = F.filter(
            "weights", lambda passage: array_contains("said", passage["digest"])
        )
        return join_null_safe(
            candidates.distinct().join(weighted_quotes, quote_keys),
            originals,
            ["original"],
        ).select(
            *(*quote_keys, "original"),
            aggregate(
                overlap["weight"], lit(0).cast("long"), lambda acc, x: acc + x
            ).alias("weight"),
            size(array_intersect("nested", "quoted")).alias("fit"),
        )

    match_keys = concat(
        transform("passages.digest", lambda digest: _passage_match_key(digest)),
        transform(
            "passages.digest", lambda digest: _passage_match_key(digest, "nested")
        ),
        transform(
            "nested", lambda digest: _passage_match_key("passages.digest", digest)
        ),
        transform("nested", lambda digest: _passage_match_key(lit(0), digest)),
    )
    nearest = _find_nearest_originals(
        quotes.withColumn("cues", match_keys), bodies.withColumn("cues", match_keys)
    )
    nearest = checkpoint_reliably(score_candidates(nearest).filter(weight > 0))

    # Prefix filtering: if no nearest candidate covers the whole quote, an older message may score higher. It must then
    # contain a rarer passage, so the join can skip the most frequent ones, whose total weight is below the best score.
    quote_window = Window.partitionBy(*quote_keys)
    weight_sums = {
        "total": F.sum(weight).over(quote_window),
        "sum": F.sum(weight).over(quote_window.orderBy(desc("writers"), "digest")),
    }
    rare_passages = matched_passages.join(
        nearest.groupBy(*quote_keys).agg(F.max(weight).alias("best")), quote_keys
    ).withColumns(weight_sums)
    rare_passages = rare_passages.filter(
        (col("best") < col("total")) & (col("sum") >= col("best"))
    )
    older_candidates = join_null_safe(
        rare_passages, body_passages, ["forum", "digest"]
    ).filter(col("original") < col("posted"))
    scores = nearest.unionByName(
        score_candidates(older_candidates.select(*quote_keys, "original"))
    )
    best_match = F.max(struct(-col("level"), "weight", "fit", "original"))
    return scores.groupBy("node").agg(best_match["original"].alias("original"))


def _with_roots(messages: DataFrame) -> DataFrame:
    """Add each message's thread root as ``ancestor``, along with its ``depth``.

    Uses pointer jumping: each iteration doubles the distance covered and updates only unresolved messages.
    """
    is_reply = col("parent").isNotNull()
    initial_state = {
        "ancestor": coalesce("parent.node", "node"),
        "depth": is_reply.cast("long"),
        "moved": is_reply,
    }
    next_state = {
        "ancestor": coalesce("further", "ancestor"),
        "depth": col("depth") + coalesce("more", lit(0)),
        "moved": col("further").isNotNull(),
    }
    state = checkpoint_reliably(messages.withColumns(initial_state))
    resolved = state.filter(~col("moved"))
    while (unresolved := state.filter("moved")).count():
        replies = resolved.unionByName(unresolved).filter(is_reply)
        pointers = replies.select("node", "ancestor", "depth").toDF(
            "ancestor", "further", "more"
        )
        state = checkpoint_reliably(
            join_null_safe(unresolved, pointers, ["ancestor"], "left")
            .withColumns(next_state)
            .drop("further", "more")
        )
        resolved = resolved.unionByName(state.filter(~col("moved")))
    return resolved.drop("moved")
