"""Tests for linking messages by their quotes. All messages are synthetic."""

import textwrap
from itertools import pairwise

from pyspark.sql.functions import lit

from skyledger.llm.quote_links import build_conversations, quote_levels
from tests.llm.corpus import EDGE_CASE_DOCS, generate_text

QUESTION = "How do I descale a kettle? Mine is furred up after only a month of use."
ANSWER = "Boil it with vinegar. Rinse twice."


def collect_conversations(spark, rows):
    messages_df = spark.createDataFrame(
        rows, "forum string, message_id long, role string, text string"
    ).coalesce(2)
    return build_conversations(
        messages_df.withColumns(dict.fromkeys(["node", "depth", "body"], lit(0)))
    ).collect()


def quoted(text: str) -> str:
    return textwrap.indent(text, "> ", lambda line: True)


def test_quote_levels_handles_attributions_and_code_fences():
    text = "Kim wrote:\r\n> Lee schrieb am Montag:\n> > old\n>>er\n> newer\nmine\n```\n>>> 1 + 1\n```\nI wrote:"
    segments = [segment for segment in quote_levels(text) if segment[1]]
    assert segments == [
        (2, "old\ner"),
        (1, "newer"),
        (0, "mine\n```\n>>> 1 + 1\n```\nI wrote:"),
    ]


def test_links_replies_to_parent_messages(spark, many_tasks):
    reply = f"Sam wrote:\n{quoted(textwrap.fill(QUESTION.upper(), 20))}\n\n{ANSWER}"
    rows = [
        ("home", 1, "user", QUESTION),
        ("home", 2, "user", "Unrelated news. Rinse twice."),
        ("home", 3, "assistant", reply),
        ("home", 4, "user", f"Thanks!\n{quoted(reply)}"),
        (
            "home",
            5,
            None,
            "> How do I descale a kettle?\nCitric acid.\n> never said\nReally.",
        ),
        ("home", 6, "user", f"> a reply that was lost\n> > {QUESTION}\nAgreed."),
        ("home", 0, "user", f"> {ANSWER}\nToo early to be a reply."),
        ("work", 7, "user", f"> {QUESTION}\nWrong forum."),
    ]
    rows_by_id = {
        row.message_id: row for row in collect_conversations(spark, [*rows, rows[2]])
    }
    assert [rows_by_id[message_id].parent_id for message_id in range(8)] == [
        None,
        None,
        None,
        1,
        3,
        1,
        1,
        None,
    ]
    thread = [
        row
        for row in rows_by_id.values()
        if row.conversation_id == rows_by_id[1].conversation_id
    ]
    assert sorted(
        (row.position, row.message_id, row.depth, row.body) for row in thread
    ) == [
        (0, 1, 0, QUESTION),
        (1, 3, 1, ANSWER),
        (2, 5, 1, "Citric acid.\n\nReally."),
        (3, 6, 1, "Agreed."),
        (4, 4, 2, "Thanks!"),
    ]
    assert (rows_by_id[3].copies, rows_by_id[4].quote_levels) == (2, 2)
    assert rows_by_id[4].turn == "<|im_start|>user\nThanks!<|im_end|>\n"


def test_orders_deep_thread_with_high_fan_out(spark, many_tasks):
    chain = [
        ("a", n, "user", f"{quoted(generate_text(n - 1, 12))}\n{generate_text(n, 12)}")
        for n in range(1, 21)
    ]
    root_replies = [
        ("a", n, "user", f"{quoted(generate_text(1, 12))}\nMe too.")
        for n in range(100, 300)
    ]
    rows = sorted(
        collect_conversations(spark, chain + root_replies), key=lambda row: row.position
    )
    assert [row.message_id for row in rows] == [1, 2, *range(100, 300), *range(3, 21)]
    assert [row.position for row in rows] == list(range(220)) and rows[-1].depth == 19


def test_nested_quote_disambiguates_duplicate_text(spark, many_tasks):
    bodies = [QUESTION, ANSWER, "Continue.", "Let it dry.", "Continue.", "That is all."]
    replies = [
        bodies[0],
        *(f"{quoted(previous)}\n{body}" for previous, body in pairwise(bodies)),
    ]
    texts = [
        bodies[0],
        *(f"{quoted(previous)}\n{body}" for previous, body in zip(replies, bodies[1:])),
    ]
    texts += [
        f"{quoted(replies[2])}\nA late answer.",
        *["> Continue.\nContinue."] * 40,
        *["> Continue.\nNo."] * 40,
    ]
    rows = collect_conversations(
        spark,
        [("a", message_id, "user", text) for message_id, text in enumerate(texts)],
    )
    parent_ids = [row.parent_id for row in sorted(rows, key=lambda row: row.message_id)]
    assert parent_ids == [None, 0, 1, 2, 3, 4, 2, 4, *range(7, 46), *[46] * 40]


def test_all_messages_matching_partial_quote_are_parent_candidates(spark):
    texts = [
        "Thanks. Red.",
        QUESTION,
        f"{quoted(QUESTION)}\nThanks. Red. Green. Blue.",
        "Thanks. Red.",
        "Green.",
        "> > How do I descale a kettle?\n> Thanks.\nBoth quotes are trimmed.",
        "> Red. Green.\nLater messages hold only a part each.",
        "> Thanks.\nOnly nearness tells.",
    ]
    rows = collect_conversations(
        spark,
        [("a", message_id, "user", text) for message_id, text in enumerate(texts)],
    )
    assert {row.message_id: row.parent_id for row in rows if row.depth} == {
        2: 1,
        5: 2,
        6: 2,
        7: 3,
    }


def test_edge_case_rows_become_conversation_roots(spark):
    rows = collect_conversations(
        spark, [(source, doc_id, None, text) for doc_id, text, source in EDGE_CASE_DOCS]
    )
    assert sum(row.copies for row in rows) == len(EDGE_CASE_DOCS)
    assert {(row.position, row.depth, row.parent_id) for row in rows} == {(0, 0, None)}
    assert {row.body for row in rows} == {
        (text or "").strip() for _, text, _ in EDGE_CASE_DOCS
    }


def test_empty_input_returns_no_rows(spark):
    assert collect_conversations(spark, []) == []
