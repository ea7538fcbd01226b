"""Small test corpora for the text operators. All texts are synthetic."""

import random
import re
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from skyledger.llm.queries import TOKENIZER
from skyledger.llm.tokens import get_tokenizer_path

Document = tuple[int | None, str | None, str | None]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "size",
    "count",
    "kept",
    "failed",
    "key",
    "content",
    "set_id",
    "length",
    "term",
    "_rank",
    "a.b",
)


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate sentences of random pronounceable words."""
    rng = random.Random(seed)
    word_ids = [rng.randrange(vocab_size) for _ in range(n_words)]
    words = [
        "".join("bdfgklmnpr"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(n))
        for n in word_ids
    ]
    return " ".join(word + "." * (index % 9 == 8) for index, word in enumerate(words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def token_ids(text: str | None, name: str = TOKENIZER) -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


EDGE_CASE_DOCS: list[Document] = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c ", "b"),
    (4, "One", "a"),
    (5, "one", "é"),
    (
        6,
        "ΟΔΟΣ İz e\u0301 \u0301e no\u00a0break\u2003gap \x1c 語語 😀 \x00 it's ^ <|endoftext|> a^b",
        "b",
    ),
    (7, generate_text(7, 30_000), "a"),
    (8, "x" * 20_000, "b"),
    (9, generate_text(9, 40), "a"),
    (9, generate_text(9, 40), "a"),
    (10, generate_text(10, 50), "b"),
    (10, generate_text(11, 60), None),
    (None, generate_text(12, 30), "a"),
    (None, None, None),
    (-(2**63), generate_text(13, 25), "Z"),
    (2**63 - 1, generate_text(13, 25), "Z"),
]


def documents(spark: SparkSession, rows: list[Document]) -> DataFrame:
    """Build a documents DataFrame with extra columns to expose name collisions."""
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    ).coalesce(3)
    return docs.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def sorted_rows(rows) -> list[tuple]:
    return sorted((tuple(row) for row in rows), key=repr)


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
