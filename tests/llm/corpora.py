"""Small synthetic corpora for tests."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string"

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "stu",
    "vé",
    "zor",
    "an",
    "the",
    "qui",
    "ßu",
    "dra",
)


def generate_words(seed: int, count: int) -> list[str]:
    """Generate synthetic words deterministically from `seed`."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, count: int = 60) -> str:
    """Generate a line of `count` synthetic words."""
    return " ".join(generate_words(seed, count))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "Two  WORDS",
    "ÉCOLE école İstanbul ΟΔΟΣ e\u0301 \u0301a ﬁn\u00a0de\u2003mot\u0085\u2028",
    "漢字かな交じり文 😀👩‍👩‍👧 \U0010ffff \x00 nul\x00inside \x1c\x7f",
    "<s> </s><unk> <0x0A> <|endoftext|>a<|startoftext|> <|ENDOFTEXT|> ▁ ▁▁x▁",
    "it's they'RE 'll 12,345.67 a_b-c " + " " * 70 + "=" * 700 + "\n\n",
    "ab" * 3000,
]

# Covers null and duplicate IDs, a duplicate row, duplicate texts, and a text larger than a batch slice.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=9000),
    (None, generate_text(901)),
    (None, generate_text(902)),
    (None, None),
    (9100, generate_text(903)),
    (9100, generate_text(903)),
    (9100, generate_text(904)),
    (-5, generate_text(903)),
    (9200, generate_text(905, 160_000)),
]


def with_conflicting_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add string columns for `names` and for operators' internal column names to test collisions."""
    internal_names = (
        "text_key",
        "_key",
        "_result",
        "_id",
        "size",
        "count",
        "row",
        "key",
        "a.b",
    )
    return rows.select(
        "*", *(F.lit("mine").alias(name) for name in (*internal_names, *names))
    )


def bag(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()
