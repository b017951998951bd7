"""Synthetic test documents and helpers for the brute-force reference implementations."""

from collections import Counter
from random import Random

from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Intermediate and output column names that could collide with a caller's input columns.
CONFLICTING_COLUMN_NAMES = "row key id node digest size Score margin shard slot copy copies target line removed _0 a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "two words",
    "Ärger ÄRGER 😀 日本語 x",
    "a\x00b\x0bc\x1cd",
]


def generate_text(seed, n_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghij", k=rng.randint(2, 5))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    return " ".join(
        word if position in positions else original
        for position, original in enumerate(text.split(" "))
    )


def documents(spark, rows, source=lambda doc_id: "web"):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    records = [
        (doc_id, text, "en", source(doc_id), text and len(text) or 0)
        for doc_id, text in rows
    ]
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA).coalesce(3)


def add_conflicting_columns(frame):
    """Add columns with conflicting names, plus a map column, which cannot be hashed or compared."""
    extra_columns = [
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name.lower() not in frame.columns
    ]
    return frame.select(
        "*", *extra_columns, F.create_map(F.lit("a"), F.lit(1)).alias("tags")
    )


def bag(frame, *columns) -> Counter:
    return Counter(map(tuple, (frame.select(*columns) if columns else frame).collect()))


def find_connected_components(n: int, edges) -> list[set[int]]:
    """Return the connected component of each of the ``n`` nodes."""
    components = [{node} for node in range(n)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return components


def min_non_null(ids):
    return min((value for value in ids if value is not None), default=None)
