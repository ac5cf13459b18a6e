"""Helpers for building small test corpora. All texts are synthetic."""

import re
import string

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
# Column names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "row",
    "key",
    "size",
    "kept",
    "lines",
    "number",
    "origin",
    "copies",
    "node",
    "a.b",
)

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng, num_words):
    """Generate random words that are unlikely to form repeated n-grams."""
    return [
        "".join(rng.choices("aeinorst", k=rng.randint(2, 7))) for _ in range(num_words)
    ]


def make_corpus(spark, rows, partitions=3):
    """Build a corpus from texts, ``(doc_id, text)`` or ``(doc_id, text, source)`` rows, adding colliding columns."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    schema = DOCUMENT_SCHEMA + "".join(
        f", `{name}` string" for name in COLLIDING_COLUMNS
    )
    return make_df(
        spark,
        schema,
        [(*(*row, "web")[:3], *COLLIDING_COLUMNS) for row in rows_with_ids],
    ).repartition(partitions)
