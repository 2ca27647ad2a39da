"""Small synthetic corpora and pure-Python reference helpers shared across tests."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMN_NAMES = (
    "id version row size digest node group words kept score start length spans blob findings host pattern salt salts "
    "count place draw term shard block removed trains"
).split()

_SCHEMA = pa.schema(
    zip(
        COLUMNS,
        [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()],
        strict=True,
    )
)
_DIGITS_AS_LETTERS = str.maketrans(string.digits, "ghijklmnop")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples, adding columns to test name collisions."""
    full_rows = [
        (*row, *("en", "site")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(COLUMNS, row, strict=True)) for row in full_rows], _SCHEMA
    )
    return (
        spark.createDataFrame(table)
        .coalesce(3)
        .withColumns({name: F.lit("clash") for name in COLLIDING_COLUMN_NAMES})
    )


def random_text(seed, n_words, vocab_size=5000):
    """Generate reproducible random text whose words contain only letters."""
    rng = random.Random(seed)
    return " ".join(
        "w" + str(rng.randrange(vocab_size)).translate(_DIGITS_AS_LETTERS)
        for _ in range(n_words)
    )


def edge_case_rows(first_id=9000):
    """Return rows covering nulls, empty and blank texts, a very long text and word, and duplicate rows and IDs."""
    duplicate_row = (first_id + 5, random_text("repeated", 80), "en", "site")
    return [
        (first_id, None, None, None),
        (first_id + 1, "", "en", "site"),
        (first_id + 2, " \t\r\n\x0b\x0c ", None, "site"),
        (first_id + 3, random_text("long", 60_000), "en", None),
        (
            first_id + 4,
            "x" * 200_000 + " Ünï côde 字\U0001f600 \x00 end\n",
            "en",
            "site",
        ),
        duplicate_row,
        duplicate_row,
        (first_id + 5, random_text("same id", 70), "en", "site"),
        (None, duplicate_row[1], "en", "site"),
        (None, random_text("no id", 60), None, None),
        (-7, "two words", "en", "site"),
    ]


def words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER) if lower else text or ""
    )


def sliding_windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def rank(doc_id):
    """Return a sort key that orders null IDs last."""
    return math.inf if doc_id is None else doc_id


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def row_multiset(df, *columns):
    """Collect the given columns as a multiset of rows, ignoring order but counting duplicates."""
    return Counter(map(tuple, df.select(*columns).collect()))
