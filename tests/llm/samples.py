"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.samples import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """content_hash row row_no copies kept size position digest fingerprint component given
    wanted found spans start end key point block place total target ids payload a.b""".split()


def generate_text(seed: int, num_words: int, vocabulary: int = 400) -> str:
    """Generate random text with a long-tailed word frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join("bakodimute"[int(digit)] for digit in str(n)) for n in word_ids
    )


# Covers null and blank text, null and duplicate IDs, a duplicate row, Unicode and a long document.
EDGE_CASE_DOCUMENTS = [
    (1000, None, None),
    (1001, "", "a"),
    (1002, " \t\r\n\x0b\x0c", "a"),
    (None, "a text without an id", "b"),
    (1003, "the very same row", "b"),
    (1003, "the very same row", "b"),
    (1003, "another text under that id", "b"),
    (-5, "Ünï ÇÖDE 😀 中文 \x00 é İ", "é"),
    (1004, generate_text(0, 70_000), "a"),
]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a DataFrame, padding rows with nulls and adding columns named like internal ones."""
    parsed_schema = StructType.fromDDL(schema)
    df = make_df(
        spark, [dict(zip(parsed_schema.names, row)) for row in rows], parsed_schema
    )
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return df.toArrow().to_pylist()


def nulls_last(value: object) -> tuple:
    """Return a sort key that orders nulls last."""
    return value is None, value
