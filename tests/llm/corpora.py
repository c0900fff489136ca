"""Helpers for generating synthetic test documents."""

import random
import string

from hypothesis import settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

_SYLLABLES = ("ba", "do", "ki", "lu", "mer", "no", "pé", "ra", "sti", "tu", "vo", "wen")
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "run",
    "size",
    "digest",
    "root",
    "other",
    "rate",
    "draw",
    "host",
    "_salt",
    "Kept",
    "a.b",
)

many_examples = settings(max_examples=500, deadline=None, database=None)


def words(num_words: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_prose(num_words: int, seed: object) -> str:
    """Generate ``num_words`` random words, grouped into nine-word sentences."""
    tokens = words(num_words, seed)
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows`` and append all ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(make_df(spark, rows, schema))
