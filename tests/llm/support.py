"""Small synthetic corpora and helpers shared by the operator tests."""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.operators.shape import create_local_df

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = "label score version rank node key start length row leaks address size hash position offset ids".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random words, about a third of which are stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.33:
            return rng.choice(["the", "of", "and", "é", "in", "für"])
        return "".join(rng.choices(string.ascii_lowercase[:12], k=rng.randint(2, 7)))

    return " ".join(
        generate_word() + rng.choice(["", "", "", "", "", ",", "."])
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n "),
    (None, generate_text(903, 30)),
    (904, generate_text(904, 40)),
    (904, generate_text(904, 40)),
    (905, generate_text(905, 25)),
    (905, generate_text(906, 25)),
    (-907, "one"),
    (908, "汉字 \U0001f600 naïve\x00 İstanbul " * 3),
    (2**62, generate_text(909, 30_000)),
]


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame coalesced to two partitions, with extra columns that collide with internal column names."""
    df = create_local_df(spark, rows, schema).coalesce(2)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def canonicalize_rows(rows) -> list[str]:
    """Return sorted row representations for null-safe, order-independent comparison."""
    return sorted(repr(tuple(row)) for row in rows)
