"""Helpers for building and reading small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hopweave.llm.tables import REQUIRED_COLUMNS
from hopweave.plans.scratch import small_table


class Corpus:
    """A directory of Parquet corpus tables, accessible as DuckDB views or lists of dictionaries."""

    def __init__(self, folder):
        self.folder = str(folder)

    def records(self, table_name):
        return pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()

    def texts(self):
        return [(row["doc_id"], row["text"]) for row in self.records("documents")]

    def sql(self, query):
        with duckdb.connect() as connection:
            for table_name in REQUIRED_COLUMNS:
                connection.read_parquet(
                    f"{self.folder}/{table_name}.parquet"
                ).create_view(table_name)
            return connection.sql(query).to_arrow_table()


def random_text(
    seed, n_words, syllables=("ka", "lo", "mi", "ne", "ru", "sa", "to", "vi")
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


# Covers null, empty, whitespace-only, non-alphabetic, non-ASCII and very long text, a null ID, and duplicate rows and IDs.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (9004, "?! 42"),
    (9005, "Grüße, 世界 🌍\x00\ufeff\u00a0end"),
    (9006, random_text("long", 250_000)),
    (None, random_text("nameless", 30)),
    (9007, random_text("twice", 30)),
    (9007, random_text("twice", 30)),
    (9007, random_text("namesake", 30)),
]


def document_table(spark, rows):
    return small_table(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df, *column_names):
    """Add columns whose names collide with an operator's generated columns, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("mine") for name in (*column_names, "odd.name")})
