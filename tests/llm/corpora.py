"""Helpers for building small synthetic corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from facetwise.operators.frames import create_local_df

SYLLABLES = "ba ke li mo nu pa re si to vu é ña ße ch st an".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "cells",
    "key",
    "id",
    "start",
    "size",
    "count",
    "copies",
    "fingerprint",
    "label",
    "digest",
    "name",
)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    return (
        create_local_df(spark, rows, schema)
        .repartition(3)
        .withColumns({name: lit("x") for name in CONFLICTING_COLUMNS})
    )


def make_edge_case_documents() -> list[tuple]:
    """Return documents with nulls, blanks, a very long text, a duplicate row, and a duplicate id."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (None, generate_text(9004, 60)),
        (None, generate_text(9005, 60)),
        (9006, generate_text(9006, 60_000)),
        (9007, generate_text(9007, 60)),
        (9007, generate_text(9007, 60)),
        (9008, generate_text(9008, 60)),
        (9008, generate_text(9009, 60)),
        (9010, "\0\U0001f48e İK 漢字"),
    ]


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
