"""Five-stage pipeline that turns raw documents into a shuffled training mix.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. ``sf_dir``
contains the ``documents``, ``labels`` and ``benchmark`` tables. All stages except the last return only
the ``documents`` columns; extra columns in ``docs`` are dropped. Null text is treated as empty and
remains null, nulls in other columns pass through, and empty input produces empty output.

Run it with ``spark-submit corpus_pipeline.py <sf_dir> <output>``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from facetwise.llm.decontamination import drop_contaminated
from facetwise.llm.mixing import Mix
from facetwise.llm.queries import STANDARD_MIX, TABLES, read_table, toxicity_model
from facetwise.llm.secret_scan import scan_secrets
from facetwise.llm.simhash import drop_near_duplicates
from facetwise.llm.toxicity import drop_toxic
from facetwise.session import get_session
from facetwise.sources.storage import Workspace, scratch_folder, write_and_reload

DOCUMENT_COLUMNS = TABLES["documents"]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on ``sf_dir``. Duplicates are kept or dropped together."""
    return drop_toxic(docs.select(*DOCUMENT_COLUMNS), toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per SimHash group. Exact duplicates share a group, as do documents with no words."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item, verbatim or edited. Duplicates are kept or dropped together."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` where the text changes. No rows are dropped."""
    n_chars = when(size("secrets") > 0, length("masked_text")).otherwise(col("n_chars"))
    masked_df = scan_secrets(docs.select(*DOCUMENT_COLUMNS)).withColumns(
        {"text": col("masked_text"), "n_chars": n_chars}
    )
    return masked_df.select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split sources into blocks and distribute them across shards using the standard weights; see ``Mix.shards``."""
    return Mix(docs, STANDARD_MIX).shards()


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet and reading it back.

    Results go to the shared scratch directory. If ``output`` is set, the last goes there, one file per shard.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = (
            output if output and name == STAGES[-1][0] else scratch_folder(spark, name)
        )
        with Workspace(spark, name):
            docs = write_and_reload(stage(spark, docs, sf_dir), path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, mask and mix a corpus."
    )
    parser.add_argument("sf_dir", help="the folder of tables")
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(get_session(), arguments.sf_dir, arguments.output)
