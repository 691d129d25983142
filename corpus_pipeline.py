"""Pipeline that converts raw documents into token files for training.

Each stage processes the full output of the previous stage, and its result is materialized as Parquet in the shared
directory. Every stage except the last returns rows from its input with all columns preserved, regardless of their
names. Null text is treated as empty, ids may be null or duplicated, and every stage returns an empty table for empty
input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.llm.corpus import in_small_batches, read_table, materialize_and_clean_up
from funnelbook.llm.decontamination import drop_leaks
from funnelbook.llm.mixing import mix_sources
from funnelbook.llm.near_duplicates import drop_near_duplicates
from funnelbook.llm.queries import (
    MIX_BUDGET,
    SENSITIVE_DATA_DETECTORS,
    SOURCE_WEIGHTS,
    toxicity_model,
)
from funnelbook.llm.spans import redact
from funnelbook.llm.token_files import read_token_files, write_token_files
from funnelbook.llm.toxicity import drop_toxic
from funnelbook.session import build_session

# Output directory for the token files. Defaults to a new directory under spark.checkpoint.dir.
TOKEN_FOLDER_SETTING = "spark.funnelbook.tokenFolder"
# Set to 'true' to redact secrets and PII in the token files. By default, text is written unchanged.
REDACT_SETTING = "spark.funnelbook.redact"


@in_small_batches
def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the ``labels`` table. Keep all rows if no label is toxic."""
    return drop_toxic(docs, toxicity_model(docs, sf_dir))


@in_small_batches
def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the lowest id. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


@in_small_batches
def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count, preserving document ids."""
    return mix_sources(docs, SOURCE_WEIGHTS, MIX_BUDGET)


@in_small_batches
def as_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to token files, then read back their index and add the output path as ``folder``."""
    if spark.conf.get(REDACT_SETTING, "false").lower() == "true":
        docs = redact(docs, SENSITIVE_DATA_DETECTORS)
    output_dir = write_token_files(docs, spark.conf.get(TOKEN_FOLDER_SETTING, None))
    return read_token_files(spark, output_dir, with_ids=False).withColumn(
        "folder", F.lit(output_dir)
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_leaks),
    ("source_mix", mixed),
    ("token_files", as_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the token file index."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token files for training."
    )
    parser.add_argument(
        "source",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the token files")
    parser.add_argument(
        "--redact", action="store_true", help="blank out secrets and personal data"
    )
    args = parser.parse_args()
    settings = {TOKEN_FOLDER_SETTING: args.output, REDACT_SETTING: str(args.redact)}
    spark = build_session("corpus pipeline", settings)
    run(spark, args.source).agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
