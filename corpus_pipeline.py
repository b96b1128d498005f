"""Build a training mix from a raw corpus in five stages: ``python corpus_pipeline.py DATA OUTPUT``.

Each stage is a function of ``(spark, docs, data_dir)``. Its output is checkpointed to Parquet and read back as the
next stage's ``docs``. Every stage except the last returns exactly the columns of ``documents``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tagtide.llm import tables
from tagtide.llm.decontamination import decontaminate
from tagtide.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    repeat_copies,
    with_size_and_quality,
)
from tagtide.llm.near_duplicates import drop_near_duplicates
from tagtide.llm.pii import redact
from tagtide.llm.queries import SOURCE_WEIGHTS
from tagtide.llm.toxicity import drop_toxic, train_toxicity
from tagtide.session import build_session
from tagtide.sources.scratch import IterationCheckpointer, temporary_tables

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on ``labels``, excluding the 25% holdout, and drop the documents it flags.

    Nothing is dropped if the training set has no toxic examples. Null text is scored as empty text.
    """
    model = train_toxicity(
        docs, tables.labels(spark, data_dir).filter(~tables.held_out())
    )
    return drop_toxic(docs.select(*COLUMNS), model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Cluster documents at 80% similarity of five-word shingles and keep the lowest id in each cluster.

    Duplicate rows are kept once. Rows with null or empty text, or without an id, never match other documents.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), min_percent=80, width=5)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Documents with null or empty text are kept."""
    return decontaminate(docs.select(*COLUMNS), tables.benchmark(spark, data_dir))


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and nulls are preserved."""
    return redact(docs.select(*COLUMNS)).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 5, 2, 1, returning one row per selected copy with its ``size`` and ``epoch``.

    Documents with no words are excluded. A null source is treated as a separate source and ordered last.
    """
    scored_docs = with_size_and_quality(docs.select(*COLUMNS))
    mixed_docs = mix_sources(scored_docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return repeat_copies(mixed_docs).select(*COLUMNS, "size", "epoch")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", mask_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the data directory ``sf_dir`` and return the training mix."""
    docs = tables.documents(spark, sf_dir)
    checkpointer = IterationCheckpointer(spark, "corpus")
    for _, stage in STAGES:
        docs = checkpointer.save(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline with the input and output directories given on the command line."""
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into a training mix."
    )
    parser.add_argument(
        "data", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with temporary_tables(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
