"""Schemas and readers for the corpus tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, quality int, toxic int"
BENCHMARK = "item_id bigint, text string"
PAGES = "page_id bigint, url string, html string"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, one row per document."""
    return spark.read.schema(DOCUMENTS).parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the annotator labels (0 or 1), which cover a subset of the documents."""
    return spark.read.schema(LABELS).parquet(f"{data_dir}/labels.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items, which must be excluded from training."""
    return spark.read.schema(BENCHMARK).parquet(f"{data_dir}/benchmark.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw crawled web pages."""
    return spark.read.schema(PAGES).parquet(f"{data_dir}/pages.parquet")


def held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout split, used for evaluation and never for training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2
