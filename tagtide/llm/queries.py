"""Predefined corpus queries. Each applies one operator to a full table with production settings.

Where a query can be expressed in plain SQL, the equivalent DuckDB statement is defined next to it.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat,
    concat_ws,
    count,
    expr,
    min_by,
    sha2,
    size,
    struct,
    transform,
)

from tagtide.llm import tables
from tagtide.llm.decontamination import find_benchmark_passages
from tagtide.llm.html_text import extract_text
from tagtide.llm.language import identify_language, train_language_filters
from tagtide.llm.licenses import scan_licenses
from tagtide.llm.mixing import assign_cyclic_weights, mix_sources, with_size_and_quality
from tagtide.llm.near_duplicates import group_near_duplicates
from tagtide.llm.pii import RECOGNIZERS, detect_pii
from tagtide.llm.quality import assess_quality
from tagtide.llm.repeats import remove_repeated_passages
from tagtide.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from tagtide.sources.scratch import materialize

BASE_KINDS = ("email", "ip", "card", "phone")
SOURCE_WEIGHTS = (5, 2, 1)

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for the four most common PII types."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span.kind == kind)

    def serialize_spans(kinds: tuple[str, ...]) -> Column:
        spans = concat(*map(filter_spans, kinds))
        return array_join(
            transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    return detect_pii(tables.documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(serialize_spans(BASE_KINDS), 256).alias("base_sha256"),
        serialize_spans(tuple(recognizer.kind for recognizer in RECOGNIZERS)).alias(
            "spans"
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained without the labels of the 25% holdout set."""
    docs = tables.documents(spark, data_dir)
    model = train_toxicity(
        docs, tables.labels(spark, data_dir).filter(~tables.held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        tables.held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license matches and the ``license`` and ``dice`` of the longest (null if none)."""
    by_length = transform(
        "licenses", lambda match: struct(match.n_words, match.alias("found"))
    )
    longest = array_max(by_length)["found"]
    return scan_licenses(tables.documents(spark, data_dir)).select(
        "doc_id",
        longest["license"].alias("license"),
        longest["dice"].alias("dice"),
        "licenses",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 85% Jaccard similarity of five-word shingles and flag the one to keep in each group."""
    groups = group_near_duplicates(
        tables.documents(spark, data_dir), min_percent=85, width=5
    )
    return groups.withColumn("kept", col("doc_id") == col("component_id"))


NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS text FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([w[i:i + 4] FOR i IN range(1, greatest(len(w) - 3, 2))]) AS shingle
    FROM (SELECT doc_id, {_WORDS_SQL} AS w FROM lowered) WHERE len(w) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
       min(origin) AS component_id, doc_id = component_id AS kept
FROM reached GROUP BY doc_id
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and closest match."""
    docs = tables.documents(spark, data_dir)
    passages = find_benchmark_passages(docs, tables.benchmark(spark, data_dir))
    match_stats = passages.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        min_by("item_id", struct(-col("similarity"), "item_id")).alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    return docs.join(match_stats, "doc_id", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coalesce(similarity, 0) AS similarity",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix with source weights 5, 2, 1."""
    docs = with_size_and_quality(tables.documents(spark, data_dir))
    docs = materialize(docs.select("doc_id", "source", "size", "quality"), "sizes")
    mixed = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), exact=True)
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents to keep: reject short or mostly repetitive ones, then apply the quality score threshold."""
    base_failed = expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return assess_quality(tables.documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (col("quality") >= 0.5)).alias("kept"),
        "quality",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 13-grams from earlier documents, and hash the remaining text."""
    cleaned = remove_repeated_passages(tables.documents(spark, data_dir), width=13)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place
    FROM (SELECT doc_id, {_WORDS_SQL} AS w FROM documents)),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS w
    FROM words),
judged AS (SELECT *, len(w) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY w) AS repeated FROM windows),
marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all visible text from each web page, preserving paragraph, list and table layout."""
    return extract_text(tables.pages(spark, data_dir)).select("page_id", "url", "text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using filters trained without the 25% holdout set."""
    docs = tables.documents(spark, data_dir)
    filters = train_language_filters(docs.filter(~tables.held_out()))
    predictions = identify_language(docs, filters)
    return predictions.select(
        "doc_id", tables.held_out().alias("held_out"), "lang_pred", "score"
    )
