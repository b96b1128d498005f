"""Validate the built-in corpus queries on the sample tables against SQL, brute force or held-out labels."""

import hashlib
import re

import pandas as pd
import pytest

from tagtide.llm import queries
from tagtide.llm.__main__ import main
from tests.llm.test_pii import REFERENCE_RECOGNIZERS
from tests.llm.test_quality import plain_counts
from tests.sql_check import assert_matches_sql


@pytest.fixture(scope="module")
def table(medium_dir):
    return lambda name: pd.read_parquet(f"{medium_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def beside_documents(spark, medium_dir, table):
    def run_and_join_documents(query):
        result_pdf = query(spark, medium_dir).toPandas()
        docs_pdf = table("documents")
        assert sorted(result_pdf.doc_id) == sorted(docs_pdf.doc_id)
        return result_pdf.merge(docs_pdf, on="doc_id", suffixes=("", "_given"))

    return run_and_join_documents


@pytest.mark.parametrize("name", ["near_duplicates", "repeated_passages"])
def test_results_match_reference_sql(spark, medium_dir, name):
    result_df = getattr(queries, name)(spark, medium_dir)
    assert (
        assert_matches_sql(
            result_df, medium_dir, getattr(queries, f"{name.upper()}_SQL")
        )
        > 0
    )


def test_personal_data(beside_documents):
    for row in beside_documents(queries.personal_data).itertuples():
        expected_spans = [
            f"{kind}:{match.start()}:{match.end()}"
            for kind, (pattern, is_valid) in REFERENCE_RECOGNIZERS.items()
            for match in re.finditer(pattern, row.text or "")
            if is_valid(match[0])
        ]
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected_spans)
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row.spans.startswith(",".join(expected_spans))


def test_toxicity_on_held_out_labels(beside_documents, table):
    held_out_pdf = (
        beside_documents(queries.toxicity_scores)
        .merge(table("labels"))
        .query("held_out")
    )
    assert held_out_pdf.query("toxic == 1").predicted.mean() > 0.6
    assert held_out_pdf.query("toxic == 0").predicted.mean() < 0.03


def test_license_scan(beside_documents):
    result_pdf = beside_documents(queries.license_scan)
    assert (
        result_pdf.license.notna()
        == result_pdf.text.str.contains(
            "(?i)licensed under|released under|rights reserved"
        )
    ).all()
    assert set(result_pdf[result_pdf.text.str.contains("the MIT License")].license) == {
        "MIT"
    }


def test_benchmark_contamination(beside_documents, table):
    result_pdf = beside_documents(queries.benchmark_contamination)
    items = table("benchmark").text.str.casefold()
    assert result_pdf.contaminated.tolist() == [
        any(item in text.casefold() for item in items) for text in result_pdf.text
    ]


def test_source_mix(beside_documents):
    result_pdf = beside_documents(queries.source_mix)
    sources_pdf = result_pdf.groupby("source").agg({"taken": "sum", "target": "max"})
    assert sources_pdf.target.sum() == pytest.approx(result_pdf["size"].sum())
    assert (abs(sources_pdf.taken - sources_pdf.target) <= 0.5 + 1e-6).all()
    assert (result_pdf.taken <= 3 * result_pdf["size"]).all()


def test_quality_verdicts(beside_documents, table):
    result_pdf = beside_documents(queries.quality_verdicts)
    counts_pdf = result_pdf[
        ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    ]
    assert list(counts_pdf.itertuples(index=False)) == list(
        map(plain_counts, result_pdf.text)
    )
    labelled_pdf = (
        result_pdf.drop(columns="quality")
        .merge(table("labels"))
        .query("not base_failed")
    )
    assert (
        labelled_pdf.kept == labelled_pdf.quality
    ).mean() > 0.97 and not result_pdf.query("base_failed").kept.any()


def test_page_texts_via_cli(spark, medium_dir, table, tmp_path):
    main(["page_texts", medium_dir, f"{tmp_path}/texts"], spark)
    texts = pd.read_parquet(tmp_path / "texts").text
    assert len(texts) == len(table("pages")) and texts.str.contains("©").all()
    assert not texts.str.contains(r"</?p>|track\(|margin:").any()


def test_language_accuracy_on_held_out_documents(beside_documents):
    held_out_pdf = beside_documents(queries.document_languages).query("held_out")
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.98
