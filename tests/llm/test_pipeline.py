"""End-to-end pipeline tests. The toxic term, email address and benchmark item are synthetic."""

import random

import corpus_pipeline
from tagtide.llm import tables
from tagtide.sources.scratch import materialize
from tests.llm.corpus import (
    replace_random_words,
    random_words,
    with_conflicting_columns,
)


def write_corpus(spark, data_dir, **rows_by_table):
    for name in ("documents", "labels", "benchmark"):
        df = spark.createDataFrame(
            rows_by_table.get(name, []), getattr(tables, name.upper())
        )
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_transforms_corpus_and_handles_edge_cases(spark, tmp_path):
    rng = random.Random(18)
    item = random_words(rng, 20)
    doc_words = {
        i: random_words(rng, 120) + ["turniphead"] * (i < 30) for i in range(150)
    }
    doc_words |= {
        150: replace_random_words(rng, doc_words[40], 1),
        151: random_words(rng, 50_000) + item,
        152: ["mail", "ann@example.org"],
    }
    documents = [
        (i, " ".join(words), "en", "ab"[i % 2], 0) for i, words in doc_words.items()
    ]
    documents += [documents[41], (153, None, None, None, None), (154, "", "en", "a", 0)]
    documents += [(None, "nameless", "en", None, 8)]
    labels = [(i, None, int(i < 30)) for i in range(150)] + [
        (None, 1, 1),
        (153, 1, None),
    ]
    benchmark = [(1, " ".join(item)), (2, None)]
    data_dir = write_corpus(
        spark, tmp_path, documents=documents, labels=labels, benchmark=benchmark
    )

    docs_df, dropped_ids = tables.documents(spark, data_dir), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(
            stage(
                spark,
                with_conflicting_columns(docs_df, "score spans size root"),
                data_dir,
            ),
            name,
        )
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids[name] = sorted(
            doc_id
            for (doc_id,) in docs_df.select("doc_id")
            .exceptAll(output_df.select("doc_id"))
            .collect()
        )
        docs_df = output_df
    assert list(dropped_ids.values()) == [list(range(30)), [41, 150], [151], []]
    assert docs_df.filter("doc_id = 152").select("text", "n_chars").first() == (
        "mail [EMAIL]",
        12,
    )

    mix_df = corpus_pipeline.mix(
        spark, with_conflicting_columns(docs_df, "size quality epoch"), data_dir
    )
    size_by_source = dict(mix_df.groupBy("source").sum("size").collect())
    assert (
        size_by_source[None] == 3
        and 2.4 < size_by_source["a"] / size_by_source["b"] < 2.6
    )


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    mix_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path))
    assert (
        mix_df.columns == [*corpus_pipeline.COLUMNS, "size", "epoch"]
        and mix_df.count() == 0
    )
