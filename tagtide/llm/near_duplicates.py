"""Near-duplicate clustering: generate candidates with MinHash LSH, then verify them on full shingle sets.

Documents with identical sets are linked to the one with the lowest id, and only that one is indexed. Shingle sets
are built and compared only for documents that share a bucket (see the ``circles`` module). Groups are the
connected components of the resulting graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct

from tagtide.graph.components import find_connected_components, label_groups
from tagtide.llm.circles import build_candidate_groups, find_verified_links
from tagtide.llm.minhash import (
    build_shingle_sets,
    find_min_half_keys,
    compute_sketches,
    explode_lsh_keys,
)
from tagtide.llm.stages import run_in_stages, light_side
from tagtide.operators.skew import lookup
from tagtide.sources.scratch import materialize


def group_near_duplicates(
    docs: DataFrame, min_percent: int = 80, width: int = 5, block_size: int = 96
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (lowest id in the connected component) for each row.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``min_percent``. Text is split on ASCII whitespace and A-Z is lowercased. A text under ``width`` words is a
    single shingle. Every link is verified; the false negative rate at the threshold is below 1 in 100,000.

    Rows with null text, no words or a null id are never linked, and a null id gets a null component. Rows that
    share an id are treated as one document with the links of all its texts. Other columns are ignored.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100")
    texts = docs.select(col("doc_id").cast("long"), "text")

    def compute_components() -> DataFrame:
        sketches = materialize(
            compute_sketches(texts, width, find_min_half_keys(min_percent / 100)),
            "sketches",
        )
        with_roots = _with_canonical_id(
            sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        )
        candidate_groups = build_candidate_groups(
            explode_lsh_keys(with_roots.filter("doc_id = root"))
        )
        candidates = texts.join(
            light_side(candidate_groups.select("doc_id").distinct()), "doc_id", "semi"
        ).distinct()
        shingle_sets = materialize(
            build_shingle_sets(candidates, width), "shingle-sets"
        )
        links = find_verified_links(
            candidate_groups, shingle_sets, min_percent, block_size
        ).union(with_roots.select("doc_id", "root"))
        groups = find_connected_components(
            links.filter("doc_id <> root").toDF("node", "other")
        )
        components = label_groups(groups, "least").select(
            col("node").alias("doc_id"), "least"
        )
        return sketches.join(components, "doc_id", "left").select(
            "doc_id", "n_shingles", coalesce("least", "doc_id").alias("component_id")
        )

    return run_in_stages(docs.sparkSession, "near-duplicates", compute_components)


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Keep only the document with the lowest id in each ``group_near_duplicates`` group, unchanged.

    If several rows share that id, the one whose text sorts first is kept. All rows with a null id are kept.
    """
    groups = group_near_duplicates(docs, **kwargs)
    canonical_counts = groups.filter("doc_id = component_id").groupBy("doc_id").count()
    duplicate_ids = light_side(canonical_counts.filter("count > 1").select("doc_id"))
    excluded_ids = light_side(
        groups.filter("doc_id <> component_id").select("doc_id").union(duplicate_ids)
    )
    min_text_row = min_by(struct("*"), struct("text")).alias("row")
    deduplicated = (
        docs.join(duplicate_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(min_text_row)
        .select("row.*")
    )
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "anti"
    ).unionByName(deduplicated)


def _with_canonical_id(sketches: DataFrame) -> DataFrame:
    join_keys = ["set_hash", "set_check"]
    canonical_ids = sketches.groupBy(join_keys).agg(F.min("doc_id").alias("root"))
    return lookup(sketches, canonical_ids, join_keys)
