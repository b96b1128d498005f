"""Test the optimizations for large, skewed data: scan pruning, hot-key splitting and bounded shuffles."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from tagtide.analytics.boards import BOARD_WINDOW, compute_pane_volumes
from tagtide.analytics.digest import build_trend_digest
from tagtide.graph import cores
from tagtide.operators.skew import lookup, repartition_with_salt
from tagtide.operators.standings import top_per_window
from tagtide.plans import archive, audiences
from tagtide.sources import tables
from tagtide.sources.scratch import IterationCheckpointer
from tagtide.streaming.boards import start_trend_boards
from tagtide.streaming.episodes import start_tag_episodes
from tagtide.streaming.playback import replay_as_stream
from tagtide.streaming.runtime import MicroBatch, read_output
from tests import brute_force
from tests.made_up import create_df, make_statuses, collect_sorted_rows, write_tables


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_per_shuffle(df: DataFrame) -> list[int]:
    """Execute the plan and return the number of rows written by each shuffle."""

    def visit(node) -> list[int]:
        if node.nodeName().endswith("QueryStage"):
            return visit(node.plan())
        records_written = node.metrics().get("shuffleRecordsWritten")
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        return sum(
            map(visit, children),
            [records_written.get().value()] if records_written.isDefined() else [],
        )

    df.collect()
    return visit(df._jdf.queryExecution().executedPlan().executedPlan())


def count_broadcast_rows(df: DataFrame) -> int:
    """Execute the plan and return the number of rows collected on the driver for broadcast."""

    def visit(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return visit(node.plan())
        n_rows = (
            node.metrics().apply("numOutputRows").value()
            if node.nodeName() == "BroadcastExchange"
            else 0
        )
        return n_rows + sum(
            visit(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return visit(df._jdf.queryExecution().executedPlan().executedPlan())


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the plan and return the number of rows read from Parquet files."""

    def visit(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return visit(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return visit(node.plan())
        n_rows = (
            node.metrics().apply("numOutputRows").value()
            if node.nodeName().startswith("Scan parquet")
            else 0
        )
        return n_rows + sum(
            visit(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return visit(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def scanned_for_writes(monkeypatch) -> list[int]:
    """Record ``count_scanned_rows`` for each Parquet write, skipping micro-batch plans, which may run only once."""
    scanned_row_counts = []
    original_parquet = DataFrameWriter.parquet

    def instrumented_parquet(writer: DataFrameWriter, *args, **kwargs) -> None:
        if "ExistingRDD" not in get_executed_plan(writer._df):
            scanned_row_counts.append(count_scanned_rows(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", instrumented_parquet)
    return scanned_row_counts


def test_pane_volumes_scan_only_timestamp_and_text_columns(spark, small_dir):
    plan = get_executed_plan(
        compute_pane_volumes(
            tables.statuses(spark, small_dir), "created_at", BOARD_WINDOW
        )
    )
    assert "ReadSchema: struct<created_at:timestamp_ntz,text:string>" in plan
    assert plan.count("regexp_extract_all") == 1


def test_folder_filter_is_pushed_down_to_scan(spark, small_dir):
    assert "StringStartsWith(folder,capture-)" in get_executed_plan(
        archive.alltime_top20(spark, small_dir)
    )


def test_small_keyword_table_needs_no_join_or_shuffle(spark, small_dir):
    assert not re.search(
        "Exchange|Join|Python",
        get_executed_plan(audiences.track_filter(spark, small_dir)),
    )


def test_salting_distributes_one_group_evenly_across_partitions(spark):
    df = spark.range(30_000).selectExpr("0 AS window", "string(id) AS tag")
    partition_sizes = (
        repartition_with_salt(df, ["window"], ["tag"])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert [size for _, size in partition_sizes] == pytest.approx(
        [10_000] * 3, rel=0.05
    )


def test_lookup_uses_skew_join_when_table_is_aggregated_by_join_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "uuid() AS text"
    )

    joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])

    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_top_per_window_does_not_shuffle_rare_tags_once_per_window(spark):
    runs = spark.range(20_000, numPartitions=4).selectExpr(
        "string(id) AS tag",
        "0L AS first",
        "59L AS last",
        "20000 div (id + 1) AS volume",
    )
    assert (
        max(count_rows_per_shuffle(top_per_window(runs, ["volume"], 10))) <= 4 * 60 * 10
    )


def test_streaming_boards_update_state_once_per_occurrence_not_per_window(spark):
    statuses = create_df(
        spark,
        make_statuses(*[(index % 4, "ann", f"#t{index}") for index in range(200)]),
    )
    queries = []

    def start_and_record_query(stream, **paths):
        queries.append(start_trend_boards(stream, **paths))
        return queries[-1]

    replay_as_stream(start_and_record_query, statuses)

    state_operators = [
        operator
        for query in queries
        for progress in query.recentProgress
        for operator in progress.stateOperators
    ]
    # The final heartbeat adds one more state row.
    assert sum(operator.numRowsUpdated for operator in state_operators) == 200 + 1


def test_streaming_boards_do_not_shuffle_tags_once_per_window(spark, monkeypatch):
    n_tags = 3_000
    statuses = create_df(
        spark, make_statuses(*[(0, "ann", f"#t{index}") for index in range(n_tags)])
    )
    shuffle_row_counts = []
    original_publish = MicroBatch.publish

    def instrumented_publish(
        batch: MicroBatch, df: DataFrame, output: str
    ) -> DataFrame:
        shuffle_row_counts.extend(count_rows_per_shuffle(df))
        return original_publish(batch, df, output)

    monkeypatch.setattr(MicroBatch, "publish", instrumented_publish)
    boards = read_output(
        spark, replay_as_stream(start_trend_boards, statuses, min_instalments=1)
    )

    assert collect_sorted_rows(boards, "total_tags") == [(n_tags,)] * (15 * 3 * 10)
    assert max(shuffle_row_counts) <= 2 * n_tags


def test_digest_scans_statuses_once_and_texts_three_times(
    spark, tmp_path, scanned_for_writes
):
    rows = make_statuses(
        *[
            (0, "ann", f"#t{index % 12} w{index % 24} n{index}")
            for index in range(1_000)
        ]
    )
    digest = build_trend_digest(
        tables.statuses(spark, write_tables(tmp_path, statuses=rows))
    )
    assert 4_000 <= sum(scanned_for_writes) + count_scanned_rows(digest) < 4_200


def test_episodes_scan_each_status_once_and_each_tag_occurrence_twice(
    spark, scanned_for_writes
):
    statuses = create_df(
        spark,
        make_statuses(
            *[(index % 50, f"user{index}", "#a #b") for index in range(1_000)]
        ),
    )
    episodes = read_output(
        spark,
        replay_as_stream(start_tag_episodes, statuses, silence=100, min_instalments=1),
    )
    assert collect_sorted_rows(episodes, "tag", "n_users") == [
        ("#a", 1_000),
        ("#b", 1_000),
    ]
    assert 5_000 <= sum(scanned_for_writes) < 5_100


def test_core_numbers_do_not_broadcast_all_tags_in_every_iteration(spark, monkeypatch):
    texts = [
        " ".join(f"#g{group}-{index}" for index in range(6)) for group in range(2_000)
    ]
    texts += [f"#n{index} #n{index + 1}" for index in range(5)]
    texts += [
        " ".join(f"#long{index}" for index in range(start, start + 130))
        for start in (0, 60)
    ]
    texts += ["#long70 #g0-0 #g1-0", "#long70 #long71 #n0"]
    broadcast_row_counts = []
    original_save = IterationCheckpointer.save

    def instrumented_save(
        checkpointer: IterationCheckpointer, df: DataFrame
    ) -> DataFrame:
        broadcast_row_counts.append(count_broadcast_rows(df))
        return original_save(checkpointer, df)

    monkeypatch.setattr(IterationCheckpointer, "save", instrumented_save)
    result = cores.compute_core_numbers(
        create_df(spark, make_statuses(*[(0, "ann", text) for text in texts]))
    )

    assert dict(
        collect_sorted_rows(result, "tag", "core_number")
    ) == brute_force.core_numbers(brute_force.build_tag_graph(texts))
    assert sum(broadcast_row_counts) < 1_000
