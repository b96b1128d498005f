"""Test the streaming change log: a small update reads and writes only a small part of a large history."""

import pytest
from pyspark.sql import functions as F

from tagtide.streaming.ledger import ChangeLog

SCHEMA = "key long, n long"


def net(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n")).filter("n <> 0")


def test_writes_are_incremental_periodically_compacted_and_idempotent(spark, tmp_path):
    def create_delta_df(keys, n):
        return spark.range(keys.start, keys.stop, numPartitions=1).selectExpr(
            "id AS key", f"{n}L AS n"
        )

    def count_entry_rows(entry):
        return spark.read.parquet(f"{tmp_path}/{entry}").count()

    change_log = ChangeLog(spark, str(tmp_path), SCHEMA, net)
    assert change_log.read().count() == 0
    change_log.add(0, create_delta_df(range(1000), 1))
    for batch_id in [*range(1, 16), 15, *range(16, 33)]:
        change_log.add(batch_id, create_delta_df(range(batch_id, batch_id + 1), -1))

    assert [count_entry_rows(entry) for entry in (16, 17, 32, 33)] == [985, 1, 16, 1]
    assert not (tmp_path / "1").exists()
    assert sorted(change_log.read().collect()) == [
        (key, 1) for key in [0, *range(33, 1000)]
    ]
    with pytest.raises(FileExistsError):
        ChangeLog(spark, str(tmp_path), SCHEMA, net).add(
            0, create_delta_df(range(1), 1)
        )
