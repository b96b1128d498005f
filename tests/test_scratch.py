"""Test where scratch data is written and that cleanup deletes only what the run created."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tagtide.sources.files import OwnedFolders
from tagtide.sources.scratch import (
    CHECKPOINT_SETTING,
    IterationCheckpointer,
    materialize,
    scratch_root,
    temporary_tables,
)


def get_table_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    df = materialize(spark.range(3), "numbers")
    assert get_table_dir(df).is_relative_to(spark.conf.get(CHECKPOINT_SETTING))


def test_scratch_root_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=spark_context)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_root(cluster_session)


def test_temporary_tables_deletes_only_tables_created_in_context(spark):
    existing_dir = get_table_dir(materialize(spark.range(3), "before"))
    with temporary_tables(spark):
        temp_dir = get_table_dir(materialize(spark.range(3), "inside"))
        assert temp_dir.exists()
    assert existing_dir.exists() and not temp_dir.exists()


def test_checkpointer_retains_last_two_checkpoints(spark):
    checkpointer = IterationCheckpointer(spark, "numbers")
    checkpoint_dirs = [
        get_table_dir(checkpointer.save(spark.range(3))) for _ in range(3)
    ]
    assert [path.exists() for path in checkpoint_dirs] == [False, True, True]


def test_release_does_not_delete_preexisting_folder(spark, tmp_path):
    owned_folders = OwnedFolders(spark)
    owned_folders.claim(str(tmp_path))
    owned_folders.release()
    assert tmp_path.exists()
