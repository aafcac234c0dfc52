"""Tests for step atomicity and for scratch directory location and cleanup."""

from pathlib import Path
from unittest import mock

import pytest

from claimloom.plans.lineage import materialize, create_scratch_folder, scratch_scope
from claimloom.streaming.upserts import upsert_aggregates
from tests.support import NO_COALESCING, create_dataframe, collect_sorted_rows, settings


def test_scratch_scope_removes_only_files_created_in_scope(spark):
    unscoped_dir = Path(create_scratch_folder(spark, "outside").removeprefix("file:"))
    with scratch_scope():
        scoped_file = Path(
            materialize(spark.range(1), "inside")
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert scoped_file.exists()
    assert unscoped_dir.exists() and not scoped_file.exists()


def test_scratch_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    session = mock.Mock(
        _jvm=spark._jvm, _jsc=spark._jsc, conf={"spark.checkpoint.dir": str(tmp_path)}
    )
    assert Path(create_scratch_folder(session, "probe")).parent == tmp_path


def test_missing_checkpoint_dir_raises_on_cluster():
    session = mock.Mock(
        conf={}, sparkContext=mock.Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(session, "probe")
