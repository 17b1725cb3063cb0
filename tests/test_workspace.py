from pathlib import Path
from unittest.mock import Mock

import pytest

from rowferry import workspace


def make_unconfigured_session(master):
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_rows_are_staged_in_configured_checkpoint_dir(spark):
    staged = workspace.stage(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged.rows.inputFiles()
    )
    assert workspace.measure(staged.rows).size == staged.size > 0
    assert workspace.stage(spark.range(0)).size == 0


def test_only_local_mode_falls_back_to_temp_dir():
    local_session = make_unconfigured_session("local[2]")
    workspace.get_shared_dir(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_unconfigured_session("yarn"))


def test_temporary_staging_cleans_up_only_its_own_files(spark):
    retained = workspace.stage(spark.range(3))
    with workspace.staged_briefly(spark.range(3)) as temporary:
        temp_file = Path(temporary.rows.inputFiles()[0].removeprefix("file:"))
        assert temp_file.exists()
    assert not temp_file.exists()
    assert retained.rows.count() == 3
