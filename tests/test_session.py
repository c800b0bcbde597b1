from unittest.mock import Mock

import pytest

from playmart.session import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_folder,
    shared_folder,
)


def session_without_shared_folder(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(session_without_shared_folder("yarn"))


def test_local_mode_sets_default_checkpoint_dir():
    session = session_without_shared_folder("local[2]")
    checkpoint_dir = shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = shared_folder(spark).removeprefix("file:")
    assert scratch_folder(spark, "a") != scratch_folder(spark, "a")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(5)).inputFiles()
    )
