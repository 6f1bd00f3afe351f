from pathlib import Path
from unittest.mock import Mock

import pytest

from tillstar.files import HadoopFileSystem
from tillstar.scratch import (
    materialize,
    materialize_all,
    scratch_scope,
    get_shared_folder,
)


def make_mock_session(master: str, **settings: str) -> Mock:
    context = Mock(master=master)
    context.getCheckpointDir = get_checkpoint_dir = Mock(return_value=None)
    context.setCheckpointDir = lambda path: get_checkpoint_dir.configure_mock(
        return_value=path
    )
    return Mock(conf=settings, sparkContext=context)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(
            make_mock_session("yarn", **{"spark.checkpoint.dir": "/shared/"})
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session("yarn"))


def test_shared_folder_is_created_and_reused_in_local_mode():
    local_session = make_mock_session("local[2]")
    assert Path(get_shared_folder(local_session)).is_dir()
    assert get_shared_folder(local_session) == get_shared_folder(local_session)


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    exists = HadoopFileSystem(spark).exists
    unscoped_files = materialize(spark.range(3)).inputFiles()
    with scratch_scope():
        dfs = materialize_all(spark.range(3), spark.range(4))
        scoped_files = [path for df in dfs for path in df.inputFiles()]
        assert all(map(exists, scoped_files))
    assert not any(map(exists, scoped_files))
    assert all(
        exists(path) and Path(get_shared_folder(spark)).name in path
        for path in unscoped_files
    )
