from pathlib import Path
from unittest.mock import Mock

import pytest

from tillhouse.plans.rehearsals import store_history_load_by_header
from tillhouse.session import (
    LOCAL_SETTINGS,
    SETTINGS,
    checkpoint,
    run_concurrently,
    new_scratch_path,
    clone_session,
    get_shared_folder,
)


def test_checkpoints_and_scratch_tables_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    df = checkpoint(spark.range(10))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
        and df.count() == 10
    )
    assert new_scratch_path(spark).startswith(checkpoint_dir) and new_scratch_path(
        spark
    ) != new_scratch_path(spark)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_query_does_not_modify_caller_config(spark, odd_extract):
    session = spark.newSession()
    for key in filter(session.conf.isModifiable, SETTINGS | LOCAL_SETTINGS):
        session.conf.unset(key)
    original_conf = session.conf.getAll
    store_history_load_by_header(session, odd_extract).count()
    assert session.conf.getAll == original_conf


def test_cloned_session_inherits_runtime_config(spark):
    parent = clone_session(spark, {"spark.sql.ansi.enabled": "false"})
    child = clone_session(parent, {"spark.sql.shuffle.partitions": 3})
    assert (
        child.conf.getAll
        == parent.conf.getAll | {"spark.sql.shuffle.partitions": "3"}
        != parent.conf.getAll
    )
    assert child.conf.get("spark.sql.ansi.enabled") == "false"


def test_failing_step_does_not_cancel_concurrent_steps(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
