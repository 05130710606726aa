"""Tests for scratch space, session settings and concurrent jobs."""

from types import SimpleNamespace

import pytest

from loanmill.session import default_settings, run_concurrently, get_shared_folder
from tests.support import session_settings


def test_shared_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path)}
    with session_settings(spark, allow_core_confs), session_settings(
        spark, checkpoint_conf
    ):
        assert get_shared_folder(spark) == str(tmp_path)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_default_settings_preserve_explicit_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_concurrent_actions_all_finish_before_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(9).count())]
        )
    assert results == [9]
