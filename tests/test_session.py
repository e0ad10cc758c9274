from types import SimpleNamespace

import pytest

from tests.conftest import using_settings
from tillhouse import session


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with using_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with using_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            files = session.materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in path for path in files)


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
