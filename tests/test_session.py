from types import SimpleNamespace

import pytest

from quarterwatch import session
from quarterwatch.sources.filesystem import Location


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = session.materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_scratch_path(cluster_session, "anything")


def test_task_count_scales_with_input_size(spark, data_dir, monkeypatch):
    df = spark.read.parquet(f"{data_dir}/observations_raw.parquet")
    assert session.task_count(df) == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(session, "BYTES_PER_TASK", 1000)
    assert session.task_count(df) > 20
    assert session.repartition_small_input(df) is df


def test_input_with_a_file_per_core_is_not_repartitioned(spark):
    single_file_df, multi_file_df = (
        session.materialize(spark.range(99, numPartitions=num_files))
        for num_files in (1, 9)
    )
    assert (
        session.repartition_small_input(single_file_df) is not single_file_df
        and session.repartition_small_input(multi_file_df) is multi_file_df
    )


def test_temporary_folder_is_deleted_on_error(spark):
    with pytest.raises(InterruptedError), session.temporary_folder(spark) as folder:
        assert session.materialize(spark.range(3), under=folder).count() == 3
        raise InterruptedError
    assert not Location(spark, folder).exists()


def test_shared_setting_persists_until_last_overlapping_override_exits(spark):
    first, second = (
        session.override_shared_setting(spark, "quarterwatch.example", "on")
        for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("quarterwatch.example") == "on"
    assert spark.conf.get("quarterwatch.example", None) is None
