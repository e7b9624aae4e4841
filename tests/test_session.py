"""Session sizing and the shared folder the jobs write under."""

from episcope.session import cluster_settings, ensure_checkpoint_dir, new_run_dir, shared_root


def test_cluster_settings_scale_with_input():
    big = cluster_settings(100 * 10**12)
    assert big["spark.sql.shuffle.partitions"] == str(-(-100 * 10**12 // (256 << 20)))
    assert big["spark.sql.files.maxPartitionBytes"] == "256m"
    assert big["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == "256m"
    mid = cluster_settings(1 << 40)
    assert mid["spark.sql.shuffle.partitions"] == str((1 << 40) // (256 << 20))
    assert cluster_settings(10**6)["spark.sql.shuffle.partitions"] == "200"


def test_checkpoint_folder_is_kept_once_set(spark):
    first = ensure_checkpoint_dir(spark)
    assert ensure_checkpoint_dir(spark) == first
    assert first.startswith(shared_root(spark))
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(shared_root(spark))
