"""Where jobs write, and document-id prefixes."""

from __future__ import annotations

from reelgrid import workspace


def test_run_folders_live_below_the_shared_folder(spark):
    root = workspace.shared_dir(spark)
    a = workspace.run_dir(spark, "job")
    b = workspace.run_dir(spark, "job")
    assert a.startswith(root + "/job/") and b.startswith(root + "/job/") and a != b
    assert spark.sparkContext.getCheckpointDir()


def test_id_prefixes_strictly_increase():
    prefixes = [workspace.id_prefix() for _ in range(50)]
    assert all(x < y for x, y in zip(prefixes, prefixes[1:]))
