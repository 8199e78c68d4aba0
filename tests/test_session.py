"""Where jobs keep their working folders."""

from msgflow.session import checkpoint_root, new_work_dir


def test_work_dirs_live_below_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b
    assert a.startswith(f"{root}/msgflow/job/") and b.startswith(f"{root}/msgflow/job/")
