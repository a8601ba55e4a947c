"""The work folder follows the session's checkpoint setting."""

from __future__ import annotations

from yuholake.session import ensure_checkpoint_dir, new_work_dir, work_root


def test_work_root_uses_the_configured_checkpoint_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert work_root(spark) == configured.rstrip("/") + "/yuholake"
    assert ensure_checkpoint_dir(spark)
    first, second = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert first != second and first.startswith(work_root(spark))


def test_only_one_process_may_use_a_local_folder():
    from yuholake.session import on_one_machine

    assert [on_one_machine(m) for m in ("local", "local[8]", "local-cluster[3,2,1024]", "yarn", "spark://host:7077")] \
        == [True, True, False, False, False]
