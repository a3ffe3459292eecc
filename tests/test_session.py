"""The shared folder for written tables comes from the session's checkpoint setting."""

from __future__ import annotations

from storepulse.session import DEFAULT_CONF, run_folder, shared_dir


def test_shared_dir_follows_the_checkpoint_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert shared_dir(spark) == configured.rstrip("/")
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(shared_dir(spark) + "/storepulse/job/")


def test_defaults_keep_the_ui_off_and_times_zone_free(spark):
    assert DEFAULT_CONF["spark.ui.enabled"] == "false"
    assert DEFAULT_CONF["spark.sql.session.timeZone"] == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
