"""Job tables and checkpoints go under the folder the session names for checkpoints."""

from __future__ import annotations

from edrlens import workspace


def test_run_folders_live_under_the_checkpoint_folder(spark):
    base = spark.conf.get("spark.checkpoint.dir")
    first = workspace.new_run_dir(spark, "job")
    second = workspace.new_run_dir(spark, "job")
    assert first.startswith(base.rstrip("/") + "/") and second.startswith(base.rstrip("/") + "/")
    assert first != second


def test_run_database_is_stored_in_a_fresh_run_folder(spark):
    db = workspace.run_database(spark, "Some Job")
    location = spark.sql(f"DESCRIBE DATABASE {db}").where("info_name = 'Location'").first().info_value
    assert workspace.shared_dir(spark).split(":")[-1] in location
    assert db.startswith("edrlens_some_job_")
