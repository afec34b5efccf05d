"""Jobs that store tables can be re-run, or resumed after a stop, without
duplicate or missing rows."""

import os

from kith.plans import changes, text_reports
from kith.streaming import friend_changes
from tests.helpers import spark_rows


def test_new_input_gives_a_new_version(spark, sf001, tmp_path):
    """Half of the log first, then all of it, in the same folders: the same rows as a fresh run."""
    tables_dir, root = str(tmp_path / "in"), str(tmp_path / "out")
    spark.read.parquet(f"{sf001}/friend_lists.parquet").where("user_id % 3 = 0").write.parquet(f"{tables_dir}/friend_lists.parquet")
    log = spark.read.parquet(f"{sf001}/friend_changes.parquet").where("user_id % 3 = 0")
    lines = spark.read.parquet(f"{sf001}/friend_list_lines.parquet")
    jobs = [(changes.apply_friend_changes, "root"), (changes.incremental_common_friends, "root"),
            (friend_changes.stream_friend_lists, "root"), (text_reports.ingest_friend_lists, "target")]
    for half in (0, 1):
        log.where(f"change_id % 2 = {half}").write.mode("append").parquet(f"{tables_dir}/friend_changes.parquet")
        lines.where(f"line_id % 2 = {half}").write.mode("append").parquet(f"{tables_dir}/friend_list_lines.parquet")
        kept = [spark_rows(job(spark, tables_dir, **{name: f"{root}/{job.__name__}"})) for job, name in jobs]
    for rows, (job, name) in zip(kept, jobs, strict=True):
        assert rows == spark_rows(job(spark, tables_dir)), job.__name__
        assert rows == spark_rows(job(spark, tables_dir, **{name: f"{root}/{job.__name__}"})), job.__name__
