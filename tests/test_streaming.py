"""Streaming jobs over several micro-batches, and after a restart, give the
same rows as the batch jobs over the whole change log."""

import tempfile

import pytest
from pyspark.sql import functions as F

from kith.operators import changes
from kith.sources import tables
from kith.streaming import friend_changes as streaming
from tests.helpers import assert_same, spark_rows


@pytest.fixture(scope="module")
def split_log(spark, odd):
    """The odd change log as four files in arrival order, one per micro-batch."""
    folder = tempfile.mkdtemp(prefix="kith-stream-src-")
    log = tables.friend_changes(spark, odd)
    ordered = log.withColumn("_t", F.unix_micros("received_at"))
    cuts = ordered.approxQuantile("_t", [0.25, 0.5, 0.75], 0.0)
    edges = [None, *cuts, None]
    for i in range(4):
        part = ordered
        if edges[i] is not None:
            part = part.where(F.col("_t") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("_t") <= edges[i + 1])
        part.drop("_t").coalesce(1).write.parquet(f"{folder}/friend_changes.parquet/part{i}")
    return folder


def _source(spark, folder):
    return (spark.readStream.schema(streaming.CHANGE_SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(f"{folder}/friend_changes.parquet"))


@pytest.mark.parametrize("job", [streaming.stream_friend_lists, streaming.stream_follow_counts])
def test_batches_keep_no_state_and_small_files_share_one(spark, odd, tmp_path, job):
    """The cost of a batch must not grow with the changes before it, nor the number of batches with that of files."""
    tables.friend_lists(spark, odd).write.parquet(f"{tmp_path}/in/friend_lists.parquet")
    tables.friend_changes(spark, odd).repartition(5).write.parquet(f"{tmp_path}/in/friend_changes.parquet")
    job(spark, f"{tmp_path}/in", root=f"{tmp_path}/out")
    batches = [p.name for p in tmp_path.glob("out/*/commits/*") if p.name.isdigit()]
    assert len(batches) == 1 and not list(tmp_path.glob("out/*/state"))
    assert not (tmp_path / "out/seen_ids").exists()


def test_follow_counts_over_batches(spark, odd, split_log):
    root = tempfile.mkdtemp(prefix="kith-stream-out-")
    got = streaming.stream_follow_counts(spark, odd, root=f"{root}/job",
                                         source=_source(spark, split_log))
    want = changes.follow_counts(tables.friend_changes(spark, odd))
    assert_same(spark_rows(got), spark_rows(want), "follow counts")
    again = streaming.stream_follow_counts(spark, odd, root=f"{root}/job",
                                           source=_source(spark, split_log))
    assert_same(spark_rows(again), spark_rows(want), "after restart")


def test_friend_lists_over_batches(spark, odd, split_log):
    root = tempfile.mkdtemp(prefix="kith-stream-out-")
    got = streaming.stream_friend_lists(spark, odd, root=f"{root}/job",
                                        source=_source(spark, split_log))
    want = changes.apply_friend_changes(tables.friend_lists(spark, odd),
                                        tables.friend_changes(spark, odd))
    assert_same(spark_rows(got), spark_rows(want), "lists")
    again = streaming.stream_friend_lists(spark, odd, root=f"{root}/job",
                                          source=_source(spark, split_log))
    assert_same(spark_rows(again), spark_rows(want), "after restart")
