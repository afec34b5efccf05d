"""Streaming jobs over the friendship change log.

The change log is read with Structured Streaming's file source, in storage
(arrival) order, with progress kept in a checkpoint folder. Each micro-batch
is handled in ``foreachBatch`` and committed once under ``batch-<id>``
(see :mod:`kith.sources.committed`): a batch replayed after a restart finds
its output already committed and does nothing, so no change is lost or
applied twice.

* ``stream_friend_lists`` stores the counted changes of each batch. The winner of
  each ``(user_id, friend_id)`` (latest ``changed_at``, then ``change_id``) is the
  same in whatever order changes arrive, so it is found once, when they are merged
  into the lists. No state is kept between batches, and late rows are never dropped.
* ``stream_follow_counts`` judges each row against the watermark at its
  arrival: the largest event time of everything that arrived strictly
  before it, minus one hour. The running maximum is carried from batch to
  batch as a one-row table; within a batch it is a distributed prefix
  maximum. Each batch stores the first copy of its changes. A change is counted
  once, by its first copy in the earliest batch, unless that copy is late.

The work of a batch depends on its own rows only, not on how many came before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.functions.ranking import max_before
from kith.functions.scalars import with_scalars
from kith.operators import changes
from kith.session import ensure_checkpoint_dir, scratch_path
from kith.sources import tables
from kith.sources.committed import committed_attempt, committed_children, stored, write_once

CHANGE_SCHEMA = ("change_id bigint, user_id bigint, friend_id bigint, action string, "
                 "changed_at timestamp, received_at timestamp, device string")
#: Bytes of the files that one micro-batch reads: a batch costs seconds, however small it is.
BATCH_SIZE = 512 << 20


def change_stream(spark: SparkSession, tables_dir: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """The change log as a stream, with files of about ``batch_size`` bytes in all per micro-batch.

    The table may be one file or a folder of files; a glob makes the file
    source accept either.
    """
    path = tables.table_path(tables_dir, tables.FRIEND_CHANGES)
    pattern = path[:-1] + "[" + path[-1] + "]"
    return (spark.readStream.schema(CHANGE_SCHEMA)
            .option("maxBytesPerTrigger", batch_size)
            .parquet(pattern))


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_friend_lists(spark: SparkSession, tables_dir: str, root: str | None = None,
                        source: DataFrame | None = None) -> DataFrame:
    """Apply the change stream to the snapshot lists; returns the current lists."""
    ensure_checkpoint_dir(spark)
    out = root.rstrip("/") if root else scratch_path(spark, "stream_friend_lists")
    stream = source if source is not None else change_stream(spark, tables_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counted = changes.counted_changes(batch).select("user_id", "friend_id", "action", "changed_at", "change_id")
        write_once(counted, f"{out}/changes/batch-{batch_id:012d}")

    _run(stream, handle, f"{out}/progress")
    parts = committed_children(spark, f"{out}/changes")
    lists = tables.friend_lists(spark, tables_dir)
    if parts:
        latest = changes.winning_changes(spark.read.parquet(*parts))
        merged = changes.apply_winners(lists, latest)
    else:
        merged = lists.select("user_id", F.coalesce("friends", F.array().cast("array<bigint>"))
                              .alias("friends"))
    # a version for each set of processed batches, so that new changes show
    return stored(merged, f"{out}/friend_lists", lists, *parts)


def stream_follow_counts(spark: SparkSession, tables_dir: str, root: str | None = None,
                         source: DataFrame | None = None,
                         delay: dt.timedelta = changes.LATE_AFTER) -> DataFrame:
    """Hourly adds and removes per listed user from the change stream."""
    ensure_checkpoint_dir(spark)
    out = root.rstrip("/") if root else scratch_path(spark, "stream_follow_counts")
    stream = source if source is not None else change_stream(spark, tables_dir)
    delay_sql = F.expr(f"INTERVAL {int(delay.total_seconds())} SECONDS")

    def handle(batch: DataFrame, batch_id: int) -> None:
        water = out + "/high_water/batch-{:012d}"
        known = committed_attempt(spark, water.format(batch_id - 1))
        before = (spark.read.parquet(known) if known else spark.range(1).select(F.lit(None).cast("timestamp").alias("high_water"))
                  ).select(F.col("high_water").alias("carried"))
        rows = batch.select("change_id", "friend_id", "action", "changed_at", "received_at", changes.event_time().alias("event"))
        seen = with_scalars(max_before(rows, "received_at", "event", "_in_batch"), before)
        watermark = F.greatest("_in_batch", "carried") - delay_sql
        flagged = seen.withColumn("late", F.coalesce(F.col("changed_at") < watermark, F.lit(False)))
        first = _first_copies(flagged.withColumn("batch", F.lit(batch_id).cast("long")))
        write_once(first, f"{out}/first_copies/batch-{batch_id:012d}")
        highest = with_scalars(rows.agg(F.max("event").alias("own")), before)
        write_once(highest.select(F.greatest("own", "carried").alias("high_water")), water.format(batch_id))

    _run(stream, handle, f"{out}/progress")
    parts = committed_children(spark, f"{out}/first_copies")
    if not parts:
        return spark.createDataFrame([], "friend_id bigint, window_start timestamp, adds bigint, "
                                         "removes bigint, net bigint")
    return changes.hourly_counts(_first_copies(spark.read.parquet(*parts)).where(~F.col("late")))


def _first_copies(rows: DataFrame) -> DataFrame:
    """The copy of each change that arrived first: in the earliest batch, then by ``received_at``."""
    return (rows.groupBy("change_id")
            .agg(F.min_by(F.struct("batch", "received_at", "friend_id", "action", "changed_at", "late"),
                          F.struct("batch", "received_at")).alias("c"))
            .select("change_id", "c.*"))
