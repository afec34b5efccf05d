"""Mix the sources of a corpus to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.functions.ranking import global_rank
from kith.llm.ranges import running_total
from kith.session import ensure_checkpoint_dir
from kith.sources.tables import read_table

#: Most times that one document may be used.
MAX_REPEATS = 3
#: Decides the order of each source's documents.
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words wanted of each source: ``source, place, source_size, before, target``.

    ``sizes`` has ``source`` and ``size``. Sources in code-point order, null last,
    weigh 1, 2, 3, 1, 2, 3 and so on, and share the corpus's words by weight. No
    source gives more than ``max_repeats`` times what it has; the rest is shared
    again by weight. ``before`` is the number of words of all earlier sources.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = global_rank(totals, [F.col("source").isNull(), F.col("source")], "place")
    placed = (running_total(ranked, ["place"], "source_size", "_upto")
              .withColumn("before", F.col("_upto") - F.col("source_size"))
              .withColumn("weight", (F.col("place") - 1) % 3 + 1)
              .drop("_upto").checkpoint())
    cap = F.col("source_size") * max_repeats
    total, weights = placed.agg(F.sum("source_size"), F.sum("weight")).first()
    level = (total or 0) / (weights or 1)
    while True:  # the level only rises, and each round but the last caps another source
        full = cap <= F.col("weight") * level
        capped, weights = placed.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (total - (capped or 0)) / weights if weights else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return placed.withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.lit(float(level)))).drop("weight")


def _key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def mix_sources(docs: DataFrame, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """How much of each document the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns a row per input row: ``doc_id, size, source_size, target, taken,
    source, shuffled`` (its place in the order). Sizes count words. Each source's documents queue in a shuffled order,
    up to ``max_repeats`` times over. A place in the queue has a virtual finish
    time: the source's words so far, divided by its target. All queues are sorted
    together by that time and cut where the corpus's total number of words is
    reached, so that every source stops near its target.

    Null and empty texts have size 0 and are never taken. A null source is a source
    of its own. Equal rows are separate documents. An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        _key(seed).alias("shuffled")).checkpoint()
    sources = source_targets(sizes, max_repeats)
    known = sizes.join(sources, sizes.source.eqNullSafe(sources.source)).drop(sources.source)
    queued = (running_total(known, ["place", "shuffled", "doc_id"], "size", "_upto")
              .withColumn("upto", F.col("_upto") - F.col("before")).drop("_upto", "before").checkpoint())

    def words_by(turn: Column) -> Column:
        return turn * F.col("source_size") + F.col("upto")

    turns = (queued.where("size > 0").select("*", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("turn"))
             .where(words_by(F.col("turn")) - F.col("size") < F.col("target"))
             .select("size", "place", (words_by(F.col("turn")) / F.col("target")).alias("finish")))
    budget = sizes.agg(F.sum("size")).first()[0] or 0
    last = (running_total(turns, ["finish", "place"], "size", "spent").where(F.col("spent") <= budget)
            .agg(F.max(F.struct("finish", "place"))).first()[0])
    taken = F.lit(0)
    for turn in range(max_repeats if last else 0):
        finish = words_by(F.lit(turn)) / F.col("target")
        taken += F.when((finish < last.finish) | ((finish == last.finish) & (F.col("place") <= last.place)), 1).otherwise(0)
    return queued.select("doc_id", "size", "source_size", "target",
                         F.when(F.col("size") > 0, taken * F.col("size")).otherwise(0).cast("long").alias("taken"), "source", "shuffled")


def mixed(docs: DataFrame, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them. Equal rows are taken equally often."""
    times = (mix_sources(docs, max_repeats, seed).where("taken > 0").groupBy("shuffled", F.col("source").alias("_source"))
             .agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("_times")))
    rows = docs.select(F.struct("*").alias("_row"), F.col("source").alias("_from"), _key(seed).alias("_key"))
    return (rows.join(times, (F.col("_key") == F.col("shuffled")) & F.col("_from").eqNullSafe(F.col("_source")))
            .select("_row", F.explode(F.sequence(F.lit(1), "_times"))).select("_row.*"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
