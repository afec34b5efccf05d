"""Deal documents into shards that are balanced in bytes, words and rows at once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.functions.ranking import global_rank
from kith.session import ensure_checkpoint_dir
from kith.sources.tables import read_table

SHARDS = 16
#: Small groups travel in this many bundles for each shard.
BUNDLES = 256
#: A group above this part of a shard, in any measure, is placed by itself. Groups that fit in no shard are split into pieces of this size.
HEAVY = 1 / 64
#: The first one decides what fits in a shard.
_MEASURES = ("bytes", "words", "rows")


def pack(units: np.ndarray, shards: int, total: np.ndarray, overrun: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The shard of each unit (a row of measures), and whether the unit fitted there. ``total`` has the sums of all units.

    Units are placed largest first, each where the dot product of its measures with
    the room left is highest, among the shards with room for it in all measures if there
    are any. If not, it goes where it overruns least, but in the first measure not at all.
    One that fits nowhere goes where most of the first measure is left; without ``overrun``
    it takes no room.
    """
    need = units / np.where(total > 0, total, 1) * shards  # 1: all that one shard should hold
    room, out, fitted = np.ones((shards, units.shape[1])), np.zeros(len(units), dtype=int), np.ones(len(units), dtype=bool)
    for i in np.lexsort((np.arange(len(units)), -need.sum(axis=1), -need.max(axis=1))):
        left = room - need[i]
        fits, first_fits = (left >= 0).all(axis=1), left[:, 0] >= 0
        if fits.any():
            out[i] = np.argmax(np.where(fits, room @ need[i], -np.inf))
        else:
            fitted[i] = first_fits.any()
            out[i] = np.argmax(np.where(first_fits, left.min(axis=1), -np.inf) if fitted[i] else left[:, 0])
        if fitted[i] or overrun:
            room[out[i]] -= need[i]
    return out, fitted


def _pieces(groups: np.ndarray, shards: int, total: np.ndarray) -> np.ndarray:
    """How many pieces each large group is split into: one if some shard has room for all of it."""
    part = (groups / np.where(total > 0, total, 1) * shards).max(axis=1, initial=0)
    return np.where(pack(groups, shards, total, overrun=False)[1], 1, np.ceil(part / HEAVY)).astype(int)


def deal(docs: DataFrame, shards: int = SHARDS, keep: list[str] | None = None) -> DataFrame:
    """Give every row of ``docs`` a shard from 0 on, and a slot there from 0 on.

    Returns the columns ``keep`` (all by default) of ``docs`` in a struct ``row``, and
    ``size`` (UTF-8 bytes of the text plus one), ``text_crc32``, ``shard, slot``.

    Documents with equal texts stay together, unless their bytes fit in no shard. Large
    groups are placed one by one and the others in bundles, so the number of units to place
    depends on the number of shards alone, not on the corpus. Null texts have no bytes and are equal to empty ones. Equal rows are
    dealt each. An empty table gives no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        F.struct(*(keep or docs.columns)).alias("row"), F.col("doc_id").alias("_id"), F.crc32(text).alias("text_crc32"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        F.md5(text).alias("group")).checkpoint()
    sums = [F.sum("size").alias("bytes"), F.sum("words").alias("words"), F.count("*").alias("rows")]
    totals = sized.agg(*sums).first()
    shard_holds = {m: max(totals[m] or 0, 1) / shards for m in _MEASURES}
    part = F.greatest(*(F.col(m) / shard_holds[m] for m in _MEASURES))
    # At most shards / HEAVY groups can pass for each measure.
    large = sized.groupBy("group").agg(*sums).where(part > HEAVY).orderBy("group").toPandas()
    total = np.array([totals[m] or 0 for m in _MEASURES], dtype=float)
    pieces = _pieces(large[list(_MEASURES)].to_numpy(float), shards, total)
    heavy = spark.createDataFrame(list(zip(large["group"].tolist(), pieces.tolist(), strict=True)), "group string, pieces int")
    unit = F.when(F.col("pieces").isNull(), F.pmod(F.xxhash64("group"), F.lit(shards * BUNDLES)).cast("string")).otherwise(
        F.concat_ws(" ", "group", F.pmod(F.xxhash64("_id"), "pieces")))
    grouped = sized.join(F.broadcast(heavy), "group", "left").withColumn("unit", unit).drop("pieces")
    units = grouped.groupBy("unit").agg(*sums).orderBy("unit").toPandas()
    places, _ = pack(units[list(_MEASURES)].to_numpy(float), shards, total)
    placed = spark.createDataFrame(list(zip(units["unit"].tolist(), places.tolist(), strict=True)), "unit string, shard int")
    rows = np.bincount(places, weights=units["rows"].to_numpy(float), minlength=shards).astype(int)
    before = F.array(*(F.lit(int(n)).cast("long") for n in np.cumsum(rows) - rows))
    ranked = global_rank(grouped.join(F.broadcast(placed), "unit").select("row", "_id", "text_crc32", "size", "shard"),
                         [F.col("shard"), F.col("_id"), F.col("text_crc32")], "_rank")
    return ranked.select("row", "size", "text_crc32", "shard", (F.col("_rank") - 1 - F.get(before, F.col("shard"))).alias("slot"))


def into_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with the columns ``shard`` and ``slot``, which replace columns of these names."""
    dealt = deal(docs, shards, [c for c in docs.columns if c.lower() not in ("shard", "slot")])
    return dealt.select("row.*", "shard", "slot")


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' places in shards of nearly equal bytes."""
    return deal(read_table(spark, tables_dir, "documents"), keep=["doc_id"]).select(
        "row.doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
