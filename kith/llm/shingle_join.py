"""Near-duplicate documents: a Jaccard self-join on word shingles by chosen paths.

The method follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set
Similarity Join" (ICDE 2018). Every set is split into buckets by a sampled
MinHash token, large buckets are split again by a further token, and small
buckets are compared by brute force. Independent runs are repeated until a
similar pair has met with the wanted probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.llm.components import components
from kith.llm.words import find_words, mix, runs, signed, slices
from kith.session import ensure_checkpoint_dir
from kith.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999
#: MinHash tokens of a set; comparisons in buckets use one byte of each.
TOKENS = 128
#: Largest bucket that is compared by brute force, and most splits before all of a bucket is linked.
BUCKET = 500
DEPTH = 6
#: Agreement of two sketches from which on a pair goes to the exact comparison.
LOOSE = 0.12
#: Bytes of text, and texts, that one group of the exact comparison holds of each side.
BLOCK_BYTES, BLOCK_TEXTS = 4 << 20, 500


def _shingles(words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles and how many come before each row; a shorter text is one shingle."""
    h, at = runs(words, SHINGLE)
    row = words.row[at]
    n = np.diff(words.first)
    short = np.flatnonzero((n > 0) & (n < SHINGLE))
    if len(short):
        whole = np.array([mix(np.bitwise_xor.reduce(
            words.hash[words.first[r]:words.first[r + 1]] * np.arange(3, 3 + 2 * n[r], 2, dtype=np.uint64),
            keepdims=True))[0] for r in short], dtype=np.uint64)
        order = np.argsort(np.concatenate((row, short)), kind="stable")
        h, row = np.concatenate((h, whole))[order], np.concatenate((row, short))[order]
    return h, np.searchsorted(row, np.arange(len(n) + 1))


def _sign(run_count: int, seed: int = 5):
    """Arrow function: a sketch of each text, and its bucket at every depth of every run."""
    rng = np.random.default_rng(seed)
    odd, add = (rng.integers(0, 1 << 32, TOKENS, dtype=np.uint32) for _ in range(2))
    odd |= np.uint32(1)
    token = rng.permuted(np.tile(np.arange(TOKENS), (run_count, 1)), axis=1)[:, :DEPTH]

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in slices(batches):
            h, first = _shingles(words)
            small = (h >> np.uint64(32)).astype(np.uint32)
            has = np.flatnonzero(np.diff(first))
            least = np.empty((len(has), TOKENS), dtype=np.uint32)
            for k, r in enumerate(has):
                own = small[first[r]:first[r + 1]]
                best = None
                for at in range(0, len(own), 2048):
                    some = (own[at:at + 2048, None] * odd + add).min(axis=0)
                    best = some if best is None else np.minimum(best, some)
                least[k] = best
            path = np.broadcast_to(mix(np.arange(1, run_count + 1, dtype=np.uint64)), (len(has), run_count))
            paths = []
            for depth in range(DEPTH):
                path = mix(path * np.uint64(0x9E3779B97F4A7C15) + least[:, token[:, depth]])
                paths.append(path)
            flat = np.stack(paths, axis=2).reshape(-1)  # document, run, depth
            sketch = (least >> np.uint32(7)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                part.column(part.schema.get_field_index("text_key")).take(pa.array(has)),
                pa.array([s.tobytes() for s in sketch], type=pa.binary()),
                pa.FixedSizeListArray.from_arrays(signed(flat), run_count * DEPTH).cast(pa.list_(pa.int64()))],
                names=["text_key", "sketch", "paths"])

    return sign


class _Groups:
    """Union-find over the rows of one small block."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = self.up[self.up[i]]
            i = self.up[i]
        return i

    def join(self, i: int, others: np.ndarray) -> None:
        for j in others.tolist():
            a, b = self.root(i), self.root(j)
            self.up[max(a, b)] = min(a, b)


def _compare_bucket(similarity: float):
    def compare(table: pa.Table) -> pa.Table:
        keys = table.column("text_key").to_pylist()
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.uint8).reshape(len(keys), -1)
        groups = _Groups(len(keys))
        for i in range(len(keys) - 1):
            alike = (sketches[i + 1:] == sketches[i]).mean(axis=1) >= similarity - LOOSE
            groups.join(i, np.flatnonzero(alike) + i + 1)
        linked = [(keys[groups.root(i)], keys[i]) for i in range(len(keys)) if groups.root(i) != i]
        return pa.table({"a": pa.array([a for a, _ in linked], pa.binary()), "b": pa.array([b for _, b in linked], pa.binary())})

    return compare


def _compare_exactly(similarity: float):
    """Arrow group function: links of each text to the other texts of its block, by exact Jaccard.

    A block holds one or two parts of a group; with two, only pairs across them count.
    """
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        keys, side = table.column("text_key").to_pylist(), table.column("part").to_numpy()
        texts = table.column("text")
        h, first = _shingles(find_words(texts.chunk(0) if texts.num_chunks else pa.array([], pa.string())))
        sets = [np.unique(h[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
        size = np.array([len(s) for s in sets])
        ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
        starts = np.concatenate(([0], np.cumsum(size)))
        two, links, groups = len(np.unique(side)) > 1, np.zeros(len(keys), dtype=np.int64), _Groups(len(keys))
        mark = np.zeros(int(ids.max()) + 1, dtype=np.int32)
        for i in range(len(keys) - 1):
            mine = ids[starts[i]:starts[i + 1]]
            mark[mine] = 1
            shared = np.add.reduceat(mark[ids[starts[i + 1]:]], starts[i + 1:-1] - starts[i + 1])
            mark[mine] = 0
            alike = shared >= similarity * (size[i] + size[i + 1:] - shared) - 1e-9
            if two:
                alike &= side[i + 1:] != side[i]
            others = np.flatnonzero(alike) + i + 1
            links[i] += len(others)
            links[others] += 1
            groups.join(i, others)
        return pa.table({"a": pa.array(keys, pa.binary()), "b": pa.array([keys[groups.root(i)] for i in range(len(keys))], pa.binary()),
                         "links": pa.array(links)})

    return compare


def _text_key(text: Column | str) -> Column:
    return F.unhex(F.md5(text))


def linked_texts(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``text_key, component, n_links`` for each text with a near-duplicate of another wording.

    ``text_key`` is the MD5 of the text. ``n_links`` counts the different texts whose
    shingle sets have at least the wanted Jaccard similarity, computed exactly.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    # The chance to meet in one run for a pair that is split three times. Most pairs are split once. In
    # very large families some are split up to DEPTH times; these mostly meet through other members.
    run_count = max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity ** 3)))
    texts = docs.select(_text_key("text").alias("text_key"), "text").where("text_key is not null")
    signed_texts = (texts.mapInArrow(_sign(run_count), "text_key binary, sketch binary, paths array<bigint>")
                    .dropDuplicates(["text_key"]).checkpoint())
    open_sets = signed_texts.select("text_key", F.explode(F.sequence(F.lit(0), F.lit(run_count - 1))).alias("run"), "paths").select(
        "text_key", F.slice("paths", F.col("run") * DEPTH + 1, DEPTH).alias("paths"))
    loose = None
    for depth in range(DEPTH):
        split = open_sets.withColumn("bucket", F.get("paths", F.lit(depth)))
        sizes = split.groupBy("bucket").count().where("count > 1").checkpoint()  # stored, so that the join can split a large bucket
        met = split.join(sizes, "bucket").checkpoint()
        small = (met.where(F.col("count") <= BUCKET).select("text_key", "bucket")
                 .join(signed_texts.select("text_key", "sketch"), "text_key")
                 .groupBy("bucket").applyInArrow(_compare_bucket(similarity), "a binary, b binary"))
        loose = small if loose is None else loose.union(small)
        open_sets = met.where(F.col("count") > BUCKET).select("text_key", "paths")
        if open_sets.isEmpty():
            break
    else:  # what no token has split is alike; the exact comparison below sees all of it
        split = open_sets.withColumn("bucket", F.get("paths", F.lit(DEPTH - 1)))
        centre = split.groupBy("bucket").agg(F.min("text_key").alias("a"))
        loose = loose.union(split.join(centre, "bucket").select("a", F.col("text_key").alias("b")))
    groups = components(loose)
    # Copies of a text are dropped where they lie, before any of them are moved.
    members = (texts.dropDuplicates(["text_key"]).join(groups.withColumnRenamed("node", "text_key"), "text_key")
               .select("text_key", "component", "text").checkpoint())
    parts = members.groupBy("component").agg(F.greatest(
        F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES), F.ceil(F.count("*") / BLOCK_TEXTS)).cast("int").alias("parts")).checkpoint()
    dealt = (members.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("text_key"), "parts").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}))
    # Dealt by all three columns: the join would leave all blocks of a component in one task.
    block = ["component", "low", "high"]
    found = (dealt.repartition(*block).groupBy(*block)
             .applyInArrow(_compare_exactly(similarity), "a binary, b binary, links bigint").checkpoint())
    return (components(found.where("a != b")).withColumnRenamed("node", "text_key")
            .join(found.groupBy(F.col("a").alias("text_key")).agg(F.sum("links").alias("n_links")), "text_key"))


def classes(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """The near-duplicate class of every document: ``doc_id, class_id, n_links, n_copies``.

    A class joins texts that are linked directly or through others. ``class_id`` is
    the least ``doc_id`` in it. ``n_links`` counts the different texts that are
    similar to the document's own, ``n_copies`` the documents with exactly its text.
    Texts of fewer than five words count as a single shingle. A null text, or one
    without words, is like no other: its class is its own ``doc_id``. Equal rows are
    copies. Other columns are ignored; an empty table gives no rows.
    """
    has_words = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    keyed = docs.select("doc_id", F.when(has_words, _text_key("text")).alias("text_key"))
    linked = linked_texts(docs.where(has_words), similarity, recall)
    copies = keyed.where("text_key is not null").groupBy("text_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n_copies"))
    texts = copies.join(linked, "text_key", "left").withColumn("component", F.coalesce("component", "text_key"))
    named = texts.groupBy("component").agg(F.min("first").alias("class_id"))
    described = texts.join(named, "component").checkpoint()  # stored, so that the join can split the copies of one text
    return (keyed.join(described, "text_key", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies")))


def keep_one(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: one document of each class stays.

    It is the one with the least ``doc_id``, or with none if all are null. Rows without words all stay.
    """
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"),
                       F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), _text_key("text")).alias("text_key"))
    linked = linked_texts(docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")), similarity, recall)
    place = F.struct(F.col("_id").isNull().alias("unnamed"), "_id")
    first = rows.where("text_key is not null").groupBy("text_key").agg(F.min(place).alias("first"))
    texts = first.join(linked, "text_key", "left").withColumn("component", F.coalesce("component", "text_key"))
    kept = texts.groupBy("component").agg(F.min(F.struct("first", "text_key")).alias("kept")).select(
        F.col("kept.text_key").alias("text_key"), F.to_json(F.col("kept.first")).alias("_at"))
    # Joined by document too, so that the copies of one text are spread over tasks.
    placed = rows.where("text_key is not null").withColumn("_at", F.to_json(place))
    return (placed.join(kept, ["text_key", "_at"], "left_semi").dropDuplicates(["text_key"])
            .select("_row.*").unionByName(rows.where("text_key is null").select("_row.*")))


def shingle_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return classes(read_table(spark, tables_dir, "documents"))
