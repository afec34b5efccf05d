"""Draw documents so that the sample resembles a target corpus: importance resampling on hashed n-grams.

After Xie, Santurkar, Ma and Liang, "Data Selection for Language Models via Importance
Resampling" (NeurIPS 2023). A document's weight says how much likelier its words and word
pairs are in the target than in all documents. Adding Gumbel noise and taking the highest
scores draws without replacement in proportion to the weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.functions.ranking import global_rank
from kith.llm.words import Words, slices
from kith.session import ensure_checkpoint_dir
from kith.sources.tables import read_table

BUCKETS = 10_000
#: Share of the documents to draw, and words that a document needs to be drawn.
SHARE, MIN_WORDS = 0.25, 20
SEED = 7
#: Values that one count job tries in the search for the cutoff: as many as four halvings.
PROBES = 16
#: Bytes that part words: ASCII other than digits and letters.
_APART = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Checksum steps for each byte (CRC-32, polynomial 0xEDB88320).
_STEP = reduce(lambda t, _: np.where(t & 1, (t >> 1) ^ 0xEDB88320, t >> 1), range(8), np.arange(256)).astype(np.uint32)
_ONES = np.uint32(0xFFFFFFFF)
#: Longer words are hashed one by one.
_LONG = 64


def _checksums(words: Words, data: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of each word of lower-case ``data``, carried on from the checksum ``before`` it."""
    size = words.end - words.start
    order = np.argsort(-size, kind="stable")
    long = int((size > _LONG).sum())
    out = before ^ _ONES
    state, start = out[order], words.start[order]
    longer = len(order) - np.searchsorted(size[order][::-1], np.arange(_LONG), side="right")  # words with more than k bytes
    for k in range(_LONG):
        n = longer[k]
        if n <= long:
            break
        state[long:n] = _STEP[(state[long:n] ^ data[start[long:n] + k]) & 255] ^ (state[long:n] >> np.uint32(8))
    out[order] = state
    out ^= _ONES
    for i in order[:long]:
        out[i] = zlib.crc32(data[words.start[i]:words.end[i]].tobytes(), int(before[i]))
    return out


def _buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of each feature: every word, and every two neighbours with a space between them."""
    if not len(words.start):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    data = _LOWER[words.data]
    one = _checksums(words, data, np.zeros(len(words.start), dtype=np.uint32))
    spaced = one ^ _ONES
    spaced = _STEP[(spaced ^ np.uint32(32)) & 255] ^ (spaced >> np.uint32(8)) ^ _ONES
    two = _checksums(words, data, np.roll(spaced, 1))
    pair = np.flatnonzero(words.row[1:] == words.row[:-1]) + 1
    return np.concatenate((one, two[pair])).astype(np.int64) % BUCKETS, np.concatenate((words.row, words.row[pair]))


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, dtype=np.int64)
    for _, words in slices(batches, apart=_APART):
        total += np.bincount(_buckets(words)[0], minlength=BUCKETS)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``text`` fall in each bucket. The driver gets one number a bucket."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in texts.select("text").mapInArrow(_count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def _gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousandth log of how much likelier each bucket is in the target."""
    s_total, t_total = (float(c.sum() + BUCKETS) for c in (source, target))
    return np.array([math.floor(1000 * math.log((t + 1) * s_total / ((s + 1) * t_total))) for s, t in zip(source.tolist(), target.tolist(), strict=True)])


def _weigh(gains: np.ndarray) -> Callable:
    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in slices(batches, apart=_APART):
            bucket, row = _buckets(words)
            n = np.bincount(row, minlength=len(part))
            total = np.bincount(row, weights=gains[bucket], minlength=len(part)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(words.first)), pa.array(n), pa.array(total // np.maximum(n, 1))],
                names=["doc_id", "n_words", "n_features", "weight"])

    return weigh


def first_of(rows: DataFrame, keys: list[str], count: int) -> Column:
    """A condition that holds for exactly the ``count`` first rows in the order of integer ``keys``.

    ``rows`` should be stored, as it is counted many times: each job narrows down the value
    of a key at which the count is reached. Rows tied there are told apart by the next key;
    the last one must be unique.
    """
    before, tied = F.lit(False), F.lit(True)
    if count <= 0:
        return before
    for key in keys:
        low, high = rows.where(tied).agg(F.min(key), F.max(key)).first()
        while low < high:
            tries = sorted({low + (high - low) * k // PROBES for k in range(PROBES)})
            upto = rows.where(tied).agg(*(F.count_if(F.col(key) <= F.lit(t)) for t in tries)).first()
            low, high = next(((tries[k - 1] + 1 if k else low, t) for k, t in enumerate(tries) if upto[k] >= count), (tries[-1] + 1, high))
        below, at = rows.where(tied).agg(F.count_if(F.col(key) < F.lit(low)), F.count_if(F.col(key) == F.lit(low))).first()
        before, tied, count = before | tied & (F.col(key) < F.lit(low)), tied & (F.col(key) == F.lit(low)), count - below
        if at == count:
            break
    return before | tied


def resample(docs: DataFrame, target: DataFrame, share: float = SHARE, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Weigh every document of ``docs`` (``doc_id, text``) against the texts of ``target`` (``text``) and draw a share.

    Returns ``doc_id, n_features, weight, score, rank``. Words are runs of letters and digits,
    without regard to the case of A-Z; any character beyond ASCII counts as a letter. Features
    are the words and pairs of neighbours. Of the documents with at least ``min_words`` words,
    the share with the highest scores is drawn and ranked from 1 on, ties by ``doc_id``;
    ``rank`` is null for all others. The same seed gives the same draw.

    ``doc_id`` is an integer; a null one comes after all others. Null and empty texts have no
    features, weigh 0 and are not drawn. Equal rows are drawn each. Other columns are ignored.
    An empty table gives no rows; with an empty target, all buckets count as equally likely there.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    gains = _gains(bucket_counts(docs), bucket_counts(target))
    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", "text").mapInArrow(_weigh(gains), f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = (weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
              .withColumns({"_less": -F.col("score"), "_id": F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)),
                            "_row": F.monotonically_increasing_id()}).checkpoint())
    fit = scored.where(F.col("n_words") >= min_words)
    keys = ["_less", "_id", "_row"]
    drawn = (F.col("n_words") >= min_words) & first_of(fit, keys, math.floor(share * fit.count()))
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = global_rank(scored.where(drawn), [F.col(k) for k in keys]).select(*columns, "rank")
    return ranked.unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))


def drawn_documents(docs: DataFrame, target: DataFrame, share: float = SHARE, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` that :func:`resample` draws. If rows share a ``doc_id``, all of them stay with the drawn one."""
    ids = resample(docs, target, share, min_words, seed).where("rank is not null").select(F.col("doc_id").alias("_drawn"))
    return docs.join(ids, docs.doc_id.eqNullSafe(ids._drawn), "left_semi")


def target_sampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' weights, and the draw that is nearest to the benchmark's texts."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
