"""Find benchmark items inside documents, also where some words were changed.

Word windows of an item's size are embedded by the random walk of Chakraborty,
Goldenberg and Koucky ("Streaming Algorithms for Embedding and Computing Edit
Distance in the Low Distance Regime", STOC 2016), which turns few edits into few
differing positions. Windows that agree with the item on a few sampled positions
in any of many repetitions are compared by exact edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.llm.words import Words, find_words, mix, runs, slices
from kith.sources.tables import read_table

#: An item is found where at most this share of its words was inserted, deleted or replaced.
MAX_EDITS = 0.2
#: Shorter items are found only where all their words stand in order.
MIN_WORDS = 8
#: A document that has an item of fewer words is reported but not dropped, as such items occur by chance.
LEAK_WORDS = 5
#: Independent random walks, position samples taken of each, and positions in a sample.
WALKS, SAMPLES, POSITIONS = 4, 24, 2
#: Words of benchmark text that are searched for in one pass over the documents.
BLOCK_WORDS = 1_000_000
_GRAM = 3
#: Words that embeddings may take up at a time.
_CELLS = 1 << 22


class _Index(NamedTuple):
    words: Words          # of all items, one row each
    grams: np.ndarray     # sorted hashes of the three-word runs of longer items
    place: np.ndarray     # first word of each
    maybe: np.ndarray     # by the leading 20 bits of a hash: whether any gram has them
    odd: np.ndarray       # the walks' random steps
    sample: np.ndarray    # sampled positions, as shares of the embedding's length
    marks: np.ndarray     # sampled words of each item
    short: list[tuple[int, np.ndarray, np.ndarray]]  # number of words, sorted hashes of the whole items, items


def _embed(x: np.ndarray, start: np.ndarray, end: np.ndarray, size: np.ndarray, odd: np.ndarray, sample: np.ndarray) -> np.ndarray:
    steps, out = int(3 * size.max()), np.empty((len(start), WALKS, SAMPLES), dtype=np.uint32)
    every = np.arange(len(start))
    for walk in range(WALKS):
        i = start.copy()
        wrote = np.zeros((steps, len(start)), dtype=np.uint64)
        for j in range(steps):
            word = np.where(i < end, x[np.minimum(i, len(x) - 1)], np.uint64(0))
            wrote[j] = word
            i += ((word ^ odd[walk, j % 4096]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(63)).astype(np.int64)
        for k in range(SAMPLES):
            mark = np.zeros(len(start), dtype=np.uint64)
            for share in sample[walk, k]:
                mark = mix(mark + wrote[(share * 3 * size).astype(np.int64), every])
            out[:, walk, k] = mark >> np.uint64(32)
    return out.reshape(len(start), -1)


def _walk(x: np.ndarray, start: np.ndarray, end: np.ndarray, size: np.ndarray, odd: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """A hash of the words at each sample of positions in the embeddings of ``x[start:end]``, each ``3 * size`` long.

    At each step a walk writes the word it stands on; the word and the step decide
    whether it moves on. Past the end it writes zeros. Embeddings of like length are made
    together, in parts of a bounded size.
    """
    x, out = np.append(x, np.uint64(0)), np.empty((len(start), WALKS * SAMPLES), dtype=np.uint32)
    order, at = np.argsort(size, kind="stable"), 0
    while at < len(order):
        room = np.arange(1, len(order) - at + 1) * 3 * size[order[at:]]
        part = order[at:at + max(1, int(np.searchsorted(room, _CELLS, side="right")))]
        out[part] = _embed(x, start[part], end[part], size[part], odd, sample)
        at += len(part)
    return out


def _index(texts: pa.Array, seed: int = 7) -> _Index:
    words = find_words(texts)
    size = np.diff(words.first)
    grams, place = runs(words, _GRAM)
    long = size[words.row[place]] >= MIN_WORDS
    grams, place = grams[long], place[long]
    order = np.argsort(grams)
    maybe = np.zeros(1 << 20, dtype=bool)
    maybe[grams >> np.uint64(44)] = True
    rng = np.random.default_rng(seed)
    odd = rng.integers(0, 1 << 64, (WALKS, 4096), dtype=np.uint64)
    sample = rng.random((WALKS, SAMPLES, POSITIONS)) * 0.8  # the last steps write zeros
    short = []
    for n in np.unique(size[(size > 0) & (size < MIN_WORDS)]):
        h, at = runs(words, int(n))
        whole = np.flatnonzero(size[words.row[at]] == n)
        by_hash = whole[np.argsort(h[whole], kind="stable")]
        short.append((int(n), h[by_hash], words.row[at[by_hash]]))
    marks = _walk(words.hash, words.first[:-1], words.first[1:], np.where(size < MIN_WORDS, 1, size), odd, sample)
    return _Index(words, grams[order], place[order], maybe, odd, sample, marks, short)


def edits(item: np.ndarray, text: np.ndarray) -> int:
    """Least number of word edits between ``item`` and any part of ``text``."""
    row, steps = np.zeros(len(text) + 1, dtype=np.int64), np.arange(len(text) + 1)
    for i, word in enumerate(item, 1):
        new = np.minimum(row + 1, np.concatenate(([i], row[:-1] + (text != word))))
        row = np.minimum.accumulate(new - steps) + steps
    return int(row.min())


def _pairs(hashes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``hashes`` and in the sorted ``wanted`` of all equal values."""
    low, high = (np.searchsorted(wanted, hashes, side=s) for s in ("left", "right"))
    n = high - low
    hit = np.repeat(np.arange(len(hashes)), n)
    return hit, np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + low[hit]


def _search(words: Words, index: _Index) -> list[tuple[int, int, int, int]]:
    """``(row, item, edits, first word)`` for each item found in a row, at its best place."""
    found: dict[tuple[int, int], tuple[int, int]] = {}
    for n, wanted, items in index.short:
        h, at = runs(words, n)
        hit, item = _pairs(h, wanted)
        for i, s in zip(items[item].tolist(), at[hit].tolist(), strict=True):
            found.setdefault((int(words.row[s]), i), (0, s))
    grams, at = runs(words, _GRAM)
    near = np.flatnonzero(index.maybe[grams >> np.uint64(44)])
    hit, gram = _pairs(grams[near], index.grams)
    place, word = index.place[gram], at[near][hit]
    item, row = index.words.row[place], words.row[word]
    start = np.maximum(word - (place - index.words.first[item]), words.first[row])
    windows = np.unique(np.stack((row, item, start)), axis=1)
    size = np.diff(index.words.first)
    for k in range(0, windows.shape[1], 4096):
        row, item, start = windows[:, k:k + 4096]
        end = np.minimum(start + size[item], words.first[row + 1])
        marks = _walk(words.hash, start, end, size[item], index.odd, index.sample)
        alike = (marks == index.marks[item]).any(axis=1)
        for r, i, s in zip(row[alike].tolist(), item[alike].tolist(), start[alike].tolist(), strict=True):
            most = int(MAX_EDITS * size[i])
            if found.get((r, i), (1,))[0] == 0:
                continue
            a, b = max(s - most, words.first[r]), min(s + size[i] + most, words.first[r + 1])
            d = edits(index.words.hash[index.words.first[i]:index.words.first[i + 1]], words.hash[a:b])
            if d <= most:
                found[r, i] = min(found.get((r, i), (d, s)), (d, s))
    return [(r, i, d, int(s - words.first[r])) for (r, i), (d, s) in sorted(found.items())]


def _blocks(benchmark: DataFrame, least_words: int = 1) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Ids and texts of the items with at least so many words, in blocks of a bounded number of words."""
    items = (benchmark.select("item_id", "text", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("n"))
             .where(F.col("n") >= least_words).dropDuplicates(["item_id", "text"]))
    count = math.ceil((items.agg(F.sum("n")).first()[0] or 0) / BLOCK_WORDS)
    for k in range(count):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k).orderBy("item_id", "text").toArrow()
        if len(block):
            yield block.column("item_id").combine_chunks(), block.column("text").combine_chunks().cast(pa.string())


def _finder(ids: pa.Array, texts: pa.Array) -> Callable:
    index = _index(texts)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in slices(batches):
            if found := _search(words, index):
                row, item, n, start = (pa.array(x, pa.int64()) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(row), ids.take(item), n, start], names=["doc_id", "item_id", "edits", "first_word"])

    return find


def _dropper(texts: pa.Array) -> Callable:
    index = _index(texts)

    def drop(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in slices(batches, "_text"):
            stays = np.ones(len(part), dtype=bool)
            stays[[r for r, *_ in _search(words, index)]] = False
            yield part.filter(pa.array(stays))

    return drop


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, edits, first_word`` for each benchmark item inside a document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    ``edits`` counts words inserted, deleted or replaced, at the item's best place.
    With few edits, a window shares three consecutive words with the item, so only
    windows that do are embedded; none within MAX_EDITS is missed for that.

    Items below MIN_WORDS words are found where they stand word for word, however short
    they are. Null and empty texts contain nothing. Equal documents are reported each, equal items once. Other columns
    are ignored. The benchmark is read in blocks of BLOCK_WORDS words, one pass over
    the documents for each.
    """
    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}"
    schema = f"{kinds}, edits bigint, first_word bigint"
    found = docs.sparkSession.createDataFrame([], schema)
    for ids, texts in _blocks(benchmark):
        found = found.union(docs.select("doc_id", "text").mapInArrow(_finder(ids, texts), schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark item of at least LEAK_WORDS words; see :func:`find_items`."""
    rows = docs.select(F.struct("*").alias("_row"), F.col("text").alias("_text"))
    for _, texts in _blocks(benchmark, LEAK_WORDS):
        rows = rows.mapInArrow(_dropper(texts), rows.schema)
    return rows.select("_row.*")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
