"""Remove passages that occur more than once in a corpus, keeping the first occurrence."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.llm.words import Words, _powers, mix, signed, slices
from kith.session import ensure_checkpoint_dir
from kith.sources.tables import read_table

#: A run of sentences ends with the sentence that brings it to this many words.
RUN_WORDS = 21
#: Longer sentences are cut into parts of at most this many words.
SENTENCE_WORDS = 14


def _sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word of each sentence, and the word after its last one.

    A sentence ends after a full stop, question or exclamation mark, at a line's
    end and at the text's end. One of more than SENTENCE_WORDS words is cut before the
    word with the least hash of every SENTENCE_WORDS in a row (Schleimer, Wilkerson and
    Aiken, "Winnowing", SIGMOD 2003), so a passage is cut alike wherever it stands.
    """
    n = len(words.start)
    if not n:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    line_ends = np.concatenate(([0], np.cumsum(words.data == 10)))
    stop = np.isin(words.data[words.end - 1], list(b".!?"))[:-1]
    stop |= line_ends[words.start[1:]] > line_ends[words.end[:-1]]
    stop |= words.row[1:] != words.row[:-1]
    begins = np.concatenate(([0], np.flatnonzero(stop) + 1))
    length = np.diff(np.append(begins, n))
    cut = np.zeros(n, dtype=bool)
    if length.max() > SENTENCE_WORDS:
        least = np.lib.stride_tricks.sliding_window_view(words.hash, SENTENCE_WORDS).argmin(axis=1)
        cut[least + np.arange(len(least))] = True
        cut &= np.repeat(length > SENTENCE_WORDS, length)
    cut[begins] = True
    first = np.flatnonzero(cut)
    return first, np.append(first[1:], n)


def _runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The sentences (first word, end), and each run's first and last sentence and hash."""
    first, after = _sentences(words)
    start = np.arange(len(first))
    last = np.searchsorted(after, first + RUN_WORDS)
    inside = last < len(first)
    start, last = start[inside], last[inside]
    same = words.row[first[start]] == words.row[first[last]]
    start, last = start[same], last[same]
    power, inverse = _powers(1 << 21) if len(words.hash) <= 1 << 21 else _powers(len(words.hash))
    total = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(words.hash * power[:len(words.hash)], dtype=np.uint64)))
    a, b = first[start], after[last]
    return first, after, start, last, mix((total[b] - total[a]) * inverse[a] + (b - a).astype(np.uint64))


def _find_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, words in slices(batches):
        first, _, start, _, h = _runs(words)
        word = first[start]
        rows = pa.array(words.row[word])
        yield pa.RecordBatch.from_arrays(
            [signed(h), part.column("_id").take(rows), part.column("_text").take(rows),
             pa.array((word - words.first[words.row[word]]).astype(np.int32))], names=["run", "_id", "_text", "word"])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the sentences of the runs that start at ``repeats`` out of each text."""
    for part, words in slices(batches):
        first, after, start, last, _ = _runs(words)
        repeats = part.column("repeats")
        n = pc.fill_null(pc.list_value_length(repeats), 0).to_numpy(zero_copy_only=False)
        word = pc.list_flatten(repeats).to_numpy(zero_copy_only=False) + words.first[np.repeat(np.arange(len(part)), n)]
        run = np.searchsorted(first[start], word)
        change = np.zeros(len(first) + 1, dtype=np.int64)
        np.add.at(change, start[run], 1)
        np.add.at(change, last[run] + 1, -1)
        gone = np.flatnonzero(np.cumsum(change[:-1]) > 0)
        row = words.row[first[gone]]
        begin = words.start[first[gone]]
        end = np.append(words.start, 0)[after[gone]]  # up to the next sentence, or to the text's end
        final = after[gone] >= words.first[row + 1]
        end[final] = words.offset[row[final] + 1]
        edge = np.zeros(len(words.data) + 1, dtype=np.int8)
        np.add.at(edge, begin, 1)
        np.add.at(edge, end, -1)
        stays = np.cumsum(edge[:-1], dtype=np.int8) == 0
        left = np.concatenate(([0], np.cumsum(stays)))[words.offset]
        texts = pa.StringArray.from_buffers(len(part), pa.py_buffer(left.astype(np.int32)), pa.py_buffer(words.data[stays]))
        lost = np.bincount(row, weights=after[gone] - first[gone], minlength=len(part)).astype(np.int64)
        texts = pc.if_else(pc.is_null(part.column("text")), pa.scalar(None, pa.string()), texts)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), texts, pa.array(np.diff(words.first)), pa.array(lost)],
            names=["doc_id", "text", "n_words", "n_removed"])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document without the passages that occur earlier in the corpus.

    Every run of consecutive sentences that just reaches RUN_WORDS words is hashed.
    Of equal runs, the first stays: that with the least ``doc_id``, then text hash,
    then place. Sentences that any other run covers are removed. Returns ``doc_id,
    text`` (what is left), ``n_words`` (before) and ``n_removed`` (words).

    Null texts stay null; texts shorter than a run stay whole. Rows with equal
    ``doc_id`` and text count as one document and lose the same sentences. Other
    columns are ignored. An empty table gives no rows.
    """
    keyed = docs.select("doc_id", "text", F.col("doc_id").cast("bigint").alias("_id"), F.hash("text").alias("_text"))
    runs = keyed.select("_id", "_text", "text").mapInArrow(_find_runs, "run bigint, _id bigint, _text int, word int")
    # One row per repeated run; its first place is a minimum, so each task sends one row a run.
    place = F.struct(F.col("_id").isNull().alias("no_id"), "_id", "_text", "word")
    # Stored before the join, so that adaptive execution can split a frequent run's rows.
    ensure_checkpoint_dir(docs.sparkSession)
    seen = (runs.groupBy("run").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
            .select("run", "first").checkpoint())
    repeats = (runs.join(seen, "run").where(place != F.col("first"))
               .groupBy("_id", "_text").agg(F.array_sort(F.collect_set("word")).alias("repeats")))
    found = keyed.join(repeats, keyed._id.eqNullSafe(repeats._id) & (keyed._text == repeats._text), "left")
    return (found.select(keyed.doc_id, "text", "repeats")
            .mapInArrow(_cut, docs.select("doc_id", "text").schema.simpleString()[7:-1].replace(",", ", ") + ", n_words bigint, n_removed bigint"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without repeated passages."""
    return drop_repeated_passages(read_table(spark, tables_dir, "documents"))
