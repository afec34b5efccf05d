"""Score documents with a hashed maximum-entropy language model.

The probability of a word given the three words before it is factored in two:
the probability of the word's class given the classes before it, and that of the
word inside its class. The first is a softmax over features of the context
(n-grams and skip-grams of classes, hashed to FEATURES rows of weights). The
second is a softmax over the words of the class. Its features are the word, which is
fitted by its counts, and the word together with the one before it: there is a weight
for each pair of words that the training text repeats, so the model grows with the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.llm.words import Words, mix, signed, slices
from kith.session import ensure_checkpoint_dir
from kith.sources.tables import read_table

#: Classes: the most frequent words have one each; TAILS more go by a word's last two bytes.
CLASSES, TAILS = 32, 12
FEATURES = 1 << 13
#: Gradient steps over the class counts of the whole training corpus.
STEPS = 10
#: Pull of a weight towards zero: features seen less often than this say little.
PRIOR = 10.0
#: A word is frequent if it makes up more than one in this many words, so there are fewer of them than that.
FREQUENT = 400_000
ADDED = 0.1
#: A pair of words has a weight if the training text has it so often. Each count loses LOST, as a pair seen by chance seems too likely.
PAIR_TIMES, LOST = 3, 0.75
#: Gradient steps for the pairs, and the pull of their weights towards zero.
PAIR_STEPS, PAIR_PRIOR = 20, 1.0
#: Weights that travel with the tasks at most: those used most often. All others meet their words in a join.
SENT_WEIGHTS = 400_000
#: Bits that tell the tasks which of the other weights may exist.
_BITS = 1 << 25
_END = np.uint64(1)
#: Places before a word (1: next to it) that make up each feature.
_TEMPLATES = ((1,), (2,), (3,), (1, 2), (1, 3), (2, 3), (1, 2, 3))
#: Words that a task gathers before it counts them.
_GATHER = 1 << 22


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and tail class of each word, with one end token after each row's last word."""
    n = len(words.first) - 1
    at = words.first[1:]
    last = words.data[words.end - 1].astype(np.int64)
    before = words.data[np.maximum(words.end - 2, words.start)].astype(np.int64)
    tail = ((last | 32) * 31 + (before | 32)) % TAILS
    return (np.insert(words.hash, at, _END), np.insert(words.row, at, np.arange(n)), np.insert(tail, at, 0))


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Token counts, gathered over many rows."""
    def counted(parts: list) -> pa.RecordBatch:
        h, tail = (np.concatenate(x) for x in zip(*parts, strict=True))
        h, first, n = np.unique(h, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([signed(h), pa.array(tail[first].astype(np.int32)), pa.array(n)], names=["token", "tail", "n"])

    parts, size = [], 0
    for _, words in slices(batches):
        h, _, tail = _tokens(words)
        parts.append((h, tail))
        size += len(h)
        if size >= _GATHER:
            yield counted(parts)
            parts, size = [], 0
    if parts:
        yield counted(parts)


def _classes(h: np.ndarray, tail: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Class of each token; ``own`` has the sorted hashes of the words with a class of their own."""
    at = np.minimum(np.searchsorted(own, h), len(own) - 1)
    return np.where(own[at] == h, at, CLASSES - TAILS + tail)


def _histories(row: np.ndarray, kind: np.ndarray, start: int) -> np.ndarray:
    """Each token's context as one number: the classes of the three tokens before it in its row."""
    out = np.zeros(len(kind), dtype=np.int64)
    for back in (3, 2, 1):
        before = np.full(len(kind), start, dtype=np.int64)
        before[back:] = np.where(row[back:] == row[:-back], kind[:-back], start)
        out = out * CLASSES + before
    return out


def _count_classes(own: np.ndarray):
    start = int(np.searchsorted(own, _END))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES ** 4, dtype=np.int64)
        for _, words in slices(batches):
            h, row, tail = _tokens(words)
            kind = _classes(h, tail, own)
            total += np.bincount(_histories(row, kind, start) * CLASSES + kind, minlength=CLASSES ** 4)
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array((cell // CLASSES).astype(np.int32)), pa.array((cell % CLASSES).astype(np.int32)),
                                          pa.array(total[cell])], names=["history", "kind", "n"])

    return count


def _features(history: np.ndarray) -> np.ndarray:
    """The rows of weights that each context switches on: one column for each template."""
    place = {back: history // CLASSES ** (back - 1) % CLASSES for back in (1, 2, 3)}
    columns = []
    for k, template in enumerate(_TEMPLATES):
        code = np.full(len(history), k + 1, dtype=np.uint64)
        for back in template:
            code = code * np.uint64(CLASSES + 1) + place[back].astype(np.uint64) + np.uint64(1)
        columns.append((mix(code) % np.uint64(FEATURES)).astype(np.int64))
    return np.stack(columns, axis=1)


def _log_softmax(weights: np.ndarray, history: np.ndarray) -> np.ndarray:
    score = weights[_features(history)].sum(axis=1)
    score -= score.max(axis=1, keepdims=True)
    return score - np.log(np.exp(score).sum(axis=1, keepdims=True))


def _sums(weights: np.ndarray | None):
    """Arrow function: expected counts of each feature and class under the weights, over one part of the contexts.

    Without weights, the observed counts. Only features of these contexts are returned.
    """
    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            history = batch.column("history").to_numpy().astype(np.int64)
            counts = np.stack([batch.column(f"k{c}").to_numpy() for c in range(CLASSES)], axis=1).astype(float)
            if weights is not None:
                counts = np.exp(_log_softmax(weights, history)) * counts.sum(axis=1, keepdims=True)
            features, place = np.unique(_features(history), return_inverse=True)
            total = np.zeros((len(features), CLASSES))
            for rows in place.reshape(len(history), -1).T:
                np.add.at(total, rows, counts)
            yield pa.RecordBatch.from_arrays([pa.array([features.tobytes()]), pa.array([total.astype(np.float32).tobytes()])],
                                             names=["features", "total"])

    return sums


def train_classes(counts: DataFrame, steps: int = STEPS) -> np.ndarray:
    """Weights of the class model from ``history, kind, n``, by gradient steps that Spark computes in parts.

    There are at most CLASSES ** 3 contexts, whatever the corpus's size. In a step each
    sends a row of CLASSES numbers per feature at most: 30 MB in all.
    """
    table = (counts.groupBy("history").pivot("kind", list(range(CLASSES))).agg(F.sum("n")).na.fill(0)
             .toDF("history", *(f"k{c}" for c in range(CLASSES))).repartition(4, "history").checkpoint())

    def gathered(weights: np.ndarray | None) -> np.ndarray:
        out = np.zeros((FEATURES, CLASSES))
        for features, total in table.mapInArrow(_sums(weights), "features binary, total binary").collect():
            out[np.frombuffer(features, dtype=np.int64)] += np.frombuffer(total, dtype=np.float32).reshape(-1, CLASSES)
        return out

    weights, seen = np.zeros((FEATURES, CLASSES)), gathered(None)
    for _ in range(steps):
        expected = gathered(weights)
        # Scaled by the counts themselves, so that rare and frequent features move alike.
        weights += 2 / len(_TEMPLATES) * (seen - expected - PRIOR * weights) / (np.maximum(seen, expected) + PRIOR)
    return weights


def _before(row: np.ndarray, at: np.ndarray, start: int) -> np.ndarray:
    """The place in the frequent words of the token before each token; ``start`` before a row's first."""
    out = np.full(len(at), start, dtype=np.int64)
    out[1:] = np.where(row[1:] == row[:-1], at[:-1], start)
    return out


class _Codes:
    """Numbers for pairs of frequent words, and for contexts: a frequent word, followed by a word of some class."""

    def __init__(self, own: np.ndarray, frequent: np.ndarray, kinds: np.ndarray):
        self.own, self.frequent, self.kinds = own, frequent, kinds
        self.size, self.start = len(frequent), int(np.searchsorted(frequent, _END))

    def context(self, before: np.ndarray, kind: np.ndarray) -> np.ndarray:
        return self.size * self.size + before * CLASSES + kind

    def __call__(self, h: np.ndarray, row: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, ...]:
        """Place of each token in the frequent words, whether it is there, and its pair and context: -1 without a frequent word."""
        place = np.minimum(np.searchsorted(self.frequent, h), self.size - 1)
        known = self.frequent[place] == h
        before = _before(row, np.where(known, place, -1), self.start)
        return (place, known, np.where(known & (before >= 0), before * self.size + place, -1),
                np.where(before >= 0, self.context(before, kind), -1))


def _count_pairs(codes: _Codes):
    def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
        code, n = np.unique(np.concatenate(parts), return_counts=True)
        pair = code < codes.size * codes.size
        context = np.where(pair, codes.context(code // codes.size, codes.kinds[code % codes.size]), code)
        return pa.RecordBatch.from_arrays([pa.array(context), pa.array(code), pa.array(n)], names=["context", "code", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for _, words in slices(batches):
            h, row, tail = _tokens(words)
            _, _, pair, context = codes(h, row, _classes(h, tail, codes.own))
            parts += [pair[pair >= 0], context[context >= 0]]
            size += len(h)
            if size >= _GATHER:
                yield counted(parts)
                parts, size = [], 0
        if parts:
            yield counted(parts)

    return count


def _fit_pairs(size: int, counts: np.ndarray, mass: np.ndarray):
    """Arrow function: the weight of each pair, and for each context what its pairs add to the sum over the class.

    All pairs of a context are in one part, with a row for the context itself. There are
    fewer of them than frequent words.
    """
    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [b for b in batches if len(b)]
        if not kept:
            return
        context, code, n = (np.concatenate([b.column(c).to_numpy() for b in kept]) for c in ("context", "code", "n"))
        contexts, group = np.unique(context, return_inverse=True)
        pair = code < size * size
        seen = np.bincount(group[~pair], weights=n[~pair], minlength=len(contexts))
        group, code, n = group[pair], code[pair], n[pair] - LOST
        base, whole = counts[code % size] + ADDED, mass[(contexts - size * size) % CLASSES]
        rest = np.maximum(whole - np.bincount(group, weights=base, minlength=len(contexts)), 0)
        weight = np.zeros(len(code))

        def total() -> np.ndarray:
            return rest + np.bincount(group, weights=base * np.exp(weight), minlength=len(contexts))

        for _ in range(PAIR_STEPS):
            expected = (seen / total())[group] * base * np.exp(weight)
            weight += (n - expected - PAIR_PRIOR * weight) / (np.maximum(n, expected) + PAIR_PRIOR)
        has = np.bincount(group, minlength=len(contexts)) > 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate((code, contexts[has]))), pa.array(np.concatenate((n, seen[has]))),
             pa.array(np.concatenate((weight, np.log(whole[has] / total()[has]))) / np.log(10))], names=["code", "used", "weight"])

    return fit


def train_pairs(training: DataFrame, codes: _Codes, counts: np.ndarray, mass: np.ndarray) -> DataFrame:
    """``code, used, weight`` of each repeated pair of frequent words, and of each context that has some.

    ``counts`` has the frequent words' counts, ``mass`` the smoothed counts of the classes.
    """
    return (training.mapInArrow(_count_pairs(codes), "context bigint, code bigint, n bigint")
            .groupBy("context", "code").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= PAIR_TIMES) | (F.col("code") == F.col("context"))).repartition("context")
            .mapInArrow(_fit_pairs(codes.size, counts, mass), "code bigint, used double, weight double").checkpoint())


def _arrays(rows: DataFrame) -> list[np.ndarray]:
    """The columns of a table of numbers, without a Python object for each row."""
    table = rows.toArrow()
    return [table.column(k).to_numpy() for k in range(table.num_columns)]


def _most_used(weights: DataFrame) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], DataFrame]:
    """Up to SENT_WEIGHTS weights that are used most, as codes and values with the bits of all others; and the others."""
    level = F.floor(4 * F.log2("used"))
    counts = dict(weights.groupBy(level.alias("level")).count().collect())
    least, total = max(counts, default=0) + 1, 0
    for k in sorted(counts, reverse=True):
        total += counts[k]
        if total > SENT_WEIGHTS:
            break
        least = k
    others, bits = weights.where(level < least), np.zeros(_BITS // 64, dtype=np.int64)
    block, found = _arrays(others.groupBy(F.floor(F.col("code") % _BITS / 64).alias("block")).agg(F.expr("bit_or(shiftleft(1L, int(code % 64)))")))
    bits[block] = found
    code, weight = _arrays(weights.where(level >= least).select("code", "weight"))
    order = np.argsort(code)
    return (code[order], weight[order], bits), others


def _look_up(feature: np.ndarray, code: np.ndarray, weight: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weight of each feature, 0 if it is not here, and whether it may be among the others."""
    if not len(code):
        return np.zeros(len(feature)), np.zeros(len(feature), dtype=bool)
    at = np.minimum(np.searchsorted(code, feature), len(code) - 1)
    here = code[at] == feature
    bit = feature % _BITS
    return np.where(here, weight[at], 0.0), ~here & (feature >= 0) & (bits[bit // 64] >> (bit % 64) & 1 == 1)


def _score(codes: _Codes, log_count: np.ndarray, log_class: np.ndarray, code: np.ndarray, weight: np.ndarray, bits: np.ndarray):
    """Arrow function: a row for each document with its sums, and one for each rare word and each weight that is not here."""
    start = int(np.searchsorted(codes.own, _END))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in slices(batches):
            h, row, tail = _tokens(words)
            n = len(part)
            kind = _classes(h, tail, codes.own)
            at, known, pair, context = codes(h, row, kind)
            model = np.bincount(row, weights=log_class[_histories(row, kind, start), kind], minlength=n)
            elsewhere = []
            for feature in (pair, context):
                value, maybe = _look_up(feature, code, weight, bits)
                model += np.bincount(row, weights=value, minlength=n)
                elsewhere.append((feature[maybe], row[maybe]))
            logs = np.bincount(row[known], weights=log_count[at[known]], minlength=n)
            ids, doc_ids = part.column("row_id").to_numpy(), part.column("doc_id")
            more = np.concatenate((h[~known].view(np.int64), *(f for f, _ in elsewhere)))
            more_row = np.concatenate((row[~known], *(r for _, r in elsewhere)))
            only = np.arange(n + len(more)) >= n  # the other columns are null for single words and weights

            def own_column(values: np.ndarray, kind: pa.DataType) -> pa.Array:
                return pa.array(np.concatenate((values, np.zeros(len(more), dtype=values.dtype))), kind, mask=only)

            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate((ids, ids[more_row]))),
                pa.array(np.concatenate((mix(ids.astype(np.uint64)).view(np.int64), more))),
                pa.array(np.arange(n + len(more)) >= n + (~known).sum()),
                pa.concat_arrays([doc_ids, pa.nulls(len(more), doc_ids.type)]),
                own_column(np.bincount(row, minlength=n), pa.int64()),
                own_column(np.bincount(row[known], minlength=n), pa.int64()),
                own_column(logs, pa.float64()), own_column(model, pa.float64())],
                names=["row_id", "token", "is_weight", "doc_id", "n_tokens", "n_frequent", "logs", "model"])

    return score


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probability of every document under a unigram model and under the full model.

    Documents whose ``crc32(doc_id)`` is a multiple of ten are held out; both models
    learn from all others. Tokens are the words, in lower case for A-Z, and one end
    token. Returns ``doc_id, held_out, n_tokens, n_known`` (seen in training),
    ``train_tokens, base_score, score``.

    Null and empty texts consist of the end token. A null ``doc_id`` is held out.
    Equal rows are scored each. Other columns are ignored. An empty table gives no
    rows. Rare words meet their counts in a join, and so do rare pairs their weights; the
    frequent ones, whose number is bounded, travel with the tasks, so nothing is a hot key.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    training = docs.where(~held_out).select("text")
    vocabulary = (training.mapInArrow(_count, "token bigint, tail int, n bigint")
                  .groupBy("token").agg(F.sum("n").alias("n"), F.min("tail").alias("tail")).checkpoint())
    total, types = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = (vocabulary.where((F.col("n") > total / FREQUENT) | (F.col("token") == int(_END)))
           .orderBy(F.desc("n"), "token").select("token", "n", "tail"))
    frequent, n, tails = _arrays(top)
    if not len(frequent):
        frequent, n, tails = np.array([int(_END)]), np.zeros(1), np.zeros(1, dtype=int)
    frequent, n = frequent.view(np.uint64), n.astype(float)
    own = np.unique(np.append(frequent[:CLASSES - TAILS - 1], _END))
    class_counts = (training.mapInArrow(_count_classes(own), "history int, kind int, n bigint")
                    .groupBy("history", "kind").agg(F.sum("n").alias("n")).checkpoint())
    weights = train_classes(class_counts)

    # A class holds the smoothed counts of its words, and of one unseen word.
    mass = np.full(CLASSES, ADDED)
    for kind, seen in class_counts.groupBy("kind").agg(F.sum("n")).collect():
        mass[kind] += seen
    for tail, seen in vocabulary.groupBy("tail").count().collect():
        mass[CLASSES - TAILS + tail] += ADDED * seen
    kinds = _classes(frequent, tails, own)
    for k in np.flatnonzero(kinds < CLASSES - TAILS):
        mass[kinds[k]] += ADDED
        mass[CLASSES - TAILS + tails[k]] -= ADDED
    log_class = _log_softmax(weights, np.arange(CLASSES ** 3)) / np.log(10) - np.log10(np.maximum(mass, ADDED))
    order = np.argsort(frequent)
    codes = _Codes(own, frequent[order], kinds[order])
    pairs = train_pairs(training, codes, n[order], mass)
    sent, others = _most_used(pairs)

    own_rows = F.col("n_tokens").isNotNull()
    seen = F.coalesce("n", F.lit(0))
    word = ~own_rows & ~F.col("is_weight")
    known = vocabulary.select("token", F.lit(False).alias("is_weight"), "n", F.lit(0.0).alias("weight")).unionByName(
        others.select(F.col("code").alias("token"), F.lit(True).alias("is_weight"), F.lit(0).cast("long").alias("n"), "weight"))
    scored = (docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text").mapInArrow(
        _score(codes, np.log10(n[order] + ADDED), log_class, *sent),
        f"row_id bigint, token bigint, is_weight boolean, doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
        "n_tokens bigint, n_frequent bigint, logs double, model double")
        .join(known, ["token", "is_weight"], "left")
        .groupBy("row_id").agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.when(own_rows, F.col("n_frequent")).when(word, (seen > 0).cast("long"))).alias("n_known"),
            F.sum(F.when(own_rows, F.col("logs")).when(word, F.log10(seen + ADDED))).alias("logs"),
            F.sum(F.when(own_rows, F.col("model")).when(~word, F.col("weight"))).alias("model")))
    all_mass = float(np.log10(total + ADDED * (types + 1)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * all_mass).alias("base_score"), (F.col("logs") + F.col("model")).alias("score"))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents."""
    return score_documents(read_table(spark, tables_dir, "documents"))
