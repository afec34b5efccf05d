"""Find credentials in texts: known formats by pattern, others by tests of randomness.

A key is drawn at random, a name or a path is not. Each long string is tested with the
alphabet of its encoding: the chi-squared statistic shows how evenly it uses the symbols,
the number of runs how often it changes between kinds of symbols, and the serial correlation
whether neighbours depend on each other. A string is reported if the tests agree with a
random one and an ordinary string of its length would hardly look so random. How hardly is
set by controlling the false-discovery rate (Benjamini and Hochberg, 1995) over the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.session import ensure_checkpoint_dir
from kith.sources.tables import read_table

#: Kinds of credentials with a known form: pattern, the group whose length counts, and its least length.
FORMATS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
)
KINDS = (*(kind for kind, *_ in FORMATS), "random")
#: Share of false reports among those of the randomness tests.
FALSE_REPORTS = 0.01
#: Standard deviations from a random string's mean within which each of the three tests must stay.
LIMIT = 4.0
#: Strings that are tested, but for those in lower-case hexadecimal digits (which have a form of their own) and UUIDs.
_TESTED = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
_OTHER = r"\A(?:[0-9a-f]+|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12})\z"
_DIGITS, _UPPER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Encodings, the narrowest first: pattern and alphabet, and what ordinary strings in it are like: the sums of the squares
#: and of the cubes of their symbols' shares (written English: 0.065, 0.0053), and how many neighbours differ in kind.
ENCODINGS = (
    ("^[0-9A-F]+$", _DIGITS + "ABCDEF", 0.12, 0.018, 0.3),
    ("^[A-Z2-7]+$", _UPPER + "234567", 0.065, 0.0053, 0.2),
    ("^[0-9A-Za-z]+$", _DIGITS + _UPPER + _UPPER.lower(), 0.065, 0.0053, 0.3),
    ("^", _DIGITS + _UPPER + _UPPER.lower() + "+/_-", 0.065, 0.0053, 0.3),
)
#: Kinds of symbols; a run is a longest part of one kind.
_SORTS = ("[0-9]", "[A-Z]", "[a-z]", "[+/_-]")
#: Evidence is counted in tenths of a decimal place, up to this many.
_MOST = 1000
_SPAN = "array<struct<start:int,place:int,end:int>>"


def _running(lengths: Column) -> Column:
    """Running totals of an array: each step adds the total as far back again, so that long arrays take few steps."""
    def add(totals: Column, back: int) -> Column:
        further = F.transform(totals, lambda x, i: x + F.coalesce(F.get(totals, i - back), F.lit(0)))
        return F.when(F.size(totals) <= back, totals).otherwise(further)

    def named(totals: Column, back: int) -> Column:  # so that the array of the step before is computed once
        return F.transform(F.array(totals), lambda a: add(a, back))[0]

    return reduce(named, (1 << step for step in range(27)), lengths)


def _matches(text: str, pattern: str) -> Column:
    """``value, end`` of all matches, in characters: the text is gaps and matches in turn."""
    gaps = F.split(text, pattern, -1)
    upto = _running(F.zip_with("_found", gaps, lambda m, gap: F.length(gap) + F.coalesce(F.length(m), F.lit(0))))
    return F.arrays_zip(F.col("_found").alias("value"), F.slice(upto, 1, F.size("_found")).alias("end"))


def _long_enough(pattern: str, group: int, least: int) -> Callable[[Column], Column]:
    return lambda m: F.length(F.regexp_extract(m["value"], pattern, group)) >= least


def _located(texts: DataFrame, name: str, pattern: str, keep: Callable[[Column], Column]) -> DataFrame:
    """Add ``name``: the matches of ``pattern`` in ``_text`` as ``value, end``, if ``keep`` holds."""
    found = _matches("_text", pattern)
    return (texts.withColumn("_found", F.regexp_extract_all("_text", F.lit(pattern), F.lit(0)))
            .withColumn(name, F.when(F.size("_found") > 0, F.filter(found, keep))).drop("_found"))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _powers(power: int) -> Column:
    return _total(F.transform("_sorts", lambda x: F.pow(x, F.lit(power))))


def judge_randomness(strings: DataFrame) -> DataFrame:
    """Add ``evidence`` to rows with a ``value``: how unlikely an ordinary string of its length would look so random.

    It counts tenths of a decimal place, and is 0 where one of the tests tells the string from a random one.
    """
    def of_encoding(k: int) -> Column:
        return reduce(lambda rest, e: F.when(F.col("value").rlike(e[0]), e[k]).otherwise(rest), reversed(ENCODINGS[:-1]), F.lit(ENCODINGS[-1][k]))

    df = strings.withColumns({"_n": F.length("value").cast("double"), "_alphabet": of_encoding(1), "_s2": of_encoding(2),
                              "_s3": of_encoding(3), "_differ": of_encoding(4)})
    n, symbols = F.col("_n"), F.length("_alphabet")
    df = df.withColumns({
        # Ordered pairs of places with the same symbol.
        "_pairs": _total(F.transform(F.split("_alphabet", ""), lambda a: F.pow(n - F.length(F.replace("value", a, F.lit(""))), F.lit(2)))) - n,
        "_runs": F.regexp_count("value", F.lit("|".join(f"{sort}+" for sort in _SORTS))).cast("double"),
        "_sorts": F.array(*(F.regexp_count("value", F.lit(sort)).cast("double") for sort in _SORTS)),
        "_codes": F.transform(F.split("value", ""), lambda c: F.instr("_alphabet", c).cast("double"))})
    df = df.withColumns({"_squares": _powers(2), "_cubes": _powers(3), "_mean": _total(F.col("_codes")) / n})
    squares, mean = F.col("_squares"), F.col("_mean")
    uneven = (symbols / n * (F.col("_pairs") + n) - n - (symbols - 1)) / F.sqrt(2 * (symbols - 1) * (1 - 1 / n))
    spread = (squares * (squares + n * (n + 1)) - 2 * n * F.col("_cubes") - n * n * n) / (n * n * (n - 1))
    runs = (F.col("_runs") - (n * (n + 1) - squares) / n) / F.sqrt(F.greatest(spread, F.lit(1e-9)))
    neighbours = F.zip_with(F.slice("_codes", F.lit(1), F.size("_codes") - 1), F.slice("_codes", F.lit(2), F.size("_codes") - 1),
                            lambda x, y: (x - mean) * (y - mean))
    serial = F.sqrt(n) * _total(neighbours) / F.greatest(_total(F.transform("_codes", lambda x: F.pow(x - mean, F.lit(2)))), F.lit(1e-9))
    random = (uneven <= LIMIT) & (F.abs(runs) <= LIMIT) & (F.abs(serial) <= LIMIT)

    # An ordinary string of this length has more equal symbols, and fewer changes between sorts.
    s2, s3, differ = (F.col(c) for c in ("_s2", "_s3", "_differ"))
    fewer = (n * (n - 1) * s2 - F.col("_pairs")) / F.sqrt(4 * n * (n - 1) * (n - 2) * (s3 - s2 * s2) + 2 * n * (n - 1) * (s2 - s2 * s2))
    more = (F.col("_runs") - 1 - (n - 1) * differ) / F.sqrt((n - 1) * differ * (1 - differ))
    # Each tail is at most exp(-z * z / 2); Fisher's method joins the two.
    both = (F.pow(F.greatest(fewer, F.lit(0.0)), F.lit(2)) + F.pow(F.greatest(more, F.lit(0.0)), F.lit(2))) / 2
    tenths = F.floor(10 * (both - F.log(1 + both)) / F.log(F.lit(10.0)))
    return (df.withColumn("evidence", F.when(random, F.least(tenths, F.lit(_MOST))).otherwise(0).cast("int"))
            .drop("_n", "_alphabet", "_s2", "_s3", "_differ", "_pairs", "_runs", "_sorts", "_codes", "_squares", "_cubes", "_mean"))


def needed_evidence(tested: DataFrame, false_reports: float = FALSE_REPORTS) -> int:
    """The least ``evidence`` to report, so that at most the share ``false_reports`` of the reports is wrong.

    The driver gets the number of strings for each value of ``evidence``, of which there are about a thousand.
    """
    counts = dict(tested.groupBy("evidence").count().collect())
    total, reported, least = sum(counts.values()), 0, _MOST + 1
    for tenths in sorted(counts, reverse=True):
        reported += counts[tenths]
        if total * 10 ** (-tenths / 10) <= false_reports * reported:
            least = tenths
    return least


def find_secrets(docs: DataFrame, false_reports: float = FALSE_REPORTS) -> DataFrame:
    """``doc_id`` and ``spans`` for each row of ``docs`` (``doc_id, text``).

    A span has ``start``, ``end`` (in characters, the end not included) and ``kind``: one of
    FORMATS, or "random" for a string that the tests of randomness report. Spans are in order
    of their start, then of KINDS. A string may have spans of several kinds.

    Null and empty texts have no spans. Equal rows are scanned each, and count each in the
    false-discovery control. Other columns are ignored. An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    for kind, pattern, group, least in FORMATS:
        texts = _located(texts, kind, pattern, _long_enough(pattern, group, least))
    texts = _located(texts, "tested", _TESTED, lambda m: ~m["value"].rlike(_OTHER))

    def spans(kind: str) -> Column:
        return F.coalesce(F.transform(kind, lambda m: F.struct(
            (m["end"] - F.length(m["value"])).alias("start"), F.lit(KINDS.index(kind)).alias("place"), m["end"].alias("end"))), F.array().cast(_SPAN))

    found = texts.select("row_id", "doc_id", F.concat(*(spans(kind) for kind, *_ in FORMATS)).alias("known"), "tested").checkpoint()
    tested = judge_randomness(found.select("row_id", F.explode("tested").alias("m")).select("row_id", "m.value", "m.end")).select(
        "row_id", "evidence", F.struct((F.col("end") - F.length("value")).alias("start"), F.lit(len(FORMATS)).alias("place"), "end").alias("span")).checkpoint()
    random = tested.where(F.col("evidence") >= needed_evidence(tested, false_reports)).groupBy("row_id").agg(F.collect_list("span").alias("random"))
    kinds = F.array(*map(F.lit, KINDS))
    return found.join(random, "row_id", "left").select("doc_id", F.transform(
        F.array_sort(F.concat("known", F.coalesce("random", F.array().cast(_SPAN)))),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.get(kinds, s["place"]).alias("kind"))).alias("spans"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: how many of each known form, and all spans as ``kind:start:end``."""
    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_secrets(read_table(spark, tables_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != KINDS[-1])
    return found.select("doc_id", *(count(kind) for kind, *_ in FORMATS),
                        F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
