"""Keep or reject documents by a table of thresholds on simple text ratios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
WINDOW = 5

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine er es ist mit nicht sich sie und von zu "
    "au avec ce dans de des du elle en est et il la le les ne par pas pour qui que se sur un une "
    "al como con del el las lo los más no para por se su una y").split()

#: Languages whose function words are in the list: only their documents are held to a share of them.
STOP_WORD_LANGS = ("en", "de", "fr", "es")

#: Ratio, least and most allowed value (None: no bound), and words from which on it is judged.
THRESHOLDS = (
    ("mean_word_chars", 2.0, 20.0, 10),
    ("symbols_per_word", None, 0.3, 10),
    ("stop_word_share", 0.02, None, 50),
    ("dup_line_share", None, 0.5, 10),
)


def _ratios() -> dict[str, Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {"mean_word_chars": F.col("word_chars") / n,
            "symbols_per_word": F.col("n_symbols") / n,
            "stop_word_share": F.col("n_stop_words") / n,
            "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))}


def _has_stop_words(docs: DataFrame) -> Column:
    """Whether the list of stop words covers the document's language, also with a region ("en-GB")."""
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    return F.coalesce(F.lower(F.regexp_extract(lang, "^[A-Za-z]+", 0)).isin(*STOP_WORD_LANGS), F.lit(False)).alias("_has_stop_words")


def _verdict(thresholds) -> Column:
    """The table as one condition: true where every bound holds."""
    ratios, ok = _ratios(), F.lit(True)
    for name, least, most, from_words in thresholds:
        short = F.col("n_words") < from_words
        if name == "stop_word_share":
            short |= ~F.col("_has_stop_words")
        if least is not None:
            ok &= short | (ratios[name] >= least)
        if most is not None:
            ok &= short | (ratios[name] <= most)
    return ok


def measure(texts: DataFrame, text: str) -> DataFrame:
    """Add the counts that the rules need to a table whose column ``text`` holds the text.

    Words in repeated windows are found inside each row: equal window hashes are
    neighbours once sorted, and the windows' places tell how many words they cover.
    """
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    stops = sorted({form for w in STOP_WORDS for form in (w, w.capitalize())})
    df = texts.withColumns({"_words": words, "_lines": lines})
    df = df.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_stop_words": F.size(F.filter("_words", lambda w: w.isin(stops))).cast("long"),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w))}).drop("_words", "_lines")
    windows = F.transform(F.slice("_hashes", 1, F.greatest(F.size("_hashes") - WINDOW + 1, F.lit(0))), lambda h, i: F.xxhash64(
        h, *(F.get("_hashes", i + k) for k in range(1, WINDOW))))
    df = df.withColumn("_windows", windows).drop("_hashes")
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    df = df.withColumn("_sorted", F.when(repeated, F.array_sort(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("_windows")

    def same(x: Column, i: Column) -> Column:
        return F.coalesce(F.get("_sorted", i)["h"] == x["h"], F.lit(False))

    df = df.withColumn("_places", F.array_sort(F.transform(
        F.filter("_sorted", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))).drop("_sorted")
    covered = F.aggregate(
        "_places", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda seen, i: F.struct((seen["n"] + F.least(F.lit(WINDOW), i - seen["last"])).alias("n"), i.alias("last")),
        lambda seen: seen["n"])
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_places")


def judge(measured: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """Add ``base_failed`` (too short or too repetitive) and ``kept``."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & _verdict(thresholds))


def apply_rules(docs: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """Counts and verdict for each document: ``doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept, n_stop_words, n_lines``.

    Every text is read whole. The share of stop words counts only where ``lang`` is a
    language of STOP_WORD_LANGS, so not where it is null or missing. Null and empty texts have no words and are rejected.
    Equal rows get equal verdicts; columns other than ``doc_id``, ``text`` and ``lang`` are
    ignored; an empty table gives no rows.
    """
    texts = docs.select("doc_id", _has_stop_words(docs), F.coalesce("text", F.lit("")).alias("_text"))
    return judge(measure(texts, "_text"), thresholds).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_stop_words", "n_lines")


def keep_good(docs: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their own columns."""
    rows = docs.select(F.struct("*").alias("_row"), _has_stop_words(docs), F.coalesce("text", F.lit("")).alias("_text"))
    # The row number keeps the optimizer from copying the counts' expressions into the
    # filter, where they would be computed again for every word.
    counted = measure(rows, "_text").withColumn("_number", F.monotonically_increasing_id())
    return judge(counted, thresholds).where(F.col("kept") & (F.col("_number") >= 0)).select("_row.*")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdicts for all documents."""
    return apply_rules(read_table(spark, tables_dir, "documents"))
