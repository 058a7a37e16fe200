"""Quality rules whose thresholds follow each language and source.

A fixed cutoff that suits prose in one language rejects whole sources in
another. Here every group of language and source gets its own bounds, read
from quantile sketches of the documents in it. A sketch counts documents in
bins whose edges are the same everywhere and lie about 1 % apart, so sketches
merge by adding counts, a language's sketch is the sum of its sources', and
results don't depend on how rows are spread over tasks. No group's rows are
ever gathered: a group has at most a few thousand bins. The fewer documents a
group has, the nearer its quantiles are drawn to those of its language. A
document is kept when it passes the base rule and every measure lies within
its group's bounds.

All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.texts import read_table
from starling.operators.materialize import materialize

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A group's quantiles are averaged with its language's, which weigh as much as this many documents.
LANGUAGE_DOCS = 200
#: Bins per unit of log(1 + value / least spread): about 1 % of the value and the least spread together.
BINS = 100
#: Bounds lie this many times the spread of the group's better half away from its median.
REACH = 6.0
#: Measures and the least spread each is given, so that uniform groups keep their ordinary variation.
MEASURES = {"symbol_share": 0.005, "dup_line_share": 0.07, "repeat_share": 0.06, "word_length": 0.5}


def base_counts(docs: DataFrame) -> DataFrame:
    """Counts over the whole text of every row of ``docs`` (doc_id, text, lang, source).

    * ``n_words``: runs of characters other than ASCII white space
    * ``word_chars``: characters in words
    * ``n_symbols``: characters of ``#*$%&|<>``
    * ``n_lines``, ``n_dup_lines``: lines with a word; those equal to an earlier line
    * ``n_repeat_words``: words inside a window of three words that occurs more than once in the text

    A NULL text counts as an empty one.
    """
    lines = F.filter(F.split("t", "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    hashes = F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)))
    counted = (
        docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("t"))
        .withColumn("words", F.array_remove(F.split("t", "[ \\x09-\\x0D]+"), ""))
        .withColumn("lines", lines)
        .select(
            "doc_id", "lang", "source",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.translate("t", BLANKS, "")).cast("long").alias("word_chars"),
            (F.length("t") - F.length(F.translate("t", SYMBOLS, ""))).cast("long").alias("n_symbols"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.slice(hashes, F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))).alias("windows"))
    )
    in_order = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    repeated = F.when(F.size(F.array_distinct("windows")) == F.size("windows"), 0).otherwise(
        F.transform(F.array(in_order), _covered_words)[0])
    return counted.withColumn("n_repeat_words", repeated.cast("long")).drop("windows")


def _covered_words(windows: Column) -> Column:
    """Number of words in windows (h, at), sorted by ``h``, whose hash a neighbour shares."""
    same = lambda window, i: F.coalesce(window["h"] == F.get(windows, i)["h"], F.lit(False))
    repeated = F.filter(windows, lambda window, i: same(window, i - 1) | same(window, i + 1))
    return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))))


def with_measures(counts: DataFrame) -> DataFrame:
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return counts.withColumns({
        "symbol_share": share("n_symbols", "word_chars"), "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"), "word_length": share("word_chars", "n_words")})


def quartiles(sketches: DataFrame, by: list[str]) -> DataFrame:
    """``*by, n`` and per measure ``<measure>_low`` and ``_middle``: its 25 and 50 % quantiles in the merged sketches."""
    bins = sketches.groupBy(*by, "measure", "bin").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(*by, "measure")
    bins = bins.withColumn("upto", F.sum("n").over(whole.orderBy("bin"))).withColumn("n", F.sum("n").over(whole))
    found = [F.max("n").alias("n")]
    for m, least in MEASURES.items():
        for name, parts in (("low", 4), ("middle", 2)):
            reached = (F.col("measure") == m) & (parts * F.col("upto") >= F.col("n"))
            found.append((F.expm1(F.min(F.when(reached, F.col("bin"))) / BINS) * least).alias(f"{m}_{name}"))
    return bins.groupBy(*by).agg(*found)


def group_bounds(measured: DataFrame) -> DataFrame:
    """(lang, source, bounds): for each measure the lowest and highest value that documents of the group may have.

    The spread is that between the median and the quartile below it. Junk
    raises these measures, so it widens that half only when most of the group
    is junk.
    """
    binned = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.round(F.log1p(F.col(m) / least) * BINS).cast("int").alias("bin"))
                                 for m, least in MEASURES.items()]))
    sketches = materialize(measured.select("lang", "source", binned.alias("b")).groupBy("lang", "source", "b.measure", "b.bin")
                           .agg(F.count("*").alias("n")), "quality-sketches")
    groups, languages = quartiles(sketches, ["lang", "source"]).alias("g"), quartiles(sketches, ["lang"]).alias("l")
    own = F.col("g.n") / (F.col("g.n") + LANGUAGE_DOCS)
    bounds = []
    for m, least in MEASURES.items():
        low, middle = (own * F.col(f"g.{m}_{q}") + (1 - own) * F.col(f"l.{m}_{q}") for q in ("low", "middle"))
        reach = REACH * F.greatest(middle - low, F.lit(least))
        bounds.append(F.struct((middle - reach).alias("low"), (middle + reach).alias("high")).alias(m))
    return (groups.join(languages, F.col("g.lang").eqNullSafe(F.col("l.lang")))
            .select("g.lang", "g.source", F.struct(*bounds).alias("bounds")))


def apply_rules(docs: DataFrame) -> DataFrame:
    """Base counts of every row of ``docs`` (doc_id, text, lang, source) with ``base_failed``, ``failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    windows. ``failed`` names the measures outside the group's bounds. NULL
    languages and sources are groups of their own. Repeated rows each count and
    are each judged. Texts are judged whole, however long.
    """
    measured = with_measures(materialize(base_counts(docs), "quality-counts"))
    bounds = materialize(group_bounds(measured), "quality-bounds").toDF("l", "s", "bounds")
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    failed = F.array_compact(F.array(*[
        F.when(~F.col(m).between(F.col(f"bounds.{m}.low"), F.col(f"bounds.{m}.high")), F.lit(m)) for m in MEASURES]))
    return (measured.join(bounds, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")))
            .withColumn("base_failed", base_failed).withColumn("failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0))
            .drop("l", "s", "bounds"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return (apply_rules(read_table(spark, folder, "documents"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed"))
