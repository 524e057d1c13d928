"""Rule-based quality filtering with thresholds that adapt to each language and source.

Every text is measured once.  Mergeable quantile sketches of the measures are built
per language and source, and merged for whole languages and for the corpus.  A text
fails if a measure lies far outside the middle half of its group: further than three
times that half's width, or than a small least distance.  Small groups use the
thresholds of their language, or else of the corpus.  All of it is DataFrame code.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.llm.storage import stored
from railyard.operators.skew import salted_join

SPACE = r"[\x20\x09-\x0D]"
#: Measures with the least distance from the middle half at which a text may fail.
MEASURES = {"chars_per_word": 4.0, "symbols_per_word": 0.2, "dup_line_share": 0.3, "repeat_share": 0.2}
#: Texts that a group needs for thresholds of its own.
GROUP_TEXTS = 200


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, n: int = 3) -> Column:
    """How many words lie in an ``n``-word window whose words occur in another window of the same text."""
    def windows(w: Column) -> Column:
        hashed = F.transform(w, lambda _, i: F.struct(F.xxhash64(*[F.get(w, i + k) for k in range(n)]).alias("h"), i.alias("at")))
        return F.sort_array(F.slice(hashed, 1, F.greatest(F.size(w) - (n - 1), F.lit(0))))

    def covered(s: Column) -> Column:
        again = F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]))
        places = F.sort_array(F.transform(again, lambda x: x["at"]))
        start = F.struct(F.lit(-n).alias("last"), F.lit(0).cast("long").alias("total"))
        return F.aggregate(places, start, lambda a, at: F.struct(
            at.alias("last"), (a["total"] + F.least(F.lit(n), at - a["last"])).alias("total")), lambda a: a["total"])

    return let(words, lambda w: let(windows(w), covered))


def measured(docs: DataFrame, id_col: str, text_col: str, group_cols: list[str]) -> DataFrame:
    """Counts of each text, with ``group_cols``; a null text has no words.  Words are runs without white space."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(F.filter(F.split(text, SPACE + "+", -1), lambda w: w != ""), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.aggregate(w, F.lit(0).cast("long"), lambda a, x: a + F.length(x)).alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    return docs.select(
        F.col(id_col).alias("id"), *[F.col(c).cast("string").alias(f"group{i}") for i, c in enumerate(group_cols)], counts.alias("c"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(lines, F.size).alias("n_lines"),
    ).select("id", *[f"group{i}" for i in range(len(group_cols))], "c.n_words", "c.word_chars", "n_symbols", "n_dup_lines",
             "c.n_repeat_words", "n_lines")


def apply_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                source_col: str = "source", min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """``id_col``, the counts of each text, ``base_failed``, ``kept`` and ``failed`` (names of the measures out of range).

    ``base_failed`` marks texts with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` % of them in repeated three-word windows.  ``kept`` is false for
    these and for texts outside their group's thresholds.  Null languages and sources are
    groups like any other.
    """
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    shares = {"chars_per_word": F.col("word_chars") / words, "symbols_per_word": F.col("n_symbols") / words,
              "dup_line_share": F.col("n_dup_lines") / lines, "repeat_share": F.col("n_repeat_words") / words}
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    rows = stored(
        measured(docs, id_col, text_col, [lang_col, source_col]).withColumns(shares).withColumn("base_failed", base)
        .withColumn("group", F.to_json(F.struct("group0", "group1"))), "text-measures")
    judged = salted_join(rows, thresholds(rows), ["group"], ["id"], "left")
    outside = [F.when(~F.col(m).between(F.col("limits")[m]["low"], F.col("limits")[m]["high"]), F.lit(m)) for m in MEASURES]
    return judged.withColumn("failed", F.array_compact(F.array(*outside))).select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("failed") == 0)).alias("kept"), "failed")


def thresholds(rows: DataFrame) -> DataFrame:
    """``group`` and ``limits``: for each measure the lowest and highest value that passes."""
    def limits(level: DataFrame) -> DataFrame:
        found = []
        for m, least in MEASURES.items():
            low, high = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (0.25, 0.75))
            slack = F.greatest(3 * (high - low), F.lit(least))
            found.append(F.struct((low - slack).alias("low"), (high + slack).alias("high")).alias(m))
        return level.withColumn("limits", F.when(F.col("texts") >= GROUP_TEXTS, F.struct(*found)))

    merged = [F.kll_merge_agg_double(m).alias(m) for m in MEASURES] + [F.sum("texts").alias("texts")]
    # Texts that fail anyway don't shape the thresholds of the others.
    groups = rows.groupBy("group", "group0").agg(
        *[F.kll_sketch_agg_double(F.when(~F.col("base_failed"), F.col(m))).alias(m) for m in MEASURES],
        F.count_if(~F.col("base_failed")).alias("texts"))
    groups = stored(groups, "measure-sketches")
    filled = groups.where("texts > 0")
    languages = limits(filled.groupBy("group0").agg(*merged)).select(F.col("group0").alias("of"), F.col("limits").alias("wide"))
    corpus = limits(filled.groupBy().agg(*merged).withColumn("texts", F.lit(GROUP_TEXTS))).select(F.lit(0).alias("one"), F.col("limits").alias("all"))
    own = limits(filled).select(F.col("group").alias("named"), "limits")
    return (
        groups.select("group", "group0", F.lit(0).alias("one")).join(own, F.col("group") == F.col("named"), "left")
        .join(languages, F.col("group0").eqNullSafe(F.col("of")), "left").join(corpus, "one", "left")
        .select("group", F.coalesce("limits", "wide", "all").alias("limits"))
    )
