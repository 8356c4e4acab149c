"""Quality rules whose thresholds follow the data.

Each document gets a few shares (symbols among its characters, repeated lines, repeated
words, mean word length). Quantile sketches of every share are kept per language and source and
merged up to the language and the whole collection; a document is dropped when a share lies far
outside the usual spread of its own group. A sketch counts values in fine bins of fixed width, so
merging is exact and every run gives the same limits. Two fixed rules go first: too few words, or
too much repetition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.frames import stored, with_key, words_of

SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Share -> least distance from the upper quartile that counts as unusual. It guards groups
#: whose documents are nearly all alike, where the quartiles coincide.
SHARES = {"symbol_share": 0.05, "line_share": 0.25, "repeat_share": 0.2, "word_length": 4.0}
#: Bins of a sketch within that distance.
BINS = 50


def _window_hashes(hashes: Column, n: Column) -> Column:
    """Hash of every five consecutive words, put together from pairs and pairs of pairs."""
    def joined(left: Column, right: Column, size: int) -> Column:
        return F.zip_with(F.slice(left, F.lit(1), n - size + 1), right, lambda a, b: F.xxhash64(a, b))
    pairs = lambda h: joined(h, F.slice(h, F.lit(2), n), 2)
    fours = lambda p: joined(p, F.slice(p, F.lit(3), n), 4)
    four = F.transform(F.array(pairs(hashes)), fours)[0]
    return joined(four, F.slice(hashes, F.lit(5), n), WINDOW)


def _words_in_repeated_windows(hashes: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more; ``hashes`` is in text order.

    Sorting (hash, position) puts equal windows side by side, so the count takes n log n steps
    however repetitive the text is.
    """
    pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    marked = F.transform(pairs, lambda x, k: F.struct(x["i"].alias("i"), x["h"].alias("h"), k.alias("k")))
    return F.transform(F.array(marked), lambda m: F.array_sort(F.transform(
        F.filter(m, lambda x: (F.get(m, x["k"] + 1)["h"] == x["h"]) | ((x["k"] > 0) & (F.get(m, x["k"] - 1)["h"] == x["h"]))),
        lambda x: x["i"])))[0]


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Null and empty texts have zero everywhere.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.withColumns({"_words": words_of(body), "_lines": lines}).withColumn(
        "_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    n = F.size("_words")
    out = out.withColumns({
        "n_words": n.cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(body, "[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.when(n >= WINDOW, _window_hashes(F.col("_hashes"), n)),
    }).drop("_words", "_lines", "_hashes")
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    out = out.withColumn("_starts", F.when(repeats, _words_in_repeated_windows(F.col("_windows")))).drop("_windows")
    covered = F.aggregate(
        F.transform("_starts", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", k + 1) - p, F.lit(WINDOW)))),
        F.lit(0), lambda total, x: total + x)
    return out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_starts")


def _shares() -> dict[str, Column]:
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
    return {
        "symbol_share": share("n_symbols", "word_chars"),
        "line_share": share("n_dup_lines", "n_words"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "word_length": share("word_chars", "n_words"),
    }


def _limits(sketches: DataFrame, spread: float, *keys: str) -> DataFrame:
    """Merged sketches per ``keys``: number of documents ``n`` and an upper limit for every share."""
    width = F.create_map(*[F.lit(x) for c, least in SHARES.items() for x in (c, least / BINS)])[F.col("share")]
    merged = sketches.groupBy(*keys, "share", "bin").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys, "share")
    ranked = merged.withColumns({"below": F.sum("n").over(group.orderBy("bin")), "all": F.sum("n").over(group)})
    quartile = lambda q: (F.min(F.when(4 * F.col("below") >= q * F.col("all"), F.col("bin"))) + 1) * F.first(width)
    found = ranked.groupBy(*keys, "share").agg(F.max("all").alias("n"), quartile(1).alias("low"), quartile(3).alias("high"))
    limit = lambda c, least: F.max(F.when(F.col("share") == c, F.col("high") + F.greatest(F.lit(least), spread * (F.col("high") - F.col("low")))))
    return found.groupBy(*keys).agg(F.max("n").alias("n"), *[limit(c, least).alias(c) for c, least in SHARES.items()])


def adaptive_thresholds(measured: DataFrame, spread: float = 3.0, weight: int = 20) -> DataFrame:
    """Upper limit of every share per ``lang`` and ``source``.

    A limit is the upper quartile plus ``spread`` times the distance between the quartiles (or
    the least distance in ``SHARES``). A group's limits are blended with those of its language, and
    these with those of the whole collection, which count like ``weight`` documents.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("share"), F.floor(F.col(c) * BINS / least).alias("bin")) for c, least in SHARES.items()])
    sketches = stored(measured.select("lang", "source", F.inline(entries)).groupBy("lang", "source", "share", "bin").agg(F.count("*").alias("n")))
    own = _limits(sketches, spread, "lang", "source").alias("own")
    by_lang = _limits(sketches, spread, "lang").withColumnRenamed("lang", "_lang").alias("by_lang")
    every = F.broadcast(_limits(sketches, spread)).alias("every")

    def blended(c: str) -> Column:
        above = F.col(f"every.{c}")
        for level in ("by_lang", "own"):
            n = F.col(f"{level}.n")
            above = (n * F.col(f"{level}.{c}") + weight * above) / (n + weight)
        return above.alias(c)

    joined = own.join(by_lang, F.col("own.lang").eqNullSafe(F.col("_lang"))).join(every)
    return joined.select("own.lang", "own.source", F.struct(*map(blended, SHARES)).alias("limit"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Per document its measures, ``base_failed`` and ``kept``.

    ``base_failed`` is true under 10 words or when over a fifth of the words stand in repeated
    five-word windows. Documents without language or source form groups of their own.
    """
    measured = stored(text_measures(with_key(docs, "lang", "source")).drop("text"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed).withColumns(_shares())
    limits = adaptive_thresholds(measured.where(~F.col("base_failed")))
    limits = limits.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "limit")
    unusual = reduce(lambda a, b: a | b, [F.col(c) > F.col("limit")[c] for c in SHARES])
    return measured.join(
        limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left",
    ).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
             (~F.col("base_failed") & ~F.coalesce(unusual, F.lit(False))).alias("kept"), *SHARES, "key")


def kept_documents(docs: DataFrame) -> DataFrame:
    """The documents, all columns, that pass the fixed and the adaptive rules."""
    failed = quality_verdicts(docs).where("not kept").select("key").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    return rows.join(failed, "key", "left_anti").select("row.*")
