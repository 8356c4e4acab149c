"""Find passages of benchmark items inside documents.

An item is cut into windows of consecutive words. Words are ordered by how rare they are in
the documents; a window can only occur where its rarest word does, so documents meet the
windows on that one word. Position and length then say where the window would have to lie, and
only there are the words compared. Documents are never shuffled: each word is looked up in a
broadcast block of windows whose size is bounded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.frames import stored, with_key

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Windows in one broadcast block, about 100 MB; a larger benchmark takes more passes.
BLOCK_WINDOWS = 200_000


def letter_words(text: Column) -> Column:
    """Runs of digits, ASCII letters (read as lower case) and non-ASCII characters."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """Every window of ``size`` words of every item; a shorter item is one window."""
    n = F.size("words")
    starts = F.when(n > 0, F.sequence(F.lit(1), F.greatest(n - size + 1, F.lit(1))))
    return (
        items.select(F.col("item_id").cast("string").alias("item_id"), letter_words(F.col("text")).alias("words"))
        .select("item_id", "words", F.explode(starts).alias("at"))
        .select("item_id", F.slice("words", F.col("at"), F.lit(size)).alias("window"))
        .withColumn("window_id", F.xxhash64("window"))
    )


def _rarest_words(words: DataFrame, windows: DataFrame) -> DataFrame:
    """Windows with their rarest word and its place; windows with a word that no document has
    cannot occur and are left out."""
    placed = windows.select("window_id", "window", F.posexplode("window").alias("place", "word"))
    vocabulary = placed.select(F.col("word").alias("known")).distinct()
    counts = (
        words.select(F.explode("words").alias("word"))
        .join(F.broadcast(vocabulary), F.col("word") == F.col("known"), "left_semi")
        .groupBy("word").agg(F.count("*").alias("n"))
    )
    found = placed.join(counts, "word", "left").groupBy("window_id", "window").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "place")).alias("rarest"))
    return found.where("rarest.n > 0").select(
        "window_id", "window", F.col("rarest.word").alias("rare"), F.col("rarest.place").alias("place"))


def window_matches(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Where windows occur in documents: ``key, doc_id, n_words, start, length, window_id``.

    Every document also has a row without a window, which carries its number of words.
    """
    words = with_key(docs).select("key", "doc_id", letter_words(F.col("text")).alias("words"))
    distinct = stored(windows.groupBy("window_id").agg(F.first("window").alias("window")))
    blocks = -(-distinct.count() // BLOCK_WINDOWS) or 1
    found = []
    for block in range(blocks):
        part = distinct.where(F.pmod("window_id", F.lit(blocks)) == block)
        index = _rarest_words(words, part)
        start = F.col("at") - F.col("place")
        fits = (start >= 0) & (start + F.size("window") <= F.size("words"))
        same = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")
        found.append(
            words.select("key", "doc_id", "words", F.posexplode_outer("words").alias("at", "word"))
            .join(F.broadcast(index), (F.col("word") == F.col("rare")) & fits & same, "left")
            .where(F.col("window_id").isNotNull() | (F.coalesce("at", F.lit(0)) == 0))
            .select("key", "doc_id", F.size("words").alias("n_words"), start.alias("start"),
                    F.size("window").alias("length"), "window_id"))
    return reduce(DataFrame.unionByName, found)


def contamination(docs: DataFrame, items: DataFrame, size: int = 13) -> DataFrame:
    """Per document: words, words hit by item windows, items found, and the verdict.

    A document is contaminated when a twentieth or more of its words are hit. Null and empty
    texts have no words and are clean; so is everything when there are no items. Rows repeated with
    id and text count as one document.
    """
    windows = stored(item_windows(items, size))
    matches = stored(window_matches(docs, windows))
    spans = F.array_sort(F.collect_set(F.when(F.col("window_id").isNotNull(), F.struct(
        F.col("start").alias("start"), (F.col("start") + F.col("length")).alias("end")))))
    step = lambda s, x: F.struct(
        (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], s["end"]))).alias("n"),
        F.greatest(s["end"], x["end"]).alias("end"))
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    per_doc = matches.groupBy("key").agg(F.first("doc_id").alias("doc_id"), F.max("n_words").cast("long").alias("n_words"), spans.alias("spans"))
    per_doc = per_doc.select(
        "key", "doc_id", "n_words", F.aggregate("spans", zero, step, lambda s: s["n"]).cast("long").alias("n_hit"))
    found = (
        matches.where("window_id is not null").select(F.col("key").alias("_key"), "window_id").distinct()
        .join(windows.select("window_id", "item_id").distinct(), "window_id")
        .groupBy("_key").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    return per_doc.join(found, F.col("key") == F.col("_key"), "left").select(
        "doc_id", "n_words", "n_hit", F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"), "key")


def clean_documents(docs: DataFrame, items: DataFrame, size: int = 13) -> DataFrame:
    """The documents, all columns, without contaminated ones."""
    found = contamination(docs, items, size).where("contaminated").select("key")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    return rows.join(found, "key", "left_anti").select("row.*")
