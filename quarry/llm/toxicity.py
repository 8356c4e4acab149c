"""Score texts for toxicity with gradient-boosted trees over a few dense measures.

The measures are shares of a text's words or characters: listed insults, words that labelled
toxic texts use far more than others, such words near a second-person pronoun, capitals,
punctuation, and words with digits or symbols inside them. Isotonic regression on labelled texts
that the trees have not seen turns their output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.frames import stored
from quarry.llm.lm_scoring import in_fold
from quarry.llm.words import NON_LETTERS, Words, word_slices

INSULTS = (
    "ass", "asshole", "bastard", "bitch", "clown", "coward", "creep", "crap", "cretin", "damn", "disgusting", "dumb",
    "fool", "freak", "garbage", "idiot", "idiotic", "imbecile", "jerk", "kill", "liar", "loser", "moron", "pathetic",
    "pig", "scum", "shit", "shut", "stupid", "trash", "ugly", "vermin", "worthless",
    "arschloch", "dumm", "depp", "idioten", "connard", "imbécile", "salaud", "estúpido", "idiota", "imbécil", "tonto",
)
SECOND_PERSON = ("you", "your", "yours", "yourself", "youre", "ur", "du", "dich", "dir", "dein", "tu", "toi", "te", "vous", "usted", "tú")
MEASURES = ("listed", "learnt", "near_you", "you", "capitals", "exclaims", "punctuation", "disguised", "length")
REACH = 5
#: Most labelled texts to learn from. More add little to trees over nine measures.
SAMPLE = 20_000
LEARNT_WORDS = 200


def word_hashes(words: tuple[str, ...]) -> np.ndarray:
    found = [w.hashes for w in word_slices(pa.array(words), lower=True, breaks=NON_LETTERS)]
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def _per_byte(marks: np.ndarray, w: Words) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(marks)))
    return (total[w.offsets[1:]] - total[w.offsets[:-1]]).astype(np.float64)


def _measures(w: Words, listed: np.ndarray, learnt: np.ndarray, you: np.ndarray) -> np.ndarray:
    """One row per text, one column per entry of ``MEASURES``."""
    text = np.repeat(np.arange(len(w)), np.diff(w.rows))
    per_text = lambda marks: np.bincount(text, marks, len(w))
    is_listed, is_learnt, is_you = (np.isin(w.hashes, x) for x in (listed, learnt, you))
    at = np.flatnonzero(is_you)
    near = np.zeros(len(w.hashes), bool)
    for k in range(-REACH, REACH + 1):
        place = at + k
        good = (place >= 0) & (place < len(near))
        near[place[good]] |= text[place[good]] == text[at[good]]
    words = np.maximum(np.diff(w.rows), 1)
    data = w.data
    upper, lower = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
    letter = upper | lower | (data >= 128)
    mark = ~letter & (data > 32)
    inside = np.zeros(len(data), bool)
    inside[1:-1] = mark[1:-1] & letter[:-2] & letter[2:] & (data[1:-1] != 39) & (data[1:-1] != 45)
    size = np.maximum(np.diff(w.offsets), 1)
    return np.column_stack([
        per_text(is_listed) / words, per_text(is_learnt) / words, per_text(near & (is_listed | is_learnt)) / words,
        per_text(is_you) / words, _per_byte(upper, w) / np.maximum(_per_byte(letter, w), 1), _per_byte(data == 33, w) / words,
        _per_byte(mark, w) / size, _per_byte(inside, w) / words, np.log1p(np.diff(w.rows)),
    ])


def _measured(learnt: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, you = word_hashes(INSULTS), word_hashes(SECOND_PERSON)
        for batch in batches:
            rows = [_measures(w, listed, learnt, you) for w in word_slices(batch["text"], lower=True, breaks=NON_LETTERS)]
            flat = np.concatenate(rows).reshape(-1) if rows else np.zeros(0)
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * len(MEASURES)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                ["doc_id", "held_out", "measures"])
    return run


def _words_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of a batch each word stands."""
    for batch in batches:
        toxic = batch["toxic"].to_numpy()
        names, labels = [], []
        for w in word_slices(batch["text"], lower=True, breaks=NON_LETTERS):
            for i in range(len(w)):
                own = np.unique(w.hashes[w.rows[i]:w.rows[i + 1]])
                names.append(own)
                labels.append(np.full(len(own), toxic[w.first + i]))
        if names:
            found, where = np.unique(np.concatenate(names), return_inverse=True)
            label = np.concatenate(labels)
            count = lambda marks: pa.array(np.bincount(where, marks, len(found)).astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), count(label), count(1 - label)], ["word", "toxic", "other"])


def learnt_words(texts: DataFrame, limit: int = LEARNT_WORDS, ratio: float = 8.0, least: int = 5) -> np.ndarray:
    """Hashes of words at least ``ratio`` times likelier in toxic texts (``text, toxic``), and in
    ``least`` of them or more."""
    counts = texts.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(
        _words_by_label, "word long, toxic long, other long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    n = texts.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    lift = (F.col("toxic") / (n[0] + 1)) / ((F.col("other") + 1) / (n[1] - n[0] + 1))
    top = counts.where(F.col("toxic") >= least).where(lift >= ratio).orderBy(F.desc(lift), "word").limit(limit)
    return np.array([r["word"] for r in top.collect()], np.int64).view(np.uint64)


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, sample: int = SAMPLE) -> DataFrame:
    """Per document ``held_out``, ``score`` (0 to 1) and ``predicted``.

    Learns from labelled documents outside the held-out fold, at most about ``sample`` of them. Of
    repeated labels the highest counts; null labels are ignored. Null and empty texts are scored
    like any text without words. With only one kind of label
    to learn from every score is the share of toxic ones.
    """
    known = labels.where("toxic is not null").groupBy(F.col("doc_id").alias("_id")).agg(F.max("toxic").alias("toxic"))
    known = known.where(~in_fold(F.col("_id"), folds, held_out) & F.col("_id").isNotNull())
    share = min(1.0, sample / max(known.count(), 1))
    known = stored(known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < share * 1_000_000))
    n, toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    rows = docs.select("doc_id", in_fold(F.col("doc_id"), folds, held_out).alias("held_out"), "text")
    constant = F.lit(toxic / n if n else 0.0)
    same = rows.select("doc_id", "held_out", constant.alias("score"), (constant >= 0.5).cast("int").alias("predicted"))
    if not 0 < toxic < n:
        return same
    # A quarter of the labels only sets the scale of the scores; nothing else is learnt from it.
    known = F.broadcast(known.withColumn("part", F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(4))))
    words = learnt_words(rows.join(known.where("part > 0"), F.col("doc_id") == F.col("_id")).select("text", "toxic"))
    measured = stored(rows.mapInArrow(_measured(words), "doc_id long, held_out boolean, measures array<double>"))
    measured = measured.withColumn("features", array_to_vector("measures"))
    labelled = measured.join(known, F.col("doc_id") == F.col("_id")).select(
        "features", F.col("toxic").cast("double").alias("label"), "part")
    labelled = stored(labelled.coalesce(8))
    least, most = labelled.where("part > 0").agg(F.min("label"), F.max("label")).first()
    if least == most:
        return same
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=7, predictionCol="side").fit(labelled.where("part > 0"))
    unseen = labelled.where("part = 0")
    unseen = labelled if unseen.isEmpty() else unseen
    scale = IsotonicRegression(featuresCol="probability", featureIndex=1, predictionCol="score").fit(trees.transform(unseen))
    return scale.transform(trees.transform(measured)).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
