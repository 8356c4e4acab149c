"""Score documents by how well a language model learnt from the collection predicts them.

Two models are learnt from the training documents. The word model counts whole words and adds
one to every count. The byte model predicts by partial matching: a trie of byte contexts gives
each next byte the share it had in the longest context that has seen it. Leaving a context costs
its escape share (number of different followers over all followers plus that number), and the
followers it had are excluded in the shorter context.

The trie is a table with a row for every run of bytes in the collection, so it grows with it. A
run stands for a context and the byte behind it; each depth is worked out from the one below with
a join on the shorter run and a window over the at most 256 followers of a context. Tasks hold the
shares of frequent runs and the counts of frequent words in tables of fixed size; all others are
joined, with equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.frames import stored
from quarry.llm.words import Words, word_slices

#: Bytes in the longest context. With the byte behind it a run must fit into seven bytes.
DEPTH = 5
#: Places for the runs whose shares every task holds (67 MB), a prime. The two most frequent of those that fall on a place have it.
PLACES = 2_097_143
#: Words whose counts every task holds (2 MB).
HELD_WORDS = 1 << 17
#: Runs and words a task gathers before it passes them on.
GATHERED = 1 << 21
#: Runs and words of a text without a place there.
REST = pa.list_(pa.struct([("is_run", pa.bool_()), ("name", pa.int64())]))
#: The end of a text counts as a word of its own, under this hash.
_END = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of several folds by the CRC-32 of its id; without id: no."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def _runs(w: Words) -> np.ndarray:
    """For every byte of every text, and a zero behind each text, that byte and the ``DEPTH``
    bytes before it as one number. Zeros stand before a text."""
    sizes = np.diff(w.offsets)
    gap = DEPTH + 1
    text = np.repeat(np.arange(len(sizes)), sizes)
    padded = np.zeros(len(w.data) + gap * len(sizes) + DEPTH, np.uint8)
    padded[np.arange(len(w.data)) + gap * text + DEPTH] = _LOWER[w.data]
    runs = np.zeros(len(padded) - DEPTH, np.uint64)
    for k in range(gap):
        runs <<= np.uint64(8)
        runs |= padded[k:len(runs) + k]
    wanted = np.ones(len(runs), bool)
    behind = w.offsets[1:] + gap * np.arange(len(sizes))
    for k in range(1, gap):
        wanted[behind + k] = False
    return runs[wanted]


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    names, where = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return names, np.bincount(where, np.concatenate([p[1] for p in parts]), len(names)).astype(np.int64)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of the training texts and runs of all texts with their numbers in the training texts."""
    def rows(is_run, parts):
        names, n = _summed(parts)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(names), is_run)), pa.array(names.view(np.int64)), pa.array(n)], ["is_run", "name", "n"])

    found: dict[bool, list] = {False: [], True: []}
    for batch in batches:
        for held_out in (False, True):
            for w in word_slices(batch.filter(pc.equal(batch["held_out"], held_out))["text"], lower=True):
                runs, n = np.unique(_runs(w), return_counts=True)
                found[True].append((runs, n * (not held_out)))
                if not held_out:
                    found[False].append(np.unique(w.hashes, return_counts=True))
                    found[False].append((np.array([_END], np.uint64), np.array([len(w)])))
                for is_run, parts in found.items():
                    if sum(len(p[0]) for p in parts) > GATHERED:
                        yield rows(is_run, parts)
                        parts.clear()
    for is_run, parts in found.items():
        if parts:
            yield rows(is_run, parts)


def byte_shares(runs: DataFrame) -> DataFrame:
    """What the trie gives the last byte of every run after the bytes before it.

    ``runs`` has ``run`` and ``n``, its number in the training texts, which may be 0. Returns
    ``run, n, share``. Without training all bytes are equally likely.
    """
    last = lambda count: F.col("run").bitwiseAND((1 << 8 * count) - 1)
    ends = F.array(*[F.struct(F.lit(k).alias("depth"), last(k + 1).alias("run")) for k in range(DEPTH + 1)])
    levels = stored(runs.select(F.inline(ends), "n").groupBy("depth", "run").agg(F.sum("n").alias("n")))
    context = Window.partitionBy(F.shiftright("run", 8))
    shares = None
    for depth in range(DEPTH + 1):
        level = levels.where(F.col("depth") == depth).select("run", "n")
        if shares is None:
            level = level.withColumn("lower", F.lit(1 / 256))
        else:
            shorter = shares.select(F.col("run").alias("end"), F.col("share").alias("lower"))
            level = level.join(shorter, last(depth) == F.col("end")).drop("end")
        seen = F.col("n") > 0
        level = level.select(
            "run", "n", "lower", F.sum("n").over(context).alias("total"), F.count_if(seen).over(context).alias("kinds"),
            F.sum(F.when(seen, F.col("lower")).otherwise(0.0)).over(context).alias("covered"))
        all_in = F.col("total") + F.col("kinds")
        # The rest of the shorter context's shares is never less than one byte in it has.
        escaped = F.col("kinds") / all_in * F.col("lower") / F.greatest(1 - F.col("covered"), F.col("lower"))
        shares = level.select("run", "n", F.when(F.col("total") == 0, F.col("lower")).when(
            seen, F.col("n") / all_in).otherwise(escaped).alias("share"))
    return shares


def _held_runs(costs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The two runs that have each place, and the logarithms of their shares."""
    place = F.col("run") % PLACES
    rank = F.row_number().over(Window.partitionBy(place).orderBy(F.desc("n"), "run"))
    rows = costs.withColumn("rank", rank).where("rank <= 2").select(
        (place * 2 + F.col("rank") - 1).alias("at"), "run", "cost").toArrow()
    at = rows["at"].to_numpy()
    # No run is as large as this, so it marks free places.
    runs, cost = np.full(2 * PLACES, np.iinfo(np.int64).max), np.zeros(2 * PLACES)
    runs[at], cost[at] = rows["run"].to_numpy(), rows["cost"].to_numpy()
    return runs.view(np.uint64), cost


def _scores(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, logs, runs, costs = model.value
        for batch in batches:
            size, known, base, score, rest = [], [], [], [], []
            for w in word_slices(batch["text"], lower=True):
                text = np.repeat(np.arange(len(w)), np.diff(w.rows))
                place = np.minimum(np.searchsorted(names, w.hashes), len(names) - 1)
                held = names[place] == w.hashes
                size.append(np.diff(w.rows) + 1)
                known.append(np.bincount(text, held, len(w)))
                base.append(np.bincount(text, np.where(held, logs[place], 0), len(w)))
                own = _runs(w)
                at = (own % np.uint64(len(runs) // 2)).astype(np.int64) * 2
                at += runs[at] != own
                there = runs[at] == own
                begin = w.offsets[:-1] + np.arange(len(w))
                score.append(np.add.reduceat(np.where(there, costs[at], 0), begin))
                # Runs and words without a place, text by text.
                of_run = np.repeat(np.arange(len(w)), np.diff(w.offsets) + 1)[~there]
                of = np.concatenate((of_run, text[~held]))
                order = np.argsort(of, kind="stable")
                missing = pa.StructArray.from_arrays([
                    pa.array((np.arange(len(of)) < len(of_run))[order]),
                    pa.array(np.concatenate((own[~there], w.hashes[~held]))[order].view(np.int64))], ["is_run", "name"])
                ends = np.concatenate(([0], np.cumsum(np.bincount(of, minlength=len(w))))).astype(np.int32)
                rest.append(pa.ListArray.from_arrays(pa.array(ends), missing))
            both = lambda parts, kind: pa.array(np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], both(size, np.int64), both(known, np.int64), both(base, np.float64),
                 both(score, np.float64), pa.concat_arrays(rest) if rest else pa.array([], REST)],
                ["doc_id", "held_out", "n_tokens", "known", "base", "score", "rest"])
    return run


def score_documents(docs: DataFrame, folds: int = 7, held_out: int = 2) -> DataFrame:
    """Per document the log10 probability of its text under both models.

    Learns from all documents outside the held-out fold. ``base_score`` is that of the word
    model, ``score`` that of the byte model, A-Z read as lower case. ``n_tokens`` counts words
    and the text's end, ``n_known`` those seen in training, ``train_tokens`` all in training.
    Null and empty texts consist of their end alone. Without any training text every word and
    every byte is equally unlikely.
    """
    rows = docs.select("doc_id", in_fold(F.col("doc_id"), folds, held_out).alias("held_out"), "text")
    counted = stored(
        rows.select("held_out", "text").mapInArrow(_counts, "is_run boolean, name long, n long")
        .groupBy("is_run", "name").agg(F.sum("n").alias("n")))
    words = counted.where("not is_run")
    total, distinct, texts = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.max(F.when(F.col("name") == _END, F.col("n"))), F.lit(0))).first()
    held = words.orderBy(F.desc("n"), "name").limit(HELD_WORDS).select("name", "n").toArrow()
    names = held["name"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(names)
    names = names[order] if len(names) else np.zeros(1, np.uint64)
    logs = np.log10(held["n"].to_numpy().astype(np.float64) + 1)[order] if held.num_rows else np.zeros(1)
    costs = stored(byte_shares(counted.where("is_run").select(F.col("name").alias("run"), "n")).select(
        "run", "n", F.log10("share").alias("cost")))
    model = docs.sparkSession.sparkContext.broadcast((names, logs, *_held_runs(costs)))
    scored = stored(rows.mapInArrow(
        _scores(model),
        "doc_id long, held_out boolean, n_tokens long, known long, base double, score double, "
        "rest array<struct<is_run:boolean,name:long>>",
    ).withColumn("row", F.monotonically_increasing_id()))
    values = words.select("is_run", "name", F.log10(F.col("n") + 1).alias("value")).unionByName(
        costs.select(F.lit(True).alias("is_run"), F.col("run").alias("name"), F.col("cost").alias("value")))
    of = lambda is_run: F.sum(F.when(F.col("is_run") == is_run, F.col("value")).otherwise(0.0))
    rare = (
        scored.select("row", F.inline("rest")).join(values, ["is_run", "name"])
        .groupBy(F.col("row").alias("_row")).agg(
            F.count_if(~F.col("is_run")).alias("more"), of(False).alias("logs"), of(True).alias("cost"))
    )
    return scored.join(rare, F.col("row") == F.col("_row"), "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0)) + (1 if total else 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + float(np.log10(texts + 1)) + F.coalesce("logs", F.lit(0.0))
         - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (F.col("score") + F.coalesce("cost", F.lit(0.0))).alias("score"))
