"""Remove passages of many words that occur more than once in a collection.

Passages grow level by level. First only short seeds are compared, and of all seeds inside a
passage only the one with the lowest hash: equal passages pick the same seed. Seeds that occur
once are done with. The others are extended to the whole stretch of passages that picked them,
more than twice as long: equal stretches repeat every passage in them. What is still alone,
mostly the edges of copied text, is compared passage by passage.

Hashes have 64 bits, and a passage must meet its like at every level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.filters import bit_filter, lets_through
from quarry.llm.frames import stored, with_key
from quarry.llm.words import Words, group_hashes, window_hashes, word_slices


def _first_lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the first lowest value of every ``width`` consecutive ones.

    The lowest of a long run is the lower of those of two shorter ones, so run lengths double.
    """
    best, have = np.arange(len(values)), 1
    while have < width:
        step = min(have, width - have)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        have += step
    return best


def _stretches(w: Words, size: int, seed: int) -> dict[str, np.ndarray]:
    """Neighbouring passages that picked the same seed, for all texts of a slice.

    ``text``: index in the slice; ``at``: first passage, counted in words from the text's start;
    ``starts``: number of passages; ``copies``: how often the same stretch follows itself, as in
    a word repeated over and over.
    """
    n = len(w.hashes) - size + 1
    empty = np.zeros(0, np.int64)
    if n <= 0:
        return dict.fromkeys(("text", "at", "starts", "copies", "seed", "stretch"), empty)
    seeds = window_hashes(w.hashes, seed)
    picked = _first_lowest(seeds, size - seed + 1)
    text = np.repeat(np.arange(len(w)), np.diff(w.rows))[:n]
    valid = np.flatnonzero(np.arange(n) + size <= w.rows[text + 1])
    if not len(valid):
        return dict.fromkeys(("text", "at", "starts", "copies", "seed", "stretch"), empty)
    new = np.ones(len(valid), bool)
    new[1:] = (picked[valid[1:]] != picked[valid[:-1]]) | (text[valid[1:]] != text[valid[:-1]])
    first = np.flatnonzero(new)
    low = valid[first]
    starts = np.diff(np.append(first, len(valid)))
    stretch = group_hashes(window_hashes(w.hashes, size), low, starts)
    again = np.zeros(len(low), bool)
    again[1:] = (stretch[1:] == stretch[:-1]) & (text[low[1:]] == text[low[:-1]]) & (low[1:] == low[:-1] + starts[:-1])
    head = np.flatnonzero(~again)
    copies = np.diff(np.append(head, len(low)))
    low, one = low[head], starts[head]
    return {"text": text[low], "at": low - w.rows[text[low]], "starts": one * copies, "copies": copies,
            "seed": seeds[picked[low]].view(np.int64), "stretch": stretch[head].view(np.int64)}


def _seed_counts(size: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_stretches(w, size, seed) for w in word_slices(batch["text"])]
            if parts:
                seeds, where = np.unique(np.concatenate([p["seed"] for p in parts]).astype(np.int64), return_inverse=True)
                copies = np.concatenate([p["copies"] for p in parts])
                n = np.minimum(np.bincount(where, copies, len(seeds)), 2).astype(np.int8)
                yield pa.RecordBatch.from_arrays([pa.array(seeds), pa.array(n)], ["seed", "n"])
    return run


def _stretch_rows(size: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            for w in word_slices(batch["text"]):
                s = _stretches(w, size, seed)
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[w.first + s["text"]]), pa.array(s["at"].astype(np.int32)),
                    pa.array(s["starts"].astype(np.int32)), pa.array(s["copies"].astype(np.int32)),
                    pa.array(s["seed"]), pa.array(s["stretch"])],
                    ["key", "at", "starts", "copies", "seed", "stretch"])
    return run


def _passages(size: int, seed: int, asked: np.ndarray):
    """Hash of every passage in the stretches whose seed the filter lets through."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            for w in word_slices(batch["text"]):
                s = _stretches(w, size, seed)
                through = lets_through(asked, s["seed"].astype(np.int64))
                text, at, starts = (s[c][through] for c in ("text", "at", "starts"))
                one = np.repeat(np.arange(len(at)), starts)
                place = at[one] + np.arange(len(one)) - np.repeat(np.cumsum(starts) - starts, starts)
                hashes = window_hashes(w.hashes, size).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[w.first + text[one]]), pa.array(place.astype(np.int32)),
                    pa.array(hashes[w.rows[text[one]] + place])], ["key", "at", "passage"])
    return run


def _without(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, spans in zip(batch["text"], batch["spans"]):
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                if spans.is_valid and len(spans):
                    at = spans.values.field("at").to_numpy()
                    end = at + spans.values.field("starts").to_numpy() + size - 1
                    depth = np.bincount(at, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])
    return run


def _split(asked: np.ndarray, inside: bool):
    """Rows whose key the filter lets through, or the others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(lets_through(asked, batch["key"].to_numpy()) == inside))
    return run


def repeated_passages(docs: DataFrame, size: int = 35) -> DataFrame:
    """Passages of ``size`` words that start anywhere else too: ``key, at, starts``, that is
    ``starts`` passages one after another from word ``at`` on. ``docs`` has ``key`` and ``text``."""
    seed = max(1, -(-size // 4))
    common = (
        docs.select("text").mapInArrow(_seed_counts(size, seed), "seed long, n byte")
        .groupBy("seed").agg(F.sum("n").alias("n")).where("n > 1").select("seed")
    )
    found = stored(docs.select("key", "text").mapInArrow(
        _stretch_rows(size, seed), "key long, at int, starts int, copies int, seed long, stretch long",
    ).join(common, "seed", "left_semi"))
    like = stored(found.groupBy("seed", "stretch").agg(F.sum("copies").alias("n")))
    whole = found.join(like.where("n > 1"), ["seed", "stretch"], "left_semi").select("key", "at", "starts")
    # A stretch that stands alone can share passages only with another stretch of the same seed.
    edges = like.groupBy("seed").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    passages = stored(docs.select("key", "text").mapInArrow(
        _passages(size, seed, bit_filter(edges.select("seed"))), "key long, at int, passage long"))
    twice = passages.groupBy("passage").agg(F.count("*").alias("n")).where("n > 1").select("passage")
    single = passages.join(twice, "passage", "left_semi").select("key", "at", F.lit(1).alias("starts"))
    return whole.unionByName(single)


def without_repeated_passages(docs: DataFrame, size: int = 35) -> DataFrame:
    """Every document with the words that stay once all repeated passages are gone.

    Returns ``doc_id, n_words, n_removed, kept``. All occurrences go, the first one too. Texts
    under ``size`` words, empty and null texts lose nothing. A row repeated whole is a copy like
    any other.
    """
    texts = with_key(docs)
    spans = stored(repeated_passages(texts, size).distinct().groupBy(F.col("key").alias("_key")).agg(
        F.collect_list(F.struct("at", "starts")).alias("spans")))
    # Only texts that may lose something are shuffled to meet their spans.
    asked = bit_filter(spans.select("_key"))
    part = lambda inside: texts.mapInArrow(_split(asked, inside), "doc_id long, text string, key long")
    some = part(True).join(spans, F.col("key") == F.col("_key"), "left").select("doc_id", "text", "spans")
    rows = part(False).select("doc_id", "text", F.lit(None).cast(some.schema["spans"].dataType).alias("spans")).unionByName(some)
    return rows.mapInArrow(_without(size), "doc_id long, n_words long, n_removed long, kept string")


def passage_report(docs: DataFrame, size: int = 35) -> DataFrame:
    """Per document its number of words, how many went, and a digest of those that stay."""
    return without_repeated_passages(docs, size).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
