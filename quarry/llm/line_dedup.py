"""Remove blocks of lines that stood in an earlier document or earlier in the same one.

Every three consecutive lines form a window, and windows overlap. The first occurrence of a
window in the whole collection stays (lowest ``doc_id``, then first in the text); the lines of
all later ones go. Lines are compared word by word, so white space does not matter, and blank
lines are not counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.frames import stored, with_key
from quarry.llm.words import Words, group_hashes, window_hashes, word_slices

WINDOW = 3
_NO_ID = (1 << 63) - 1


def _line_windows(w: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first line and hash of every window of lines that holds ``size`` lines with words."""
    if not len(w.hashes):
        return (np.zeros(0, np.int64),) * 3
    text = np.repeat(np.arange(len(w)), np.diff(w.rows))
    line = np.cumsum(w.data == 10)[w.starts]
    first = np.flatnonzero(np.concatenate(([True], (line[1:] != line[:-1]) | (text[1:] != text[:-1]))))
    lines = group_hashes(w.hashes, first, np.diff(np.append(first, len(w.hashes))))
    of = text[first]
    place = np.arange(len(of)) - np.searchsorted(of, of)
    hashes = window_hashes(lines, size).view(np.int64)
    whole = np.flatnonzero(of[:len(hashes)] == of[size - 1:]) if len(hashes) else np.zeros(0, np.int64)
    return of[whole], place[whole], hashes[whole]


def _window_rows(size: int):
    """A row per window: its hash, where it is, and whether the same text had it before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = batch["key"].to_numpy(), batch["id"].to_numpy()
            for w in word_slices(batch["text"]):
                text, place, hashes = _line_windows(w, size)
                order = np.lexsort((place, hashes, text))
                again = np.zeros(len(text), bool)
                again[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
                yield pa.RecordBatch.from_arrays([
                    pa.array(hashes.astype(np.int64)), pa.array(ids[w.first + text]), pa.array(keys[w.first + text]),
                    pa.array(place.astype(np.int32)), pa.array(again)], ["window", "id", "key", "at", "again"])
    return run


def _without(size: int):
    """Texts without the lines of the windows in ``spans``; blank lines go with the line before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                lines = (text or "").split("\n")
                full = [i for i, line in enumerate(lines) if line.strip(" \t\n\v\f\r")]
                gone = {k for at in spans or () for k in range(at, at + size)}
                if gone:
                    ends = full[1:] + [len(lines)]
                    kept = lines[:full[0]]
                    for k, (a, b) in enumerate(zip(full, ends)):
                        if k not in gone:
                            kept += lines[a:b]
                    text = "\n".join(kept)
                texts.append(text)
                counts.append(len(full))
                removed.append(len(gone))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                ["row", "text", "n_lines", "n_removed"])
    return run


def without_repeated_lines(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``row`` (all columns of the document), ``text`` without repeated blocks of ``size`` lines,
    ``n_lines`` with words before, and ``n_removed`` of them.

    Null, empty and shorter texts stay as they are. Rows that share a ``doc_id`` count as one
    document and do not repeat each other; a null id comes after all others.
    """
    named = with_key(docs).withColumn("id", F.coalesce("doc_id", F.lit(_NO_ID)))
    windows = named.select("key", "id", "text").mapInArrow(
        _window_rows(size), "window long, id long, key long, at int, again boolean")
    first = windows.groupBy("window").agg(
        F.min("id").alias("keeper"), F.max("id").alias("last"), F.max("again").alias("twice"),
    ).where("keeper < last or twice").select(F.col("window").alias("repeated"), "keeper")
    later = windows.join(first, F.col("window") == F.col("repeated")).where("again or id > keeper")
    spans = stored(later.groupBy(F.col("key").alias("_key")).agg(F.collect_set("at").alias("spans")))
    rows = docs.select(F.struct("*").alias("row"), "text", F.xxhash64("doc_id", "text").alias("key"))
    joined = rows.join(spans, F.col("key") == F.col("_key"), "left").select("row", "text", "spans")
    schema = docs.select(F.struct("*").alias("row")).schema.add("text", "string").add("n_lines", "long").add("n_removed", "long")
    return joined.mapInArrow(_without(size), schema)


def line_dedup_report(docs: DataFrame) -> DataFrame:
    """Per document its cleaned text, the number of its lines and how many went."""
    return without_repeated_lines(docs.select("doc_id", "text")).select("row.doc_id", "n_lines", "n_removed", "text")


def documents_without_repeated_lines(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """The documents, all columns, with cleaned texts; those that lose every line go. A column
    ``n_chars`` is brought up to date."""
    cleaned = without_repeated_lines(docs, size).where("n_removed = 0 or n_removed < n_lines")
    new = {"text": F.col("text"), "n_chars": F.when(F.col("row.text").isNotNull(), F.length("text")).cast("long")}
    return cleaned.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
