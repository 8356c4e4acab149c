"""Reorder texts so that a model learns to fill in a missing middle.

A text is cut in two places drawn from its id, and the middle moves to the end behind marks. The
cuts are ranks of units (code points, or whatever a pattern matches). An indexable skip list finds
them: its lowest lane has a link for every unit, each lane above joins links of the lane below, and
a link knows how many units and how many code points it passes. Going down from the widest lane
and adding up these widths gives the place of any rank in a few steps.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Links of a lane that one link of the next lane joins.
FAN = 16
#: Characters of output that are sent back at once, 16 MB or one text.
_OUT_CHARS = 1 << 24

MARKS = ("<P>", "<S>", "<M>")

Lane = tuple[np.ndarray, np.ndarray]


def unit_widths(text: str, unit: re.Pattern | None) -> np.ndarray:
    """Code points of every unit. What stands between two units belongs to the one before it,
    and what stands before the first belongs to the first."""
    if unit is None:
        return np.ones(len(text), np.uint8)
    starts = [m.start() for m in unit.finditer(text)]
    return np.diff(np.array([0, *starts[1:], len(text)])) if starts else np.zeros(0, np.int64)


def lanes(chars: np.ndarray) -> list[Lane]:
    """Lanes over units of these widths, the lowest first; a link is ``(units, code points)``."""
    built = [(np.ones(len(chars), np.uint8), chars)]
    while len(built[-1][0]) > FAN:
        first = np.arange(0, len(built[-1][0]), FAN)
        built.append(tuple(np.add.reduceat(width, first, dtype=np.int64) for width in built[-1]))
    return built


def place(built: list[Lane], rank: int) -> int:
    """Code points before the unit of this rank, or in the whole text if ``rank`` is their number."""
    link = units = chars = 0
    for wide, long in reversed(built):
        link *= FAN
        while link < len(wide) and units + int(wide[link]) <= rank:
            units += int(wide[link])
            chars += int(long[link])
            link += 1
    return chars


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2^32 that depend on the seed and the id alone, so a repeated task cuts alike."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def _rearranged(seed: int, percent: int, suffix_first: int, marks: Sequence[str], unit: str | None):
    prefix_mark, suffix_mark, middle_mark = marks
    pattern = re.compile(unit) if unit else None

    def one(doc_id: int | None, text: str) -> tuple[int, str, int | None, int | None, str]:
        built = lanes(unit_widths(text, pattern))
        n = len(built[0][0])
        a, b, whole, order = draws(seed, doc_id)
        if not text or whole % 100 >= percent or any(m in text for m in marks):
            return n, "plain", None, None, text
        start, end = (place(built, rank) for rank in sorted((a % (n + 1), b % (n + 1))))
        prefix, middle, suffix = prefix_mark + text[:start], middle_mark + text[start:end], suffix_mark + text[end:]
        if order % 100 < suffix_first:
            return n, "spm", start, end - start, suffix + prefix + middle
        return n, "psm", start, end - start, prefix + suffix + middle

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                rows.append((doc_id, *one(doc_id, text.as_py() or "")))
                size += len(rows[-1][-1])
                if size > _OUT_CHARS:
                    yield pack(rows)
                    rows, size = [], 0
            if rows:
                yield pack(rows)
    return run


def fill_in_middle(
    docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20,
    marks: Sequence[str] = MARKS, unit: str | None = None,
) -> DataFrame:
    """Every document with its text rearranged for filling in the middle.

    Returns ``doc_id``; ``n``, the number of units; ``form``: ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix, prefix, middle) or ``plain``; ``prefix_chars`` and ``middle_chars`` in code
    points, null if plain; ``output``. About ``percent`` of the texts are rearranged, of these
    ``suffix_first`` percent as ``spm``. ``marks`` open the prefix, suffix and middle; a text that
    holds one of them stays plain, as do empty and null texts (both come out empty). ``unit`` is a
    pattern whose matches must not be cut, for example ``\\S+``; a text without a match is cut
    nowhere and stays whole in its suffix. Repeated rows each count, and a null id draws its cuts
    like an empty one. Other columns are left out.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _rearranged(seed, percent, suffix_first, tuple(marks), unit),
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(marks: Sequence[str] = MARKS) -> Column:
    """The text as it was, from the columns ``output`` and ``form`` alone."""
    parts = F.split("output", "|".join(f"\\Q{m}\\E" for m in marks))
    return (
        F.when(F.col("form") == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(F.col("form") == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(F.col("output"))
    )
