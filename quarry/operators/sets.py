"""Stacking frames whose headers differ."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def union_all(frames: Sequence[DataFrame], renames: Sequence[Mapping[str, str] | None] | None = None) -> DataFrame:
    """Stack frames by column name, keeping duplicates; ``bind_rows``.

    Each frame may first be renamed. Columns missing from a frame become NULL, but a column
    whose type differs between frames is an error instead of a silent coercion (a text
    column stacked on a number would otherwise be cast without warning).
    """
    if not frames:
        raise ValueError("nothing to stack")
    renames = list(renames or [None] * len(frames))
    named = [df.withColumnsRenamed(dict(r)) if r else df for df, r in zip(frames, renames)]
    seen: dict[str, str] = {}
    for df in named:
        for name, dtype in df.dtypes:
            if seen.setdefault(name, dtype) != dtype:
                raise ValueError(f"column {name!r} is {seen[name]} in one input and {dtype} in another")
    out = named[0]
    for df in named[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
