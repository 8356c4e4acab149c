"""Rearranged texts against plain slicing, and the way back to the original."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import fill_in_middle as fim


def by_slicing(i, text):
    """The same rule with Python's own slices over code points."""
    text, n = text or "", len(text or "")
    digest = hashlib.sha256(f"1:{i}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, suffix + prefix + middle
    return n, "psm", a, b - a, prefix + suffix + middle


def test_cuts_between_words(spark):
    text = "  one two\tthree  vier\n"
    df = spark.createDataFrame([(i, text) for i in range(50)] + [(None, text), (99, " \n")], "doc_id long, text string")
    out = fim.fill_in_middle(df, percent=100, marks=("(", "[", "{"), unit=r"\S+").withColumn("restored", fim.original_text(("(", "[", "{")))
    rows = out.collect()
    assert {r.n for r in rows} == {4, 0} and {r.restored for r in rows} == {text, " \n"}
    ends = {0, 6, 10, 17, len(text)}
    assert {r.prefix_chars for r in rows} | {r.prefix_chars + r.middle_chars for r in rows} == ends


@pytest.mark.parametrize("n", [0, 1, 15, 16, 17, 255, 256, 257, 5000])
def test_every_rank_is_found(n):
    widths = np.random.default_rng(n).integers(1, 9, n)
    built = fim.lanes(widths)
    before = np.concatenate(([0], np.cumsum(widths)))
    ranks = range(n + 1) if n < 300 else range(0, n + 1, 37)
    assert [fim.place(built, r) for r in ranks] == [before[r] for r in ranks]


def test_other_seed_cuts_elsewhere(spark):
    df = spark.createDataFrame([(i, "abcdefgh" * 20) for i in range(40)], "doc_id long, text string")
    one, two = (fim.fill_in_middle(df, seed=s).agg(F.sum("prefix_chars")).first()[0] for s in (1, 2))
    assert one != two
