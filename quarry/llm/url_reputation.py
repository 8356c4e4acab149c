"""Filter page addresses by fixed rules and by the reputation of their hosts.

Pages with a known outcome (good or bad) tell about their host. Hosts with few such pages lean
on their registered domain, and that on its suffix: every level is a beta-binomial prior for the
next, as strong as the spread between its members allows. A host is blocked once the lower bound
of its share of bad pages lies above a limit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.frames import stored
from quarry.llm.quality import text_measures

#: Address start (host, then path) and what it means; the longest that fits an address wins.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Suffixes of more than one part under which names are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in", "co.za")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z as lower case) and path; both are empty for null and for text without ``://``."""
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, url.substr(mark + 3, F.length(url)))
    whole = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(whole, "^[^/?#]*", 0)
    path = F.regexp_extract(whole, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits a host or one above it and the start of the path, else null."""
    def fits(rule: str) -> Column:
        name, _, start = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
    ordered = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in ordered], F.lit(None).cast("string"))


def page_outcomes(pages: DataFrame) -> DataFrame:
    """``host, bad``: whether a page's visible text breaks the fixed quality rules or is full of
    symbols. Pages without html are bad."""
    text = F.regexp_replace(F.coalesce("html", F.lit("")), r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    text = reduce(lambda t, x: F.replace(t, F.lit(x[0]), F.lit(x[1])), (("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&")), text)
    host, _ = split_url(F.col("url"))
    measured = text_measures(pages.select(host.alias("host"), text.alias("text")))
    bad = ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
           | (20 * F.col("n_symbols") > F.col("word_chars")))
    return measured.select("host", bad.cast("int").alias("bad"))


def host_reputation(outcomes: DataFrame, spread: float = 1.645) -> DataFrame:
    """Per host the expected share of bad pages and its lower bound, ``spread`` deviations below."""
    parts = F.split("host", r"\.")
    long = F.substring_index("host", ".", -2).isin(*LONG_SUFFIXES)
    hosts = stored(outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")).withColumns({
        "suffix": F.when(long, F.substring_index("host", ".", -2)).otherwise(F.element_at(parts, -1)),
        "domain": F.when(long, F.substring_index("host", ".", -3)).otherwise(F.substring_index("host", ".", -2)),
    }))
    every = hosts.agg(((F.sum("bad") + 1) / (F.sum("n") + 2)).alias("prior"))
    above = None
    for level in ("suffix", "domain", "host"):
        keys = ["suffix", "domain", "host"][: ("suffix", "domain", "host").index(level) + 1]
        own = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        own = own.join(F.broadcast(every)) if above is None else own.join(above, keys[:-1])
        # Between members the share varies by more than chance alone explains: the less, the stronger the prior.
        gap = F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2) - F.col("n") * F.col("prior") * (1 - F.col("prior"))
        spreads = own.agg(
            F.try_divide(F.sum(gap), F.sum(F.col("n") * (F.col("n") - 1) * F.col("prior") * (1 - F.col("prior")))).alias("excess"))
        strength = 1 / F.least(F.greatest(F.coalesce("excess", F.lit(0.5)), F.lit(0.002)), F.lit(0.5)) - 1
        own = own.join(F.broadcast(spreads.select(strength.alias("strength"))))
        mean = (F.col("bad") + F.col("strength") * F.col("prior")) / (F.col("n") + F.col("strength"))
        above = own.select(*keys, mean.alias("prior"), (F.col("n") + F.col("strength")).alias("weight"))
    share = F.col("prior")
    return above.select("host", share.alias("bad_share"), (
        share - spread * F.sqrt(share * (1 - share) / (F.col("weight") + 1))).alias("lower_bound"))


def judge_pages(pages: DataFrame, rules: dict[str, str] = RULES, limit: float = 0.5) -> DataFrame:
    """Per page its host, path, the rule that fits and the verdict, ``allow`` or ``block``.

    Where no rule fits, the host's reputation decides. Pages without a usable address share one
    reputation.
    """
    host, path = split_url(F.col("url"))
    known = host_reputation(page_outcomes(pages)).withColumnRenamed("host", "_host")
    named = pages.select("page_id", host.alias("host"), path.alias("path"))
    named = named.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce(
        *[F.when(F.col("rule") == rule, F.lit(said)) for rule, said in rules.items()],
        F.when(F.col("lower_bound") > limit, F.lit("block")).otherwise(F.lit("allow")))
    return named.join(known, F.col("host") == F.col("_host"), "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "bad_share", "lower_bound")
