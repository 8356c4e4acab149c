"""Personal data in texts: patterns propose spans, checksums confirm them, context decides.

Spans are counted in code points, end exclusive. Patterns are written so that a match starts
at the first character that could begin one and never gives characters back, which keeps them
linear on long runs of digits or letters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of an account number, without spaces, in each country.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:" + "|".join(
        rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_LENGTHS.items()
    ) + r")(?![A-Za-z0-9])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "access_key": r"(?<![A-Za-z0-9_-])(?:AKIA[0-9A-Z]{16}|gh[opsu]_[A-Za-z0-9]{36}|xox[abp]-[A-Za-z0-9-]{10,200}+)(?![A-Za-z0-9_-])"
                  r"|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----",
    "secret": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{20,}+",
}
#: What must stand in a text for the pattern to match at all: a cheap test for most texts.
HINTS = {"email": "@", "ip": ".", "phone": "+", "national_id": "-"}
#: Words before or after a span that make it likelier to be personal data, and the reach in characters.
CONTEXT = {
    "iban": r"(?i)iban|account|konto|compte|cuenta|bank",
    "national_id": r"(?i)ssn|social|security|tax|passport|ausweis|identi",
    "secret": r"(?i)token|secret|passw|api.?key|access.?key|bearer|credential",
}
REACH = 40
#: Score of a span by its form alone, and what nearby words add. Spans of 0.5 and over count.
FORM_SCORE = {"iban": 0.6, "national_id": 0.3, "secret": 0.3}
CONTEXT_SCORE = 0.3
#: Matches that are placed one after the other; a growing list is copied at every step, so it is kept short.
BLOCK = 128


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod97(value: Column) -> Column:
    """Remainder of an account number by 97, letters read as 10 to 35, a character at a time."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4)), "")
    def step(rest: Column, c: Column) -> Column:
        letter = F.ascii(c) >= 65
        number = F.when(letter, F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
        return F.when(c == "", rest).otherwise((rest * F.when(letter, 100).otherwise(10) + number) % 97)
    return F.aggregate(turned, F.lit(0), step)


def _confirmed(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    if kind == "iban":
        return _mod97(value) == 1
    return F.lit(True)


def _spans(text: Column, kind: str) -> Column:
    """Confirmed spans of one kind as ``array<struct<start, end>>`` in text order.

    The pieces between the matches and the matches themselves add up to the text, so their
    lengths give every position.
    """
    pattern = F.lit(PATTERNS[kind])
    pieces, found = F.split(text, PATTERNS[kind], -1), F.regexp_extract_all(text, pattern, F.lit(0))
    columns = [pieces.alias("piece"), found.alias("match")]
    if kind in CONTEXT:
        later = lambda parts, by: F.slice(parts, F.lit(1 + by), F.size(parts))
        columns += [F.concat(F.array(F.lit("")), parts).alias(name) for parts, name in ((pieces, "piece_before"), (found, "match_before"))]
        columns += [later(pieces, 1).alias("next"), later(found, 1).alias("next_match"), later(pieces, 2).alias("after")]
    empty = F.expr("cast(array() as array<struct<start:int,end:int>>)")
    near = lambda take, x, *parts: take(F.concat(*[take(F.coalesce(x[p], F.lit("")), F.lit(REACH)) for p in parts]), F.lit(REACH))

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["piece"])
        end = start + F.length(x["match"])
        good = x["match"].isNotNull() & _confirmed(kind, x["match"])
        if kind in CONTEXT:
            named = near(F.right, x, "piece_before", "match_before", "piece").rlike(CONTEXT[kind]) | near(
                F.left, x, "next", "next_match", "after").rlike(CONTEXT[kind])
            good = good & (F.lit(FORM_SCORE[kind]) + F.when(named, CONTEXT_SCORE).otherwise(0.0) >= 0.5)
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(F.coalesce(end, start).alias("at"), F.when(good, F.array_append(state["out"], span)).otherwise(state["out"]).alias("out"))

    def placed(every: Column) -> Column:
        """Spans within each block of matches, then moved by the length of the blocks before."""
        blocks = F.transform(F.sequence(F.lit(0), (F.size(every) - 1).cast("int"), F.lit(BLOCK)), lambda k: F.aggregate(
            F.slice(every, k + 1, F.lit(BLOCK)), F.struct(F.lit(0).alias("at"), empty.alias("out")), add))
        return F.transform(F.array(blocks), moved)[0]

    def moved(blocks: Column) -> Column:
        starts = F.aggregate(blocks, F.array(F.lit(0)), lambda ends, b: F.array_append(ends, F.element_at(ends, -1) + b["at"]))
        return F.flatten(F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)), lambda b, by: F.transform(
            b["out"], lambda s: F.struct((s["start"] + by).alias("start"), (s["end"] + by).alias("end")))))

    some = text.rlike(PATTERNS[kind])
    if kind in HINTS:
        some = F.contains(text, F.lit(HINTS[kind])) & some
    return F.when(some, F.transform(F.array(F.arrays_zip(*columns)), placed)[0]).otherwise(empty)


def personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add one column ``<kind>_spans`` per kind of personal data; null text has no spans."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns({f"{kind}_spans": _spans(body, kind) for kind in PATTERNS})


def span_text(kinds: tuple[str, ...]) -> Column:
    """All spans of the named kinds as ``kind:start:end``, joined by commas."""
    def written(kind: str) -> Column:
        return F.transform(f"{kind}_spans", lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
    return F.array_join(F.concat(*map(written, kinds)), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts, a digest and a list of the personal data in every document."""
    found = personal_data(docs.select("doc_id", "text")).drop("text")
    return found.select(
        "doc_id", *[F.size(f"{k}_spans").cast("long").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(span_text(KINDS), 256).alias("base_sha256"), span_text(tuple(PATTERNS)).alias("spans"))
