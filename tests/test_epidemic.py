import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions import lenient_int
from quarry.plans.epidemic import queries as q
from quarry.plans.epidemic import reports

PKG = "quarry.plans.epidemic"

CASES = [
    ("deaths_scan", q.deaths_scan, ["location", "date"]),
    ("vaccinations_scan", q.vaccinations_scan, ["location", "date"]),
    ("rollup_locations", q.rollup_locations, None),
    ("detail_rows", q.detail_rows, ["location", "date"]),
    ("death_rate", q.death_rate, ["location", "date"]),
    ("case_rate", q.case_rate, ["location", "date"]),
    ("peak_infection", q.peak_infection, ["HighestInfectionRate", "location"]),
    ("peak_deaths", q.peak_deaths, ["HighestDeathCount", "location"]),
    ("rollup_peak_deaths", q.rollup_peak_deaths, ["HighestDeathCount", "location"]),
    ("daily_totals", q.daily_totals, ["date"]),
    ("continent_summary", q.continent_summary, None),
    ("vaccination_progress", q.vaccination_progress, ["location", "date"]),
    ("vaccination_cte", q.vaccination_cte, None),
    ("vaccination_view", q.vaccination_view, None),
    ("rollup_check", q.rollup_check, None),
    ("totals_reconcile", q.totals_reconcile, None),
    ("load_panels", q.load_panels, None),
    ("panel_upsert", q.panel_upsert, None),
    ("weekly_incidence", reports.weekly_incidence, None),
    ("deaths_by_coverage", reports.deaths_by_coverage, None),
]


def test_lenient_int_edge_cases(spark):
    texts = ["12", "", None, "12.7", "-765", "abc", "-", " 5", "99999999999999999999", "1234.0"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(lenient_int("s")).collect()]
    assert got == [12, 0, None, 12, -765, 0, 0, 0, None, 1234]


def test_running_total_shares_equal_dates(spark):
    d = spark.createDataFrame(
        [("c", "A", dt.date(2021, 1, 1), 100), ("c", "A", dt.date(2021, 1, 2), 100), ("c", "A", dt.date(2021, 1, 2), 100)],
        "continent string, location string, date date, population bigint",
    )
    v = spark.createDataFrame(
        [("A", dt.date(2021, 1, 1), "5"), ("A", dt.date(2021, 1, 2), "")],
        "location string, date date, new_vaccinations string",
    )
    rows = q.vaccination_pairs(d, v).orderBy("date").collect()
    assert [r.RollingPeopleVaccinated for r in rows] == [5, 5, 5]
    assert rows[0].RollingPercentVaccinated == pytest.approx(5.0)


def test_upsert_is_idempotent(spark):
    schema = "iso_code string, continent string, location string, date date, population bigint, total_cases bigint, new_cases bigint, total_deaths bigint, new_deaths bigint, loaded_at timestamp_ntz"
    t0 = dt.datetime(2021, 1, 1)
    stored = spark.createDataFrame([("X", "c", "A", dt.date(2021, 1, 1), 1, 1, 1, 0, 0, t0)], schema)
    batch = spark.createDataFrame(
        [("X", "c", "A", dt.date(2021, 1, 1), 1, 1, 7, 0, 0, t0 + dt.timedelta(days=3)),
         ("X", "c", "A", dt.date(2021, 1, 2), 1, 2, 1, 0, 0, t0 + dt.timedelta(days=1))], schema)
    once = q.merge_latest(stored, batch)
    twice = q.merge_latest(once, batch)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.date: r.new_cases for r in once.collect()} == {dt.date(2021, 1, 1): 7, dt.date(2021, 1, 2): 1}


def _brute_rollup_drift(rows):
    latest = {}
    for r in rows:
        key = (r[2], r[3])
        if key not in latest or r[-1] > latest[key][-1]:
            latest[key] = r
    kept = list(latest.values())
    continents = {r[1] for r in kept if r[1]}
    out = {}
    for loc in sorted(continents):
        rolls = [r for r in kept if r[1] == "" and r[2] == loc]
        if not rolls:
            continue
        rep = {"days": len(rolls)}
        for name, i in (("new_cases", 6), ("new_deaths", 8)):
            checked, matched, gaps, bad = 0, 0, [], []
            for r in rolls:
                members = [m for m in kept if m[1] == loc and m[3] == r[3]]
                if r[i] is None or not members:
                    continue
                total = sum(m[i] for m in members if m[i] is not None)
                checked += 1
                gaps.append(abs(r[i] - total))
                if r[i] == total:
                    matched += 1
                else:
                    bad.append(r[3])
            rep[f"{name}_checked_days"] = checked
            rep[f"{name}_matched_days"] = matched
            rep[f"{name}_max_gap"] = max(gaps) if gaps else None
            rep[f"{name}_first_mismatch"] = min(bad) if bad else None
        out[loc] = rep
    return out


def test_rollup_drift_matches_brute_force(spark):
    schema = ("iso_code string, continent string, location string, date date, population bigint, "
              "total_cases bigint, new_cases bigint, total_deaths bigint, new_deaths bigint, loaded_at timestamp_ntz")
    d1, d2, d3 = dt.date(2021, 1, 1), dt.date(2021, 1, 2), dt.date(2021, 1, 3)
    t0, t1 = dt.datetime(2021, 2, 1), dt.datetime(2021, 3, 1)
    # made-up reports: two countries of Europe, its roll-up, a World roll-up and odd rows
    rows = [
        ("AA", "Europe", "A", d1, 1, 0, 5, 0, 1, t0),
        ("AA", "Europe", "A", d1, 1, 0, 5, 0, 1, t0),
        ("BB", "Europe", "B", d1, 1, 0, 7, 0, None, t0),
        ("AA", "Europe", "A", d2, 1, 0, 2, 0, 0, t0),
        ("AA", "Europe", "A", d2, 1, 0, 3, 0, 0, t1),
        ("CC", None, "C", d2, 1, 0, 100, 0, 9, t0),
        ("AGG_EU", "", "Europe", d1, 1, 0, 12, 0, 1, t0),
        ("AGG_EU", "", "Europe", d2, 1, 0, 2, 0, 0, t0),
        ("AGG_EU", "", "Europe", d2, 1, 0, 3, 0, None, t1),
        ("AGG_EU", "", "Europe", d3, 1, 0, 4, 0, 4, t0),
        ("AGG_W", "", "World", d1, 1, 0, 12, 0, 1, t0),
    ]
    got = {r.continent: r.asDict() for r in q.rollup_drift(spark.createDataFrame(rows, schema)).collect()}
    for rep in got.values():
        rep.pop("continent")
    want = _brute_rollup_drift(rows)
    assert got == want
    assert want["Europe"]["new_cases_checked_days"] == 2 and want["Europe"]["new_cases_matched_days"] == 2


def _reports(spark, rows):
    loaded = dt.datetime(2021, 6, 1)
    return spark.createDataFrame([("c", "A", d, p, n, m, loaded) for d, p, n, m in rows],
                                 "continent string, location string, date date, population bigint, new_cases bigint, new_deaths bigint, loaded_at timestamp_ntz")


def test_growth_needs_the_calendar_week_before(spark):
    # Made-up counts: 4 January is a Monday; the week of the 18th has no report, that of the 11th no count.
    day = lambda n: dt.date(2021, 1, n)
    rows = [(day(3), 1000, 5, 1), (day(4), 1000, 10, None), (day(10), 2000, None, None), (day(11), 0, None, 2), (day(25), None, 8, 0), (day(31), 500, -4, 0)]
    got = [tuple(r)[1:] for r in reports.weekly(_reports(spark, rows)).orderBy("week_start").collect()]
    assert got == [
        (dt.date(2020, 12, 28), 1, 5, 1, pytest.approx(500), None), (day(4), 2, 10, None, pytest.approx(500), 1.0),
        (day(11), 1, None, 2, None, None), (day(25), 2, 4, 0, pytest.approx(800), None)]


def test_coverage_counts_doses_up_to_the_day(spark):
    # Made-up counts: doses reported before the first and after the last report, a fall, exactly 20 percent.
    day = lambda n: dt.date(2021, 1, n)
    rows = [(day(2), 100, 10, 1), (day(4), 100, 20, 1), (day(6), 100, None, None), (day(8), 0, 5, 5)]
    doses = spark.createDataFrame([("A", day(1), "-5"), ("A", day(3), "20"), ("A", day(5), "12.5"), ("A", day(6), "900"), ("A", day(9), "50"), ("B", day(1), "99")],
                                  "location string, date date, people_vaccinated string")
    got = sorted(map(tuple, reports.by_coverage(_reports(spark, rows), doses).collect()))
    assert got == [(0, 1, 10, 1, pytest.approx(10)), (20, 1, 20, 1, pytest.approx(5)), (100, 1, None, None, None)]
