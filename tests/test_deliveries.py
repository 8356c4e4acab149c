"""Loading CSV ride files that the tests write themselves."""

import datetime as dt
import gzip

import pytest

from quarry.plans.trips.deliveries import load_ride_files, refused_rows
from quarry.plans.trips.queries import Q2_HEADERS, RIDE_COLUMNS
from quarry.sources import read_csv
from quarry.sources.schemas import _struct, _L, _S

# Made-up rides: names with commas, quotes, line breaks, outer spaces and non-ASCII letters.
NAMES = ['Clark, "North"\nSide', " Lake ", "Rue de l'Église\r\nEst", "#1 \\ back", 'ends "', "a\tb", "漢字"]
RIDES = [
    (k, f"2019-04-0{k + 1} 10:00:00.25", f"2019-04-0{k + 1} 11:00:00", 7, "1,783.0", 1, name, 2, "To", "Customer", "NA" if k % 2 else "", "1990.0")
    for k, name in enumerate(NAMES)]


def field(value):
    text = str(value)
    return '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text


def deliver(path, header, rows, end="\n"):
    text = end.join(",".join(map(field, row)) for row in [header, *rows]) + end
    with (gzip.open if path.suffix == ".gz" else open)(path, "wt", encoding="utf-8", newline="") as f:
        f.write(text)


def expected(k, name):
    day = dt.datetime(2019, 4, k + 1, 10)
    return (k, day.replace(microsecond=250000), day.replace(hour=11), 7, 1783.0, 1, name, 2, "To", "Customer", None, 1990)


def test_columns_are_found_by_header(spark, tmp_path):
    turned = [RIDE_COLUMNS[i] for i in range(11, -1, -1)]
    (tmp_path / "new").mkdir()
    deliver(tmp_path / "a.csv", RIDE_COLUMNS, RIDES)
    deliver(tmp_path / "b.csv", turned, [r[::-1] for r in RIDES], end="\r\n")
    deliver(tmp_path / "new" / "c.csv.gz", Q2_HEADERS, RIDES)
    deliver(tmp_path / "_skipped.csv", ["x"], [[1]])
    home = str(tmp_path / "stored")
    loaded = load_ride_files(spark, [str(tmp_path / n) for n in ("a.csv", "b.csv", "new")], home)
    assert loaded.columns == list(RIDE_COLUMNS)
    names = [*NAMES, *NAMES, *(n.replace("\r\n", "\n") for n in NAMES)]
    assert sorted(map(tuple, loaded.collect())) == sorted(expected(k % len(NAMES), name) for k, name in enumerate(names))
    assert refused_rows(spark, home).count() == 0


def test_unfit_rows_and_unknown_files_are_kept_apart(spark, tmp_path):
    good = RIDES[0]
    bad_id, bad_time, bad_year = ("x1", *good[1:]), (good[0], "noon", *good[2:]), (*good[:11], "old")
    odd_duration = (*good[:4], "long", *good[5:])
    deliver(tmp_path / "a.csv", RIDE_COLUMNS, [good, bad_id, bad_time, bad_year, odd_duration, good[:5], (*good, "more")])
    deliver(tmp_path / "b.csv", (*RIDE_COLUMNS[:-1], "born"), [good])
    deliver(tmp_path / "c.csv", RIDE_COLUMNS, [])
    (tmp_path / "empty.csv").write_text("")
    home = str(tmp_path / "stored")
    loaded = load_ride_files(spark, [str(tmp_path / f"{n}.csv") for n in ("a", "b", "c", "empty")], home)
    assert [r.tripduration for r in loaded.orderBy("tripduration").collect()] == [None, 1783.0]
    refused = sorted((r.file.rsplit("/")[-1], r.reason) for r in refused_rows(spark, home).collect())
    assert refused == [
        ("a.csv", "value does not fit: birthyear"), ("a.csv", "value does not fit: start_time"), ("a.csv", "value does not fit: trip_id"),
        ("a.csv", "wrong number of fields"), ("a.csv", "wrong number of fields"), ("b.csv", "unknown header"), ("empty.csv", "unknown header")]
    assert '"trip_id":"x1"' in "".join(r.record for r in refused_rows(spark, home).collect())


def test_read_csv_binds_by_name(spark, tmp_path):
    deliver(tmp_path / "a.csv", ["a", "b"], [(1, "x")])
    deliver(tmp_path / "b.csv", ["b", "more", "a"], [("y", 0, 2)])
    schema = _struct(("a", _L), ("b", _S))
    paths = [str(tmp_path / n) for n in ("a.csv", "b.csv")]
    assert sorted(map(tuple, read_csv(spark, paths, schema).collect())) == [(1, "x"), (2, "y")]
    with pytest.raises(ValueError, match="no column c"):
        read_csv(spark, paths, _struct(("c", _S)))


# Made-up lines: breaks inside fields, doubled quotes at their edges, stray quotes, white space alone.
BROKEN = ['1,"x\ny"', '1,"x""\ny"', '1,"""\n"', '"1\n",x', '1,5" pipe\n2,"x\n5"" pipe"', "1,x\n  \n2,y"]
UNBROKEN = ['1,"x,""y"""', '1,""', '1,""""', '"1",5" pipe', '"""a"",","b"', '1,x"\n2,y"', "1,x\ry", "1,x\n\n2,y"]


def test_large_files_are_split_unless_fields_hold_line_breaks(spark, tmp_path):
    schema = _struct(("a", _S), ("b", _S))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "400")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        for k, text in enumerate(BROKEN + UNBROKEN):
            path = str(tmp_path / f"a b%20{k}.csv")
            with open(path, "w", newline="") as f:
                f.write("a,b\n" + (text + "\n") * 300)
            loaded = read_csv(spark, path, schema, multi_line=True)
            whole = spark.read.csv(path, schema, header=True, escape='"', multiLine=True)
            assert loaded.groupBy("a", "b").count().exceptAll(whole.groupBy("a", "b").count()).count() == 0, text
            assert loaded.count() == whole.count(), text
            assert (loaded.rdd.getNumPartitions() == 1) == (text in BROKEN), text
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
