"""Reading headed CSV files by the names in their headers, whatever the order of the columns."""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.sinks import _fs_and_path

#: Where a line with too few or too many fields is kept as it was.
DAMAGED = "_damaged"
#: The file that a row comes from.
FILE = "_file"


def data_files(spark: SparkSession, paths: str | list[str]) -> list[str]:
    """The files under the given files and folders; names that start with ``_`` or ``.`` are skipped."""
    found = []
    for path in [paths] if isinstance(paths, str) else paths:
        fs, root = _fs_and_path(spark, path)
        if fs.getFileStatus(root).isFile():
            found.append(path)
            continue
        names = [(str(s.getPath().toString()), s.getPath().getName(), s.isDirectory()) for s in fs.listStatus(root)]
        for full, name, is_folder in sorted(names):
            if not name.startswith(("_", ".")):
                found += data_files(spark, full) if is_folder else [full]
    return found


def header_of(spark: SparkSession, path: str) -> tuple[tuple[str, ...], str]:
    """Column names in the first line of a file, compressed or not, and what ends that line; an
    empty file has neither."""
    fs, hpath = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(hpath)
    stream = fs.open(hpath)
    try:
        text = codec.createInputStream(stream) if codec else stream
        first = jvm.java.util.Scanner(text, "UTF-8").findWithinHorizon("[^\r\n]*(\r\n|[\r\n])?", 0) or ""
    finally:
        stream.close()
    line = first.rstrip("\r\n")
    return tuple(next(csv.reader([line.removeprefix("\ufeff")]), ())) if line else (), first[len(line):]


def files_by_header(spark: SparkSession, paths: str | list[str]) -> dict[tuple[tuple[str, ...], str], list[str]]:
    """Files that share a header, order included, and the end of its line, so that each group is one scan."""
    groups: dict[tuple[tuple[str, ...], str], list[str]] = {}
    for path in data_files(spark, paths):
        groups.setdefault(header_of(spark, path), []).append(path)
    return groups


def _opens_field(line: Column) -> Column:
    """Whether a line that starts a record ends inside a quoted field. Doubled quotes and then
    closed fields are taken out, so that only an open one is left."""
    closed = F.regexp_replace(F.replace(line, F.lit('""'), F.lit("")), '(^|,)"[^"]*"', ",")
    return line.contains('"') & closed.rlike('(^|,)"')


def files_with_line_breaks(spark: SparkSession, files: list[str], end: str) -> list[str]:
    """The files with a line that is not a record by itself, mostly because a quoted field holds a
    line break. Lines are looked at one by one, so large files are split across tasks."""
    if end == "\r":
        return files
    line = F.col("value")
    odd = F.lit(False)
    if end == "\r\n":
        line = F.regexp_replace(line, "\r$", "")
        odd = line.contains("\r")
    # The reader of single lines skips those of white space alone.
    odd = odd | _opens_field(line) | line.rlike(r"^[\x00-\x20]+$")
    lines = spark.read.option("lineSep", "\n").text(files)
    found = lines.where(odd).select("_metadata.file_path").distinct().collect()
    jvm = spark.sparkContext._jvm
    # Spark gives locations as encoded URIs.
    named = {jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(r[0])).toString() for r in found}

    def full_name(path: str) -> str:
        fs, hpath = _fs_and_path(spark, path)
        return fs.getFileStatus(hpath).getPath().toString()

    return [f for f in files if full_name(f) in named] if named else []


def scan_csv(spark: SparkSession, files: list[str], schema: T.StructType, multi_line: bool, end: str = "\n") -> DataFrame:
    """Scan files whose columns stand in the order of ``schema``; quotes inside fields are doubled.

    Files are split across tasks. With ``multi_line``, fields may hold line breaks; each file that
    has some is then read by one task, and the others are still split. ``end`` is what ends their
    lines. The column ``_file`` is added.
    """
    def scan(some: list[str], **options) -> DataFrame:
        reader = spark.read.schema(schema).options(
            header=True, escape='"', mode="PERMISSIVE", columnNameOfCorruptRecord=DAMAGED, **options)
        return reader.csv(some).select("*", F.col("_metadata.file_path").alias(FILE))

    if not multi_line:
        return scan(files)
    whole = set(files_with_line_breaks(spark, files, end))
    split = [f for f in files if f not in whole]
    parts = [scan(sorted(whole), multiLine=True)] if whole else []
    if split:
        parts.append(scan(split, **({"lineSep": "\n"} if end == "\n" else {})))
    return reduce(DataFrame.unionAll, parts)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: T.StructType,
    na_values: tuple[str, ...] = ("NA",),
    keep_blank: tuple[str, ...] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Load headed CSV files with typed columns, found by name in each file's own header.

    A file without one of the columns is an error; columns that ``schema`` does not name are left
    out. Spark's reader turns an empty field into NULL; columns listed in ``keep_blank`` get
    their empty text back, because for them ``''`` and NULL mean different things. Text
    equal to one of ``na_values`` becomes NULL, as spreadsheet exports write it. Set
    ``multi_line`` when quoted fields may hold line breaks: a file that has some is read by a
    single task; all others are split across tasks.
    """
    def value(field: T.StructField):
        col = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            if field.name in keep_blank:
                col = F.coalesce(col, F.lit(""))
            if na_values:
                col = F.when(~col.isin(*na_values), col)
        return col.alias(field.name)

    out = None
    types = {f.name: f.dataType for f in schema.fields}
    for (header, end), files in files_by_header(spark, paths).items():
        missing = set(types) - set(header)
        if missing:
            raise ValueError(f"{files[0]} has no column {', '.join(sorted(missing))}")
        own = T.StructType([T.StructField(name, types.get(name, T.StringType())) for name in header])
        part = scan_csv(spark, files, own, multi_line, end).select(*map(value, schema.fields))
        out = part if out is None else out.unionByName(part)
    return spark.createDataFrame([], schema) if out is None else out
