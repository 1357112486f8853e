"""Loading landing CSV files into raw (bronze) tables, one table per period.

Files are read by Spark's CSV reader, grouped by their cleaned header: all files with the
same column names in the same order are read in one scan, however each spells them, so
values stay under their own header whatever the column order of each file. Quoted fields
may span lines; an unquoted empty field is NULL and a quoted empty field is empty
text, so raw values arrive unchanged. Types are then inferred from the text in one
aggregate pass per period (see ``landing.inferred_types``) and applied when the
period's table is written: like schema inference, that is two passes over the files.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchlens.functions.casts import TYPE_ORDER
from batchlens.functions.text import clean_header_name, clean_name_column
from batchlens.operators.periods import union_batches
from batchlens.sources import files as fs
from batchlens.sources import landing
from batchlens.sources.tables import overwrite_table

# Never produced by a CSV field: an unquoted empty field maps to it, then to NULL.
_NULL_MARK = "\u0000"

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "nullValue": _NULL_MARK,
    "mode": "FAILFAST",
}


def cleaned_names(header: Sequence[str]) -> list[str]:
    """Cleaned header names; raises when two fields clean to the same name."""
    names = [clean_header_name(h) for h in header]
    if len(set(names)) != len(names):
        raise ValueError(f"header fields collide after cleaning: {list(header)}")
    return names


def with_headers(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """``files`` (rows of a listing) with the ``header`` that each file itself begins with.

    One row per file reaches the driver, which reads the first line of each.
    """
    rows = files.drop("header").collect()
    records = fs.first_records(spark, [f"{root.rstrip('/')}/{r['path']}" for r in rows])
    headers = [next(csv.reader([record]), []) for record in records]
    schema = T.StructType([*files.drop("header").schema.fields, T.StructField("header", T.ArrayType(T.StringType()))])
    return spark.createDataFrame([(*row, header) for row, header in zip(rows, headers)], schema)


def find_data_files(spark: SparkSession, root: str) -> DataFrame:
    """The data files under ``root`` with period, size, arrival time and header.

    Raises when the folder is missing or holds a data file outside the folders of the
    periods, or when a period's folder has no data file.
    """
    if not fs.exists(spark, root):
        raise FileNotFoundError(f"landing folder {root} does not exist")
    found = with_headers(spark, landing.data_files(landing.scan_folder(spark, root)), root)
    if stray := [r["path"] for r in found.where(F.col("period").isNull()).limit(5).collect()]:
        raise ValueError(f"data files in no period's folder: {', '.join(stray)}")
    named = {f.rpartition("/")[2].upper() for f in fs.folders(spark, root)}
    with_data = {r[0] for r in found.select("period").distinct().collect()}
    empty = sorted(p for p in named - with_data if re.fullmatch(r"[0-9]{4}Q[1-4]", p))
    if empty or not with_data:
        raise ValueError(f"periods without a data file: {', '.join(empty) or 'no period at all'}")
    return found


def read_csv_files(spark: SparkSession, manifest: DataFrame, root: str) -> DataFrame:
    """Every line of the manifest's files as strings under cleaned header names, plus
    ``source_file`` (the manifest path). ``manifest`` has ``path`` (relative to ``root``)
    and ``header``; files whose headers clean to the same names are read in one scan."""
    groups = (
        manifest.where(F.col("header").isNotNull())
        .groupBy(F.transform("header", clean_name_column))
        .agg(F.any_value("header").alias("header"), F.collect_list("path").alias("paths"))
        .collect()
    )
    if not groups:
        raise ValueError("no CSV data file to read")
    prefix = fs.qualified(spark, root).rstrip("/") + "/"
    frames = []
    for group in groups:
        schema = T.StructType([T.StructField(n, T.StringType()) for n in cleaned_names(group["header"])])
        paths = [f"{root.rstrip('/')}/{p}" for p in group["paths"]]
        frame = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(paths)
        source = F.substring(F.url_decode(F.col("_metadata.file_path")), len(prefix) + 1, 1 << 30)
        frames.append(frame.withColumn("source_file", source))
    return union_batches(frames)


def typed_lines(
    spark: SparkSession, files: DataFrame, root: str, columns: Sequence[str], types: Mapping[str, str]
) -> DataFrame:
    """Every line of ``files`` with the declared ``columns`` (text unless ``types`` says otherwise),
    ``source_file`` and the period that its folder names. Columns a file lacks are NULL."""
    lines = read_csv_files(spark, files, root)
    values = [(F.col(f"`{c}`") if c in lines.columns else F.lit(None)).cast(types.get(c, "string")).alias(c) for c in columns]
    return lines.select(*values, "source_file", landing.period_of_path(F.col("source_file")).alias("period"))


def widest(types: Sequence[str]) -> str:
    """The widest of several inferred type names (int < bigint < double < string)."""
    return max(types, key=TYPE_ORDER.index)


def load_bronze(
    spark: SparkSession,
    landing_root: str,
    bronze_root: str,
    archive_root: str | None = None,
    column_order: Sequence[str] = (),
    names: Sequence[str] = (),
) -> landing.Batches:
    """Load each period's data files into ``<bronze_root>/<period>``, replacing rows and
    schema, then move the loaded files under ``archive_root``; returns the stacked
    bronze rows with ``period`` (in common types) and the columns of each period.

    The folder is all it takes: files are found in it, periods come from its folders and
    column names from the files' own headers. Fails before any write when the folder is
    missing or a period has no data file. Only files that were loaded are archived, each after
    its period's table is written. With ``names``, the periods' tables are registered under
    them, in the order of the periods.
    """
    data = find_data_files(spark, landing_root)
    periods = sorted(r[0] for r in data.select("period").distinct().collect())
    if names and len(names) != len(periods):
        raise ValueError(f"{len(names)} table names for the periods {', '.join(periods)}")
    order = list(column_order)
    columns_by_period = landing.columns_by_period(data, order + sorted(_header_names(data, order)))
    written = []
    for number, period in enumerate(periods):
        files = data.where(F.col("period") == period)
        lines = read_csv_files(spark, files, landing_root)
        cols = columns_by_period[period]
        # One aggregate pass over the period's text finds each column's type; only the
        # (column, type) pairs reach the driver.
        inferred = landing.inferred_types(lines.withColumn("period", F.lit(period)), cols, "period").collect()
        type_of = {r["column_name"]: r["inferred_type"] for r in inferred}
        table = lines.select(
            *[F.col(f"`{c}`").cast(type_of.get(c, "string")).alias(c) for c in cols],
            "source_file",
            F.lit(period).alias("period"),
        )
        path = f"{bronze_root.rstrip('/')}/{period}"
        overwrite_table(table, path, name=names[number] if names else None)
        if archive_root:
            consumed = [r[0] for r in files.select("path").collect()]
            fs.move_files(
                spark,
                [(f"{landing_root.rstrip('/')}/{p}", f"{archive_root.rstrip('/')}/{p}") for p in consumed],
            )
        written.append(spark.read.parquet(path))
    out = union_batches(written)
    common = {}
    for frame in written:
        for f in frame.schema.fields:
            name = f.dataType.simpleString()
            common[f.name] = widest([common.get(f.name, name), name]) if name in TYPE_ORDER else name
    ordered = [c for c in order + [c for c in out.columns if c not in order] if c in out.columns and c not in ("source_file", "period")]
    frame = out.select(*[F.col(f"`{c}`").cast(common[c]).alias(c) for c in ordered], "source_file", "period")
    return landing.Batches(frame, columns_by_period)


def _header_names(files: DataFrame, known: Sequence[str]) -> set[str]:
    names = landing.header_fields(files).select("column_name").distinct().collect()
    return {r[0] for r in names} - set(known)
