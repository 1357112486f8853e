"""The landing folder as a listing table: which objects are CSV data files, their headers,
schema drift between them, and the raw lines of each period's files.

The listing has one row per object: ``path`` (relative to the landing root),
``file_name``, ``period``, ``size_bytes``, ``modified_at`` and ``header`` (raw header
fields in file order, NULL when the object is not a readable CSV file). Raw lines are a
table with one row per CSV data line, the header-named columns and ``source_file``
(the listing path of the file the line came from).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from batchlens.functions.text import clean_name_column
from batchlens.session import DEFAULT_BROADCAST_ROWS


def is_csv_object(file_name: Column) -> Column:
    """Name ends in lower-case ``.csv`` (case-sensitive) and does not start with ``_`` or a dot."""
    return file_name.endswith(".csv") & ~file_name.startswith("_") & ~file_name.startswith(".")


def is_data_file(file_name: Column, size_bytes: Column) -> Column:
    """A CSV object with content: the files whose lines are loaded."""
    return is_csv_object(file_name) & (size_bytes > 0)


def csv_manifest(listing: DataFrame, expected: int | None = None) -> DataFrame:
    """CSV objects of the landing folders (empty ones included) with path, name, period,
    size and arrival time. Raises before anything else runs when ``expected`` is given
    and the number of objects differs."""
    manifest = listing.where(is_csv_object(F.col("file_name"))).select(
        "path", "file_name", "period", "size_bytes", "modified_at"
    )
    if expected is not None:
        found = manifest.count()
        if found != expected:
            raise ValueError(f"expected {expected} CSV files in the landing folders, found {found}")
    return manifest


def data_files(listing: DataFrame) -> DataFrame:
    """Listing rows of the data files: non-empty CSV objects."""
    return listing.where(is_data_file(F.col("file_name"), F.col("size_bytes")))


def period_files(listing: DataFrame) -> DataFrame:
    """Data files that belong to a reporting period (a file without one is not loaded)."""
    return data_files(listing).where(F.col("period").isNotNull())


def header_fields(listing: DataFrame) -> DataFrame:
    """One row per header field: ``path``, ``period``, 1-based ``position``, ``raw_name`` and
    the cleaned ``column_name`` (trimmed, lower-cased, each space to ``_``)."""
    return listing.where(F.col("header").isNotNull()).select(
        "path",
        "period",
        F.posexplode("header").alias("pos", "raw_name"),
    ).select(
        "path",
        "period",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        clean_name_column(F.col("raw_name")).alias("column_name"),
    )


def header_collisions(listing: DataFrame) -> DataFrame:
    """Header fields with ``collision`` = another field of the same header cleans to the same name."""
    fields = header_fields(listing)
    same = Window.partitionBy("path", "column_name")
    return fields.select(
        "path",
        "position",
        "raw_name",
        "column_name",
        (F.count(F.lit(1)).over(same) > 1).alias("collision"),
    )


def header_drift(listing: DataFrame) -> DataFrame:
    """Per period and cleaned column name: data files whose header has it and the others."""
    files = data_files(listing)
    fields = header_fields(files).select("period", "path", "column_name").distinct()
    totals = files.groupBy("period").agg(F.countDistinct("path").alias("files"))
    carried = fields.groupBy("period", "column_name").agg(F.countDistinct("path").alias("files_with"))
    return carried.join(totals, "period").select(
        "period",
        "column_name",
        F.col("files_with").cast("bigint").alias("files_with"),
        (F.col("files") - F.col("files_with")).cast("bigint").alias("files_without"),
    )


@dataclass
class Batches:
    """Stacked batches: one frame with a ``period`` column, and the columns each period has.

    Columns a period lacks are NULL on its rows; ``columns`` lists, per period, the
    columns its files carry, in the frame's column order.
    """

    frame: DataFrame
    columns: dict[str, list[str]]
    group: str = "period"
    extra: tuple[str, ...] = field(default=("source_file",))

    @property
    def periods(self) -> list[str]:
        return sorted(self.columns)

    @property
    def data_columns(self) -> list[str]:
        """Every column some period has, in frame order."""
        present = {c for cols in self.columns.values() for c in cols}
        return [c for c in self.frame.columns if c in present]

    def values(self) -> DataFrame:
        """The frame without bookkeeping columns (``source_file``), keeping ``period``."""
        return self.frame.select(self.group, *self.data_columns)

    def period(self, period: str) -> DataFrame:
        """One period's rows with only the columns it has."""
        return self.frame.where(F.col(self.group) == period).select(*self.columns[period])

    def with_frame(self, frame: DataFrame) -> "Batches":
        return Batches(frame, self.columns, self.group, self.extra)


def columns_by_period(listing: DataFrame, order: Sequence[str]) -> dict[str, list[str]]:
    """Cleaned header names carried by each period's data files, in ``order``."""
    return _listing_summary(listing, order)[0]


def _listing_summary(listing: DataFrame, order: Sequence[str]) -> tuple[dict[str, list[str]], int]:
    """Columns per period and the number of data files, from one aggregate over the
    listing; only one row per period (its distinct column names) reaches the driver."""
    fields = header_fields(period_files(listing))
    per_period = fields.groupBy("period").agg(
        F.array_distinct(F.collect_list("column_name")).alias("columns"),
        F.countDistinct("path").alias("files"),
    ).collect()
    rank = {c: i for i, c in enumerate(order)}
    out: dict[str, list[str]] = {}
    files = 0
    for r in per_period:
        cols = list(r["columns"])
        unknown = [c for c in cols if c not in rank]
        if unknown:
            raise ValueError(f"period {r['period']} has columns {unknown} that the lines table lacks")
        out[r["period"]] = sorted(cols, key=rank.__getitem__)
        files += r["files"]
    return out, files


def bronze_lines(listing: DataFrame, lines: DataFrame, max_broadcast_files: int = DEFAULT_BROADCAST_ROWS) -> Batches:
    """Raw lines of every data file with the file's ``period``; values unchanged.

    The listing side (one row per data file) is broadcast when its counted size is at
    most ``max_broadcast_files``; otherwise the join shuffles on the file path.
    """
    columns, n_files = _listing_summary(listing, lines.columns)
    if not columns:
        raise ValueError("the landing listing has no data file")
    files = period_files(listing).select(F.col("path").alias("__path"), "period")
    if n_files <= max_broadcast_files:
        files = F.broadcast(files)
    frame = lines.join(files, lines["source_file"] == files["__path"]).drop("__path")
    return Batches(frame, columns)


def period_of_path(path: Column) -> Column:
    """``2026Q1`` for a file in a folder named ``2026q1``; NULL when no folder names a quarter."""
    found = F.regexp_extract(path, r"(?i)(?:^|/)([0-9]{4}q[1-4])/", 1)
    return F.upper(F.nullif(found, F.lit("")))


def period_bounds(period: Column) -> tuple[Column, Column]:
    """First and last day of a quarter named like ``2026Q1``."""
    year = F.substring(period, 1, 4).cast("int")
    quarter = F.regexp_extract(F.upper(period), r"Q([1-4])$", 1).cast("int")
    first = F.make_date(year, quarter * 3 - 2, F.lit(1))
    last = F.last_day(F.make_date(year, quarter * 3, F.lit(1)))
    return first, last


def inferred_types(lines: DataFrame, columns: Sequence[str], by: str = "source_file") -> DataFrame:
    """Per ``by`` value and column: the narrowest type (int, bigint, double or string) that
    reads every non-empty value's text, untrimmed; string when there is no value.

    One pass: the widest type rank of every column is kept per group with a partial
    aggregation, so no row is copied per column.
    """
    from batchlens.functions.casts import text_type_rank, type_name_of_rank
    from batchlens.operators.profiling import q

    widest = lines.groupBy(q(by)).agg(
        *(F.max(text_type_rank(q(c).cast("string"))).alias(f"__rank_{i}") for i, c in enumerate(columns))
    )
    ranks = [F.struct(F.lit(c).alias("column_name"), F.col(f"__rank_{i}").alias("rank")) for i, c in enumerate(columns)]
    return widest.select(q(by), F.inline(F.array(*ranks))).select(
        by, "column_name", type_name_of_rank(F.col("rank")).alias("inferred_type")
    )


def scan_folder(spark, root: str) -> DataFrame:
    """A listing of the CSV objects under ``root`` read from the file system: relative
    ``path``, ``file_name``, ``period``, ``size_bytes`` and ``modified_at``. File contents are
    not read; the period is the one that a folder on the way to the file is named after.

    Spark's listing already skips names starting with ``_`` or a dot, and empty files;
    the pattern keeps lower-case ``.csv`` names only. Use a listing table when empty
    objects must be reported too.
    """
    from batchlens.sources.files import qualified

    prefix = qualified(spark, root).rstrip("/") + "/"
    found = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    relative = F.substring(F.url_decode(F.col("path")), len(prefix) + 1, 1 << 30)
    return found.select(
        relative.alias("path"),
        F.element_at(F.split(relative, "/"), -1).alias("file_name"),
        period_of_path(relative).alias("period"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )
