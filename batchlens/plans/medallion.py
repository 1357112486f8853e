"""The whole flow from a landing folder: bronze tables, validation report (table and CSV),
silver tables with their audit and quarantine, and the gold table.

Each layer is written before the next reads it, so every layer boundary cuts the
lineage and a failed run can restart from the last written layer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators.periods import union_batches
from batchlens.operators.profiling import null_counts
from batchlens.plans import layers
from batchlens.plans.deliveries import DELIVERIES, DeliverySpec
from batchlens.sources import files as fs
from batchlens.sources.csv_batches import find_data_files, load_bronze, typed_lines
from batchlens.sources.landing import Batches, columns_by_period
from batchlens.sources.tables import export_csv, overwrite_table, replace_partitions


@dataclass(frozen=True)
class Layout:
    """Where each layer lives under an output root."""

    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze(self) -> str:
        return self.path("bronze")

    @property
    def archive(self) -> str:
        return self.path("archive")

    @property
    def report(self) -> str:
        return self.path("validation", "report")

    @property
    def report_csv(self) -> str:
        return self.path("validation", "report_csv")

    @property
    def silver(self) -> str:
        return self.path("silver")

    @property
    def audit(self) -> str:
        return self.path("silver_audit")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def gold(self) -> str:
        return self.path("gold")


@dataclass(frozen=True)
class LayerNames:
    """Catalog names of the layers' tables; bronze and silver have one per period, in their order."""

    bronze: tuple[str, ...] = ()
    silver: tuple[str, ...] = ()
    report: str | None = None
    gold: str | None = None

    @property
    def all(self) -> list[str]:
        return [*self.bronze, *self.silver, *filter(None, (self.report, self.gold))]


TWO_QUARTERS = LayerNames(
    ("bronze.file1", "bronze.file2"),
    ("silver.file1", "silver.file2"),
    "validation.report_table",
    "gold.merged_table_of_quarter1_and_quarter2",
)


def write_silver(
    spark: SparkSession, batches: Batches, layout: Layout, spec: DeliverySpec = DELIVERIES, names: tuple[str, ...] = ()
) -> Batches:
    """Clean every period into ``silver/<period>`` (the period's own columns plus
    ``period``), write the NULL audit and the quarantined lines; returns the written rows."""
    overwrite_table(layers.invalid_lines(batches, spec), layout.quarantine)
    cleaned = layers.silver(batches, spec)
    frame = cleaned.frame
    for number, period in enumerate(cleaned.periods):
        rows = frame.where(F.col(cleaned.group) == period).select(*cleaned.columns[period], cleaned.group)
        overwrite_table(rows, f"{layout.silver}/{period}", name=names[number] if names else None)
    written = read_silver(spark, layout, cleaned.periods, spec)
    audit_cols = [c for c in written.frame.columns if c != written.group]
    overwrite_table(null_counts(written.frame, written.group, audit_cols, written.columns), layout.audit)
    return written


def read_silver(spark: SparkSession, layout: Layout, periods, spec: DeliverySpec = DELIVERIES) -> Batches:
    """Silver tables of the periods stacked by name, with each period's columns."""
    frames = {p: spark.read.parquet(f"{layout.silver}/{p}") for p in periods}
    columns = {p: [c for c in f.columns if c != spec.period] for p, f in frames.items()}
    stacked = union_batches(list(frames.values()))
    present = [c for c in spec.columns if any(c in cols for cols in columns.values())]
    extra = [c for c in stacked.columns if c not in present and c != spec.period]
    return Batches(stacked.select(*present, *extra, spec.period), columns, spec.period)


def run_medallion(
    spark: SparkSession,
    landing_root: str,
    output_root: str,
    spec: DeliverySpec = DELIVERIES,
    gold_partitioned: bool = False,
    names: LayerNames | None = None,
) -> DataFrame:
    """Bronze, validation report, silver and gold in order, each written before the next
    reads it; returns the gold rows read back. The report's statuses block nothing.

    With ``names``, every layer's tables can be queried by those names afterwards.
    """
    layout, names = Layout(output_root), names or LayerNames()
    bronze = load_bronze(spark, landing_root, layout.bronze, layout.archive, spec.columns, names.bronze)
    report = layers.validation_report(bronze, spec=spec)
    overwrite_table(report, layout.report, name=names.report)
    export_csv(spark.read.parquet(layout.report), layout.report_csv)
    silver = write_silver(spark, bronze, layout, spec, names.silver)
    gold = layers.gold(silver, spec)
    overwrite_table(gold, layout.gold, partition_by=[spec.quarter] if gold_partitioned else (), name=names.gold)
    return spark.read.parquet(layout.gold).select(*gold.columns)


def run_partitioned_medallion(
    spark: SparkSession, landing_root: str, output_root: str, spec: DeliverySpec = DELIVERIES
) -> DataFrame:
    """The same flow with one table per layer: bronze and silver partitioned by period, gold by quarter.

    Only the partitions of periods found in the landing folder are replaced, so the periods
    may arrive one by one and a rerun changes nothing. Each layer reads the one before it.
    Raw values stay text in bronze but for the columns with declared types, as all periods
    share one schema. Returns the whole gold table.
    """
    layout = Layout(output_root)
    found = find_data_files(spark, landing_root)
    bronze = typed_lines(spark, found, landing_root, spec.columns, spec.raw_types)
    replace_partitions(bronze, layout.bronze, [spec.period])
    paths = [r["path"] for r in found.select("path").collect()]
    fs.move_files(spark, [(f"{landing_root.rstrip('/')}/{p}", f"{layout.archive}/{p}") for p in paths])

    columns = columns_by_period(found, [*spec.columns, "source_file"])
    stored = spark.read.schema(bronze.schema).parquet(layout.bronze).where(F.col(spec.period).isin(*columns))
    batches = Batches(stored, columns, spec.period)
    if len(columns) == 2:
        report = layers.validation_report(batches, spec=spec)
        overwrite_table(report, layout.report)
        export_csv(spark.read.parquet(layout.report), layout.report_csv)
    cleaned = layers.silver(batches, spec).frame
    replace_partitions(cleaned, layout.silver, [spec.period])

    silver = spark.read.schema(cleaned.schema).parquet(layout.silver).where(F.col(spec.period).isin(*columns))
    gold = layers.gold(Batches(silver, columns, spec.period), spec)
    replace_partitions(gold, layout.gold, [spec.quarter])
    return spark.read.schema(gold.schema).parquet(layout.gold).select(*gold.columns)
