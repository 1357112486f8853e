"""Silver cleaning as a stream: each micro-batch of newly landed files is cleaned and
appended to the silver table.

Within a micro-batch the silver steps run as in the batch layer, per period, with one
difference that follows from streaming: deduplication and the imputation medians see
only the micro-batch's lines, not the whole period. Each micro-batch writes its own
partition, so a replay after a failure replaces rather than duplicates its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.plans import layers
from batchlens.plans.deliveries import DELIVERIES, DeliverySpec
from batchlens.sources import landing
from batchlens.sources.incremental import arrived_files, arrived_lines, landing_arrivals, run_available, write_batch_partition


def stream_silver(
    spark: SparkSession,
    landing_root: str,
    table: str,
    checkpoint: str,
    archive_root: str | None = None,
    spec: DeliverySpec = DELIVERIES,
    bytes_per_trigger: int = 1 << 30,
) -> None:
    """Clean the lines of newly arrived files into silver rows and append them, then stop."""
    silver_columns = list(spec.columns)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        files = arrived_files(spark, batch, landing_root)
        if files.isEmpty():
            return
        lines = arrived_lines(spark, files, landing_root)
        present = [c for c in spec.columns if c in lines.columns]
        others = [c for c in lines.columns if c not in present]
        headers = landing.columns_by_period(files, present + others)
        batches = landing.Batches(
            lines.select(*present, "source_file", "period"),
            {period: [c for c in columns if c in present] for period, columns in headers.items()},
        )
        cleaned = layers.silver(batches, spec).frame
        out = cleaned.select(
            *[(F.col(c) if c in cleaned.columns else F.lit(None).cast("string")).alias(c) for c in silver_columns],
            "period",
        )
        write_batch_partition(out, table, batch_id)

    run_available(landing_arrivals(spark, landing_root, archive_root, bytes_per_trigger), write_batch, checkpoint)
