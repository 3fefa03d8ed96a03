"""How late invoice rows arrive, measured while they stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import schemas
from churnlens.functions.numeric import month_start, utc_date

LATENESS_DAYS = 7


def lateness(rows: DataFrame, days: int) -> DataFrame:
    """Per month of arrival: rows, rows that came more than ``days`` days after their invoice day, greatest delay."""
    arrived = utc_date("updated_at")
    delay = F.datediff(arrived, "created_at").cast("long")
    return rows.groupBy(month_start(arrived).alias("arrival_month")).agg(
        F.count("*").alias("rows"), F.count_if(delay > days).alias("late_rows"), F.max(delay).alias("max_delay_days")
    )


def late_row_counts(spark: SparkSession, deliveries: str, output_dir: str, days: int = LATENESS_DAYS,
                    files_per_batch: int = 1, trigger: dict | None = None) -> DataFrame:
    """Stream delivered invoice files and return the lateness per month of arrival so far.

    Each micro-batch writes its few counts to a folder named by its number, which a
    repeated batch replaces, so a stop at any point neither loses nor repeats rows.
    Run again with the same ``output_dir`` to go on with new deliveries.
    """
    counts = f"{output_dir}/counts"

    def store(batch: DataFrame, number: int) -> None:
        lateness(batch, days).coalesce(1).write.mode("overwrite").parquet(f"{counts}/batch={number}")

    rows = (
        spark.readStream.schema(schemas.INVOICES)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(deliveries)
    )
    query = (
        rows.writeStream.foreachBatch(store)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()
    schema = "arrival_month date, rows bigint, late_rows bigint, max_delay_days bigint, batch bigint"
    return spark.read.schema(schema).parquet(counts).groupBy("arrival_month").agg(
        F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows"), F.max("max_delay_days").alias("max_delay_days")
    )
