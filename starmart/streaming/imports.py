"""The snapshot import as a stream, and running monitors of what arrives.

Snapshot files land in a folder; the file source takes each new file whole and
in arrival order, and every micro-batch runs the same validation as the batch
import. Progress lives in the query's checkpoint folder, so a stopped stream
restarts at the first unprocessed file.

Outputs are written by ``foreachBatch`` into partitions named after the batch
id with dynamic partition overwrite: a batch replayed after a failure replaces
its own partition, so records are neither lost nor repeated. The monitors keep
their counts in the streaming state store and rewrite their (small) result
table after each batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions import month_number
from starmart.plans import ingest
from starmart.plans.ingest import VALIDATION_SQL
from starmart.sources import warehouse
from starmart.sources.schemas import LISTING_FIELDS, RAW_SCHEMA

# Files delivered later than this after the end of their listing month are late.
LATE_AFTER_DAYS = 90


def read_deliveries(
    spark: SparkSession, folder: str, file_pattern: str = "*", files_per_batch: int | None = None
) -> DataFrame:
    """Raw snapshot records arriving as Parquet files in ``folder``, as a stream."""
    reader = spark.readStream.schema(RAW_SCHEMA).option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_import(
    stream: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Validate arriving records and append staged rows and rejects as they come."""
    target = warehouse.table_location(root, "import")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        validated = ingest.validate_records(batch)
        outcome = F.when(ingest.is_valid(), F.lit(ingest.STAGED)).otherwise(F.lit(ingest.REJECTED))
        out = validated.select(
            *ingest.RECORD_KEYS,
            "received_at",
            *LISTING_FIELDS,
            F.when(~ingest.is_valid(), F.col("errors")).alias("errors"),
            F.when(~ingest.is_valid(), F.col("failed_fields")).alias("failed_fields"),
            F.when(~ingest.is_valid(), F.col("raw")).alias("raw"),
            outcome.alias(ingest.OUTCOME),
            F.lit(batch_id).alias("batch"),
        )
        with warehouse.open_writers(out.sparkSession, len((ingest.STAGED, ingest.REJECTED))):
            (
                out.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(ingest.OUTCOME, "batch")
                .parquet(target)
            )

    return _run(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def _snapshot_writer(result_path: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    return write_batch


def start_aggregate(
    aggregated: DataFrame, root: str, name: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run a streaming aggregation, rewriting its result table after every batch."""
    path = warehouse.table_location(root, name)
    writer = aggregated.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(path))
    return _run(writer, checkpoint, available_now)


def offers_by_month(stream: DataFrame) -> DataFrame:
    """Running count of valid records per listing (year, month)."""
    valid = ingest.validate_records(stream).where(ingest.is_valid())
    return valid.groupBy(F.col("year"), month_number(F.col("month")).alias("month")).agg(
        F.count(F.lit(1)).alias("offers")
    )


def late_rows(stream: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Valid records per listing month, split by whether they arrived late.

    A record is late when it was received more than ``late_after_days`` days
    after the first instant of the month following its listing month. Late
    records are counted, never dropped, so no watermark discards them.
    """
    valid = ingest.validate_records(stream).where(ingest.is_valid())
    month = month_number(F.col("month"))
    # The following month; hours, unlike days, are the same in every session time zone.
    year = F.col("year").cast("int") + F.when(month == 12, 1).otherwise(0)
    following = F.make_timestamp(year, month % 12 + 1, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    deadline = following + F.make_interval(hours=F.lit(24 * late_after_days))
    flagged = valid.select(
        F.col("year"), month.alias("month"), (F.col("received_at") > deadline).alias("_late")
    )
    return flagged.groupBy("year", "month").agg(
        F.count_if(~F.col("_late")).alias("on_time"), F.count_if("_late").alias("late")
    )


def utc_date(moment: Column) -> Column:
    """The UTC date of a timestamp, whatever the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(moment) / 86_400).cast("int"))


def reject_monitor(stream: DataFrame) -> DataFrame:
    """Rejected records per delivery day (UTC) and failing field."""
    rejects = ingest.validate_records(stream).where(~ingest.is_valid())
    return (
        rejects.select(
            utc_date(F.col("received_at")).alias("received_date"), F.explode("failed_fields").alias("field")
        )
        .groupBy("received_date", "field")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def read_result(spark: SparkSession, root: str, name: str) -> DataFrame:
    return warehouse.read_stored(spark, root, name)


# Reference SQL (DuckDB) of the final results of the monitors, over the rows
# ``v`` of VALIDATION_SQL: a stream over all records ends where a batch over them does.
STREAM_OFFERS_BY_MONTH_SQL = VALIDATION_SQL + """
select year, month_number as month, count(*) as offers from v where valid group by all
"""

STREAM_LATE_ROWS_SQL = VALIDATION_SQL + f"""
, w as (
    select year, month_number as month,
        received_at > make_timestamptz(year, month_number, 1, 0, 0, 0, 'UTC') + interval 1 month
            + interval {LATE_AFTER_DAYS} day as late
    from v where valid
)
select year, month, count(*) filter (where not late) as on_time, count(*) filter (where late) as late
from w group by all
"""

STREAM_REJECT_MONITOR_SQL = VALIDATION_SQL + """
select cast(timezone('UTC', received_at) as date) as received_date, field, count(*) as records
from (select received_at, unnest(failed) as field from v where not valid) group by all
"""
