"""Snapshot files as CSV: reading by header name with record numbers, and the positional typed load."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.sources.schemas import LISTING_FIELDS, STAGING_SCHEMA

# The header is record 1, so the first data record is number 2.
FIRST_RECORD = 2

# Stands for a lone carriage return while a text is parsed.
_RETURN = "\ue00d"


def read_snapshot_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Raw records of snapshot CSV files, every field as text, columns matched by header name.

    Quoted commas, doubled quotes and (with ``multi_line``) quoted line breaks stay
    inside one field. Absent columns read as NULL and extra ones are ignored.
    Each record gets ``source_file`` (the file name), ``record_number`` (its
    position in its file, header = 1) and ``received_at`` (the file's
    modification time). ``multi_line=True`` makes each file one split; with
    ``False`` large files split, and numbers still follow file order.
    """
    raw = (
        spark.read.options(header=True, escape='"', multiLine=multi_line, encoding="UTF-8", inferSchema=False)
        .csv(path)
        .select(
            "*",
            F.col("_metadata.file_name").alias("_file"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("_metadata.file_modification_time").alias("_received"),
        )
    )
    present = set(raw.columns)
    fields = [F.col(f"`{n}`").cast("string").alias(n) if n in present else F.lit(None).cast("string").alias(n)
              for n in LISTING_FIELDS]
    tagged = raw.select("_file", "_path", "_block", "_received", *fields).withColumn(
        "_row_id", F.monotonically_increasing_id()
    )
    # Records of one split are consecutive inside a task; number them from the split's
    # first row and add the records of the file's earlier splits (one row per split).
    splits = tagged.groupBy("_path", "_block").agg(F.min("_row_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = tagged.join(offsets, ["_path", "_block"])
    return numbered.select(
        F.col("_file").alias("source_file"),
        (F.col("_before") + F.col("_row_id") - F.col("_first") + FIRST_RECORD).cast("bigint").alias("record_number"),
        F.col("_received").alias("received_at"),
        *LISTING_FIELDS,
    )


def csv_records(content: str | None) -> Iterator[tuple[int, dict[str, str]]]:
    """Numbered records of one CSV text as non-empty fields by header name; the header is record 1.

    Commas and line breaks inside quotes belong to the field; lines without any
    text outside quotes are no records. CR LF counts as line feed.
    """
    # A lone carriage return is text, but the reader would end a record there.
    text = (content or "").removeprefix("\ufeff").replace("\r\n", "\n").replace("\r", _RETURN)
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 1))
    records = (r for r in csv.reader(io.StringIO(text, newline="")) if r)
    header = next(records, [])
    for number, record in enumerate(records, FIRST_RECORD):
        yield number, {name: value.replace(_RETURN, "\r") for name, value in zip(header, record) if value}


def scan_csv_texts(files: DataFrame) -> DataFrame:
    """The records of CSV files held as ``file_name, content``: every field as text, matched by header name.

    Fields that are empty or absent are NULL, all other text stays as it is.
    """
    columns = ["file_name", "record_number", *LISTING_FIELDS]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                rows = [(name, number, *map(fields.get, LISTING_FIELDS)) for number, fields in csv_records(content)]
                yield pd.DataFrame(rows, columns=columns)

    schema = ", ".join(f"{c} {'bigint' if c == 'record_number' else 'string'}" for c in columns)
    return files.select("file_name", "content").mapInPandas(scan, schema)


def bulk_load_csv(spark: SparkSession, path: str) -> DataFrame:
    """Positional typed load into the staging schema, without cleaning.

    The header row is skipped, columns bind by position, and the first value
    that does not parse as its column's type fails the load.
    """
    return (
        spark.read.schema(STAGING_SCHEMA)
        .options(header=True, enforceSchema=True, mode="FAILFAST", escape='"', multiLine=True, encoding="UTF-8")
        .csv(path)
    )


# Records with line breaks keep a reader from splitting a file, so written files stay small.
RECORDS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV files with a header, each of a size that one task reads easily."""
    options = {"header": True, "escape": '"', "quoteAll": False, "maxRecordsPerFile": RECORDS_PER_FILE}
    df.write.mode("overwrite").options(**options).csv(path)
