"""Import of raw snapshot records into the typed staging table.

Every record is validated by one projection of column expressions: the fields
are stripped, parsed and range-checked, and each failing rule adds a message
``'<field>: <reason> (raw value: '<text>')'`` to the record's ``errors`` array.
Records without errors are staged; the others are rejects that keep their raw
values. A bad value never stops the load, and rows never leave the JVM.

The import writes staged rows and rejects in one pass over the input: both go
to one dataset partitioned by ``outcome``, and the staging and reject tables are
its two partitions. Read, staged and rejected counts are observed during that
same write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import month_number, strip_text
from starmart.functions.numbers import decimal_from_text, finite, fits, truncate, with_dots
from starmart.functions.text import cut_text
from starmart.operators.keys import with_position
from starmart.sources import warehouse
from starmart.sources.schemas import LISTING_FIELDS, RAW_SCHEMA, REQUIRED_FIELDS, STAGING_SCHEMA, STAGING_TEXT_WIDTH

DECIMAL_FIELDS = ("price", "price_per_meter", "area", "longitude", "latitude")
BOUNDED_FIELDS = ("floor", "rooms")  # 0..255
TEXT_FIELDS = ("offer_type", "offer_type_of_building", "market", "city_name", "voivodeship", "month")
# Whole-number fields truncated toward zero, with the range their column holds.
WHOLE_FIELDS = {"year": (-32768, 32767, "short"), "population": (-2147483648, 2147483647, "int")}

RECORD_KEYS = ("source_file", "record_number")
STAGED_COLUMNS = (*RECORD_KEYS, *LISTING_FIELDS)

# Raw fields shown in a reject sample, in display order.
SAMPLE_FIELDS = REQUIRED_FIELDS
SAMPLE_WIDTH = 100


def _stripped(text: Column) -> Column:
    """The text without outer white space; a missing field reads as empty."""
    return strip_text(F.coalesce(text, F.lit("")))


def _raw(name: str) -> Column:
    """The stripped raw text of a field, out of all those of its record."""
    return F.col("_raw")[LISTING_FIELDS.index(name)]


def _message(name: str, reason: str) -> Column:
    return F.concat(F.lit(f"{name}: {reason} (raw value: '"), _raw(name), F.lit("')"))


def validate_records(raw: DataFrame) -> DataFrame:
    """Convert raw records and list their errors.

    Input: ``source_file``, ``record_number``, ``received_at`` and the fifteen
    listing fields as text (absent fields may be NULL). Output adds the converted
    fields (staging types), ``errors`` (empty when valid), ``raw`` (a struct of
    the stripped raw texts), ``failed_fields`` and ``valid``.

    All numbers of a record go through one parser as an array, and messages are built
    for failing records only. Besides saving work, this keeps the generated code in
    methods small enough for the JVM to compile; as one long method it would be
    interpreted, record by record. Successive projections compute each value once.
    """
    types = {f.name: f.dataType for f in STAGING_SCHEMA.fields}
    whole = [*BOUNDED_FIELDS, *WHOLE_FIELDS]
    numeric = [*DECIMAL_FIELDS, *whole]
    keys = [*RECORD_KEYS, "received_at"]

    stripped = raw.select(*keys, F.transform(F.array(*[F.col(n) for n in LISTING_FIELDS]), _stripped).alias("_raw"))
    decimals = F.transform(F.array(*[_raw(n) for n in numeric]), lambda t: decimal_from_text(with_dots(t)))
    parsed = stripped.select(
        *keys,
        "_raw",
        F.transform(decimals, finite).alias("_numbers"),
        *[cut_text(_raw(n), STAGING_TEXT_WIDTH).alias(n) for n in TEXT_FIELDS],
    )
    truncated = parsed.select(
        *keys,
        "_raw",
        *TEXT_FIELDS,
        month_number(F.col("month")).alias("_month_number"),
        *[F.col("_numbers")[i].alias(n) for i, n in enumerate(DECIMAL_FIELDS)],
        F.transform(F.slice("_numbers", len(DECIMAL_FIELDS) + 1, len(whole)), truncate).alias("_whole"),
    )
    ranges = {**{n: (0, 255) for n in BOUNDED_FIELDS}, **{n: v[:2] for n, v in WHOLE_FIELDS.items()}}
    number = {n: F.col("_whole")[i] for i, n in enumerate(whole)}
    converted = truncated.select("*", *[F.when(fits(number[n], *ranges[n]), number[n]).alias(n) for n in whole])

    def error(name: str) -> Column:
        if name in WHOLE_FIELDS:
            low, high = ranges[name]
            return F.when(number[name].isNull(), _message(name, "missing or invalid")).when(
                F.col(name).isNull(), _message(name, f"out of range {low}..{high}")
            )
        if name == "month":
            return F.when(F.col(name).isNull(), _message(name, "missing")).when(
                F.col("_month_number").isNull(), _message(name, "unknown month name")
            )
        if name in REQUIRED_FIELDS:
            return F.when(F.col(name).isNull(), _message(name, "missing or invalid"))
        return F.lit(None).cast("string")

    # Validity is stated directly on the converted values (rather than as "no
    # errors") so that a filter on it stays small when Catalyst pushes it down.
    valid = F.col("_month_number").isNotNull()
    for n in REQUIRED_FIELDS:
        valid = valid & F.col(n).isNotNull()
    checked = converted.select("*", valid.alias("valid"))
    fallible = [n for n in LISTING_FIELDS if n in REQUIRED_FIELDS or n == "month"]
    findings = F.array(*[F.struct(F.lit(n).alias("field"), error(n).alias("message")) for n in fallible])
    suspected = F.when(~F.col("valid"), findings).otherwise(F.array())
    listed = checked.select("*", F.filter(suspected, lambda f: f["message"].isNotNull()).alias("_failures"))
    record = F.struct(
        *[F.col(k) for k in keys],
        *[F.col(n).cast(types[n]).alias(n) for n in LISTING_FIELDS],
        F.col("_failures")["message"].alias("errors"),
        F.struct(*[_raw(n).alias(n) for n in LISTING_FIELDS]).alias("raw"),
        F.col("_failures")["field"].alias("failed_fields"),
        F.col("valid"),
    )
    # Each record leaves through a one-element generator. A later filter on its
    # fields (valid, errors) then stays above the projections instead of being
    # pushed into the scan with every conversion inlined again per reference.
    return listed.select(F.inline(F.array(record)))


def is_valid() -> Column:
    return F.col("valid")


def staged_rows(validated: DataFrame) -> DataFrame:
    """The records the import keeps, with their converted values."""
    return validated.where(is_valid()).select(*STAGED_COLUMNS)


def rejected_rows(validated: DataFrame) -> DataFrame:
    """The records the import rejects: keys, delivery time, errors and raw values."""
    return validated.where(~is_valid()).select(*RECORD_KEYS, "received_at", "errors", "failed_fields", "raw")


def import_summary(validated: DataFrame) -> DataFrame:
    """Read, staged and rejected counts per delivered file (repeated records count each time)."""
    return validated.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(is_valid()).alias("staged"),
        F.count_if(~is_valid()).alias("rejected"),
    )


def rejects_by_field(rejects: DataFrame) -> DataFrame:
    """Rejected records per failing field; a record failing several fields counts under each."""
    return rejects.select(F.explode("failed_fields").alias("field")).groupBy("field").agg(
        F.count(F.lit(1)).alias("records")
    )


def _sample_value(name: str) -> Column:
    value = F.col("raw")[name]
    shown = (
        F.when(value == "", F.lit("[EMPTY]"))
        .when(F.length(value) > SAMPLE_WIDTH, F.concat(F.substring(value, 1, SAMPLE_WIDTH), F.lit("...")))
        .otherwise(value)
    )
    return F.concat(F.lit(f"{name}: "), shown)


def reject_sample(rejects: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` rejects by delivery time, file and record, shortened for reading."""
    order = ["received_at", "source_file", "record_number"]
    first = rejects.orderBy(*order).limit(k)
    shown = first.select(
        *order, "errors", F.array(*[_sample_value(n) for n in SAMPLE_FIELDS]).alias("fields")
    )
    return with_position(shown, order).select("position", "source_file", "record_number", "errors", "fields")


OUTCOME = "outcome"
STAGED, REJECTED = "staged", "rejected"


IMPORT_SCHEMA = T.StructType(
    [
        *RAW_SCHEMA.fields[:3],
        *STAGING_SCHEMA.fields,
        T.StructField("errors", T.ArrayType(T.StringType())),
        T.StructField("failed_fields", T.ArrayType(T.StringType())),
        T.StructField("raw", T.StructType([T.StructField(n, T.StringType()) for n in LISTING_FIELDS])),
        T.StructField(OUTCOME, T.StringType()),
    ]
)


# Bytes of snapshot files that a task validates, some half a million records, however many there are.
READ_BYTES = 16 << 20


def write_import(validated: DataFrame, root: str, name: str = "import", mode: str = "overwrite") -> dict[str, int]:
    """Write staged rows and rejects in one pass; returns read, staged and rejected counts.

    ``mode='overwrite'`` replaces the previous import; ``'append'`` adds to it.
    """
    observation = Observation("import_counts")
    outcome = F.when(is_valid(), F.lit(STAGED)).otherwise(F.lit(REJECTED))
    out = validated.withColumn(OUTCOME, outcome).select(
        *RECORD_KEYS,
        "received_at",
        *LISTING_FIELDS,
        F.when(~is_valid(), F.col("errors")).alias("errors"),
        F.when(~is_valid(), F.col("failed_fields")).alias("failed_fields"),
        F.when(~is_valid(), F.col("raw")).alias("raw"),
        OUTCOME,
    )
    out = out.observe(
        observation,
        F.count(F.lit(1)).alias("read"),
        F.count_if(F.col(OUTCOME) == STAGED).alias("staged"),
        F.count_if(F.col(OUTCOME) == REJECTED).alias("rejected"),
    )
    spark = out.sparkSession
    with warehouse.open_writers(spark, len((STAGED, REJECTED))), warehouse.short_reads(spark, READ_BYTES):
        out.write.mode(mode).partitionBy(OUTCOME).parquet(warehouse.table_location(root, name))
    return dict(observation.get)


def read_import(spark: SparkSession, root: str, name: str = "import") -> DataFrame | None:
    """Every record of a written import, or None when none was written.

    The schema is stated, as an import without records leaves no file to read it from.
    """
    return warehouse.read_stored(spark, root, name, IMPORT_SCHEMA)


def stored_staging(spark: SparkSession, root: str, name: str = "import") -> DataFrame:
    """The staging table of a written import: its valid records."""
    df = read_import(spark, root, name)
    if df is None:
        raise FileNotFoundError(f"no import under {root}")
    return df.where(F.col(OUTCOME) == STAGED).select(*STAGED_COLUMNS)


def stored_rejects(spark: SparkSession, root: str, name: str = "import") -> DataFrame:
    """The rejects of a written import, with errors and raw values."""
    df = read_import(spark, root, name)
    return df.where(F.col(OUTCOME) == REJECTED).select(*RECORD_KEYS, "received_at", "errors", "failed_fields", "raw")


def stored_summary(spark: SparkSession, root: str, name: str = "import") -> DataFrame:
    """Read, staged and rejected counts per file of a written import."""
    df = read_import(spark, root, name)
    return df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col(OUTCOME) == STAGED).alias("staged"),
        F.count_if(F.col(OUTCOME) == REJECTED).alias("rejected"),
    )


def import_snapshot(raw: DataFrame, root: str, name: str = "import") -> dict[str, int]:
    """Validate raw records, replace staging and rejects under ``root``; returns the counts."""
    return write_import(validate_records(raw), root, name, mode="overwrite")


# Reference SQL (DuckDB) of the import rules, over the view ``offer_rows``.
# ``v`` holds every record with its converted fields, ``errors`` and ``failed``.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
_PATTERN = r"[+-]?(?:[0-9](?:_?[0-9])*(?:\.(?:[0-9](?:_?[0-9])*)?)?|\.[0-9](?:_?[0-9])*)(?:[eE][+-]?[0-9](?:_?[0-9])*)?"


def _sql_decimal(name: str) -> str:
    text = f"replace(r_{name}, ',', '.')"
    value = f"try_cast(replace({text}, '_', '') as double)"
    return f"case when regexp_full_match({text}, '{_PATTERN}') and not isinf({value}) then {value} end"


_SQL_STRIPPED = ",\n        ".join(f"trim(coalesce({n}, ''), {_WS}) as r_{n}" for n in LISTING_FIELDS)
_SQL_PARSED = ",\n        ".join(
    [f"{_sql_decimal(n)} as d_{n}" for n in (*DECIMAL_FIELDS, *BOUNDED_FIELDS, *WHOLE_FIELDS)]
    + [f"nullif(substring(r_{n}, 1, 50), '') as {n}" for n in TEXT_FIELDS]
)
_SQL_MONTHS = " ".join(
    f"when '{name}' then {number} when '{name[:3]}' then {number}"
    for number, name in enumerate(
        ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
         "november", "december"],
        start=1,
    )
)


def _sql_error(name: str) -> str:
    msg = f"'{name}: ' || {{reason}} || ' (raw value: ''' || r_{name} || ''')'"
    if name in WHOLE_FIELDS:
        low, high, _ = WHOLE_FIELDS[name]
        return (
            f"case when t_{name} is null then {msg.format(reason=repr('missing or invalid'))} "
            f"when {name} is null then {msg.format(reason=repr(f'out of range {low}..{high}'))} end"
        )
    if name == "month":
        return (
            f"case when month is null then {msg.format(reason=repr('missing'))} "
            f"when month_number is null then {msg.format(reason=repr('unknown month name'))} end"
        )
    if name in REQUIRED_FIELDS:
        return f"case when {name} is null then {msg.format(reason=repr('missing or invalid'))} end"
    return "cast(null as varchar)"


VALIDATION_SQL = f"""
with r as (
    select source_file, record_number, received_at,
        {_SQL_STRIPPED}
    from offer_rows
),
p as (
    select *,
        {_SQL_PARSED}
    from r
),
t as (
    select *,
        trunc(d_floor) as t_floor, trunc(d_rooms) as t_rooms, trunc(d_year) as t_year,
        trunc(d_population) as t_population,
        case lower(month) {_SQL_MONTHS} end as month_number
    from p
),
c as (
    select *,
        d_price as price, d_price_per_meter as price_per_meter, d_area as area,
        d_longitude as longitude, d_latitude as latitude,
        case when t_floor between 0 and 255 then cast(t_floor as smallint) end as floor,
        case when t_rooms between 0 and 255 then cast(t_rooms as smallint) end as rooms,
        case when t_year between -32768 and 32767 then cast(t_year as smallint) end as year,
        case when t_population between -2147483648 and 2147483647 then cast(t_population as integer) end
            as population
    from t
),
e as (
    select *,
        list_filter([{", ".join(_sql_error(n) for n in LISTING_FIELDS)}], lambda x: x is not null) as errors,
        list_filter([{", ".join(f"case when ({_sql_error(n)}) is not null then '{n}' end" for n in LISTING_FIELDS)}],
            lambda x: x is not null) as failed
    from c
),
v as (select *, len(errors) = 0 as valid from e)
"""

SNAPSHOT_IMPORT_SQL = VALIDATION_SQL + f"""
select source_file, record_number, {", ".join(LISTING_FIELDS)} from v where valid
"""

IMPORT_SUMMARY_SQL = VALIDATION_SQL + """
select source_file, count(*) as records, count(*) filter (where valid) as staged,
    count(*) filter (where not valid) as rejected
from v group by source_file
"""

REJECTS_BY_FIELD_SQL = VALIDATION_SQL + """
select field, count(*) as records from (select unnest(failed) as field from v where not valid) group by field
"""

IMPORT_REJECTS_SQL = VALIDATION_SQL + f"""
select source_file, record_number, received_at, errors, failed,
    {{{", ".join(f"'{n}': r_{n}" for n in LISTING_FIELDS)}}} as raw
from v where not valid
"""

_SQL_SAMPLE_FIELDS = ", ".join(
    f"'{n}: ' || case when r_{n} = '' then '[EMPTY]' when length(r_{n}) > 100 "
    f"then substring(r_{n}, 1, 100) || '...' else r_{n} end"
    for n in SAMPLE_FIELDS
)

REJECT_SAMPLE_SQL = VALIDATION_SQL + f"""
select row_number() over (order by received_at, source_file, record_number) as position,
    source_file, record_number, errors, [{_SQL_SAMPLE_FIELDS}] as fields
from v where not valid
order by received_at, source_file, record_number
limit 20
"""

INCREMENTAL_IMPORT_SQL = VALIDATION_SQL + f"""
select source_file, record_number, {", ".join(LISTING_FIELDS)} from v
where valid and received_at > timestamptz '2023-01-01 00:00:00+00'
"""
