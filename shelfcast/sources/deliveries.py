"""Parse and validate CSV deliveries: batches of same-type files that may have malformed lines.

A delivery is represented as rows of `file_name`, `line_no` and `line_text`. Each line is joined to
its own file's header and validated independently, so a large file can be split across many tasks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_min,
    array_position,
    array_size,
    broadcast,
    col,
    count,
    explode_outer,
    expr,
    get,
    greatest,
    lit,
    octet_length,
    replace,
    size,
    transform,
    when,
)

from shelfcast.cluster import BROADCAST_BYTES, salted_join, stage
from shelfcast.functions.calendar import try_parse_date
from shelfcast.functions.csv import matches, split_fields
from shelfcast.functions.days import DAY_LABEL, day_number
from shelfcast.operators.selection import get_latest_records
from shelfcast.schema import BENEFIT_FLAGS, EVENT_COLUMNS, PRICE_KEY, SERIES_COLUMNS

LINE_ORDER = ("file_name", "line_no")
DIGITS_PATTERN = "[0-9]{1,9}"
DAY_CELLS_PATTERN = "[0-9]{0,9}+(?:,[0-9]{0,9}+)*+"


@dataclass(frozen=True)
class FieldRule:
    """Validation rule for a CSV field. `parse` returns the typed value, or null if invalid."""

    parse: Callable[[Column], Column]
    may_be_empty: bool = False

    def accepts(self, text: Column) -> Column:
        is_parsable = self.parse(text).isNotNull()
        return (text == "") | is_parsable if self.may_be_empty else is_parsable


def _make_field_parser(pattern: str, kind: str) -> Callable[[Column], Column]:
    return lambda text: when(matches(text, pattern), text.try_cast(kind))


def _parse_non_empty_text(text: Column) -> Column:
    return when(text != "", text)


@dataclass(frozen=True)
class CsvLayout:
    """The input directory, required columns and deduplication key for one type of CSV file."""

    kind: str
    folder: str
    fields: Mapping[str, FieldRule]
    key: Sequence[str]
    has_days: bool = False

    @property
    def line_table(self) -> str:
        """The table name used when the delivery is provided as a table of lines instead of files."""
        return f"{self.folder}_lines"


SALES_LAYOUT = CsvLayout(
    "sales",
    "sales_csv",
    dict.fromkeys(SERIES_COLUMNS, FieldRule(_parse_non_empty_text)),
    ("id",),
    has_days=True,
)
CALENDAR_LAYOUT = CsvLayout(
    "calendar",
    "calendar_csv",
    {
        "d": FieldRule(_make_field_parser(DAY_LABEL, "string")),
        "date": FieldRule(try_parse_date),
        "wm_yr_wk": FieldRule(_make_field_parser(DIGITS_PATTERN, "bigint")),
        "weekday": FieldRule(_parse_non_empty_text),
        "month": FieldRule(_make_field_parser(DIGITS_PATTERN, "int")),
        "year": FieldRule(_make_field_parser(DIGITS_PATTERN, "int")),
        **dict.fromkeys(
            EVENT_COLUMNS, FieldRule(_parse_non_empty_text, may_be_empty=True)
        ),
        **{
            f"snap_{state}": FieldRule(_make_field_parser(DIGITS_PATTERN, "int"))
            for state in BENEFIT_FLAGS
        },
    },
    ("d",),
)
PRICES_LAYOUT = CsvLayout(
    "prices",
    "price_csv",
    {
        "store_id": FieldRule(_parse_non_empty_text),
        "item_id": FieldRule(_parse_non_empty_text),
        "wm_yr_wk": FieldRule(_make_field_parser(DIGITS_PATTERN, "bigint")),
        "sell_price": FieldRule(
            _make_field_parser(rf"{DIGITS_PATTERN}(?:\.[0-9]+)?", "double"),
            may_be_empty=True,
        ),
    },
    PRICE_KEY,
)


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the text files at `paths` and number the lines within each file.

    Files are read in splits. A line's number is its position within its split plus the line count
    of the file's preceding splits.
    """
    lines_df = stage(
        spark.read.text(list(paths)).selectExpr(
            "url_decode(replace(_metadata.file_name, '+', '%2B')) as file_name",
            "_metadata.file_block_start as split",
            "monotonically_increasing_id() as serial",
            "value as line_text",
        )
    )
    cumulative_lines = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets_df = (
        lines_df.groupBy("file_name", "split")
        .agg(count("*").alias("size"), F.max("serial").alias("last_serial"))
        .select(
            "file_name",
            "split",
            (cumulative_lines - col("last_serial")).alias("offset"),
        )
    )
    joined_df = lines_df.join(offsets_df, ["file_name", "split"])
    return joined_df.selectExpr("file_name", "serial + offset as line_no", "line_text")


def validate_lines(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse each data line into typed fields, with the raw text and a `reason` for rejected lines.

    Day columns are kept as two comma-separated strings, `days` and `cells`, so that a single regex
    can validate all daily values.
    """
    with_headers_df = _with_headers(lines_df, layout)
    fields_df = with_headers_df.withColumn(
        "fields", _with_optimizer_barrier(split_fields(col("line_text")))
    )
    raw_values = {
        name: get("fields", col("places")[i]) for i, name in enumerate(layout.fields)
    }
    parsed_values = {
        name.lower(): rule.parse(raw_values[name])
        for name, rule in layout.fields.items()
    }
    checks = [rule.accepts(raw_values[name]) for name, rule in layout.fields.items()]
    if layout.has_days:
        day_fields = transform("day_places", lambda index: get("fields", index))
        fields_df = fields_df.withColumn(
            "cells", _with_optimizer_barrier(array_join(day_fields, ","))
        )
        parsed_values |= {"days": col("days"), "cells": col("cells")}
        comma_count = octet_length("cells") - octet_length(replace("cells", lit(",")))
        checks.append(matches(col("cells"), DAY_CELLS_PATTERN))
        checks.append(comma_count < greatest(size("day_places"), lit(1)))
    reason = (
        when(col("width").isNull(), "header")
        .when(~array_size("fields").eqNullSafe(col("width")), "fields")
        .when(array_contains(array(*checks), False), "value")
    )
    typed_columns = [value.alias(name) for name, value in parsed_values.items()]
    validated_df = fields_df.select(
        *LINE_ORDER, reason.alias("reason"), "line_text", *typed_columns
    )
    return validated_df.withColumn(
        "line_text", expr("if(reason is null, null, line_text)")
    )


def get_rejected_lines(validated_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the lines rejected by `validate_lines`, to be quarantined."""
    rejected_df = validated_df.filter("reason is not null").withColumn(
        "file_kind", lit(layout.kind)
    )
    return rejected_df.select("file_kind", *LINE_ORDER, "reason", "line_text")


def get_accepted_lines(validated_df: DataFrame) -> DataFrame:
    """Return the typed fields of the lines accepted by `validate_lines`."""
    return validated_df.filter("reason is null").drop("reason", "line_text")


def get_latest_valid_rows(
    validated_df: DataFrame, layout: CsvLayout, partitions: int
) -> DataFrame:
    """Deduplicate to the latest valid line per key, then unpivot any day columns into rows."""
    latest_df = get_latest_records(
        get_accepted_lines(validated_df), layout.key, LINE_ORDER
    )
    columns = [name.lower() for name in layout.fields]
    if not layout.has_days:
        return latest_df.select(*columns)
    unpivot_expr = (
        "inline_outer(arrays_zip(split(days, ','), split(cells, ','))) as (day, cell)"
    )
    long_df = (
        latest_df.filter("days != ''")
        .repartition(partitions)
        .selectExpr(*columns, unpivot_expr)
    )
    return long_df.selectExpr(
        "0 as constant_id", *columns, "int(day) as d", "int(nullif(cell, '')) as sold"
    )


def _with_headers(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Join data lines to their header's `width` and column indices (null for an invalid header)."""
    data_lines_df = lines_df.filter("line_no > 1 and line_text != ''")
    names = col("names")
    indices = array(
        *[array_position(names, name).cast("int") - 1 for name in layout.fields]
    )
    columns = [size(names).alias("width"), indices.alias("places")]
    if layout.has_days:
        day_indices = transform(
            names, lambda name, i: when(day_number(name).isNotNull(), i)
        )
        columns.append(array_compact(day_indices).alias("day_places"))
        day_numbers = transform(names, day_number).cast("array<string>")
        columns.append(array_join(day_numbers, ",").alias("days"))
    header_lines_df = lines_df.filter("line_no = 1")
    headers_df = (
        header_lines_df.withColumn(
            "names", _with_optimizer_barrier(split_fields(col("line_text")))
        )
        .filter(
            (array_min(indices) >= 0) & (size(array_distinct(names)) == size(names))
        )
        .select("file_name", *columns)
    )
    # A parsed header is at most twice the size of its raw text, plus row overhead.
    (estimated_bytes,) = header_lines_df.selectExpr(
        "sum(2 * octet_length(file_name || line_text) + 128)"
    ).first()
    if (estimated_bytes or 0) <= BROADCAST_BYTES:
        return data_lines_df.join(broadcast(headers_df), "file_name", "left")
    return salted_join(data_lines_df, headers_df, ["file_name"], "line_no", "left")


def _with_optimizer_barrier(value: Column) -> Column:
    """Wrap `value` in a generator so that the optimizer cannot inline it at every reference."""
    return explode_outer(array(value))
