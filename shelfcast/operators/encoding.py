"""Deterministic ordinal encoding for categorical columns.

Item and store cardinality grows with the data, so the codes are ranked and joined as a distributed
lookup table rather than held in an in-memory dictionary.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import NumericType

from shelfcast.cluster import lookup_join, union_all
from shelfcast.operators.selection import with_global_position


def category_codes(tables: Sequence[DataFrame]) -> DataFrame:
    """Build a lookup table of `column_name`, `value` and `code` for every column in `tables`.

    Codes start at 0, with strings in byte order and numbers in numeric order. Each column's last
    code represents null and is also the fallback for unseen values.
    """
    values_df = union_all(map(_values, tables)).distinct()
    ranked_df = with_global_position(
        values_df, ["column_name", "missing", "number", "value"]
    )
    offsets_df = ranked_df.groupBy("column_name").agg(F.min("position").alias("start"))
    return ranked_df.join(broadcast(offsets_df), "column_name").selectExpr(
        "column_name", "value", "int(position - start) as code"
    )


def encode(table: DataFrame, key: str, codes_df: DataFrame) -> DataFrame:
    """Replace every column except the unique `key` with `<column>_code`."""
    columns = [name for name in table.columns if name != key]
    null_codes = dict(
        codes_df.filter("value is null").select("column_name", "code").collect()
    )
    encoded_df = table.selectExpr(
        key, *[f"string({name}) as {name}" for name in columns]
    )
    for name in columns:
        lookup_df = codes_df.filter(col("column_name") == name)
        lookup_df = lookup_df.selectExpr(f"value as {name}", f"code as {name}_code")
        encoded_df = lookup_join(
            encoded_df,
            lookup_df,
            [name],
            key,
            "left",
            table_rows=null_codes.get(name, 0),
        )
    fill_values = {f"{name}_code": null_codes.get(name, 0) for name in columns}
    return encoded_df.select(key, *fill_values).fillna(fill_values)


def _values(table: DataFrame) -> DataFrame:
    entries = []
    for field in table.schema:
        numeric_sql = field.name if isinstance(field.dataType, NumericType) else "null"
        entries.append(f"'{field.name}', string({field.name}), double({numeric_sql})")
        entries.append(f"'{field.name}', null, null")
    values_df = table.selectExpr(
        f"stack({len(entries)}, {', '.join(entries)}) as (column_name, value, number)"
    )
    return values_df.withColumn("missing", col("value").isNull())
