"""Type inference for string columns, based on all their values. Missing-value markers are ignored."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from blotter.functions.values import (
    INTEGER_TEXT,
    NUMBER_TEXT,
    is_missing,
    null_if_missing,
)
from blotter.operators.columns import quoted

# Flags for the bitmask of types a value is compatible with, ordered from narrowest to widest.
_TYPE_BITS = {"empty": 8, "integer": 4, "float": 2, "boolean": 1}
_SPARK_TYPES = {"integer": "bigint", "float": "double", "boolean": "boolean"}
_CELL_TYPE = (
    "struct<column_name string, stored_type string, text string, number double>"
)


def infer_narrowest_type(text: Column) -> Column:
    """Aggregate to the first type that fits all values: empty, integer, float, boolean or text."""
    type_mask = bit_and(
        when(is_missing(text), sum(_TYPE_BITS.values()))
        .when(text.rlike(INTEGER_TEXT), _TYPE_BITS["integer"] | _TYPE_BITS["float"])
        .when(text.rlike(NUMBER_TEXT), _TYPE_BITS["float"])
        .when(text.rlike(r"(?i)\A(?:true|false)\z"), _TYPE_BITS["boolean"])
        .otherwise(0)
    )
    return coalesce(
        *(
            when(type_mask.bitwiseAND(bit) > 0, name)
            for name, bit in _TYPE_BITS.items()
        ),
        lit("text"),
    )


def with_inferred_types(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Cast string ``columns`` (default: all) to their narrowest type. Columns that would overflow stay strings."""

    def infer_safe_type(text: Column) -> Column:
        dtype = infer_narrowest_type(text)
        bigint_overflow = count(text.try_cast("bigint")) < count(text)
        double_overflow = F.max(F.abs(text.try_cast("double"))) == float("inf")
        return when(
            ((dtype == "integer") & bigint_overflow)
            | ((dtype == "float") & double_overflow),
            "text",
        ).otherwise(dtype)

    text_columns = {
        name: null_if_missing(col(quoted(name)))
        for name in (df.columns if columns is None else columns)
    }
    if not text_columns:
        return df
    dtypes = dict(
        zip(text_columns, df.agg(*map(infer_safe_type, text_columns.values())).first())
    )
    return df.withColumns(
        {
            name: text.cast(_SPARK_TYPES.get(dtypes[name], "string"))
            for name, text in text_columns.items()
        }
    )


def describe_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return the ``stored_type``, non-null and distinct counts, and numeric min and max of each labelled column."""
    dtypes = dict(df.dtypes)
    type_names = {
        spark_type: type_name for type_name, spark_type in _SPARK_TYPES.items()
    } | {"timestamp_ntz": "timestamp"}

    def build_cell(label: str, name: str) -> Column:
        value = col(quoted(name))
        type_name = type_names.get(dtypes[name], "text")
        # Compare floats numerically so that 0.0 equals -0.0. Large integers only stay distinct as text.
        text = when(lit(type_name != "float"), value)
        number = value if type_name in ("integer", "float") else lit(None)
        return struct(
            lit(label), lit(type_name), text.cast("string"), number.cast("double")
        ).cast(_CELL_TYPE)

    cells = array(*(build_cell(label, name) for label, name in columns.items())).cast(
        f"array<{_CELL_TYPE}>"
    )
    placeholder_row = df.sparkSession.range(
        1
    ).select()  # Ensures an empty table's columns are still described.
    has_value = "text IS NOT NULL OR number IS NOT NULL"
    return (
        df.unionByName(placeholder_row, allowMissingColumns=True)
        .select(inline(cells))
        .groupBy("column_name", "stored_type", "text", "number")
        .count()
        .groupBy("column_name", "stored_type")
        .agg(
            expr(f"sum(if({has_value}, count, 0)) AS n_values"),
            expr(f"count_if({has_value}) AS n_distinct"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
        )
        .withColumn(
            "stored_type",
            expr(
                "if(n_values = 0 AND stored_type != 'timestamp', 'empty', stored_type)"
            ),
        )
    )
