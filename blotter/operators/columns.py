"""Helpers for expensive derived columns and for column names inferred from the data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    desc,
    isnotnull,
    lit,
    nullif,
    to_json,
    zip_with,
)

MAX_DISCOVERED_COLUMNS = 500
OTHER_FIELDS = "other_fields"


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, so it can safely contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_array(numbers: Iterable[float]) -> str:
    """Return a SQL array literal of doubles, which is much faster to build than one Column per element."""
    return "array(" + ", ".join(f"{float(number)!r}d" for number in numbers) + ")"


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but prevent downstream filters from recomputing them.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference, which multiplies the cost of parsing. It does not push down filters on generator output,
    so the values go through a single-row generator. Predicate pushdown still applies to other columns.
    """
    other_cols = [quoted(name) for name in df.columns if name not in columns]
    fields = ", ".join(map(quoted, columns))
    return df.withColumns(columns).selectExpr(
        *other_cols, f"inline(array(struct({fields})))"
    )


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Split code generation at this point in the plan without changing the rows.

    Otherwise, a long chain of projections is fused into one method that is too large for the JVM to compile.
    """
    return df.selectExpr("inline(array(struct(*)))")


def unpack(df: DataFrame, array_col: str, names: Iterable[str]) -> DataFrame:
    """Replace an array column with one named column per element.

    Computing many similar columns as a single array keeps the generated code small.
    """
    other_cols = [quoted(name) for name in df.columns if name != array_col]
    return df.selectExpr(
        *other_cols,
        *(
            f"{array_col}[{index}] AS {quoted(name)}"
            for index, name in enumerate(names)
        ),
    )


@dataclass(frozen=True)
class FieldLayout:
    """Mapping from fields discovered in the data to column ``names``.

    To limit schema width, if the input has more than ``MAX_DISCOVERED_COLUMNS`` fields, the least
    frequent are stored in the ``OTHER_FIELDS`` column as a JSON list of name-value pairs.
    """

    names: Mapping[str, str]
    has_others: bool = False

    @classmethod
    def discover(
        cls,
        fields_df: DataFrame,
        leading: Sequence[str] = (),
        reserved: Iterable[str] = (),
    ) -> FieldLayout:
        """Build a layout of ``leading`` fields, then those in one-column ``fields_df``, avoiding ``reserved`` names."""
        counts = (
            fields_df.toDF("field")
            .filter(~col("field").isin(list(leading)))
            .groupBy("field")
            .count()
        )
        discovered = [
            row.field
            for row in counts.orderBy(desc("count"), "field").take(
                MAX_DISCOVERED_COLUMNS + 1
            )
        ]
        has_others = len(discovered) > MAX_DISCOVERED_COLUMNS
        fields = [*leading, *sorted(discovered[:MAX_DISCOVERED_COLUMNS])]
        return cls(
            column_names(fields, [*reserved, OTHER_FIELDS] if has_others else reserved),
            has_others,
        )

    @property
    def columns(self) -> list[str]:
        return (
            [*self.names.values(), OTHER_FIELDS]
            if self.has_others
            else list(self.names.values())
        )

    def with_others(
        self, values: Column, all_names: Column, all_values: Column
    ) -> Column:
        """Append the ``OTHER_FIELDS`` value to the named fields' ``values`` if the layout has that column."""
        if not self.has_others:
            return values
        pairs = zip_with(all_names, all_values, lambda name, value: array(name, value))
        overflow_pairs = F.filter(
            pairs, lambda pair: ~pair[0].isin(list(self.names)) & isnotnull(pair[1])
        )
        return array_append(values, nullif(to_json(overflow_pairs), lit("[]")))


def column_names(fields: Iterable[str], reserved: Iterable[str] = ()) -> dict[str, str]:
    """Map fields to unique column names. Collisions, case-insensitive as in Spark, get a numeric suffix."""
    used_names = {name.lower() for name in reserved}
    names = {}
    for field in fields:
        base_name = name = field or "unnamed"
        suffix = 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name.lower())
        names[field] = name
    return names
