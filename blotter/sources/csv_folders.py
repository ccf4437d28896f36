"""Read and write CSV directories in the common dialect: UTF-8, a header row and quotes escaped by doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter.sources.files import replacing

# Spark's defaults escape quotes with a backslash, trim values and rewrite embedded line endings.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a CSV directory, replacing any at ``path``. Part files become visible only if the whole write succeeds."""
    writer = rows.write.options(
        **_CSV_OPTIONS, emptyValue="", timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    )
    with replacing(rows.sparkSession, path) as output_dir:
        writer.csv(output_dir)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a directory written by ``write_csv``. Without a schema, all columns are strings.

    Values round-trip unchanged, except that empty strings become null. For type inference,
    use ``blotter.operators.inference``. For external files with varying headers and line
    endings, use ``blotter.sources.extracts``.
    """
    return spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path, schema=schema)


def export_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write a CSV directory and read it back with the same schema."""
    write_csv(rows, path)
    return read_csv(rows.sparkSession, path, rows.schema)
