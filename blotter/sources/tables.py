"""Schemas and readers for the input tables. Each ``<data_dir>/<name>.parquet`` is a file or a folder of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.files import SharedPath

INCIDENT_VALUE_COLUMNS = (
    "case_number",
    "occurrence_date",
    "primary_type",
    "district",
    "latitude",
    "longitude",
)

_VALUES_SCHEMA = """case_number string, occurrence_date timestamp_ntz, primary_type string, district string,
    latitude decimal(9,6), longitude decimal(9,6)"""

SCHEMAS = {
    "api_pages": """response_id bigint, fetch_id bigint, page_offset bigint, page_limit int,
        fetched_at timestamp_ntz, status int, body string""",
    "incident_files": "path string, content string",
    "incident_rows": """src_order bigint, id bigint, case_number string, date string, block string,
        primary_type string, description string, place_type string, arrest string, beat string,
        district string, updated_on string, latitude string, longitude string""",
    "incidents": f"""id bigint, {_VALUES_SCHEMA},
        location struct<latitude decimal(9,6), longitude decimal(9,6), srid int>""",
    "incident_feed": f"""delivery_id bigint, received_at timestamp_ntz, id bigint,
        updated_on timestamp_ntz, {_VALUES_SCHEMA}""",
    "block_points": "block string, latitude decimal(9,6), longitude decimal(9,6), score int",
    "district_shapes": """district string, district_name string, station_latitude decimal(9,6),
        station_longitude decimal(9,6), boundary array<struct<latitude double, longitude double>>""",
    "mail_files": "path string, content binary, modified_at timestamp_ntz",
    "mail_messages": "message_id bigint, date_header string, from_header string, to_header string, body string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}

_ROW_GROUP_BYTES = 128 << 20
_MIN_BYTES_PER_TASK = 128 << 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they are added to its folder."""
    path = f"{data_dir}/{name}.parquet"
    if SharedPath(spark, path).is_file():
        path = f"{data_dir}/{{{name}.parquet}}"  # The file source only accepts directories and glob patterns.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .option(
            "maxFileAge", "36500d"
        )  # By default, files over a week older than the newest are skipped.
        .parquet(path)
    )


def read_text_table(
    spark: SparkSession, data_dir: str, name: str, streaming: bool = False
) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning if needed to use all cores."""
    df = (stream_table if streaming else read_table)(spark, data_dir, name)
    return repartition_for_parallelism(df, f"{data_dir}/{name}.parquet")


def repartition_for_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df``, which was read from ``path``, if its scan would leave cores idle.

    A Parquet row group is scanned by a single task, so a small table has too few input splits to
    use every core. A large table is never shuffled here.
    """
    spark = df.sparkSession
    n_files, n_bytes = SharedPath(spark, path).files_and_bytes()
    n_tasks = min(spark.sparkContext.defaultParallelism, n_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_tasks)
        if max(n_files, n_bytes // _ROW_GROUP_BYTES) < n_tasks
        else df
    )


def query_tables(spark: SparkSession, data_dir: str, sql: str) -> DataFrame:
    """Register the tables in ``data_dir`` as temporary views and run a Spark SQL query."""
    for file in SharedPath(spark, data_dir).children():
        if (name := file.removesuffix(".parquet")) in SCHEMAS:
            read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return spark.sql(sql)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.sql(
        f"SELECT blank.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS blank) LIMIT 0"
    )
