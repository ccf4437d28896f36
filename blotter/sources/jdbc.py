"""Load and query a relational database over JDBC.

Spark commits each partition separately, and a retried task inserts duplicate rows. Executors therefore
write to a staging table, and the target is updated in a single database transaction that commits only
after the row count is validated. Timestamps are transferred as strings to avoid JVM time zone conversion.
The JDBC driver jar must be on the application's classpath, as described in Spark's JDBC guide.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, to_date

from blotter.operators.columns import quoted as spark_name
from blotter.session import run_concurrently
from blotter.sources.files import SharedPath
from blotter.workspace import is_single_process, scratch_folder, unique_name

BATCH_ROWS = 5000
SETTINGS_PREFIX = "spark.blotter.jdbc."


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL syntax and type names. The defaults are standard SQL."""

    quote: str = '"'
    doubled_in_text: str = "'"
    time_type: str = "TIMESTAMP"
    long_text_type: str = "CLOB"
    text_cast: str = "VARCHAR"
    time_as_text: str = "CAST({0} AS VARCHAR(30))"
    text_as_time: str = "CAST({0} AS TIMESTAMP)"
    rename: str = "ALTER TABLE {0} RENAME TO {1}"
    units_per_character: int = 1


_DIALECTS = {
    "mysql": Dialect(
        quote="`",
        doubled_in_text="'\\",
        time_type="DATETIME(6)",
        long_text_type="LONGTEXT",
        text_cast="CHAR",
        time_as_text="CAST({0} AS CHAR(30))",
        text_as_time="CAST({0} AS DATETIME(6))",
    ),
    "postgresql": Dialect(long_text_type="TEXT"),
    # Derby measures strings in UTF-16 code units, and its casts shift timestamps in the JVM time zone's DST gap.
    "derby": Dialect(
        time_as_text="CHAR(DATE({0})) || ' ' || TRIM(CHAR(HOUR({0}))) || SUBSTR(CAST({0} AS VARCHAR(30)), 14)",
        text_as_time="TIMESTAMP({0})",
        rename="RENAME TABLE {0} TO {1}",
        units_per_character=2,
    ),
}


@dataclass(frozen=True)
class Connection:
    """A JDBC URL with its properties, such as ``user`` and ``password``."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Connection:
        """The connection given by ``spark.blotter.jdbc.url``; other settings under that prefix are properties.

        Without one, a local session gets a new embedded Derby database, which only its own process sees.
        """
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" in settings:
            return cls(settings.pop("url"), settings)
        if not is_single_process(spark):
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        derby_dir = SharedPath(spark, scratch_folder(spark, "derby")).uri.removeprefix(
            "file:"
        )
        return cls(f"jdbc:derby:{derby_dir}", {"create": "true"})

    @property
    def dialect(self) -> Dialect:
        return _DIALECTS.get(self.url.split(":")[1], Dialect())

    def quoted(self, name: str) -> str:
        quote = self.dialect.quote
        return quote + name.replace(quote, quote * 2) + quote

    def literal(self, text: str) -> str:
        return (
            "'"
            + "".join(
                char * 2 if char in self.dialect.doubled_in_text else char
                for char in text
            )
            + "'"
        )


def read_query(
    spark: SparkSession,
    connection: Connection,
    sql: str,
    partition_col: str | None = None,
) -> DataFrame:
    """Read a SQL query's result, in parallel over ranges of the numeric column ``partition_col`` if given."""
    reader = spark.read.format("jdbc").options(
        **connection.properties, url=connection.url, fetchsize=BATCH_ROWS
    )
    if partition_col and connection.max_connections > 1:
        column = connection.quoted(partition_col)
        with _open(spark, connection) as session:
            lower, upper = _query_integers(
                session, f"SELECT MIN({column}), MAX({column}) FROM ({sql}) q"
            )
        reader = reader.options(
            partitionColumn=partition_col,
            lowerBound=lower,
            upperBound=upper,
            numPartitions=connection.max_connections,
        )
    return reader.load(dbtable=f"({sql}) q")


def replace_table(df: DataFrame, connection: Connection, table: str) -> None:
    """Overwrite a table's data and definition, using Spark's default JDBC type mapping."""
    (
        df.write.format("jdbc")
        .options(
            **connection.properties,
            url=connection.url,
            dbtable=connection.quoted(table),
        )
        .options(batchsize=BATCH_ROWS, numPartitions=connection.max_connections)
        .save(mode="overwrite")
    )


@dataclass(frozen=True)
class TypedTable:
    """A table with Spark-typed ``columns`` and an optional primary key. Strings without a width are unbounded."""

    connection: Connection
    name: str
    columns: Mapping[str, str]
    key: str | None = None
    widths: Mapping[str, int] = field(default_factory=dict)

    def reload(self, df: DataFrame, keep_definition: bool = True) -> int:
        """Create the table if absent, replace its rows and return the row count. Existing rows are kept on failure.

        If the table is new or ``keep_definition`` is false, a new table is loaded in parallel and then renamed.
        Preserving the definition, including indexes, triggers and grants, takes one long transaction instead.
        """
        spark = df.sparkSession
        quoted = self.connection.quoted
        n_buckets = self.connection.max_connections
        staging, new_table = (unique_name(f"{self.name}_load") for _ in range(2))
        timestamp_casts = {name: col(name).cast("string") for name in self._times}
        out_df = df.select(*map(spark_name, self.columns)).withColumns(timestamp_casts)
        n_rows = out_df.count()
        bucket = unique_name("lane")

        def build_insert_sql(table: str, where: str = "1 = 1") -> str:
            names, values = (
                ", ".join(map(formatter, self.columns))
                for formatter in (quoted, self._from_staging)
            )
            select = "SELECT DISTINCT" if n_staged > n_rows else "SELECT"
            return f"INSERT INTO {quoted(table)} ({names}) {select} {values} FROM {quoted(staging)} WHERE {where}"

        def load_bucket(bucket_id: int) -> int:
            with _open(spark, self.connection) as bucket_session:
                return _execute(
                    bucket_session,
                    build_insert_sql(new_table, f"{quoted(bucket)} = {bucket_id}"),
                )

        def validate_row_count(n_loaded: int) -> None:
            if n_loaded != n_rows:
                raise RuntimeError(
                    f"{n_loaded} rows arrived in {self.name}, not {n_rows}"
                )

        with _open(spark, self.connection) as session:
            try:
                replace_table(
                    out_df.withColumn(bucket, expr(f"pmod(hash(*), {n_buckets})")),
                    self.connection,
                    staging,
                )
                [n_staged] = _query_integers(
                    session, f"SELECT COUNT(*) FROM {quoted(staging)}"
                )
                if keep_definition and _has_table(session, self.name):
                    with _transaction(session):
                        _execute(session, f"DELETE FROM {quoted(self.name)}")
                        validate_row_count(
                            _execute(session, build_insert_sql(self.name))
                        )
                else:
                    _execute(
                        session,
                        f"CREATE TABLE {quoted(new_table)} ({self._definition()})",
                    )
                    loads = {
                        str(bucket_id): partial(load_bucket, bucket_id)
                        for bucket_id in range(n_buckets)
                    }
                    validate_row_count(sum(run_concurrently(spark, **loads).values()))
                    self._swap_in(session, new_table)
            finally:
                for table in (staging, new_table):
                    if _has_table(session, table):
                        _execute(session, f"DROP TABLE {quoted(table)}")
        return n_rows

    def read(self, spark: SparkSession, where: str = "1 = 1") -> DataFrame:
        """Read the rows matching a predicate in the database's SQL dialect, partitioned by primary key range."""
        quoted = self.connection.quoted
        cast_template = self.connection.dialect.time_as_text
        select_exprs = (
            (
                f"{cast_template.format(quoted(name))} AS {quoted(name)}"
                if name in self._times
                else quoted(name)
            )
            for name in self.columns
        )
        query = (
            f"SELECT {', '.join(select_exprs)} FROM {quoted(self.name)} WHERE {where}"
        )
        df = read_query(spark, self.connection, query, self.key)
        return df.select(
            *(col(spark_name(name)).cast(dtype) for name, dtype in self.columns.items())
        )

    def read_latest_days(
        self, spark: SparkSession, time_col: str, n_days: int, column: str, value: str
    ) -> DataFrame:
        """Read the rows where ``column`` equals ``value``, for their latest date and the preceding ``n_days`` days.

        The database's collation may ignore case or trailing spaces, so it only prefilters; Spark does the exact match.
        """
        quoted = self.connection.quoted
        lookback = timedelta(n_days)
        day = f"CAST({quoted(time_col)} AS DATE)"
        prefilter = f"{quoted(column)} = {self.connection.literal(value)}"

        def read_window(end_date: date) -> DataFrame:
            start_date = max(end_date, date.min + lookback) - lookback
            df = self.read(
                spark, f"{prefilter} AND {day} BETWEEN '{start_date}' AND '{end_date}'"
            )
            return df.filter(col(column).cast("binary") == value.encode())

        cutoff = "1 = 1"
        while True:
            query = f"SELECT CAST(MAX({day}) AS CHAR(10)) AS d FROM {quoted(self.name)} WHERE {prefilter} AND {cutoff}"
            [max_date] = read_query(spark, self.connection, query).first()
            if max_date is None:
                return self.read(spark, "1 = 0")
            if (
                max_exact_date := read_window(date.fromisoformat(max_date))
                .agg(to_date(F.max(time_col)))
                .first()[0]
            ):
                return read_window(max_exact_date)
            cutoff = f"{day} < '{max(date.fromisoformat(max_date), date.min + lookback) - lookback}'"

    @property
    def _times(self) -> list[str]:
        return [
            name for name, dtype in self.columns.items() if dtype == "timestamp_ntz"
        ]

    def _sql_type(self, name: str) -> str:
        dialect = self.connection.dialect
        if name in self.widths:
            return f"VARCHAR({self.widths[name] * dialect.units_per_character})"
        dtype = self.columns[name]
        return {
            "timestamp_ntz": dialect.time_type,
            "string": dialect.long_text_type,
        }.get(dtype, dtype.upper())

    def _definition(self) -> str:
        definitions = {
            name: f"{self.connection.quoted(name)} {self._sql_type(name)}"
            for name in self.columns
        }
        if self.key:
            definitions[self.key] += " NOT NULL"
        return ", ".join(definitions.values())

    def _swap_in(self, session, new_table: str) -> None:
        """Add the primary key, which is faster to build after loading, then rename ``new_table`` over the target."""
        quoted = self.connection.quoted
        if self.key:
            _execute(
                session,
                f"ALTER TABLE {quoted(new_table)} ADD PRIMARY KEY ({quoted(self.key)})",
            )
        with _transaction(session):
            if _has_table(session, self.name):
                _execute(session, f"DROP TABLE {quoted(self.name)}")
            _execute(
                session,
                self.connection.dialect.rename.format(
                    quoted(new_table), quoted(self.name)
                ),
            )

    def _from_staging(self, name: str) -> str:
        dialect = self.connection.dialect
        column = self.connection.quoted(name)
        # Spark stages strings as CLOBs. The cast is wider than any column, so it never hides an overflow.
        cast_expr = f"CAST({column} AS {dialect.text_cast}({4 * max([*self.widths.values(), 30])}))"
        if name in self._times:
            return dialect.text_as_time.format(cast_expr)
        return cast_expr if name in self.widths else column


@contextmanager
def _open(spark: SparkSession, connection: Connection) -> Iterator:
    properties = spark._jvm.java.util.Properties()
    for name, value in connection.properties.items():
        properties.setProperty(name, value)
    session = spark._jvm.java.sql.DriverManager.getConnection(
        connection.url, properties
    )
    try:
        yield session
    finally:
        session.close()


@contextmanager
def _transaction(session) -> Iterator[None]:
    session.setAutoCommit(False)
    try:
        yield
        session.commit()
    finally:
        session.rollback()
        session.setAutoCommit(True)


def _execute(session, sql: str) -> int:
    return session.createStatement().executeLargeUpdate(sql)


def _query_integers(session, sql: str) -> list[int]:
    result_set = session.createStatement().executeQuery(sql)
    result_set.next()
    values = [
        result_set.getLong(index + 1)
        for index in range(result_set.getMetaData().getColumnCount())
    ]
    result_set.close()
    return values


def _has_table(session, name: str) -> bool:
    metadata = session.getMetaData()
    escape = metadata.getSearchStringEscape()
    tables = metadata.getTables(
        session.getCatalog(), session.getSchema(), name.replace("_", escape + "_"), None
    )
    exists = tables.next()
    tables.close()
    return exists
