"""Command-line interface for running end-to-end flows and individual queries."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.tokens import (
    DEFAULT_VOCABULARY,
    DEFAULT_WINDOWS,
    Vocabulary,
    Windows,
)
from blotter.plans.coordinate_flow import MISSING_RATES_TABLE, run_coordinate_repair
from blotter.plans.curation import reload_curated
from blotter.plans.extract_flows import load_monthly_table, run_database_flow
from blotter.plans.incident_flow import run_incident_flow
from blotter.plans.ingest import RECORD_ORDER, load_extracts
from blotter.plans.mail_corpus import run_mail_flow
from blotter.plans.model_chunks import export_model_chunks
from blotter.plans.reports import THEFT
from blotter.queries import find_queries
from blotter.session import build_session, configure_shuffle_partitions
from blotter.sources.catalog import Database
from blotter.sources.extract_files import read_extracts
from blotter.sources.jdbc import Connection
from blotter.sources.maildir import land_new_files
from blotter.sources.paged_api import PagedSource
from blotter.sources.tables import query_tables, stream_table
from blotter.streaming.landing import start_chunk_landing
from blotter.workspace import store

# Options that point to tables or single files. Mail and extract directories are too slow to size from the driver.
_INPUT_PATH_OPTIONS = ("responses", "csv", "raw", "messages", "tables")


def _create_session(options: argparse.Namespace) -> SparkSession:
    return configure_shuffle_partitions(
        build_session(), *filter(None, map(vars(options).get, _INPUT_PATH_OPTIONS))
    )


def _incidents(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    if options.url:
        source = PagedSource(
            options.url,
            max_records=options.max_records,
            connections=options.connections,
        )
    else:
        source = spark.read.parquet(options.responses)
    result = run_incident_flow(
        spark, source, options.output, options.category, options.database
    )
    print(json.dumps(result.figures))


def _database(options: argparse.Namespace) -> Database:
    return Database(
        _create_session(options), options.database, f"{options.output}/tables"
    )


def _read_extract_files(options: argparse.Namespace) -> DataFrame:
    return read_extracts(
        _create_session(options),
        options.folder,
        skipped_to=f"{options.output}/skipped_files",
    )


def _run_extracts(options: argparse.Namespace) -> None:
    database = _database(options)
    result = load_extracts(
        _read_extract_files(options),
        database,
        options.infer_types,
        options.strict_dates,
    )
    metrics = {
        "duplicate_rows": result.duplicate_rows,
        "malformed": result.quarantine.count(),
    }
    if (
        not options.infer_types
    ):  # Curation needs raw strings: type inference would turn district 008 into 8.
        metrics["rejects"] = reload_curated(
            result.table, database, order=RECORD_ORDER, by_month=True
        )
    print(json.dumps(metrics))


def _run_monthly(options: argparse.Namespace) -> None:
    result = load_monthly_table(
        _create_session(options), options.csv, _database(options), options.category
    )
    print(json.dumps(asdict(result)))


def _run_relational(options: argparse.Namespace) -> None:
    connection = Connection.from_settings(_create_session(options))
    result = run_database_flow(
        _read_extract_files(options),
        connection,
        f"{options.output}/quarantine",
        options.category,
    )
    store(result.report, f"{options.output}/report")
    print(
        json.dumps({**asdict(result.account), "duplicate_rows": result.duplicate_rows})
    )


def _run_coordinates(options: argparse.Namespace) -> None:
    database = _database(options)
    tables = map(
        _create_session(options).read.parquet,
        (options.raw, options.blocks, options.districts),
    )
    run_coordinate_repair(*tables, database)
    database.table(MISSING_RATES_TABLE).orderBy("n_incidents", ascending=False).show()


def _build_chunking_config(options: argparse.Namespace) -> tuple[Windows, Vocabulary]:
    vocabulary = (
        Vocabulary.for_model(options.model)
        if options.model
        else Vocabulary(options.vocabulary)
    )
    return Windows(options.window, options.overlap), vocabulary


def _run_mail(options: argparse.Namespace) -> None:
    result = run_mail_flow(
        _create_session(options),
        options.root,
        options.output,
        *_build_chunking_config(options),
        options.max_messages,
    )
    print(json.dumps(asdict(result)))


def _run_new_mail(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    land_new_files(spark, options.root, f"{options.output}/mail_files.parquet")
    files_df = stream_table(spark, options.output, "mail_files")
    start_chunk_landing(
        files_df, f"{options.output}/chunks", None, *_build_chunking_config(options)
    ).awaitTermination()


def _run_model_chunks(options: argparse.Namespace) -> None:
    vocabularies = {model: Vocabulary.for_model(model) for model in options.models}
    messages_df = _create_session(options).read.parquet(options.messages)
    windows = Windows(options.window, options.overlap)
    print(
        json.dumps(
            export_model_chunks(
                messages_df, options.output, options.models, vocabularies, windows
            )
        )
    )


def _run_query(options: argparse.Namespace) -> None:
    _write_or_show(
        find_queries()[options.name](_create_session(options), options.tables), options
    )


def _run_sql(options: argparse.Namespace) -> None:
    _write_or_show(
        query_tables(_create_session(options), options.tables, options.text), options
    )


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=60)


def _list_queries(_options: argparse.Namespace) -> None:
    for name, query in sorted(find_queries().items()):
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="blotter", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_flow(
        name: str, handler: Callable[[argparse.Namespace], None], help_text: str
    ) -> argparse.ArgumentParser:
        flow = subparsers.add_parser(name, help=help_text)
        flow.add_argument("--output", required=True)
        flow.set_defaults(run=handler)
        return flow

    incidents = add_flow(
        "incidents", _incidents, "download, audit, load, curate and report incidents"
    )
    source_group = incidents.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--url", help="a JSON source that is paged by $limit and $offset"
    )
    source_group.add_argument(
        "--responses", help="a Parquet table of its logged responses"
    )
    incidents.add_argument(
        "--max-records", type=int, help="download only the first records by id"
    )
    incidents.add_argument("--connections", type=int, default=PagedSource.connections)

    extracts = add_flow(
        "extracts",
        _run_extracts,
        "load a folder of CSV extracts into the raw and the typed table",
    )
    extracts.add_argument("--folder", required=True)
    extracts.add_argument(
        "--infer-types",
        action="store_true",
        help="load only the raw table, with inferred types",
    )
    extracts.add_argument(
        "--strict-dates",
        action="store_true",
        help="fail on a bad date instead of quarantining it",
    )

    monthly = add_flow(
        "monthly",
        _run_monthly,
        "load a CSV file of any size into a table by month, and report",
    )
    monthly.add_argument("--csv", required=True)

    relational = add_flow(
        "relational",
        _run_relational,
        "load CSV extracts into spark.blotter.jdbc.url, and report",
    )
    relational.add_argument("--folder", required=True)

    coordinates = add_flow(
        "coordinates",
        _run_coordinates,
        "check and repair coordinates, and assign area ids",
    )
    for table_flag in ("--raw", "--blocks", "--districts"):
        coordinates.add_argument(table_flag, required=True, help="a Parquet table")

    for flow in (incidents, monthly, relational):
        flow.add_argument("--category", default=THEFT)
    for flow in (incidents, extracts, monthly, coordinates):
        flow.add_argument(
            "--database", default="incidents", help="its name in Spark's catalog"
        )

    mail = add_flow(
        "mail",
        _run_mail,
        "export a mail directory as a basic table and as token chunks",
    )
    mail.add_argument(
        "--max-messages",
        type=int,
        help="stop after this many cleaned messages, in order of path",
    )
    new_mail = add_flow(
        "new-mail",
        _run_new_mail,
        "add the chunks of mail that has arrived since the last call",
    )
    for flow in (mail, new_mail):
        flow.add_argument("--root", required=True)
        vocabulary_group = flow.add_mutually_exclusive_group()
        vocabulary_group.add_argument("--vocabulary", default=DEFAULT_VOCABULARY.name)
        vocabulary_group.add_argument(
            "--model", help="use the vocabulary of this model"
        )

    model_chunks = add_flow(
        "model-chunks",
        _run_model_chunks,
        "chunk a table of messages for several models",
    )
    model_chunks.add_argument(
        "--messages", required=True, help="a Parquet table of message_id and body"
    )
    model_chunks.add_argument("--models", nargs="+", required=True)
    for flow in (mail, new_mail, model_chunks):
        flow.add_argument("--window", type=int, default=DEFAULT_WINDOWS.size)
        flow.add_argument("--overlap", type=int, default=DEFAULT_WINDOWS.overlap)

    query = subparsers.add_parser(
        "query", help="run one query on a folder of Parquet tables"
    )
    query.add_argument("name", choices=sorted(find_queries()), metavar="name")
    sql = subparsers.add_parser("sql", help="run your own Spark SQL on such a folder")
    sql.add_argument("text")
    for command, handler in ((query, _run_query), (sql, _run_sql)):
        command.add_argument("--tables", required=True)
        command.add_argument(
            "--output", help="a new Parquet folder; without it the first rows are shown"
        )
        command.set_defaults(run=handler)

    subparsers.add_parser("list", help="list the queries").set_defaults(
        run=_list_queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("blotter").setLevel(logging.INFO)
    options.run(options)
