"""Command-line interface. Pass @FILE to load options from a file of ``name=value`` lines."""

from __future__ import annotations

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from recordloom import catalog
from recordloom.functions.delimited import SEPARATOR
from recordloom.plans import delimited, exports, extracts, mapped, opportunities
from recordloom.records import exported, party, provider
from recordloom.session import build_session
from recordloom.sinks import filesystem
from recordloom.sinks.files import write_parquet
from recordloom.sources.database import Database, read_database_table
from recordloom.sources.keyed import Scan, rows_from_cells
from recordloom.sources.landing import watch_files, watch_table
from recordloom.sources.tables import read_table

_FLAT_RECORDS = ("party", "party-extended", "provider-flat")
_NESTED_RECORDS = ("provider-nested", "provider-golden", "mapped")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command. Spark starts only after arguments parse, unless needed to read a URI."""
    parser = build_parser()
    try:
        args = parser.parse_args(
            _expand_arg_files(sys.argv[1:] if argv is None else argv)
        )
    except OSError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("recordloom").setLevel(logging.INFO)
    args.action(spark or build_session(f"recordloom {args.command}"), args)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="recordloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, action, add_options in (
        ("export", _export, _export_options),
        ("export-lines", _export_lines, _export_lines_options),
        ("convert", _convert, _convert_options),
        ("extract", _extract, _extract_options),
        ("extract-slices", _extract_slices, _extract_slices_options),
        ("sql", _sql, _sql_options),
        ("run", _run, _run_options),
        ("stream", _stream, _stream_options),
    ):
        command = _add_command(subparsers, name, action)
        command.set_defaults(action=action)
        add_options(command)
    return parser


def _export_options(command: ArgumentParser) -> None:
    add_arg = command.add_argument
    add_arg("record", choices=_FLAT_RECORDS + _NESTED_RECORDS)
    add_source_arg = command.add_mutually_exclusive_group(required=True).add_argument
    add_source_arg("--table", help="Parquet path of the keyed table")
    add_source_arg(
        "--source",
        type=_settings_in,
        help="file of format= and options of any Spark connector",
    )
    add_arg("--output", required=True, help="a folder that does not exist yet")
    add_arg("--column", help="column of the documents (default: raw_xml or raw_msg)")
    add_arg(
        "--family", help="the table holds one row per cell; read this column family"
    )
    add_arg("--start", help="first row key")
    add_arg("--stop", help="row key to stop before")
    add_arg(
        "--since", type=_moment, help="first cell time, in UTC unless it names a zone"
    )
    add_arg("--until", type=_moment, help="cell time to stop before")
    add_arg("--drop-status", help="leave out the rows with exactly this status")
    add_arg(
        "--format", choices=exports.FORMATS, help="default: text if the record is flat"
    )
    add_arg("--strict", action="store_true", help="fail on an unreadable document")
    add_arg(
        "--any-order", action="store_true", help="let a qualifier follow its values"
    )
    add_arg(
        "--no-carry-forward",
        action="store_true",
        help="take nothing from earlier entries",
    )
    add_arg(
        "--mapping", type=_mapping, default=(), help="JSON file with the mapped columns"
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export one record per XML document in a keyed table."""
    record = {
        "party": lambda: exported.party_record(args.any_order),
        "party-extended": lambda: exported.party_extended_record(args.any_order),
        "provider-flat": exported.provider_flat_record,
        "provider-nested": lambda: exported.provider_nested_record(
            not args.no_carry_forward
        ),
        "provider-golden": lambda: exported.provider_golden_record(
            not args.no_carry_forward
        ),
        "mapped": lambda: mapped.build_mapped_record(args.mapping),
    }[args.record]()
    column = (
        args.column or (party if args.record.startswith("party") else provider).DOCUMENT
    )
    file_format = args.format or ("text" if args.record in _FLAT_RECORDS else "parquet")
    scan = Scan(args.start, args.stop, args.since, args.until, args.drop_status)
    source_df = (
        spark.read.parquet(args.table) if args.table else spark.read.load(**args.source)
    )
    if args.family:
        source_df = rows_from_cells(
            source_df, args.family, [column, party.STATUS_CELL], scan
        )
    exports.export_table(
        source_df,
        column,
        record,
        args.output,
        file_format,
        scan=scan,
        strict=args.strict,
    )


def _export_lines_options(command: ArgumentParser) -> None:
    command.add_argument("input", help="folder of text files")
    command.add_argument("output", help="a folder that does not exist yet")
    command.add_argument(
        "--strict", action="store_true", help="fail on an unreadable line"
    )


def _export_lines(spark: SparkSession, args: Namespace) -> None:
    """Export provider identities from text files with one XML message per line."""
    exports.export_provider_line_files(spark, args.input, args.output, args.strict)


def _convert_options(command: ArgumentParser) -> None:
    command.add_argument("input", help="folder of delimited files without a header")
    command.add_argument("output", help="its subfolder 'parquet' is replaced")
    command.add_argument(
        "--width", type=int, help="fields per line (default: as the first line)"
    )
    command.add_argument("--separator", default=SEPARATOR)


def _convert(spark: SparkSession, args: Namespace) -> None:
    """Convert delimited text to Parquet, dropping lines with the wrong field count."""
    delimited.convert_folder(spark, args.input, args.output, args.width, args.separator)


def _add_source_options(command: ArgumentParser, key_required: bool = False) -> None:
    add_arg = command.add_argument
    add_arg("--table", required=True, help="a database table, or else a Parquet path")
    add_arg(
        "--connection",
        type=_database,
        help="file of JDBC options: url=, user=, password=",
    )
    add_arg(
        "--key", required=key_required, help="numeric column by which to read in ranges"
    )
    add_arg(
        "--partitions", type=int, default=10, help="ranges to read at the same time"
    )


def _read_source(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.connection is None:
        return spark.read.parquet(args.table)
    return read_database_table(
        spark, args.connection, args.table, args.key, args.partitions
    )


def _extract_options(command: ArgumentParser) -> None:
    _add_source_options(command)
    command.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    command.add_argument("--count-by", help="show the rows per value of this column")


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Extract a table to Parquet and report its schema and rows."""
    extracted_df = extracts.extract_table(_read_source(spark, args), args.output)
    if args.count_by:
        extracts.count_rows_by_value(extracted_df, args.count_by).show()


def _extract_slices_options(command: ArgumentParser) -> None:
    _add_source_options(command, key_required=True)
    command.add_argument(
        "--output", required=True, help="give the same folder to resume"
    )
    command.add_argument(
        "--amount", required=True, help="exact numeric column for control totals"
    )
    command.add_argument("--slices", type=int, default=10)
    command.add_argument("--slices-per-pass", type=int, default=5)


def _extract_slices(spark: SparkSession, args: Namespace) -> None:
    """Extract a table in key ranges that are validated and retried independently."""
    extracts.extract_in_slices(
        _read_source(spark, args),
        args.output,
        args.key,
        args.amount,
        args.slices,
        args.slices_per_pass,
    ).show(args.slices)


def _sql_options(command: ArgumentParser) -> None:
    _add_source_options(command)
    command.add_argument("--name", required=True, help="what the SQL calls the table")
    command.add_argument("--query", required=True)
    command.add_argument(
        "--save", help="also write the result to this new Parquet folder"
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against a table and show the first rows."""
    report_df = opportunities.run_sql_report(
        _read_source(spark, args), args.query, args.name
    )
    if args.save:
        write_parquet(report_df, args.save)


def _run_options(command: ArgumentParser) -> None:
    subparsers = command.add_subparsers(required=True, metavar="JOB")
    for job in catalog.JOBS:
        job_parser = _add_command(subparsers, job.__name__, job)
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--data-dir", required=True, help="folder of the standard tables"
        )
        job_parser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        for name, default in _get_job_defaults(job).items():
            flag = "--" + name.replace("_", "-")
            job_parser.add_argument(
                flag, default=default, **_infer_option_kwargs(default)
            )


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a job on the standard tables and show the first rows of its result."""
    job_kwargs = {name: getattr(args, name) for name in _get_job_defaults(args.job)}
    _save_and_show(args.job(spark, args.data_dir, **job_kwargs), args.save)


def _stream_options(command: ArgumentParser) -> None:
    subparsers = command.add_subparsers(dest="stream", required=True, metavar="STREAM")
    for name, spec in catalog.STREAMS.items():
        add_arg = _add_command(subparsers, name, spec.keep).add_argument
        add_arg("--landing", required=True, help="folder in which the files arrive")
        add_arg("--output", required=True, help="give the same folder to resume")
        add_arg(
            "--every",
            help="such as '5 minutes' (default: take what is there, then end)",
        )
        add_arg("--files-per-batch", type=int)
        add_arg("--save", help="at the end, write the table to this new Parquet folder")
        if spec.fixed:
            add_arg(
                "--data-dir",
                required=True,
                help=f"folder that holds {', '.join(spec.fixed)}",
            )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table from files in a landing directory."""
    spec = catalog.STREAMS[args.stream]
    if spec.arriving is None:
        stream_df = watch_files(spark, args.landing, args.files_per_batch)
    else:
        stream_df = watch_table(
            spark, args.landing, spec.arriving, args.files_per_batch
        )
    static_dfs = (read_table(spark, args.data_dir, name) for name in spec.fixed)
    spec.keep(stream_df, *static_dfs, args.output, args.every).awaitTermination()
    if args.save:
        _save_and_show(spec.read(spark, args.output), args.save)


def _save_and_show(df: DataFrame, folder: str | None) -> None:
    (write_parquet(df, folder).rows if folder else df).show()


def _add_command(subparsers, name: str, function: Callable) -> ArgumentParser:
    """Add a subcommand that uses the function's docstring as its help text."""
    description = inspect.getdoc(function)
    return subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )


def _get_job_defaults(job: Callable) -> dict[str, object]:
    params = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in params
        if param.default is not param.empty
    }


def _infer_option_kwargs(default: object) -> dict:
    """Infer the ``add_argument`` kwargs for a job parameter from its default value."""
    match default:
        case bool():
            return {"action": "store_true"}
        case datetime():
            return {"type": _moment}
        case [mapped.MappedColumn(), *_]:
            return {"type": _mapping}
        case [*_]:
            return {"nargs": "+"}
        case _:
            return {"type": str if default is None else type(default)}


def _parse_settings(text: str) -> dict[str, str]:
    """Parse ``name=value`` lines, skipping blank lines and comments."""
    lines = (
        line.partition("=") for line in text.splitlines() if not line.startswith("#")
    )
    return {name.strip(): value.strip() for name, _, value in lines if name.strip()}


def _settings_in(path: str) -> dict[str, str]:
    return _parse_settings(_read(path))


def _expand_arg_files(arguments: Sequence[str]) -> list[str]:
    """Replace each @FILE argument with the options defined in that file."""
    expanded = []
    for argument in arguments:
        if argument.startswith("@"):
            settings = _settings_in(argument[1:]).items()
            expanded += [
                f"--{name}={value}" if value else f"--{name}"
                for name, value in settings
            ]
        else:
            expanded.append(argument)
    return expanded


def _read(path: str) -> str:
    """Read text from a local path or a URI on any file system that Spark supports."""
    if "://" not in path:
        return Path(path).read_text(encoding="utf-8")
    spark = SparkSession.getActiveSession() or build_session("recordloom")
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    return filesystem.read_text(spark, path)


def _database(path: str) -> Database:
    options = _settings_in(path)
    if "url" not in options:
        raise ValueError("the connection needs a url")
    return Database(options.pop("url"), options)


def _mapping(path: str) -> list[mapped.MappedColumn]:
    return [mapped.MappedColumn(**entry) for entry in json.loads(_read(path))]


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
