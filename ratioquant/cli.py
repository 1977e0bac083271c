"""Quantify proteins from light/heavy search results, and run the analyses built on them."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ratioquant.config import ExportNaming, FenceRule, HitRules
from ratioquant.operators.fences import summarize_without_outliers
from ratioquant.plans import ingest, quantify, resume
from ratioquant.plans.delivery import deliver_exports
from ratioquant.plans.preprocess import preprocess_exports
from ratioquant.queries.catalog import discover_queries
from ratioquant.schema import EXPORT_KINDS, InputError
from ratioquant.session import OUTPUT_DIR, build_session
from ratioquant.sources.files import read_folder
from ratioquant.sources.merged import (
    FLAT_LAYOUT,
    FLAT_NAMING,
    read_merged,
    read_merged_headers,
)
from ratioquant.sources.sample_files import FILE_FORMATS
from ratioquant.sources.store import Store
from ratioquant.sources.tables import publish_table, read_tables
from ratioquant.streaming.arrivals import ExportIngest

Arguments = argparse.Namespace

_SETTING_HELP = {
    "prefix": "text that all export names begin with",
    "sample_pattern": "regular expression between prefix and suffix; its first group is the sample",
    "peptide_suffix": "text that the names of peptide exports end with",
    "fragment_suffix": "text that the names of fragment exports end with",
    "precursor_ppm_limit": "precursor mass errors must be smaller than this",
    "product_ppm_limit": "fragment mass errors must be smaller than this",
    "heavy_marker": "text in the modification of a heavy hit",
    "equivalent_match_types": "match types that may pair with each other",
    "iqr_factor": "distance of the fences from the quartiles, in interquartile ranges",
    "min_obs": "ratios that a protein needs for the fences to apply",
    "pair_max_cv": "largest coefficient of variation at which two lone ratios are kept",
    "min_report_obs": "ratios that a protein needs to be reported",
}


def _build_settings(kind: type, arguments: Arguments):
    return kind(
        **{
            field.name: getattr(arguments, field.name)
            for field in fields(kind)
            if field.name in arguments
        }
    )


def _read_exports(spark: SparkSession, arguments: Arguments) -> DataFrame:
    return read_folder(spark, arguments.input, endings=arguments.naming.suffixes)


def _validate(spark: SparkSession, arguments: Arguments) -> None:
    """Check the header of every export in a folder."""
    ingest.validate_headers(
        _read_exports(spark, arguments),
        arguments.output,
        arguments.naming,
        arguments.strict,
    )


def _preprocess(spark: SparkSession, arguments: Arguments) -> None:
    """Step 1: clean a folder of exports, pair the fragments and merge each sample's replicates."""
    preprocess_exports(
        _read_exports(spark, arguments),
        arguments.output,
        arguments.naming,
        arguments.rules,
    )


def _filter(spark: SparkSession, arguments: Arguments) -> None:
    """Step 2: reject each protein's outlying ratios in merged samples and write the four reports."""
    settings = (arguments.output, arguments.rule, arguments.format)
    preprocessed = Store(spark, arguments.input)
    if arguments.tables:
        quantify.filter_merged(
            *read_tables(spark, arguments.input, "merged_peptides", "merged_pairs"),
            *settings,
        )
    elif preprocessed.count():
        merged = (
            read_merged(spark, preprocessed.latest(), kind).drop("kind", "row_index")
            for kind in EXPORT_KINDS
        )
        quantify.filter_merged(
            *merged,
            *settings,
            extra_headers=read_merged_headers(spark, preprocessed.latest()),
        )
    else:
        files = read_folder(
            spark, arguments.input, FLAT_LAYOUT.dialect, FLAT_NAMING.suffixes
        )
        quantify.filter_merged_files(files, *settings)


def _quantify(spark: SparkSession, arguments: Arguments) -> None:
    """Both steps, from a folder of exports or from loaded hits."""
    settings = (arguments.rules, arguments.rule, arguments.format)
    if arguments.tables:
        hits = read_tables(spark, arguments.input, "peptide_hits", "fragment_hits")
        quantify.quantify_loaded_hits(*hits, arguments.output, *settings)
    else:
        quantify.quantify_exports(
            _read_exports(spark, arguments),
            arguments.output,
            arguments.naming,
            *settings,
        )


def _deliver(spark: SparkSession, arguments: Arguments) -> str:
    """Both steps, from a folder of exports to six CSV files per sample in one flat folder."""
    deliver_exports(
        _read_exports(spark, arguments),
        arguments.output,
        arguments.naming,
        arguments.rules,
        arguments.rule,
    )
    return arguments.output


def _resume(spark: SparkSession, arguments: Arguments) -> None:
    """Quantify the samples of the loaded hits that the output does not hold yet."""
    hits = read_tables(spark, arguments.input, "peptide_hits", "fragment_hits")
    settings = (
        arguments.rules,
        arguments.rule,
        arguments.format,
        arguments.batches,
        arguments.stop_after,
    )
    resume.quantify_pending(*hits, arguments.output, *settings)


def _ingest(spark: SparkSession, arguments: Arguments) -> None:
    """Load the exports that have arrived in a folder since the last time, each exactly once."""
    job = ExportIngest(spark, arguments.output, arguments.naming)
    job.load_new(arguments.input, arguments.files_per_batch)
    if arguments.every:
        job.watch(
            arguments.input, arguments.every, arguments.files_per_batch
        ).awaitTermination()


def _fence(spark: SparkSession, arguments: Arguments) -> None:
    """Apply the outlier filter to a column of any Parquet table."""
    pools = summarize_without_outliers(
        spark.read.parquet(arguments.input),
        arguments.by,
        arguments.value,
        arguments.rule,
    )
    publish_table(pools, arguments.output, "pools")


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a named query on a folder of Parquet tables and store its result, with any reports and models."""
    with Store(spark, arguments.output).commit() as folder:
        spark.conf.set(OUTPUT_DIR, f"{folder}/outputs")
        try:
            discover_queries()[arguments.name](spark, arguments.input).write.parquet(
                f"{folder}/{arguments.name}"
            )
        finally:
            spark.conf.unset(OUTPUT_DIR)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratioquant", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable[[SparkSession, Arguments], str | None], *settings: type
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        added.add_argument("input", help="folder to read")
        added.add_argument("output", help="folder in which the results are committed")
        for field in (
            field
            for kind in settings
            for field in fields(kind)
            if field.name in _SETTING_HELP
        ):
            shape = (
                {"nargs": "*"}
                if isinstance(field.default, tuple)
                else {"type": type(field.default)}
            )
            text = f"{_SETTING_HELP[field.name]} (default: %(default)r)"
            added.add_argument(
                f"--{field.name.replace('_', '-')}",
                default=field.default,
                help=text,
                **shape,
            )
        return added

    validate = command(_validate, ExportNaming)
    validate.add_argument(
        "--strict", action="store_true", help="fail if an export is unusable"
    )
    command(_preprocess, ExportNaming, HitRules)
    second_step = command(_filter, FenceRule)
    both_steps = command(_quantify, ExportNaming, HitRules, FenceRule)
    command(_deliver, ExportNaming, HitRules, FenceRule)
    in_batches = command(_resume, HitRules, FenceRule)
    in_batches.add_argument(
        "--batches",
        type=int,
        default=8,
        help="commits into which pending samples are divided",
    )
    in_batches.add_argument(
        "--stop-after", type=int, help="end after this many batches"
    )
    for reporting in (second_step, both_steps, in_batches):
        reporting.add_argument(
            "--format",
            choices=FILE_FORMATS,
            default="csv",
            help="file format of the reports",
        )
    for flexible in (second_step, both_steps):
        flexible.add_argument(
            "--tables",
            action="store_true",
            help="the input holds Parquet tables, not CSV files",
        )
    arriving = command(_ingest, ExportNaming)
    arriving.add_argument(
        "--every", help='keep watching at this interval, such as "5 minutes"'
    )
    arriving.add_argument(
        "--files-per-batch", type=int, default=1000, help="the most files in one commit"
    )
    fence = command(_fence, FenceRule)
    fence.add_argument(
        "--by", nargs="+", required=True, help="columns that form the groups"
    )
    fence.add_argument("--value", required=True, help="column to filter")
    named = command(_query)
    named.add_argument(
        "--name",
        choices=discover_queries(),
        required=True,
        metavar="NAME",
        help="see the list command",
    )
    commands.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return 0
    try:
        arguments.naming, arguments.rules, arguments.rule = (
            _build_settings(kind, arguments)
            for kind in (ExportNaming, HitRules, FenceRule)
        )
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = SparkSession.getActiveSession() or build_session()
    try:
        written = arguments.run(spark, arguments)
    except InputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        print(
            f"error: {error.getMessageParameters()['path']} does not exist",
            file=sys.stderr,
        )
        return 1
    store = Store(spark, arguments.output)
    print(written or (store.latest() if store.count() else "nothing to do"))
    return 0
