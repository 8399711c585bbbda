"""Load, normalize and analyze a registry of medical studies."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from studymart.audits import reconciliation
from studymart.operators.sampling import first_rows
from studymart.plans import corrections, ingest, load, refresh
from studymart.plans.ingest import IngestRules, OnBadRecord
from studymart.plans.normalize import DEFAULT_RULES, LoadRules, Matching
from studymart.queries import QUERIES
from studymart.schemas import STAGING
from studymart.session import build_session
from studymart.sources.tables import read_model, read_table
from studymart.sources.warehouse import Warehouse
from studymart.streaming.loads import ingest_exports

Options = argparse.Namespace

MAX_DISPLAY_ROWS = 50


def process_export(spark: SparkSession, options: Options) -> None:
    """Take CSV exports to staging, the model and the reports, as one release."""
    release = refresh.process_export(
        _warehouse(spark, options),
        options.exports,
        _ingest_rules(options),
        _load_rules(options),
    )
    release.read("load_audit").show()


def stage(spark: SparkSession, options: Options) -> None:
    """Replace the warehouse's staging table with the records of CSV exports."""
    warehouse = _warehouse(spark, options)
    release = ingest.load_export_folder(
        warehouse, options.exports, _ingest_rules(options)
    )
    release.read("export_files").show(MAX_DISPLAY_ROWS, truncate=False)


def watch(spark: SparkSession, options: Options) -> None:
    """Append CSV exports to staging as they arrive, each file once."""
    warehouse = _warehouse(spark, options)
    rules = _ingest_rules(options)
    ingest_exports(
        options.exports, warehouse, rules, every=options.every
    ).awaitTermination()


def rebuild(spark: SparkSession, options: Options) -> None:
    """Replace the model with the one that the warehouse's staging table gives."""
    warehouse = _warehouse(spark, options)
    staging = warehouse.read(STAGING)
    if options.sample is not None:
        sample = first_rows(staging, "source_row", options.sample)
        staging = warehouse.publish(staging_sample=sample).read("staging_sample")
    release = load.rebuild_model(
        warehouse, staging, _load_rules(options), options.load_id
    )
    release.read("load_audit").show()


def extend(spark: SparkSession, options: Options) -> None:
    """Add all of the warehouse's staging table to its model, keeping all stored ids."""
    warehouse = _warehouse(spark, options)
    rules = _load_rules(options)
    release = load.extend_model(
        warehouse, warehouse.read(STAGING), options.load_id, rules=rules
    )
    release.read("load_audit").show()


def reconcile(spark: SparkSession, options: Options) -> None:
    """Compare the warehouse's staging table with its model, study by study."""
    warehouse = _warehouse(spark, options)
    stored = warehouse.latest()
    release = reconciliation.reconcile(stored.read(STAGING), stored.model(), warehouse)
    release.read("reconciled_studies").groupBy("outcome").count().show()


def revise(spark: SparkSession, options: Options) -> None:
    """Correct the warehouse's model by the latest versions in a data folder's feed."""
    feed = read_table(spark, options.data, "staging_feed")
    release = corrections.revise_model(_warehouse(spark, options), feed)
    release.read("trial_revisions").groupBy("added").count().show()


def reports(spark: SparkSession, options: Options) -> None:
    """Store the standard reports over a model in a warehouse."""
    refresh.refresh_reports(read_model(spark, options.data), _warehouse(spark, options))


def query(spark: SparkSession, options: Options) -> None:
    """Run a named query, and show its first rows or write all of them."""
    result = QUERIES[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=60)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    options = _parser().parse_args(arguments)
    if options.command == "list":
        for name, function in QUERIES.items():
            print(f"{name:34} {inspect.getdoc(function)}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("studymart").setLevel(logging.INFO)
    options.run(build_session(), options)


def _parser() -> argparse.ArgumentParser:
    data = argparse.ArgumentParser(add_help=False)
    data.add_argument("data", help="a warehouse, or a folder of <table>.parquet")

    target = argparse.ArgumentParser(add_help=False)
    target.add_argument("warehouse", help="the folder that tables are published in")
    target.add_argument(
        "--database", help="also expose the tables as views in this database"
    )

    files = argparse.ArgumentParser(add_help=False)
    files.add_argument("exports", help="the folder of CSV files")
    files.add_argument(
        "--on-bad-record",
        type=OnBadRecord,
        choices=OnBadRecord,
        default=OnBadRecord.REJECT_FILE,
    )
    files.add_argument(
        "--clean", action="store_true", help="tidy values and merge repeats"
    )

    rules = argparse.ArgumentParser(add_help=False)
    rules.add_argument(
        "--matching", type=Matching, choices=Matching, default=Matching.NAME
    )
    rules.add_argument(
        "--strict-dates", action="store_true", help="stop on an impossible date"
    )
    rules.add_argument(
        "--separator", default=DEFAULT_RULES.separator, help="what splits lists"
    )

    parser = argparse.ArgumentParser(prog="studymart", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def add(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, parents=parents)
        command.set_defaults(run=run)
        return command

    add(process_export, files, target, rules)
    add(stage, files, target)
    add(watch, files, target).add_argument(
        "--every", help='keep polling, such as "5 minutes"'
    )
    source = add(rebuild, target, rules).add_mutually_exclusive_group()
    source.add_argument(
        "--sample", type=int, help="store and use only the first SAMPLE rows"
    )
    source.add_argument(
        "--load-id", help="name the build, so that a stopped one can be resumed"
    )
    add(extend, target, rules).add_argument(
        "--load-id",
        required=True,
        help="name the export, so that it is never loaded twice",
    )
    add(reconcile, target)
    add(revise, data, target)
    add(reports, data, target)
    named = argparse.ArgumentParser(add_help=False)
    named.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    add(query, named, data).add_argument("--output", help="a new folder for the result")
    commands.add_parser("list", help="List the named queries.")
    return parser


def _warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.database)


def _ingest_rules(options: Options) -> IngestRules:
    return IngestRules(options.on_bad_record, clean=options.clean)


def _load_rules(options: Options) -> LoadRules:
    return LoadRules(options.matching, options.strict_dates, options.separator)
