"""Command-line interface. Run ``python -m facetwise <command> --help`` for details on each job."""

import argparse
import json
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from facetwise.domain import DEFAULT_ERROR_PCT, MODEL_NAME
from facetwise.errors import (
    CheckFailedError,
    MalformedInputError,
    MissingColumnsError,
    MissingInputError,
)
from facetwise.jobs import (
    features,
    layers,
    reports,
    scoring,
    service,
    stages,
    tracking,
    training,
    uploads,
)
from facetwise.models.selection import DEFAULT_GRID, FINALIST_GRIDS, LIGHT_GRID, kinds
from facetwise.models.stored import StoredModel
from facetwise.plans.index import TOPICS, all_queries, queries_of
from facetwise.session import get_session
from facetwise.sources.readers import read_file_stream
from facetwise.sources.writers import OutputFolder
from facetwise.streaming import catalog, confirmations, quotes

PARAM_GRIDS = {
    "default": DEFAULT_GRID,
    "light": LIGHT_GRID,
    "wide": FINALIST_GRIDS["hist_boosting"],
    "none": [],
}

OPTIONS = {
    "--input": {"required": True, "help": "the table or files to read"},
    "--output": {
        "required": True,
        "help": "the folder for the job's tables and reports",
    },
    "--model": {"required": True, "help": "the folder of a stored model"},
    "--lines": {
        "help": "the table of uploaded lines, if the input is a table of uploads and not CSV files"
    },
    "--decisions": {"required": True, "help": "the folder in which decisions arrive"},
    "--earlier-runs": {"help": "a table of runs that a new log starts from"},
    "--id-column": {
        "default": "stone_id",
        "help": "the column that identifies a row (default: stone_id)",
    },
    "--grid": {
        "choices": PARAM_GRIDS,
        "default": "default",
        "help": "the settings to tune over",
    },
    "--on-failure": {
        "choices": ("raise", "warn"),
        "default": "raise",
        "help": "what a failed check does",
    },
    "--max-missing-share": {
        "type": float,
        "default": 0.0,
        "help": "the share of a column that may be missing",
    },
    "--skip-checks": {
        "action": "store_true",
        "help": "vet neither the split nor the model",
    },
    "--learning-curve": {
        "action": "store_true",
        "help": "also report R2 at five sizes of the training set",
    },
    "--csv": {"action": "store_true", "help": "also write the predictions as CSV"},
    "--multiline": {
        "action": argparse.BooleanOptionalAction,
        "default": True,
        "help": "allow line breaks in quoted CSV cells; refusing them saves the pass that looks for them",
    },
    "--kind": {
        "required": True,
        "help": "the kind of model, such as ridge, rate_card, forest or hist_boosting",
    },
    "--settings": {
        "type": json.loads,
        "default": {},
        "help": """the values to try, such as '{"ridge": [1, 100]}'""",
    },
    "--runs": {
        "help": "the run log, whose test errors set the band of each price by the time of its release"
    },
    "--model-name": {"default": MODEL_NAME, "help": "the model's name in the run log"},
    "--tolerant": {
        "action": "store_true",
        "help": "forgive case and padding in names and grades",
    },
    "--stages": {"nargs": "+", "choices": stages.STAGES, "default": stages.STAGES},
    "--resume": {"action": "store_true", "help": "skip the stages that have finished"},
    "--metrics": {
        "help": f"the model's stored test metrics, for the price band (default: {DEFAULT_ERROR_PCT}%%)"
    },
    "--format": {
        "choices": ("parquet", "json", "csv"),
        "default": "parquet",
        "help": "of the arriving files",
    },
    "--interval": {
        "help": "keep running and look for new files this often, such as '30 seconds'"
    },
}

Handler = Callable[[SparkSession, argparse.Namespace], dict | None]

_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, ("--input", "--output", *options)
        return handler

    return register


def _read_input_stream(
    spark: SparkSession, args: argparse.Namespace, table: str, path: str | None = None
) -> DataFrame:
    return read_file_stream(spark, path or args.input, table, file_format=args.format)


def _resolve_error_pct(spark: SparkSession, args: argparse.Namespace) -> float:
    return (
        training.stored_error_pct(spark, args.metrics)
        if args.metrics
        else DEFAULT_ERROR_PCT
    )


@_register_command("run", "--stages", "--grid", "--resume", "--multiline")
def _run(spark, args):
    """Run the feature, training and scoring stages on a raw catalog."""
    options = {
        "stages": args.stages,
        "grid": PARAM_GRIDS[args.grid],
        "resume": args.resume,
        "multiline": args.multiline,
    }
    return {"stages_run": stages.run_stages(spark, args.input, args.output, **options)}


@_register_command("features", "--on-failure", "--multiline")
def _features(spark, args):
    """Clean a raw catalog and build the feature table."""
    options = {"on_failure": args.on_failure, "multiline": args.multiline}
    result = features.build_features(spark, args.input, args.output, **options)
    return result.counts | {"published": result.published}


@_register_command(
    "train",
    "--id-column",
    "--grid",
    "--skip-checks",
    "--learning-curve",
    "--on-failure",
)
def _train(spark, args):
    """Tune, validate and save the price model."""
    return training.train_model(
        spark,
        args.input,
        args.output,
        id_column=args.id_column,
        grid=PARAM_GRIDS[args.grid],
        checks=not args.skip_checks,
        learning_curve=args.learning_curve,
        on_failure=args.on_failure,
    ).metrics


@_register_command("tune", "--kind", "--settings", "--id-column")
def _tune(spark, args):
    """Fit or tune a model of the given kind and save it for scoring."""
    if args.kind not in (model_kinds := kinds()):
        raise SystemExit(
            f"unknown kind {args.kind}; there are: {', '.join(model_kinds)}"
        )
    service.tune_model(
        spark,
        args.input,
        args.output,
        model_kinds[args.kind],
        args.settings,
        id_column=args.id_column,
    )
    return OutputFolder(spark, args.output).read_report(service.TUNING_REPORT)


@_register_command("promote", "--model")
def _promote(spark, args):
    """Retrain on a catalog and promote the new model to the output directory only if it performs better."""
    comparison_df = service.retrain_and_promote(
        spark, args.input, args.model, args.output
    )
    return {"promoted": not comparison_df.filter("promoted").isEmpty()}


@_register_command("bands", "--model", "--id-column")
def _bands(spark, args):
    """Calibrate price bands from a model's errors on a feature table."""
    service.calibrate_bands(
        spark, args.input, args.model, args.output, id_column=args.id_column
    )
    return OutputFolder(spark, args.output).read_report(service.COVERAGE_REPORT)


@_register_command("score", "--model", "--csv", "--multiline")
def _score(spark, args):
    """Predict a price for every row of a raw catalog."""
    scoring.score_catalog(
        spark,
        args.input,
        args.model,
        args.output,
        also_csv=args.csv,
        multiline=args.multiline,
    )
    return OutputFolder(spark, args.output).read_report(scoring.SUMMARY)


@_register_command("score-uploads", "--lines", "--model", "--tolerant")
def _score_uploads(spark, args):
    """Validate uploaded CSV files and add predicted prices to the accepted ones."""
    tables = (
        (args.input, args.lines)
        if args.lines
        else uploads.import_uploads(spark, args.input, args.output)
    )
    scored_df = uploads.score_uploads(
        spark, *tables, args.model, args.output, tolerant=args.tolerant
    )
    return {"lines_priced": scored_df.count()}


@_register_command("track", "--id-column", "--earlier-runs", "--grid")
def _track(spark, args):
    """Train a model and add the run to the log."""
    options = {
        "id_column": args.id_column,
        "earlier_runs_path": args.earlier_runs,
        "grid": PARAM_GRIDS[args.grid],
    }
    run = tracking.track_run(spark, args.input, args.output, **options)
    return {"run_id": run.run_id, "model": run.model_path}


@_register_command("validate", "--id-column", "--max-missing-share", "--on-failure")
def _validate(spark, args):
    """Publish a feature table if it passes every quality rule."""
    result = features.publish_features(
        spark,
        args.input,
        args.output,
        id_column=args.id_column,
        max_missing_share=args.max_missing_share,
        on_failure=args.on_failure,
    )
    return {"published": result.passed}


@_register_command("quarantine", "--id-column")
def _quarantine(spark, args):
    """List the rows of a feature table that violate a quality rule."""
    return {
        "violations": features.quarantine(
            spark, args.input, args.output, id_column=args.id_column
        ).count()
    }


@_register_command("vet-splits", "--on-failure")
def _validate_splits(spark, args):
    """Check proposed train/test splits for leakage and drift."""
    checks_df = reports.vet_splits(
        spark, args.input, args.output, on_failure=args.on_failure
    )
    return {"failed_checks": checks_df.filter("NOT passed").count()}


@_register_command("profile", "--id-column")
def _profile(spark, args):
    """Profile every column of a table."""
    reports.profile_table(spark, args.input, args.output, ignore=[args.id_column])
    return OutputFolder(spark, args.output).read_report(reports.PROFILE_SUMMARY)


@_register_command("masks")
def _masks(spark, args):
    """Report the character patterns of a raw catalog."""
    return {
        row.column_name: row.asDict()
        for row in reports.report_masks(spark, args.input, args.output).collect()
    }


@_register_command("typed-layer", "--multiline")
def _typed_layer(spark, args):
    """Build the typed layer from raw catalog rows whose values match the expected patterns."""
    return {
        "rows_kept": layers.build_typed_layer(
            spark, args.input, args.output, multiline=args.multiline
        ).count()
    }


@_register_command("clean-layer", "--id-column")
def _clean_layer(spark, args):
    """Build the clean layer from a typed table by removing duplicate stones and column swaps."""
    layers.build_clean_layer(spark, args.input, args.output, id_column=args.id_column)
    return OutputFolder(spark, args.output).read_report(layers.CLEAN_REPORT)


@_register_command("stream-features", "--format", "--interval")
def _stream_features(spark, args):
    """Merge incoming catalog files into a feature table."""
    catalog.start_feature_merge(
        _read_input_stream(spark, args, "stones_raw"), args.output, args.interval
    ).awaitTermination()


@_register_command("stream-quality", "--format", "--interval")
def _stream_quality(spark, args):
    """Maintain daily data quality counts for incoming catalog files."""
    catalog.start_daily_quality(
        _read_input_stream(spark, args, "stones_raw"), args.output, args.interval
    ).awaitTermination()


@_register_command("stream-quotes", "--model", "--metrics", "--format", "--interval")
def _stream_quotes(spark, args):
    """Score single-stone quote requests as they arrive."""
    requests_df = _read_input_stream(spark, args, "quote_requests")
    model = StoredModel.load(spark, args.model)
    quotes.start_quoting(
        requests_df, model, args.output, args.interval, _resolve_error_pct(spark, args)
    ).awaitTermination()


@_register_command(
    "stream-confirmations",
    "--decisions",
    "--model",
    "--metrics",
    "--runs",
    "--model-name",
    "--format",
    "--interval",
)
def _stream_confirmations(spark, args):
    """Hold flagged quote requests until they are confirmed."""
    streams = _read_input_stream(spark, args, "quote_requests"), _read_input_stream(
        spark, args, "quote_decisions", args.decisions
    )
    model = StoredModel.load(spark, args.model)
    band_source = confirmations.ErrorBandSource(
        _resolve_error_pct(spark, args), args.runs, args.model_name
    )
    confirmations.start_confirmations(
        *streams, model, args.output, args.interval, band_source
    ).awaitTermination()


def _query(spark, args):
    result_df = all_queries()[args.name](spark, args.data)
    if args.output:
        result_df = OutputFolder(spark, args.output).write_table(args.name, result_df)
    result_df.show(args.rows, truncate=80)


def _list_queries() -> None:
    for topic in TOPICS:
        print(f"\n{topic}")
        for name, query in queries_of(topic).items():
            print(f"  {name:30}{query.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="facetwise")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(handler=handler)
        for option in options:
            command_parser.add_argument(option, **OPTIONS[option])

    subparsers.add_parser("queries", help="List the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query and preview its result."
    )
    query_parser.set_defaults(handler=_query)
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("--data", required=True, help="the folder of tables")
    query_parser.add_argument(
        "--output", help="a folder in which to store the whole result"
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1 if a check failed, and 2 if an input is missing or unreadable."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        _list_queries()
        return 0
    try:
        summary = args.handler(SparkSession.getActiveSession() or get_session(), args)
    except (
        CheckFailedError,
        MalformedInputError,
        MissingInputError,
        MissingColumnsError,
    ) as error:
        print(error, file=sys.stderr)
        return 1 if isinstance(error, CheckFailedError) else 2
    if summary is not None:
        print(json.dumps(summary, indent=2))
    return 0
