"""Command-line interface. Each job's options are derived from its function signature."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom import queries
from orderloom.plans.dashboard import refresh_dashboard
from orderloom.plans.dispatch import dispatch_notices
from orderloom.plans.end_to_end import run_documents_to_dashboard, run_end_to_end
from orderloom.plans.gold import build_gold, export_service_files
from orderloom.plans.gold_update import update_gold
from orderloom.plans.intake import run_document_intake, run_reply_intake
from orderloom.plans.load_audit import audit_bronze
from orderloom.plans.silver_landing import adopt_silver, run_silver_landing
from orderloom.plans.training import train_document_classifier, train_product_matcher
from orderloom.plans.warning_gate import run_warning_gate
from orderloom.session import build_session
from orderloom.streaming.runner import STREAMS, run_stream


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in `orderloom.queries` that require only `spark` and `data_dir`, keyed by name."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            parameters = inspect.signature(function).parameters.values()
            required = [
                parameter.name
                for parameter in parameters
                if parameter.default is parameter.empty
            ]
            if required == ["spark", "data_dir"] and not name.startswith("_"):
                queries_by_name[name] = function
    return queries_by_name


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_folder: str | None = None
) -> None:
    """Run a predefined query, and show its first rows or write the full result to a new Parquet folder."""
    result_df = discover_queries()[name](spark, data_dir)
    if output_folder:
        result_df.write.parquet(output_folder)
    else:
        result_df.show(truncate=40)


JOBS = {
    "reply-intake": run_reply_intake,
    "document-intake": run_document_intake,
    "dispatch-notices": dispatch_notices,
    "adopt-silver": adopt_silver,
    "land-silver": run_silver_landing,
    "gate-warnings": run_warning_gate,
    "audit-bronze": audit_bronze,
    "build-gold": build_gold,
    "update-gold": update_gold,
    "export-gold": export_service_files,
    "refresh-dashboard": refresh_dashboard,
    "end-to-end": run_end_to_end,
    "documents-to-dashboard": run_documents_to_dashboard,
    "train-classifier": train_document_classifier,
    "train-matcher": train_product_matcher,
    "stream": run_stream,
    "query": run_query,
}


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _argument_options(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is datetime:
        return {
            "type": _instant,
            "default": datetime.now(UTC),
            "help": "ISO 8601, UTC unless stated (default: now)",
        }
    if parameter.annotation is bool:
        return {"action": "store_true"}
    if parameter.name == "name":
        return {
            "required": True,
            "choices": sorted(discover_queries()),
            "metavar": "NAME",
            "help": "%(choices)s",
        }
    if parameter.name == "stream":
        return {"required": True, "choices": STREAMS}
    return {"required": parameter.default is parameter.empty}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderloom")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_options(parameter)
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    job = options.pop("job")
    JOBS[job](build_session(f"orderloom {job}"), **options)
