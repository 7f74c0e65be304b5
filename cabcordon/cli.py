"""Command-line interface: ``python -m cabcordon JOB DATA_DIR [--out OUT_DIR]``."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from cabcordon import plans, streaming
from cabcordon.config import DEFAULTS, AuditConfig
from cabcordon.plans.audit import compute_control_totals
from cabcordon.plans.stages import STAGES, run_stage
from cabcordon.session import build_session
from cabcordon.sources.datasets import Datasets

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in the batch and streaming packages, keyed by name."""
    modules = (
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    )
    return find_jobs_in_modules(*modules)


def find_jobs_in_modules(*modules: ModuleType) -> dict[str, Job]:
    """Return the public ``(spark, data_dir) -> DataFrame`` functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run the selected job, publish its result if ``--out`` is set, and show the first rows.

    ``jobs`` defaults to the audit jobs.
    """
    stage_jobs = {f"{name}_stage": _make_stage_job(name) for name in STAGES}
    jobs = jobs or discover_jobs() | stage_jobs
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.job in stage_jobs and not args.out:
        parser.error(
            "a stage needs --out, the folder whose datasets it reads and writes"
        )
    job = jobs[args.job]
    config = (
        AuditConfig.from_dict(json.loads(args.config.read_text()))
        if args.config
        else DEFAULTS
    )
    available_kwargs = {"out_dir": args.out, "config": config, "run_id": args.run_id}
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(job).parameters
    }

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cabcordon").setLevel(logging.INFO)
    spark = build_session(args.master)
    result_df = job(spark, args.data_dir, **job_kwargs)
    if args.out and "out_dir" not in job_kwargs:
        result_df = Datasets(spark, args.out).publish(args.job, result_df)
    result_df.show(args.rows, truncate=False)


def _make_stage_job(name: str) -> Job:
    def job(
        spark: SparkSession, data_dir: str, out_dir: str, config: AuditConfig
    ) -> DataFrame:
        return compute_control_totals(run_stage(spark, name, data_dir, out_dir, config))

    stage = STAGES[name]
    job.__doc__ = f"Publish {', '.join(stage.writes + stage.then)} from the published {' and '.join(stage.reads)}."
    return job


def _is_job(function: Job) -> bool:
    signature = inspect.signature(function)
    required_params = [
        param.name
        for param in signature.parameters.values()
        if param.default is param.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0].replace('``', '')}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="cabcordon",
        description="Taxi trip analytics and road-pricing audits on Apache Spark.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", help="a folder of input tables or of downloaded files"
    )
    parser.add_argument(
        "--out", help="the folder to publish datasets in; without it nothing is kept"
    )
    parser.add_argument(
        "--config",
        type=Path,
        help="a JSON file with the settings that differ from the defaults",
    )
    parser.add_argument(
        "--run-id",
        help="lets a restarted full_audit_run keep the datasets it had finished",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )
    return parser
