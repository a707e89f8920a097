"""Run a job from the command line: `python -m dwellfit JOB --data DIR [--output DIR]`."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, RawTextHelpFormatter
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from dwellfit.plans import (
    comparables,
    explanations,
    features,
    ingest,
    known_truth,
    linear_models,
    quality,
    saved_models,
    splits,
    study,
    tree_models,
    tuning,
    valuers,
)
from dwellfit.runtime import build_session
from dwellfit.sources.tables import write_table
from dwellfit.streaming import feed, lines, valuations

JOB_MODULES = (
    ingest,
    quality,
    splits,
    known_truth,
    features,
    linear_models,
    tree_models,
    comparables,
    tuning,
    valuers,
    explanations,
    saved_models,
    study,
    lines,
    feed,
    valuations,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `modules` whose first two parameters are `spark` and `data_dir`."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job and print its result. With `--output`, also write it to the `result` table."""
    jobs = discover_jobs(modules)
    jobs_help = "\n".join(
        f"  {name:30}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = ArgumentParser(
        "dwellfit", epilog=f"jobs:\n{jobs_help}", formatter_class=RawTextHelpFormatter
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--data",
        required=True,
        metavar="DIR",
        help="the folder that holds the Parquet tables",
    )
    parser.add_argument(
        "--output",
        metavar="DIR",
        help="the folder for the result and all else that the job stores",
    )
    parser.add_argument(
        "--model",
        nargs=2,
        action="append",
        metavar=("NAME", "DIR"),
        help="a saved model to use",
    )
    parser.add_argument(
        "--ids", nargs="+", type=int, metavar="ID", help="the dwellings to explain"
    )
    args = parser.parse_args(argv)

    job = jobs[args.job]
    optional_args = {"models": dict(args.model or ()), "ids": args.ids}
    job_kwargs = {name: value for name, value in optional_args.items() if value}
    if "output_dir" in inspect.signature(job).parameters:
        job_kwargs["output_dir"] = args.output
    try:
        inspect.signature(job).bind(None, args.data, **job_kwargs)
    except TypeError as exc:
        parser.error(f"{args.job}: {exc}")
    result_df = job(build_session(), args.data, **job_kwargs)
    if args.output:
        result_df = write_table(result_df, f"{args.output}/result")
    result_df.show(truncate=40)


if __name__ == "__main__":
    main()
