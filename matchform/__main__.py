"""Run any job from the command line, with ``python -m matchform JOB DATA_DIR`` or through ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from matchform.models import baselines, effects, outcome, ratings
from matchform.operators import (
    cities,
    features,
    matches,
    reports,
    training_set,
    weather,
)
from matchform.plans import full_build, incremental, live_view, purge
from matchform.sources import match_files, match_log
from matchform.sources.scratch import scratch_scope
from matchform.streaming import streams

JOB_MODULES = [
    match_log,
    match_files,
    matches,
    cities,
    weather,
    features,
    training_set,
    reports,
    baselines,
    effects,
    ratings,
    outcome,
    incremental,
    purge,
    full_build,
    live_view,
    streams,
]

# Additional job parameters are exposed as command-line options if they have one of these types.
OPTION_TYPES = {int: int, float: float, str: str, str | None: str}


def find_jobs(
    modules: Sequence[ModuleType] = tuple(JOB_MODULES),
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs keyed by name. A job is a function whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = tuple(JOB_MODULES),
) -> None:
    """Parse the arguments, run the selected job from ``modules``, and write or show its result."""
    jobs = find_jobs(modules)
    parser = argparse.ArgumentParser(
        prog="matchform", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument("data_dir", help="the folder that holds the input")
        command.add_argument(
            "--result",
            help="a new folder for the returned rows, as Parquet; by default 20 are shown",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.annotation in OPTION_TYPES:
                option = "--" + parameter.name.replace("_", "-")
                command.add_argument(
                    option,
                    type=OPTION_TYPES[parameter.annotation],
                    default=parameter.default,
                )
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    result_path = options.pop("result")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("matchform").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"matchform {name}")
        .config("spark.ui.enabled", "false")
        # Recording the Python call site of every Column nearly doubles the time it takes to build a wide plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    with scratch_scope(spark):
        result = jobs[name](spark, **options)
        if result_path:
            result.write.parquet(result_path)
        else:
            result.show(truncate=False)


if __name__ == "__main__":
    main()
