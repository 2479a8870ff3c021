"""Run any job from the command line. A job's optional arguments become its options."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from gridfold.jobs import discover_jobs
from gridfold.runtime import build_session
from gridfold.sinks.outputs import Outputs


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="gridfold", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "out_dir",
            help="the folder for tables, reports and the result; reuse it to resume",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name != "out_dir":
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    **_option_kwargs_from_default(parameter.default),
                )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a job and write its result to the ``results/<job>`` table in the output directory."""
    options = vars(build_parser().parse_args(arguments))
    name = options.pop("job")
    job = discover_jobs()[name]
    outputs = Outputs(build_session(), options["out_dir"])
    if "out_dir" not in inspect.signature(job).parameters:
        del options["out_dir"]
    result_table = outputs.table(f"results/{name}")
    result_table.replace(job(outputs.spark, **options))
    print(*result_table.folders())


def _option_kwargs_from_default(default: object) -> dict:
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        return {"nargs": "+", "help": f"default: {' '.join(default)}"}
    if default is None:
        return {}
    return {
        "type": date.fromisoformat if isinstance(default, date) else type(default),
        "help": f"default: {default}",
    }
