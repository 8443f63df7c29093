"""Command-line interface: ``shelfledger JOB SOURCE [TARGET] [options]``.

Each job's arguments come from its function signature, and its help text from its docstring.
"""

import argparse
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from inspect import Parameter, getdoc, signature
from typing import get_args

from shelfledger.jobs import JOBS
from shelfledger.plans.report_suite import REPORT_PARAMETERS
from shelfledger.session import get_session

_CONVERTERS = {int: int, float: float, date: date.fromisoformat}

_HELP = {
    "source": "folder of tables to read; the CSV jobs also take CSV files",
    "target": "folder to write to",
    "incoming": "folder with the incoming tables, if not the source",
    "headers_from": "folder with the incoming_orders feed, if not the source",
    "items_from": "folder with incoming_order_items, if not the source",
    "batch_no": "rising number of this batch; needed when the target is the source",
    "every": "keep running, with a batch at this interval, such as '1 minute'",
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    arguments = vars(build_parser(jobs).parse_args(argv))
    job_name, output_path, num_rows = (
        arguments.pop(name) for name in ("job", "output", "show")
    )
    result_df = jobs[job_name](get_session(), **arguments)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=60)


def build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfledger", description="Run a job on shop data."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in _get_job_parameters(job):
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--output", help="save the result as Parquet in this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print otherwise"
        )
    return parser


def _get_job_parameters(job: Callable) -> list[Parameter]:
    _, *parameters = signature(job).parameters.values()
    if parameters[-1].kind is Parameter.VAR_KEYWORD:
        return [*parameters[:-1], *REPORT_PARAMETERS.values()]
    return parameters


def _add_argument(parser: argparse.ArgumentParser, parameter: Parameter) -> None:
    help_text = _HELP.get(parameter.name)
    if parameter.kind is not Parameter.KEYWORD_ONLY:
        # The CLI requires a target because a scratch folder would be deleted on exit.
        parser.add_argument(parameter.name, help=help_text)
        return
    value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    required = parameter.default is Parameter.empty
    default = None if required else parameter.default
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=_CONVERTERS.get(value_type, str),
        required=required,
        default=default,
        help=help_text if default is None else "default: %(default)s",
    )
