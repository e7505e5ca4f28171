"""Command-line interface: `zonetide --input DATA --output OUT [--steps ...]`."""

import argparse
import logging
from collections.abc import Sequence

from zonetide.runtime.session import get_session
from zonetide.sinks.layer import TableNotReadyError
from zonetide.sources.inputs import LandingInputs, FolderInputs, TableInputs
from zonetide.study import DEFAULT_STUDY, Study
from zonetide.workflow import DEFAULT_STEPS, STEPS, Workspace, run_steps
from zonetide.workflow.steps import select_steps

INPUTS_BY_ORIGIN = {
    "landing": LandingInputs,
    "files": FolderInputs,
    "tables": TableInputs,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="zonetide",
        description="Run the study's steps and save their tables and maps.",
        formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        fromfile_prefix_chars="@",
        epilog="@FILE reads further arguments from a file, one to a line.",
    )
    add_argument = parser.add_argument
    add_argument(
        "--input",
        help="the data folder; not needed by steps that read only saved tables",
    )
    add_argument("--output", required=True, help="the folder for all results")
    add_argument(
        "--origin",
        choices=INPUTS_BY_ORIGIN,
        default="landing",
        help="how the data folder holds the sources: landing table, plain files or typed tables",
    )
    add_argument(
        "--steps",
        nargs="+",
        choices=STEPS,
        default=DEFAULT_STEPS,
        help="the steps to run",
    )

    def add_setting(name: str, description: str, **kwargs: object) -> None:
        default = getattr(DEFAULT_STUDY, name)
        add_argument(
            f"--{name.replace('_', '-')}", default=default, help=description, **kwargs
        )

    add_setting("min_year", "the study's first year", type=int)
    add_setting("max_year", "the study's last year", type=int)
    add_setting(
        "incident_categories", "the categories of incident types to count", nargs="+"
    )
    add_setting(
        "vehicle_ages", "add the car-age shares to the panel", action="store_true"
    )
    add_setting(
        "skipped_registers",
        "the place registers to leave out",
        nargs="*",
        metavar="NAME",
    )
    add_setting(
        "categories_from_data", "count every place category found", action="store_true"
    )
    add_setting(
        "all_shape_properties",
        "put all shape properties on the maps",
        action="store_true",
    )
    add_setting("cluster_features", "the KPIs to cluster by", nargs="+", metavar="KPI")
    add_setting(
        "cluster_counts", "the numbers of clusters", nargs="+", type=int, metavar="K"
    )
    return parser


def _build_study(args: argparse.Namespace) -> Study:
    settings = {
        name: value for name, value in vars(args).items() if hasattr(Study, name)
    }
    return Study(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in settings.items()
        }
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected steps and print the row count of each output."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        study = _build_study(args)
        select_steps(args.steps, has_inputs=bool(args.input))
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("zonetide").setLevel(logging.INFO)
    workspace = Workspace(get_session(), args.output, study)
    inputs = (
        INPUTS_BY_ORIGIN[args.origin](workspace.spark, args.input)
        if args.input
        else None
    )
    try:
        results = run_steps(workspace, args.steps, inputs)
    except TableNotReadyError as error:
        raise SystemExit(f"zonetide: {error}") from error
    for step, result in results.items():
        for name, n_rows in result.n_rows.items():
            print(f"{step}\t{name}\t{n_rows}")
