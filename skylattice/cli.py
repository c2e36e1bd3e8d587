"""Command-line interface. Arguments and help come from each function's signature and docstring."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from skylattice.errors import NotSettledError
from skylattice.jobs import (
    coordinates,
    cuts,
    exports,
    forecasts,
    graphs,
    ingest,
    maps,
    network,
    paths,
)
from skylattice.queries.catalog import STUDIES
from skylattice.session import build_session
from skylattice.streaming import feed, files, requests
from skylattice.streaming.batches import Pace

JOBS = (
    ingest.ingest_flights,
    exports.consolidate_exports,
    coordinates.list_missing_airports,
    coordinates.geocode_lists,
    coordinates.load_coordinates,
    coordinates.register_lists,
    coordinates.backfill_register,
    coordinates.enrich_flights,
    maps.publish_map,
    maps.propose_links,
    graphs.build_graph,
    graphs.merge_batch,
    graphs.extract_largest_component,
    network.report_network,
    network.find_components,
    network.label_components,
    network.label_network,
    network.split_network,
    cuts.split_pairs,
    cuts.split_cities,
    cuts.profile_sides,
    cuts.find_weak_points,
    network.analyse_graph,
    network.summarise_days,
    network.estimate_windows,
    network.profile_airports,
    paths.find_best_routes,
    paths.plan_arrivals,
    paths.find_route,
    paths.store_all_paths,
    paths.compare_centralities,
    paths.score_airport,
    forecasts.learn_distances,
    forecasts.forecast_routes,
    exports.follow_exports,
    files.follow_flight_files,
    files.follow_airport_lists,
    feed.follow_edges,
    feed.follow_degrees,
    feed.follow_density,
    feed.follow_components,
    requests.follow_requests,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job or study, then show or save the resulting DataFrame."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    func, num_rows, output_path = (
        args.pop(name) for name in ("function", "show", "save_as")
    )
    if "interval" in args:
        args["pace"] = Pace(args.pop("interval"), args.pop("max_files"))
    try:
        result = func(build_session(), **args)
    except (ValueError, NotSettledError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=100)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a command per job and a ``study`` command with a subcommand per study."""
    parser = argparse.ArgumentParser(
        "skylattice", description="Flight-network analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        _add_command(subparsers.add_parser, job)
    study_parser = subparsers.add_parser(
        "study", help="Run a standard study over a data folder."
    )
    study_subparsers = study_parser.add_subparsers(required=True, metavar="name")
    for func in STUDIES.values():
        _add_command(study_subparsers.add_parser, func)
    return parser


def _add_command(
    add_parser: Callable[..., argparse.ArgumentParser], func: Callable[..., DataFrame]
) -> None:
    description = inspect.getdoc(func).replace("``", "")
    summary = description.splitlines()[0]
    parser = add_parser(
        _to_kebab_case(func.__name__), help=summary, description=description
    )
    parser.set_defaults(function=func)
    _, *parameters = inspect.signature(func).parameters.values()
    for parameter in parameters:
        _add_argument(parser, parameter)
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--save-as", metavar="PATH", help="write the result as new Parquet data"
    )


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = f"--{_to_kebab_case(parameter.name)}"
    default = parameter.default
    if default is parameter.empty:
        is_sequence = parameter.annotation == "Sequence[str]"
        parser.add_argument(parameter.name, nargs="+" if is_sequence else None)
    elif isinstance(default, Pace):
        parser.add_argument(
            "--interval", help="keep running, with a batch every '1 minute', say"
        )
        parser.add_argument("--max-files", type=int, help="the most files in one batch")
    elif isinstance(default, bool):
        parser.add_argument(option, action="store_true")
    else:
        arg_type = str if default is None else type(default)
        parser.add_argument(
            option, type=arg_type, default=default, help="default: %(default)s"
        )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
