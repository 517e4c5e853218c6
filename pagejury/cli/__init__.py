"""Command-line interface: ``python -m pagejury <command>``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pagejury.cli import jobs, reports, streams
from pagejury.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all batch, streaming and report subcommands."""
    parser = argparse.ArgumentParser(
        prog="pagejury",
        description="Rank wiki pages, judge their subjects and keep the verdicts.",
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for module in (jobs, streams, reports):
        module.command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result, if any."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pagejury").setLevel(logging.INFO)
    result = args.handler(build_session(dict(args.conf)), args)
    if result is not None and args.show:
        result.show(args.show, truncate=80)
