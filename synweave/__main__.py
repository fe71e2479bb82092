"""Command line: induce synsets from edge files, cluster them, or run a ready-made query."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from synweave.folders import require_path_absent
from synweave.plans.clustering import run_clustering
from synweave.plans.induction import (
    run_induction,
    run_sense_induction,
    run_streamed_induction,
)
from synweave.queries.catalog import all_queries
from synweave.scratch import NoScratchDirError
from synweave.session import build_session, get_submitted_settings
from synweave.settings import (
    DEFAULT_SETTINGS,
    DEFAULT_STEPS,
    GLOBAL_MODES,
    DUPLICATE_EDGE_POLICIES,
    WEIGHTINGS,
    InductionSettings,
)
from synweave.sources.edge_files import MalformedLinesError
from synweave.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("synweave").setLevel(logging.INFO)
    try:
        args.command(args)
    except (FileExistsError, MalformedLinesError, NoScratchDirError) as error:
        parser.exit(1, f"{error}\n")


def _run_induce_command(given: argparse.Namespace) -> None:
    options = {
        field.name: getattr(given, field.name) for field in fields(InductionSettings)
    }
    settings = InductionSettings(**options)
    synset_job = run_streamed_induction if given.streamed else run_induction
    job = run_sense_induction if given.senses_only else synset_job
    job(
        _create_session(given),
        given.edges,
        given.output,
        settings,
        given.strict,
        given.quarantine,
    )


def _run_cluster_command(given: argparse.Namespace) -> None:
    options = given.steps, given.weighting, given.strict, given.quarantine
    run_clustering(_create_session(given), given.edges, given.output, *options)


def _create_session(given: argparse.Namespace) -> SparkSession:
    scratch_conf = {"spark.checkpoint.dir": given.scratch} if given.scratch else {}
    return build_session(**get_submitted_settings(), **scratch_conf)


def _run_query(given: argparse.Namespace) -> None:
    query = all_queries()[given.name]
    spark = _create_session(given)
    require_path_absent(spark, given.output)
    writes_files = "output_dir" in inspect.signature(query).parameters
    options = {"output_dir": f"{given.output}/files"} if writes_files else {}
    write_table(query(spark, given.tables, **options), f"{given.output}/result")


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="synweave", description=__doc__)
    commands = parser.add_subparsers(required=True)

    job_parser = argparse.ArgumentParser(add_help=False)
    job_parser.add_argument(
        "--scratch", help="shared folder for work, if spark.checkpoint.dir is not set"
    )
    io_parser = argparse.ArgumentParser(add_help=False, parents=[job_parser])
    io_parser.add_argument(
        "edges", help="file or folder of lines: word TAB synonym TAB weight"
    )
    io_parser.add_argument("output", help="new folder for the result")
    io_parser.add_argument(
        "--strict", action="store_true", help="fail on any malformed line"
    )
    io_parser.add_argument("--quarantine", help="new folder for the malformed lines")

    induce = commands.add_parser("induce", parents=[io_parser], help="induce synsets")
    for stage, graph in (
        ("local", "each word's neighbourhood"),
        ("global", "the graph of senses"),
    ):
        induce.add_argument(
            f"--{stage}-steps", type=int, help=f"voting steps over {graph}"
        )
        induce.add_argument(
            f"--{stage}-weighting", choices=WEIGHTINGS, help=f"damping in {graph}"
        )
    induce.add_argument(
        "--global-mode", choices=GLOBAL_MODES, help="how the senses vote"
    )
    induce.add_argument(
        "--repeats", choices=DUPLICATE_EDGE_POLICIES, help="what repeated edges mean"
    )
    induce.add_argument(
        "--split-unattached",
        action="store_true",
        help="a sense for each leftover neighbour",
    )
    induce.add_argument(
        "--senses-only",
        action="store_true",
        help="write the sense inventory instead of synsets",
    )
    induce.add_argument(
        "--streamed",
        action="store_true",
        help="write synsets of any size without gathering them",
    )
    induce.set_defaults(command=_run_induce_command, **vars(DEFAULT_SETTINGS))

    cluster = commands.add_parser(
        "cluster", parents=[io_parser], help="cluster words as they are"
    )
    cluster.add_argument(
        "--steps", type=int, default=DEFAULT_STEPS, help="voting steps"
    )
    cluster.add_argument(
        "--weighting", choices=WEIGHTINGS, default="TOP", help="damping of votes"
    )
    cluster.set_defaults(command=_run_cluster_command)

    query = commands.add_parser(
        "query", parents=[job_parser], help="run a query over a folder of tables"
    )
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the command 'list'"
    )
    query.add_argument("tables", help="folder of Parquet tables")
    query.add_argument(
        "output", help="new folder for the table 'result' and the query's 'files'"
    )
    query.set_defaults(command=_run_query)

    commands.add_parser("list", help="describe the queries").set_defaults(
        command=_list_queries
    )
    return parser


if __name__ == "__main__":
    main()
