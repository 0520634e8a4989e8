"""Command-line interface: `python -m tallygrove <command> ...`."""

import inspect
import os
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallygrove.plans.clocks import conversion, devices
from tallygrove.plans.clocks import queries as clock_queries
from tallygrove.plans.ratings import csv_feeds, deliveries, rankings
from tallygrove.plans.ratings import queries as rating_queries
from tallygrove.plans.ratings.polarization import (
    DEFAULT_THRESHOLDS,
    Evidence,
    polarization_scores,
)
from tallygrove.plans.text import counts, vocabulary
from tallygrove.plans.text import queries as text_queries
from tallygrove.plans.trees import inventory, register, reports
from tallygrove.plans.trees import queries as tree_queries
from tallygrove.session import build_session
from tallygrove.sources.ingest import LineStore
from tallygrove.sources.readers import read_delimited, read_lines, read_numbered_lines
from tallygrove.sources.tables import MOVIES_SCHEMA, read_table
from tallygrove.sources.writers import preview, write_table
from tallygrove.streaming import queries as stream_queries
from tallygrove.streaming.clocks import ClockValidation
from tallygrove.streaming.polarization import TopPolarizing
from tallygrove.streaming.ratings import (
    DailyRatings,
    RatingFeed,
    RatingSittings,
    RunningResiduals,
)
from tallygrove.streaming.text import WordCounts
from tallygrove.streaming.trees import HeightRecords, NewSpecies, ThickestTrees

TREE_REPORTS = {
    "tallest-tree": reports.tallest_tree,
    "thickest-by-district": reports.thickest_by_district,
    "species-by-genus": reports.species_by_genus,
}
LOADS = {
    "trees": inventory.load_inventory,
    "ratings": csv_feeds.load_ratings,
    "ratings-by-header": csv_feeds.load_ratings_by_header,
    "movies": csv_feeds.load_movies,
}
STREAMS = {
    "word-count": WordCounts,
    "height-records": HeightRecords,
    "thickest-trees": ThickestTrees,
    "new-species": NewSpecies,
    "daily-ratings": DailyRatings,
    "running-residuals": RunningResiduals,
    "rating-sittings": RatingSittings,
    "clock-validation": ClockValidation,
}
STREAMS_WITH_CATALOG = {"top-polarizing": TopPolarizing, "rating-feed": RatingFeed}

Command = Callable[[SparkSession, Namespace], None]


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions, keyed by name."""
    return {
        name: function
        for module in (
            rating_queries,
            tree_queries,
            text_queries,
            clock_queries,
            stream_queries,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _write_or_preview(df: DataFrame, output: str | None) -> None:
    if output:
        write_table(df, output)
    else:
        preview(df)


def _word_count(spark: SparkSession, args: Namespace) -> None:
    """Count the space-separated words in text files."""
    counts.save_word_count(read_lines(spark, args.input), args.output, args.min_count)


def _vocabulary(spark: SparkSession, args: Namespace) -> None:
    """Publish the vocabulary of text files as a sorted, numbered index."""
    vocabulary.publish_vocabulary(read_lines(spark, args.input), args.output)


def _tree_report(spark: SparkSession, args: Namespace) -> None:
    """Print and save the selected report for tree inventory files."""
    records = read_delimited(spark, args.input, inventory.SEPARATOR, args.header)
    reports.publish_report(TREE_REPORTS[args.command](records), args.output)


def _polarizing(spark: SparkSession, args: Namespace) -> None:
    """Rank the most polarizing movies in CSV files, overall and per genre."""
    ratings = csv_feeds.read_ratings(spark, f"{args.data_dir}/ratings*.csv")
    movies = csv_feeds.read_movies(spark, f"{args.data_dir}/movies*.csv")
    thresholds = Evidence(args.min_n, args.extreme)
    rankings.publish_rankings(ratings, movies, args.output, thresholds, args.top)


def _clock(spark: SparkSession, args: Namespace) -> None:
    """Convert files with one h:m:s string per line to seconds."""
    lines = read_lines(spark, args.input)
    if args.mode in ("flag", "raise"):
        _write_or_preview(
            conversion.clock_seconds(lines, "line", args.mode), args.output
        )
    else:
        _write_or_preview(
            conversion.duration_seconds(lines, "line", args.mode == "partial"),
            args.output,
        )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load raw files into a typed table and quarantine invalid records."""
    validated = LOADS[args.kind](read_numbered_lines(spark, args.input), args.output)
    preview(validated.groupBy("status").count())


def _load_clocks(spark: SparkSession, args: Namespace) -> None:
    """Load daily batches of clock entries, accepting or rejecting each batch as a whole."""
    batch_results = devices.strict_load(
        read_table(spark, args.data_dir, "clock_entries"), args.output
    )
    preview(batch_results.groupBy("accepted", "first_error").count())


def _merge_trees(spark: SparkSession, args: Namespace) -> None:
    """Merge inventory files into the stored tree register."""
    register.TreeRegister(spark, args.output).merge_raw_files(args.input)


def _tree_history(spark: SparkSession, args: Namespace) -> None:
    """Merge inventory files into the tree history table."""
    history = register.TreeHistory(spark, args.output)
    history.merge_raw_files(args.input)
    preview(history.as_of(args.as_of) if args.as_of else history.result())


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Incrementally ingest new files from a landing directory into a table of lines."""
    new_file_count = LineStore(spark, args.output).ingest(
        args.feed, args.landing, args.separator
    )
    print(f"{new_file_count} new files")


def _merge_ratings(spark: SparkSession, args: Namespace) -> None:
    """Merge rating deliveries into the current ratings table."""
    store = deliveries.RatingStore(spark, args.output)
    store.merge_years(read_table(spark, args.data_dir, "ratings"))


def _refresh_scores(spark: SparkSession, args: Namespace) -> None:
    """Refresh the stored polarization scores."""
    store = deliveries.ScoreStore(spark, args.output)
    changes = store.refresh(
        read_table(spark, args.data_dir, "ratings"), args.arrived_before
    )
    preview(changes.groupBy("change").count())


def _export_catalog(spark: SparkSession, args: Namespace) -> None:
    """Export the movie catalog with its scores as CSV."""
    scores = polarization_scores(read_table(spark, args.data_dir, "ratings"))
    rankings.export_catalog(
        scores, read_table(spark, args.data_dir, "movies"), args.output
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on new files in a landing directory."""
    if args.job in STREAMS:
        job = STREAMS[args.job](spark, args.output)
    elif args.movies:
        movies = spark.read.schema(MOVIES_SCHEMA).parquet(args.movies)
        job = STREAMS_WITH_CATALOG[args.job](spark, args.output, movies)
    else:
        raise SystemExit(f"{args.job} needs --movies")
    if args.backfill:
        job.backfill(
            spark.read.schema(job.source_schema).parquet(args.backfill), args.landing
        )
    if args.every:
        job.start(args.landing, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(args.landing)
        preview(job.result())


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory of tables."""
    _write_or_preview(named_queries()[args.name](spark, args.data_dir), args.output)


def _add_option(
    parser: ArgumentParser, name: str, default: str | int | float, help_text: str
) -> None:
    """Add an option that falls back to an environment variable, then to `default`."""
    env_var = "TALLYGROVE_" + name.upper().replace("-", "_")
    parser.add_argument(
        f"--{name}",
        type=type(default),
        default=os.environ.get(env_var, default),
        help=f"{help_text} (default: ${env_var}, else {default!r})",
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="tallygrove")
    _add_option(parser, "master", "", "Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        command: str, handler: Command, *positionals: str, **choices: Sequence[str]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            command, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument, values in choices.items():
            subparser.add_argument(
                argument, choices=values, metavar=argument, help="%(choices)s"
            )
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    polarizing = add_command("polarizing", _polarizing)
    _add_option(
        polarizing, "data-dir", "data", "folder with ratings*.csv and movies*.csv"
    )
    _add_option(polarizing, "output", ".", "folder for the two CSV reports")
    _add_option(
        polarizing,
        "min-n",
        DEFAULT_THRESHOLDS.min_n,
        "fewest ratings of a scored movie",
    )
    _add_option(
        polarizing,
        "extreme",
        DEFAULT_THRESHOLDS.extreme,
        "residual to exceed on both sides",
    )
    _add_option(
        polarizing, "top", rankings.TOP_OVERALL, "length of the overall ranking"
    )

    for name in TREE_REPORTS:
        report = add_command(name, _tree_report, "input")
        report.add_argument("output", nargs="?", default=name, help="a new folder")
        report.add_argument(
            "--header", action="store_true", help="skip each file's first line"
        )

    word_count = add_command("word-count", _word_count, "input")
    word_count.add_argument(
        "min_count", nargs="?", type=int, help="leave out rarer words"
    )
    word_count.add_argument("--output", default="word-count", help="a new folder")
    add_command("vocabulary", _vocabulary, "input", "output")

    clock = add_command("clock", _clock, "input")
    clock.add_argument(
        "--mode", choices=["flag", "raise", "partial", "full"], default="flag"
    )
    query = add_command("query", _query, "data_dir", name=list(named_queries()))
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {job.__doc__}" for name, job in named_queries().items()
    )
    for command_parser in (clock, query):
        command_parser.add_argument(
            "--output", help="a new Parquet table; without it, print some rows"
        )

    add_command("load", _load, "input", "output", kind=list(LOADS))
    add_command("load-clocks", _load_clocks, "data_dir", "output")
    add_command("merge-trees", _merge_trees, "input", "output")
    history = add_command("tree-history", _tree_history, "input", "output")
    history.add_argument("--as-of", type=date.fromisoformat, metavar="YYYY-MM-DD")
    ingest = add_command("ingest", _ingest, "feed", "landing", "output")
    ingest.add_argument("--separator", help="also split each line into fields")
    add_command("merge-ratings", _merge_ratings, "data_dir", "output")
    add_command("export-catalog", _export_catalog, "data_dir", "output")
    refresh = add_command("refresh-scores", _refresh_scores, "data_dir", "output")
    refresh.add_argument(
        "--arrived-before", type=date.fromisoformat, metavar="YYYY-MM-DD"
    )

    stream = add_command(
        "stream", _stream, "landing", "output", job=[*STREAMS, *STREAMS_WITH_CATALOG]
    )
    stream.add_argument(
        "--movies", help="the Parquet catalogue, for jobs that show titles"
    )
    stream.add_argument(
        "--backfill", help="a Parquet table of past rows, to be fed in first"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    try:
        args.run(build_session(f"tallygrove {args.command}", args.master), args)
    except FileExistsError as error:
        raise SystemExit(f"tallygrove: {error}") from None
