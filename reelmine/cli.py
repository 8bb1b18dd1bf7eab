"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmine.jobs import averages, communities, ingest, patterns, recommenders
from reelmine.jobs.output import JobOutput
from reelmine.operators.recommend.evaluation import METRICS
from reelmine.plans.staging import scratch_scope
from reelmine.sources import schemas, streams
from reelmine.streaming import feeds, posts, ratings, trends
from reelmine.streaming.job import StreamJob

BATCH_JOBS = {
    "movie-averages": averages.movie_averages,
    "tag-averages": averages.tag_averages,
    "load-ratings": ingest.load_ratings,
    "load-tags": ingest.load_tags,
    "refresh-averages": ingest.refresh_averages,
    "ingest-folder": ingest.ingest_folder,
    "frequent-sets": patterns.frequent_sets,
    "rule-recommendations": patterns.rule_recommendations,
    "similar-movies": patterns.similar_movies,
    "all-similar-movies": patterns.all_similar_movies,
    "factor-model": recommenders.factor_model,
    "fold-in": recommenders.fold_in,
    "user-based": recommenders.user_based,
    "item-based": recommenders.item_based,
    "ranking-quality": recommenders.ranking_quality,
    "betweenness": communities.betweenness,
    "weak-points": communities.weak_points,
    "cut-communities": communities.cut_communities,
    "louvain-communities": communities.louvain_communities,
}

_read_ratings = partial(streams.read_stream, schema=schemas.RATINGS)
_read_requests = partial(streams.read_stream, schema=schemas.PAIRS)
STREAM_JOBS = {
    "stream-averages": (ratings.MovieAverages, _read_ratings),
    "stream-signatures": (ratings.MovieSignatures, _read_ratings),
    "stream-scoring": (ratings.RequestScoring, _read_requests),
    "stream-bits": (feeds.BitTokenJob, streams.read_bit_stream),
    "stream-window": (feeds.WindowCountJob, streams.read_bit_stream),
    "stream-buckets": (feeds.WindowBucketJob, streams.read_bit_stream),
    "stream-late-window": (feeds.OutOfOrderWindowJob, streams.read_bit_stream),
    "stream-ingest": (posts.PostIngestJob, streams.read_post_lines),
    "stream-stats": (posts.RunningStatsJob, streams.read_post_stream),
    "stream-hashtags": (posts.HashtagCountJob, streams.read_post_stream),
    "stream-trends": (trends.TrendingHashtagJob, streams.read_timed_post_stream),
    "stream-sample": (posts.PostSampleJob, streams.read_post_stream),
    "stream-report": (posts.SampleReportJob, streams.read_post_stream),
}


def _parse_baseline(text: str) -> dict[str, float]:
    return dict(zip(METRICS, map(float, text.split(",")), strict=True))


# argparse settings for each job parameter. Parameters with defaults become optional flags.
_PARAMETERS = {
    "ratings_path": {"help": "ratings, as Parquet or as CSV with a header"},
    "tags_path": {"help": "tags, as Parquet or as CSV with a header"},
    "heldout_path": {
        "help": "user and movie pairs to keep out of training and to predict"
    },
    "lines_path": {"help": "Parquet table of file_id, line_no, raw_line"},
    "links_path": {"help": "Parquet table of movie_a, movie_b"},
    "folder": {"help": "folder of CSV files with a header, each named by a number"},
    "training_path": {"help": "the ratings that the model was trained on"},
    "delivered_path": {"help": "new ratings, as Parquet or as CSV with a header"},
    "model_path": {"help": "the model folder that factor-model wrote"},
    "output": {"help": "folder for the results; nothing in it is overwritten"},
    "store": {"help": "folder that holds the table from run to run"},
    "case": {
        "type": int,
        "choices": [1, 2],
        "help": "1: sets of movies; 2: groups of users",
    },
    "support": {"type": int, "help": "baskets that a frequent set needs"},
    "min_share": {"type": float, "help": "share of all baskets that it needs as well"},
    "min_confidence": {"type": float, "help": "how often a rule has to hold"},
    "method": {
        "choices": ["son", "apriori", "fpgrowth"],
        "help": "all give the same sets",
    },
    "max_size": {"type": int, "help": "most items in a set"},
    "threshold": {"type": float, "help": "least Jaccard similarity"},
    "bands": {"type": int, "help": "bands per signature"},
    "rows": {"type": int, "help": "hashes per band"},
    "n_factors": {"type": int, "help": "length of the user and movie vectors"},
    "iterations": {"type": int, "help": "passes of alternating least squares"},
    "regularisation": {"type": float, "help": "penalty per rating"},
    "baseline": {
        "type": _parse_baseline,
        "help": "five error counts and an RMSE, joined by commas",
    },
    "min_common": {"type": int, "help": "shared movies that link two users"},
    "seed": {"type": int, "help": "the same seed gives the same result"},
    "window": {"type": int, "help": "bits in the window"},
    "warm_up": {
        "action": "store_true",
        "help": "report a feed only once it has filled a window",
    },
    "terms": {"nargs": "+", "help": "keep the posts that hold any of these"},
    "in_characters": {
        "action": "store_true",
        "help": "measure posts in characters, not bytes",
    },
    "size": {"type": int, "help": "posts in the sample"},
    "top": {"type": int, "help": "hashtags in each hour's list"},
}


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        if parameter.default is parameter.empty:
            subparser.add_argument(name, **_PARAMETERS[name])
        else:
            option = f"--{name.replace('_', '-')}"
            subparser.add_argument(
                option, default=parameter.default, **_PARAMETERS[name]
            )


def _run_batch(job: Callable[..., JobOutput], spark: SparkSession, **arguments) -> None:
    with scratch_scope(spark):
        output = job(spark, **arguments)
        output.rows.show(truncate=False)
        if output.report is not None:
            output.report.show(truncate=False)


def _run_stream(
    job: type[StreamJob],
    read: Callable[..., DataFrame],
    spark: SparkSession,
    source: str,
    restart_dir: str,
    format: str,
    option: list[str],
    interval: str | None,
    catch_up: bool,
    show: bool,
    **arguments,
) -> None:
    options = dict(entry.split("=", 1) for entry in option)
    # Files of numbered lines are read in arbitrary order, so ordered feeds need a single batch.
    single_batch = format == "socket" or (job.needs_order and format != "text")
    if not (
        single_batch or any(name.lower().endswith("pertrigger") for name in options)
    ):
        options |= streams.batch_limit_options(spark)
    stream = read(spark, source, format=format, **options)
    if catch_up:
        job(spark, **arguments).catch_up(stream, restart_dir).show(truncate=False)
    else:
        job(spark, **arguments).start(
            stream, restart_dir, interval, show
        ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. The parsed namespace contains a ``run`` callable and its arguments."""
    parser = argparse.ArgumentParser(
        prog="reelmine", description="Mine ratings and live feeds."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(name: str, job: Callable) -> argparse.ArgumentParser:
        doc = inspect.getdoc(job).replace("`", "")
        return subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)

    for name, job in BATCH_JOBS.items():
        command = add_command(name, job)
        _add_job_arguments(command, job)
        command.set_defaults(run=partial(_run_batch, job))
    for name, (job, read) in STREAM_JOBS.items():
        command = add_command(name, job)
        command.add_argument("source", help="folder that files arrive in, or host:port")
        _add_job_arguments(command, job)
        command.add_argument(
            "restart_dir", help="folder that lets the job resume after a stop"
        )
        command.add_argument(
            "--format", default="parquet", help="parquet, json, text, socket ..."
        )
        command.add_argument(
            "--option", action="append", default=[], help="source key=value"
        )
        command.add_argument(
            "--interval", help=f"time between batches ({job.default_interval})"
        )
        command.add_argument(
            "--catch-up", action="store_true", help="stop when nothing is new"
        )
        command.add_argument(
            "--show", action="store_true", help="print results after each batch"
        )
        command.set_defaults(run=partial(_run_stream, job, read))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job in the active Spark session, creating one if needed."""
    arguments = vars(build_parser().parse_args(argv))
    run = arguments.pop("run")
    run(SparkSession.builder.appName("reelmine").getOrCreate(), **arguments)
