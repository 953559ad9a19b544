"""Command-line interface with one subcommand per schedulable job."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from itertools import product
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from housemill.functions.vectors import is_valid_vector
from housemill.jobs import cycle, daily, index, load, publish, scrape, train
from housemill.jobs.key_index import KeyIndex
from housemill.operators.pages import Site
from housemill.plans import (
    cleaning,
    features,
    loading,
    pricing,
    reports,
    retrieval,
    scraping,
    streams,
    upkeep,
)
from housemill.pricing.regressors import REGRESSORS_BY_NAME, SHORTLIST
from housemill.pricing.requests import score_requests
from housemill.retrieval import prompts
from housemill.retrieval.encoders import WordEncoder
from housemill.retrieval.index import SearchIndex
from housemill.retrieval.meaning import MeaningEncoder
from housemill.retrieval.search import NEIGHBOURS, explode_neighbours
from housemill.retrieval.stored import StoredCellIndex
from housemill.retrieval.text_index import TextIndex
from housemill.schemas import (
    CHAT_MESSAGES,
    LISTING_VECTORS,
    PRICE_REQUESTS,
    RAW_LISTINGS,
)
from housemill.session import build_session
from housemill.sources.database import Database
from housemill.sources.shards import ShardFolder
from housemill.sources.tables import read_table
from housemill.sources.warehouse import Warehouse
from housemill.streaming.conversations import follow_conversations
from housemill.streaming.landing import Sink, read_landing
from housemill.streaming.listings import ingest

# Delay before retrying a failed scheduled job. Jobs are retried only once.
RETRY_DELAY_SECONDS = 300.0

_ENCODERS = {"words": WordEncoder(), "meaning": MeaningEncoder()}

_PLAN_MODULES = (
    scraping,
    cleaning,
    loading,
    upkeep,
    features,
    pricing,
    retrieval,
    reports,
    streams,
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Collect the public plan functions that take ``data_dir`` and return a DataFrame, by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in function.__annotations__
        and function.__annotations__["return"] == "DataFrame"
    }


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query. The default builds property model features from raw listings."""
    return get_named_queries()[args.name](spark, args.data_dir)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL over the five warehouse tables."""
    return Warehouse(spark, args.warehouse).sql(args.text)


def _create(spark: SparkSession, args: Namespace) -> None:
    """Drop and recreate the warehouse tables, deleting their data."""
    Warehouse(spark, args.warehouse).create()


def _scrape(spark: SparkSession, args: Namespace) -> None:
    """Parse stored pages into daily or sharded CSV files."""
    job = scrape.scrape_to_shards if args.shards else scrape.scrape_daily
    site = Site(max_labels=args.max_labels)
    job(*scraping.read_stored_pages(spark, args.data_dir), args.csv_folder, site)


def _full_load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the warehouse with the listings in a folder of CSV shards."""
    shards = ShardFolder(args.csv_folder, leading_index=not args.no_index)
    load.load_shards(shards, Warehouse(spark, args.warehouse))


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge raw daily batches into the warehouse and report the rows added per day."""
    raw_listings = read_table(spark, args.data_dir, RAW_LISTINGS)
    return load.backfill(
        raw_listings, Warehouse(spark, args.warehouse), args.first, args.last
    )


def _daily(spark: SparkSession, args: Namespace) -> DataFrame:
    """Scrape and load each crawl date that is not yet logged, and show the load log."""
    pages = scraping.read_stored_pages(spark, args.data_dir)
    warehouse = Warehouse(spark, args.warehouse)
    site = Site(max_labels=args.max_labels)
    return daily.run_due_days(
        *pages,
        args.csv_folder,
        warehouse,
        args.first,
        args.last,
        site,
        args.retry_pause,
    ).orderBy("crawl_date", ascending=False)


def _index_keys(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the bucketed key index used by incremental loads, with one file per bucket."""
    KeyIndex.rebuild(Warehouse(spark, args.warehouse), args.buckets)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Merge the raw batches that have landed since the last run into the warehouse."""
    raw_listings = read_landing(spark, args.landing, RAW_LISTINGS)
    ingest(raw_listings, Sink(args.progress), Warehouse(spark, args.warehouse))


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the warehouse to a SQL database, overwriting its contents."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    database = Database(spark, args.jdbc_url, properties, args.text_type)
    publish.publish(Warehouse(spark, args.warehouse), database)


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain the property and land models, and show the run log."""
    search_params = {
        "regressors": [REGRESSORS_BY_NAME[name] for name in args.regressors],
        "folds": args.folds,
        "tuning_draws": args.tuning_draws,
    }
    configs = [replace(config, **search_params) for config in train.WEEKLY_CONFIGS]
    train.train_weekly(
        Warehouse(spark, args.warehouse), args.models, configs, args.retry_pause
    )
    return train.read_run_log(spark, args.models).orderBy("ended_at", ascending=False)


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score price requests with the latest trained models."""
    models = {
        config.features.segment: train.load_latest_model(spark, args.models, config)
        for config in train.WEEKLY_CONFIGS
    }
    return score_requests(read_table(spark, args.data_dir, PRICE_REQUESTS), models)


def _cycle(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run pending weekly loads and releases, then score requests with point-in-time models."""
    tables = (
        read_table(spark, args.data_dir, table)
        for table in (RAW_LISTINGS, PRICE_REQUESTS)
    )
    return cycle.run_cycle(*tables, Warehouse(spark, args.warehouse), args.models)


def _index(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the search index from the warehouse."""
    job = index.index_chunks if args.chunks else index.index_listings
    job(Warehouse(spark, args.warehouse), args.index, _ENCODERS[args.encoder])


def _refresh_index(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the search index, encoding only new or changed listings."""
    warehouse = Warehouse(spark, args.warehouse)
    encoder = _ENCODERS[args.encoder]
    return (
        index.refresh_listings(warehouse, args.index, encoder).groupBy("action").count()
    )


def _index_words(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the full-text index of all listings."""
    index.index_words(Warehouse(spark, args.warehouse), args.words)


def _search_words(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the top listings for each chat question using full-text search."""
    questions = prompts.worded_questions(
        read_table(spark, args.data_dir, CHAT_MESSAGES)
    )
    return TextIndex.open(spark, args.words).search(
        questions, "message_id", "text", args.count
    )


def _store_cells(spark: SparkSession, args: Namespace) -> None:
    """Partition the listing vectors into cells and write the vector index."""
    vectors = read_table(spark, args.data_dir, LISTING_VECTORS)
    StoredCellIndex.write(
        vectors.filter(is_valid_vector()), args.cells, code_bytes=args.code_bytes
    )


def _refresh_cells(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert and delete vectors to sync the vector index with the warehouse."""
    vectors = read_table(spark, args.data_dir, LISTING_VECTORS)
    actions = index.refresh_cells(Warehouse(spark, args.warehouse), vectors, args.cells)
    return actions.groupBy("action").count()


def _search_cells(spark: SparkSession, args: Namespace) -> DataFrame:
    """Search the vector index for the nearest neighbours of each chat question."""
    questions = prompts.user_messages(read_table(spark, args.data_dir, CHAT_MESSAGES))
    cell_index = StoredCellIndex.open(spark, args.cells)
    search_args = questions.filter(is_valid_vector()), "message_id", args.count
    if args.method == "exact":
        return explode_neighbours(cell_index.nearest(*search_args), "message_id")
    return (
        cell_index.serve_quantised(*search_args)
        if args.method == "quantised"
        else cell_index.serve(*search_args)
    )


def _follow_chats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the context of each conversation that has new messages."""
    messages = read_landing(spark, args.landing, CHAT_MESSAGES)
    sink = Sink(args.contexts)
    chunk_index = SearchIndex.open(spark, args.index, _ENCODERS[args.encoder])
    follow_conversations(messages, sink, chunk_index)
    return sink.read(spark)


def _prompts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrieve listings from a stored index for each chat question and assemble the prompts."""
    questions = prompts.worded_questions(
        read_table(spark, args.data_dir, CHAT_MESSAGES)
    )
    listing_index = SearchIndex.open(spark, args.index, _ENCODERS[args.encoder])
    hits = listing_index.search(questions, "message_id", "text")
    return prompts.assemble_prompts(questions, hits).select(*prompts.PROMPT_COLUMNS)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="housemill", description="Spark jobs for real-estate listings."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positional_args: str
    ) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for argument in positional_args:
            command_parser.add_argument(argument)
        if handler.__annotations__["return"] == "DataFrame":
            command_parser.add_argument(
                "--output", help="write the result to this new Parquet folder"
            )
        return command_parser

    add_command("query", _query, "data_dir").add_argument(
        "name",
        nargs="?",
        default=loading.raw_to_property_features.__name__,
        choices=sorted(get_named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    add_command("sql", _sql, "warehouse", "text")
    add_command("create", _create, "warehouse")
    scrape_parser = add_command("scrape", _scrape, "data_dir", "csv_folder")
    scrape_parser.add_argument(
        "--shards",
        action="store_true",
        help="write files of 1,000 records for a full load",
    )
    add_command("full-load", _full_load, "csv_folder", "warehouse").add_argument(
        "--no-index", action="store_true", help="records do not start with a row number"
    )
    load_parser = add_command("load", _load, "data_dir", "warehouse")
    daily_parser = add_command("daily", _daily, "data_dir", "csv_folder", "warehouse")
    for subparser, bound in product((load_parser, daily_parser), ("first", "last")):
        subparser.add_argument(
            f"--{bound}", type=date.fromisoformat, help=f"the {bound} day to load"
        )
    for subparser in (scrape_parser, daily_parser):
        subparser.add_argument(
            "--max-labels",
            type=int,
            default=Site.max_labels,
            help="the most page labels to accept",
        )
    add_command("index-keys", _index_keys, "warehouse").add_argument(
        "--buckets", type=int, help="by default, one for each shuffle partition"
    )
    add_command("ingest", _ingest, "landing", "progress", "warehouse")
    publish_parser = add_command("publish", _publish, "warehouse", "jdbc_url")
    publish_parser.add_argument(
        "--properties", type=Path, help="a JSON file of connection settings"
    )
    publish_parser.add_argument(
        "--text-type", default="TEXT", help="the SQL type for long text"
    )
    train_parser = add_command("train", _train, "warehouse", "models")
    train_parser.add_argument(
        "--regressors",
        nargs="+",
        choices=REGRESSORS_BY_NAME,
        default=[regressor.name for regressor in SHORTLIST],
        help="the models that compete",
    )
    train_parser.add_argument(
        "--folds", type=int, default=train.Recipe.folds, help="of the comparison"
    )
    train_parser.add_argument(
        "--tuning-draws",
        type=int,
        default=train.Recipe.tuning_draws,
        help="settings to try",
    )
    for subparser in (daily_parser, train_parser):
        subparser.add_argument(
            "--retry-pause", type=float, default=RETRY_DELAY_SECONDS, help="in seconds"
        )
    add_command("score", _score, "data_dir", "models")
    add_command("cycle", _cycle, "data_dir", "warehouse", "models")
    index_parser = add_command("index", _index, "warehouse", "index")
    index_parser.add_argument(
        "--chunks",
        action="store_true",
        help="index chunks of labelled documents, for follow-chats",
    )
    for subparser in (
        index_parser,
        add_command("refresh-index", _refresh_index, "warehouse", "index"),
        add_command("follow-chats", _follow_chats, "landing", "index", "contexts"),
        add_command("prompts", _prompts, "data_dir", "index"),
    ):
        subparser.add_argument(
            "--encoder",
            choices=_ENCODERS,
            default="words",
            help="the one that builds the index",
        )
    add_command("index-words", _index_words, "warehouse", "words")
    add_command("store-cells", _store_cells, "data_dir", "cells").add_argument(
        "--code-bytes",
        type=int,
        default=0,
        help="of each vector's code, for quantised searches",
    )
    add_command("refresh-cells", _refresh_cells, "data_dir", "warehouse", "cells")
    search_cells_parser = add_command(
        "search-cells", _search_cells, "data_dir", "cells"
    )
    search_cells_parser.add_argument(
        "--method", choices=("probed", "quantised", "exact"), default="probed"
    )
    for subparser in (
        search_cells_parser,
        add_command("search-words", _search_words, "data_dir", "words"),
    ):
        subparser.add_argument(
            "--count",
            type=int,
            default=NEIGHBOURS,
            help="how many listings each question gets",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show its result, if any, or write it to ``--output``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("housemill").setLevel(logging.INFO)
    result = args.run(build_session(args.master), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
