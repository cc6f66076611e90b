"""Command-line interface. See ``python -m lobbyledger --help``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lobbyledger import schemas, watchlist
from lobbyledger.config import DEFAULT_STUDY, Study, Topic
from lobbyledger.plans.acquisition import acquire_filings
from lobbyledger.plans.analysis import (
    analyse_pull,
    publish_from_pages,
    publish_from_pull,
)
from lobbyledger.plans.ingestion import load_pull
from lobbyledger.plans.release import publish_release
from lobbyledger.queries import catalog
from lobbyledger.session import build_session
from lobbyledger.sinks.files import write_parquet
from lobbyledger.sources.pages import ISSUE_TEXT_MEMBER
from lobbyledger.sources.service import (
    SENATE_FILINGS_URL,
    LivePageSource,
    PageSource,
    RecordedPageSource,
)
from lobbyledger.sources.tables import Tables

_STUDY_OPTIONS = ["first_year", "last_year", "quarters_covered", "split_year"]


def _build_parser() -> argparse.ArgumentParser:
    job_args = argparse.ArgumentParser(add_help=False)
    job_args.add_argument("--out", required=True, help="folder for the outputs")
    job_args.add_argument(
        "--master", help="Spark master; by default the configured one"
    )
    job_args.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
    )
    study_args = argparse.ArgumentParser(add_help=False)
    for name in _STUDY_OPTIONS:
        flag = "--" + name.replace("_", "-")
        study_args.add_argument(flag, type=int, default=getattr(DEFAULT_STUDY, name))
    source_args = argparse.ArgumentParser(add_help=False)
    source_args.add_argument(
        "--aliases", help="Parquet alias table; by default the starter watchlist"
    )
    source_args.add_argument(
        "--url", default=SENATE_FILINGS_URL, help="address of the filing service"
    )
    source_args.add_argument(
        "--log", help="folder for the responses; the same one resumes a crawl"
    )
    source_args.add_argument(
        "--recorded", help="Parquet table of responses to use instead of --url"
    )
    source_args.add_argument(
        "--text-member", default=ISSUE_TEXT_MEMBER, help="JSON member with text"
    )
    topic_args = argparse.ArgumentParser(add_help=False)
    topic_args.add_argument(
        "--sectors", help="Parquet sector table; by default the starter watchlist"
    )
    topic_args.add_argument(
        "--topic", help="name of a topic to follow instead of the trade corridor"
    )
    topic_args.add_argument(
        "--keywords", nargs="+", default=[], help="words that mark the --topic"
    )
    topic_args.add_argument(
        "--codes", nargs="+", default=[], help="issue codes that mark the --topic"
    )

    parser = argparse.ArgumentParser(
        "lobbyledger", description="Analyse lobbying disclosures."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    run_parser = subparsers.add_parser(
        "run", parents=[job_args], help="run a named query on a data folder"
    )
    run_parser.add_argument("query", help="a name that `list` prints")
    run_parser.add_argument(
        "--data", required=True, help="folder with the Parquet tables"
    )
    run_parser.set_defaults(job=_run)

    acquire_parser = subparsers.add_parser(
        "acquire", parents=[job_args, study_args, source_args], help="fetch filings"
    )
    acquire_parser.set_defaults(job=_acquire)

    analyse_parser = subparsers.add_parser(
        "analyse", parents=[job_args, study_args, topic_args], help="analyse a pull"
    )
    analyse_parser.add_argument(
        "pull", help="CSV file, or folder of CSV files, with a header"
    )
    analyse_parser.set_defaults(job=_analyse)

    all_parents = [job_args, study_args, source_args, topic_args]
    publish_parser = subparsers.add_parser(
        "publish", parents=all_parents, help="fetch and publish it all"
    )
    publish_parser.add_argument(
        "--pull", help="saved CSV pull to start from instead of the service"
    )
    publish_parser.add_argument(
        "--briefs", help="Parquet table of prose for the report"
    )
    publish_parser.set_defaults(job=_publish)

    release_help = "publish all findings as one release of single files"
    release_parser = subparsers.add_parser(
        "release", parents=[job_args, study_args, topic_args], help=release_help
    )
    input_group = release_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--data", help="folder with the filing table, such as a crawl's --out"
    )
    input_group.add_argument("--pull", help="saved CSV pull to start from")
    release_parser.add_argument(
        "--briefs", help="Parquet table of prose; adds the report"
    )
    release_parser.set_defaults(job=_release)
    return parser


def _build_study(options: argparse.Namespace) -> Study:
    study = Study(**{name: getattr(options, name) for name in _STUDY_OPTIONS})
    if getattr(options, "topic", None):
        topic = Topic(options.topic, tuple(options.keywords), tuple(options.codes))
        return replace(study, topic=topic)
    return study


def _load_aliases(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.aliases:
        return spark.read.schema(schemas.COMPANY_ALIASES_SCHEMA).parquet(
            options.aliases
        )
    return watchlist.build_alias_table(spark)


def _sectors(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.sectors:
        return spark.read.schema(schemas.COMPANY_SECTORS_SCHEMA).parquet(
            options.sectors
        )
    return watchlist.build_sector_table(spark)


def _source(spark: SparkSession, options: argparse.Namespace) -> PageSource:
    if options.recorded:
        return RecordedPageSource(
            spark.read.schema(schemas.API_RESPONSES_SCHEMA).parquet(options.recorded)
        )
    return LivePageSource(options.url, log_dir=options.log)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = catalog()[options.query]
    writes_files = "out_dir" in inspect.signature(query).parameters
    result = query(
        spark, options.data, **({"out_dir": options.out} if writes_files else {})
    )
    return write_parquet(result, f"{options.out}/result")


def _acquire(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    inputs = (
        _load_aliases(spark, options),
        _build_study(options).years,
        _source(spark, options),
    )
    return acquire_filings(*inputs, options.out, options.text_member, sort_pull=True)


def _analyse(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    findings = analyse_pull(
        options.pull, _sectors(spark, options), options.out, _build_study(options)
    )
    return findings.orderBy("growth_pct", ascending=False)


def _publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    briefs = spark.read.schema(schemas.BRIEF_TEXTS_SCHEMA).parquet(
        *filter(None, [options.briefs])
    )
    common_args = _sectors(spark, options), briefs, options.out, _build_study(options)
    if options.pull:
        return publish_from_pull(options.pull, *common_args)
    source_args = _load_aliases(spark, options), _source(spark, options)
    return publish_from_pages(*source_args, *common_args, options.text_member)


def _release(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.pull:
        filings = load_pull(spark, options.pull, f"{options.out}/load")
    else:
        filings = Tables(spark, options.data).filings
    briefs = options.briefs and spark.read.schema(schemas.BRIEF_TEXTS_SCHEMA).parquet(
        options.briefs
    )
    inputs = (
        filings,
        _sectors(spark, options),
        options.out,
        _build_study(options),
        briefs,
    )
    outputs = publish_release(*inputs).outputs.items()
    return spark.createDataFrame(list(outputs), "output string, path string")


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in catalog().items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return
    if options.command == "run" and options.query not in catalog():
        parser.error(f"no query is named {options.query!r}; `list` prints the names")
    if "topic" in options and bool(options.topic) != bool(options.keywords):
        parser.error("--topic and --keywords go together")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("lobbyledger").setLevel(logging.INFO)
    try:
        result = options.job(build_session(options.master), options)
        result.show(options.show, truncate=options.command != "release")
    except (AnalysisException, ValueError) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
