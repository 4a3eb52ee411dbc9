"""Command-line interface. Each command passes its options as kwargs to one library function."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from chatlens.models.annotator import train_annotator
from chatlens.models.dependencies import train_parser
from chatlens.plans.annotators import AnnotatorFiles, learn_boundaries
from chatlens.plans.chat_tables import TABLES, build_chat_tables
from chatlens.plans.concept_job import LAYOUTS, run_concept_job
from chatlens.plans.folder_sync import sync_chat_folder
from chatlens.plans.publishing import publish_delivery
from chatlens.plans.topic_job import run_full_topic_job, run_topic_job
from chatlens.queries import (
    annotation,
    chats,
    concepts,
    files,
    knowledge,
    learning,
    terms,
    topics,
)
from chatlens.session import build_session
from chatlens.sources.documents import read_lexicon, read_stop_words
from chatlens.sources.sentences import load_sentences
from chatlens.sources.tables import save_table
from chatlens.streaming.documents import DocumentJob, TermStatistics, TopicUpdates
from chatlens.streaming.messages import (
    ConceptScores,
    LongestConversations,
    MessageSessions,
)
from chatlens.streaming.transcripts import (
    AgentRoster,
    DepartmentHours,
    TranscriptDeliveries,
    TranscriptFiles,
)

STREAMS = {
    "transcript-files": TranscriptFiles,
    "transcript-deliveries": TranscriptDeliveries,
    "agent-roster": AgentRoster,
    "department-hours": DepartmentHours,
    "longest-conversations": LongestConversations,
    "message-sessions": MessageSessions,
    "concept-scores": ConceptScores,
    "term-statistics": TermStatistics,
    "topic-updates": TopicUpdates,
}


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in queries, keyed by name."""
    return {
        name: function
        for module in (
            chats,
            files,
            annotation,
            terms,
            concepts,
            topics,
            knowledge,
            learning,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    show: int = 20,
) -> None:
    """Run a built-in query and save the result or print its first rows."""
    result_df = available_queries()[name](spark, data_dir)
    if output:
        save_table(result_df, output)
    else:
        result_df.show(show, truncate=80)


def run_stream(
    spark: SparkSession,
    name: str,
    landing: str,
    folder: str,
    interval: str | None = None,
    stop_words_path: str | None = None,
    lexicon_path: str | None = None,
    model_path: str | None = None,
) -> None:
    """Process the files in the landing folder once, or on a trigger interval such as "1 minute"."""
    job_class, job_args = STREAMS[name], []
    if job_class is ConceptScores:
        if model_path is None:
            raise ValueError("scoring needs the path of a saved concept model")
        word_lists = read_stop_words(spark, stop_words_path), read_lexicon(
            spark, lexicon_path
        )
        job_args = [model_path, *word_lists]
    elif issubclass(job_class, DocumentJob):
        job_args = [read_stop_words(spark, stop_words_path)]
    job_class(spark, landing, folder, *job_args).start(interval).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Cluster settings come from ``spark-submit`` or the Spark defaults."""
    options = vars(_argument_parser().parse_args(argv))
    options.pop("function")(build_session(), **options)


def _argument_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chatlens")
    subparsers = parser.add_subparsers(metavar="command", required=True)

    def add_command(
        name: str, function: Callable, *path_args: str, **option_types: type
    ):
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            argument_default=argparse.SUPPRESS,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(function=function)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        for option, option_type in option_types.items():
            default = inspect.signature(function).parameters[option].default
            arg_kwargs = (
                {"action": "store_true"}
                if option_type is bool
                else {"type": option_type}
            )
            help_text = f"default: {default}" if default else None
            subparser.add_argument(
                f"--{option.replace('_', '-')}", help=help_text, **arg_kwargs
            )
        return subparser

    folder_args = "input_folder", "output_folder"
    model_options = dict.fromkeys((field.name for field in fields(AnnotatorFiles)), str)
    build_parser = add_command(
        "build", build_chat_tables, *folder_args, **model_options, reload=bool
    )
    build_parser.add_argument("--table", choices=TABLES)
    add_command("sync", sync_chat_folder, *folder_args, **model_options, rehash=bool)
    add_command("publish-delivery", publish_delivery, "delivery_path", "store_folder")
    add_command("train-annotator", train_annotator, "sentences_path", "annotator_path")
    add_command("learn-boundaries", learn_boundaries, "turns_path", "boundaries_path")
    add_command("train-parser", train_parser, "sentences_path", "parser_path")
    add_command(
        "load-sentences", load_sentences, "folder", "table_path", "quarantine_path"
    )
    add_command(
        "concepts",
        run_concept_job,
        "input_path",
        "report_folder",
        stop_words_path=str,
        lexicon_path=str,
        model_path=str,
        vocabulary_size=int,
        rank=int,
        n_concepts=int,
        n_terms=int,
        chunked=bool,
        solver=str,
    ).add_argument("--layout", choices=LAYOUTS)
    add_command(
        "topics",
        run_topic_job,
        "input_path",
        "output_folder",
        stop_words_path=str,
        model_path=str,
        n_topics=int,
        iterations=int,
        vocabulary_size=int,
        seed=int,
        with_counts=bool,
        max_iter=int,
        n_partitions=int,
    )
    add_command(
        "full-topics",
        run_full_topic_job,
        "input_path",
        "output_folder",
        stop_words_path=str,
        model_path=str,
        n_topics=int,
        n_passes=int,
        seed=int,
    )
    stream_parser = add_command(
        "stream",
        run_stream,
        interval=str,
        stop_words_path=str,
        lexicon_path=str,
        model_path=str,
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument("landing")
    stream_parser.add_argument("folder")
    query_parser = add_command("query", run_query, output=str, show=int)
    query_parser.add_argument("name", choices=available_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.epilog = "\n".join(
        f"{name:30}{inspect.getdoc(function).splitlines()[0]}"
        for name, function in available_queries().items()
    )
    return parser
