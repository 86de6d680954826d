"""Prepare text for language models. Each command reads Parquet and writes to a new directory."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import decontamination, packing, passages, pii, simhash
from shelfrank.llm.chat import format_conversations
from shelfrank.llm.main_text import extract_main_text
from shelfrank.llm.quality import QualityRules, drop_low_quality
from shelfrank.llm.scoring import score_documents
from shelfrank.llm.token_files import write_token_files
from shelfrank.session import build_session
from shelfrank.sources import files
from shelfrank.sources.scratch import scratch_scope

Options = argparse.Namespace


def extract(pages: DataFrame, args: Options) -> DataFrame:
    """Extract the main text of each page (page_id, url, html) as a document."""
    return extract_main_text(pages).withColumnRenamed("page_id", "doc_id")


def filter_quality(docs: DataFrame, args: Options) -> DataFrame:
    """Drop short, repetitive and outlier texts. Assume one language if there is no lang column."""
    if "lang" not in docs.columns:
        return filter_quality(docs.withColumn("lang", F.lit("")), args).drop("lang")
    return drop_low_quality(
        docs, QualityRules(min_words=args.min_words, fence=args.fence)
    )


def drop_copies(docs: DataFrame, args: Options) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return simhash.drop_near_duplicates(docs, args.shingle_words, args.radius)


def remove_repeats(docs: DataFrame, args: Options) -> DataFrame:
    """Remove passages that also appear in a document with a lower id."""
    return passages.remove_repeats(docs, args.window)


def decontaminate(docs: DataFrame, args: Options) -> DataFrame:
    """Drop documents that share a word n-gram with a benchmark."""
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    return decontamination.drop_contaminated(docs, benchmark, args.window)


def mask(docs: DataFrame, args: Options) -> DataFrame:
    """Replace personal data (PII) with its entity type."""
    return pii.mask_personal_data(docs, args.threshold)


def score(docs: DataFrame, args: Options) -> DataFrame:
    """Compute each document's log probability under a model trained on the rows not held out."""
    return score_documents(docs, F.expr(args.held_out))


def format_chats(turns: DataFrame, args: Options) -> DataFrame:
    """Format chat turns (conv_id, turn, role, text) as training texts with loss masks."""
    return format_conversations(turns)


def pack(docs: DataFrame, args: Options) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    chunks = packing.pack_documents(docs, args.tokenizer, args.end_id, args.capacity)
    return packing.assemble_sequences(chunks)


def write_tokens(docs: DataFrame, args: Options) -> None:
    """Write the documents' token ids as Simple-8b files."""
    write_token_files(docs, args.target, args.tokenizer, args.end_id)


def _option(default: object, help_text: str) -> dict:
    return {
        "type": type(default),
        "default": default,
        "help": f"{help_text} (default: {default})",
    }


_TOKENIZER_OPTIONS = {
    "--tokenizer": {
        "required": True,
        "help": "a vocabulary file of the tokenizers library",
    },
    "--end-id": {
        "required": True,
        "type": int,
        "help": "the id that ends each document",
    },
}

COMMANDS = {
    extract: {},
    filter_quality: {
        "--min-words": _option(QualityRules.min_words, "shorter texts are dropped"),
        "--fence": _option(
            QualityRules.fence, "margin of a band, in interquartile ranges"
        ),
    },
    drop_copies: {
        "--shingle-words": _option(simhash.SHINGLE_WORDS, "words per shingle"),
        "--radius": _option(simhash.RADIUS, "bits in which near copies may differ"),
    },
    remove_repeats: {
        "--window": _option(passages.WINDOW, "words of the shortest passage")
    },
    decontaminate: {
        "--benchmark": {"required": True, "help": "a Parquet table of item_id, text"},
        "--window": _option(decontamination.WINDOW, "words of the shortest shared run"),
    },
    mask: {"--threshold": _option(pii.THRESHOLD, "how likely a doubtful span must be")},
    score: {
        "--held-out": _option("false", "SQL condition for the rows not to learn from")
    },
    format_chats: {},
    pack: _TOKENIZER_OPTIONS
    | {"--capacity": _option(packing.SEQUENCE_TOKENS, "ids per sequence")},
    write_tokens: _TOKENIZER_OPTIONS,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfrank.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for action, options in COMMANDS.items():
        name = action.__name__.replace("_", "-")
        description = inspect.getdoc(action)
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("source", help="the Parquet table to read")
        subparser.add_argument("target", help="the folder to create")
        for flag, kwargs in options.items():
            subparser.add_argument(flag, **kwargs)
        subparser.set_defaults(action=action)
    return parser


def run(spark: SparkSession, args: Options) -> None:
    """Run a parsed command, failing fast if the target already exists."""
    if files.exists(spark, args.target):
        raise SystemExit(f"{args.command}: {args.target} exists already")
    with scratch_scope(spark):
        result = args.action(spark.read.parquet(args.source), args)
        if result is not None:
            result.write.parquet(args.target)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    run(build_session(f"shelfrank.llm {args.command}", args.master), args)
