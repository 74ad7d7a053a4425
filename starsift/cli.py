"""Command-line interface: ``starsift JOB INPUT OUTPUT [options]``."""

import argparse
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from starsift import settings
from starsift.jobs import dumps, incremental, models, photos, reports, reviews, search
from starsift.models.encoders import (
    HashingEncoder,
    TextHashEncoder,
    create_word_encoder,
)
from starsift.models.neural import load_onnx_encoder
from starsift.operators.encoding import Encoder
from starsift.sources import files
from starsift.sources.dumps import read_reviews
from starsift.sources.tables import read_file_stream
from starsift.streaming.base import StreamJob
from starsift.streaming.classes import ClassCentresStream, ReviewScoringStream
from starsift.streaming.photos import PhotoAuditStream, TagIndexStream
from starsift.streaming.reviews import (
    CleanReviewsStream,
    LatestReviewsStream,
    MonthlyRatingsStream,
    ReviewStatisticsStream,
)

# Each option is passed to the job as the keyword argument of the same name.
_OPTIONS = {
    "align": {"action": "store_true", "help": "read each file by its own header"},
    "columns": {"nargs": "+", "help": "the dump's fields, if its files lack a header"},
    "delivery": {"help": "a name for the delivery, which is merged only once"},
    "dimensions": {"type": int, "help": "the numbers that a vector must have"},
    "drop_empty": {"action": "store_true", "help": "leave out blank sentences"},
    "encoder": {
        "help": "'hashing', 'keyed', a table of word vectors or an ONNX model's folder"
    },
    "from_index": {
        "action": "store_true",
        "help": "the input is index files, not photo files",
    },
    "history": {"help": "the reviews that define the classes"},
    "index": {"help": "the existing index files"},
    "interval": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "k": {"type": int, "help": "entries per ranking"},
    "long_lines": {
        "action": "store_true",
        "help": "read index lines too long for one row",
    },
    "min_matches": {"type": int, "help": "wanted tags that an owner must have used"},
    "min_reviews": {"type": int, "help": "reviews that a product must have"},
    "min_sentences": {"type": int, "help": "sentences that a review must have"},
    "model": {"help": "the folder of a saved polarity model"},
    "order": {"nargs": "+", "help": "columns to sort by, each as NAME or NAME:desc"},
    "page_size": {"type": int, "help": "owners per page"},
    "partitions": {"type": int, "help": "number of index files"},
    "sql": {"help": "the query to answer"},
    "tags": {"nargs": "+", "help": "the wanted tags"},
    "texts": {"nargs": "+", "help": "the texts to search for"},
    "through": {"type": date.fromisoformat, "help": "last day of delivery to take in"},
    "vectors": {"help": "the table of review vectors, or of saved sentence vectors"},
    "with_classes": {
        "action": "store_true",
        "help": "add the columns that catalog-report needs",
    },
}


@dataclass(frozen=True)
class JobCommand:
    """A job and its option names. The job takes a session, input path, output path and options."""

    job: Callable
    optional: Sequence[str] = ()
    required: Sequence[str] = ()


def _streaming_command(
    job_class: type[StreamJob],
    optional: Sequence[str] = (),
    required: Sequence[str] = (),
) -> JobCommand:
    def run(
        spark: SparkSession, source: str, output: str, interval=None, **options
    ) -> None:
        stream_df = read_file_stream(spark, source, job_class.source_table)
        job_class(spark, output, **options).start(
            stream_df, interval
        ).awaitTermination()

    run.__doc__ = job_class.__doc__
    return JobCommand(run, [*optional, "interval"], required)


_THRESHOLD_OPTIONS = ("min_reviews", "min_sentences")

COMMANDS = {
    "preview": JobCommand(dumps.preview, ["k", "order"]),
    "audit-dump": JobCommand(dumps.audit_dump),
    "load-dump": JobCommand(dumps.load_dump, ["columns", "align"]),
    "profile-dump": JobCommand(dumps.profile_dump, ["columns"]),
    "run-batch": JobCommand(dumps.run_batch, ["columns"]),
    "statistics": JobCommand(reviews.summarise, ["k"]),
    "rank-counts": JobCommand(reviews.rank_counts),
    "query-counts": JobCommand(reviews.query_counts, ["sql"]),
    "distinct-keys": JobCommand(reviews.estimate_distinct_keys),
    "clean": JobCommand(reviews.clean, _THRESHOLD_OPTIONS),
    "clean-by-median": JobCommand(reviews.clean_by_median, ["min_sentences"]),
    "audit-cleaning": JobCommand(reviews.audit_cleaning, _THRESHOLD_OPTIONS),
    "word-index": JobCommand(reviews.index_words),
    "representative-reviews": JobCommand(reports.report_reviews, ["k"], ["encoder"]),
    "representative-sentences": JobCommand(
        reports.report_sentences, ["encoder", "vectors", "k", "drop_empty"]
    ),
    "save-sentence-vectors": JobCommand(models.save_sentence_vectors, ["encoder"]),
    "lookup-sentences": JobCommand(models.lookup_sentences, required=["vectors"]),
    "catalog-report": JobCommand(reports.report_catalog, ["k"], ["vectors"]),
    "refresh-medoids": JobCommand(
        incremental.refresh_medoids, required=["encoder", "through"]
    ),
    "encode": JobCommand(models.encode_reviews, ["with_classes"], ["encoder"]),
    "reconcile-vectors": JobCommand(
        models.reconcile_vectors, ["dimensions"], ["vectors"]
    ),
    "index-reviews": JobCommand(search.index_reviews, required=["encoder"]),
    "search-reviews": JobCommand(search.search_reviews, ["k"], ["encoder", "texts"]),
    "compare-pairs": JobCommand(models.compare_pairs, required=["encoder"]),
    "train-word-vectors": JobCommand(models.train_word_vectors),
    "train-polarity": JobCommand(models.train_polarity),
    "classify": JobCommand(models.classify_reviews, required=["model"]),
    "load-photos": JobCommand(photos.load_photos),
    "tag-index": JobCommand(photos.build_tag_index, ["partitions"]),
    "paged-tag-index": JobCommand(photos.build_paged_tag_index, ["page_size"]),
    "compare-tag-indexes": JobCommand(
        photos.compare_tag_indexes, ["from_index", "long_lines"], ["index"]
    ),
    "import-tag-index": JobCommand(
        incremental.import_tag_index, ["long_lines"], ["delivery"]
    ),
    "merge-tag-index": JobCommand(incremental.merge_tag_index, required=["delivery"]),
    "search-tag-index": JobCommand(
        incremental.search_tag_index, ["min_matches"], ["tags"]
    ),
    "stream-statistics": _streaming_command(ReviewStatisticsStream),
    "stream-monthly-ratings": _streaming_command(MonthlyRatingsStream),
    "stream-latest-reviews": _streaming_command(LatestReviewsStream),
    "stream-clean": _streaming_command(CleanReviewsStream, _THRESHOLD_OPTIONS),
    "stream-scoring": _streaming_command(
        ReviewScoringStream, required=["encoder", "history"]
    ),
    "stream-class-centres": _streaming_command(ClassCentresStream),
    "stream-tag-index": _streaming_command(TagIndexStream),
    "stream-photo-audit": _streaming_command(PhotoAuditStream),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Invalid arguments cause a usage error before Spark is started."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("job")
    source = options.pop("input")
    output = options.pop("output")
    spark = SparkSession.builder.appName(f"starsift {name}").getOrCreate()
    quote = options.pop("quote", settings.get_dump_quote(spark))
    with settings.overridden(spark, settings.DUMP_QUOTE, quote):
        if "encoder" in options:
            options["encoder"] = load_encoder(spark, options["encoder"])
        if "history" in options:
            options["history"] = read_reviews(spark, options["history"])
        COMMANDS[name].job(spark, source, output, **options)


def load_encoder(spark: SparkSession, name_or_path: str) -> Encoder:
    """Load the encoder specified by ``--encoder``."""
    builtin_encoders = {"hashing": HashingEncoder, "keyed": TextHashEncoder}
    if name_or_path in builtin_encoders:
        return builtin_encoders[name_or_path]()
    if "model.onnx" in files.list_names(spark, name_or_path):
        return load_onnx_encoder(spark, name_or_path)
    return create_word_encoder(spark.read.parquet(name_or_path))


def add_job_subcommands(
    parser: argparse.ArgumentParser,
    commands: Mapping[str, JobCommand],
    options: Mapping[str, dict],
) -> list[argparse.ArgumentParser]:
    """Add a subcommand for each job, using its docstring as help, and return the subparsers."""
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, command in commands.items():
        summary = command.job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=command.job.__doc__,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument("input")
        subparser.add_argument("output")
        for option in (*command.required, *command.optional):
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(
                flag, required=option in command.required, **options[option]
            )
    return list(subparsers.choices.values())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "starsift", description="Review and photo-tag jobs on Spark."
    )
    for subparser in add_job_subcommands(parser, COMMANDS, _OPTIONS):
        subparser.add_argument(
            "--quote", help="the quote character of any dump read; '' for none"
        )
    return parser
