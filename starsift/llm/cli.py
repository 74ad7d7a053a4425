"""CLI for the corpus jobs: ``python -m starsift.llm JOB INPUT OUTPUT [options]``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starsift.cli import JobCommand, add_job_subcommands
from starsift.llm import jobs

# Each option is passed to the job as the keyword argument of the same name.
_OPTIONS = {
    "benchmark": {"help": "the table of test items, with item_id and text"},
    "components": {
        "type": int,
        "help": "how many leading components to keep; all by default",
    },
    "cut": {"action": "store_true", "help": "remove only the quoted words"},
    "drop_from": {
        "type": float,
        "help": "the score, such as 0.7, from which a document goes",
    },
    "fit": {"help": "the fit that an earlier run wrote"},
    "keep": {"nargs": "+", "help": "the columns that identify a row"},
    "labels": {"help": "the table of doc_id and toxic, as 0 or 1"},
    "ledger": {
        "help": "the folder that records what has been scanned; made on the first run"
    },
    "lexicon": {"help": "the lexicon that an earlier run wrote"},
    "model": {"help": "the n-gram counts that count-ngrams wrote"},
    "order": {"type": int, "help": "words in the longest n-gram"},
    "radius": {"type": int, "help": "bits in which linked fingerprints may differ"},
    "redact": {
        "action": "store_true",
        "help": "write the texts, with a marker for each secret",
    },
    "shingle_words": {"type": int, "help": "words in a shingle"},
    "tiers": {"type": int, "nargs": "+", "help": "the lengths of sequences, in tokens"},
    "tokenizer": {"help": "a tokenizer's JSON file"},
    "training": {"help": "the table of texts to learn from, if not the input itself"},
    "window": {"type": int, "help": "the shortest match, in words or bytes"},
}

COMMANDS = {
    "resolve-revisits": JobCommand(jobs.resolve_revisits),
    "identify-languages": JobCommand(jobs.identify_languages, ["training"]),
    "drop-near-duplicates": JobCommand(
        jobs.drop_near_duplicates, ["shingle_words", "radius"]
    ),
    "fingerprint": JobCommand(jobs.fingerprint, ["lexicon"]),
    "cut-repeated-words": JobCommand(jobs.cut_repeated_words, ["window"]),
    "cut-repeated-bytes": JobCommand(jobs.cut_repeated_bytes, ["window"]),
    "decontaminate": JobCommand(jobs.decontaminate, ["window", "cut"], ["benchmark"]),
    "scan-secrets": JobCommand(jobs.scan_secrets, ["redact"], ["ledger"]),
    "count-ngrams": JobCommand(jobs.count_ngrams, ["model", "order"]),
    "score": JobCommand(jobs.score, ["training", "model", "order"]),
    "pack": JobCommand(jobs.pack, ["tiers"], ["tokenizer"]),
    "learn-toxic-terms": JobCommand(jobs.learn_toxic_terms, required=["labels"]),
    "score-toxicity": JobCommand(jobs.score_toxicity, ["drop_from"], ["lexicon"]),
    "repair-conversations": JobCommand(jobs.repair_conversations),
    "whiten": JobCommand(jobs.whiten, ["keep", "components", "fit"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Invalid arguments cause a usage error before Spark is started."""
    parser = argparse.ArgumentParser(
        "starsift.llm", description="Corpus preparation on Spark."
    )
    add_job_subcommands(parser, COMMANDS, _OPTIONS)
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    input_path = options.pop("input")
    output_path = options.pop("output")
    spark = SparkSession.builder.appName(f"starsift {job_name}").getOrCreate()
    COMMANDS[job_name].job(spark, input_path, output_path, **options)
