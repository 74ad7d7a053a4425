"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All stages but the
last preserve the input columns. Empty input produces empty output, and nulls in columns other than
``text`` are passed through. No stage truncates a text, regardless of its length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from starsift.llm import decontamination, language, packing, secret_scan, simhash
from starsift.llm.queries import default_tokenizer_file, read_corpus_table
from starsift.operators.skew import repartition_if_small
from starsift.sources.scratch import RollingScratchTable, materialize_pass, scratch_path

# The fraction of a document's words that its dominant language must exceed. A simple majority is
# enough, so that a long foreign-language quotation does not get a document dropped.
MIN_LANGUAGE_SCORE = 0.5


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or are not mostly in one corpus language."""
    model = language.LanguageModel.train(docs)
    return language.filter_by_language_score(
        repartition_if_small(docs), model, MIN_LANGUAGE_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact duplicates, near duplicates and repeated rows, keeping the smallest id."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a 10-gram of a benchmark item, or all of a shorter item."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. No rows are dropped."""
    redacted = secret_scan.redact_secrets(docs, scratch_path(spark))
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return the training sequences' segments with their token ids."""
    segments = packing.pack_documents(docs, default_tokenizer_file())
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_clear_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the directory's ``documents`` table, materializing each stage's output.

    Each intermediate table is deleted once the next one has been written.
    """
    df = read_corpus_table(spark, sf_dir)
    scratch_table = RollingScratchTable(materialize_pass)
    for _, stage in STAGES:
        df = scratch_table.replace(stage(spark, df, sf_dir))
    return df
