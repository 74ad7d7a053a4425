"""Test that results are unchanged when tasks are retried on reordered rows after shuffle file loss."""

from collections.abc import Callable

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    length,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    when,
    xxhash64,
)

from starsift import settings
from starsift.llm import (
    backoff,
    conversations,
    decontamination,
    imatch,
    language,
    packing,
    secret_scan,
    simhash,
    substring_dedup,
    suffix_dedup,
    toxic_terms,
    toxicity,
    warc,
    whitening,
)
from starsift.llm.bundles import BUNDLE_BYTES
from starsift.llm.queries import default_tokenizer_file
from starsift.llm.sections import SECTION_BYTES
from starsift.sources.scratch import scratch_path
from tests.compare import assert_rows
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    overlapping_documents,
    random_text,
)

N_PARTITIONS = 3

# The password is a fake test value.
DUPLICATE_ROWS = [(50, f"password=made-up-value {random_text(2, 20)}")] * 40


def pack_documents(documents: DataFrame) -> DataFrame:
    return packing.pack_documents(documents, default_tokenizer_file())


def find_contamination(documents: DataFrame) -> DataFrame:
    benchmark = make_documents_df(
        documents.sparkSession, [(1, random_text(2, 60)), (2, "one")], "item_id"
    )
    return decontamination.find_contamination(documents, benchmark)


def identify_languages(documents: DataFrame) -> DataFrame:
    lang = when(col("text").contains("a "), "aa").otherwise("bb")
    model = language.LanguageModel.train(
        documents.withColumn("lang", lang), max_runs=50
    )
    return language.identify_languages(documents, model)


def find_secrets(documents: DataFrame) -> DataFrame:
    return secret_scan.find_secrets(documents, scratch_path(documents.sparkSession))


def fingerprints(documents: DataFrame) -> DataFrame:
    return imatch.compute_fingerprints(
        documents, imatch.build_idf_lexicon(documents, min_idf=0)
    )


def resolve_revisits(documents: DataFrame) -> DataFrame:
    """Resolve revisits, treating each document as a synthetic WARC response or revisit of one URL."""
    epoch_seconds = pmod(xxhash64("doc_id", "text"), 1_000)
    warc_columns = {
        "record_id": col("doc_id").cast("string"),
        "warc_type": when(col("doc_id") % 3 == 0, "response").otherwise("revisit"),
        "target_uri": lit("http://a/"),
        "warc_date": timestamp_seconds(epoch_seconds),
        "profile": lit("server-not-modified"),
        "truncated": lit(False),
        "status": lit(200),
        "headers": array(struct(lit("etag").alias("name"), lit("1").alias("value"))),
        "payload": col("text").cast("binary"),
    }
    resolved_df = warc.resolve_revisits(documents.withColumns(warc_columns))
    return resolved_df.withColumnRenamed("record_id", "doc_id")


def score_toxicity(documents: DataFrame) -> DataFrame:
    labels = documents.select("doc_id", col("text").contains("a b").alias("toxic"))
    return toxicity.score_toxicity(
        documents, toxic_terms.learn_lexicon(documents, labels)
    )


def repair_conversations(documents: DataFrame) -> DataFrame:
    """Return the repair report, treating each document as a turn in one of a few synthetic conversations."""
    role = when(length("text") % 2 == 0, "user").otherwise("assistant")
    turn_columns = {"conv_id": col("doc_id") % 5, "turn": col("doc_id"), "role": role}
    report_df = conversations.repair_conversations(
        documents.withColumns(turn_columns)
    ).report()
    return report_df.withColumnRenamed("conv_id", "doc_id")


def whiten(documents: DataFrame) -> DataFrame:
    embedding = array(length("text"), "doc_id", xxhash64("text") % 100)
    return whitening.whiten(
        documents.withColumn("embedding", embedding), keep=["doc_id"]
    )[0]


def _with_nondeterministic_order(df: DataFrame) -> DataFrame:
    def permute_rows(batches):
        return (
            batch.take(np.random.default_rng().permutation(len(batch)))
            for batch in batches
        )

    return df.mapInArrow(permute_rows, df.schema)


def _assert_deterministic_on_retry(
    df: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> None:
    spark = df.sparkSession
    documents = df.repartition(N_PARTITIONS, "text")
    result_rdd = (
        operator(_with_nondeterministic_order(documents))
        .repartition(N_PARTITIONS, "doc_id")
        .rdd
    )

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    retried_rows = []
    for partition_id in range(N_PARTITIONS):
        retried_rows += spark.sparkContext.runJob(result_rdd, list, [partition_id])
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert retried_rows
    assert_rows(operator(documents), retried_rows)


@pytest.mark.parametrize(
    "operator",
    [
        pack_documents,
        find_contamination,
        identify_languages,
        simhash.near_duplicate_groups,
        backoff.score_documents,
        substring_dedup.remove_repeated_words,
        suffix_dedup.remove_repeated_bytes,
    ],
)
def test_deterministic_on_retry(spark, operator):
    _assert_deterministic_on_retry(
        make_documents_df(spark, edge_case_rows() + overlapping_documents(1)), operator
    )


@pytest.mark.parametrize(
    "operator",
    [
        find_secrets,
        fingerprints,
        resolve_revisits,
        backoff.score_documents,
        score_toxicity,
        repair_conversations,
        whiten,
    ],
)
def test_deterministic_on_retry_with_hot_keys(spark, set_limit, operator):
    set_limit(settings.BROADCAST_BYTES, 1)
    set_limit(settings.HOT_KEY_ROWS, 20)
    set_limit(BUNDLE_BYTES, 16_000)
    set_limit(conversations.PART_TURNS, 15)
    _assert_deterministic_on_retry(
        make_documents_df(spark, overlapping_documents(1) + DUPLICATE_ROWS), operator
    )


@pytest.mark.parametrize(
    "operator",
    [substring_dedup.remove_repeated_words, suffix_dedup.remove_repeated_bytes],
)
def test_deterministic_on_retry_with_documents_split_into_sections(
    spark, set_limit, operator
):
    set_limit(SECTION_BYTES, 200)
    _assert_deterministic_on_retry(
        make_documents_df(spark, overlapping_documents(1) + DUPLICATE_ROWS), operator
    )
