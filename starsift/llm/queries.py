"""Predefined report queries that run the corpus operators on the tables in a data directory.

Each query reduces its operator's texts, spans or ids to counts and digests, so that two runs can
be compared without storing their full output.
"""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    get,
    lead,
    length,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
    sort_array,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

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
from starsift.llm.columns import select_evaluated_once, total_span_length
from starsift.sources.scratch import materialize, scratch_path
from starsift.sources.tables import table_path

_EMPTY_SHA256 = hashlib.sha256().hexdigest()


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table, such as ``documents``, ``benchmark`` or ``labels``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def default_tokenizer_file() -> str:
    """Return the path of the 50k byte-level BPE tokenizer under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    contamination = decontamination.find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _size_as_bigint(item_ids).alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document chunk's placement in training sequences of up to 1,024 tokens."""
    chunks = packing.pack_documents(
        read_corpus_table(spark, data_dir), default_tokenizer_file()
    )
    placement_columns = ["doc_tokens", "sequence_id", "offset", "tier", "step_id"]
    return chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), *placement_columns
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials found in each document, using a fresh scan ledger."""
    base_kinds = ["assign", "access", "hex"]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        parts = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(parts, ",")

    documents = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return secret_scan.find_secrets(documents, scratch_path(spark)).select(
        "doc_id",
        *(
            _size_as_bigint(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_corpus_table(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = language.LanguageModel.train(documents.filter(~is_held_out))
    return language.identify_languages(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        "segments",
    )


def similarity_under_edits(edited: DataFrame, documents: DataFrame) -> DataFrame:
    """Compare each ``text``'s fingerprint with those of its ``edited`` version and the next text.

    Texts are ordered by ``place`` within each ``id_range``. Rows flagged ``is_guest`` only supply
    the next text for another row and are not reported. The lexicon is built from ``documents``.
    """
    versions = edited.select(
        "id_range",
        "place",
        posexplode(array("text", "edited")).alias("version", "text"),
    )
    keys = ["id_range", "place", "version"]
    fingerprints = imatch.compute_fingerprints(
        versions, imatch.build_idf_lexicon(documents), keys
    )

    window_spec = Window.partitionBy("id_range").orderBy("place", "version")
    fingerprint = col("fingerprint")
    neighbours = fingerprints.select(
        "*",
        lead(fingerprint, 1).over(window_spec).alias("edited_fingerprint"),
        lead(fingerprint, 2).over(window_spec).alias("next_fingerprint"),
    ).filter(col("version") == 0)
    return (
        edited.filter(~col("is_guest"))
        .withColumn("n_chars", length("text").cast("bigint"))
        .select(
            "id_range",
            "place",
            "doc_id",
            "n_chars",
            sha2("edited", 256).alias("digest"),
        )
        .join(neighbours.hint("merge"), ["id_range", "place"])
        .select(
            "doc_id",
            "n_chars",
            col("digest").alias("edited_sha256"),
            fingerprint,
            "edited_fingerprint",
            imatch.fingerprint_similarity(fingerprint, col("edited_fingerprint")).alias(
                "near_edited"
            ),
            imatch.fingerprint_similarity(fingerprint, col("next_fingerprint")).alias(
                "near_next"
            ),
        )
    )


def revisit_digests(raw_records: DataFrame) -> DataFrame:
    """Report each WARC revisit record with the headers and payload digest of the page it refers to."""
    digests = {"n_bytes": length("payload"), "payload_sha256": sha2("payload", 256)}
    resolved = warc.resolve_revisits(warc.parse_records(raw_records))
    return resolved.withColumns(digests).drop("payload")


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model built from all other documents."""
    scores = backoff.score_documents(read_corpus_table(spark, data_dir))
    return scores.withColumn("perplexity", F.round("perplexity", 3))


def repeated_word_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 13-word runs that occur in an earlier document."""
    return substring_dedup.remove_repeated_words(
        read_corpus_table(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        total_span_length(col("spans")).alias("n_removed"),
        sha2("text", 256).alias("kept_sha256"),
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings that occur in an earlier document."""
    return suffix_dedup.remove_repeated_bytes(
        read_corpus_table(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        total_span_length(col("spans")).alias("n_removed"),
        _size_as_bigint(col("spans")).alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from lexicon training."""
    documents = read_corpus_table(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    scores = toxicity.score_toxicity(
        documents, toxic_terms.learn_lexicon(documents, train_labels)
    )
    predicted = (
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def conversation_repairs(turns: DataFrame, expected: DataFrame) -> DataFrame:
    """Report errors and the minimum-cost repair for each ``expected`` conversation, even if empty."""
    report = (
        conversations.repair_conversations(turns)
        .report()
        .withColumnRenamed("conv_id", "id")
    )
    expected_ids = expected.select("conv_id").distinct()
    joined = expected_ids.join(
        report.hint("merge"), expected_ids["conv_id"].eqNullSafe(report["id"]), "left"
    )
    defaults = dict.fromkeys(report.columns, 0) | {
        "audit": "",
        "repaired_sha256": _EMPTY_SHA256,
    }
    return joined.fillna(defaults).drop("id")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's first eight whitened components, along with validation metrics.

    Values are converted to fixed point so that their sums and each row's ``deviation`` (n squared
    times its squared distance from the mean) are exact. ``deviation`` is null on 64-bit overflow.
    """

    def to_fixed_point(value: Column) -> Column:
        scaled = 1024 * value.cast("double")
        return when(F.abs(scaled) < 2.0**62, floor(scaled) + 100_000)

    def add_square(acc: Column, diff: Column) -> Column:
        return try_add(acc, try_multiply(diff, diff))

    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", select_evaluated_once(x=transform("embedding", to_fixed_point))
    )
    sums = whitening.VectorSums.of(vectors, "x")
    n = lit(sums.n).cast("bigint")
    totals = lit(sums.sums).try_cast("array<bigint>")
    diffs = zip_with(
        "x", totals, lambda x, total: try_subtract(try_multiply(n, x), total)
    )
    with_deviation = vectors.withColumn(
        "deviation", aggregate(diffs, lit(0).cast("bigint"), add_square)
    )
    whitened, model = whitening.whiten(
        with_deviation, "x", ["vec_id", "deviation"], 8, sums
    )
    whitened = materialize(whitened)
    return whitened.select("*", posexplode("whitened").alias("index", "value")).select(
        "vec_id",
        (col("index") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("value").alias("whitened"),
        get(lit(model.explained), "index").alias("explained"),
        lit(whitening.identity_error(whitened, len(model.variances))).alias(
            "identity_error"
        ),
    )


def _size_as_bigint(array_col: Column) -> Column:
    return size(array_col).cast("bigint")
