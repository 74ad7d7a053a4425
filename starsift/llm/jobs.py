"""Jobs that read a corpus, apply an operator and write the result.

Unless noted otherwise, ``source`` is a Parquet table with ``doc_id`` and ``text``. ``output`` is a
new Parquet table; existing output is never overwritten. Extra options are passed to the operator.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from starsift.llm import (
    backoff,
    conversations,
    decontamination,
    imatch,
    language,
    ngrams,
    packing,
    secret_scan,
    simhash,
    substring_dedup,
    suffix_dedup,
    toxic_terms,
    toxicity,
    warc,
    warc_files,
    whitening,
)


def resolve_revisits(spark: SparkSession, source: str, output: str) -> None:
    """Resolve not-modified revisit records in WARC files to their original responses.

    Writes one row per revisit with its outcome and, if resolved, its headers and payload.
    """
    records = warc.parse_records(warc_files.read_records(spark, source))
    warc.resolve_revisits(records).write.parquet(output)


def identify_languages(
    spark: SparkSession, source: str, output: str, training: str | None = None
) -> None:
    """Identify each document's primary language and any segments in other languages.

    The model is trained on the ``text`` and ``lang`` of ``training``, which defaults to the input.
    """
    model = language.LanguageModel.train(spark.read.parquet(training or source))
    language.identify_languages(spark.read.parquet(source), model).write.parquet(output)


def drop_near_duplicates(
    spark: SparkSession, source: str, output: str, **options
) -> None:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    simhash.drop_near_duplicates(spark.read.parquet(source), **options).write.parquet(
        output
    )


def fingerprint(
    spark: SparkSession, source: str, output: str, lexicon: str | None = None
) -> None:
    """Compute an edit-tolerant I-Match fingerprint from each document's mid-range IDF terms.

    Writes the ``fingerprints`` and their ``lexicon``. Fingerprints are comparable only if they use
    the same lexicon, so later runs should reuse the lexicon from the first run.
    """
    documents = spark.read.parquet(source)
    terms = (
        spark.read.parquet(lexicon) if lexicon else imatch.build_idf_lexicon(documents)
    )
    terms.write.parquet(f"{output}/lexicon")
    imatch.compute_fingerprints(documents, terms).write.parquet(
        f"{output}/fingerprints"
    )


def cut_repeated_words(
    spark: SparkSession, source: str, output: str, **options
) -> None:
    """Remove word sequences that also occur in a document with a smaller id."""
    documents = spark.read.parquet(source)
    substring_dedup.remove_repeated_words(documents, **options).write.parquet(output)


def cut_repeated_bytes(
    spark: SparkSession, source: str, output: str, **options
) -> None:
    """Remove byte sequences that also occur in a document with a smaller id."""
    documents = spark.read.parquet(source)
    suffix_dedup.remove_repeated_bytes(documents, **options).write.parquet(output)


def decontaminate(
    spark: SparkSession,
    source: str,
    output: str,
    benchmark: str,
    cut: bool = False,
    **options,
) -> None:
    """Drop documents that contain benchmark text, or remove only the matching spans."""
    operator = (
        decontamination.cut_contaminated if cut else decontamination.drop_contaminated
    )
    documents = spark.read.parquet(source)
    benchmark_items = spark.read.parquet(benchmark)
    operator(documents, benchmark_items, **options).write.parquet(output)


def scan_secrets(
    spark: SparkSession, source: str, output: str, ledger: str, redact: bool = False
) -> None:
    """Scan incrementally for credentials, skipping texts already recorded in the ledger.

    Writes every row with its ``findings`` in place of its text, or with its text redacted.
    """
    versions = spark.read.parquet(source)
    if redact:
        secret_scan.redact_secrets(versions, ledger).write.parquet(output)
    else:
        secret_scan.find_secrets(versions, ledger).drop("text").write.parquet(output)


def count_ngrams(
    spark: SparkSession, source: str, output: str, model: str | None = None, **options
) -> None:
    """Count the n-grams of a reference corpus and save them as a reusable scoring model.

    If ``model`` is given, its counts are merged into the new model.
    """
    base_model = ngrams.NGramCounts.load(spark, model) if model else None
    if base_model:
        options.setdefault("order", base_model.order)
    ngrams.NGramCounts.build(
        spark.read.parquet(source), output, base=base_model, **options
    )


def score(
    spark: SparkSession,
    source: str,
    output: str,
    training: str | None = None,
    model: str | None = None,
    **options,
) -> None:
    """Score each document using n-grams from a reference corpus, saved model or all other rows."""
    if training and model:
        raise ValueError("give either training texts or a saved model")
    reference = spark.read.parquet(training) if training else None
    if model:
        reference = ngrams.NGramCounts.load(spark, model)
        options.setdefault("order", reference.order)
    backoff.score_documents(
        spark.read.parquet(source), reference, **options
    ).write.parquet(output)


def pack(
    spark: SparkSession, source: str, output: str, tokenizer: str, **options
) -> None:
    """Tokenize documents and pack them into training sequences, writing one row per chunk."""
    packing.pack_documents(
        spark.read.parquet(source), tokenizer, **options
    ).write.parquet(output)


def learn_toxic_terms(
    spark: SparkSession, source: str, output: str, labels: str
) -> None:
    """Learn a weighted lexicon of toxic terms from labeled documents and write it as JSON."""
    documents = spark.read.parquet(source)
    labels_df = spark.read.parquet(labels)
    toxic_terms.learn_lexicon(documents, labels_df).save(spark, output)


def score_toxicity(
    spark: SparkSession,
    source: str,
    output: str,
    lexicon: str,
    drop_from: float | None = None,
) -> None:
    """Score each document against a lexicon of toxic terms and list the matching entries.

    If ``drop_from`` is given, writes the documents that score below that threshold instead.
    """
    documents = spark.read.parquet(source)
    terms = toxicity.Lexicon.load(spark, lexicon)
    if drop_from is None:
        toxicity.score_toxicity(documents, terms).write.parquet(output)
    else:
        toxicity.drop_toxic(documents, terms, drop_from).write.parquet(output)


def repair_conversations(spark: SparkSession, source: str, output: str) -> None:
    """Repair a table of conversation turns so that roles alternate, at minimum edit cost.

    Writes the repaired ``turns`` and a ``report`` of each conversation's violations and edits.
    """
    repairs = conversations.repair_conversations(spark.read.parquet(source))
    repairs.turns().write.parquet(f"{output}/turns")
    repairs.report().write.parquet(f"{output}/report")


def whiten(
    spark: SparkSession,
    source: str,
    output: str,
    keep: Sequence[str] = ("vec_id",),
    components: int | None = None,
    fit: str | None = None,
) -> None:
    """Whiten the ``embedding`` column so its components are uncorrelated and have equal variance.

    Writes the ``vectors`` and the fitted model, ``fit``. Vectors are comparable only if they use
    the same model, so later runs should reuse the model from the first run.
    """
    embeddings = spark.read.parquet(source)
    if fit is None:
        vectors, model = whitening.whiten(embeddings, "embedding", keep, components)
    else:
        model = whitening.Whitening.load(spark, fit)
        vectors = model.apply(embeddings, "embedding", keep)
    model.save(spark, f"{output}/fit")
    vectors.write.parquet(f"{output}/vectors")
