"""Benchmark decontamination of training documents, using only built-in Spark functions.

The benchmark's word n-grams are broadcast as a hash table. Each sliding window of a document is
looked up map-side, and hash matches are verified by comparing the words. Only matches are
shuffled. If the table exceeds the broadcast limit, a Bloom filter is broadcast instead and the
candidate windows are verified in a join. Both strategies generate the document windows only once.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A benchmark
item shorter than the window is a single n-gram. An item without words matches nothing, and one with
a null ``item_id`` produces matches but is not listed. Each document row is evaluated on its own
text, so null ids, duplicate ids and duplicate rows do not affect the result.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    bit_or,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    least,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from starsift import settings
from starsift.llm.columns import (
    between,
    document_key,
    select_evaluated_once,
    complement_spans,
    bind_once,
    coalesce_to_empty,
    span,
    total_span_length,
)
from starsift.operators.skew import (
    broadcast_if_small,
    salted_join,
    repartition_if_small,
)
from starsift.sources.scratch import materialize

# Non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"

_ROW_BYTES = 96

# The Bloom filter is a table of 64-bit buckets; each n-gram sets a few bits in a single bucket.
_BUCKET_BYTES = 16
_BIT_SHIFTS = (40, 46, 52, 58)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Report each document row's overlap with a benchmark of ``item_id`` and ``text``.

    Returns ``doc_id``, ``n_words``, the maximal ``spans`` of words covered by benchmark n-grams,
    their total length ``n_hit``, and the sorted ``item_ids`` of the matching items.
    """
    hits = _find_contaminated_spans(documents, benchmark, window)
    word_counts = repartition_if_small(documents.select("doc_id", "text")).select(
        document_key(col("doc_id"), col("text")).alias("document"),
        regexp_count(coalesce_to_empty("text"), lit(_WORD))
        .cast("bigint")
        .alias("n_words"),
    )
    spans = coalesce("spans", array())
    return word_counts.join(hits, "document", "left").select(
        "document.doc_id",
        "n_words",
        spans.alias("spans"),
        total_span_length(spans).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows whose text contains a benchmark n-gram, leaving the other rows unchanged."""
    hits = _find_contaminated_spans(documents, benchmark, window)
    return documents.join(hits, _document_join_condition(documents, hits), "left_anti")


def cut_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, keeping all rows."""
    hits = _find_contaminated_spans(documents, benchmark, window)
    text, spans = documents["text"], hits["spans"]

    def join_unmatched_tokens(tokens: Column) -> Column:
        unmatched_slices = transform(
            complement_spans(spans, size(tokens)),
            lambda gap: F.slice(tokens, gap["start"] + 1, gap["end"] - gap["start"]),
        )
        return array_join(flatten(unmatched_slices), "")

    leading_separators = regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    tokens = regexp_extract_all(text, lit(f"{_WORD}[{_SEPARATORS}]*"), 0)
    cleaned_text = concat(leading_separators, bind_once(tokens, join_unmatched_tokens))
    return (
        documents.join(hits, _document_join_condition(documents, hits), "left")
        .withColumn("text", when(spans.isNull(), text).otherwise(cleaned_text))
        .drop(*(hits[name] for name in hits.columns))
    )


def _document_join_condition(documents: DataFrame, hits: DataFrame) -> Column:
    return document_key(documents["doc_id"], documents["text"]) == hits["document"]


def _words() -> Column:
    lowered = translate(
        coalesce_to_empty("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowered, lit(_WORD), 0)


def _explode_windows(rows: DataFrame) -> DataFrame:
    """Emit one row per ``start`` offset of a sliding window of size ``width`` over ``words``."""
    last_start = size("words") - col("width")
    eligible_rows = rows.filter((col("width") > 0) & (last_start >= 0))
    return eligible_rows.withColumn("start", explode(sequence(lit(0), last_start)))


def _window_words() -> Column:
    return F.slice("words", col("start") + 1, col("width"))


def _build_ngram_table(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select("item_id", select_evaluated_once(words=_words()))
    windows = _explode_windows(
        items.withColumn("width", least(size("words"), lit(window)))
    )
    return windows.groupBy(
        xxhash64(_window_words()).alias("hash"),
        array_join(_window_words(), " ").alias("ngram"),
        "width",
    ).agg(sort_array(collect_set("item_id")).alias("item_ids"))


def _find_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return the ``spans`` and ``item_ids`` of each contaminated ``document``."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    ngrams = materialize(_build_ngram_table(benchmark, window))
    id_bytes = octet_length(to_json("item_ids")) + 16 * size("item_ids")
    table_bytes, n_ngrams, widths = ngrams.agg(
        F.sum(_ROW_BYTES + octet_length("ngram") + id_bytes),
        count("*"),
        collect_set("width"),
    ).first()
    max_bytes = settings.BROADCAST_BYTES.of(documents.sparkSession)

    tokenized = repartition_if_small(documents.select("doc_id", "text")).select(
        select_evaluated_once(
            document=document_key(col("doc_id"), col("text")), words=_words()
        )
    )
    windows = _explode_windows(
        tokenized.withColumn("width", explode(lit(widths or [window])))
    )
    if (table_bytes or 0) <= max_bytes:
        matches = _match_with_broadcast(windows, ngrams.drop("width"))
    else:
        n_buckets = max(1, min(n_ngrams, max_bytes // _BUCKET_BYTES))
        matches = _match_with_prefilter(windows, ngrams, n_buckets)

    per_document = matches.groupBy("document").agg(
        collect_set("span").alias("spans"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    with_gaps = per_document.withColumn(
        "gaps", complement_spans(col("spans"), array_max("spans.end"))
    )
    hits = materialize(
        with_gaps.select("document", between(col("gaps")).alias("spans"), "item_ids")
    )
    return broadcast_if_small(hits, _ROW_BYTES + 32 * size("spans") + id_bytes)


def _match_with_broadcast(windows: DataFrame, ngrams: DataFrame) -> DataFrame:
    same_hash = xxhash64(_window_words()) == col("hash")
    # An equality predicate would become part of the join key, building the string for every window.
    same_words = array_contains(array("ngram"), array_join(_window_words(), " "))
    return windows.join(broadcast(ngrams), same_hash & same_words).select(
        "document", _window_span(), "item_ids"
    )


def _match_with_prefilter(
    windows: DataFrame, ngrams: DataFrame, n_buckets: int
) -> DataFrame:
    bucket = pmod("hash", n_buckets)
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int((hash >> {shift}) & 63))" for shift in _BIT_SHIFTS
        )
    )
    bloom_filter = ngrams.groupBy(bucket.alias("bucket")).agg(
        bit_or(mask).alias("bits")
    )
    might_contain = (bucket == col("bucket")) & (
        mask.bitwiseAND(bitwise_not("bits")) == 0
    )
    candidates = materialize(
        windows.withColumn("hash", xxhash64(_window_words()))
        .join(broadcast(bloom_filter), might_contain)
        .select(
            "document", _window_span(), array_join(_window_words(), " ").alias("ngram")
        )
    )
    return salted_join(
        candidates, ngrams.select("ngram", "item_ids").hint("merge"), ["ngram"]
    )


def _window_span() -> Column:
    return span(col("start"), col("start") + col("width")).alias("span")
