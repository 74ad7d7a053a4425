"""I-Match fingerprints with lexicon randomization, using only built-in Spark functions.

I-Match (Chowdhury et al., 2002) hashes the sorted distinct terms that a text shares with a lexicon
of mid-range inverse document frequency (IDF). The hash is insensitive to word order, repetition,
stop words and typos, but changes if a single lexicon term is added. Each text is therefore also
hashed against random subsets of the lexicon (Kolcz et al., 2004), so an edit changes only some of
its signatures. Subset sizes decrease geometrically, so that both short and long texts have subsets
containing only a few of their terms.

Terms are lowercased runs of letters and digits, identified by their 64-bit hash.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    floor,
    get,
    lit,
    log,
    log2,
    lower,
    lpad,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    when,
    xxhash64,
    zip_with,
)

from starsift.llm.columns import select_evaluated_once, coalesce_to_empty
from starsift.operators.skew import fits_broadcast, salted_join, repartition_if_small
from starsift.sources.scratch import materialize

# Default IDF range: terms that occur in 0.01% to 10% of the documents.
MIN_IDF = math.log(10)
MAX_IDF = math.log(10_000)

# The largest subset has 2 ** _HALVINGS times as many terms as the smallest.
_HALVINGS = 8
_SUBSET_SHIFT = 52
_TERM_BYTES = 48
_SEPARATOR = "-"


def build_idf_lexicon(
    documents: DataFrame, min_idf: float = MIN_IDF, max_idf: float = MAX_IDF
) -> DataFrame:
    """Materialize each ``term`` whose ``idf``, ln(rows / rows containing it), is within range.

    Regardless of corpus size, the lexicon has at most e ** max_idf times the mean number of terms
    per text. Terms that occur in only one row are always treated as typos and excluded.
    """
    occurrences = repartition_if_small(documents.select("text")).select(
        explode(_extract_distinct_terms()).alias("word")
    )
    idf = log(lit(documents.count()) / count("*"))
    terms = occurrences.groupBy(xxhash64("word").alias("term")).agg(
        when(count("*") > 1, idf).alias("idf")
    )
    return materialize(terms.filter(col("idf").between(min_idf, max_idf)))


def compute_fingerprints(
    texts: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    n_subsets: int = 128,
) -> DataFrame:
    """Return the ``keys`` and ``fingerprint`` of each ``text``, deduplicated by keys and text.

    A fingerprint is the signature over the full lexicon, followed by a shorter signature for each
    subset that contains any of the text's terms. A text without lexicon terms, such as a null or
    empty one, falls back to its text hash and matches only exact duplicates. Keys may be null.
    Input that is already partitioned by a subset of the keys is not shuffled.
    """
    if not 0 < n_subsets < 1 << (63 - _SUBSET_SHIFT):
        raise ValueError("there must be between 1 and 2,047 subsets")
    key_aliases = [f"key_{index}" for index in range(len(keys))]
    occurrences = (
        texts.select(
            *(texts[key].alias(name) for key, name in zip(keys, key_aliases)),
            select_evaluated_once(
                text_hash=xxhash64(coalesce_to_empty("text")),
                words=_extract_distinct_terms(),
            ),
        )
        .select(
            *key_aliases, "text_hash", posexplode_outer("words").alias("place", "word")
        )
        .withColumn("term", xxhash64("word"))
    )
    term_codes = lexicon.select("term", _encode_term(n_subsets).alias("code"))
    if fits_broadcast(lexicon, _TERM_BYTES):
        occurrences = occurrences.join(broadcast(term_codes), "term", "left")
    else:
        occurrences = salted_join(
            occurrences, term_codes.hint("merge"), ["term"], "left"
        )
    term_sets = (
        occurrences.filter(col("code").isNotNull() | (coalesce("place", lit(0)) == 0))
        .groupBy(*key_aliases, "text_hash")
        .agg(sort_array(collect_set("code")).alias("codes"))
        .withColumn("borders", _subset_boundaries(col("codes")))
    )
    return term_sets.select(*key_aliases, _compute_signatures()).toDF(
        *keys, "fingerprint"
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Dice coefficient of two fingerprints' signature sets, from 0 to 1."""
    left = split(left, _SEPARATOR)
    right = split(right, _SEPARATOR)
    n_shared = size(array_intersect(left, right))
    return 2 * n_shared / (n_shared + size(array_union(left, right)))


def _extract_distinct_terms() -> Column:
    lowered = lower(coalesce_to_empty("text"))
    return array_distinct(regexp_extract_all(lowered, lit(r"[\p{L}\p{N}]+"), 0))


def _encode_term(n_subsets: int) -> Column:
    """Encode a term hash with its subset id in the high bits, so that sorting groups by subset."""
    uniform = shiftrightunsigned(xxhash64("term"), 11) / 2.0**53
    skewed = -log2(1 - uniform * (1 - 2.0**-_HALVINGS)) / _HALVINGS
    subset_bits = shiftleft(floor(skewed * n_subsets), _SUBSET_SHIFT)
    return subset_bits.bitwiseOR(shiftrightunsigned("term", 64 - _SUBSET_SHIFT))


def _subset_boundaries(codes: Column) -> Column:
    def subset_at(index: Column) -> Column:
        return shiftright(get(codes, index), _SUBSET_SHIFT)

    indexes = sequence(lit(0), size(codes))
    return F.filter(
        indexes, lambda index: ~subset_at(index).eqNullSafe(subset_at(index - 1))
    )


def _compute_signatures() -> Column:
    def to_hex(hash_value: Column, digits: int) -> Column:
        return lpad(F.hex(shiftrightunsigned(hash_value, 64 - 4 * digits)), digits, "0")

    def hash_subset(start: Column, end: Column) -> Column:
        return to_hex(xxhash64(F.slice("codes", start + 1, end - start)), 8)

    n_subsets = size("borders") - 1
    signatures = zip_with(
        F.slice("borders", 1, n_subsets), F.slice("borders", 2, n_subsets), hash_subset
    )
    fingerprint = concat_ws(_SEPARATOR, to_hex(xxhash64("codes"), 16), signatures)
    return when(n_subsets > 0, fingerprint).otherwise(to_hex(col("text_hash"), 16))
