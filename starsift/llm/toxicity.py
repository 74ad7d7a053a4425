"""Score toxicity by matching a weighted lexicon against normalized text with Aho-Corasick (1975).

An entry is a word or phrase; a trailing ``*`` makes it a prefix match. When several entries match
at the same word, only the highest-weighted one counts. Matches inside an exception such as
``trash can`` are ignored. The total weight is normalized by text length and mapped to a score by a
logistic function.

The lexicon is size-checked and broadcast, so scoring is a single scan without a shuffle. Scores
depend only on the text, so null ids, duplicate ids and duplicate rows do not affect them.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, exp, make_valid_utf8, sqrt

from starsift import settings
from starsift.llm.folding import normalize_text
from starsift.operators.skew import repartition_if_small

STEM_WILDCARD = "*"

# Default score at or above which a text is classified as toxic.
TOXICITY_THRESHOLD = 0.7

_PIVOT_WORDS = 100
_MATCH_RESULT_SCHEMA = (
    "n_words bigint, weight double, matches array<struct<entry:string,n:bigint>>"
)
_LEXICON_SCHEMA = "weights map<string,double>, exceptions array<string>, slope double, intercept double"


@dataclass(frozen=True)
class Lexicon:
    """Normalized entries with their weights, normalized exceptions, and logistic coefficients."""

    weights: dict[str, float]
    exceptions: list[str]
    slope: float = 4.0
    intercept: float = -3.0

    @classmethod
    def of(
        cls, weights: Mapping[str, float], exceptions: Iterable[str] = ()
    ) -> "Lexicon":
        """Build a lexicon from raw entries. Two matches of weight 1 make a short text toxic."""
        entries_by_weight = sorted(weights, key=weights.get)
        normalized_weights = {
            _normalize_entry(entry): float(weights[entry])
            for entry in entries_by_weight
        }
        return cls(normalized_weights, sorted(set(map(_normalize_entry, exceptions))))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Lexicon":
        """Load a lexicon written by :meth:`save`."""
        return cls(**spark.read.schema(_LEXICON_SCHEMA).json(path).first().asDict())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the lexicon as one line of JSON."""
        spark.createDataFrame([asdict(self)], _LEXICON_SCHEMA).coalesce(1).write.json(
            path
        )

    @property
    def entries(self) -> dict[str, float | None]:
        """All patterns for a :class:`LexiconMatcher` with their weights. Exceptions map to None."""
        return {**self.weights, **dict.fromkeys(self.exceptions)}

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the entries, raising ValueError if they exceed ``spark.starsift.modelBytes``."""
        n_bytes = sum(len(entry.encode()) + 8 for entry in self.entries)
        if n_bytes > settings.MODEL_BYTES.of(spark):
            raise ValueError(
                f"a lexicon of {n_bytes} bytes exceeds {settings.MODEL_BYTES.key}"
            )
        return spark.sparkContext.broadcast(self.entries)


class LexiconMatcher:
    """An Aho-Corasick automaton over a lexicon's entries and exceptions, for use inside a task."""

    def __init__(self, entries: Mapping[str, float | None]):
        self._automaton = ahocorasick.Automaton()
        for entry, weight in entries.items():
            pattern = (
                f" {entry[:-1]}" if entry.endswith(STEM_WILDCARD) else f" {entry} "
            )
            self._automaton.add_word(pattern, (len(pattern), entry, weight))
        self._automaton.make_automaton()

    def hits(self, normalized: str) -> dict[int, tuple[float, str]]:
        """Map each start offset to its best ``(weight, entry)`` match outside any exception."""
        candidates = []
        for last_index, (pattern_length, entry, weight) in self._matches(
            f" {normalized} "
        ):
            start = last_index + 1 - pattern_length
            word_end = normalized.find(
                " ", start + len(entry.removesuffix(STEM_WILDCARD))
            ) % (len(normalized) + 1)
            candidates.append(
                (start, weight is not None, word_end, weight or 0.0, entry)
            )
        best_matches, exception_end = {}, 0
        for start, is_entry, end, weight, entry in sorted(candidates):
            if not is_entry:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                best_matches[start] = max(
                    (weight, entry), best_matches.get(start, (weight, entry))
                )
        return best_matches

    def _matches(self, padded_text: str) -> Iterable[tuple]:
        return self._automaton.iter(padded_text) if len(self._automaton) else ()


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, total ``weight``, ``matches`` and ``score``.

    ``matches`` holds a count per entry, and the score is between 0 and 1. A null or empty text gets
    the same score as any other text without a match.
    """
    texts = repartition_if_small(documents.select("doc_id", "text"))
    matched = texts.withColumn("found", match_lexicon_entries(texts, lexicon)).select(
        "doc_id", "found.*"
    )
    return matched.withColumn(
        "score", _logistic_score(lexicon, col("weight"), col("n_words"))
    )


def drop_toxic(
    documents: DataFrame, lexicon: Lexicon, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    match_result = match_lexicon_entries(documents, lexicon)
    return documents.filter(
        _logistic_score(lexicon, match_result["weight"], match_result["n_words"])
        < threshold
    )


def length_norm(n_words: Column) -> Column:
    """Return the divisor for a text's weight, which grows with the square root of its length.

    This keeps a single match from flagging a long document, while limiting how much padding can
    dilute a toxic passage.
    """
    return sqrt(1 + n_words / _PIVOT_WORDS)


def match_lexicon_entries(documents: DataFrame, lexicon: Lexicon) -> Column:
    """Return a struct column of ``n_words``, total ``weight`` and ``matches`` for each ``text``."""
    broadcast_entries = lexicon.broadcast(documents.sparkSession)

    def summarize_matches(matcher: LexiconMatcher, normalized: str) -> dict:
        hits = matcher.hits(normalized).values()
        return {
            "n_words": normalized.count(" ") + bool(normalized),
            "weight": sum(weight for weight, _ in hits),
            "matches": sorted(Counter(entry for _, entry in hits).items()),
        }

    @arrow_udf(_MATCH_RESULT_SCHEMA)
    def find_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matches_type = pa.list_(pa.struct({"entry": pa.string(), "n": pa.int64()}))
        result_type = pa.struct(
            {"n_words": pa.int64(), "weight": pa.float64(), "matches": matches_type}
        )
        matcher = LexiconMatcher(broadcast_entries.value)
        for texts in batches:
            yield pa.array(
                [
                    summarize_matches(matcher, normalize_text(text.as_py()))
                    for text in texts
                ],
                result_type,
            )

    return find_matches(make_valid_utf8("text"))


def _logistic_score(lexicon: Lexicon, weight: Column, n_words: Column) -> Column:
    return 1 / (
        1 + exp(-lexicon.intercept - lexicon.slope * weight / length_norm(n_words))
    )


def _normalize_entry(entry: str) -> str:
    if not normalize_text(entry):
        raise ValueError(f"an entry needs a word: {entry!r}")
    return normalize_text(entry) + STEM_WILDCARD * entry.endswith(STEM_WILDCARD)
