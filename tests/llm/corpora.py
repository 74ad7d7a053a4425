"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "blob bundle count counted document end findings fingerprint hash item_ids key key_0 length "
    "row score shard spans start term width words _shard _key_hash"
).split()


def random_text(seed: int, n_words: int) -> str:
    """Generate random words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    words = (rng.choices("ghijklmnopé", k=rng.randint(2, 7)) for _ in range(n_words))
    return " ".join(map("".join, words))


def edge_case_rows() -> Rows:
    """Return null and duplicate IDs, duplicate rows, and blank, repetitive, non-ASCII and long texts."""
    passage = random_text(1, 40)
    return [
        (7, passage),
        (7, passage),
        (7, random_text(2, 30)),
        (None, passage),
        (None, random_text(3, 30)),
        (None, None),
        (-3, None),
        (0, ""),
        (1, " \t\n"),
        (2, "One"),
        (3, "one TWO"),
        (4, "ÉCOLE\xa0ÄRGER \N{CAMERA} 漢字 " * 9),
        (5, "a " * 300),
        (6, "a " * 200 + "b"),
        (8, f"{random_text(4, 20)}\n\n{passage.upper()}  {passage}"),
        (2**40, f"{random_text(5, 30_000)} {passage}"),
    ]


def overlapping_documents(seed: int, n_rows: int = 60) -> Rows:
    """Generate documents from overlapping substrings of a few source texts, in random ID order."""
    rng = random.Random(seed)
    sources = [
        random_text(seed + 1, 150),
        random_text(seed + 2, 150),
        " ".join(rng.choices("ab", k=400)),
    ]

    def sample_substring() -> str:
        source = rng.choice([*sources, random_text(rng.getrandbits(32), 40)])
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(220)]

    ids = rng.sample(range(100, 1_000), n_rows)
    return [
        (doc_id, " ".join(sample_substring() for _ in range(rng.randint(1, 4))))
        for doc_id in ids
    ]


def make_documents_df(
    spark: SparkSession, rows: Rows, id_col: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame from ``rows`` and append every column in ``CONFLICTING_COLUMNS``."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {id_col: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_cols = {name: lit("other") for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(table).withColumns(extra_cols)


def assert_extra_columns_preserved(result_df: DataFrame) -> None:
    """Assert that the extra columns from :func:`make_documents_df` are present and unchanged."""
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert {
        value
        for row in result_df.select(CONFLICTING_COLUMNS).collect()
        for value in row
    } == {"other"}
