"""A small dataset of edge-case rows. All data, including the garbled text, is synthetic.

The data is skewed: one product has a third of the reviews, one review has many exact duplicates,
and one tag appears on most photos. Every nullable column contains at least one null.
"""

import random
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from starsift import settings
from starsift.sources.dumps import DUMP_COLUMNS
from starsift.sources.tables import SCHEMAS, table_path

# With these limits, the larger groups below are treated as hot keys and the smaller ones are not.
LOW_LIMITS = {
    settings.HOT_KEY_ROWS: 12,
    settings.IN_MEMORY_ROWS: 12,
    settings.TILE_ROWS: 12,
}

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "array<float>": pa.list_(pa.float32()),
}

NBSP = "\N{NO-BREAK SPACE}"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
# WIDE_A sorts before CAMERA by code point, but after it by UTF-16 code unit.
WIDE_A = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
CAMERA = "\N{CAMERA}"

KNOWN_WORDS = (
    "great awful album voice drums the a warm dull piano live café музыка".split()
)
RATINGS = [
    *"5554411223",
    None,
    "",
    " 5",
    "2.5",
    "3.9",
    "+4",
    "-1",
    "4.",
    "1e1",
    "NaN",
    "5\t",
    "x",
]
DATES = [
    "2014-01-31",
    "2014-02-10",
    "2012-02-29",
    "2013-02-29",
    "2014-1-5",
    " 2014-01-05",
    None,
]
DELIVERY_DATES = [date(2014, 2, 1), date(2014, 3, 1), date(2014, 4, 1)]
EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "...",
    " . ",
    "A. b.. .",
    f"{IDEOGRAPHIC_SPACE}Great album.{NBSP}Warm voice.\x1f",
    "GREAT ALBUM. warm VOICE",
    "up down",
    "Up. Down.",
    "zzz qqq. xxx",
    "cafe\N{COMBINING ACUTE ACCENT}. Café. МУЗЫКА 42",
    'Line one.\nLine "two" of the album\\.\r\nThe\tend',
    f"{CAMERA} live. {WIDE_A} live",
    "\N{ZERO WIDTH SPACE}dull.piano",
    ". ".join(
        f"{first} {second}" for first in KNOWN_WORDS[:5] for second in KNOWN_WORDS[:6]
    ),
]
INDEX_LINES = [
    *["sea\tbob=1, ann=2, ann=3,"] * 2,
    f' Sea{NBSP}\t a=b=007, x,y=999999999999, "q" r =1,{IDEOGRAPHIC_SPACE}',
    "sun\tcy=4, =1, dee=0, dee=-1, dee=1.0, dee= 1, dee=1000000000000, 5, dee=2",
    "",
    "sky",
    "\tann=1,",
    "sky\tann=1,\tmore",
]


def build() -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(7)
    np_rng = np.random.default_rng(7)
    reviews = _reviews(rng)
    texts = [*EDGE_CASE_BODIES, *(_random_review_body(rng) for _ in range(10))]
    return {
        "reviews": reviews,
        "review_lines": _make_review_lines(reviews),
        "review_vectors": _make_review_vectors(reviews, np_rng),
        "photo_lines": _make_photo_lines(rng),
        "tag_index_lines": [
            (i, "index.txt", line) for i, line in enumerate(INDEX_LINES)
        ],
        "text_pairs": [(i, rng.choice(texts), rng.choice(texts)) for i in range(80)],
        "encoder_weights": _make_encoder_weights(np_rng),
    }


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the tables to ``data_dir`` as Parquet and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(to_arrow(name, rows), table_path(str(data_dir), name))
    return str(data_dir)


def to_arrow(name: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table with the schema of table ``name``."""
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def _random_review_body(rng: random.Random) -> str:
    def random_sentence() -> str:
        return " ".join(
            rng.choices([*KNOWN_WORDS, "Great", "zzz"], k=rng.randint(1, 4))
        )

    return ". ".join(random_sentence() for _ in range(rng.randint(1, 4))) + rng.choice(
        [".", ""]
    )


def _reviews(rng: random.Random) -> list[tuple]:
    products = ["HOT"] * 5 + [
        "P1",
        "P1",
        "P2",
        "p2",
        "P2 ",
        "7",
        "",
        WIDE_A,
        CAMERA,
        None,
    ]
    customers = ["7", "7", "7", "07", "10", "9", "", None]
    rows = []
    for i in range(170):
        rows.append(
            (
                rng.choice([f"R{i}"] * 8 + [f"R{i // 2}", None]),
                rng.choice([rng.choice(customers), f"{100 + rng.randrange(50)}"]),
                rng.choice(products) if i % 6 else f"RARE{rng.randrange(18)}",
                rng.choice(RATINGS[:10] if i % 4 else RATINGS),
                rng.choice(["0", "12", None]),
                rng.choice(["Y", "N", None]),
                (
                    EDGE_CASE_BODIES[i // 4 % len(EDGE_CASE_BODIES)]
                    if i % 4 == 1
                    else _random_review_body(rng)
                ),
                rng.choice(DATES),
                rng.choice(DELIVERY_DATES),
            )
        )
    duplicate_row = (
        "COPY",
        "7",
        "HOT",
        "5",
        "0",
        "Y",
        "Great album. Warm.",
        "2014-01-31",
        DELIVERY_DATES[0],
    )
    # The latest delivery adds a row to this class, but that row has no embedding.
    no_new_vector_rows = [
        ("Q1", "9", "QUIET", "5", None, None, "Warm piano.", None, DELIVERY_DATES[0]),
        ("Q2", "9", "QUIET", "5", None, None, "zzz", None, DELIVERY_DATES[-1]),
    ]
    return [
        *rows,
        *[duplicate_row] * 20,
        *no_new_vector_rows,
        (*[None] * 8, DELIVERY_DATES[0]),
    ]


def _make_review_lines(reviews: list[tuple]) -> list[tuple]:
    header = "\t".join(DUMP_COLUMNS)
    data_lines = ["\t".join(field or "" for field in row[:8]) for row in reviews[:-1]]
    prefix = "RX\t7\tHOT\t5\t3\tY\t"
    edge_case_lines = [
        "",
        "R9\t7\tP1",
        f"{prefix}Too. Long\t2014-01-01\textra",
        f"{prefix}Too. Long\t2014-01-01\t",
        f'{prefix}"Tab\tinside. Closed"\t2014-01-01',
        f'{prefix}"Never closed. At all\t2014-01-01\tmore',
        f'{prefix}"Side two" is. Better\t2014-01-01',
        f'{prefix}"Side\ttwo" is. Better\t2014-01-01',
        f'{prefix}A 12" single. "Fine"\t2014-01-01',
        f'{prefix}""\t2014-01-01',
        "#R1\t99999999999999999999\t P1 \t5\t\t\t",
        header,
        f"{header}\t",
        "\t".join(DUMP_COLUMNS[:5]),
        "\t".join(reversed(DUMP_COLUMNS)),
    ]
    lines = [
        header,
        *(line for line in data_lines if "\n" not in line),
        *edge_case_lines,
    ]
    return [(i, f"dump_{i // 100}.tsv", line) for i, line in enumerate(lines)]


def _make_review_vectors(
    reviews: list[tuple], np_rng: np.random.Generator
) -> list[tuple]:
    topics = np_rng.standard_normal((6, 512))
    vectors_by_body: dict[str | None, np.ndarray] = {}
    rows = []
    for i, (review_id, _, product_id, rating, _, _, body, _, _) in enumerate(reviews):
        vector = vectors_by_body.setdefault(
            body, topics[i % 6] + np_rng.standard_normal(512)
        )
        rows.append((review_id, product_id, rating, list(vector * 2.0 ** (i % 3))))
    ones = [1.0] * 511
    invalid_vectors = [None, [], ones, [*ones, 1.0, 1.0], [0.0] * 512]
    invalid_vectors += [[*ones, value] for value in (float("nan"), float("inf"), None)]
    rows += [
        ("BAD", product, "5", vector)
        for vector in invalid_vectors
        for product in ("HOT", "BROKEN")
    ]
    rows += [("GONE", "OPPOSED", "1", list(sign * topics[0])) for sign in (1, -1)]
    return [
        (int(vector_id), *row)
        for vector_id, row in zip(np_rng.permutation(len(rows)), rows)
    ]


def _make_photo_lines(rng: random.Random) -> list[tuple]:
    tags = [
        "sun",
        "Sun",
        "sky",
        "a=1,",
        '"q"',
        WIDE_A,
        CAMERA,
        *(f"t{i}" for i in range(25)),
    ]
    owners = ["ann"] * 40 + [
        f" bob{NBSP}",
        "bob",
        "",
        " ",
        WIDE_A,
        CAMERA,
        "o1 x",
        "o1=",
    ]
    timestamps = ["2008-05-01 10:00:00"] * 6 + [
        "2009-12-31 23:59:59",
        "0001-01-01 00:00:00",
    ]
    timestamps += [
        "",
        "2009-02-30 10:15:00",
        "2008-07",
        "2008-05-01 24:00:00",
        "0000-00-00 00:00:00",
    ]
    lines = []
    for i in range(230):
        photo_tags = ["sea"] * (i % 5 > 0) + rng.choices(tags, k=rng.randint(0, 4))
        fields = [
            str(5_000_000_000 + i // 2),
            f"o{i}" if i % 3 else rng.choice(owners),
            rng.choice([" ", "  ", NBSP, "\x1f"]).join(photo_tags),
            rng.choice(timestamps),
            rng.choice(["p1", "p1", " p1", "p2", "", " "]),
            "16",
        ]
        lines.append("\t".join(fields))
    time_and_place = "2008-05-01 10:00:00\tp1"
    tag_chain_lines = [
        f"9\tcy\tlink{i} link{i + 1}\t{time_and_place}\t0" for i in range(30)
    ] * 2
    long_tag_list = " ".join(f"m{i}" for i in range(30))
    many_tag_lines = [
        f"8\tcy\t{long_tag_list} {tag}\t{time_and_place}\t0"
        for tag in ("once", "only", "sea", "sea")
    ]
    edge_case_lines = [
        "",
        f" {IDEOGRAPHIC_SPACE}\t",
        f"\tbob\tsea\t{time_and_place}\t0",
        f"4\tbob\tsea\t{time_and_place}\t",
        f"5\tbob\tsea\t{time_and_place}\t0\textra",
        f"\t6\tcy\tsun\t{time_and_place}\t0\t{NBSP}",
        f"7\t\tsea\t{time_and_place}\t0",
        f"7\tcy\t{NBSP}\t{time_and_place}\t0",
    ]
    lines += [
        *tag_chain_lines,
        *many_tag_lines,
        *edge_case_lines,
        *[f"1\tann\tsea sun sea\t{time_and_place}\t1"] * 20,
    ]
    rng.shuffle(lines)
    return [
        (i, f"photos_{i % 3}.txt", DELIVERY_DATES[i % 3], line)
        for i, line in enumerate(lines)
    ]


def _make_encoder_weights(np_rng: np.random.Generator) -> list[tuple]:
    weights = {word: np_rng.standard_normal(512) + 0.5 for word in [*KNOWN_WORDS, "up"]}
    weights["down"] = -weights["up"]
    return [(word, list(vector)) for word, vector in weights.items()]
