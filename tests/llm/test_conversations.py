"""Test conversation repair against an exhaustive edit script search. All chat turns are synthetic."""

import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from starsift import settings as limits
from starsift.llm import cli, queries
from starsift.llm.alignment import END, START, Aligner, align
from starsift.llm.conversations import PART_TURNS, repair_conversations
from tests import brute_force as tables
from tests.compare import assert_rows
from tests.llm import repairs

TURNS_SCHEMA = "conv_id string, turn bigint, role string, text string"
CONFLICTING_COLUMNS = "copy fault part entry end position group_size last is_first their_id step edit".split()


def _make_turns(shape: str) -> list[tuple]:
    return [
        (i, role.lower(), f"{i}" + "." * role.islower()) for i, role in enumerate(shape)
    ]


def _edge_case_turns() -> list[tuple]:
    rng, rows = random.Random(3), []
    roles = [
        *["user", "assistant"] * 3,
        "system",
        "superuser",
        "tool",
        "User",
        "",
        None,
    ]
    texts = [
        "",
        " \t\x0b",
        None,
        "\xa0",
        "Yes.",
        "Yes. \n",
        "No",
        "é!",
        "\N{CAMERA}",
        "x" * 99_999,
    ]
    sizes = {
        "hot": 300,
        None: 40,
        "": 11,
        **{f"c{n}": rng.randint(1, 9) for n in range(120)},
    }
    for conv_id, size in sizes.items():
        for i in range(size):
            turn = rng.choice([i] * 12 + [i // 2, 3 * i, -i, None])
            role = rng.choice(roles) if rng.random() < 0.3 else roles[i % 2]
            text = (
                rng.choice(texts)
                if rng.random() < 0.25
                else f"{i}{rng.choice('.?!.,')}"
            )
            rows += [(conv_id, turn, role, text)] * rng.choice([1] * 9 + [2])
    rows += [("copies", 0, "user", "Hi.")] * 30 + [
        ("silent", i, "user", "") for i in range(25)
    ]
    late_turns = enumerate(
        [*[("user", "")] * 15, ("system", "Go."), *[("user", " ")] * 15, ("a", "Ok.")]
    )
    return [*rows, *(("late", i, *turn) for i, turn in late_turns)]


def _brute_force_min_cost_script(shape: str) -> tuple[int, str]:
    insert_options = [(0, "", ""), (3, "I", "u"), (3, "I", "a")]
    choices = [insert_options]
    for role_code in shape:
        penalty = 3 * role_code.isupper()
        retain_options = [
            (penalty, "K", role_code.lower()),
            (3 + penalty, "R", "u"),
            (3 + penalty, "R", "a"),
        ]
        choices += [[(4, "D", ""), *retain_options], insert_options]
    scripts = (zip(*script) for script in product(*choices))
    return min(
        (sum(costs), "".join(edits))
        for costs, edits, roles in scripts
        if re.fullmatch("(s?(ua)+)?", "".join(roles))
    )


@pytest.mark.parametrize(
    ("shape", "cost", "audit"),
    [
        ("", 0, ""),
        ("suaua", 0, "KKKKK"),
        ("s", 4, "D"),
        ("u", 3, "KI"),
        ("U", 4, "D"),
        ("sa", 3, "KIK"),
        ("uua", 3, "KIKK"),
        ("uu", 3, "KR"),
        ("uas", 4, "KKD"),
        ("au", 6, "IKKI"),
        ("uAua", 3, "KKKK"),
    ],
)
def test_align_returns_expected_cost_and_edit_script(shape, cost, audit):
    assert align(shape) == (cost, audit)


def test_align_picks_lexicographically_first_min_cost_script():
    for shape in map(
        "".join, (s for n in range(5) for s in product("suaxSUAX", repeat=n))
    ):
        assert align(shape) == repairs.report(_make_turns(shape))[5:7]
        if len(shape) < 3 or (len(shape) == 3 and shape[1:].islower()):
            assert align(shape) == _brute_force_min_cost_script(shape)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(["ua", "ua", *"suaxSUAX"]), max_size=30),
    st.integers(1, 40),
)
def test_alignment_is_independent_of_block_size(fragments, block_turns):
    shape = "".join(fragments)
    expected = repairs.report(_make_turns(shape))[5:7]
    assert Aligner(block_turns).paths(shape) == {(START, END): expected}


@pytest.mark.parametrize(
    "part_turns", [PART_TURNS.default, 7], ids=["whole", "in_parts"]
)
def test_edge_case_conversations_match_reference(spark, set_limit, part_turns):
    set_limit(PART_TURNS, part_turns)
    set_limit(limits.HOT_KEY_ROWS, 35)
    rows = _edge_case_turns()
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("other"))
    )
    result = repair_conversations(turns_df)
    expected_reports = []
    expected_turns = []
    for conv_id, conv_turns in tables.group_by(rows, lambda row: row[0]).items():
        conv_turns = [
            (turn, role or "", text or "") for _, turn, role, text in conv_turns
        ]
        expected_reports.append((conv_id, *repairs.report(conv_turns)))
        expected_turns += [
            (conv_id, i, *turn)
            for i, turn in enumerate(repairs.find_min_cost_repair(conv_turns)[2])
        ]
    assert_rows(result.report(), expected_reports)
    assert_rows(result.turns(), expected_turns)
    if part_turns == 7:
        conv_partitions = (
            result.long.select("conv_id", spark_partition_id()).distinct().collect()
        )
        assert sum(conv_id == "hot" for conv_id, _ in conv_partitions) > 4


def test_empty_conversation_is_reported_as_valid(spark):
    expected_df = spark.createDataFrame(
        [("gone", 0, "user", "Hi."), (None, 0, "", "")] * 2, TURNS_SCHEMA
    )
    report_df = queries.conversation_repairs(expected_df.limit(0), expected_df)
    assert_rows(
        report_df, [(conv_id, *repairs.report([])) for conv_id in ("gone", None)]
    )
    assert_rows(repair_conversations(expected_df.limit(0)).turns(), [])


def test_cli_writes_valid_conversations(spark, sample_dir, tmp_path):
    cli.main(
        [
            "repair-conversations",
            f"{sample_dir}/conversations.parquet",
            str(tmp_path / "out"),
        ]
    )
    turns = sorted(spark.read.parquet(f"{tmp_path}/out/turns").collect())
    conversations = tables.group_by(turns, lambda row: row.conv_id).values()
    assert (
        len(conversations) == spark.read.parquet(f"{tmp_path}/out/report").count() > 0
    )
    for conv_turns in conversations:
        assert re.fullmatch("s?(ua)+", "".join(row.role[0] for row in conv_turns))
        assert [row.turn for row in conv_turns] == list(range(len(conv_turns)))
