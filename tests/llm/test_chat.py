"""Tests for chat role repair, checked against a brute-force search. The chat turns are synthetic."""

import itertools
import math
import random
import re

import pytest

from lakemart.llm import queries
from lakemart.llm.chat import ChatTemplate, format_chats
from lakemart.llm.tables import SCHEMAS, load
from lakemart.llm.turn_repair import EditCosts
from tests.llm.corpus import with_conflicting_columns
from tests.support import LARGE_DATA_CONF, frame, collect_sorted_rows, settings

ROLES = ["system", "user", "assistant"]
COMPACT_TEMPLATE = ChatTemplate(
    opening="[{role}]", ending=";", separator="+", escape=(";", ",")
)
# Number of empty messages that must be inserted to make each role transition valid.
ROLE_TRANSITION_COSTS = {
    (None, "assistant"): 1,
    ("system", "assistant"): 1,
    ("user", "system"): math.inf,
}
ROLE_TRANSITION_COSTS |= {
    ("assistant", "system"): math.inf,
    ("system", None): 2,
    ("user", None): 1,
}


def brute_force_min_cost(input_roles: tuple, costs: EditCosts) -> float:
    def total_cost(roles: tuple) -> float:
        relabel_cost = sum(
            costs.relabel if old else costs.assign
            for old, new in zip(input_roles, roles)
            if old != new
        )
        transitions = list(zip((None, *roles), (*roles, None)))
        repeat_costs = (
            min(costs.merge, math.inf if a == "system" else costs.insert)
            for a, b in transitions
            if a == b
        )
        return (
            relabel_cost
            + sum(repeat_costs)
            + costs.insert
            * sum(
                ROLE_TRANSITION_COSTS.get(transition, 0) for transition in transitions
            )
        )

    return min(map(total_cost, itertools.product(ROLES, repeat=len(input_roles))))


def make_conversations_df(spark, rows):
    return frame(spark, SCHEMAS["conversations"], rows)


def is_valid_role_sequence(roles: list[str]) -> bool:
    return bool(re.fullmatch("s?(ua)+", "".join(role[0] for role in roles)))


@pytest.mark.parametrize(
    "prices", [EditCosts(), EditCosts(merge=5, insert=1.5, relabel=1)]
)
def test_repairs_all_short_conversations_at_minimum_cost(spark, prices):
    role_sequences = [
        roles
        for length in range(1, 6)
        for roles in itertools.product([*ROLES, None], repeat=length)
    ]
    rows = [
        (n, turn, role, str(turn))
        for n, roles in enumerate(role_sequences)
        for turn, role in enumerate(roles)
    ]
    for row in format_chats(
        make_conversations_df(spark, rows), COMPACT_TEMPLATE, prices
    ).collect():
        input_roles = role_sequences[row.conv_id]
        assert is_valid_role_sequence(row.roles) and row.cost == brute_force_min_cost(
            input_roles, prices
        )
        assert re.findall(r"\d", row.text) == list("01234")[: len(input_roles)]
        assert len(row.roles) == row.n_turns - row.n_merged + row.n_inserted


def test_renders_each_edit_type(spark):
    role_sequences = [
        ["user", "user", "assistant"],
        ["assistant"],
        ["user", "system"],
        [" Human", "tool"],
    ]
    rows = [
        (n, turn, role, "abc"[turn] + ";")
        for n, roles in enumerate(role_sequences)
        for turn, role in enumerate(roles)
    ]
    assert collect_sorted_rows(
        format_chats(make_conversations_df(spark, rows), COMPACT_TEMPLATE),
        "conv_id",
        "text",
        "assistant_spans",
    ) == [
        (0, "[user]a,+b,;[assistant]c,;", [[23, 25]]),
        (1, "[user];[assistant]a,;", [[18, 20]]),
        (2, "[user]a,;[assistant]b,;", [[20, 22]]),
        (3, "[user]a,;[assistant]b,;", [[20, 22]]),
    ]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "x" * 200_000
    rows = [
        (1, None, None, None),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (None, 5, "user", long_text),
    ]
    assert collect_sorted_rows(
        format_chats(
            with_conflicting_columns(make_conversations_df(spark, rows)),
            COMPACT_TEMPLATE,
        ),
        "conv_id",
        "text",
    ) == [
        (None, f"[user]{long_text};[assistant];"),
        (1, "[user]a+b;[assistant];"),
    ]
    assert format_chats(make_conversations_df(spark, [])).isEmpty()


def test_splitting_long_conversations_preserves_repair_cost(spark):
    rng = random.Random(0)
    turn_counts = {None: 150, 1: 17, 2: 4, 3: 1}
    rows = [
        (n, turn, rng.choice([*ROLES, None]), str(turn))
        for n, n_turns in turn_counts.items()
        for turn in range(n_turns)
    ]
    unsplit_by_id = {
        row.conv_id: row
        for row in format_chats(
            make_conversations_df(spark, rows), COMPACT_TEMPLATE
        ).collect()
    }
    with settings(spark, LARGE_DATA_CONF):
        split_rows = (
            format_chats(
                make_conversations_df(spark, rows + rows[:9]),
                COMPACT_TEMPLATE,
                part_turns=4,
            )
            .orderBy("part")
            .collect()
        )
    for conv_id, n_turns in turn_counts.items():
        parts = [row for row in split_rows if row.conv_id == conv_id]
        text = "".join(part.text for part in parts)
        assert [part.part for part in parts] == list(range(math.ceil(n_turns / 4)))
        assert sum(part.cost for part in parts) == unsplit_by_id[conv_id].cost
        assert re.fullmatch(r"(\[\w+\][\d+]*;)+", text) and is_valid_role_sequence(
            re.findall(r"\[(\w+)\]", text)
        )
        assert re.findall(r"\d+", text) == list(map(str, range(n_turns)))


def test_sample_conversations_have_valid_roles_and_assistant_spans(
    spark, sample_tables
):
    input_rows = collect_sorted_rows(load(spark, sample_tables, "conversations"))
    chats = queries.formatted_chats(spark, sample_tables).orderBy("conv_id").collect()
    assert all(
        is_valid_role_sequence(chat.roles)
        and chat.text.count("<|im_end|>") == len(chat.roles)
        for chat in chats
    )
    assistant_texts = [
        chat.text[start:end] for chat in chats for start, end in chat.assistant_spans
    ]
    assert assistant_texts == [
        text for _, _, role, text in input_rows if role == "assistant"
    ]
