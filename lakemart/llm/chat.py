"""Format conversations as training text: apply a minimum-cost repair to the roles, then render a chat template.

Long conversations are never collected into a single row. They are split into parts, and each part is summarised as a
cost matrix over the states of :mod:`lakemart.llm.turn_repair`. The matrices determine the state of the globally optimal
repair at each part boundary, so each part can then be repaired and rendered independently.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.columns import sanitized_text, with_struct_fields
from lakemart.llm.turn_repair import (
    ASSISTANT,
    ROLES,
    START,
    Automaton,
    EditCosts,
    chained,
    find_closing_roles,
)
from lakemart.llm.workers import batch_udf
from lakemart.operators.joins import join_summary, join_lookup
from lakemart.operators.ordered import order_within_keys, row_number_in_key
from lakemart.sources.workspace import materialize

MAX_TURNS_PER_PART = 1_000
# Maps alternative role names found in datasets to the canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
    "developer": "system",
}

_TURN_ORDER = ("is_unnumbered", "turn", "role", "text")
_COST_MATRIX_TYPE = pa.list_(pa.list_(pa.float64()))
_RENDERED_SPARK_TYPE = (
    "text string, roles array<string>, assistant_spans array<array<bigint>>, n_turns bigint, "
    "n_merged bigint, n_relabelled bigint, n_inserted bigint, cost double"
)
_RENDERED_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "roles": pa.list_(pa.string()),
        "assistant_spans": pa.list_(pa.list_(pa.int64())),
        **dict.fromkeys(
            ["n_turns", "n_merged", "n_relabelled", "n_inserted"], pa.int64()
        ),
        "cost": pa.float64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """The message prefix and suffix, and the separator between merged turns. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    ending: str = "<|im_end|>\n"
    separator: str = "\n\n"
    # An (old, new) replacement applied to turn text so it cannot be mistaken for the special tokens above.
    escape: tuple[str, str] = ("<|im_", "< |im_")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    edit_costs: EditCosts = EditCosts(),
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Repair and render conversations from ``(conv_id, turn, role, text)`` rows. Other columns are ignored.

    Returns one row per ``conv_id`` and zero-based ``part`` of at most ``part_turns`` turns. Concatenating the parts
    in order gives the full conversation. Each row has the rendered ``text``, the ``roles`` of the messages that start
    in it, the character ranges to train on (``assistant_spans``), turn and edit counts, and the total edit ``cost``.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Exact duplicate rows are dropped.
    Null text is treated as empty, and text is never truncated. Roles are trimmed and case-insensitive; a null or
    unknown role is replaced with the best fit. Rows with a null ``conv_id`` form a single conversation.
    """
    if part_turns < 2:
        raise ValueError("a part must hold at least two turns")
    automaton = Automaton(edit_costs)
    df = turns.select(
        F.struct("conv_id").alias("key"),
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        _normalize_role().alias("role"),
        sanitized_text().alias("text"),
    )
    long_chats = materialize(
        df.groupBy("key").count().where(F.col("count") > part_turns), "long_chats"
    )
    if long_chats.isEmpty():
        parts = _collect_conversations(df)
    else:
        joined = join_lookup(df, long_chats, ["key"])
        split_parts = _split_conversations(
            joined.where(F.col("count").isNotNull()).drop("count"),
            automaton,
            part_turns,
        )
        parts = _collect_conversations(
            joined.where(F.col("count").isNull())
        ).unionByName(split_parts)
    render = partial(
        _render, automaton=automaton, template=template, insert_price=edit_costs.insert
    )
    rendered = _row_udf(turns, render, _RENDERED_ARROW_TYPE, _RENDERED_SPARK_TYPE)(
        "turns.role", "turns.text", "entry", "exit"
    )
    return with_struct_fields(parts, rendered).select(
        "key.conv_id", "part", *_RENDERED_ARROW_TYPE.names
    )


def _normalize_role() -> Column:
    role_map = {role: role for role in ROLES if role} | ROLE_ALIASES
    return F.try_element_at(
        F.create_map(*map(F.lit, sum(role_map.items(), ()))), F.lower(F.trim("role"))
    )


def _row_udf(df: DataFrame, func, arrow_type: pa.DataType, spark_type: str):
    def apply_per_row(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), arrow_type
        )

    return batch_udf(df.sparkSession, apply_per_row, spark_type)


def _with_default_boundary_states(parts: DataFrame) -> DataFrame:
    return parts.withColumns({"entry": F.lit(START), "exit": F.lit(None).cast("int")})


def _collect_conversations(turns: DataFrame) -> DataFrame:
    parts = turns.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct(*_TURN_ORDER))).alias("turns")
    )
    return _with_default_boundary_states(
        parts.withColumn("part", F.lit(0).cast("long"))
    )


def _split_conversations(
    turns: DataFrame, automaton: Automaton, part_turns: int
) -> DataFrame:
    numbered = (
        order_within_keys(turns, ["key"], _TURN_ORDER, distinct=True)
        .scan(position=row_number_in_key())
        .rows()
    )
    parts = numbered.groupBy(
        "key", F.expr(f"(position - 1) DIV {part_turns}").alias("part")
    )
    parts = materialize(
        parts.agg(F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns")),
        "parts",
    )
    costs_udf = _row_udf(
        turns, automaton.costs, _COST_MATRIX_TYPE, "array<array<double>>"
    )
    part_costs = materialize(
        parts.select("key", "part", costs_udf("turns.role").alias("costs")), "costs"
    )
    return join_summary(
        parts,
        _resolve_boundary_states(part_costs, automaton, part_turns),
        ["key", "part"],
    )


def _resolve_boundary_states(
    parts: DataFrame, automaton: Automaton, fan_in: int
) -> DataFrame:
    """Compute each part's ``entry`` and ``exit`` states by tree-reducing the cost matrices of each conversation."""
    groups = parts.groupBy("key", F.expr(f"part DIV {fan_in}").alias("run"))
    groups = groups.agg(
        F.sort_array(F.collect_list(F.struct("part", "costs")))["costs"]
    ).toDF("key", "part", "steps")
    if groups.where("part > 0").isEmpty():
        groups = _with_default_boundary_states(groups)
    else:
        costs_udf = _row_udf(parts, chained, _COST_MATRIX_TYPE, "array<array<double>>")
        group_costs = materialize(
            groups.select("key", "part", costs_udf("steps").alias("costs")), "costs"
        )
        groups = join_summary(
            groups,
            _resolve_boundary_states(group_costs, automaton, fan_in),
            ["key", "part"],
        )

    def find_boundary_states(
        cost_matrices, entry: int, exit: int | None
    ) -> list[int | None]:
        return [*automaton.states(cost_matrices, entry, exit)[:-1], exit]

    states = _row_udf(parts, find_boundary_states, pa.list_(pa.int32()), "array<int>")(
        "steps", "entry", "exit"
    )
    exploded = groups.withColumn("states", states).withColumn(
        "n", F.explode(F.sequence(F.lit(0), F.size("steps") - 1))
    )
    return exploded.selectExpr(
        "key",
        f"part * {fan_in} + n AS part",
        "states[n] AS entry",
        "states[n + 1] AS exit",
    )


def _render(
    roles: list[str | None],
    texts: list[str],
    entry: int,
    exit: int | None,
    automaton: Automaton,
    template: ChatTemplate,
    insert_price: float,
) -> dict:
    repaired = automaton.repair(roles, entry, exit)
    fragments = []
    message_roles = []

    def start_messages(states: tuple[int, ...]) -> None:
        for state in states:
            ending = template.ending if message_roles or entry != START else ""
            fragments.append(
                (ending + template.opening.format(role=ROLES[state]), None)
            )
            message_roles.append(ROLES[state])

    for (state, edit), text in zip(repaired, texts):
        if edit.merged:
            fragments.append((template.separator, None))
        else:
            start_messages((*edit.inserted, state))
        fragments.append((text.replace(*template.escape), state))
    closing_roles = find_closing_roles(repaired[-1][0]) if exit is None else ()
    start_messages(closing_roles)
    fragments.append((template.ending if exit is None else "", None))

    spans, offset = [], 0
    for text, state in fragments:
        if text and state == ASSISTANT:
            spans.append([offset, offset + len(text)])
        offset += len(text)
    edits = [edit for _, edit in repaired]
    return {
        "text": "".join(text for text, _ in fragments),
        "roles": message_roles,
        "assistant_spans": spans,
        "n_turns": len(edits),
        "n_merged": sum(edit.merged for edit in edits),
        "n_relabelled": sum(edit.relabelled for edit in edits),
        "n_inserted": sum(len(edit.inserted) for edit in edits) + len(closing_roles),
        "cost": sum(edit.cost for edit in edits) + insert_price * len(closing_roles),
    }
