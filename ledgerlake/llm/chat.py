"""Chat formatting: repair role sequences at minimum cost (``role_repair``) and render conversations for training.

A conversation too large for one row is split into parts. Each part's cost is computed for every pair of entry and
exit states, the minimum-cost path determines the boundary states, and the parts are then repaired in parallel.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.role_repair import (
    ROLE_ALIASES,
    ASSISTANT,
    ROLE_NAMES,
    START,
    RepairCosts,
    find_boundary_states,
    find_min_cost_steps,
    get_closing_turns,
    compute_transition_costs,
)
from ledgerlake.llm.spans import SPANS_SCHEMA, merge_spans
from ledgerlake.llm.tasks import apply_row_udf, store_and_free, with_struct_fields
from ledgerlake.operators.joins import LookupTable
from ledgerlake.operators.ordered import OrderedGroups, sum_before

_TURN_SORT_COLUMNS = ("unnumbered", "turn", "claimed", "digest")
_TURN_BYTES = 256
_RENDERED_SCHEMA = (
    f"text string, roles array<string>, assistant_spans {SPANS_SCHEMA}, "
    "n_merged bigint, n_relabelled bigint, n_inserted bigint, repair_cost double"
)


@dataclass(frozen=True)
class ChatTemplate:
    """The message prefix and suffix, and the separator between merged turns. Defaults to ChatML.

    Any ``markers`` in a turn's text are escaped with a space, so the text cannot inject a separate message.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    part_bytes: int = 8 << 20,
) -> DataFrame:
    """Repair and render ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), as one row per ``conv_id`` and ``part``.

    Each row also has ``text``, the ``roles`` of the messages that start in it, ``assistant_spans`` (code point
    ranges to train on, excluding inserted turns), a count per edit type, and ``repair_cost``. Conversations up to
    about ``part_bytes`` have only part 0. For longer ones, concatenating the parts in order gives the full text.

    Null text is treated as empty, null or unknown roles are inferred, and null ids form one conversation. Null turn
    numbers sort last; ties are broken by role (unknown, system, user, assistant) and then by a hash of the text. Rows
    are deduplicated. Text is never dropped or truncated. Other columns are ignored, and empty input returns no rows.
    """
    role_map = F.create_map(
        *(F.lit(value) for alias in ROLE_ALIASES.items() for value in alias)
    )
    text = F.ifnull("text", F.lit(""))
    turns = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.try_element_at(role_map, F.lower(F.trim("role"))).alias("claimed"),
        F.xxhash64(text).alias("digest"),
        text.alias("text"),
    )
    turn_size = F.octet_length("text") + _TURN_BYTES
    conversation_sizes = turns.groupBy("conversation").agg(
        F.sum(turn_size).alias("size")
    )
    oversized_keys = LookupTable.of(
        conversation_sizes.where(F.col("size") > part_bytes).select("conversation")
    )

    parts = (
        oversized_keys.join_to(turns, "conversation", "left_anti")
        .groupBy("conversation")
        .agg(_collect_sorted_turns())
    )
    parts = parts.withColumns(
        {"part": F.lit(0), "entry": F.lit(START), "leave": F.lit(None).cast("int")}
    )
    if not oversized_keys.rows.isEmpty():
        turns_to_split = oversized_keys.join_to(
            turns, "conversation", "left_semi"
        ).distinct()
        with_offsets = (
            OrderedGroups.of(turns_to_split, ["conversation"], _TURN_SORT_COLUMNS)
            .scan(before=sum_before(turn_size))
            .rows
        )
        split_parts = with_offsets.groupBy(
            "conversation", F.floor(F.col("before") / part_bytes).alias("slot")
        ).agg(_collect_sorted_turns())
        parts = parts.unionByName(
            _with_boundary_states(store_and_free(split_parts, "chat-parts"), costs)
        )

    render = partial(_render_part, template=template, costs=costs)
    rendered = with_struct_fields(
        parts,
        apply_row_udf(
            render, _RENDERED_SCHEMA, "turns.claimed", "turns.text", "entry", "leave"
        ),
    )
    return rendered.select(
        "conversation.conv_id",
        *rendered.drop("conversation", "turns", "entry", "leave").columns,
    )


def _collect_sorted_turns() -> Column:
    return F.sort_array(F.collect_set(F.struct(*_TURN_SORT_COLUMNS, "text"))).alias(
        "turns"
    )


def _with_boundary_states(parts: DataFrame, costs: RepairCosts) -> DataFrame:
    cost_matrix = apply_row_udf(
        partial(_compute_part_costs, costs=costs),
        "costs array<array<double>>",
        "turns.claimed",
    )["costs"]
    part_costs = parts.select(
        "conversation", F.struct("slot", cost_matrix.alias("costs")).alias("link")
    )
    part_costs = part_costs.groupBy("conversation").agg(
        F.sort_array(F.collect_list("link")).alias("chain")
    )
    schema = "parts array<struct<slot: bigint, part: int, entry: int, leave: int>>"
    boundary_states = apply_row_udf(
        partial(_plan_boundary_states, costs=costs), schema, "chain.slot", "chain.costs"
    )["parts"]
    return parts.join(
        part_costs.select("conversation", F.inline(boundary_states)),
        ["conversation", "slot"],
    ).drop("slot")


def _compute_part_costs(claimed: list[int | None], costs: RepairCosts) -> tuple:
    return (compute_transition_costs(claimed, costs),)


def _plan_boundary_states(
    slots: list[int], crossings: list, costs: RepairCosts
) -> tuple:
    states = [*find_boundary_states(crossings, costs)[:-1], None]
    return (
        [
            (slot, part, *state_pair)
            for part, (slot, state_pair) in enumerate(zip(slots, pairwise(states)))
        ],
    )


def _render_part(
    claimed: list[int | None],
    texts: list[str],
    entry: int,
    leave: int | None,
    template: ChatTemplate,
    costs: RepairCosts,
) -> tuple:
    """Repair and render one part. Its last message is left open unless this is the final part (``leave`` is None)."""
    fragments, roles, spans, length = [], [], [], 0
    current_role, is_assistant_text = entry, entry == ASSISTANT

    def write(fragment: str) -> None:
        nonlocal length
        if is_assistant_text and fragment:
            spans.append((length, length + len(fragment)))
        fragments.append(fragment)
        length += len(fragment)

    def open_message(role: int) -> None:
        nonlocal current_role, is_assistant_text
        write("" if current_role == START else template.closing)
        current_role, is_assistant_text = role, False
        write(template.opening.format(role=ROLE_NAMES[role]))
        roles.append(ROLE_NAMES[role])

    steps = find_min_cost_steps(claimed, costs, entry, leave)
    for step, text in zip(steps, texts):
        for role in step.inserted:
            open_message(role)
        if step.is_merged:
            write(template.joiner)
        else:
            open_message(step.role)
        is_assistant_text = step.role == ASSISTANT
        for marker in template.markers:
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        write(text)
    closing_roles = get_closing_turns(current_role) if leave is None else ()
    for role in closing_roles:
        open_message(role)
    write(template.closing if leave is None else "")

    return (
        "".join(fragments),
        roles,
        merge_spans(spans),
        sum(step.is_merged for step in steps),
        sum(step.role != role for step, role in zip(steps, claimed)),
        sum(len(step.inserted) for step in steps) + len(closing_roles),
        sum(step.cost for step in steps) + costs.insert * len(closing_roles),
    )
