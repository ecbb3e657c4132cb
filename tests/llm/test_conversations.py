"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest

from tablekeeper.llm import conversations
from tablekeeper.llm.conversations import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from tablekeeper.llm.edit_search import END, EditCosts, EditSearch
from tests.building import create_df
from tests.comparing import assert_same_rows, run_subtests
from tests.llm.corpus import generate_text, with_clashing_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CHEAP_INSERTS = EditCosts(rerole=3, delete=4, insert=1, truncated=1)


def reference_repair(turns, faults, costs):
    """Return the minimum (cost, audit, messages) over all edit sequences, keeping the best path per last role."""

    def extend_paths(paths, edit_code, cost, added=()):
        return [
            (path_cost + cost, audit + edit_code, [*messages, *added])
            for path_cost, audit, messages in paths
        ]

    def with_inserts(paths):
        single_inserts = [
            path
            for role in ("user", "assistant")
            for path in extend_paths(paths, "I", costs.insert, [(role, "")])
        ]
        return (
            paths
            + single_inserts
            + extend_paths(single_inserts, "I", costs.insert, [("assistant", "")])
        )

    def get_role_codes(path):
        return "".join(role[:1] or "?" for role, _ in path[2])

    paths = [(0, "", [])]
    for (role, text), fault in zip(turns, faults):
        paths, penalty = with_inserts(paths), costs.truncated * (fault == "t")
        candidates = extend_paths(paths, "D", costs.delete)
        if fault in ".t":
            candidates += extend_paths(paths, "K", penalty, [(role, text)])
            for new_role in ("user", "assistant"):
                candidates += extend_paths(
                    paths, "R", costs.rerole + penalty, [(new_role, text)]
                )
        valid_paths = [
            path
            for path in sorted(candidates, reverse=True)
            if re.fullmatch("s?(ua)*u?", get_role_codes(path))
        ]
        paths = list({get_role_codes(path)[-1:]: path for path in valid_paths}.values())
    return min(
        path
        for path in with_inserts(paths)
        if re.fullmatch("(s?(ua)+)?", get_role_codes(path))
    )


def reference_report(rows, costs=EditCosts()):
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, conv_rows in grouped.items():
        turns, turn_numbers, faults = (
            [row[2:] for row in sorted(conv_rows)],
            {row[1] for row in conv_rows if row[0]},
            "",
        )
        for i, (role, text) in enumerate(turns):
            last_char = text.rstrip(" \t\n\v\f\r")[-1:]
            faults += (
                "b"
                if not last_char
                else (
                    "d"
                    if (role, text) in turns[:i]
                    else "." if last_char in ".!?" else "t"
                )
            )
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        invalid_transitions = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        )
        cost, audit, messages = reference_repair(turns, faults, costs)
        digest = hashlib.sha256("\n".join(map(":".join, messages)).encode()).hexdigest()
        yield conv_id, gaps if gaps < 2**63 else None, *map(
            faults.count, "bdt"
        ), invalid_transitions, cost, audit, digest


def generate_conversation(conv_id, length, seed=0):
    rng = random.Random(f"{conv_id} {seed}")
    for turn in range(length):
        role = rng.choice(
            [("user", "assistant")[turn % 2]] * 4
            + ["user", "assistant", "system", "tool", None]
        )
        text = rng.choice(
            [f"{generate_text(rng.random(), 3)}."] * 6
            + ["Ka ri?\n", generate_text(turn, 2), " ", None]
        )
        yield conv_id, rng.choice([turn] * 8 + [turn + 2, None]), role, text


def enumerate_repairs(role_codes, faults, costs):
    """Yield (cost, audit) for every repair that inserts up to two turns before each turn and at the end."""
    cost_by_edit = {"D": costs.delete, "I": costs.insert, "K": 0, "R": costs.rerole}
    insertions = ["", "I", "II"]
    choices = [
        [
            prefix + edit
            for prefix in insertions
            for edit in ("DKR" if fault in ".t" else "D")
        ]
        for fault in faults
    ]
    for steps in product(*choices, insertions):
        repaired_roles, cost = "", 0
        for step, role_code, fault in zip(steps, role_codes + " ", faults + " "):
            for edit in step:
                repaired_roles += {"D": "", "K": role_code}.get(
                    edit, "a" if repaired_roles.endswith("u") else "u"
                )
                cost += cost_by_edit[edit] + costs.truncated * (
                    fault == "t" and edit in "KR"
                )
        if re.fullmatch("(s?(ua)+)?", repaired_roles):
            yield cost, "".join(steps)


@pytest.mark.parametrize(
    "costs", [EditCosts(), CHEAP_INSERTS, EditCosts(1, 1, 1, 0), EditCosts(0, 0, 1, 0)]
)
def test_search_minimizes_cost_and_breaks_ties_lexicographically(costs):
    rng = random.Random(0)
    for length in (0, 1, 2, 3):
        for role_codes in map("".join, product("suax", repeat=length)):
            faults = "".join(rng.choices("....bdt", k=length))
            edits = EditSearch(role_codes, faults, END, costs).cheapest()
            actual = sum(edit.cost for edit in edits), "".join(
                edit.initial for edit in edits
            )
            assert actual == min(enumerate_repairs(role_codes, faults, costs))


def test_failed_states_are_not_revisited_under_the_same_budget():
    search = EditSearch("a" * 64, "." * 64, END, EditCosts())
    assert (
        "".join(edit.initial for edit in search.cheapest()) == "RK" * 32
        and search.expanded < 64**2
    )


def test_repairs_example_conversation(spark):
    rows = [
        (1, 0, "system", "Ka."),
        (1, 1, "user", "Ri?"),
        (1, 1, "user", "Ri?"),
        (1, 2, "user", "Sto! "),
        (1, 5, "user", "Ven lu"),
        (1, 6, "assistant", "\t"),
    ]
    messages = [(0, "system", "Ka."), (1, "user", "Ri?"), (2, "assistant", "Sto! ")]
    turns_df = create_df(spark, TURN_SCHEMA, rows)
    assert_same_rows(
        repair_conversations(turns_df),
        [(1, 0, 1, messages, 2, 1, 1, 1, 3, 7, "KKDRDD")],
    )
    (repaired,) = repair_conversations(
        turns_df.filter("turn = 0"), CHEAP_INSERTS
    ).collect()
    assert repaired.messages == [
        (0, "system", "Ka."),
        (None, "user", ""),
        (None, "assistant", ""),
    ]


def test_repair_matches_reference_for_any_part_size(
    spark, subtests, monkeypatch, as_if_large
):
    monkeypatch.setattr(conversations, "_PARTS_PER_CHAIN", 7)
    rows = [
        row
        for conv_id in range(80)
        for row in generate_conversation(conv_id, conv_id % 13 + 1)
    ] + list(generate_conversation(None, 280))
    rows += [(99, turn, "user", " ") for turn in range(70)] + [
        (99, 70, "system", "Ka.")
    ]
    rows += [(99, 200, "user", "Ri?"), (99, 201, "user", "Lu.")] + [
        (98, 1, "user", "Again.")
    ] * 90

    def check(costs, part_turns):
        repaired_df = repair_conversations(
            create_df(spark, TURN_SCHEMA, rows), costs, part_turns
        )
        assert_same_rows(
            build_repair_report(repaired_df), reference_report(rows, costs)
        )

    cases = {
        "usual": (EditCosts(), 64),
        "tiny": (EditCosts(), 3),
        "inserting": (CHEAP_INSERTS, 2),
        "ties": (EditCosts(1, 1, 1, 0), 5),
    }
    run_subtests(subtests, check, cases)


@pytest.mark.parametrize("part_turns", [1, 64])
def test_handles_edge_case_rows(spark, part_turns):
    rows = [
        *[(None, None, None, None)] * 2,
        (1, None, "user", "No number."),
        (1, None, "assistant", "None either."),
        (2, -(2**63), "", generate_text("long", 60_000) + "."),
        (2, 2**63 - 1, "Assistant", "😀! "),
        (3, 0, "sys", "ÄÖ \x00.\x0b\x0c"),
        (3, 0, "u s e r", "Same turn?"),
        (3, 4, "a", "Same turn?"),
    ]
    clashing_columns = "conv conv_hash part parts turns count number first last seen plan initials faults cost a.b".split()
    turns_df = with_clashing_columns(
        create_df(spark, TURN_SCHEMA, rows), clashing_columns
    )
    assert_same_rows(
        build_repair_report(repair_conversations(turns_df, part_turns=part_turns)),
        reference_report(rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        build_repair_report(
            repair_conversations(create_df(spark, TURN_SCHEMA, []))
        ).collect()
        == []
    )


def test_short_conversation_plan_has_one_collect_list_and_no_join(spark):
    report_df = build_repair_report(
        repair_conversations(
            create_df(spark, TURN_SCHEMA, list(generate_conversation(1, 5)))
        )
    )
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("partial_collect_list") == 1 and "Join" not in plan


def test_repaired_turns_are_renumbered_and_insertions_are_flagged(spark):
    rows = [
        (1, 3, "user", "Hi."),
        (1, 3, "user", "Hi."),
        (1, 9, "user", "Yes?"),
        (2, 0, "user", None),
    ]
    turns_df = create_df(
        spark, TURN_SCHEMA, [*rows, (None, None, "assistant", "Fine.")]
    )
    repaired_df = repair_conversations(
        turns_df, EditCosts(rerole=1, delete=9, insert=3)
    )
    assert_same_rows(
        explode_repaired_turns(
            with_clashing_columns(repaired_df, ["turn", "number", "first", "message"])
        ),
        [(1, 0, "user", "Hi.", 3, False), (1, 1, "assistant", "Yes?", 9, False)]
        + [
            (None, 0, "user", "", None, True),
            (None, 1, "assistant", "Fine.", None, False),
        ],
    )
    assert explode_repaired_turns(repaired_df.limit(0)).collect() == []


def test_turn_numbering_is_independent_of_part_size(spark, as_if_large):
    rng = random.Random(4)
    lengths = {None: 40, 1: 25, 2: 3}
    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant"]),
            "" if 8 <= turn < 16 else f"Turn {turn}.",
        )
        for conv_id, length in lengths.items()
        for turn in range(length)
    ]
    turns_df = create_df(spark, TURN_SCHEMA, rows)
    expected = [
        (
            conversation.conv_id,
            turn_number,
            message.role,
            message.text,
            message.turn,
            message.turn is None,
        )
        for conversation in repair_conversations(turns_df).collect()
        for turn_number, message in enumerate(conversation.messages)
    ]
    assert_same_rows(
        explode_repaired_turns(repair_conversations(turns_df, part_turns=4)), expected
    )
