"""Tests for conversation repair. All conversations are synthetic."""

import hashlib
import itertools
import random
import re
from collections import defaultdict
from functools import cache

import pyarrow as pa
import pytest

from millrace.llm import conversation_repair as repair
from tests.comparing import to_sorted_tuples
from tests.llm.corpora import sort_rows, with_clashing_columns

WHITESPACE = " \t\n\x0b\x0c\r"


def make_conversations_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def reference_faults(turns):
    seen, faults = set(), []
    for _, role, text in turns:
        last_char = text.rstrip(WHITESPACE)[-1:]
        fault = (
            "duplicate"
            if (role, text) in seen
            else None if last_char in ".!?" else "truncated"
        )
        faults.append(fault if last_char else "blank")
        seen.add((role, text))
    return faults


def reference_summary(turns):
    """Compute a conversation's repair summary by backward search over role initials, comparing full audit strings."""
    turns = sort_rows(turns)
    faults = reference_faults(turns)
    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def repair_suffix(index, last_initial, insertions):
        candidates = (
            [(0, "", ())] if index == len(turns) and last_initial in "a" else []
        )
        role = "assistant" if last_initial == "u" else "user"
        edits = (
            [(3, "I", (f"{role}:",), index, role[0], insertions + 1)]
            if insertions < 2
            else []
        )
        if index < len(turns):
            (_, original_role, text), penalty = turns[index], 3 * (
                faults[index] == "truncated"
            )
            edits.append((4, "D", (), index + 1, last_initial, 0))
            if faults[index] in (None, "truncated"):
                edits.append(
                    (3 + penalty, "R", (f"{role}:{text}",), index + 1, role[0], 0)
                )
                if original_role and original_role[0] in transitions[last_initial]:
                    edits.append(
                        (
                            penalty,
                            "K",
                            (f"{original_role}:{text}",),
                            index + 1,
                            original_role[0],
                            0,
                        )
                    )
        for edit_cost, edit_code, lines, *next_state in edits:
            if suffix := repair_suffix(*next_state):
                candidates.append(
                    (edit_cost + suffix[0], edit_code + suffix[1], lines + suffix[2])
                )
        return min(candidates, default=None)

    for index in reversed(range(len(turns))):
        for last_initial in transitions:
            repair_suffix(index, last_initial, 0)
    cost, audit, lines = repair_suffix(0, "", 0)
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        f"{a[1][:1]}{b[1][:1]}" not in ("su", "ua", "au")
        for a, b in itertools.pairwise(turns)
    )
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (
        gaps,
        *map(faults.count, repair.FAULTS),
        illegal_transitions,
        cost,
        audit,
        digest,
    )


def expected_summaries(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn, " " if role is None else role, " " if text is None else text)
        )
    return sort_rows(
        [
            (conv_id, *reference_summary(turns))
            for conv_id, turns in conversations.items()
        ]
    )


def make_malformed_rows():
    """Generate short conversations covering every fault type, plus a skewed one with a third of all rows."""
    rng = random.Random(12)
    rows = []
    for conv_id, length in [
        *((n, rng.randrange(1, 9)) for n in range(150)),
        (150, 340),
        (None, 5),
    ]:
        for turn in range(length):
            role = rng.choice(
                [["user", "assistant"][turn % 2]] * 6
                + ["user", "system", "tool", "admin", "", None]
            )
            text = rng.choice(
                [f"Line {turn}."] * 5
                + [f"cut {turn}", "Same!", "é? \n", "", " \x0b", " ", None]
            )
            rows += [
                (conv_id, rng.choice([turn] * 8 + [turn + 3, None]), role, text)
            ] * rng.choice([0, *[1] * 8, 3])
    return rows + [
        (151, 0, "user", "long " * 200_000 + "."),
        *[(151, 1, "assistant", "Again.")] * 300,
    ]


@pytest.mark.parametrize("block_turns", [1, 7, repair.BLOCK_TURNS])
def test_repairs_match_reference_for_any_block_size(spark, block_turns):
    audit_df = repair.repair_conversations(
        make_conversations_df(spark, make_malformed_rows()), block_turns
    )
    assert to_sorted_tuples(repair.summarize_repairs(audit_df)) == expected_summaries(
        make_malformed_rows()
    )


def test_repaired_sample_conversations_have_alternating_roles(spark, sample_dir):
    initials = defaultdict(str)
    for conv_id, _, role in to_sorted_tuples(
        repair.repaired_conversations(spark, sample_dir), "conv_id", "position", "role"
    ):
        initials[conv_id] += role[0]
    assert initials and all(
        re.fullmatch("s?(ua)+", roles) for roles in initials.values()
    )


def test_audit_trail_matches_hand_computed_example(spark):
    rows = [
        (0, "system", "Be brief."),
        (1, "assistant", "Hello."),
        (1, "assistant", "Hello."),
        (4, "tool", "Why?"),
    ]
    rows += [(5, "assistant", "Because"), (6, "assistant", "Bye.")]
    audit_df = repair.repair_conversations(
        make_conversations_df(spark, [(9, *row) for row in rows])
    )
    # Deleting "Because" costs 4. Keeping it costs 3 for the truncation, plus 3 to insert a turn before "Bye."
    assert [row[2:] for row in to_sorted_tuples(audit_df)] == [
        (0, "K", "system", "Be brief.", None, 1, 0, 0),
        (None, "I", "user", "", None, 1, 0, 3),
        (1, "K", "assistant", "Hello.", None, 1, 1, 0),
        (1, "D", "assistant", None, "duplicate", 1, 1, 4),
        (4, "R", "user", "Why?", None, 1, 1, 3),
        (5, "D", "assistant", None, "truncated", 1, 1, 4),
        (6, "K", "assistant", "Bye.", None, 1, 1, 0),
    ]


def test_edits_are_cached_across_conversations_with_same_pattern():
    # Each synthetic conversation consists of two consecutive user turns.
    positions = range(2000)
    turns = {
        "place": positions,
        "conv_id": [position // 2 for position in positions],
        "initial": ["u"] * 2000,
    }
    block = pa.table({**turns, "fault": pa.nulls(2000, pa.string())})
    repair.remembered_edits.cache_clear()
    edits = repair.edit_block(block, pa.table({})).to_pydict()
    assert repair.remembered_edits.cache_info().misses == 1
    assert edits["place"] == list(positions) and "".join(edits["edit"]) == "KR" * 1000
    assert edits["is_illegal"] == [False, True] * 1000


def test_empty_input_returns_no_rows(spark):
    assert (
        to_sorted_tuples(
            repair.summarize_repairs(
                repair.repair_conversations(make_conversations_df(spark, []))
            )
        )
        == []
    )


@pytest.mark.parametrize("modulus", [1, 3, repair.HASH_MODULUS])
def test_audits_compare_lexicographically_despite_hash_collisions(monkeypatch, modulus):
    monkeypatch.setattr(repair, "HASH_MODULUS", modulus)
    rng = random.Random(modulus)
    nodes = {"": repair.Audit(repair.START)}
    paths = [""]
    while len(nodes) < 600:
        parent = rng.choice(paths[-4:])
        edit_code = rng.choice("DIKR")
        if parent + edit_code not in nodes:
            nodes[parent + edit_code] = repair.Audit(
                repair.START, nodes[parent], edit_code
            )
            paths.append(parent + edit_code)
    assert max(map(len, nodes)) > 100
    for left, right in itertools.product(rng.sample(paths, 90), repeat=2):
        order = repair.compare_audits(nodes[left], nodes[right])
        assert (order < 0, order > 0) == (left < right, left > right)
