"""Brute-force reference implementation of conversation repair."""

import heapq
import re
from collections import defaultdict
from itertools import pairwise

from housemill.llm.edit_search import EditCosts


def find_violations(rows):
    seen, violations = set(), []
    for role, text in rows:
        last_char = text.strip(" \t\n\v\f\r")[-1:]
        checks = {"blank": not last_char, "duplicate": (role, text) in seen}
        checks["truncated"] = last_char not in ".!?"
        violations.append(
            next((kind for kind, is_violated in checks.items() if is_violated), None)
        )
        seen.add((role, text))
    return violations


def brute_force_repair(rows, costs=EditCosts(), long=False):
    """Return the cost, audit string and turns of the cheapest valid repair, breaking ties by audit.

    If ``long`` is set, prune the search to the first prefix per input position and last role.
    """
    violations = find_violations(rows)
    heap = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, position, repaired_turns = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired_turns)
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, repaired_turns
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or long
            and (position, role_initials[-1:]) in visited
        ):
            continue
        visited.add((position, role_initials[-1:]))
        edits = [(costs.insert, "I", [(role, "")]) for role in ("user", "assistant")]
        if position < len(rows):
            edits.append((costs.delete, "D", []))
        if position < len(rows) and violations[position] not in ("blank", "duplicate"):
            penalty, text = (
                costs.truncated * (violations[position] == "truncated"),
                rows[position][1],
            )
            edits.append((penalty, "K", [rows[position]]))
            edits += [
                (penalty + costs.rerole, "R", [(role, text)])
                for role in ("user", "assistant")
            ]
        for edit_cost, edit_code, turns in edits:
            next_state = (
                cost + edit_cost,
                audit + edit_code,
                position + (edit_code != "I"),
                (*repaired_turns, *turns),
            )
            heapq.heappush(heap, next_state)


def reference_repairs(rows, costs=EditCosts()):
    """Yield each conversation's report and repaired turns from (id, turn, role, text) rows."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        messages = [row[2:] for row in sorted(conv_rows)]
        turn_numbers = {turn for has_number, turn, *_ in conv_rows if has_number}
        num_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        violation_counts = map(
            find_violations(messages).count, ("blank", "duplicate", "truncated")
        )
        transitions = (
            prev_role[:1] + next_role[:1]
            for (prev_role, _), (next_role, _) in pairwise(messages)
        )
        num_invalid_transitions = sum(
            transition not in ("su", "ua", "au") for transition in transitions
        )
        cost, audit, repaired_turns = brute_force_repair(
            messages, costs, long=len(messages) > 8
        )
        yield (
            conv_id,
            num_gaps,
            *violation_counts,
            num_invalid_transitions,
            cost,
            audit,
        ), repaired_turns
