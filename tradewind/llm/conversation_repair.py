"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation has the roles ``system? (user assistant)+``, or no turn at
all. Each turn is kept (free), given another role, or deleted; empty turns may be
inserted. Blank and repeated turns must go, truncated ones cost one more if they stay.

The cheapest edits are found by depth-first branch and bound: an explicit stack
of prefixes, a lower bound for the turns still to come, the best complete repair
so far (its cost and its edits, of which the alphabetically least win ties), and
for every number of turns read and last role a table entry with the best prefix,
which eliminates all worse ones. The search ends when no open prefix can beat
the best repair, which proves it optimal.

Long conversations are read in windows of ``WINDOW`` turns. The table's last
entries, at most one per role, carry over to the next window; edits on which
they all agree are final and leave the task, so its memory does not grow with
the conversation, but for a 16-byte digest of each different turn.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.ordered import in_turn_order
from tradewind.operators.ordered_groups import stream_groups

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
WINDOW = 32

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
_WHITE_SPACE = " \t\n\v\f\r"

EDITS = "conv_id bigint, edit string, cost int, fault string, turn bigint, old_role string, role string, text string"

# The last role of a prefix: none yet, system, user or assistant; what may follow, and the role an edit gives.
_FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
_GIVEN = {"": "u", "s": "u", "u": "a", "a": "u"}
_COMPLETE = ("", "a")
_NAMES = {"u": "user", "a": "assistant"}


def _best_edits(turns: list[tuple[str, str | None]], starts: dict[str, tuple[int, str]], last: bool) -> dict[str, tuple[int, str]]:
    """Best (cost, edits) for each last role after ``turns`` of (role's initial, fault), from the given prefixes.

    With ``last``, only the best complete repair is returned.
    """
    bound = [0]  # least cost of the turns from here on
    for _, fault in reversed(turns):
        bound.append(bound[-1] + (DELETE_COST if fault in (BLANK, DUPLICATE) else TRUNCATED_COST if fault else 0))
    bound.reverse()
    table: list[dict[str, tuple[int, str]]] = [{} for _ in range(len(turns) + 1)]
    table[0] = dict(starts)
    stack = sorted(((*reached, 0, role) for role, reached in starts.items()), reverse=True)
    best: tuple[int, str] | None = None
    while stack:
        cost, edits, read, role = stack.pop()
        if table[read][role] != (cost, edits):
            continue  # a better prefix has taken its place
        if last and best is not None:
            least = cost + bound[read]
            if least > best[0] or (least == best[0] and edits > best[1][: len(edits)]):
                continue
        options = []
        if read < len(turns):
            initial, fault = turns[read]
            options.append((cost + DELETE_COST, edits + DELETE, read + 1, role))
            if fault not in (BLANK, DUPLICATE):
                stay = cost + (TRUNCATED_COST if fault else 0)
                options.append((stay + REROLE_COST, edits + REROLE, read + 1, _GIVEN[role]))
                if initial and initial in _FOLLOWS[role]:
                    options.append((stay, edits + KEEP, read + 1, initial))
        elif not last:
            continue
        elif role in _COMPLETE and (best is None or (cost, edits) < best):
            best = (cost, edits)
        options.append((cost + INSERT_COST, edits + INSERT, read, _GIVEN[role]))
        for option in sorted(options, key=lambda o: (o[0] + bound[o[2]], o[1]), reverse=True):  # the most promising last
            reached, so_far = table[option[2]], option[:2]
            if option[3] not in reached or so_far < reached[option[3]]:
                reached[option[3]] = so_far
                stack.append(option)
    return {"": best} if last else table[-1]


def _fault(role: str, text: str, seen: set[bytes]) -> str | None:
    visible = text.rstrip(_WHITE_SPACE)
    if not visible:
        return BLANK
    digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
    if digest in seen:
        return DUPLICATE
    seen.add(digest)
    return None if visible[-1] in ".!?" else TRUNCATED


def _repair(conv_id: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    seen: set[bytes] = set()
    waiting: list[tuple] = []  # turns whose edit is not final yet
    reached = {"": (0, "")}
    role_so_far = ""

    def settle(edits: str) -> Iterator[tuple]:
        nonlocal role_so_far
        used = 0
        for edit in edits:
            given = _GIVEN[role_so_far]
            if edit == INSERT:
                yield conv_id, edit, INSERT_COST, None, None, None, _NAMES[given], ""
                role_so_far = given
                continue
            turn, role, text, fault = waiting[used]
            used += 1
            if edit == DELETE:
                yield conv_id, edit, DELETE_COST, fault, turn, role, None, None
                continue
            cost = (TRUNCATED_COST if fault else 0) + (REROLE_COST if edit == REROLE else 0)
            yield conv_id, edit, cost, fault, turn, role, role if edit == KEEP else _NAMES[given], text
            role_so_far = role[:1] if edit == KEEP else given
        del waiting[:used]

    window = list(islice(rows, WINDOW))
    while window:
        following = list(islice(rows, WINDOW))
        new = [(turn, role, text, _fault(role, text, seen)) for turn, role, text in window]
        waiting += new
        reached = _best_edits([(role[:1], fault) for _, role, _, fault in new], reached, not following)
        agreed = os.path.commonprefix([edits for _, edits in reached.values()])
        yield from settle(agreed)
        reached = {role: (cost, edits[len(agreed) :]) for role, (cost, edits) in reached.items()}
        window = following


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit of the cheapest repair of each conversation in ``turns(conv_id, turn, role, text)``, in order.

    ``edit`` is K (kept), R (another role), D (deleted) or I (inserted); ``role``
    and ``text`` are those of the repaired turn (null if deleted), and the rows
    that have them are the repaired conversation. ``fault`` is the first that
    applies: ``blank``, ``duplicate`` (same role and text as an earlier turn) or
    ``truncated`` (does not end in ``.``, ``!`` or ``?``).

    Turns come in the order of ``turn``, nulls first; equal ones by role and
    text. Null roles and texts count as one space, so such a text is blank.
    Further columns are ignored. No turns: no rows.
    """
    filled = turns.withColumns({"role": F.coalesce("role", F.lit(" ")), "text": F.coalesce("text", F.lit(" "))})
    return stream_groups(in_turn_order(filled), "conv_id", EDITS, _repair)


def _report(conv_id: int, edits: Iterator[tuple]) -> Iterator[tuple]:
    faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
    digest, audit = hashlib.sha256(), []
    cost = illegal = distinct = repaired = 0
    first = latest = before = None
    for edit, price, fault, turn, old_role, role, text in edits:
        audit.append(edit)
        cost += price
        if fault:
            faults[fault] += 1
        if edit != INSERT:
            if before is not None and (before[:1] + old_role[:1]) not in ("su", "ua", "au"):
                illegal += 1
            before = old_role
            if turn is not None and turn != latest:
                first = turn if first is None else first
                latest = turn
                distinct += 1
        if role is not None:
            digest.update(f"{chr(10) if repaired else ''}{role}:{text}".encode())
            repaired += 1
    gaps = 0 if first is None else latest - first + 1 - distinct
    yield conv_id, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, cost, "".join(audit), digest.hexdigest()


def repair_report(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conversation: missing turns, faults, illegal pairs of neighbours, cost, edits and digest of the repaired text.

    ``edits`` is the result of ``repair_conversations``. ``conversations(conv_id)``
    lists those to report; one without any turn has nothing to repair.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = f"conv_id bigint, {', '.join(f'{c} bigint' for c in counts)}, audit string, repaired_sha256 string"
    columns = ["conv_id", "edit", "cost", "fault", "turn", "old_role", "role", "text"]
    reports = stream_groups(edits.select(*columns), "conv_id", schema, _report)
    nothing = {**{c: F.lit(0) for c in counts}, "audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    listed = conversations.select("conv_id").distinct()
    return listed.join(reports, "conv_id", "left").select("conv_id", *[F.coalesce(c, default).alias(c) for c, default in nothing.items()])
