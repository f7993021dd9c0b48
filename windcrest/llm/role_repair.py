"""Repair of conversations whose turns are out of order, empty, repeated or cut off.

A sound conversation is empty, or an optional system turn before pairs of a
user and an assistant turn. A generalised LR parser reads the turns of a
conversation and tries every edit at each of them: keep, give another role,
delete, or insert an empty turn. Its parse stacks share their lower parts, and
equal stacks are merged into the one with the cheapest edits, so the work is
proportional to the number of turns.

Texts stay out of the parse: a task gets about 40 bytes a turn of a
conversation, and the repaired turns are joined with their texts afterwards.
"""

from __future__ import annotations

import os.path
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windcrest.llm.common import sorted_rows

DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5  # costs; a kept turn costs nothing
ROLES = {"s": "system", "u": "user", "a": "assistant"}

# LR automaton of: conversation = nothing | pairs; pairs = u a | s u a | pairs u a.
SHIFT = {(0, "s"): 1, (1, "u"): 2, (2, "a"): 3, (0, "u"): 4, (4, "a"): 5, (6, "u"): 7, (7, "a"): 8}
REDUCE = {3: 3, 5: 2, 8: 3}  # states that end a rule for pairs, with the rule's length
PAIRS = 6  # the state after pairs
SOUND = (0, PAIRS)  # a conversation may end here
EMPTY = (0, None)  # a stack is (state, stack below)
HOPELESS = 2 * INSERT + DELETE  # any stack can take over another one's later edits for this much

BLANK = r"^[\x20\x09-\x0D]*$"
ENDED = r"[.!?][\x20\x09-\x0D]*$"
PARSED = "duplicate long, truncated long, illegal long, cost long, audit string"


@lru_cache
def shifted(stack: tuple, role: str) -> tuple | None:
    """The stack after a turn of ``role``, with finished pairs reduced; None where the grammar has no such turn."""
    state = SHIFT.get((stack[0], role))
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        for _ in range(REDUCE[stack[0]]):
            stack = stack[1]
        stack = (PAIRS, stack)
    return stack


def _offer(stacks: dict, stack: tuple | None, cost: int, audit: str) -> bool:
    if stack is None or stacks.get(stack, (cost + 1,)) <= (cost, audit):
        return False
    stacks[stack] = (cost, audit)
    return True


def _with_inserts(stacks: dict) -> dict:
    waiting = list(stacks)
    while waiting:
        stack = waiting.pop()
        cost, audit = stacks[stack]
        for role in "ua":
            if _offer(stacks, after := shifted(stack, role), cost + INSERT, audit + "I"):
                waiting.append(after)
    return stacks


@lru_cache(maxsize=1 << 14)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """(cost, audit) of the cheapest repair; the audit has K, R, D or I for each edit, the first in ASCII order of equal ones.

    ``turns`` has a letter a turn: the role's initial, or ``o`` for another
    role, in upper case if the text is cut off; ``x`` for turns that have to go.
    """
    done, stacks = [], _with_inserts({EMPTY: (0, "")})
    for i, turn in enumerate(turns):
        after: dict = {}
        for stack, (cost, audit) in stacks.items():
            _offer(after, stack, cost + DELETE, audit + "D")
            if turn != "x":
                kept = cost + TRUNCATED * turn.isupper()
                _offer(after, shifted(stack, turn.lower()), kept, audit + "K")
                for role in "ua":
                    _offer(after, shifted(stack, role), kept + REROLE, audit + "R")
        most = min(cost for cost, _ in after.values()) + HOPELESS
        stacks = _with_inserts({s: best for s, best in after.items() if best[0] <= most})
        if i % 64 == 63:  # edits on which all stacks agree are settled
            agreed = os.path.commonprefix([audit for _, audit in stacks.values()])
            done.append(agreed)
            stacks = {s: (cost, audit[len(agreed):]) for s, (cost, audit) in stacks.items()}
    cost, audit = min(best for stack, best in stacks.items() if stack[0] in SOUND)
    return cost, "".join(done) + audit


def repaired_roles(turns: str, audit: str) -> list[tuple[int, str | None]]:
    """(number of the original turn, new role) of each turn left; an inserted turn has number -1, a kept one no new role."""
    left, at, place = [], 0, 0
    for edit in audit:
        if edit != "D":
            system = place == 0 and edit == "K" and turns[at].lower() == "s"
            left.append((-1 if edit == "I" else at, None if edit == "K" else "ua"[place % 2]))
            place += not system
        at += edit != "I"
    return left


def _initial(role: Column) -> Column:
    first = F.substring(role, 1, 1)
    return F.when(first.isin(*ROLES), first).otherwise("o")


def marked_turns(conversations: DataFrame) -> DataFrame:
    """The turns in order (``place``), with ``mark``: the role's initial, upper case if the text is cut off, ``x`` if blank."""
    text = F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id IS NOT NULL").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    initial = _initial(F.col("role"))
    mark = F.when(F.col("text").rlike(BLANK), "x").when(~F.col("text").rlike(ENDED), F.upper(initial)).otherwise(initial)
    return sorted_rows(turns, ["conv_id", "turn", "role", "text"]).withColumn("mark", mark)


def parsed(turns: DataFrame) -> DataFrame:
    """One row per conversation of :func:`marked_turns`: its faults, the cheapest edits and the turns that they leave.

    Each turn counts with its first fault only: blank, duplicate (role and text
    seen earlier in the conversation) or truncated (the text doesn't end in one
    of ``.!?``). ``gaps`` counts turn numbers missing between the lowest and
    the highest; ``illegal`` counts neighbours other than system-user,
    user-assistant and assistant-user.
    """
    same = F.substring(F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)), 1, 16)
    slim = turns.select("conv_id", "place", "turn", "mark", _initial(F.col("role")).alias("initial"), same.alias("same"))
    whole = slim.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "turn", "mark", "initial", "same"))).alias("t"))

    @F.pandas_udf(f"{PARSED}, places array<struct<place:long,role:string>>")
    def repair(marks: pd.Series, initials: pd.Series, sames: pd.Series, places: pd.Series) -> pd.DataFrame:
        out = []
        for mark, initial, same, place in zip(marks, initials, sames, places):
            seen, letters, duplicates = set(), [], 0
            for m, s in zip(mark, same):
                again = s in seen
                seen.add(s)
                duplicates += again and m != "x"
                letters.append("x" if again else m)
            letters = "".join(letters)
            cost, audit = cheapest_edits(letters)
            illegal = sum(initial[i:i + 2] not in ("su", "ua", "au") for i in range(len(initial) - 1))
            left = [{"place": None if at < 0 else int(place[at]), "role": role and ROLES[role]} for at, role in repaired_roles(letters, audit)]
            out.append((duplicates, sum(c.isupper() for c in letters), illegal, cost, audit, left))
        return pd.DataFrame(out, columns=["duplicate", "truncated", "illegal", "cost", "audit", "places"])

    numbers = F.array_distinct(F.array_compact("t.turn"))
    gaps = F.when(F.size(numbers) > 0, F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers)).otherwise(0)
    blank = F.size(F.filter("t.mark", lambda m: m == "x"))
    return whole.select("conv_id", gaps.cast("long").alias("gaps"), blank.cast("long").alias("blank"),
                        repair(F.array_join("t.mark", ""), F.array_join("t.initial", ""), "t.same", "t.place").alias("r")
                        ).select("conv_id", "gaps", "blank", "r.*")


def repaired_turns(turns: DataFrame, report: DataFrame) -> DataFrame:
    """The conversations after their repair: conv_id, turn (from 0, without gaps), role and text."""
    left = report.select("conv_id", F.posexplode("places").alias("turn", "edit")).select(
        "conv_id", "turn", F.col("edit.place").alias("place"), F.col("edit.role").alias("new_role"))
    kept = left.where("place IS NOT NULL").join(turns.select("place", "role", "text"), "place")
    return kept.select("conv_id", "turn", F.coalesce("new_role", "role").alias("role"), "text").union(
        left.where("place IS NULL").select("conv_id", "turn", "new_role", F.lit("")))


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report, repaired turns) of rows conv_id, turn, role and text.

    Turns go by ``turn``, nulls first, equal ones by role and text. Null roles
    and texts count as empty; an empty text is blank and a role other than
    system, user and assistant has to change. Rows without conv_id are left
    out. Other columns are ignored. Without rows both tables are empty.
    """
    turns = marked_turns(conversations)
    report = parsed(turns)
    return report, repaired_turns(turns, report)
