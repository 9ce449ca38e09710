"""Repair of damaged chat transcripts by depth-first branch and bound.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  The search looks for the cheapest edits that make a
conversation sound.  It works on an explicit stack; a bound on what the remaining
turns cost at least cuts hopeless branches, and a table per node keeps the best
way to reach it, so that worse prefixes end there.

Long conversations are cut into segments, searched in parallel for every state
they can begin and end in, and put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .shared import stored

# What each edit costs: keep, rerole, delete, insert; and leaving a truncated turn in.
COST = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED_COST = 5

# Where a conversation stands: nothing yet, or after a turn of that role.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
REACHES = {NOTHING: {NOTHING, SYSTEM, USER, ASSISTANT}, SYSTEM: {SYSTEM, USER, ASSISTANT},
           USER: {USER, ASSISTANT}, ASSISTANT: {USER, ASSISTANT}}
SOUND_ENDS = frozenset({NOTHING, ASSISTANT})

# Turns that are searched together have one value of place >> SEGMENT_BITS.
SEGMENT_BITS = 8


def _due(state: int) -> int:
    """The state after the next user or assistant turn."""
    return ASSISTANT if state == USER else USER


def _edits(role: str, fault: str, state: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a turn: ``(edit, cost, state after it)``.  Blank and repeated turns must go."""
    if fault not in "bd":
        extra = TRUNCATED_COST if fault == "t" else 0
        if role == "ua"[_due(state) - USER]:
            yield "K", COST["K"] + extra, _due(state)
        elif role == "s" and state == NOTHING:
            yield "K", COST["K"] + extra, SYSTEM
        yield "R", COST["R"] + extra, _due(state)
    yield "D", COST["D"], state


def _least_costs(roles: str, faults: str, ends: frozenset[int]) -> list[dict[int, int]]:
    """A lower bound, by state, of the cost from each turn to the end.

    From ``NOTHING`` a system turn may stay, which saves one deletion at most.
    """
    last = {state: 0 if any(_due(end) == _due(state) for end in ends) else COST["I"] for state in (USER, ASSISTANT)}
    bounds = [last]
    for role, fault in zip(reversed(roles), reversed(faults)):
        row = {state: min(cost + bounds[-1][after] for _, cost, after in _edits(role, fault, state))
               for state in (USER, ASSISTANT)}
        bounds.append({state: min(row[state], COST["I"] + row[_due(state)]) for state in row})
    return [row | {SYSTEM: row[ASSISTANT], NOTHING: max(0, row[ASSISTANT] - COST["D"])} for row in reversed(bounds)]


def cheapest_edits(roles: str, faults: str, start: int = NOTHING,
                   ends: frozenset[int] = SOUND_ENDS) -> tuple[int, str] | None:
    """The least cost and its edits, one letter each, from ``start`` to one of ``ends``.

    ``roles`` has a turn's ``s``, ``u``, ``a`` or another letter, ``faults`` its ``b`` (blank),
    ``d`` (repeated), ``t`` (truncated) or ``-``.  Of equally cheap edits the
    first in alphabetical order count.  None if no edits lead there.
    """
    bounds = _least_costs(roles, faults, ends)
    best: tuple[int, str] | None = None
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, start, 0, "")]
    while stack:
        at, state, cost, audit = stack.pop()
        if best is not None:
            least = cost + bounds[at][state]
            if least > best[0] or least == best[0] and audit > best[1][:len(audit)]:
                continue
        # at one node, edits of equal cost are never the start of each other: their order holds to the end
        if reached.get((at, state), (cost + 1, "")) <= (cost, audit):
            continue
        reached[at, state] = (cost, audit)
        if at == len(roles) and state in ends:
            best = min(best or (cost, audit), (cost, audit))
        found = [(at, _due(state), cost + COST["I"], audit + "I")]
        if at < len(roles):
            found += [(at + 1, after, cost + more, audit + edit)
                      for edit, more, after in _edits(roles[at], faults[at], state)]
        # the most promising one is taken from the stack first
        stack += sorted((node for node in found if not REACHES[node[1]].isdisjoint(ends)),
                        key=lambda node: (node[2] + bounds[node[0]][node[1]], node[3]), reverse=True)
    return best


def segment_plans(roles: str, faults: str, first: bool, last: bool) -> list[dict]:
    """The cheapest edits of a segment for every state before and after it."""
    starts = [NOTHING] if first else list(REACHES)
    ends = [SOUND_ENDS] if last else [frozenset({state}) for state in REACHES]
    plans = [(start, end, cheapest_edits(roles, faults, start, end)) for start in starts for end in ends]
    return [{"start": start, "end": max(end), "cost": plan[0], "edits": plan[1]} for start, end, plan in plans if plan]


def joined_plans(segments: list[list[dict]]) -> tuple[int, str]:
    """The cheapest edits of a whole conversation from its segments' plans, joined in pairs."""
    tables = [{(p["start"], p["end"]): (p["cost"], p["edits"]) for p in plans} for plans in segments]
    while len(tables) > 1:
        joined = []
        for left, right in zip(tables[::2], tables[1::2]):
            both: dict[tuple[int, int], tuple[int, str]] = {}
            for (start, middle), (cost, edits) in left.items():
                for (own, end), (more, rest) in right.items():
                    if own == middle:
                        new = (cost + more, edits + rest)
                        both[start, end] = min(both.get((start, end), new), new)
            joined.append(both)
        tables = joined + tables[2 * len(joined):]
    return min(tables[0].values())


def _repaired_turns(places: Iterable[int], roles: str, audit: str) -> Iterator[dict]:
    """The turns that stay or are new; ``role`` is null where a turn keeps its own."""
    state, rows = NOTHING, zip(places, roles)
    for edit in audit:
        place, role = (None, None) if edit == "I" else next(rows)
        if edit == "D":
            continue
        state = SYSTEM if edit == "K" and role == "s" else _due(state)
        yield {"place": place, "edit": edit, "role": None if edit == "K" else "user" if state == USER else "assistant"}


def _searched(segments: DataFrame) -> DataFrame:
    def rows(batches):
        for batch in batches:
            plans = [segment_plans(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("roles", "faults", "first", "last")))]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(plans, kind)], [*batch.schema.names, "plans"])

    own = segments.schema.simpleString()[7:-1]
    return segments.mapInArrow(rows, f"{own},plans:array<struct<start:int,end:int,cost:bigint,edits:string>>")


def _joined(conversations: DataFrame) -> DataFrame:
    def repaired(segments: list[dict]) -> dict:
        roles, faults = ("".join(s[key] for s in segments) for key in ("roles", "faults"))
        cost, audit = joined_plans([s["plans"] for s in segments])
        return {"blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
                "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), "cost": cost,
                "audit": audit, "turns": list(_repaired_turns((p for s in segments for p in s["places"]), roles, audit))}

    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    kind = pa.struct([*((name, pa.int64()) for name in counts), ("audit", pa.string()), ("turns", pa.list_(
        pa.struct([("place", pa.int64()), ("edit", pa.string()), ("role", pa.string())])))])

    def rows(batches):
        for batch in batches:
            found = pa.array([repaired(segments) for segments in batch.column("segments").to_pylist()], kind)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *found.flatten()],
                                             ["conv_id", *(field.name for field in kind)])

    id_type = conversations.schema["conv_id"].dataType.simpleString()
    return conversations.mapInArrow(rows, f"conv_id {id_type}, {', '.join(f'{c} long' for c in counts)}, audit string, "
                                          "turns array<struct<place:long,edit:string,role:string>>")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) at the least cost.

    Returns two tables.  The first has a row per conversation:

    * ``conv_id``
    * ``gaps``: numbers missing between its first and last ``turn``
    * ``blank``, ``duplicate`` (role and text seen earlier), ``truncated`` (no ``.``, ``!`` or ``?`` at the
      end): turns whose first such fault this is
    * ``illegal``: neighbouring turns other than system-user, user-assistant, assistant-user
    * ``cost`` and ``audit``, the edits in order: K(eep), R(erole), D(elete), I(nsert)

    The second has the repaired turns: ``conv_id``, ``position`` (from 0), ``role``, ``text`` and ``edit``.

    Turns are taken in order of ``turn``, nulls first, and ties by role and text.  A
    role counts by its first letter.  Null roles and texts count as empty, so such
    turns are rewritten or go; rows without a ``conv_id`` are left out, and repeated
    rows are duplicates.  Other columns are ignored.  No task searches more than
    a segment at once, however long a conversation is; only the letters of its edits meet in one row.
    """
    order = [F.asc("conv_id"), F.asc_nulls_first("turn"), F.asc("role")]
    rows = stored(turns.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
        .repartitionByRange(*order).sortWithinPartitions(*order, "text")
        .withColumn("place", F.monotonically_increasing_id()), "ordered-turns")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("place")) > 1
    marked = rows.select(
        "conv_id", "place", "role", F.sha2("text", 256).alias("digest"), (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated")).select(
        "conv_id", F.shiftright("place", SEGMENT_BITS).alias("segment"), F.struct(
            "place", F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("?").alias("role"),
            F.when(F.col("blank"), "b").when(seen, "d").when(F.col("truncated"), "t").otherwise("-").alias("fault")).alias("turn"))
    in_order = Window.partitionBy("conv_id").orderBy("segment")
    segments = marked.groupBy("conv_id", "segment").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", "segment", F.col("turns.place").alias("places"), F.array_join("turns.role", "").alias("roles"),
        F.array_join("turns.fault", "").alias("faults"), F.lag("segment").over(in_order).isNull().alias("first"),
        F.lead("segment").over(in_order).isNull().alias("last")).repartition("conv_id", "segment")
    joined = stored(_joined(_searched(segments).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "segment", "places", "roles", "faults", "plans"))).alias("segments"))), "repairs")
    gaps = rows.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    report = joined.drop("turns").join(gaps, "conv_id").select(
        "conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    repaired = joined.select("conv_id", F.posexplode("turns").alias("position", "new")).select(
        "conv_id", "position", F.col("new.place").alias("place"), F.col("new.edit").alias("edit"), F.col("new.role").alias("new_role"))
    return report, repaired.join(rows.select("place", "role", "text"), "place", "left").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of its ``role:text`` lines in order of ``position``.

    Lines are hashed as they pass, so that no conversation is ever held whole.
    """
    def rows(batches):
        own, digest, done = None, None, []
        for batch in batches:
            for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if digest is None or conv_id != own:
                    done += [] if digest is None else [(own, digest.hexdigest())]
                    own, digest = conv_id, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield finished(done)
            done = []
        yield finished([] if digest is None else [(own, digest.hexdigest())])

    def finished(done):
        return pa.RecordBatch.from_pydict({"conv_id": pa.array([i for i, _ in done], id_type),
                                           "sha256": pa.array([d for _, d in done], pa.string())})

    lines = turns.select("conv_id", "position", F.concat_ws(":", "role", "text").alias("line")) \
        .repartition("conv_id").sortWithinPartitions("conv_id", "position")
    name = lines.schema["conv_id"].dataType.simpleString()
    id_type = pa.string() if name == "string" else pa.int64() if name == "bigint" else pa.int32()
    return lines.mapInArrow(rows, f"conv_id {name}, sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """The report of ``repair_conversations`` with ``repaired_sha256``, a digest of the repaired turns."""
    report, repaired = repair_conversations(turns)
    digests = conversation_digests(repaired).withColumnRenamed("sha256", "repaired_sha256")
    return report.join(digests, "conv_id", "left").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
