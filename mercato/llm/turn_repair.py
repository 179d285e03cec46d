"""Repairing the order of roles in conversations at the least cost, however long a conversation is.

A sound conversation is empty, or an optional system turn and then pairs of a user and an assistant
turn. Rows are kept (free), given the role that fits (1), or deleted (2), and empty turns are inserted
(5). Blank rows and repeats must go; a truncated row that stays costs 5 more. Of equally cheap repairs
the one counts whose edits' initials (D, I, K, R) come first in ASCII order.

The cheapest repair is a Viterbi path over four states. Conversations are cut into chunks that tasks
work on side by side. Each chunk starts from a guess at the costs of what follows it: those of a
conversation's end. Passes over the cut places then put in the true costs and work backwards until they
differ from the former ones by a constant only, from where on all choices stay the same. Few rows
usually suffice. A long stretch in which every row is deleted hands a correction on by one chunk a pass.
The edits are traced forward through the chunks, by the stitched costs.

Rows are taken by turn, those without one first; rows of one turn by role and text. Null roles and
texts count as one space. The text of a turn is blank if it has only ASCII white space, a repeat if the
same role and text came before, and truncated if it doesn't end with a full stop, an exclamation or a
question mark. Only the first fault counts. An empty table gives an empty result. Other columns play no
part, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.common import saved
from mercato.llm.regular_sampling import numbered

#: Rows of a chunk, as a power of two.
CHUNK_BITS = 14
#: Rows that a task hands over at once.
ROWS_AT_ONCE = 50_000

#: States: 0 nothing yet, 1 after the system turn, 2 after a user's, 3 after an assistant's.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
FITTING = ((2, "user"), (2, "user"), (3, "assistant"), (2, "user"))
LEGAL = {"su", "ua", "au"}
FAULTS = {"b": "blank", "d": "duplicate", "t": "truncated"}
DELETE, INSERT, RENAME, TRUNCATED = 2, 5, 1, 5

Costs = tuple[int, ...]
#: Costs of what is left to do at a conversation's end, by state.
END: Costs = (0, 2 * INSERT, INSERT, 0)


def _edits(state: int, role: str, fault: str) -> list[tuple[str, int, int, str | None]]:
    """Initial, next state, cost and new role of what can be done with a row, in ASCII order."""
    found: list[tuple[str, int, int, str | None]] = [("D", state, DELETE, None)]
    if fault not in "bd":
        more = TRUNCATED if fault == "t" else 0
        if role in FOLLOWS[state]:
            found.append(("K", FOLLOWS[state][role], more, None))
        found.append(("R", FITTING[state][0], RENAME + more, FITTING[state][1]))
    return found


@cache
def costs_before(after: Costs, role: str, fault: str) -> tuple[Costs, int]:
    """Costs from before a row to the end, less their least one, and that one; from those after the row."""
    found = [min(cost + after[to] for _, to, cost, _ in _edits(s, role, fault)) for s in range(4)]
    for _ in range(3):
        found = [min(c, INSERT + found[FITTING[s][0]]) for s, c in enumerate(found)]
    return tuple(c - min(found) for c in found), min(found)


@cache
def chosen(after: Costs, role: str, fault: str, state: int) -> tuple[tuple[tuple[str, str | None], ...], int]:
    """Edits (initial and new role) up to and with a row, the first in ASCII order of the cheapest; next state."""
    before, least = costs_before(after, role, fault)
    done: list[tuple[str, str | None]] = []
    while True:
        cheapest = {e: (to, new) for e, to, cost, new in _edits(state, role, fault) if cost + after[to] == before[state] + least}
        if "D" not in cheapest and INSERT + before[FITTING[state][0]] == before[state]:
            done.append(("I", FITTING[state][1]))
            state = FITTING[state][0]
            continue
        edit = min(cheapest)
        return (*done, (edit, cheapest[edit][1])), cheapest[edit][0]


def closing(state: int) -> list[tuple[str, str | None]]:
    """Inserts that end a conversation."""
    done: list[tuple[str, str | None]] = []
    while END[state]:
        done.append(("I", FITTING[state][1]))
        state = FITTING[state][0]
    return done


def costs_through(roles: str, faults: str, after: Costs) -> list[Costs]:
    """Costs after each row of a chunk, and before the first one at the end of the list; the last row's come first."""
    found = [after]
    for role, fault in zip(reversed(roles), reversed(faults), strict=True):
        found.append(costs_before(found[-1], role, fault)[0])
    return found


def corrected(roles: str, faults: str, old: Costs, new: Costs, before: Costs) -> Costs:
    """Costs before a chunk if those after it are new instead of old; stops where the two agree."""
    for role, fault in zip(reversed(roles), reversed(faults), strict=True):
        if old == new:
            return before
        old, new = costs_before(old, role, fault)[0], costs_before(new, role, fault)[0]
    return new


def _ordered(turns: DataFrame, key: str) -> DataFrame:
    """conversation, turn, role, text and number of all rows, in order."""
    space = F.lit(" ")
    rows = turns.select(F.col(key).alias("conversation"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    by = ["conversation", "turn", "role", "text", "_row"]
    return numbered(rows.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*by), by, "number").drop("_row")


def _chunks(rows: DataFrame) -> DataFrame:
    """conversation, first and last number, roles and faults (a letter for each row) of all chunks."""
    first = rows.groupBy("conversation", "role", F.sha2("text", 256)).agg(F.min("number").alias("number"))
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    alone = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "b")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t")
        .otherwise("-")
    )
    letters = rows.select("conversation", "number", role.alias("role"), alone.alias("alone"))
    met = letters.join(first.select("number", F.lit(True).alias("new")), "number", "left")
    fault = F.when((F.col("alone") != "b") & F.col("new").isNull(), "d").otherwise(F.col("alone"))
    listed = F.array_sort(F.collect_list(F.struct("number", "role", fault.alias("fault"))))
    grouped = met.groupBy("conversation", F.shiftright("number", CHUNK_BITS).alias("chunk")).agg(listed.alias("rows"))
    return grouped.select(
        "conversation", F.col("rows")[0]["number"].alias("first"), F.element_at("rows", -1)["number"].alias("last"), F.array_join("rows.role", "").alias("roles"), F.array_join("rows.fault", "").alias("faults")
    )


def _stitched(cut: DataFrame) -> DataFrame:
    """Chunks that may go on in others, with the true costs after each, and its state and last role at its start.

    There is one such chunk for each cut and side, so that these tables are small.
    """
    conversation = cut.schema["conversation"].dataType.simpleString()

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.to_pydict()
            before = []
            for roles, faults, old, new, known in zip(*(columns[c] for c in ("roles", "faults", "after", "arriving", "before")), strict=True):
                if known is None:
                    before.append(costs_through(roles, faults, tuple(new))[-1])
                else:
                    before.append(corrected(roles, faults, tuple(old), tuple(new), tuple(known)))
            columns |= {"after": columns["arriving"], "before": before}
            del columns["arriving"]
            yield pa.RecordBatch.from_pydict(columns, pa.schema([f if f.name != "before" else pa.field("before", pa.list_(pa.int64())) for f in batch.schema if f.name != "arriving"]))

    kinds = f"conversation {conversation}, first long, last long, roles string, faults string, after array<long>, before array<long>"
    end, none = F.lit(list(END)).cast("array<long>"), F.lit(None).cast("array<long>")
    chunks = saved(cut.select("*", end.alias("after"), none.alias("before"), end.alias("arriving")).mapInArrow(guess, kinds), "chunk-costs")
    while True:
        following = chunks.select((F.col("first") - 1).alias("last"), F.col("conversation").alias("_next"), F.col("before").alias("arriving"))
        met = chunks.join(following, "last", "left").withColumn("arriving", F.when(F.col("conversation").eqNullSafe(F.col("_next")), F.col("arriving")))
        if met.filter("arriving != after").isEmpty():
            break
        chunks = saved(met.select(*chunks.columns, F.coalesce("arriving", "after").alias("arriving")).mapInArrow(guess, kinds), "chunk-costs")

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (None, None, 0, "")  # conversation, last number, state and role
        for batch in batches:
            columns = batch.to_pydict()
            columns |= {"state": [], "role_before": []}
            for own, first, last, roles, faults, after in zip(*(columns[c] for c in ("conversation", "first", "last", "roles", "faults", "after")), strict=True):
                state, role = held[2:] if held[:2] == (own, first - 1) else (0, "")
                columns["state"].append(state)
                columns["role_before"].append(role)
                costs = costs_through(roles, faults, tuple(after))
                for i in range(len(roles)):
                    state = chosen(costs[len(roles) - 1 - i], roles[i], faults[i], state)[1]
                held = (own, last, state, roles[-1])
            yield pa.RecordBatch.from_pydict(columns, pa.schema([*batch.schema, pa.field("state", pa.int32()), pa.field("role_before", pa.string())]))

    ends = F.col("arriving").isNull().alias("ends")
    inside = met.select("conversation", "first", "last", "roles", "faults", "after", ends)
    dealt = inside.repartition("conversation").sortWithinPartitions("conversation", "first")
    return dealt.mapInArrow(enter, f"conversation {conversation}, first long, last long, roles string, faults string, after array<long>, ends boolean, state int, role_before string")


def _trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each chunk, one row each."""
    names = ("number", "step", "fault", "illegal", "edit", "new_role")
    kinds = (pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.string(), pa.string())
    found: list[tuple] = []

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names)

    for batch in batches:
        columns = [batch.column(c) for c in ("first", "roles", "faults", "after", "state", "role_before", "ends")]
        for row in zip(*columns, strict=True):
            first, roles, faults, after, state, last, ends = (x.as_py() for x in row)
            costs, step = costs_through(roles, faults, tuple(after)), 0
            for i, (role, fault) in enumerate(zip(roles, faults, strict=True)):
                edits, state = chosen(costs[len(roles) - 1 - i], role, fault, state)
                for step, (edit, new) in enumerate(edits):
                    own = edit != "I"
                    found.append((first + i, step, FAULTS.get(fault) if own else None, own and last != "" and last + role not in LEGAL, edit, new))
                last = role
                if len(found) >= ROWS_AT_ONCE:
                    yield out()
                    found.clear()
            if ends:
                found += [(first + len(roles) - 1, step + n, None, False, edit, new) for n, (edit, new) in enumerate(closing(state), 1)]
    if found:
        yield out()


def repairs(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """The edits that repair each conversation, in order of number and step.

    key, number, step; edit (D, I, K or R) and its cost; turn, old_role, fault and illegal (whether its role
    may not follow that of the row before), which are null for inserted turns; and the role and text that
    the row has or gets. Deleted rows are among them.
    """
    rows = _ordered(turns, key)
    chunks = saved(_chunks(rows), "chunks")
    within = (1 << CHUNK_BITS) - 1
    cut = (F.col("first").bitwiseAND(within) == 0) | (F.col("last").bitwiseAND(within) == within)
    whole = chunks.filter(~cut).select("*", F.lit(list(END)).cast("array<long>").alias("after"), F.lit(True).alias("ends"), F.lit(0).alias("state"), F.lit("").alias("role_before"))
    traced = whole.union(_stitched(chunks.filter(cut)).select(*whole.columns)).mapInArrow(
        _trace, "number long, step int, fault string, illegal boolean, edit string, new_role string"
    )
    inserted = F.col("edit") == "I"
    stays = F.when((F.col("fault") == "truncated") & (F.col("edit") != "D"), TRUNCATED).otherwise(0)
    cost = F.when(inserted, INSERT).when(F.col("edit") == "D", DELETE).when(F.col("edit") == "R", RENAME).otherwise(0)
    return traced.join(rows, "number").select(
        F.col("conversation").alias(key), "number", "step", "edit", (cost + stays).cast("long").alias("cost"),
        F.when(~inserted, F.col("turn")).alias("turn"), F.when(~inserted, F.col("role")).alias("old_role"), "fault", F.when(~inserted, F.col("illegal")).alias("illegal"),
        F.coalesce("new_role", "role").alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )


def summaries(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """What was wrong with each conversation, its edits' initials, their cost, and a digest of its repaired turns.

    gaps: missing turn numbers between the first and the last. The digest is of role:text lines. As a digest
    must read its text in order, each conversation streams through one task, which holds a batch of rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
        own, at = None, None

        def out() -> pa.RecordBatch:
            gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
            values = [gaps, *counts.values(), "".join(audit), digest.hexdigest()]
            return pa.RecordBatch.from_arrays([own, *(pa.array([v]) for v in values)], [key, *names])

        for batch in batches:
            ids = batch.column(key)
            for i, row in enumerate(batch.drop_columns([key]).to_pylist()):
                if own is None or ids[i].as_py() != at:
                    if own is not None:
                        yield out()
                    own, at = ids.slice(i, 1), ids[i].as_py()
                    turns, counts, audit, digest, lines = [], dict.fromkeys(names[1:6], 0), [], sha256(), 0
                audit.append(row["edit"])
                counts["cost"] += row["cost"]
                counts["illegal"] += bool(row["illegal"])
                if row["fault"]:
                    counts[row["fault"]] += 1
                if row["turn"] is not None and (not turns or row["turn"] != turns[1]):
                    turns = [turns[0] if turns else row["turn"], row["turn"], turns[2] + 1 if turns else 1]
                if row["edit"] != "D":
                    digest.update(("\n" * (lines > 0) + f"{row['role']}:{row['text']}").encode("utf-8", "surrogatepass"))
                    lines += 1
        if own is not None:
            yield out()

    kept = repaired.select(key, "number", "step", "edit", "cost", "turn", "fault", "illegal", "role", F.when(F.col("edit") != "D", F.col("text")).alias("text"))
    dealt = kept.repartition(key).sortWithinPartitions(key, "number", "step")
    kind = repaired.schema[key].dataType.simpleString()
    return dealt.mapInArrow(run, f"`{key}` {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
