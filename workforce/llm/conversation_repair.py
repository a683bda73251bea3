"""Mending the structure of conversations with the fewest edits.

A sound conversation is an optional system turn, then pairs of a user and an assistant turn.
Edits lead through a lattice: one axis counts the turns read, the other says which role came
last. Searches from its start and its end meet half-way and together find the cheapest edits.
"""

import hashlib
import heapq
from functools import lru_cache
from itertools import groupby
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
# Added for each turn that stays although its text breaks off.
TRUNCATED_COST = 3
WHITE_SPACE = " \t\n\x0b\x0c\r"
# What follows what: the role that came last ("" at the start) and the initials that may come next.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
MENDED_ROLE = {"u": "user", "a": "assistant"}
ENDS = ("", "a")

EDITS = "conv_id {}, position long, edit string, fault string, turn long, old_role string, role string, text string, cost long"
SUMMARY = (
    "conv_id {}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
_TEXT_IN_MEMORY = 1 << 23
_REMEMBERED = 1 << 12
_ROWS_AT_ONCE = 2_000
_CHARACTERS_AT_ONCE = 1 << 22


def _steps(code: str) -> list[tuple[str, str, int, str]]:
    """Edits that read one turn: role before, edit, cost, role after.

    The turn's code is ``-`` where it has to go, else its role's initial, upper-case if truncated.
    """
    found = []
    for last, following in NEXT.items():
        found.append((last, DELETE, COSTS[DELETE], last))
        if code != "-":
            extra = TRUNCATED_COST if code.isupper() else 0
            found.append((last, REROLE, COSTS[REROLE] + extra, following[-1]))
            if code.lower() in following:
                found.append((last, KEEP, COSTS[KEEP] + extra, code.lower()))
    return found


_INSERTS = [(last, INSERT, COSTS[INSERT], following[-1]) for last, following in NEXT.items()]
_STEPS = {code: _steps(code) for code in "-suaxSUAX"}


def cheapest_edits(codes: str) -> tuple[int, str]:
    """The least cost of a repair and its edits; among equally cheap ones the first in ASCII order."""
    count = len(codes)

    def onward(node):
        at, last = node
        for before, edit, cost, after in _INSERTS:
            if before == last:
                yield edit, cost, (at, after)
        for before, edit, cost, after in _STEPS[codes[at]] if at < count else ():
            if before == last:
                yield edit, cost, (at + 1, after)

    def back(node):
        at, last = node
        for before, edit, cost, after in _INSERTS:
            if after == last:
                yield edit, cost, (at, before)
        for before, edit, cost, after in _STEPS[codes[at - 1]] if at else ():
            if after == last:
                yield edit, cost, (at - 1, before)

    start = (0, "")
    known = ({start: 0}, {(count, last): 0 for last in ENDS})
    heaps = [[(0, node) for node in side] for side in known]
    done = (set(), set())
    best = min((known[0][node] + known[1][node] for node in known[0] if node in known[1]), default=float("inf"))
    # Cheaper crossings are ruled out once the two nearest open nodes are dearer than the best; equal ones are all found.
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(len(heaps[1]) < len(heaps[0]))
        cost, node = heapq.heappop(heaps[side])
        if node in done[side]:
            continue
        done[side].add(node)
        for _, step, other in (back if side else onward)(node):
            total = cost + step
            if total < known[side].get(other, float("inf")):
                known[side][other] = total
                heapq.heappush(heaps[side], (total, other))
            best = min(best, total + known[1 - side].get(other, float("inf")))

    # Nodes of the forward search from which a crossing leads on to a cheapest repair.
    ahead, behind = known
    leading = {v for v in ahead for _, step, w in onward(v) if ahead[v] + step + behind.get(w, float("inf")) == best}
    waiting = list(leading)
    while waiting:
        node = waiting.pop()
        for _, step, before in back(node):
            if before not in leading and ahead.get(before, float("inf")) + step == ahead[node]:
                leading.add(before)
                waiting.append(before)
    # Edits tell the role after them, so the least repair takes the least edit at each node.
    node, cost, edits = start, 0, []
    while node[0] < count or node[1] not in ENDS:
        edit, cost, node = min(
            (edit, cost + step, w)
            for edit, step, w in onward(node)
            if cost + step + behind.get(w, float("inf")) == best or (w in leading and ahead[w] == cost + step)
        )
        edits.append(edit)
    return best, "".join(edits)


_remembered = lru_cache(_REMEMBERED)(cheapest_edits)


def _plan(codes: str) -> str:
    return (_remembered if len(codes) < 64 else cheapest_edits)(codes)[1]


def _batches(rows, schema: pa.Schema, text: int | None = None):
    """Rows as Arrow batches of bounded size; ``text`` is the place of the long column."""
    part, characters = [], 0
    for row in rows:
        part.append(row)
        characters += len(row[text]) if text is not None else 0
        if len(part) == _ROWS_AT_ONCE or characters > _CHARACTERS_AT_ONCE:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in part], schema)
            part, characters = [], 0
    if part:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in part], schema)


def _rows(batches):
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


class _Conversation:
    """What a repair needs to know of each turn. The texts wait in a file once they are many."""

    def __init__(self, key):
        self.key, self.turns, self.codes, self.seen = key, [], [], set()
        self.texts = SpooledTemporaryFile(_TEXT_IN_MEMORY)

    def add(self, turn, role: str, text: str, fault: str | None) -> None:
        data = text.encode()
        mark = hashlib.blake2b(role.encode() + b"\0" + data, digest_size=16).digest()
        if fault != "blank" and mark in self.seen:
            fault = "duplicate"
        self.seen.add(mark)
        code = "-" if fault in ("blank", "duplicate") else role[0] if role[:1] in MENDED_ROLE or role[:1] == "s" else "x"
        self.codes.append(code.upper() if fault == "truncated" else code)
        self.turns.append((turn, role, fault, len(data)))
        self.texts.write(data)

    def edits(self):
        self.texts.seek(0)
        turns, last = iter(zip(self.turns, self.codes, strict=True)), ""
        for position, edit in enumerate(_plan("".join(self.codes))):
            turn = old = fault = new = None
            text, cost = "", COSTS[edit]
            if edit != INSERT:
                (turn, old, fault, size), code = next(turns)
                text = self.texts.read(size).decode()
                cost += TRUNCATED_COST * (edit != DELETE and code.isupper())
            if edit == KEEP:
                last, new = code.lower(), old
            elif edit != DELETE:
                last = NEXT[last][-1]
                new = MENDED_ROLE[last]
            yield self.key, position, edit, fault, turn, old, new, text, cost
        self.texts.close()


def _repair(schema: pa.Schema):
    def edits(batches):
        held = None
        for key, turn, role, text, fault in _rows(batches):
            if held is None or key != held.key:
                if held:
                    yield from held.edits()
                held = _Conversation(key)
            held.add(turn, role, text, fault)
        if held:
            yield from held.edits()

    return lambda batches: _batches(edits(batches), schema, schema.get_field_index("text"))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The edits that give each conversation (``conv_id``, ``turn``, ``role``, ``text``) a sound structure.

    Returns the turns of each conversation in order, those deleted or inserted included:
    ``edit`` (K keep, R change the role, D delete, I insert an empty turn), ``fault`` (blank,
    duplicate or truncated), the role before and after (null where deleted), the text and
    the cost. The rows whose ``role`` is not null are the repaired conversation. Rows of a
    conversation are neighbours in one partition.

    Blank turns and repeats of an earlier turn always go. Turns count in the order of their
    number, nulls first, then of role and text. A null role or text is one space, so it is no
    known role, or blank. A null ``conv_id`` is a conversation of its own. A conversation passes
    through one task, which holds few bytes for each turn and keeps long texts in a file.
    """
    filled = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    )
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated")
    ordered = filled.withColumn("fault", fault).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = EDITS.format(conversations.schema["conv_id"].dataType.simpleString())
    return ordered.mapInArrow(_repair(_arrow_schema(conversations.sparkSession, schema)), schema)


def _arrow_schema(spark, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(spark.createDataFrame([], schema).schema)


def _summaries(schema: pa.Schema):
    def of_conversation(key, rows):
        counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        audit, digest, illegal, total = [], hashlib.sha256(), 0, 0
        before = low = high = None
        distinct, empty = 0, True
        for _, _, edit, fault, turn, old, new, text, cost in rows:
            audit.append(edit)
            total += cost
            if fault:
                counts[fault] += 1
            if edit != INSERT:
                illegal += before is not None and before + old[:1] not in ("su", "ua", "au")
                before = old[:1]
                if turn is not None:
                    distinct += turn != high
                    low, high = turn if low is None else low, turn
            if new is not None:
                digest.update(f"{'' if empty else chr(10)}{new}:{text}".encode())
                empty = False
        gaps = high - low + 1 - distinct if distinct else 0
        return key, gaps, *counts.values(), illegal, total, "".join(audit), digest.hexdigest()

    def run(batches):
        return _batches((of_conversation(key, rows) for key, rows in groupby(_rows(batches), lambda row: row[0])), schema)

    return run


def repair_summaries(edits: DataFrame) -> DataFrame:
    """One row for each conversation in the edits of :func:`repair_conversations`.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose roles may not
    follow each other; both describe the conversation before its repair, as do the counts of
    faults. ``audit`` joins the edits, and ``repaired_sha256`` is the digest of the repaired
    ``role:text`` lines.
    """
    schema = SUMMARY.format(edits.schema["conv_id"].dataType.simpleString())
    return edits.mapInArrow(_summaries(_arrow_schema(edits.sparkSession, schema)), schema)
