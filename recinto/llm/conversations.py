"""Conversation repair: the cheapest edits that make user and assistant take turns.

A sound conversation may open with a system turn, then user and assistant
alternate, and the assistant has the last word. A turn can be kept, given another
role or deleted, and an empty one can be inserted; blank turns and repetitions of
an earlier turn have to go.

Which edits are cheapest depends only on the sequence of roles and faults, and most
conversations follow few such patterns. So every distinct pattern is solved once:

1. Re-Pair compresses the patterns into a grammar: the most frequent pair of
   neighbouring symbols becomes a rule, again and again.
2. Each symbol has a transfer matrix: from every state of the alternation to every
   other one, the least cost and the edits that reach it. A rule's matrix is the
   min-plus product of its two parts' matrices, computed once, from the bottom up.
   The edits of a product are a rope: they point to those of its parts.
3. A pattern's matrix is the product of the few symbols that the grammar leaves.

Long conversations are cut into blocks, whose matrices are joined in the end, so
their length does not burden a single task. Only the edited turns of a conversation
pass through one task, one after the other, without being gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, groupby, islice
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from recinto.operators.sequence import with_global_position
from recinto.session import stage

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What a truncated turn adds if it is not deleted.
TRUNCATED_COST = 1

#: The symbols of a pattern: a row for each fault, a column for each role's initial, the last one for any other.
INITIALS = "sua"
SOUND, TRUNCATED, DUPLICATE, BLANK = "suax", "SUAX", "1234", "5678"
#: Neighbouring initials that a sound conversation may have.
LEGAL = {"su", "ua", "au"}
BLANKS = " \t\n\x0b\f\r"

#: States of the alternation: nothing yet, after the system's, the user's and the assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Inserted turns that complete a conversation, by the state it ends in.
ENDINGS = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}

#: Turns of a conversation that one pattern describes at most.
BLOCK_TURNS = 4096
#: Characters by which the texts of turns with equal numbers are put in order.
KEY_CHARACTERS = 100
#: Symbols that one grammar is made for, at least one pattern.
GRAMMAR_SYMBOLS = 1 << 20
#: A pair becomes a rule while it makes up this part of all symbols, and occurs twice.
LEAST_SHARE = 1 / 1000

#: Turns or conversations that a task hands on at once.
BATCH_TURNS = 1000

#: Edits as a text, or as a pair of earlier and later edits.
Rope = Any
#: (from state, to state) -> (cost, edits).
Transfer = dict[tuple[int, int], tuple[int, Rope]]


def letters(rope: Rope) -> Iterator[str]:
    """The edits of a rope in order."""
    waiting = [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            yield from part
        else:
            waiting += [part[1], part[0]]


def comes_first(a: Rope, b: Rope) -> bool:
    """Whether the edits ``a`` sort before ``b``. Neither starts with the other, as their costs are equal."""
    while isinstance(a, tuple) and isinstance(b, tuple) and a[0] is b[0]:
        a, b = a[1], b[1]
    return next((x < y for x, y in zip(letters(a), letters(b)) if x != y), False)


def _offer(table: Transfer, way: tuple[int, int], cost: int, edits: Rope) -> None:
    """Take over a way that is cheaper than the known one, or as cheap and first in the alphabet."""
    known = table.get(way)
    if known is None or cost < known[0] or (cost == known[0] and comes_first(edits, known[1])):
        table[way] = cost, edits


def symbol_transfer(symbol: str) -> Transfer:
    """What one turn can become from every state, with turns inserted before it."""
    table: Transfer = {}
    row = next(r for r in (SOUND, TRUNCATED, DUPLICATE, BLANK) if symbol in r)
    initial = SOUND[row.index(symbol)]
    extra = TRUNCATED_COST if row == TRUNCATED else 0
    for start in range(4):
        state = start
        for inserted in range(3):
            cost, edits = inserted * COSTS[INSERT], INSERT * inserted
            _offer(table, (start, state), cost + COSTS[DELETE], edits + DELETE)
            if row in (SOUND, TRUNCATED):
                for role in "ua":
                    if state in AFTER[role]:
                        _offer(table, (start, AFTER[role][state]), cost + extra + COSTS[REROLE], edits + REROLE)
                if state in AFTER.get(initial, {}):
                    _offer(table, (start, AFTER[initial][state]), cost + extra + COSTS[KEEP], edits + KEEP)
            state = ASSISTANT if state == USER else USER
    return table


def joined(first: Transfer, second: Transfer) -> Transfer:
    """The min-plus product: the cheapest ways through two successive parts."""
    table: Transfer = {}
    for (start, between), (cost, edits) in first.items():
        for end in range(4):
            if (way := second.get((between, end))) is not None:
                _offer(table, (start, end), cost + way[0], (edits, way[1]))
    return table


def product(parts: Iterable[Transfer]) -> Transfer:
    """The product of successive parts, none of them if there are none.

    Neighbours of equal size are joined first, so ropes stay shallow.
    """
    waiting: list[tuple[int, Transfer]] = []
    for part in parts:
        size = 1
        while waiting and waiting[-1][0] == size:
            size, part = 2 * size, joined(waiting.pop()[1], part)
        waiting.append((size, part))
    return reduce(lambda later, earlier: joined(earlier[1], later), reversed(waiting[:-1]), waiting[-1][1]) if waiting else {}


def re_pair(symbols: np.ndarray, first_rule: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """The sequence with frequent pairs replaced by rules, numbered from ``first_rule``, and the rules' two parts.

    Negative numbers separate sequences; no rule spans them.
    """
    rules: list[tuple[int, int]] = []
    least = max(2, int(len(symbols) * LEAST_SHARE))
    while len(symbols) > 1:
        known = first_rule + len(rules)
        pairs = np.where((symbols[:-1] >= 0) & (symbols[1:] >= 0), symbols[:-1] * known + symbols[1:], known * known)
        counts = np.bincount(pairs, minlength=known * known + 1)[:-1]
        best = int(counts.argmax())
        if counts[best] < least:
            break
        found = np.flatnonzero(pairs == best)
        # In a run of equal symbols every other pair is taken, as neighbouring ones overlap.
        begins = np.flatnonzero(np.diff(found, prepend=-2) != 1)
        run_starts = np.repeat(found[begins], np.diff(np.append(begins, len(found))))
        found = found[(found - run_starts) % 2 == 0]
        symbols[found] = known
        symbols = np.delete(symbols, found + 1)
        rules.append(divmod(best, known))
    return symbols, rules


def solve_patterns(patterns: list[str]) -> list[Transfer]:
    """The transfer matrix of every pattern."""
    alphabet = SOUND + TRUNCATED + DUPLICATE + BLANK
    numbers = np.full(128, -1)
    numbers[[ord(s) for s in alphabet]] = np.arange(len(alphabet))
    left, rules = re_pair(numbers[np.frombuffer("\n".join([*patterns, ""]).encode(), np.uint8)], len(alphabet))
    transfers = [symbol_transfer(s) for s in alphabet]
    for a, b in rules:
        transfers.append(joined(transfers[a], transfers[b]))
    ends = np.flatnonzero(left < 0)
    return [product(transfers[s] for s in part[part >= 0].tolist()) for part in np.split(left, ends)[:-1]]


def _initials(pattern: str) -> str:
    return pattern.translate(str.maketrans(TRUNCATED + DUPLICATE + BLANK, SOUND * 3))


def _pattern_table(blocks: DataFrame) -> DataFrame:
    """(pattern, ways): the transfer matrix of every distinct pattern."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            patterns = batch.column("pattern").to_pylist()
            before = np.cumsum([0, *map(len, patterns)]) // GRAMMAR_SYMBOLS
            for _, group in groupby(range(len(patterns)), lambda i: before[i]):
                some = [patterns[i] for i in group]
                rows = [
                    {"pattern": p, "ways": [{"start": a, "end": b, "cost": c, "edits": "".join(letters(e))} for (a, b), (c, e) in t.items()]}
                    for p, t in zip(some, solve_patterns(some))
                ]
                yield pa.RecordBatch.from_pylist(rows, WAYS)

    return blocks.select("pattern").distinct().mapInArrow(solve, "pattern string, ways array<struct<start int, end int, cost long, edits string>>")


WAYS = pa.schema(
    {
        "pattern": pa.string(),
        "ways": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "cost": pa.int64(), "edits": pa.string()})),
    }
)
COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")


def _plan(conv_id: Any, parts: Iterable[dict]) -> dict:
    """The counts and the cheapest edits of a conversation that comes in blocks."""
    found, last = dict.fromkeys(COUNTS, 0), ""

    def transfers() -> Iterator[Transfer]:
        nonlocal last
        for part in parts:
            roles = last + _initials(part["pattern"])
            found["illegal"] += sum(a + b not in LEGAL for a, b in zip(roles, roles[1:]))
            for name, symbols in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED)):
                found[name] += sum(map(part["pattern"].count, symbols))
            last = roles[-1]
            yield {(w["start"], w["end"]): (w["cost"], w["edits"]) for w in part["ways"]}

    best: Transfer = {}
    for (start, end), (cost, edits) in product(transfers()).items():
        if start == START:
            _offer(best, (START, START), cost + ENDINGS[end] * COSTS[INSERT], (edits, INSERT * ENDINGS[end]))
    found["cost"], edits = best[START, START]
    return {"conv_id": conv_id, **found, "audit": "".join(letters(edits))}


def _plans(blocks: DataFrame) -> DataFrame:
    """(conv_id, blank, duplicate, truncated, illegal, cost, audit) of every conversation in (conv_id, block, pattern, ways)."""
    result = StructType([blocks.schema["conv_id"], *[StructField(c, LongType()) for c in COUNTS], StructField("audit", StringType())])
    schema = _arrow_schema(blocks.sparkSession, result)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        plans = (_plan(conv_id, parts) for conv_id, parts in groupby(rows, lambda row: row["conv_id"]))
        while some := list(islice(plans, BATCH_TURNS)):
            yield pa.RecordBatch.from_pylist(some, schema)

    return blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(finish, result)


def _arrow_schema(spark, schema: StructType) -> pa.Schema:
    return spark.createDataFrame([], schema).toArrow().schema


def _fault(first: Column) -> Column:
    """The row of symbols for a turn's first fault; ``first`` tells whether no earlier turn is equal."""
    end = F.rtrim("text", F.lit(BLANKS))
    return (
        F.when(end == "", F.lit(BLANK))
        .when(~first, F.lit(DUPLICATE))
        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), F.lit(TRUNCATED))
        .otherwise(F.lit(SOUND))
    )


def _planned(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The turns with their place in the order of all conversations, and the plan of every conversation."""
    whole = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    # Spark samples the keys of a sort, so long texts are told apart by a digest.
    order = [*(F.asc_nulls_first(c) for c in ("conv_id", "turn", "role")), F.left("text", F.lit(KEY_CHARACTERS)).asc(), F.md5("text").asc()]
    placed = with_global_position(whole, order, "place")
    firsts = placed.groupBy("conv_id", "role", F.md5("text")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    role = F.instr(F.lit(INITIALS), F.left("role", F.lit(1)))
    at = F.when((role == 0) | (F.col("role") == ""), len(SOUND)).otherwise(role)
    marked = placed.select("conv_id", "place", at.alias("at"), *[_fault(F.lit(f)).alias(n) for n, f in (("if_first", True), ("if_later", False))])
    symbol = F.substr(F.when(F.col("is_first"), F.col("if_first")).otherwise(F.col("if_later")), F.col("at"), F.lit(1))
    symbols = marked.join(firsts, "place", "left").select("conv_id", F.struct("place", symbol.alias("symbol")).alias("s"))
    blocks = symbols.groupBy("conv_id", F.floor(F.col("s.place") / BLOCK_TURNS).alias("block")).agg(F.array_sort(F.collect_list("s")).alias("s"))
    blocks = stage(blocks.select("conv_id", "block", F.array_join("s.symbol", "").alias("pattern")), "conversations-patterns")
    return placed, _plans(blocks.join(_pattern_table(blocks), "pattern").select("conv_id", "block", "pattern", "ways"))


def _edited(turns: DataFrame) -> DataFrame:
    """Every conversation's plan, followed by its turns in order (their ``plan`` is NULL); a conversation stays in one task."""
    placed, plans = _planned(turns)
    header = plans.select("conv_id", F.lit(0).cast("long").alias("place"), F.struct(*COUNTS, "audit").alias("plan"))
    rows = header.unionByName(placed, allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "plan", "turn", "role", "text")


class _Conversation:
    """Applies a conversation's edits to its turns as they pass by."""

    def __init__(self, conv_id: Any, plan: dict):
        self.conv_id, self.plan = conv_id, plan
        self._audit, self._at, self._last = plan["audit"], 0, ""

    def _new_role(self) -> str:
        return "assistant" if self._last == "u" else "user"

    def inserted(self) -> Iterator[tuple[str, str, str]]:
        """(edit, role, text) of the turns that are inserted next."""
        while self._audit[self._at : self._at + 1] == INSERT:
            role = self._new_role()
            self._at, self._last = self._at + 1, role[0]
            yield INSERT, role, ""

    def next_turns(self, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        """(edit, role, text) of what becomes of the next turn, and of those inserted before it."""
        yield from self.inserted()
        edit = self._audit[self._at]
        self._at += 1
        if edit != DELETE:
            role = self._new_role() if edit == REROLE else role
            self._last = role[0]
            yield edit, role, text


def _retold(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Conversation, bool, int | None, Iterator[tuple[str, str, str]]]]:
    """(conversation, whether it ends, turn number, repaired turns) for every turn, and for what is inserted at each end."""
    conversation = None
    for batch in batches:
        for conv_id, plan, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if plan is None:
                yield conversation, False, turn, conversation.next_turns(role, text)
                continue
            if conversation is not None:
                yield conversation, True, None, conversation.inserted()
            conversation = _Conversation(conv_id, plan)
    if conversation is not None:
        yield conversation, True, None, conversation.inserted()


def repair(turns: DataFrame) -> DataFrame:
    """(conv_id, place, edit, role, text): the repaired turns of every conversation, counted from 1.

    ``turns`` has the columns conv_id, turn, role and text; others are ignored. Turns are taken in
    the order of their number, NULL first, equal ones in the order of role and text. NULL roles and texts count as
    empty, a NULL conv_id as a conversation of its own. ``edit`` is K for a kept
    turn, R for one with a new role and I for an inserted one. A conversation of which nothing is left
    has no rows.
    """
    schema = StructType([turns.schema["conv_id"], StructField("place", LongType()), *[StructField(c, StringType()) for c in ("edit", "role", "text")]])
    arrow = _arrow_schema(turns.sparkSession, schema)

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, place = [], 0
        for conversation, ended, _, repaired in _retold(batches):
            for edit, role, text in repaired:
                place += 1
                rows.append({"conv_id": conversation.conv_id, "place": place, "edit": edit, "role": role, "text": text})
            if ended:
                place = 0
            if len(rows) >= BATCH_TURNS:
                yield pa.RecordBatch.from_pylist(rows, arrow)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, arrow)

    return _edited(turns).mapInArrow(tell, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256) of every conversation.

    ``gaps`` counts missing turn numbers, the next three the turns by their first fault, ``illegal``
    the neighbouring turns whose roles may not follow each other. ``audit`` has the initials of all edits in
    order, of equally cheap ones the first in the alphabet. The digest is that of the repaired
    turns as ``role:text``, joined by line feeds. See :func:`repair` for odd rows.
    """
    numbers = [StructField(c, LongType()) for c in ("gaps", *COUNTS)]
    schema = StructType([turns.schema["conv_id"], *numbers, StructField("audit", StringType()), StructField("repaired_sha256", StringType())])
    arrow = _arrow_schema(turns.sparkSession, schema)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, digest, between, lowest, highest, distinct = [], hashlib.sha256(), b"", None, None, 0
        for conversation, ended, turn, repaired in _retold(batches):
            for _, role, text in repaired:
                digest.update(between + f"{role}:{text}".encode("utf-8", "surrogatepass"))
                between = b"\n"
            if ended:
                gaps = highest - lowest + 1 - distinct if distinct else 0
                rows.append({"conv_id": conversation.conv_id, "gaps": gaps, **conversation.plan, "repaired_sha256": digest.hexdigest()})
                digest, between, lowest, highest, distinct = hashlib.sha256(), b"", None, None, 0
            elif turn is not None and turn != highest:
                lowest, highest, distinct = turn if lowest is None else lowest, turn, distinct + 1
            if len(rows) >= BATCH_TURNS:
                yield pa.RecordBatch.from_pylist(rows, arrow)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, arrow)

    return _edited(turns).mapInArrow(report, schema)
