"""Repair the structure of conversations with the fewest and lightest edits.

A conversation is sound when its roles read: perhaps a system turn, then user and
assistant turns in pairs. Turns may be kept, given another role or deleted, and
empty ones inserted. The cheapest edits are a shortest path through a lattice of
turns read so far and roles written last.

The path is searched from both ends at once (bidirectional Dijkstra): two heaps
take turns until no path through both can be as cheap as the best one met. All
crossings of the least cost are then compared, and the edits whose initials come
first in the alphabet win.

No conversation has to fit one task. Turns are numbered in one order over the
whole table and cut every so many turns. Each piece is searched for every state
that it can start and end in; the pieces' costs then tell which of these searches
make up the conversation's cheapest path. Only the digest of a repaired
conversation reads its turns one after another, and keeps none of them.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from storeledger.llm.storage import stored
from storeledger.llm.words import text_slices
from storeledger.operators.ranking import with_global_index

# Turns are numbered over the whole table and cut at multiples of this number.
PIECE_TURNS = 256
# Characters of a text that order the turns of equal number and role, before its digest does.
ORDER_CHARS = 64

ORDER = ["id", "turn", "role", "opening", "text_digest"]

RECAST, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
WHITE_SPACE = " \t\n\v\f\r"

# Roles written last: none yet, system, user, assistant. Kept turns may follow by
# the initial of their role; inserted and recast turns are always of the role due.
STATES = "-sua"
KEPT = {("-", "s"): "s", ("-", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
DUE = {"-": "u", "s": "u", "a": "u", "u": "a"}
WHOLE = "-a"
ROLES = {"u": "user", "a": "assistant"}

Node = tuple[int, str]
# Cost of a state that no path leads to.
UNREACHABLE = 1 << 40


def _edits(turn: str, state: str) -> Iterator[tuple[str, int, str]]:
    """``(edit, cost, next state)`` for a turn: its role's initial, upper case if truncated, ``x`` if it has to go."""
    yield "D", DELETE, state
    if turn != "x":
        extra = TRUNCATED if turn.isupper() else 0
        yield "R", RECAST + extra, DUE[state]
        if (state, turn.lower()) in KEPT:
            yield "K", extra, KEPT[state, turn.lower()]


class EditLattice:
    """All ways to edit a run of turns; ``open_end`` allows insertions behind the last one."""

    def __init__(self, turns: str, open_end: bool):
        self.length = len(turns)
        # Edges as (edit, cost, node at the other end), by the node they leave and by the one they lead to.
        self.edges: tuple[dict[Node, list], dict[Node, list]] = ({}, {})
        for at, state in ((at, state) for at in range(self.length + 1) for state in STATES):
            out = [(edit, cost, (at + 1, after)) for edit, cost, after in _edits(turns[at], state)] if at < self.length else []
            if at < self.length or open_end:
                out.append(("I", INSERT, (at, DUE[state])))
            self.edges[0][at, state] = out
            for edit, cost, after in out:
                self.edges[1].setdefault(after, []).append((edit, cost, (at, state)))

    def cheapest(self, start: str, ends: str) -> tuple[int, str]:
        """``(cost, edits)`` of the cheapest path from a state to one of ``ends``; of equal costs the least edits."""
        # Labels hold the best (cost, edits) so far, seen from the start and from the end. Kept turns
        # are free, so nodes of equal cost are settled in the order of turns.
        labels = ({(0, start): (0, "")}, {(self.length, end): (0, "") for end in ends})
        heaps = ([(0, 0, (0, start))], [(0, 0, (self.length, end)) for end in ends])
        settled: tuple[set[Node], set[Node]] = (set(), set())
        best = UNREACHABLE
        while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
            side = 0 if heaps[0][0] <= heaps[1][0] else 1
            cost, _, node = heapq.heappop(heaps[side])
            if node in settled[side]:
                continue
            settled[side].add(node)
            if node in labels[1 - side]:
                best = min(best, cost + labels[1 - side][node][0])
            done = labels[side][node][1]
            for edit, extra, other in self.edges[side].get(node, []):
                label = (cost + extra, edit + done if side else done + edit)
                if other not in settled[side] and (other not in labels[side] or label < labels[side][other]):
                    labels[side][other] = label
                    heapq.heappush(heaps[side], (label[0], self.length - other[0] if side else other[0], other))
        met = labels[0].keys() & labels[1].keys()
        crossings = ((labels[0][node][0] + labels[1][node][0], labels[0][node][1] + labels[1][node][1]) for node in met)
        return min(crossings, default=(UNREACHABLE, ""))


def _piece_paths(turns: pd.Series, first: pd.Series, last: pd.Series) -> pd.DataFrame:
    """Costs, alphabetical ranks and edits of each piece, from every state it can start in to every one it can end in.

    A last piece ends its conversation. The others end right behind a turn, so of
    paths to different states neither is the beginning of the other, and their
    ranks also order the conversations that go on from there.
    """
    found: dict[tuple, tuple] = {}
    for piece in set(zip(turns, first, last)):
        lattice = EditLattice(piece[0], open_end=piece[2])
        paths = [[lattice.cheapest(start, end) for end in ([WHOLE] if piece[2] else STATES)] for start in ("-" if piece[1] else STATES)]
        edits = [[path[1] for path in row] for row in paths]
        found[piece] = [[path[0] for path in row] for row in paths], [[sorted(row).index(e) for e in row] for row in edits], edits
    return pd.DataFrame([found[piece] for piece in zip(turns, first, last)], columns=["costs", "ranks", "edits"])


def _cheapest_states(costs: pd.Series, ranks: pd.Series) -> pd.Series:
    """States, by number, that each piece of a conversation starts and ends in on the cheapest way through all of them."""
    chosen = []
    for piece_costs, piece_ranks in zip(costs, ranks):
        rest, ways = [0], []
        for rows, order in zip(reversed(piece_costs), reversed(piece_ranks)):
            best = [min((c + r, rank, end) for end, (c, rank, r) in enumerate(zip(row, ranked, rest))) for row, ranked in zip(rows, order)]
            rest = [way[0] for way in best]
            ways.append([way[2] for way in best])
        state, path = 0, []
        for ends in reversed(ways):
            path.append({"start": state, "end": ends[state]})
            state = ends[state]
        chosen.append(path)
    return pd.Series(chosen)


def _with_digests(rows: DataFrame) -> DataFrame:
    """``id, repaired_sha256`` from rows sorted by conversation: first one with its ``audit``, then its turns in order."""
    schema = T.StructType([rows.schema["id"], T.StructField("repaired_sha256", T.StringType())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_conversation = None
        for batch in text_slices(batches, "text"):
            done = []
            for conversation, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("id", "audit", "role", "text"))):
                if audit is None:
                    open_conversation.add(role, text)
                    continue
                if open_conversation:
                    done.append(open_conversation)
                open_conversation = _Repaired(conversation, audit)
            yield _finished(done)
        if open_conversation:
            yield _finished([open_conversation])

    def _finished(done: list[_Repaired]) -> pa.RecordBatch:
        ids = pa.array([c.id for c in done], to_arrow_type(schema["id"].dataType))
        return pa.record_batch([ids, pa.array([c.digest() for c in done], pa.string())], names=schema.names)

    return rows.mapInArrow(digests, schema)


class _Repaired:
    """A conversation under repair; it keeps the digest of what it has written, not the turns."""

    def __init__(self, conversation: object, edits: str):
        self.id, self._edits, self._place, self._state, self._sha256 = conversation, edits, 0, "-", hashlib.sha256()

    def _write(self, state: str, role: str, text: str) -> None:
        line = f"{role}:{text}" if self._state == "-" else f"\n{role}:{text}"
        self._sha256.update(line.encode())
        self._state = state

    def _insert(self) -> None:
        while self._edits.startswith("I", self._place):
            due = DUE[self._state]
            self._write(due, ROLES[due], "")
            self._place += 1

    def add(self, role: str, text: str) -> None:
        self._insert()
        edit = self._edits[self._place]
        self._place += 1
        if edit == "K":
            self._write(KEPT[self._state, role[0]], role, text)
        elif edit == "R":
            due = DUE[self._state]
            self._write(due, ROLES[due], text)

    def digest(self) -> str:
        self._insert()
        return self._sha256.hexdigest()


def _judged(rows: DataFrame) -> DataFrame:
    """``id, turn, place, initial, fault`` of every turn; ``place`` numbers all turns of the table in order."""
    initial = F.substring("role", 1, 1)
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    facts = rows.select(
        *ORDER,
        F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"),
        (last == "").alias("blank"),
        (~last.isin(".", "!", "?")).alias("truncated"),
    )
    # The row's place in the scan parts equal rows, so that a row repeated very often is spread over tasks.
    numbered = with_global_index(facts, [*ORDER, F.monotonically_increasing_id()], "place")
    said = ["id", "role", "text_digest"]
    repeated = numbered.groupBy(*said).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    fault = F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first"), "duplicate").when(F.col("truncated"), "truncated")
    return numbered.join(repeated, said, "left").select("id", "turn", "place", "initial", fault.alias("fault"))


def _pieces(judged: DataFrame) -> DataFrame:
    """``id, piece, illegal, costs, ranks, edits``: every piece with its neighbours at odds and its cheapest paths."""
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    listed = F.sort_array(F.collect_list(F.struct("place", "initial", code.alias("code"))))
    cut = judged.groupBy("id", F.floor(F.col("place") / PIECE_TURNS).alias("piece")).agg(listed.alias("listed"))
    in_order = Window.partitionBy("id").orderBy("piece")
    strings = cut.select("id", "piece", *(F.array_join(f"listed.{c}", "").alias(c) for c in ("initial", "code")))
    neighbours = strings.withColumns({"before": F.lag("initial", 1).over(in_order), "next": F.lead("piece").over(in_order)})
    joined = F.concat(F.coalesce(F.right("before", F.lit(1)), F.lit("")), "initial")
    # Pairs may overlap, so they are looked for without being consumed.
    illegal = F.length(joined) - 1 - F.regexp_count(joined, F.lit("(?=su|ua|au)"))
    search = F.pandas_udf(_piece_paths, "costs array<array<bigint>>, ranks array<array<bigint>>, edits array<array<string>>")
    paths = search("code", F.col("before").isNull(), F.col("next").isNull())
    return neighbours.select("id", "piece", illegal.alias("illegal"), paths.alias("paths")).select("id", "piece", "illegal", "paths.*")


def _audits(pieces: DataFrame) -> DataFrame:
    """``id, illegal, cost, audit`` from the pieces of every conversation."""
    listed = F.sort_array(F.collect_list(F.struct("piece", "costs", "ranks")))
    joined = pieces.groupBy("id").agg(listed.alias("listed"))
    choose = F.pandas_udf(_cheapest_states, "array<struct<start: int, end: int>>")
    chosen = joined.select("id", F.col("listed.piece").alias("piece"), choose("listed.costs", "listed.ranks").alias("way"))
    ways = chosen.select("id", F.inline(F.arrays_zip("piece", "way"))).select("id", "piece", "way.start", "way.end")

    def taken(column: str) -> Column:
        return F.col(column)[F.col("start")][F.col("end")]

    parts = pieces.join(ways, ["id", "piece"]).select("id", "piece", "illegal", taken("costs").alias("cost"), taken("edits").alias("edits"))
    in_order = F.sort_array(F.collect_list(F.struct("piece", "edits")))
    return parts.groupBy("id").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.array_join(in_order["edits"], "").alias("audit")
    )


def repaired_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation with its faults, the cheapest repair and a digest of the repaired turns.

    ``id_col``; ``gaps``: turn numbers missing between the least and the
    greatest; ``blank``, ``duplicate`` and ``truncated``: turns without text,
    that repeat an earlier turn's role and text, or that do not end in ``.``,
    ``!`` or ``?``, each turn counted for the first of these only; ``illegal``:
    neighbouring turns whose roles may not follow each other; ``cost`` and
    ``audit``: the price of the edits and their initials (keep, recast, delete,
    insert) in order; ``repaired_sha256``: digest of the repaired turns as
    ``role:text``, joined by line feeds.

    Blank and repeated turns have to go; truncated ones may stay at a price.
    Turns are taken by turn number, those without one first, and equal numbers by
    role and text. A null role or text counts as one space. Repeated rows are
    duplicates of each other. Rows without a conversation id are left out, and an
    empty table gives no rows.
    """
    text = F.coalesce(text_col, F.lit(" "))
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit(" ")).alias("role"),
        F.substring(text, 1, ORDER_CHARS).alias("opening"), F.md5(text).alias("text_digest"), text.alias("text"),
    )
    judged = stored(_judged(rows), "judged-turns")
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = judged.groupBy("id").agg(
        F.coalesce(missing, F.lit(0)).cast("bigint").alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
    )
    audits = stored(_audits(stored(_pieces(judged), "conversation-pieces")), "conversation-audits")
    # A conversation's audit has to be sorted before its turns.
    edited = rows.withColumns({"is_turn": F.lit(True), "audit": F.lit(None).cast("string")})
    edited = edited.unionByName(audits.select("id", "audit", F.lit(False).alias("is_turn")), allowMissingColumns=True)
    edited = edited.repartition("id").sortWithinPartitions("id", "is_turn", *ORDER[1:]).select("id", "audit", "role", "text")
    result = faults.join(audits, "id").join(_with_digests(edited), "id")
    columns = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    return result.select(F.col("id").alias(id_col), *columns)
