"""Repair of conversations whose turns are blank, repeated, cut off or out of role order.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. The cheapest edits that make one so are found by dynamic programming over what the
turns kept so far end with: a vector of four costs for each turn, from the last turn back.

Only every ``sqrt(n)``-th vector is stored. The walk from the first turn on recomputes one block of
vectors at a time and takes, of the edits that lie on a cheapest way, the first by letter.

Long conversations are cut into chunks that many tasks handle: costs from each state to each state
of a chunk give the vector at its end, and the state that its predecessors leave gives its start.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cellfeed.llm.common import append_columns, stored
from cellfeed.operators.ranking import running_sum

#: Turns of one chunk. A chunk is one letter for each turn.
CHUNK_TURNS = 1 << 18
#: One letter for a turn's first fault (none, truncated, blank, duplicate) and role (system, user, assistant, other).
FINE, TRUNCATED, BLANK, DUPLICATE = "suao", "SUAO", "1234", "5678"
DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 2, 1, 5, 5
#: States: nothing kept yet, after a system, a user or an assistant turn. The state after the only new turn that may follow.
FILLED = (2, 2, 3, 2)
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
ROLES = {2: "u", 3: "a"}
NEVER = 1 << 50
#: Costs at the end of a conversation: a user turn needs an answer, a system turn a pair.
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)

Costs = tuple[int, ...]


@functools.cache
def _moves(code: str, state: int) -> list[tuple[str, int, int]]:
    """The edits of a turn by letter: (edit, cost, next state)."""
    moves = [("D", DELETE_COST, state)]
    if code in FINE or code in TRUNCATED:
        extra = TRUNCATED_COST if code in TRUNCATED else 0
        if (state, code.lower()) in KEPT:
            moves.append(("K", extra, KEPT[state, code.lower()]))
        moves.append(("R", extra + REROLE_COST, FILLED[state]))
    return moves


@functools.lru_cache(maxsize=100_000)
def _before(code: str, after: Costs) -> Costs:
    """Costs before a turn from those after it, turns inserted before it included."""
    own = [min(cost + after[to] for _, cost, to in _moves(code, state)) for state in range(4)]
    return tuple(min(own[q], INSERT_COST + own[FILLED[q]], 2 * INSERT_COST + own[FILLED[FILLED[q]]], NEVER) for q in range(4))


def _relative(costs: Costs) -> tuple[Costs, int]:
    """``costs`` less their least, so that few vectors differ, and that least."""
    least = min(costs)
    if least == 0 or least >= NEVER:
        return costs, 0
    return tuple(NEVER if c >= NEVER else c - least for c in costs), least


def crossing_costs(codes: str) -> list[int]:
    """The least cost from each state before a chunk to each state after it, row by row."""
    table = [0] * 16
    for end in range(4):
        costs, total = tuple(0 if q == end else NEVER for q in range(4)), 0
        for code in reversed(codes):
            costs, least = _relative(_before(code, costs))
            total += least
        for q in range(4):
            table[4 * q + end] = min(NEVER, costs[q] + total)
    return table


def cheapest_edits(codes: str, after: Costs, starts: list[int], last: bool) -> list[tuple[str, int]]:
    """For each state of ``starts``, the edits of a chunk and the state it ends in.

    Edits are one word a turn, as pairs of edit and role left (``-`` for none): ``IuKa`` inserts a user
    turn before a kept assistant turn. ``after`` are the costs after the chunk; the ``last`` chunk also gets
    the turns that its conversation lacks at the end.
    """
    stride = max(1, math.isqrt(len(codes)))
    costs, marks = _relative(after)[0], {}
    for at in range(len(codes), 0, -1):
        if at % stride == 0 or at == len(codes):
            marks[at] = costs
        costs = _relative(_before(codes[at - 1], costs))[0]
    states, words = list(starts), [[] for _ in starts]
    for low in range(0, len(codes), stride):
        high = min(low + stride, len(codes))
        block = [marks[high]]
        for at in range(high - 1, low, -1):
            block.append(_relative(_before(codes[at], block[-1]))[0])
        for code, costs in zip(codes[low:high], reversed(block)):
            here = _before(code, costs)
            for k, state in enumerate(states):
                word = ""
                while not word or word[-2] == "I":
                    edits = [(edit, to) for edit, cost, to in _moves(code, state) if cost + costs[to] == here[state]]
                    if INSERT_COST + here[FILLED[state]] == here[state]:
                        edits.append(("I", FILLED[state]))
                    edit, to = min(edits)
                    word += edit + ("-" if edit == "D" else ROLES.get(to, "s"))
                    state = to
                words[k].append(word)
                states[k] = state
    if last:
        for k, state in enumerate(states):
            while AT_END[state]:
                state = FILLED[state]
                words[k][-1] += "I" + ROLES[state]
            states[k] = state
    return [(" ".join(w), s) for w, s in zip(words, states)]


def _each(column: str, new: dict[str, pa.DataType], compute: Callable[..., tuple], *more: str) -> Callable[[], Callable[[pa.Table], dict]]:
    """A function for ``append_columns`` that calls ``compute`` with the columns' values of each row."""
    def make() -> Callable[[pa.Table], dict]:
        def run(table: pa.Table) -> dict:
            found = [compute(*values) for values in zip(*(table.column(c).to_pylist() for c in (column, *more)))]
            return {name: pa.array([f[k] for f in found], kind) for k, (name, kind) in enumerate(new.items())}
        return run
    return make


def _costs_after(crossings: list[list[int]]) -> tuple[list[list[int]], int]:
    """Costs after each chunk of a conversation, and the cost of the whole."""
    after = [AT_END]
    for table in reversed(crossings):
        after.append(tuple(min(NEVER, *(table[4 * q + r] + after[-1][r] for r in range(4))) for q in range(4)))
    return [list(a) for a in after[-2::-1]], after[-1][0]


def _entered_states(ends: list[list[int]]) -> tuple[list[int]]:
    """The state in which each chunk of a conversation starts."""
    states = [0]
    for chunk in ends[:-1]:
        states.append(chunk[states[-1]])
    return (states,)


def _by_chunk(chunks: DataFrame, value: str) -> DataFrame:
    """One row a conversation with ``value`` of its chunks in order."""
    pairs = F.array_sort(F.collect_list(F.struct("_chunk", value)))
    return chunks.groupBy("_conv").agg(F.transform(pairs, lambda x: x[value]).alias(value))


def repair_turns(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> tuple[DataFrame, DataFrame]:
    """The edits of all conversations, and a summary of each.

    ``turns`` has ``conv_id``, ``turn`` (an integer), ``role`` and ``text``; other columns are left out. A
    conversation's turns follow each other by ``turn``, nulls first, then role and text. Null roles and texts
    count as one space, and null ids as one conversation. A turn is blank without a character that
    is not white space, a duplicate if its role and text were seen before, truncated if its last such character
    is not one of ``.!?``; the first of these counts.

    Edits are keep ``K``, rerole ``R``, delete ``D`` and insert ``I`` with an empty text: one row each, numbered by
    ``position`` (of the turn) and ``part``, with the ``turn``, ``role`` and ``text`` that it leaves or deletes.
    Among equally cheap repairs the first by letters is taken. The summary has ``n_turns``, ``gaps`` (missing turn
    numbers), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours out of role order) and ``cost``.
    Conversations without rows are in neither table.
    """
    order = [("_known", True), ("_turn", True), ("role", True), ("text", True)]
    rows = turns.select(F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("_conv"), "conv_id",
                        F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
                        F.col("turn").isNotNull().cast("int").alias("_known"), F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("_turn"), F.lit(1).alias("_one"))
    rows = stored(running_sum(rows, ["_conv"], order, "_one", "position", split_depth=3)
                  .select("_conv", "conv_id", "turn", "role", "text", (F.col("position") - 1).alias("position")), "turns")

    last = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), -1, 1)
    place = F.position(F.substring("role", 1, 1), F.lit("sua"))
    role = F.when((F.length("role") == 0) | (place == 0), 4).otherwise(place)
    marks = rows.select("_conv", "position", role.alias("_role"), F.when(last == "", "b").when(last.isin(".", "!", "?"), "f").otherwise("t").alias("_fault"),
                        F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")).alias("_key"))
    first = marks.groupBy("_conv", "_key").agg(F.min("position").alias("position")).select("_conv", "position", F.lit(True).alias("_first"))
    letters = (F.when(F.col("_fault") == "b", F.lit(BLANK)).when(F.col("_first").isNull(), F.lit(DUPLICATE))
               .when(F.col("_fault") == "t", F.lit(TRUNCATED)).otherwise(F.lit(FINE)))
    coded = marks.join(first, ["_conv", "position"], "left").select("_conv", "position", F.substr(letters, F.col("_role"), F.lit(1)).alias("_code"))
    inside = F.array_sort(F.collect_list(F.struct("position", "_code")))
    chunks = stored(coded.groupBy("_conv", F.floor(F.col("position") / chunk_turns).alias("_chunk"))
                    .agg(F.array_join(F.transform(inside, lambda x: x["_code"]), "").alias("_codes")), "turn-chunks")

    longs = T.ArrayType(T.LongType())
    crossed = append_columns(chunks, _each("_codes", {"_costs": pa.list_(pa.int64())}, lambda codes: (crossing_costs(codes),)), [T.StructField("_costs", longs)])
    ends = append_columns(_by_chunk(crossed, "_costs"), _each("_costs", {"_after": pa.list_(pa.list_(pa.int64())), "cost": pa.int64()}, _costs_after),
                          [T.StructField("_after", T.ArrayType(longs)), T.StructField("cost", T.LongType())]).drop("_costs")
    ends = stored(ends, "chunk-costs")
    after = ends.select("_conv", F.size("_after").alias("_count"), F.posexplode("_after").alias("_chunk", "_after"))

    def walk(codes: str, after: list[int], chunk: int, count: int) -> tuple[list[str], list[int]]:
        found = cheapest_edits(codes, tuple(after), [0] if chunk == 0 else [0, 1, 2, 3], chunk == count - 1)
        return [words for words, _ in found], [end for _, end in found]

    walked = append_columns(chunks.join(after, ["_conv", "_chunk"]),
                            _each("_codes", {"_words": pa.list_(pa.string()), "_ends": pa.list_(pa.int64())}, walk, "_after", "_chunk", "_count"),
                            [T.StructField("_words", T.ArrayType(T.StringType())), T.StructField("_ends", longs)])
    walked = stored(walked.select("_conv", "_chunk", "_words", "_ends"), "chunk-edits")
    entered = append_columns(_by_chunk(walked, "_ends"), _each("_ends", {"_states": pa.list_(pa.int64())}, _entered_states), [T.StructField("_states", longs)])
    chosen = walked.join(entered.select("_conv", F.posexplode("_states").alias("_chunk", "_state")), ["_conv", "_chunk"])
    words = (chosen.select("_conv", "_chunk", F.posexplode(F.split(F.get("_words", F.col("_state").cast("int")), " ")).alias("_at", "_word"))
             .select("_conv", (F.col("_chunk") * chunk_turns + F.col("_at")).alias("position"), "_word"))

    parts = F.regexp_extract_all("_word", F.lit("(..)"))
    edit, left = F.substring("_part", 1, 1), F.substring("_part", 2, 1)
    edits = (rows.join(words, ["_conv", "position"]).select("*", F.posexplode(parts).alias("part", "_part"))
             .select("conv_id", "position", "part", edit.alias("edit"), F.when(edit != "I", F.col("turn")).alias("turn"),
                     F.when(edit.isin("K", "D"), F.col("role")).when(left == "u", "user").otherwise("assistant").alias("role"),
                     F.when(edit == "I", "").otherwise(F.col("text")).alias("text")))
    return edits, _summaries(rows, chunks, ends)


def _summaries(rows: DataFrame, chunks: DataFrame, ends: DataFrame) -> DataFrame:
    """Counts of each conversation's faults, and the cost of its repair."""
    kinds = F.translate("_codes", TRUNCATED + BLANK + DUPLICATE, FINE * 3)
    count = lambda letters: F.sum(F.length("_codes") - F.length(F.translate("_codes", letters, ""))).alias
    # A neighbour in order is looked ahead to, so that overlapping pairs all count; the first turn of the next chunk counts too.
    following = F.lead(F.substring(kinds, 1, 1), 1, "").over(Window.partitionBy("_conv").orderBy("_chunk"))
    pairs = F.regexp_count(F.concat(kinds, "_next"), F.lit("s(?=u)|u(?=a)|a(?=u)"))
    faults = (chunks.withColumn("_next", following)
              .groupBy("_conv").agg(F.sum(F.length("_codes")).alias("n_turns"), count(BLANK)("blank"), count(DUPLICATE)("duplicate"), count(TRUNCATED)("truncated"),
                                    (F.sum(F.length("_codes")) - 1 - F.sum(pairs)).alias("illegal")))
    numbered = rows.groupBy("_conv").agg(F.first("conv_id").alias("conv_id"),
                                         F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    return (numbered.join(faults, "_conv").join(ends.select("_conv", "cost"), "_conv")
            .select("conv_id", "n_turns", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"))


def repair_digests(edits: DataFrame) -> DataFrame:
    """For each conversation of ``edits`` its edits' letters as ``audit``, and ``repaired_sha256``, the hash of the turns
    left as lines ``role:text`` joined by newlines. Rows are hashed as they stream by in order, so
    a conversation of any length takes little memory."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, audit, lines, done = None, [], hashlib.sha256(), []

        def finished() -> tuple[object, str, str]:
            return current[0], "".join(audit), lines.hexdigest()

        for batch in batches:
            for conv, edit, role, text in zip(*(batch.column(k).to_pylist() for k in range(4))):
                if current != (conv,):
                    if current:
                        done.append(finished())
                    current, audit, lines, first = (conv,), [], hashlib.sha256(), True
                audit.append(edit)
                if edit != "D":
                    lines.update((("" if first else "\n") + role + ":" + text).encode())
                    first = False
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), fields)], schema=fields)
                done = []
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(finished(), fields)], schema=fields)

    kind = edits.schema["conv_id"]
    result = T.StructType([kind, T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])
    fields = to_arrow_schema(result)
    in_order = edits.repartition("conv_id").sortWithinPartitions("conv_id", "position", "part")
    return in_order.select("conv_id", "edit", "role", "text").mapInArrow(digest, result)
