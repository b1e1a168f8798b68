"""Repair of conversation structure at the least cost.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn. Turns may be kept, given another role,
deleted or inserted, each at a price; the cheapest edits are wanted.

What a turn may cost depends only on its role's initial and its fault, so a
conversation is a word over nine symbols. Frequent pairs of neighbouring symbols
are replaced by new symbols, round by round (Re-Pair), which gives a grammar for
all conversations. Each symbol has one transfer matrix: the least cost, and the
edits that reach it, between any two states of the structure. The matrix of a
rule is the min-plus product of its two parts, computed once, and a
conversation's is the product over its few remaining symbols.

Words are cut into blocks, so a conversation of any length is read as a stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pnlcube.llm.text import in_batches, stored

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

WHITE = " \t\n\x0b\x0c\r"
MUST_GO = "x"
BLOCK_TURNS = 512
ROUNDS = 6
RULES_A_ROUND = 16
CACHED_WORDS = 100_000

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
COMPLETE = (START, ASSISTANT)
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}

PIECES = pa.schema([("conv_id", pa.int64()), ("at", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())])
TURNS = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
CHECKSUMS = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

# A rope is a text or a pair of ropes; the edits of a rule are shared by all that use it.
Rope = str | tuple
Matrix = list[list[tuple[int, Rope] | None]]


class Repaired(NamedTuple):
    """Repaired conversations: one row per conversation, its turns after the repair, and a checksum of these."""

    conversations: DataFrame
    turns: DataFrame
    checksums: DataFrame


def written(rope: Rope) -> str:
    """A rope as one text."""
    out, open_parts = [], [rope]
    while open_parts:
        part = open_parts.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            open_parts += part[::-1]
    return "".join(out)


def cheaper(a: tuple[int, Rope] | None, b: tuple[int, Rope] | None) -> tuple[int, Rope] | None:
    """The one of less cost; of equal cost, the one whose edits come first in ASCII order."""
    if a is None or b is None:
        return a or b
    if a[0] != b[0]:
        return min(a, b, key=lambda x: x[0])
    return a if written(a[1]) <= written(b[1]) else b


def product(a: Matrix, b: Matrix) -> Matrix:
    """First ``a``, then ``b``.

    All edits of one matrix cover the same turns and end with an edit of the last
    one, so none begins another, and the least edits stay least when more follow.
    """
    out: Matrix = []
    for row in a:
        new: list = [None] * 4
        for mid, first in enumerate(row):
            if first is not None:
                for end, second in enumerate(b[mid]):
                    if second is not None:
                        new[end] = cheaper(new[end], (first[0] + second[0], (first[1], second[1])))
        out.append(new)
    return out


def insertions() -> Matrix:
    """Cheapest insertions that lead from one state to another."""
    out: Matrix = [[(0, "") if i == j else None for j in STATES] for i in STATES]
    for i in STATES:
        state = i
        for n in (1, 2):
            state = NEXT["a" if state == USER else "u"][state]
            out[i][state] = cheaper(out[i][state], (n * INSERT_COST, INSERT * n))
    return out


def turn_matrix(symbol: str) -> Matrix:
    """Edits of one turn, after any insertions before it."""
    out: Matrix = [[(DELETE_COST, DELETE) if i == j else None for j in STATES] for i in STATES]
    if symbol != MUST_GO:
        extra = TRUNCATED_COST if symbol.isupper() else 0
        options = [(symbol.lower(), extra, KEEP), ("u", extra + REROLE_COST, REROLE), ("a", extra + REROLE_COST, REROLE)]
        for role, cost, edit in options:
            for i, j in NEXT.get(role, {}).items():
                out[i][j] = cheaper(out[i][j], (cost, edit))
    return product(insertions(), out)


class Grammar:
    """Rules of symbol pairs, and the transfer matrix of every symbol."""

    def __init__(self, rules: list[tuple[str, str]]):
        self.rules = rules
        self.matrices = {s: turn_matrix(s) for s in "suaoSUAO" + MUST_GO}
        for pair, symbol in rules:
            self.matrices[symbol] = product(self.matrices[pair[0]], self.matrices[pair[1]])
        self.words: dict[str, Matrix] = {}

    def matrix(self, word: str) -> Matrix:
        """The matrix of a word, kept for the next conversation that has it."""
        found = self.words.get(word)
        if found is None:
            short = word
            for pair, symbol in self.rules:
                short = short.replace(pair, symbol)
            found = self.matrices[short[0]]
            for symbol in short[1:]:
                found = product(found, self.matrices[symbol])
            if len(self.words) >= CACHED_WORDS:
                self.words.clear()
            self.words[word] = found
        return found

    def repair(self, words: list[str]) -> tuple[int, str]:
        """Cost and edits of the cheapest repair of a conversation, given as blocks of its word."""
        row: list = [(0, ""), None, None, None]
        for word in words:
            row = product([row], self.matrix(word))[0]
        ends = product([row], insertions())[0]
        best = None
        for state in COMPLETE:
            best = cheaper(best, ends[state])
        return best[0], written(best[1])


def frequent_pairs(words: DataFrame) -> list[tuple[str, str]]:
    """Re-Pair rules (pair, new symbol) for the ``words`` (``word``, ``n``), in the order of their use.

    A round takes the most frequent pairs that have no symbol in common, so the
    order within a round doesn't matter.
    """
    rules: list[tuple[str, str]] = []
    for _ in range(ROUNDS):
        word = F.col("word")
        for pair, symbol in rules:
            word = F.replace(word, F.lit(pair), F.lit(symbol))
        now = words.select(word.alias("word"), "n").where(F.length("word") > 1)
        pairs = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring(F.col("word"), i, F.lit(2)))
        counts = now.select(F.explode(pairs).alias("pair"), "n").groupBy("pair").agg(F.sum("n").alias("n"))
        used: set[str] = set()
        chosen = []
        for found in counts.where("n > 1").orderBy(F.desc("n"), "pair").limit(4 * RULES_A_ROUND).collect():
            if not used & set(found.pair) and len(chosen) < RULES_A_ROUND:
                used |= set(found.pair)
                chosen.append((found.pair, chr(0xE000 + len(rules) + len(chosen))))
        if not chosen:
            break
        rules += chosen
    return rules


def _pieces(rules: list[tuple[str, str]]):
    """Cost and edits of conversations whose blocks come in order; each block gets its part of the edits."""

    def pieces(grammar: Grammar, conv_id: int, words: list[str]) -> Iterator[tuple]:
        cost, audit = grammar.repair(words)
        at, begin = 0, 0
        for i, word in enumerate(words):
            end, left = begin, len(word)
            while left or (i == len(words) - 1 and end < len(audit)):
                left -= audit[end] != INSERT
                end += 1
            yield conv_id, at, cost, audit[begin:end]
            at, begin = at + len(word), end

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(rules)
        now, words = None, []
        for batch in batches:
            rows: list[tuple] = []
            for conv_id, word in zip(batch.column("conv_id").to_pylist(), batch.column("word").to_pylist(), strict=True):
                if words and conv_id != now:
                    rows += pieces(grammar, now, words)
                    words = []
                now = conv_id
                words.append(word)
            yield _batch(rows, PIECES)
        if words:
            yield _batch(list(pieces(grammar, now, words)), PIECES)

    return task


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) if rows else [[]] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Repaired turns batch by batch; a block's edits stand before its turns."""
    now, place, has_system, edits = None, 0, False, iter("")

    def assigned() -> str:
        return "user" if (place - has_system) % 2 == 0 else "assistant"

    for batch in batches:
        out = []
        for conv_id, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")), strict=True):
            if conv_id != now:
                now, place, has_system = conv_id, 0, False
            if audit is not None:
                edits = iter(audit)
                # Insertions at the end of a conversation follow its last turn, all others stand before a turn.
                left = len(audit) - len(audit.rstrip(INSERT))
                turns = sum(e != INSERT for e in audit)
                continue
            for edit in edits:
                if edit == INSERT:
                    out.append((conv_id, place, edit, assigned(), ""))
                    place += 1
                    continue
                if edit != DELETE:
                    has_system = has_system or (place == 0 and edit == KEEP and role[:1] == "s")
                    out.append((conv_id, place, edit, role if edit == KEEP else assigned(), text))
                    place += 1
                break
            turns -= 1
            if not turns:
                for _ in range(left):
                    out.append((conv_id, place, INSERT, assigned(), ""))
                    place += 1
        yield out


def _turns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _edited(batches):
        yield _batch(rows, TURNS)


def _checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, digest = None, None
    for rows in _edited(batches):
        out = []
        for conv_id, _, _, role, text in rows:
            if conv_id != now:
                if digest:
                    out.append((now, digest.hexdigest()))
                now, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield _batch(out, CHECKSUMS)
    if digest:
        yield _batch([(now, digest.hexdigest())], CHECKSUMS)


def turns_with_faults(turns: DataFrame) -> DataFrame:
    """Turns in order, with each one's first fault (``blank``, ``duplicate``, ``truncated``) and symbol."""
    turns = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    initial = F.left("role", F.lit(1))
    turns = turns.withColumn("at", F.row_number().over(in_order).cast("long") - 1).withColumn("before", F.lag(initial).over(in_order))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("at")) > 1
    content = F.rtrim("text", F.lit(WHITE))
    fault: Column = (
        F.when(content == "", "blank").when(F.col("earlier"), "duplicate").when(~F.right(content, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    legal = F.concat("before", initial).isin("su", "ua", "au")
    return (
        turns.withColumn("earlier", earlier)
        .withColumn("fault", fault)
        .select("conv_id", "turn", "at", "role", "text", "fault", symbol.alias("symbol"), (~legal).alias("illegal"))
    )


def repair_conversations(turns: DataFrame) -> Repaired:
    """Find faults in conversations (``conv_id``, ``turn``, ``role``, ``text``) and repair them at the least cost.

    Turns are taken by ``turn``, nulls first, then by role and text. A turn's
    first fault counts: blank, duplicate (same role and text as an earlier one) or
    truncated (doesn't end with ``.``, ``!`` or ``?``). Blank and duplicate turns are
    deleted; keeping a truncated one has a price.

    ``conversations`` has for each ``conv_id`` the missing turn numbers (``gaps``),
    the faults, the pairs of neighbours in an ``illegal`` order, and ``cost`` and
    ``audit``, the edits' initials (keep, rerole, delete, insert), the first in
    ASCII order among equally cheap ones. ``turns`` has the repaired turns with
    their new ``place``, ``checksums`` the SHA-256 of their ``role:text`` lines.

    A null role or text is one space. Repeated rows are duplicate turns. A
    conversation that loses all turns has no rows in ``turns`` and ``checksums``.
    Other columns are ignored; an empty table gives no rows.
    """
    rows = stored(turns_with_faults(turns), "conversation-turns")
    block = F.floor(F.col("at") / BLOCK_TURNS).alias("block")
    in_block = F.array_sort(F.collect_list(F.struct("at", "symbol")))
    blocks = rows.groupBy("conv_id", block).agg(F.array_join(F.transform(in_block, lambda x: x.symbol), "").alias("word"))
    blocks = stored(blocks, "conversation-words")
    rules = frequent_pairs(stored(blocks.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "distinct-words"))
    in_turn = blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block")
    pieces = stored(in_batches(in_turn.select("conv_id", "word"), _pieces(rules), PIECES), "conversation-edits")

    n = F.count(F.lit(1))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    faults = rows.groupBy("conv_id").agg(
        gaps,
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        n.alias("n_turns"),
    )
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "audit"))), lambda x: x.audit), "")
    costs = pieces.groupBy("conv_id").agg(F.first("cost").alias("cost"), audit.alias("audit"))

    nothing = F.lit(None).cast("string")
    stream = pieces.select("conv_id", "at", F.lit(0).alias("kind"), "audit", nothing.alias("role"), nothing.alias("text"))
    stream = stream.union(rows.select("conv_id", "at", F.lit(1), nothing, "role", "text"))
    stream = stream.repartition("conv_id").sortWithinPartitions("conv_id", "at", "kind")
    return Repaired(faults.join(costs, "conv_id"), in_batches(stream, _turns, TURNS), in_batches(stream, _checksums, CHECKSUMS))
