"""Repair of conversations whose turns are missing, repeated, broken off or out of order."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.storage import written
from paddock.llm.turn_alignment import cheapest_edits, illegal_pairs, repaired

# Turns are put in order within stretches of this many turn numbers (a power of two), so
# no task sorts the whole of a very long conversation.
STRETCH_BITS = 8

_NO_TURN = -(1 << 63)
_FOUND = "illegal long, cost long, audit string, steps array<struct<stretch:bigint,place:int,role:string>>"
_KINDS = [pa.int64(), pa.int64(), pa.string(),
          pa.list_(pa.struct([("stretch", pa.int64()), ("place", pa.int32()), ("role", pa.string())]))]


def _initial_code(role: Column, kept: Column, broken: Column) -> Column:
    """The letter by which the alignment knows a turn."""
    initial = F.substring(role, 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return F.when(~kept, F.translate(letter, "suao", "wxyz")).when(broken, F.upper(letter)).otherwise(letter)


def _numbered(turns: DataFrame) -> DataFrame:
    """All turns with their stretch, their place in it, and what is wrong with each text."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = rows.withColumns({"stretch": F.coalesce(F.shiftright("turn", STRETCH_BITS), F.lit(_NO_TURN)),
                             "digest": F.md5("text")})
    order = Window.partitionBy("conv_id", "stretch").orderBy(F.asc_nulls_first("turn"), "role", "digest")
    before = F.lag(F.struct("turn", "role", "digest")).over(order)
    return written(rows.withColumns({
        "place": F.row_number().over(order),
        "again": before.eqNullSafe(F.struct("turn", "role", "digest")),
        "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(before["turn"]),
        "blank": ~F.col("text").rlike(r"[^\x20\x09-\x0D]"),
        "broken": ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")}), "turns")


def _align(batches):
    """Add the edits of each conversation, and the turns they leave, to its stretches of turns."""
    for batch in batches:
        found = []
        for parts in batch.column("parts").to_pylist():
            turns = "".join(p["codes"] for p in parts)
            places = [(p["stretch"], place) for p in parts for place in range(1, len(p["codes"]) + 1)]
            cost, audit = cheapest_edits(turns)
            steps = [(*((None, None) if at is None else places[at]), role) for at, role in repaired(turns, audit)]
            found.append((illegal_pairs(turns), cost, audit, [dict(zip(("stretch", "place", "role"), s)) for s in steps]))
        columns = [pa.array(values, kind) for values, kind in zip(zip(*found), _KINDS)]
        if found:
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns],
                                             names=[*batch.schema.names, "illegal", "cost", "audit", "steps"])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Make the turns of each conversation (conv_id, turn, role, text) follow the usual order.

    A conversation should be an optional system turn and then pairs of user and
    assistant, told by the initials of the roles.  Blank texts and turns that repeat an
    earlier role and text are deleted; beyond that the cheapest edits are made: deleting
    a turn costs 4, naming another role or inserting an empty turn 3, and each text kept
    although it breaks off (its last character is none of . ! ?) 3.

    Returns a report and the repaired turns.  The report has a row for each conversation:
    conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate,
    truncated (turns by their first fault), illegal (neighbours in a wrong order), cost
    and audit (D, I, K and R for each edit in order).  The repaired turns are conv_id,
    place (from 0), role and text.

    Null roles and texts count as one space.  Turns without a number come first; turns of
    one number are ordered by role and a digest of the text.  Rows without a conv_id make up one
    conversation.  Other columns are ignored, and an empty table gives two empty ones.
    """
    numbered = _numbered(turns)
    number = F.coalesce("turn", F.lit(_NO_TURN))
    repeated = numbered.groupBy(F.col("conv_id").alias("of"), F.col("role").alias("by"), F.col("digest").alias("like")).agg(
        F.min(number).alias("first_turn"), F.count("*").alias("n")).where("n > 1")
    # Only short columns meet here; texts stay where they are until the edits are known.
    marked = numbered.join(repeated, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("role") == F.col("by"))
                           & (F.col("digest") == F.col("like")), "left").select(
        "conv_id", "stretch", "place", "turn", "new_turn", "blank", "role",
        (~F.col("blank") & (F.col("again") | F.coalesce(F.col("first_turn") < number, F.lit(False)))).alias("duplicate"),
        "broken")
    kept = ~F.col("blank") & ~F.col("duplicate")
    code = _initial_code(F.col("role"), kept, F.col("broken"))

    def total(condition: Column) -> Column:
        return F.sum(condition.cast("long"))

    stretches = marked.groupBy("conv_id", "stretch").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", code.alias("code")))),
                                 lambda t: t["code"]), "").alias("codes"),
        F.min("turn").alias("first"), F.max("turn").alias("last"), total(F.col("new_turn")).alias("numbers"),
        total(F.col("blank")).alias("blank"), total(F.col("duplicate")).alias("duplicate"),
        total(kept & F.col("broken")).alias("truncated"))
    span = F.max("last").cast("decimal(38,0)") - F.min("first") + 1 - F.sum("numbers")
    # One letter a turn is gathered for each conversation, as long as the audit it gets.
    whole = stretches.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("stretch", "codes"))).alias("parts"),
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")])
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in whole.schema)
    edited = written(whole.mapInArrow(_align, f"{fields}, {_FOUND}"), "edits")
    report = edited.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    steps = edited.select(F.col("conv_id").alias("of"), F.posexplode("steps").alias("at", "step"))
    left = steps.join(numbered, F.col("of").eqNullSafe(F.col("conv_id")) & (F.col("step.stretch") == F.col("stretch"))
                      & (F.col("step.place") == F.col("place")), "left")
    return report, left.select(F.col("of").alias("conv_id"), F.col("at").alias("place"),
                               F.coalesce("step.role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
