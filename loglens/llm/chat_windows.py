"""Training windows of conversations within a token budget.

Prefix sums of the turns' tokens choose spans of whole turns.  Every window repeats the
conversation's system turn and a limited stretch of the turns before it.  The loss mask
covers assistant texts, each in one window only: repeated turns are context, not targets.

The template writes a turn as ``<turn role>``, its text and ``</turn>``.  Texts are escaped
so that they can't hold these marks, and can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET, HISTORY = 1024, 128
# Turns are summed up in blocks of turn numbers, so a very long conversation isn't one task's work.
BLOCK_TURNS = 256


def escape(text: Column) -> Column:
    """Doubles backslashes and puts one into each mark of the template."""
    for plain, escaped in (("\\", "\\\\"), ("</turn>", "<\\/turn>"), ("<turn ", "<\\turn ")):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def most_tokens(text: Column) -> Column:
    """A token count that byte-pair vocabularies of usual size stay below: one for two letters a-z, with the space
    before them, and one for each other byte.  Real counts of English text are about a fifth lower."""
    return F.octet_length(F.regexp_replace(text, " ?[A-Za-z]{1,2}", "x"))


def with_positions(turns: DataFrame) -> DataFrame:
    """Adds each turn's first token and the one after its last, counted over the conversation.

    Equal turn numbers are ordered by role and text.
    """
    turns = turns.withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "body").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (turns.groupBy("conv_id", "block").agg(F.sum("tokens").alias("sum"))
              .select(F.col("conv_id").alias("c"), F.col("block").alias("b"),
                      F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("before")))
    return (turns.withColumn("end", F.sum("tokens").over(inside))
            .join(blocks, F.col("conv_id").eqNullSafe(F.col("c")) & F.col("block").eqNullSafe(F.col("b")))
            .withColumn("end", F.col("end") + F.col("before")).withColumn("start", F.col("end") - F.col("tokens"))
            .drop("block", "c", "b", "before"))


def format_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """``conv_id, first_token, formatted, spans`` with one row per window.

    ``spans`` has one entry per turn in ``formatted``: its role, the place of its text
    (``start`` from 1, and ``length``, in characters), ``repeated`` and ``loss``.  Tokens
    are counted by ``most_tokens``.  A window exceeds the budget only if a single turn does, or
    the system turn leaves no room.  Null roles and texts are empty; repeated rows are
    turns of their own; of several system turns the first is repeated.
    """
    turns = conversations.select("conv_id", "turn", escape(F.coalesce("role", F.lit(""))).alias("role"),
                                 escape(F.coalesce("text", F.lit(""))).alias("body"))
    marks = F.concat(F.lit("<turn "), "role", F.lit(">\n"), "body", F.lit("</turn>\n"))
    turns = with_positions(turns.withColumn("tokens", most_tokens(marks).cast("long")))
    system = (turns.where("role = 'system'").groupBy(F.col("conv_id").alias("c"))
              .agg(F.min(F.struct("start", "end", "role", "body", "tokens")).alias("system")))
    turns = turns.join(system, F.col("conv_id").eqNullSafe(F.col("c")), "left").drop("c")

    # A turn belongs to the stretch of ``stride`` tokens in which it starts.  One that ends
    # too far behind the stretch gets a window of its own, so no window outgrows ``room``.
    room = F.greatest(F.lit(budget - history) - F.coalesce("system.tokens", F.lit(0)), F.lit(2))
    turns = turns.withColumn("room", room).withColumn("stride", F.floor(F.col("room") / 2))
    cell = F.floor(F.col("start") / F.col("stride"))
    turns = turns.withColumn("cell", cell).withColumn("alone", F.col("end") - cell * F.col("stride") > F.col("room"))
    own = F.struct("cell", "alone", F.lit(False).alias("repeated"))
    is_system = F.col("start") == F.coalesce("system.start", F.lit(-1))
    reach = F.col("start") + history  # windows that begin up to here repeat the turn
    later = F.when(~is_system & (F.col("end") <= reach), F.flatten(F.transform(
        F.sequence(F.floor(F.col("end") / F.col("stride")), F.floor(reach / F.col("stride"))),
        lambda c: F.array(F.struct(c.alias("cell"), F.lit(False).alias("alone"), F.lit(True).alias("repeated")),
                          F.struct(c.alias("cell"), F.lit(True).alias("alone"), F.lit(True).alias("repeated"))))))
    placed = turns.withColumn("into", F.explode(F.concat(F.array(own), F.coalesce(later, F.array().cast(
        "array<struct<cell:bigint,alone:boolean,repeated:boolean>>")))))
    part = F.struct("start", "end", "role", "body", F.col("into.repeated").alias("repeated"))
    windows = placed.groupBy("conv_id", "into.cell", "into.alone").agg(
        F.min(F.when(~F.col("into.repeated"), F.col("start"))).alias("first_token"),
        F.collect_list(part).alias("parts"), F.first("system").alias("system")).where("first_token is not null")
    chosen = F.array_sort(F.filter("parts", lambda p: ~p.repeated | (
        (p.end <= F.col("first_token")) & (p.start + history >= F.col("first_token")))))
    repeated_system = F.when(F.col("system.start") < F.col("first_token"), F.array(F.struct(
        "system.start", "system.end", "system.role", "system.body", F.lit(True).alias("repeated"))))
    windows = windows.withColumn("parts", F.when(repeated_system.isNotNull(), F.concat(repeated_system, chosen))
                                 .otherwise(chosen))

    def shown(p: Column) -> Column:
        return F.concat(F.lit("<turn "), p.role, F.lit(">\n"), p.body, F.lit("</turn>\n"))

    def add_span(done: Column, p: Column) -> Column:
        start = done.at + F.length(p.role) + len("<turn >\n")
        span = F.struct(p.role.alias("role"), start.alias("start"), F.length(p.body).alias("length"),
                        p.repeated.alias("repeated"), (~p.repeated & (p.role == "assistant")).alias("loss"))
        return F.struct((done.at + F.length(shown(p))).alias("at"), F.concat(done.spans, F.array(span)).alias("spans"))

    nothing = F.struct(F.lit(1).alias("at"), F.array().cast(
        "array<struct<role:string,start:int,length:int,repeated:boolean,loss:boolean>>").alias("spans"))
    return windows.select("conv_id", "first_token", F.array_join(F.transform("parts", shown), "").alias("formatted"),
                          F.aggregate("parts", nothing, add_span, lambda done: done.spans).alias("spans"))


def read_conversations(windows: DataFrame) -> DataFrame:
    """Counts and digests of each conversation, read back from its windows."""

    def text(span: Column) -> Column:
        return unescape(F.substring(F.col("formatted"), span.start, span.length))

    new = F.filter("spans", lambda s: ~s.repeated)
    turns = F.transform(new, lambda s: F.concat(unescape(s.role), F.lit("\n"), text(s), F.lit("\n")))
    loss = F.transform(F.filter("spans", lambda s: s.loss), text)
    each = windows.select("conv_id", F.size(new).alias("n"), F.length("formatted").alias("chars"), F.struct(
        "first_token", F.array_join(turns, "").alias("turns"), F.array_join(loss, "").alias("loss")).alias("part"))
    whole = each.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                        F.array_sort(F.collect_list("part")).alias("parts"))
    loss = F.array_join("parts.loss", "")
    return whole.select("conv_id", "n_turns", F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
                        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                        "formatted_chars")
