"""Format conversations into training windows of a token budget, in plain DataFrame operations.

Running totals of turn sizes lay a grid over each conversation. Turns within
one cell of the grid train together, and a turn across a border trains alone,
so windows begin and end with whole turns. A window repeats the conversation's
system turn and the turns just before it, as far as the history allowance
goes, or the last of them alone if it is larger; repeated turns give context
but are masked from the loss, and are left out where the budget has no room.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
BUDGET, HISTORY = 2048, 256
# A blank joins the letter behind it, and a lower-case vowel the letter next to it; all other characters stand alone.
PIECE = r"(?s) ?(?:[a-z][aeiou]|[aeiou][a-z]|[A-Za-z])|."


def escape(text: Column) -> Column:
    """Keep template marks out of a text: every ``<|`` gets a second bar."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def turn_size(role: Column, text: Column) -> Column:
    """Tokens of a turn, rather too many than too few: pieces of a letter or two, and each byte beyond ASCII.

    Byte-pair vocabularies have longer tokens for common words, but none of
    their tokens can be counted on in names, codes or rarer scripts. Each of the
    three template marks is one token.
    """
    pieces = lambda part: F.regexp_count(part, F.lit(PIECE)) + F.octet_length(part) - F.length(part)
    return pieces(escape(role)) + pieces(escape(text)) + 3


def format_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, size=turn_size) -> DataFrame:
    """Windows of formatted text from turns (conv_id, turn, role, text).

    Returns conv_id, window (ascending within a conversation), formatted,
    n_repeated (leading turns that an earlier window already trained on), and
    loss: the start and length, in characters, of each new assistant text.

    Null roles and texts are empty; turns of equal number stand in order of
    role and text, and repeated rows all stay; rows without a conv_id form one
    conversation. A turn larger than the budget gets a window of its own, whole.
    """
    order = ["turn", "role", "text"]
    clean = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in order[1:]])
    sized = clean.withColumn("size", size(F.col("role"), F.col("text")).cast("long"))
    in_order = Window.partitionBy("conv_id").orderBy(*order)
    placed = sized.withColumn("position", F.row_number().over(in_order))
    leads = (F.col("position") == 1) & (F.col("role") == "system")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turn = F.struct("role", "text", "size", "start")
    placed = (
        placed.withColumn("leads", leads)
        .withColumn("start", F.sum(F.when(F.col("leads"), 0).otherwise(F.col("size"))).over(so_far) - F.when(F.col("leads"), 0).otherwise(F.col("size")))
        .withColumn("system", F.first(F.when(F.col("leads"), turn)).over(so_far))
        .withColumn("last", F.lag(F.when(~F.col("leads"), turn)).over(in_order))
    )
    room = F.greatest(F.lit(budget - history) - F.coalesce(F.col("system.size"), F.lit(0)), F.lit(1))
    cell = F.floor(F.col("start") / room)
    across = cell != F.floor((F.col("start") + F.col("size") - 1) / room)
    recent = Window.partitionBy("conv_id").orderBy("start").rangeBetween(-history, -1)
    placed = placed.withColumn("window", F.when(F.col("leads"), 0).otherwise(2 * cell + across.cast("int")))
    placed = placed.withColumn("before", F.collect_list(F.when(~F.col("leads"), turn)).over(recent))
    placed = placed.withColumn("before", F.when((F.size("before") == 0) & F.col("last").isNotNull(), F.array("last")).otherwise(F.col("before")))
    windows = placed.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("position", "role", "text"))).alias("new"),
        F.min_by("before", F.when(~F.col("leads"), F.col("position"))).alias("before"),
        F.max(F.when(~F.col("leads"), F.col("system"))).alias("system"), F.bool_or("leads").alias("has_lead"),
        F.min(F.when(~F.col("leads"), F.col("start"))).alias("first"), F.sum(F.when(~F.col("leads"), F.col("size"))).alias("fresh"),
    )
    spare = F.lit(budget) - F.col("fresh") - F.coalesce(F.col("system.size"), F.lit(0))
    windows = windows.withColumn("before", F.filter("before", lambda t: t["start"] >= F.col("first") - spare))
    plain = lambda turns: F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    system = F.when(F.col("system").isNotNull() & ~F.col("has_lead") & (spare >= 0), F.array("system")).otherwise(F.slice(F.array("system"), 1, 0))
    windows = windows.select("conv_id", "window", plain(F.concat(system, F.coalesce("before", F.slice(F.array("system"), 1, 0)))).alias("old"), plain("new").alias("new"))
    written = F.transform(F.concat("old", "new"), lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT), escape(t["text"]), F.lit(END)))
    windows = windows.withColumn("turns", written)
    ends = F.transform("new", lambda t, i: F.struct(
        t["role"].alias("role"), F.length(escape(t["text"])).alias("length"),
        F.length(F.array_join(F.slice("turns", 1, F.size("old") + i + 1), "")).alias("end")))
    spans = F.transform(F.filter(ends, lambda e: e["role"] == "assistant"), lambda e: F.struct(
        (e["end"] - len(END) - e["length"]).alias("start"), e["length"].alias("length")))
    return windows.select("conv_id", "window", F.array_join("turns", "").alias("formatted"), F.size("old").alias("n_repeated"), spans.alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Recover conversations from formatted windows: conv_id, turns (role, text) and the texts under the loss mask, in order."""
    parts = F.split("formatted", F.lit(r"<\|end\|>"))
    new = F.slice(parts, F.col("n_repeated") + 1, F.size(parts) - 1 - F.col("n_repeated"))
    turns = F.transform(new, lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, len(TURN) + 1, F.length(p)), TEXT, 1)).alias("role"),
        unescape(F.substring_index(p, TEXT, -1)).alias("text")))
    loss = F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    read = windows.select("conv_id", F.struct("window", turns.alias("turns"), loss.alias("loss"), F.length("formatted").alias("size")).alias("part"))
    whole = read.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    return whole.select(
        "conv_id", F.flatten("parts.turns").alias("turns"), F.flatten("parts.loss").alias("loss"),
        F.aggregate("parts.size", F.lit(0).cast("long"), lambda a, b: a + b).alias("formatted_chars"))


def audit_windows(windows: DataFrame) -> DataFrame:
    """Per conversation, what its windows hold: turns, masked characters and digests to compare with the source."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join("loss", "")
    return read_windows(windows).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"), "formatted_chars")
