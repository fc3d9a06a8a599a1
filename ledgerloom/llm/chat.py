"""Chat formatting: conversations as training texts of a bounded number of tokens.

Running totals of turn tokens cut a conversation into turn-aligned windows. Every window after
the first repeats the system turn and a limited number of preceding turns as context; the loss
mask covers each assistant text once, in the window where it is new. The template's marks cannot
occur inside texts: ``<``, ``>`` and the backslash are escaped, and ``unescaped`` restores them.
Only built-in column functions run, after one shuffle by conversation. A conversation is the unit
of training text, so its turns meet in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens of a window, and of the turns it may repeat as context (besides the system turn).
BUDGET = 1024
HISTORY_TOKENS = 256
HISTORY_TURNS = 2
SYSTEM, TARGET = "system", "assistant"
TURN = r"<turn ([^<>]*)>([^<>]*)</turn>"
#: Escapes, written in this order and taken back in the opposite one.
ESCAPES = (("\\", r"\s"), ("<", r"\l"), (">", r"\g"))


def escaped(text: Column) -> Column:
    for plain, coded in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def unescaped(text: Column) -> Column:
    for plain, coded in reversed(ESCAPES):
        text = F.replace(text, F.lit(coded), F.lit(plain))
    return text


def estimated_tokens(text: Column) -> Column:
    """About one token for every four characters of a word, and the marks of the turn."""
    return F.regexp_count(text, F.lit(r"\S{1,4}")) + 4


def format_chat(
    conversations: DataFrame,
    key: str = "conv_id",
    budget: int = BUDGET,
    history_tokens: int = HISTORY_TOKENS,
    history_turns: int = HISTORY_TURNS,
) -> DataFrame:
    """One row per window: ``key``, window (from 0), text, n_repeated (leading turns of the text that
    an earlier window has), loss (array of start and length in characters of the text).

    Input columns: ``key``, turn, role, text; others are ignored. Null roles and texts count as
    empty. Rows of equal turn are ordered by role, then text; repeated rows stay repeated turns.
    Rows with a null key form one conversation. A turn longer than the budget has its own window.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select(F.col(key), "turn", role.alias("role"), text.alias("text"))
    order = Window.partitionBy(key).orderBy("turn", "role", "text")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumn("i", F.row_number().over(order) - 1)
    turns = turns.withColumn("head", F.concat(F.lit("<turn "), escaped(F.col("role")), F.lit(">")))
    turns = turns.withColumn("body", escaped(F.col("text")))
    turns = turns.withColumn("whole", F.concat("head", "body", F.lit("</turn>\n")))
    turns = turns.withColumn("n", estimated_tokens(F.col("text"))).withColumn("c", F.char_length("whole"))
    turns = turns.withColumn("n_end", F.sum("n").over(upto)).withColumn("c_end", F.sum("c").over(upto))
    packed = F.struct(
        "i", "role", "whole", "n_end", "c_end",
        (F.col("n_end") - F.col("n")).alias("n_start"), (F.col("c_end") - F.col("c")).alias("c_start"),
        F.char_length("head").alias("head"), F.char_length("body").alias("body"),
    )
    talks = turns.groupBy(key).agg(F.array_sort(F.collect_list(packed)).alias("t"))
    t = F.col("t")
    first = F.get(t, F.lit(0))
    system = first["role"] == SYSTEM
    room = F.lit(budget - history_tokens) - F.when(system, first["n_end"]).otherwise(0)

    # A window starts at the turn that no longer fits; prefix sums give the tokens since its start.
    cuts = F.aggregate(
        t,
        F.struct(F.array(F.lit(0)).alias("starts"), F.lit(0).cast("long").alias("begin")),
        lambda a, x: F.when(
            (x["n_end"] - a["begin"] > F.greatest(room, F.lit(1))) & (x["n_start"] > a["begin"]),
            F.struct(F.concat(a["starts"], F.array(x["i"])).alias("starts"), x["n_start"].alias("begin")),
        ).otherwise(a),
        lambda a: a["starts"],
    )
    talks = talks.withColumn("starts", cuts)

    # Windows are built inside the conversation's row, so each output row carries its own turns only.
    def context(s: Column) -> Column:
        begin = F.get(t, s)["n_start"]
        before = F.slice(t, F.greatest(s - history_turns, F.lit(0)) + 1, F.least(s, F.lit(history_turns)))
        return F.filter(before, lambda x: begin - x["n_start"] <= history_tokens)

    def with_turns(s: Column, window: Column) -> Column:
        end = F.coalesce(F.get("starts", window + 1), F.size(t))
        repeated = F.size(context(s))
        return F.struct(
            window.alias("window"), s.alias("s"), F.slice(t, s - repeated + 1, end - s + repeated).alias("part"),
            repeated.alias("repeated"), (system & (s > repeated)).alias("kept"),
        )

    def formatted(w: Column) -> Column:
        lead = F.when(w["kept"], first["whole"]).otherwise("")
        shift = F.when(w["kept"], first["c_end"]).otherwise(0) - F.get(w["part"], F.lit(0))["c_start"]
        targets = F.filter(w["part"], lambda x: (x["role"] == TARGET) & (x["i"] >= w["s"]))
        return F.struct(
            w["window"].alias("window"),
            F.concat(lead, F.array_join(F.transform(w["part"], lambda x: x["whole"]), "")).alias("text"),
            (w["repeated"] + w["kept"].cast("int")).alias("n_repeated"),
            F.transform(
                targets, lambda x: F.struct((shift + x["c_start"] + x["head"]).alias("start"), x["body"].alias("length"))
            ).alias("loss"),
        )

    return talks.select(key, F.inline(F.transform(F.transform("starts", with_turns), formatted)))


def read_back(windows: DataFrame, key: str = "conv_id") -> DataFrame:
    """Per conversation, from formatted windows alone: n_turns, turns_text (role, line end, text,
    line end for each turn once), loss_text (all text under the loss mask) and formatted_chars."""
    text = F.col("text")

    def new(group: int) -> Column:
        found = F.regexp_extract_all(text, F.lit(TURN), F.lit(group))
        return F.slice(found, F.col("n_repeated") + 1, F.greatest(F.size(found), F.lit(1)))

    parsed = windows.withColumn("roles", new(1)).withColumn("texts", new(2))
    said = F.zip_with("roles", "texts", lambda r, x: F.concat(unescaped(r), F.lit("\n"), unescaped(x), F.lit("\n")))
    under = F.transform("loss", lambda x: unescaped(F.substring(text, x["start"] + 1, x["length"])))
    parts = parsed.select(
        key,
        F.struct(
            "window", F.array_join(said, "").alias("turns"), F.array_join(under, "").alias("loss"),
            F.size("roles").alias("n"), F.char_length("text").alias("chars"),
        ).alias("p"),
    )
    whole = parts.groupBy(key).agg(
        F.sum(F.col("p")["n"]).alias("n_turns"),
        F.sum(F.col("p")["chars"]).alias("formatted_chars"),
        F.array_sort(F.collect_list("p")).alias("p"),
    )
    return whole.select(
        key,
        "n_turns",
        F.array_join(F.transform("p", lambda x: x["turns"]), "").alias("turns_text"),
        F.array_join(F.transform("p", lambda x: x["loss"]), "").alias("loss_text"),
        "formatted_chars",
    )
