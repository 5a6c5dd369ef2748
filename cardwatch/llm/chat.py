"""Chat transcripts as training windows with a loss mask.

Running totals of turn tokens cut a conversation into windows at turn
boundaries. Every window starts with the conversation's system turn and a
limited stretch of the turns before it; the loss mask covers the assistant
texts that are new in the window, so each is learned once. Texts are escaped,
so that nothing a user writes can act as a control string, and can be read
back exactly. All of it is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A turn reads TURN role NEWLINE text END. ESCAPE is a control character that
# texts hardly ever hold.
TURN, END, ESCAPE = "<|turn|>", "<|end|>", "\x10"
# Strings that this or common other templates treat as control tokens.
CONTROLS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def escape(text: Column) -> Column:
    """Break every control string after its first character; ordinary text is unchanged."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit(ESCAPE), F.lit(ESCAPE + "e"))
    for control in CONTROLS:
        text = F.replace(text, F.lit(control), F.lit(control[0] + ESCAPE + "b" + control[1:]))
    return text


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.replace(F.replace(text, F.lit(ESCAPE + "b"), F.lit("")), F.lit(ESCAPE + "e"), F.lit(ESCAPE))


def estimated_tokens(text: Column) -> Column:
    """A token for every four bytes, and four for a turn's marks."""
    return F.ceil(F.octet_length(text) / 4) + 4


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 512, tokens=estimated_tokens) -> DataFrame:
    """Format conversations into windows of about ``budget`` tokens.

    ``turns`` has ``conv_id, turn, role, text``, other columns are ignored.
    Turns are ordered by ``turn``, then role and text; nulls count as empty
    texts and null roles as empty ones. ``tokens`` gives a text's tokens.

    Returns a row per window: ``conv_id, window`` (from 0), ``formatted``,
    ``n_repeated`` (leading turns that an earlier window already had) and
    ``loss``, the spans ``(start, length)`` of ``formatted`` in code points
    that are training targets. New turns fill at most the budget less system
    turn and history, unless a single turn is longer; turns are never cut.
    """
    order = [F.col("turn").asc_nulls_first(), "role", "body"]
    conversation = Window.partitionBy("conv_id").orderBy(*order)
    rows = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), escape(F.col("text")).alias("body"))
                 .withColumn("tokens", tokens(F.col("body")))
                 .withColumn("place", F.row_number().over(conversation))
                 .withColumn("is_system", (F.col("place") == 1) & (F.col("role") == "system"))
                 .withColumn("system_tokens", F.first(F.when(F.col("is_system"), F.col("tokens"))).over(conversation)))
    # Half a stretch of new turns: a span that starts within one half and has no turn longer than a half fits.
    half = F.greatest(F.floor((budget - history - F.coalesce("system_tokens", F.lit(0))) / 2), F.lit(1))
    long = ~F.col("is_system") & (F.col("tokens") > half)
    upto = F.sum(F.when(F.col("is_system"), 0).otherwise(F.col("tokens"))).over(conversation)
    rows = (rows.withColumn("half", half)
                .withColumn("stretch", F.floor(F.greatest(upto - F.col("tokens"), F.lit(0)) / half))
                .withColumn("long", long)
                .withColumn("is_new", (F.col("place") > 1) & (
                    (F.col("stretch") != F.lag("stretch").over(conversation)) | F.col("long")
                    | F.lag("long").over(conversation))))
    rows = rows.withColumn("window", F.sum(F.col("is_new").cast("long")).over(conversation))
    # Tokens from a turn to the end of its window decide whether the next window repeats it.
    to_end = F.sum("tokens").over(Window.partitionBy("conv_id", "window").orderBy(F.col("place").desc()))
    last = F.max("window").over(Window.partitionBy("conv_id"))
    rows = (rows.withColumn("last", last).withColumn("to_end", to_end)
                .withColumn("in_windows", F.when(F.col("is_system"), F.sequence(F.lit(0).cast("long"), F.col("last")))
                            .when((F.col("to_end") <= history) & (F.col("window") < F.col("last")),
                                  F.array("window", F.col("window") + 1)).otherwise(F.array("window"))))
    header = F.concat(F.lit(TURN), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(ESCAPE + "n")), F.lit("\n"))
    pieces = (rows.withColumn("own", F.col("window")).withColumn("window", F.explode("in_windows"))
                  .withColumn("header", header)
                  .withColumn("piece", F.concat("header", "body", F.lit(END))))
    before = (Window.partitionBy("conv_id", "window").orderBy("place")
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    start = F.sum(F.length("piece")).over(before) - F.length("piece") + F.length("header")
    target = (F.col("role") == "assistant") & (F.col("own") == F.col("window"))
    pieces = pieces.withColumn("span", F.when(target, F.struct(start.alias("start"), F.length("body").cast("long").alias("length"))))
    window = F.array_sort(F.collect_list(F.struct("place", "piece", "span")))
    return (pieces.groupBy("conv_id", "window")
                  .agg(window.alias("w"), F.count_if(F.col("own") < F.col("window")).alias("n_repeated"))
                  .select("conv_id", "window", F.concat_ws("", "w.piece").alias("formatted"), "n_repeated",
                          F.filter("w.span", lambda s: s.isNotNull()).alias("loss")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted window, as an array of ``role, text``."""
    def turn(piece: Column) -> Column:
        cut = F.instr(piece, "\n")
        role = F.substring(piece, F.lit(1), cut - 1)
        text = F.substring(piece, cut + 1, F.length(piece) - cut - len(END))
        return F.struct(unescape(F.replace(role, F.lit(ESCAPE + "n"), F.lit("\n"))).alias("role"),
                        unescape(text).alias("text"))
    pieces = F.split(formatted, r"<\|turn\|>", -1)
    return F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def chat_digests(turns: DataFrame, **options) -> DataFrame:
    """What the windows of each conversation say, read back from the formatted text.

    Returns ``conv_id, n_turns, turns_sha256`` (role, newline, text, newline
    per turn), ``loss_chars, loss_sha256`` (the texts under the loss mask) and
    ``formatted_chars``; repeated turns count once.
    """
    windows = chat_windows(turns, **options)
    read = windows.select(
        "conv_id", "window", F.length("formatted").cast("long").alias("chars"),
        F.slice(read_turns(F.col("formatted")), F.col("n_repeated").cast("int") + 1, F.lit(1 << 30)).alias("turns"),
        F.concat_ws("", F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"),
                                                                          s["length"].cast("int"))))).alias("learned"))
    read = read.select("conv_id", "window", "chars", "learned", F.size("turns").alias("n"), F.concat_ws(
        "", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))).alias("said"))
    whole = read.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("window", "said", "learned"))).alias("w"),
                                        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"))
    learned = F.concat_ws("", "w.learned")
    return whole.select("conv_id", "n_turns", F.sha2(F.concat_ws("", "w.said"), 256).alias("turns_sha256"),
                        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                        "formatted_chars")
