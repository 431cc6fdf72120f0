r"""Rebuild conversations from their event log and render them as training text.

A log row is one event of one message: a streamed ``delta`` adds to the message's
text, an ``edit`` or a ``regenerate`` starts it over. Events fold into final
messages in the order of their sequence numbers; messages follow in the order of
their first events.

A rendered turn reads ``### role: text</turn>`` and a line break. Inside roles
and texts a backslash stands before each backslash and hash, and splits the
string ``</turn>``, so turns can be told apart whatever the texts say and
:func:`read_back` restores them exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_END = "</turn>\n"
CONTROL = r"\\|#|(?<=<)/(?=turn>)"
HEADER = r"(?s)^### ((?:[^\\:]++|\\.)*+): (.*)$"


def escaped(text: Column, control: str = CONTROL) -> Column:
    """Put a backslash before every control character or inside every control string."""
    return F.regexp_replace(text, control, r"\\$0")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def turn_events(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text") -> DataFrame:
    """A table of finished turns as an event log: one message per row, written at once.

    Rows that share a turn number stay separate messages, in table order.
    """
    return turns.select(F.col(conversation).alias("conv_id"), F.monotonically_increasing_id().alias("message"),
                        F.col(turn).alias("seq"), F.lit("delta").alias("kind"), F.col(role).alias("role"),
                        F.col(text).alias("text"))


def final_messages(events: DataFrame) -> DataFrame:
    """Fold events (``conv_id, message, seq, kind, role, text``) into one row per message.

    An event delivered twice counts once. Null texts and roles are empty, a null
    ``seq`` comes last. The role is that of the latest event that names one.
    """
    seq = F.coalesce("seq", F.lit((1 << 63) - 1)).alias("seq")
    events = events.select("conv_id", "message", seq, "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    started = F.max(F.when(F.col("kind") != "delta", F.col("seq"))).over(Window.partitionBy("conv_id", "message"))
    events = events.withColumn("current", F.coalesce(F.col("seq") >= started, F.lit(True)))
    parts = F.sort_array(F.collect_set(F.when(F.col("current"), F.struct("seq", "kind", "text"))))
    return events.groupBy("conv_id", "message").agg(
        F.min("seq").alias("seq"),
        F.coalesce(F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))), F.lit("")).alias("role"),
        F.array_join(F.transform(parts, lambda p: p["text"]), "").alias("text"))


def rendered(events: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render each conversation of an event log.

    Returns ``conv_id``, ``formatted`` and ``loss_spans``: start and length, in
    UTF-8 bytes of ``formatted``, of every text of ``trained_role``. One
    conversation is one string, so it must fit a row; rows without a
    ``conv_id`` form one conversation, and an empty log gives no rows.
    """
    head = F.concat(F.lit("### "), escaped(F.col("role"), CONTROL + "|:"), F.lit(": "))
    turns = final_messages(events).select("conv_id", "seq", "message", "role", head.alias("head"),
                                          escaped(F.col("text")).alias("body"))
    turns = turns.withColumn("turn", F.concat("head", "body", F.lit(TURN_END)))
    line = Window.partitionBy("conv_id").orderBy("seq", "message")
    end = F.sum(F.octet_length("turn")).over(line.rowsBetween(Window.unboundedPreceding, 0))
    span = F.struct((end - F.octet_length("turn") + F.octet_length("head")).alias("start"),
                    F.octet_length("body").cast("long").alias("length"))
    turns = turns.withColumn("span", F.when(F.col("role") == trained_role, span)).withColumn("end", end)
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("end", "turn", "span"))).alias("turns"))
    return grouped.select("conv_id", F.array_join(F.col("turns.turn"), "").alias("formatted"),
                          F.filter(F.col("turns.span"), lambda s: s.isNotNull()).alias("loss_spans"))


def read_back(conversations: DataFrame) -> DataFrame:
    """Restore ``turns`` (role and text each) and ``trained``, the texts under the loss spans, from rendered text."""
    pieces = F.split("formatted", TURN_END, -1)
    turns = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.struct(
        unescaped(F.regexp_extract(p, HEADER, 1)).alias("role"),
        unescaped(F.regexp_extract(p, HEADER, 2)).alias("text")))
    # The one-element generator encodes each conversation once, not once for every span.
    encoded = conversations.select("*", F.explode(F.array(F.encode("formatted", "UTF-8"))).alias("_bytes"))
    trained = F.transform("loss_spans", lambda s: unescaped(F.decode(
        F.substring(F.col("_bytes"), (s["start"] + 1).cast("int"), s["length"].cast("int")), "UTF-8")))
    return encoded.withColumn("turns", turns).withColumn("trained", trained).drop("_bytes")


def conversation_digests(events: DataFrame) -> DataFrame:
    """Render a log, read it back and return counts and SHA-256 digests per conversation.

    ``turns_sha256`` covers role, line break, text and line break of each turn;
    ``loss_chars`` and ``loss_sha256`` the texts that are trained on, joined.
    """
    restored = read_back(rendered(events))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    restored = restored.select("conv_id", F.size("turns").cast("long").alias("n_turns"), whole.alias("whole"),
                               F.array_join("trained", "").alias("loss"),
                               F.char_length("formatted").cast("long").alias("formatted_chars"))
    return restored.select("conv_id", "n_turns", F.sha2("whole", 256).alias("turns_sha256"),
                           F.char_length("loss").cast("long").alias("loss_chars"),
                           F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
