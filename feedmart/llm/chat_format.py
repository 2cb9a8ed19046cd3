"""Chat conversations as training text with a loss mask.

A template declares which role may follow which and the segments that one turn
becomes.  Each segment says whether the model is trained on it.  Control
strings inside texts are escaped by a backslash, so an output can be read back.

Turns are ordered by ``turn``; rows that share one follow in order of role and
text.  Null roles and texts count as empty.  A conversation whose roles break
the order is still formatted, with ``valid`` false.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"

TEMPLATE = {
    # state: the roles that may come next
    "order": {
        "start": ["system", "user"],
        "system": ["user"],
        "user": ["assistant"],
        "assistant": ["user"],
    },
    "end": ["user", "assistant"],
    # text before the role, between role and text, and after the text
    "turn": [OPEN, "\n", CLOSE + "\n"],
    "trained": ["assistant"],
}


def escape(text: Column) -> Column:
    """Put one more backslash into every ``<|``, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """Roles end at a line break, so one inside a role is written as ``%0A``."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")),
                            F.lit("\n"), F.lit("%0A")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")),
                     F.lit("%25"), F.lit("%"))


def follows_order(roles: Column, template: dict) -> Column:
    """Run the state machine of the template over an array of roles."""
    moves = F.create_map(*[F.lit(x) for state, roles in template["order"].items()
                           for role in roles for x in (f"{state} {role}", role)])
    final = F.aggregate(roles, F.lit("start"), lambda state, role: F.coalesce(
        F.try_element_at(moves, F.concat(state, F.lit(" "), role)), F.lit("none")))
    return final.isin(template["end"])


def format_conversations(turns: DataFrame, template: dict = TEMPLATE) -> DataFrame:
    """``conv_id``, ``valid`` and ``segments``: an array of (``text``, ``loss``).

    The texts of the segments in a row are the training text.
    """
    before, between, after = map(F.lit, template["turn"])
    no_loss = F.lit(False)
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).alias("turn"))
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id",
                    follows_order(F.transform("turns", lambda t: t["role"]), template)
                    .alias("valid"),
                    F.flatten(F.transform("turns", lambda t: F.array(
                        F.struct(F.concat(before, escape_role(t["role"]), between).alias("text"),
                                 no_loss.alias("loss")),
                        F.struct(escape(t["text"]).alias("text"),
                                 t["role"].isin(template["trained"]).alias("loss")),
                        F.struct(after.alias("text"), no_loss.alias("loss"))))).alias("segments")))


def joined(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_back(formatted: DataFrame, template: dict = TEMPLATE) -> DataFrame:
    """The turns and the trained text again, from the formatted text alone.

    Columns: ``conv_id``, ``valid``, ``formatted``, ``turns`` (an array of ``role`` and
    ``text``) and ``trained`` (all text with loss).
    """
    before, between, after = template["turn"]
    # Each segment is unescaped by itself, as escapes could also form where two meet.
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    whole = formatted.select("conv_id", "valid", joined(F.col("segments")).alias("formatted"),
                             F.array_join(trained, "").alias("trained"))
    # Every turn begins with the same control string, which no text holds.
    parts = F.slice(F.split("formatted", "\\Q" + before + "\\E", -1), 2, 1 << 30)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, between, 1)
        start = F.length(role) + len(between)
        text = F.substring(part, start + 1, F.length(part) - start - len(after))
        return F.struct(unescape_role(role).alias("role"), unescape(text).alias("text"))

    return whole.select("conv_id", "valid", "formatted", F.transform(parts, turn).alias("turns"), "trained")
