"""Chat formatting by perspective: each participant of a dialogue in turn is the assistant.

For every participant the whole dialogue is rendered once, with that speaker's turns as
assistant turns and all others as turns of named users. The result has one row per
participant and turn, so the longest dialogue still spreads over many tasks; joined in turn
order, the rows of one participant are the training text, and ``train`` says which of their
characters carry loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSTRUCTION_ROLE = "system"
OPEN, MIDDLE, CLOSE = "<|im_start|>", "\n", "<|im_end|>\n"


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Render dialogues from the view of each of their participants.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``. Returns
    ``conv_id``, ``perspective`` (the speaker who is the assistant), ``turn``, ``chat_role``
    (system, user or assistant), ``name`` (of a user), ``rendered`` and ``train_from`` and
    ``train_to``: the characters of ``rendered`` that the model learns, both null for other
    speakers' turns. They cover the turn's text and its end mark.

    System turns are instructions to everyone and nobody's perspective; a dialogue of them
    alone gives no rows. A null speaker is the participant ``unknown``. A null text is an
    empty turn. Marks written in a text or a name are broken up with a space, so no text can
    pose as a turn. Repeated rows are repeated turns; rows without ``conv_id`` are each
    other's dialogue too. Other columns are ignored.
    """
    speaker = F.coalesce("role", F.lit("unknown"))
    # Few distinct speakers per dialogue: counted before the shuffle, whatever its length.
    lines = turns.select("conv_id", "turn", speaker.alias("speaker"), F.coalesce("text", F.lit("")).alias("text"))
    views = (lines.where(F.col("speaker") != INSTRUCTION_ROLE).select("conv_id", "speaker").distinct()
             .select(F.col("conv_id").alias("view_conv"), F.col("speaker").alias("perspective")))
    own = F.col("speaker") == F.col("perspective")
    role = (F.when(F.col("speaker") == INSTRUCTION_ROLE, "system").when(own, "assistant").otherwise("user"))
    name = F.when(role == "user", F.regexp_replace("speaker", r"\s+", " "))

    def safe(text):
        return F.regexp_replace(text, r"<\|(?=im_(?:start|end)\|>)", "< |")

    head = F.concat(F.lit(OPEN), role, F.coalesce(F.concat(F.lit(" name="), safe(name)), F.lit("")), F.lit(MIDDLE))
    body = safe(F.col("text"))
    rendered = F.concat(head, body, F.lit(CLOSE))
    start = F.when(own, F.length(head))
    return lines.join(views, F.col("conv_id").eqNullSafe(F.col("view_conv"))).select(
        "conv_id", "perspective", "turn", role.alias("chat_role"), name.alias("name"),
        rendered.alias("rendered"), start.alias("train_from"),
        (start + F.length(body) + len(CLOSE) - 1).alias("train_to"))
