"""Training texts from dialogues, one for every participant's point of view.

For each speaker the dialogue is rendered with that speaker as the assistant and everybody else as a named
user. The mask marks what the assistant says, so that a model learns each part in turn. Long dialogues come in
parts; each part starts with the last turns of the one before as context that isn't learned again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OPEN, CLOSE = "<|start|>", "<|end|>\n"


def _plain(text: Column) -> Column:
    """Text that cannot be taken for the markers of a turn."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def render_perspectives(messages: DataFrame, most_turns: int = 256, context_turns: int = 32, narrators: tuple[str, ...] = ("system",), conversation_column: str = "conv_id",
                        turn_column: str = "turn", speaker_column: str = "role", text_column: str = "text") -> DataFrame:
    """``conv_id, part, speaker, n_messages, n_context, text, mask``: a row per conversation and participant.

    ``mask`` lists the stretches of ``text`` to learn from (start and end in characters): the speaker's words
    and the end marker after them. Messages of ``narrators`` keep their role and are nobody's part. A
    conversation goes on in the next ``part`` after every ``most_turns`` turns, so that no row grows without
    bound. Every part is rendered for all participants of the conversation, also those who are silent in it. A later part
    starts with the messages of the ``context_turns`` turns before it: ``n_context`` of its ``n_messages``, none
    of them in a mask. Messages are ordered by turn, then speaker and text;
    NULL turns come first. A NULL speaker is called ``unknown``, a NULL text is empty, and rows without a
    conversation form one of their own. Repeated rows stay. An empty table gives an empty result.
    """
    turn = F.col(turn_column).cast("long")
    message = F.struct(turn.alias("turn"), F.coalesce(_plain(F.nullif(F.col(speaker_column), F.lit(""))), F.lit("")).alias("name"), _plain(F.col(text_column)).alias("text"))
    message = message.withField("name", F.when(message["name"] == "", "unknown").otherwise(message["name"]))
    part = F.coalesce(F.floor(turn / most_turns), F.lit(0)).cast("long")
    said = messages.select(F.col(conversation_column).alias("conv_id"), part.alias("part"), message.alias("message"))
    people = said.select("conv_id", F.col("message.name").alias("speaker")).where(~F.col("speaker").isin(*narrators)).distinct()
    parts = said.select(F.col("conv_id").alias("_conv"), "part").distinct()
    roles = people.join(parts, F.col("conv_id").eqNullSafe(F.col("_conv"))).select("conv_id", "part", "speaker")
    again = F.pmod(F.col("message.turn"), F.lit(most_turns)) >= most_turns - context_turns
    both = F.array_compact(F.array(F.struct("part", F.lit(False).alias("context")), F.when(again, F.struct((F.col("part") + 1).alias("part"), F.lit(True).alias("context")))))
    dealt = said.select("conv_id", "message", F.explode(both).alias("to")).select("conv_id", "to.part", F.struct("message.turn", "message.name", "message.text", "to.context").alias("message"))
    parts = (dealt.unionByName(roles, allowMissingColumns=True).groupBy("conv_id", "part")  # a part of nothing but context has no roles
             .agg(F.sort_array(F.collect_list("message")).alias("messages"), F.collect_list("speaker").alias("speakers"))
             .select("conv_id", "part", "messages", F.explode("speakers").alias("speaker")))

    own = lambda m: m["name"] == F.col("speaker")
    head = lambda m: F.concat(F.lit(OPEN), F.when(own(m), "assistant").when(m["name"].isin(*narrators), m["name"]).otherwise(F.concat(F.lit("user "), m["name"])), F.lit("\n"))
    tail = lambda m: F.concat(m["text"], F.lit(CLOSE))
    sizes = F.transform("messages", lambda m: F.struct((own(m) & ~m["context"]).alias("own"), F.length(head(m)).alias("head"), F.length(tail(m)).alias("tail")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))

    def mark(state: Column, m: Column) -> Column:
        begin, end = state["at"] + m["head"], state["at"] + m["head"] + m["tail"]
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(m["own"], F.concat(state["mask"], span)).otherwise(state["mask"]).alias("mask"))

    return parts.select("conv_id", "part", "speaker", F.size("messages").alias("n_messages"),
                        F.size(F.filter("messages", lambda m: m["context"])).alias("n_context"),
                        F.array_join(F.transform("messages", lambda m: F.concat(head(m), tail(m))), "").alias("text"),
                        F.aggregate(sizes, start, mark, lambda state: state["mask"]).alias("mask"))


def run_chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered from the point of view of each of its participants."""
    return render_perspectives(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
