"""Render dialogues once from every participant's view, with masks for training on that participant's turns.

In each rendering one speaker is the assistant and all others are users named after their role; a
system message stays one. Only the assistant's text, with its end mark, is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SYSTEM = "system"
END = "<|end|>\n"
# A longer dialogue is rendered in several parts of this many turns, so that no row grows without bound.
TURNS_PER_PART = 256


def _runs(message: Column) -> Column:
    """Rendered text of one message as (text, trained) runs: its heading, then its body."""
    named = F.when(message["role"].isin(SYSTEM, "assistant") | message["name"].isNull(), message["role"]).otherwise(
        F.concat(message["role"], F.lit(" name="), message["name"]))
    return F.array(
        F.struct(F.concat(F.lit("<|"), named, F.lit("|>\n")).alias("text"), F.lit(False).alias("trained")),
        F.struct(F.concat(message["text"], F.lit(END)).alias("text"), (message["role"] == "assistant").alias("trained")))


def render_perspectives(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """(conv_id, perspective, part, split, n_messages, rendered, mask) from (conv_id, turn, role, text).

    `mask` lists runs of characters of `rendered` as (length, trained); the lengths add up to its own.
    Messages are in order of turn, those without one last; equal turns are ordered by role and text,
    and a message that is repeated as a whole, turn included, counts once. `part` numbers stretches
    of turns. Where many messages share a stretch it is cut into further splits, which follow one
    another in order of turn; only the messages of one crowded turn, which have no order, are dealt out. A message
    without a role is said by an unnamed user, whose view is not rendered; without text it is empty.
    Dialogues with nothing but system or unnamed messages, and messages without conv_id, have no rows.
    """
    said = (turns.where("conv_id IS NOT NULL")
            .select("conv_id", "turn", F.col("role").alias("speaker"), F.coalesce("text", F.lit("")).alias("text"),
                    F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(-1)).alias("part")))
    said = said.where("turn IS NOT NULL").distinct().unionByName(said.where("turn IS NULL"))
    stretch = Window.partitionBy("conv_id", "part")
    before = F.sum("n").over(stretch.orderBy("turn")) - F.col("n")
    crowded = (said.groupBy("conv_id", "part", "turn").agg(F.count("*").alias("n"))
               .withColumn("before", before).withColumn("in_part", F.sum("n").over(stretch))
               .where(F.col("in_part") > 2 * turns_per_part)
               .select(F.col("conv_id").alias("of"), F.col("part").alias("at_part"), F.col("turn").alias("at_turn"),
                       F.floor(F.col("before") / turns_per_part).alias("first"), F.ceil(F.col("n") / turns_per_part).alias("splits")))
    message = F.struct(F.col("turn").isNull().alias("late"), "turn", "speaker", "text")
    same_turn = (F.col("conv_id") == F.col("of")) & (F.col("part") == F.col("at_part")) & F.col("turn").eqNullSafe(F.col("at_turn"))
    dealt = F.col("first") + F.pmod(F.xxhash64("speaker", "text"), F.col("splits"))
    parts = (said.join(crowded, same_turn, "left").withColumn("split", F.coalesce(dealt, F.lit(0)))
             .groupBy("conv_id", "part", "split").agg(F.array_sort(F.collect_list(message)).alias("messages")))
    speakers = said.where(F.col("speaker") != SYSTEM).select("conv_id", F.col("speaker").alias("perspective")).distinct()

    def seen(m: Column) -> Column:
        role = (F.when(m["speaker"] == SYSTEM, SYSTEM).when(m["speaker"] == F.col("perspective"), "assistant")
                .otherwise("user"))
        return F.struct(role.alias("role"), m["speaker"].alias("name"), m["text"].alias("text"))

    runs = F.flatten(F.transform("messages", lambda m: _runs(seen(m))))
    return (parts.join(speakers, "conv_id").withColumn("runs", runs)
            .select("conv_id", "perspective", "part", "split", F.size("messages").alias("n_messages"),
                    F.array_join(F.transform("runs", lambda r: r["text"]), "").alias("rendered"),
                    F.transform("runs", lambda r: F.struct(F.length(r["text"]).alias("length"),
                                                           r["trained"].alias("trained"))).alias("mask")))
