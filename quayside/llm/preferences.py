"""Format chosen and rejected conversations as one prompt with two completions.

All turns that both conversations start with form the prompt, which is rendered
once. What follows is each side's completion, in segments that say whether they
are learned from: the assistant's own turns are, other turns are masked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turns rendered together before a conversation is put together, so that long ones are spread over tasks.
TOGETHER = 256


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per conversation of (conv_id, turn, role, text), from either side.

    Returns conv_id, prompt_turns, prompt, and chosen and rejected as arrays of
    (text, learn). A turn is rendered as ``<|role|>``, its text and ``<|end|>``
    on lines of their own; a null role counts as user and a null text as empty.
    Turns go by number, nulls first, and repeated numbers by role and text.
    Where both sides are equal, or one is missing, there is an empty completion
    for each side without turns of its own. Other columns are ignored.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        role, text = F.coalesce("role", F.lit("user")), F.coalesce("text", F.lit(""))
        same = Window.partitionBy("conv_id", "turn").orderBy("role", "text")
        return df.select("conv_id", "turn", role.alias("role"), text.alias("text")).select(
            "conv_id", "turn", F.row_number().over(same).alias("nth"), F.lit(name).alias("side"), F.struct("role", "text").alias("said"))

    turns = side(chosen, "chosen").union(side(rejected, "rejected"))
    both = turns.groupBy("conv_id", "turn", "nth").agg(
        *(F.max(F.when(F.col("side") == s, F.col("said"))).alias(s) for s in ("chosen", "rejected")))
    place = F.struct("turn", "nth")
    differ = ~F.col("chosen").eqNullSafe(F.col("rejected"))
    split = both.groupBy("conv_id").agg(F.min(F.when(differ, place)).alias("split"), F.count_if(differ).alias("differing"))
    placed = (both.join(split.withColumnRenamed("conv_id", "of"), F.col("conv_id").eqNullSafe(F.col("of")))
              .withColumn("common", (F.col("differing") == 0) | (place < F.col("split"))))
    parts = placed.select("conv_id", "turn", "nth", F.explode(F.when(
        F.col("common"), F.array(F.struct(F.lit("prompt").alias("part"), F.col("chosen").alias("said"))))
        .otherwise(F.array(*(F.struct(F.lit(s).alias("part"), F.col(s).alias("said")) for s in ("chosen", "rejected")))))
        .alias("x")).where("x.said is not null")
    segment = F.struct(
        "turn", "nth", F.concat(F.lit("<|"), "x.said.role", F.lit("|>\n"), "x.said.text", F.lit("\n<|end|>\n")).alias("text"),
        (F.col("x.said.role") == "assistant").alias("learn"))
    block = F.floor(F.col("turn") / TOGETHER)
    blocks = (parts.groupBy("conv_id", F.col("x.part").alias("part"), block.alias("block"))
              .agg(F.array_sort(F.collect_list(segment)).alias("segments")))

    def joined(part: str):
        own = F.array_sort(F.collect_list(F.when(F.col("part") == part, F.struct("block", "segments"))))
        return F.flatten(F.transform(own, lambda b: b["segments"]))

    def completion(part: str):
        return F.transform(joined(part), lambda s: F.struct(s["text"].alias("text"), s["learn"].alias("learn"))).alias(part)

    return blocks.groupBy("conv_id").agg(
        F.size(joined("prompt")).alias("prompt_turns"),
        F.array_join(F.transform(joined("prompt"), lambda s: s["text"]), "").alias("prompt"),
        completion("chosen"), completion("rejected"))
