"""Preference pairs for training chat models.

A pair is one conversation in a chosen and a rejected version.  The turns that
both share from the start are rendered once, as the prompt; the rest of each
version becomes its completion, in segments that say whether the model is to
learn them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPENING, CLOSING = "<|{role}|>\n", "<|end|>\n"
LEARNED_ROLE = "assistant"


def _turns(table: DataFrame, key: str, name: str) -> DataFrame:
    """One row per conversation with its distinct turns in order."""
    turn = F.struct(F.col("turn").alias("turn"),
                    F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"),
                    F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return (table.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("pair"))
            .agg(F.array_sort(F.collect_set(turn)).alias(name)))


def _segments(turn: Column) -> Column:
    """The opening mark, never learned, and the text with its closing mark."""
    before, after = OPENING.split("{role}")
    return F.array(
        F.struct(F.concat(F.lit(before), turn["role"], F.lit(after)).alias("text"),
                 F.lit(False).alias("learned")),
        F.struct(F.concat(turn["text"], F.lit(CLOSING)).alias("text"),
                 (turn["role"] == LEARNED_ROLE).alias("learned")))


def format_preferences(chosen: DataFrame, rejected: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per ``key`` that both tables hold: key, prompt_turns, prompt, chosen, rejected.

    Both tables have the columns ``key``, turn, role and text; others are ignored.
    ``prompt`` renders the longest common prefix of turns, equal in role and text;
    ``chosen`` and ``rejected`` are arrays of segments (text, learned) that follow it
    and are empty where that version ends with the prompt.  Turns are ordered by
    number, then role and text, nulls first; a turn given twice counts once; a null role is
    ``unknown`` and a null text empty; rows with a null key are left out."""
    both = _turns(chosen, key, "a").join(_turns(rejected, key, "b"), "pair")
    shorter = F.least(F.size("a"), F.size("b"))
    equal = F.zip_with(F.slice("a", 1, shorter), F.slice("b", 1, shorter),
                       lambda x, y: (x["role"] == y["role"]) & (x["text"] == y["text"]))
    first_off = F.array_position(equal, F.lit(False)).cast("int")
    both = both.withColumn("n", F.when(first_off > 0, first_off - 1).otherwise(shorter))

    def rest(version: str) -> Column:
        return F.flatten(F.transform(F.slice(version, F.col("n") + 1, F.size(version)), _segments))

    prompt = F.flatten(F.transform(F.slice("a", 1, F.col("n")), _segments))
    return both.select(
        F.col("pair").alias(key), F.col("n").alias("prompt_turns"),
        F.array_join(F.transform(prompt, lambda s: s["text"]), "").alias("prompt"),
        rest("a").alias("chosen"), rest("b").alias("rejected"))
