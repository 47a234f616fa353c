"""Preference pairs of conversations as one prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """``conv_id, turns``: each conversation's turns in order, as ``array<struct<role, text>>``.

    Repeated rows count once. Turns with the same number follow by role and text; turns without
    a number come first. Turns that name no conversation belong to none and are left out.
    """
    found = F.collect_set(F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")))
    return turns.where(F.col(conv_id).isNotNull()).groupBy(F.col(conv_id).alias("conv_id")).agg(
        F.transform(F.array_sort(found), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(START), F.coalesce(turn["role"], F.lit("")), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(END + "\n"))


def _completion(turns: Column, shared: Column) -> Column:
    """Segments after the shared turns; only what an assistant says is trained on."""
    rest = F.slice(turns, shared + 1, F.greatest(F.size(turns) - shared, F.lit(0)))
    segment = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    return F.flatten(F.transform(rest, lambda t: F.array(
        segment(_head(t), F.lit(False)), segment(_body(t), F.coalesce(t["role"] == "assistant", F.lit(False))))))


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """``pairs`` with both conversations replaced by ``prompt``, ``chosen`` and ``rejected``.

    ``prompt`` renders the longest run of opening turns that both share, once. ``chosen`` and
    ``rejected`` hold what follows as ``array<struct<text, trained>>``; loss is taken only where
    ``trained`` is true. Joined to the prompt, the texts give the whole conversation.

    Equal conversations have two empty completions, and so has a missing one. Missing roles and
    texts are rendered as empty. Repeated pairs stay.
    """
    empty = F.expr("cast(array() as array<struct<role: string, text: string>>)")
    one, other = F.coalesce(F.col("_one"), empty), F.coalesce(F.col("_other"), empty)
    equal = F.transform(F.arrays_zip(one.alias("a"), other.alias("b")),
                        lambda t: t["a"].eqNullSafe(t["b"]))
    shorter = F.least(F.size(one), F.size(other))
    differs = F.array_position(equal, False)
    kept = [F.col(f"`{c}`") for c in pairs.columns if c not in (chosen, rejected, "prompt", "chosen", "rejected")]
    return (
        pairs.select(*kept, F.col(chosen).alias("_one"), F.col(rejected).alias("_other"))
        .withColumn("_shared", F.when(differs == 0, shorter).otherwise(F.least(shorter, differs.cast("int") - 1)))
        .select(*kept,
                F.array_join(F.transform(F.slice(one, F.lit(1), F.col("_shared")), lambda t: F.concat(_head(t), _body(t))), "").alias("prompt"),
                _completion(one, F.col("_shared")).alias("chosen"), _completion(other, F.col("_shared")).alias("rejected"))
    )
