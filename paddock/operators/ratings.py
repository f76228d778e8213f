"""Strengths of horses from whom they beat and whom they lost to."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.keys import surrogate_key
from paddock.operators.form import RACE, single_winners
from paddock.session import stored


def _fields(entries: DataFrame, results: DataFrame) -> DataFrame:
    """Every horse of every race with one winner: race (the winner's key), horse_name, won."""
    runners = entries.select(*RACE, "horse_name").unionByName(results.select(*RACE, "horse_name")).distinct()
    return (runners.join(single_winners(results).drop("win_payout"), RACE)
            .select(F.col("winner").alias("race"), "horse_name",
                    (surrogate_key(*RACE, "horse_name") == F.col("winner")).alias("won")))


def _better(log_strength, wins, expected):
    """The log-strength that suits a horse best if its rivals keep theirs.

    Solves wins - expected * exp(step) - (log_strength + step) = 0 for the step by
    Newton's method from a start at or above the solution, where it can't overshoot.
    """
    room = wins - log_strength
    start = F.when(room <= expected, F.lit(0.0)).otherwise(
        F.least(F.log(room / expected), (room - expected)))
    step = F.aggregate(F.array(*[F.lit(0)] * 6), start, lambda d, _: d + (
        room - d - expected * F.exp(d)) / (1 + expected * F.exp(d)))
    return log_strength + step


def horse_ratings(entries: DataFrame, results: DataFrame, precision: float = 2e-4) -> DataFrame:
    """Races, wins and strength of every horse in races with exactly one winner.

    A horse wins with probability strength / sum of the field's strengths.  Strengths
    are those at which, for every horse, ln(strength) = wins - the sum of its winning
    probabilities; a horse known only from walkovers has 1.  `entries` and `results`
    are the latest row per horse in race.

    Each pass over the fields moves all horses at once, carried on by part of the
    previous move.  No ln(strength) is further from its true value than the largest
    difference between the two sides of that equation, so passes end once none
    exceeds `precision`.
    """
    fields = stored(_fields(entries, results), "fields")
    state = fields.groupBy("horse_name").agg(F.count("*").alias("races"), F.count_if("won").alias("wins")) \
        .withColumns({"tried": F.lit(0.0), "reached": F.lit(0.0)})
    in_race = Window.partitionBy("race")
    while True:
        state = stored(state, "ratings")
        # Strengths relative to the strongest of the field, so that none overflows.
        chances = (fields.join(state.select("horse_name", "tried"), "horse_name")
                   .withColumn("weight", F.exp(F.col("tried") - F.max("tried").over(in_race)))
                   .withColumn("chance", F.col("weight") / F.sum("weight").over(in_race)))
        expected = chances.groupBy("horse_name").agg(F.sum("chance").alias("expected"))
        judged = stored(state.join(expected, "horse_name"), "judged")
        off, most = judged.agg(F.max(F.abs(F.col("wins") - F.col("expected") - F.col("tried"))),
                               F.max("expected")).first()
        if off is None or off <= precision:
            return judged.select("horse_name", "races", "wins", F.exp("tried").alias("strength"))
        root = math.sqrt(1 + most)
        carry = (root - 1) / (root + 1)
        moved = judged.withColumn("next", _better(F.col("tried"), F.col("wins"), F.col("expected")))
        state = moved.select("horse_name", "races", "wins",
                             (F.col("next") + carry * (F.col("next") - F.col("reached"))).alias("tried"),
                             F.col("next").alias("reached"))
