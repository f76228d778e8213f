"""Form and value: what past races say about runners, posts and odds.

Inputs are the latest entry (`entry_key`) and result (`result_key`) per horse in race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RACE = ["track_name", "race_date", "race_number"]


def single_winners(results: DataFrame) -> DataFrame:
    """Races with exactly one winner: RACE, winner (its key), win_payout."""
    return (results.where("finish_position = 1").dropna(subset=RACE).groupBy(*RACE)
            .agg(F.count("*").alias("n"), F.first("result_key").alias("winner"),
                 F.first("win_payout").alias("win_payout"))
            .where("n = 1").drop("n"))


def _record_before(starts: DataFrame, name: str, days: int | None = None) -> DataFrame:
    """Per name and race day: starts, wins, placings and last day before it, at most `days` back.

    Days are summed up first, so a name with very many starts is only a row a day.
    """
    daily = starts.groupBy(name, "race_date").agg(
        F.count("*").alias("n"), F.count_if("won").alias("w"), F.count_if("placed").alias("p"))
    before = (Window.partitionBy(name).orderBy(F.unix_date("race_date"))
              .rangeBetween(Window.unboundedPreceding if days is None else -days, -1))
    return daily.select(name, "race_date", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(out)
                                             for c, out in (("n", "starts"), ("w", "wins"), ("p", "placings"))],
                        F.max("race_date").over(before).alias("last_date"))


def _recent_figures(starts: DataFrame, most: int = 3) -> DataFrame:
    """Per horse and race day: the mean speed figure of its latest starts before that day."""
    in_day = Window.partitionBy("horse_name", "race_date").orderBy(
        F.col("race_number").desc_nulls_last(), F.col("track_name").desc())
    daily = (starts.withColumn("nth", F.row_number().over(in_day)).where(F.col("nth") <= most)
             .groupBy("horse_name", "race_date")
             .agg(F.sort_array(F.collect_list(F.struct("nth", "speed_figure"))).alias("day")))
    by_day = Window.partitionBy("horse_name").orderBy("race_date")
    none = F.array().cast(daily.schema["day"].dataType)
    latest = F.slice(F.concat(*[F.coalesce(F.lag("day", k).over(by_day), none) for k in range(1, most + 1)]), 1, most)
    figures = F.filter(F.transform(latest, lambda s: s["speed_figure"].cast("double")), lambda v: v.isNotNull())
    total = F.aggregate(figures, F.lit(0.0), lambda a, v: a + v)
    return daily.select("horse_name", "race_date", F.try_divide(total, F.size(figures)).alias("avg_speed_figure"))


def runner_form(entries: DataFrame, results: DataFrame) -> DataFrame:
    """What was known before each race about the runner, its trainer and its jockey.

    Only races of earlier days count, so later races never change a row.  A start without
    a result is neither a win nor a placing.  Trainers and jockeys are judged by their
    last 365 days; their columns are NULL where no name is given.
    """
    finish = results.select(F.col("result_key").alias("entry_key"), "finish_position")
    starts = entries.join(finish, "entry_key", "left").select(
        "entry_key", "horse_name", *RACE, "trainer", "jockey", "speed_figure",
        (F.col("finish_position") == 1).alias("won"), (F.col("finish_position") <= 3).alias("placed"))
    out = (starts.join(_record_before(starts, "horse_name"), ["horse_name", "race_date"], "left")
           .join(_recent_figures(starts), ["horse_name", "race_date"], "left"))
    for who in ("trainer", "jockey"):
        record = _record_before(starts.where(F.col(who) != ""), who, 365).select(
            who, "race_date", F.col("starts").alias(f"{who}_starts"), F.col("wins").alias(f"{who}_wins"))
        out = out.join(record, [who, "race_date"], "left")
    return out.select("entry_key", "starts", "wins", "placings",
                      F.datediff("race_date", "last_date").alias("days_since_last"), "avg_speed_figure",
                      "trainer_starts", "trainer_wins", "jockey_starts", "jockey_wins")


def betting_returns(entries: DataFrame, results: DataFrame) -> DataFrame:
    """What a two-dollar win bet on every runner returned, by its place in the betting.

    Races count that have one winner with a known payout; runners without odds are no bets.
    """
    bets = (entries.where("odds_decimal is not null")
            .join(single_winners(results).where("win_payout is not null"), RACE)
            .withColumn("odds_rank", F.rank().over(Window.partitionBy(*RACE).orderBy("odds_decimal"))))
    won = F.col("entry_key") == F.col("winner")
    return (bets.groupBy("odds_rank")
            .agg(F.count("*").alias("bets"), F.count_if(won).alias("wins"),
                 F.coalesce(F.sum(F.when(won, F.col("win_payout"))), F.lit(0)).cast("decimal(18,2)").alias("returned"),
                 F.avg(1 / (F.col("odds_decimal").cast("double") + 1)).alias("implied_rate"))
            .select("odds_rank", "bets", "wins", "returned",
                    (F.col("returned").cast("double") / (2 * F.col("bets"))).alias("return_rate"),
                    (F.col("wins") / F.col("bets")).alias("win_rate"), "implied_rate"))


def track_bias(races: DataFrame, entries: DataFrame, results: DataFrame) -> DataFrame:
    """Wins per track, surface and post position against what field sizes lead one to expect.

    In a field of n every entry is expected to win 1 / n.  Races need exactly one winner.
    """
    surfaces = races.dropna(subset=RACE).select(*RACE, "surface_type")
    field = (entries.join(surfaces, RACE).join(single_winners(results), RACE)
             .withColumn("size", F.count("*").over(Window.partitionBy(*RACE))))
    return (field.where("post_position is not null").groupBy("track_name", "surface_type", "post_position")
            .agg(F.count("*").alias("starts"), F.count_if(F.col("entry_key") == F.col("winner")).alias("wins"),
                 F.sum(1 / F.col("size")).alias("expected_wins"))
            .withColumn("bias", F.col("wins") / F.col("expected_wins")))
