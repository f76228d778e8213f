"""Horse strengths against the equation that defines them, over made-up races."""

import datetime as dt
import math

from paddock.operators.facts import latest_runners
from paddock.operators.ratings import horse_ratings

DAY = dt.date(2025, 5, 1)
# Made-up races: number, field in finishing order.  Race 4 is a walkover, race 5 has no
# result, race 6 two winners.
RACES = [("1", "ABCD"), ("2", "BACE"), ("3", "AEB"), ("4", "W"), ("7", "ADC"), ("8", "AB")]


def _runners(spark, rows):
    rows = [("Elm Park", DAY, *r, dt.datetime(2025, 5, 2), str(i)) for i, r in enumerate(rows)]
    staged = spark.createDataFrame(rows, "track_name string, race_date date, race_number string, horse_name string, "
                                         "finish_position int, scraped_dt timestamp_ntz, data_hash string")
    return latest_runners(staged, "result_key").selectExpr("*", "cast(null as decimal(10,2)) as win_payout")


def test_strengths_solve_their_equation(spark):
    results = [(n, h, i + 1) for n, field in RACES for i, h in enumerate(field)]
    results += [("6", "A", 1), ("6", "B", 1), (None, "A", 1)]
    entries = [(n, h, None) for n, field in RACES for h in field] + [("1", "Z", None), ("5", "A", None)]
    got = {r.horse_name: r for r in
           horse_ratings(_runners(spark, entries), _runners(spark, results)).collect()}
    fields = [set(f) | ({"Z"} if n == "1" else set()) for n, f in RACES]
    assert set(got) == set().union(*fields)
    for horse, row in got.items():
        mine = [f for f in fields if horse in f]
        wins = sum(f[0] == horse for _, f in RACES)
        chances = sum(row.strength / sum(got[h].strength for h in f) for f in mine)
        assert (row.races, row.wins) == (len(mine), wins)
        assert abs(math.log(row.strength) - (wins - chances)) < 1e-3
    assert got["W"].strength == 1


def test_no_races_give_no_ratings(spark):
    assert horse_ratings(_runners(spark, []), _runners(spark, [])).count() == 0
