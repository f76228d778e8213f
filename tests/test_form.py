"""Runner form, draw bias, betting returns and the crawl backlog, on races made up for the tests."""

import datetime as dt
import random

import pytest

from paddock.operators import form

D0 = dt.date(2024, 1, 1)
ENTRY = ("entry_key string, track_name string, race_date date, race_number int, horse_name string, trainer string, "
         "jockey string, speed_figure int, post_position int, odds_decimal double")
RESULT = ("result_key string, track_name string, race_date date, race_number int, horse_name string, "
          "finish_position int, win_payout decimal(10,2)")


@pytest.fixture(scope="module")
def races():
    rnd, entries, results = random.Random(5), [], []
    for i in range(70):
        race = (rnd.choice("AB"), D0 + dt.timedelta(days=rnd.choice([0, 1, 2, 30, 400, 401, 500])),
                rnd.choice([1, 2, None]))
        if any(e[1:4] == race for e in entries):
            continue
        field = rnd.sample(["h1", "h2", "h3", "h4", "h5"], rnd.randint(1, 5))
        for place, horse in enumerate(field, 1):
            key = f"{race}{horse}"
            entries.append((key, *race, horse, rnd.choice(["t1", "t2", "", None]), rnd.choice(["j1", "j2"]),
                            rnd.choice([None, 80, 90, 101]), rnd.choice([1, 2, 3, None]),
                            rnd.choice([None, 1.5, 2.0, 4.0])))
            if rnd.random() < 0.9:
                tied = place == 2 and rnd.random() < 0.2
                results.append((key, *race, horse, 1 if tied else place, rnd.choice([None, 6, 8]) if place == 1 else None))
    return entries, results


@pytest.fixture(scope="module")
def tables(spark, races):
    import decimal
    results = [(*r[:6], None if r[6] is None else decimal.Decimal(r[6])) for r in races[1]]
    return spark.createDataFrame(races[0], ENTRY), spark.createDataFrame(results, RESULT)


def counted(results):
    wins = {}
    for r in results:
        if r[5] == 1 and r[3] is not None:
            wins.setdefault(r[1:4], []).append(r)
    return {race: rows[0] for race, rows in wins.items() if len(rows) == 1}


def test_runner_form(tables, races):
    entries, results = races
    finish = {r[0]: r[5] for r in results}
    got = {r.entry_key: tuple(r)[1:] for r in form.runner_form(*tables).collect()}
    assert len(got) == len(entries)
    for key, _, day, _, horse, trainer, jockey, *_ in entries:
        past = sorted((e for e in entries if e[4] == horse and e[2] < day),
                      key=lambda e: (e[2], e[3] or -1, e[1]), reverse=True)
        figures = [e[7] for e in past[:3] if e[7] is not None]
        want = [len(past), sum(finish.get(e[0]) == 1 for e in past), sum(finish.get(e[0], 9) <= 3 for e in past),
                (day - past[0][2]).days if past else None,
                pytest.approx(sum(figures) / len(figures)) if figures else None]
        for at, name in ((5, trainer), (6, jockey)):
            own = [e for e in entries if e[at] == name and 0 < (day - e[2]).days <= 365]
            want += [len(own), sum(finish.get(e[0]) == 1 for e in own)] if name else [None, None]
        assert got[key] == tuple(want)


def test_betting_returns(tables, races):
    ranks = {}
    for race, winner in counted(races[1]).items():
        bets = [e for e in races[0] if e[1:4] == race and e[9] is not None]
        for e in bets if winner[6] else []:
            ranks.setdefault(1 + sum(b[9] < e[9] for b in bets), []).append(
                (e[0] == winner[0], winner[6] if e[0] == winner[0] else 0, 1 / (e[9] + 1)))
    got = form.betting_returns(*tables).collect()
    assert len(got) == len(ranks) > 1
    for r in got:
        won, paid, implied = zip(*ranks[r.odds_rank])
        assert (r.bets, r.wins, float(r.returned)) == (len(won), sum(won), sum(paid))
        assert (r.return_rate, r.win_rate, r.implied_rate) == pytest.approx(
            (sum(paid) / 2 / len(won), sum(won) / len(won), sum(implied) / len(won)))


def test_track_bias(spark, tables, races):
    cards = sorted({e[1:4] for e in races[0] if e[3]})
    surfaces = spark.createDataFrame([(*c, "Turf" if c[2] == 1 else "Dirt") for c in cards],
                                     "track_name string, race_date date, race_number int, surface_type string")
    posts = {}
    for race, winner in counted(races[1]).items():
        field = [e for e in races[0] if e[1:4] == race]
        for e in field:
            if e[8]:
                posts.setdefault((race[0], "Turf" if race[2] == 1 else "Dirt", e[8]), []).append(
                    (e[0] == winner[0], 1 / len(field)))
    got = form.track_bias(surfaces, *tables).collect()
    assert len(got) == len(posts) > 1
    for r in got:
        won, expected = zip(*posts[r.track_name, r.surface_type, r.post_position])
        assert (r.starts, r.wins) == (len(won), sum(won))
        assert (r.expected_wins, r.bias) == pytest.approx((sum(expected), sum(won) / sum(expected)))
