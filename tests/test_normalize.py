"""Column rules on small made-up values, including odd ones."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from paddock.functions import keys as K
from paddock.functions import normalize as N


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def D(x):
    return None if x is None else decimal.Decimal(x)


def test_post_position_guard(spark):
    assert one_col(spark, ["7", "1A", "", None, " 7"], N.guarded_int) == [7, None, None, None, None]


def test_odds(spark):
    got = one_col(spark, ["5/2", "3.5", "5", "5-2", "5/0", "SCR", " 5/2", None], N.odds_decimal)
    assert got == [D("2.500000"), D("3.500000"), None, None, None, None, None, None]


def test_purse(spark):
    got = one_col(spark, ["Purse: $50,000", "50000", "$1,000.50", "$0", "Purse: TBA", None],
                  N.purse_amount)
    assert got == [D("50000.00"), None, D("100050.00"), D("0.00"), None, None]


def test_payout(spark):
    got = one_col(spark, ["$1,204.60", "-", "N/A", "", None, "1.2.3"], N.money)
    assert got == [D("1204.60"), None, None, None, None, None]


def test_distance_and_surface(spark):
    vals = ["6F, Dirt", "1M, Turf", "330Y", "6 1/2F", "1 1/16M", "6f", "1M 70Y, Dirt",
            "  6F,  Dirt ", "", None]
    got = one_col(spark, vals, N.distance_furlongs)
    assert got == [D("6.000000"), D("8.000000"), D("1.500000"), None, None, None, None, None,
                   None, None]
    surf = one_col(spark, vals, N.surface_type)
    assert surf == ["Dirt", "Turf", "Unknown", "Unknown", "Unknown", "Unknown", "Dirt", "Dirt",
                    "Unknown", "Unknown"]


def test_locations(spark):
    vals = ["Saratoga Springs, NY", "Toronto, Ontario, Canada", "Sha Tin, Hong Kong",
            "Charles Town, West Virginia", "Milwaukee, WI", None, "Norcott, Canada",
            "Farrow County, Maryland"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    rows = df.select(N.location_country("v"), N.location_state("v"), N.location_city("v")).collect()
    assert [tuple(r) for r in rows] == [
        ("USA", "NY", "Saratoga Springs"),
        ("Canada", "ON", "Toronto"),
        ("Hong Kong", None, "Sha Tin"),
        ("USA", "VA", "Charles Town, West Virginia"),
        ("United Kingdom", "WI", "Milwaukee"),
        ("USA", None, None),
        ("Canada", None, "Norcott"),
        ("USA", "MD", "Farrow County"),
    ]


def test_dates(spark):
    got = one_col(spark, ["2024-08-03", "August 3, 2024", "", "2024-20-18", " 2024-08-03 ",
                          "2024"], N.parse_date)
    assert got == [dt.date(2024, 8, 3), dt.date(2024, 8, 3), None, None, dt.date(2024, 8, 3), None]
    ts = one_col(spark, ["2024-01-04T13:02:20-04:00", "2024-01-01 11:32:40", "May 1, 2025",
                         "Feb 2, 2024", "", "12:29", None], N.parse_published)
    assert ts == [dt.datetime(2024, 1, 4, 13, 2, 20), dt.datetime(2024, 1, 1, 11, 32, 40),
                  dt.datetime(2025, 5, 1), dt.datetime(2024, 2, 2), None, None, None]


def test_one_line(spark):
    # made-up title text with line breaks
    assert one_col(spark, [" A\r\nB \n", None], N.one_line) == ["A B", None]


def test_surrogate_keys(spark):
    df = spark.createDataFrame(
        [("Saratoga", dt.date(2024, 8, 3), 1, "Amber Lantern")],
        "track_name string, race_date date, race_number int, horse_name string")
    r = df.select(K.surrogate_key("track_name").alias("t"),
                  K.surrogate_key("track_name", "race_date", "race_number").alias("r"),
                  K.surrogate_key("track_name", "race_date", "race_number", "horse_name")
                  .alias("e")).first()
    assert r.t == "0615e041331efd8734b11411057e604b"
    assert r.r == "b90586b7e9bb7a4dc42044e2d41dad90"
    assert r.e == "ba3ff53c43a4c1e5023d7d60697701c4"
    nulls = spark.createDataFrame([(None, "a"), ("a", None)], "x string, y string")
    k = [row[0] for row in nulls.select(K.surrogate_key("x", "y")).collect()]
    assert k[0] != k[1] and None not in k
