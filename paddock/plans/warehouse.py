"""The layered model as one lazy object: staging, dimensions and facts.

`Warehouse(raw, as_of)` exposes every table as a cached property.  Nothing
runs until a result is written or collected; a query that needs only the
trainer dimension plans only the race-entry staging scan beneath it.
Within one query Spark reuses identical exchanges, so a staging table used
by several dimensions is scanned once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from paddock.operators import dimensions as D
from paddock.operators import facts as Fa
from paddock.operators import staging as S


class Warehouse:
    def __init__(self, raw: DataFrame, as_of=None):
        self.raw = raw
        self.as_of = as_of

    # staging
    @cached_property
    def stg_race_entries(self) -> DataFrame:
        return S.stage_race_entries(self.raw)

    @cached_property
    def stg_race_cards(self) -> DataFrame:
        return S.stage_race_cards(self.raw)

    @cached_property
    def stg_race_results(self) -> DataFrame:
        return S.stage_race_results(self.raw)

    @cached_property
    def stg_race_payouts(self) -> DataFrame:
        return S.stage_race_payouts(self.raw)

    @cached_property
    def stg_hrn_speed_results(self) -> DataFrame:
        return S.stage_speed_results(self.raw)

    @cached_property
    def stg_track_info(self) -> DataFrame:
        return S.stage_track_info(self.raw)

    @cached_property
    def stg_news(self) -> DataFrame:
        return S.stage_news(self.raw)

    # dimensions
    @cached_property
    def dim_trainers(self) -> DataFrame:
        return D.dim_trainers(self.stg_race_entries, self.as_of)

    @cached_property
    def dim_jockeys(self) -> DataFrame:
        return D.dim_jockeys(self.stg_race_entries, self.as_of)

    @cached_property
    def dim_owners(self) -> DataFrame:
        return D.dim_owners(self.stg_hrn_speed_results, self.as_of)

    @cached_property
    def dim_tracks(self) -> DataFrame:
        return D.dim_tracks(self.stg_track_info, self.stg_race_entries, self.as_of)

    @cached_property
    def dim_horses(self) -> DataFrame:
        return D.dim_horses(self.stg_race_entries, self.stg_race_results,
                            self.stg_hrn_speed_results, self.dim_trainers, self.dim_jockeys,
                            self.dim_owners, self.as_of)

    # facts
    @cached_property
    def fct_races(self) -> DataFrame:
        return Fa.fact_races(self.stg_race_cards, self.dim_tracks)

    @cached_property
    def fct_race_entries(self) -> DataFrame:
        return Fa.fact_race_entries(self.stg_race_entries, self.fct_races, self.dim_horses,
                                    self.dim_trainers, self.dim_jockeys)

    @cached_property
    def fct_race_results(self) -> DataFrame:
        return Fa.fact_race_results(self.stg_race_results, self.fct_races, self.dim_horses)

    @cached_property
    def fct_race_payouts(self) -> DataFrame:
        return Fa.fact_race_payouts(self.stg_race_payouts, self.dim_tracks)

    @cached_property
    def fct_horse_speed_figures(self) -> DataFrame:
        return Fa.fact_speed_figures(self.stg_hrn_speed_results, self.dim_horses,
                                     self.dim_tracks, self.dim_trainers, self.dim_jockeys,
                                     self.dim_owners)

    @cached_property
    def fct_news(self) -> DataFrame:
        return Fa.fact_news(self.stg_news)

    # text analytics
    @cached_property
    def fct_news_with_sentiment(self) -> DataFrame:
        from paddock.operators.text import news_sentiment
        return news_sentiment(self.fct_news)

    @cached_property
    def fct_news_entities(self) -> DataFrame:
        from paddock.operators.text import news_entities
        return news_entities(self.fct_news_with_sentiment, self.fct_news, self.dim_tracks)

    @cached_property
    def mart_sentiment_trends(self) -> DataFrame:
        from paddock.operators.text import sentiment_daily_trends
        return sentiment_daily_trends(self.fct_news_entities)

    @cached_property
    def mart_track_sentiment_summary(self) -> DataFrame:
        from paddock.operators.text import track_sentiment_summary
        return track_sentiment_summary(self.fct_news_entities, self.as_of)

    TABLES = ["stg_race_entries", "stg_race_cards", "stg_race_results", "stg_race_payouts",
              "stg_hrn_speed_results", "stg_track_info", "stg_news", "dim_trainers",
              "dim_jockeys", "dim_owners", "dim_tracks", "dim_horses", "fct_races",
              "fct_race_entries", "fct_race_results", "fct_race_payouts",
              "fct_horse_speed_figures", "fct_news", "fct_news_with_sentiment",
              "fct_news_entities", "mart_sentiment_trends", "mart_track_sentiment_summary"]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
