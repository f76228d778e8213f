"""Pools, rankings, links and paged listings of pages made up for the test."""

import datetime as dt

import pyarrow as pa
import pytest

from paddock.functions import text as X

DAY = dt.datetime(2024, 12, 6, 23)


@pytest.fixture(scope="module")
def read(spark):
    def build(*pages):
        return spark.createDataFrame([(url, f"<html><body>{html}</body></html>", DAY) for url, html in pages],
                                     "url string, html string, fetched_at timestamp_ntz")
    return build


def _pager(*numbers):
    return '<ul class="pagination">' + "".join(f'<li class="page-item"><a class="page-link">{n}</a></li>' for n in numbers) + "</ul>"


class _Function:
    """Stands for a table of pages and hands back the function that would run on it."""

    def select(self, *_):
        return self

    def mapInArrow(self, run, _):
        return run


def test_capitalised_words(spark):
    rows = spark.createDataFrame([("Glen Park is OPEN and Cold, Very1 Warm",), ("",), (None,)], "t string")
    assert [r[0] for r in rows.select(X.capitalized_count("t")).collect()] == [3, 0, 0]
