"""Price periods and request rates on rows made up for the test."""

import datetime as dt
import json

from ludex.operators.price_history import observed_prices, price_periods
from ludex.schemas import DETAIL_RESPONSES
from ludex.streaming.monitor import request_rates
from test_streaming import DETAIL, land

NOON = dt.datetime(2025, 1, 31, 12)


def answer(number, hours, final, appid=5, status=200):
    data = {"type": "game", "steam_appid": appid, "is_free": False, "price_overview": {"currency": "EUR", "initial": 999, "final": final}}
    at = NOON + dt.timedelta(hours=hours)
    return (number, appid, 1, status, at, at, json.dumps({str(appid): {"success": True, "data": data}}))


def test_a_price_that_returns_starts_a_new_period(spark):
    rows = [answer(1, 0, 999), answer(2, 1, 999), answer(2, 1, 999), answer(5, 40, 999), answer(3, 13, 499), answer(4, 30, 499),
            answer(6, 80, None), answer(7, 81, None), answer(8, 2, 1, status=500)]
    periods = price_periods(observed_prices(spark.createDataFrame(rows, DETAIL_RESPONSES))).orderBy("period").collect()
    assert [(p["period"], p["final_price"], p["observations"]) for p in periods] == [(0, 999, 2), (1, 499, 2), (2, 999, 1), (3, None, 2)]
    starts = [NOON + dt.timedelta(hours=h) for h in (0, 13, 40, 80)]
    assert [p["valid_from"] for p in periods] == starts
    assert [p["valid_to"] for p in periods] == starts[1:] + [None]


def test_no_responses_give_no_periods(spark):
    assert price_periods(observed_prices(spark.createDataFrame([], DETAIL_RESPONSES))).count() == 0


def test_request_rates_count_each_request_once_over_restarts(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")

    def request(number, minutes, status):
        return (number, number, 1, status, NOON + dt.timedelta(minutes=minutes), NOON, None)

    first = [request(1, 0, 200), request(2, 4.99, 429), request(3, 5, None)]
    land(spark, first, DETAIL, landing, "a", 1_700_000_000)
    request_rates(spark, landing, state, limit=2)
    late = [request(4, 1, 503), request(5, 7, 200)]
    land(spark, first, DETAIL, landing, "a-again", 1_700_000_010)
    land(spark, late, DETAIL, landing, "b", 1_700_000_020)
    rates = request_rates(spark, landing, state, limit=2, max_files_per_trigger=1).orderBy("window_start")
    assert list(map(tuple, rates.collect())) == [
        (NOON, 3, 1, 1, True),
        (NOON + dt.timedelta(minutes=5), 2, 0, 1, False),
    ]
