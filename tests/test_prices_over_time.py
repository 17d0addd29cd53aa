"""Prices at statistics, sales and price sketches against plain Python, on the landed tables and on made-up rows."""

import datetime as dt
from collections import defaultdict
from pathlib import Path

import pytest

import brute_force as bf
from compare import plain_rows, spark_rows
from ludex.operators.intervals import open_intervals
from ludex.operators.sketches import period_quantiles, write_daily_sketches
from ludex.plans import queries as q

NOON = dt.datetime(2025, 1, 31, 12)


@pytest.fixture(params=["odd", "sf001"])
def folder(request):
    return request.getfixturevalue(request.param)


def observed(folder):
    """steam_appid -> its responses in order of request: (requested_at, response_id, row of the pricing table)."""
    seen = defaultdict(list)
    for response_id, (game, requested_at, _, doc) in bf.answers(folder).items():
        seen[game].append((requested_at, response_id, bf.pricing_info({game: doc})[0]))
    return {game: sorted(rows, key=lambda r: r[:2]) for game, rows in seen.items()}


def test_price_at_statistics(spark, folder):
    prices, want, done = observed(folder), [], set()
    for r in bf.load(folder, "stats_responses").itertuples():
        ok, body = bf.loads(r.body)
        if bf._none(r.http_status) != 200 or not ok or not isinstance(body, dict) or not body or r.response_id in done:
            continue
        done.add(r.response_id)
        fetched_at = bf._ts(r.fetched_at)
        owners = bf.owners_mid(body["owners"]) if isinstance(body.get("owners"), str) else None
        earlier = [p for p in prices.get(r.steam_appid, []) if p[0] <= fetched_at]
        priced_at, currency, final = (earlier[-1][0], earlier[-1][2][2], earlier[-1][2][5]) if earlier else (None, None, None)
        currency, final = bf.in_cents(folder, currency, final)
        dollars = None if final is None else final / 100
        revenue = None if dollars is None or owners is None else dollars * owners
        want.append((r.response_id, r.steam_appid, fetched_at, owners, priced_at, currency, final, dollars, revenue))
    assert spark_rows(q.price_at_statistics(spark, folder)) == plain_rows(want)


def spans_of(intervals):
    """Longest spans with the same number of open intervals, by counting them at every start and end."""
    used = [(a, b) for a, b in intervals if b is None or a < b]
    moments = sorted({t for pair in used for t in pair if t is not None})
    counted = [(t, sum(a <= t and (b is None or t < b) for a, b in used)) for t in moments]
    kept = [c for i, c in enumerate(counted) if i == 0 or c[1] != counted[i - 1][1]]
    return [(t, kept[i + 1][0] if i + 1 < len(kept) else None, n) for i, (t, n) in enumerate(kept)]


def test_discount_calendar(spark, folder):
    sales = []
    for rows in observed(folder).values():
        starts = [r for i, r in enumerate(rows) if i == 0 or r[2] != rows[i - 1][2]]
        ends = [r[0] for r in starts[1:]] + [None]
        sales += [(r[0], end) for r, end in zip(starts, ends, strict=True) if r[2][3] > 0]
    want = spans_of(sales)
    assert want and sorted(map(tuple, q.discount_calendar(spark, folder).collect())) == want


def test_open_intervals_of_equal_moments(spark):
    at = lambda n: None if n is None else NOON + dt.timedelta(minutes=n)
    for pairs in ([(0, 5), (5, 9), (2, 2), (3, 7), (3, 7), (20, None), (20, 25)], [(1, 1)], []):
        rows = [(at(a), at(b)) for a, b in pairs]
        got = open_intervals(spark.createDataFrame(rows, "a timestamp, b timestamp").repartition(5), "a", "b", "n")
        assert sorted(map(tuple, got.collect())) == spans_of(rows)


def allowed(values, q, found):
    """Whether the shares of values below and up to a quantile are off by a hundredth at most."""
    below, up_to = sum(v < found for v in values) / len(values), sum(v <= found for v in values) / len(values)
    return found in values and below <= q + 0.01 and up_to >= q - 0.01


def test_price_sketches(spark, folder):
    periods = defaultdict(list)
    for rows in observed(folder).values():
        for requested_at, _, price in rows:
            if price[5] is not None and price[5] > 0:
                day, dollars = requested_at.date(), bf.in_cents(folder, price[2], price[5])[1] / 100
                starts = {"day": day, "week": day - dt.timedelta(days=day.weekday()), "month": day.replace(day=1), "all": None}
                for period, start in starts.items():
                    periods[period, start].append((dollars, day))
    want = {(p, s or min(d for _, d in rows)): [v for v, _ in rows] for (p, s), rows in periods.items()}
    got = {(r.period, r.first_day): r for r in q.daily_price_sketches(spark, folder).collect()}
    assert got.keys() == want.keys()
    for period, values in want.items():
        assert got[period].observations == len(values)
        assert all(allowed(values, share, got[period][name]) for name, share in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)))


def test_a_new_day_leaves_earlier_summaries(spark, tmp_path):
    days = str(tmp_path / "days")
    rows = lambda day, n: spark.range(n).selectExpr(f"timestamp'2025-01-0{day} 10:00:00' AS requested_at", "double(id) AS price_usd")
    write_daily_sketches(rows(1, 100_000).union(rows(2, 10)), days)
    stored = lambda: {p: (p.stat().st_size, p.stat().st_mtime_ns) for p in Path(days).rglob("*.parquet")}
    first = stored()
    assert len(first) == 2 and all(size < 60_000 for size, _ in first.values())
    write_daily_sketches(rows(3, 100_000), days)
    assert first.items() < stored().items() and len(stored()) == 3
    whole = period_quantiles(spark, days).where("period = 'all'").first()
    assert whole.observations == 200_010 and abs(whole.p50 - 50_000) < 1_000 and abs(whole.p90 - 90_000) < 1_000
