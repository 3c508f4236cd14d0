"""Forecasts keep their promises on the given tables and on made-up calls."""

import datetime as dt
import random

from callgrid import schemas
from callgrid.plans import forecasts
from callgrid.sources import tables


def calls_at(spark, starts):
    rows = [(i, caller, 2, tower, 3, start, None, "incoming") for i, (caller, tower, start) in enumerate(starts)]
    return spark.createDataFrame(rows, schemas.CALLS)


def test_tower_forecast_beats_the_plain_mean(spark, sf001):
    found = forecasts.tower_load_forecast(spark, sf001).toPandas()
    calls = tables.calls(spark, sf001).toPandas().drop_duplicates("id")
    day = calls.call_start_date_time.dt.date
    last = day.max()
    week = [last - dt.timedelta(days=n) for n in range(7)]
    past = calls[day < min(week)]
    assert len(found) == 7 * past.caller_tower_id.nunique()
    assert set(found.call_date) == set(week)
    mean = past.groupby("caller_tower_id").size() / ((min(week) - day.min()).days)
    plain = ((found.caller_tower_id.map(mean) - found.calls) ** 2).sum()
    assert (found.forecast >= 0).all()
    assert ((found.forecast - found.calls) ** 2).sum() <= 1.05 * plain


def test_tower_forecast_counts_days_without_calls(spark):
    first = dt.datetime(2026, 3, 2, 23, 59)
    starts = [(1, 5, first + dt.timedelta(days=n)) for n in range(0, 28, 7)] + [(1, 6, first), (1, 7, first + dt.timedelta(days=34)), (1, 5, first + dt.timedelta(days=34))]
    found = {(r.caller_tower_id, r.call_date): r for r in forecasts.forecast_tower_load(calls_at(spark, starts)).collect()}
    week = [first.date() + dt.timedelta(days=n) for n in range(28, 35)]
    assert found.keys() == {(tower, day) for tower in (5, 6) for day in week}
    assert [found[5, d].calls for d in week] == [0, 0, 0, 0, 0, 0, 1]
    assert found[5, week[0]].forecast > found[5, week[1]].forecast > 0  # calls came on Mondays
    assert abs(found[5, week[1]].forecast / found[6, week[1]].forecast - 4) < 1e-9


def test_forecasts_without_a_past(spark):
    start = dt.datetime(2026, 3, 2)
    for starts in ([], [(1, 5, start)]):
        assert forecasts.forecast_tower_load(calls_at(spark, starts)).collect() == []
        assert forecasts.churn_probabilities(calls_at(spark, starts)).collect() == []
    two = calls_at(spark, [(1, 5, start), (2, 5, start), (2, 5, start + dt.timedelta(days=31))])
    assert sorted(map(tuple, forecasts.churn_probabilities(two).collect())) == [(1, 1, 0.5), (2, 0, 0.5)]


def test_churn_model_ranks_those_who_leave_above_those_who_stay(spark):
    rng = random.Random(4)
    starts = []
    for caller in range(1500):
        rate = rng.choice([0.6, 12])  # calls a month
        for month in range(1, 9):
            for _ in range(int(rate) + (rng.random() < rate % 1)):
                starts.append((caller, 1, dt.datetime(2026, month, rng.randint(1, 28), 12)))
    found = forecasts.churn_probabilities(calls_at(spark, starts)).toPandas()
    active = {m: {c for c, _, t in starts if t.month == m} for m in (7, 8)}
    assert dict(zip(found.caller_user_id, found.lapsed)) == {c: int(c not in active[8]) for c in active[7]}
    gone, here = found[found.lapsed == 1].lapse_probability, found[found.lapsed == 0].lapse_probability
    wins = sum((p > here).sum() + (p == here).sum() / 2 for p in gone) / (len(gone) * len(here))
    assert wins > 0.75
    assert abs(found.lapse_probability.mean() - found.lapsed.mean()) < 0.1


def test_churn_model_on_the_given_calls(spark, sf001):
    found = forecasts.subscriber_churn_model(spark, sf001).toPandas()
    assert found.lapse_probability.between(0, 1).all()
    assert abs(found.lapse_probability.mean() - found.lapsed.mean()) < 0.1
