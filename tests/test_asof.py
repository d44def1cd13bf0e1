"""As-of joins against looking through all states."""

import datetime as dt
import random

import pytest

from tillsight.operators.asof import as_of_join


@pytest.mark.parametrize("period_days", [1, 30, 10_000])
def test_newest_earlier_state_is_found(spark, period_days):
    rng = random.Random(period_days)
    moment = lambda: rng.choice([None, *[dt.datetime(2023, 1, 1) + dt.timedelta(hours=rng.randint(0, 2000)) for _ in range(20)]])
    # Made-up rows; one key has most of them, some have no key or moment.
    key = lambda: rng.choice([None, 1, 1, 1, 1, 1, 2, 3])
    states = [(key(), moment(), rng.randint(0, 5)) for _ in range(300)]
    rows = [(i, key(), moment()) for i in range(400)]
    found = as_of_join(
        spark.createDataFrame(rows, "i int, k int, at timestamp"), spark.createDataFrame(states, "k int, since timestamp, v int"), "k", "at", "since", period_days
    ).collect()
    assert len(found) == len(rows)
    for row in found:
        earlier = [(since, v) for k, since, v in states if k == row.k is not None and since and row.at and since <= row.at]
        assert (row.state and tuple(row.state)) == max(earlier, default=None)
