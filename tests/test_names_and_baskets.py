"""Misspelled names and sets of items against comparing everything; visits over several runs."""

import datetime as dt
import random
from itertools import combinations

import pytest

from tillsight.operators.baskets import bought_together
from tillsight.operators.misspelled import misspelled_names
from tillsight.streaming.sessions import read_sessions, start_sessions_stream


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("times_rarer", [1, 3])
def test_misspelled_names_match_comparing_all(spark, times_rarer):
    rng = random.Random(5)
    # Made-up names: few letters, so that many are close; some are long and differ early or late.
    names = {"".join(rng.choices("aoé", k=rng.randint(0, 9))) for _ in range(300)}
    long = "northern harbour street market hall"
    names |= {long, "x" + long, long + "s", long.replace("street", "stret"), "no" + long[3:], long[5:], "shop 12", "shop 13", "shpo 12"}
    counted = {name: rng.randint(1, 4) for name in sorted(names)}
    rows = spark.createDataFrame([(name,) for name, n in counted.items() for _ in range(n)] + [(None,)], "city string")
    digits = lambda s: "".join(c if c.isdigit() else " " for c in s).split()
    expected = set()
    for a, b in combinations(counted, 2):
        rare, usual = sorted([a, b], key=lambda x: (-counted[x], x))[::-1]
        edits = _edits(a, b)
        if edits <= min(2, len(a) // 4, len(b) // 4) and digits(a) == digits(b) and counted[usual] >= times_rarer * counted[rare]:
            expected.add((rare, counted[rare], usual, counted[usual], edits))
    found = [tuple(r)[1:] for r in misspelled_names(rows, ["city"], times_rarer=times_rarer).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 20


def test_case_and_spaces_are_no_misspellings(spark):
    # Made-up names.
    rows = spark.createDataFrame([("Riverton",)] * 9 + [("riverton ",), ("Rivreton",), (" ",)], "city string")
    assert [tuple(r) for r in misspelled_names(rows, ["city"]).collect()] == [("city", "Rivreton", 1, "Riverton", 10, 2)]


def test_sets_of_items_match_listing_all(spark):
    rng = random.Random(7)
    # Made-up orders; one holds every item many times, and some lines lack a key.
    orders = {o: {rng.choice("abcdefgh") for _ in range(rng.randint(1, 5))} for o in range(200)} | {200: set("abcdefgh")}
    lines = [(o, i) for o, items in orders.items() for i in items] + [(200, "a")] * 300 + [(None, "a"), (3, None)]
    found = bought_together(spark.createDataFrame(lines, "o int, item string"), "o", "item", min_share=0.05).collect()
    holding = lambda items: sum(set(items) <= held for held in orders.values())
    expected = {c: holding(c) for k in range(2, 9) for c in combinations("abcdefgh", k) if holding(c) >= 0.05 * len(orders)}
    assert {tuple(r["items"]): r.n_orders for r in found} == expected
    for r in found:
        chance = 1.0
        for item in r["items"]:
            chance *= holding(item) / len(orders)
        assert abs(r.lift - r.n_orders / len(orders) / chance) < 1e-9


def test_visits_go_on_over_several_runs(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    at = lambda minutes: dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minutes)
    schema = "event_id long, user_id long, ts timestamp, event_type string, value double"
    # Made-up events: user 1's first visit is split between two files, and one event lands twice.
    files = [
        [(1, 1, at(0), "view", 1.0), (2, 1, at(20), "purchase", 5.0), (3, None, at(21), "view", 1.0)],
        [(2, 1, at(20), "purchase", 5.0), (4, 1, at(45), "purchase", 2.5), (5, 2, at(50), "view", 1.0), (6, 1, at(200), "view", 1.0)],
        [(7, 3, at(5000), "view", 1.0)],
    ]
    seen = []
    for events in files:
        spark.createDataFrame(events, schema).coalesce(1).write.mode("append").parquet(landing)
        start_sessions_stream(spark.readStream.schema(schema).parquet(landing), out).awaitTermination()
        seen.append(sorted(tuple(r) for r in read_sessions(spark, out).collect()))
    assert seen == [[], [], [(1, at(0), at(45), 3, 2, 7.5), (1, at(200), at(200), 1, 0, None), (2, at(50), at(50), 1, 0, None)]]
