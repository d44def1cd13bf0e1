"""Elasticity, share shifts, plans, period figures and unusual lines against plain versions."""

import datetime as dt
import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_rows
from tests.conftest import data_root
from tests.rows import clean_df, clean_row
from tillsight.operators import elasticity, periods, planning, shifts, unusual
from tillsight.plans import batch
from tillsight.plans.check_sql import CHECK_SQL

CONFORMED, CLEAN = CHECK_SQL["conform_spellings"], CHECK_SQL["clean_sales"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_elasticity_equals_a_regression_with_all_effects(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    _, cells = duckdb_rows(data_dir, f"""
        SELECT category, branch, date_trunc('month', date) AS month, ln(sum(quantity)) AS y, avg(ln(unit_price)) AS x
        FROM ({CONFORMED}) WHERE unit_price > 0 GROUP BY ALL HAVING sum(quantity) > 0""")
    assumed = dict(duckdb_rows(data_dir, "SELECT category, elasticity FROM category_elasticity")[1])
    rows = {r.category: r for r in batch.estimated_elasticity(spark, data_dir).collect()}
    assert set(rows) == {c[0] for c in cells}
    for category, row in rows.items():
        own = [c for c in cells if c[0] == category]
        effects = [sorted({c[i] for c in own}) for i in (1, 2)]
        assert row.n_cells == len(own) and row.assumed_elasticity == assumed.get(category)
        if len(own) > 4000 or len(effects[0]) > 1500:
            continue
        design = np.zeros((len(own), 1 + sum(map(len, effects))))
        design[:, 0] = [c[4] for c in own]
        for i, cell in enumerate(own):
            design[i, 1 + effects[0].index(cell[1])] = design[i, 1 + len(effects[0]) + effects[1].index(cell[2])] = 1
        x = design[:, 0] - design[:, 1:] @ np.linalg.lstsq(design[:, 1:], design[:, 0], rcond=None)[0]
        if x @ x <= 1e-9 * len(own) * np.var(design[:, 0]):
            assert row.elasticity is None
        else:
            assert row.elasticity == pytest.approx(x @ np.array([c[3] for c in own]) / (x @ x), rel=1e-6)


def test_elasticity_is_found_and_may_be_missing(spark):
    # Made-up sales: volume falls with the price to the power 1.5, on top of store and month effects.
    rng, rows = np.random.default_rng(1), []
    for store, month in itertools.product(range(8), range(1, 13)):
        price = float(np.round(np.exp(rng.normal(2, 0.3)), 2))
        quantity = float(1000 * (store + 1) * (1 + month % 3) * price**-1.5)
        rows.append(clean_row(branch=f"S{store}", category="Food", price=price, quantity=quantity, date=dt.date(2023, month, 5)))
        rows.append(clean_row(branch=f"S{store}", category="Toys", price=3.0, quantity=quantity, date=dt.date(2023, month, 5)))
    rows += [clean_row(category="Once"), clean_row(category="Returned", quantity=-1.0), clean_row(category="Free", price=0.0)]
    assumed = spark.createDataFrame([("Food", -0.9), ("Other", -2.0)], "category string, elasticity double")
    found = {r.category: r for r in elasticity.estimated_elasticity(clean_df(spark, rows), assumed).collect()}
    assert set(found) == {"Food", "Toys", "Once"}
    assert found["Food"].elasticity == pytest.approx(-1.5, abs=1e-6) and found["Food"].assumed_elasticity == -0.9
    assert found["Toys"].elasticity is None and found["Once"].elasticity is None and found["Food"].n_cells == 96
    assert elasticity.estimated_elasticity(clean_df(spark, []), assumed).count() == 0


def test_runs_are_the_cheapest_of_all():
    rng = np.random.default_rng(4)
    series = np.concatenate([rng.normal(0.1, 0.01, (20, 15)) + np.where(np.arange(15) < rng.integers(0, 15, (20, 1)), 0.05, 0), np.full((2, 15), 0.1)])
    price = np.log(15) * np.square(np.diff(series, axis=1)).mean(axis=1)
    for row, fee, found in zip(series, price, shifts.best_runs(series, 3)):
        cost = lambda cuts: sum(((row[a:b] - row[a:b].mean()) ** 2).sum() for a, b in zip([0, *cuts], [*cuts, 15])) + fee * len(cuts)
        possible = [c for k in range(5) for c in itertools.combinations(range(3, 13), k) if all(b - a >= 3 for a, b in zip([0, *c], [*c, 15]))]
        assert cost(found[1:].tolist()) <= min(map(cost, possible)) * (1 + 1e-9) + 1e-16
    assert all(len(r) == 1 for r in shifts.best_runs(series, 3)[-2:])


def test_shares_of_the_stored_sales(spark, sf0001):
    _, shares = duckdb_rows(sf0001, f"""
        WITH s AS ({CONFORMED}), m AS (SELECT date_trunc('month', date)::DATE AS month, sum(total) AS chain FROM s GROUP BY 1)
        SELECT branch, date_trunc('month', date)::DATE, sum(total) / any_value(chain) FROM s JOIN m ON month = date_trunc('month', date) GROUP BY ALL""")
    by_store = {}
    for branch, month, share in shares:
        by_store.setdefault(branch, {})[month] = share
    months = sorted({m for _, m, _ in shares})
    found = {}
    for row in batch.branch_share_shifts(spark, sf0001).collect():
        found.setdefault(row.branch, []).append(row)
    assert set(found) == set(by_store)
    assert any(len(runs) > 1 for runs in found.values())
    for branch, runs in found.items():
        runs.sort(key=lambda r: r.start_month)
        assert runs[0].start_month == months[0] and runs[-1].end_month == months[-1] and runs[0].change is None
        for before, run in zip([None, *runs], runs):
            inside = [m for m in months if run.start_month <= m <= run.end_month]
            assert len(inside) >= 6 and run.share == pytest.approx(sum(by_store[branch].get(m, 0) for m in inside) / len(inside))
            assert before is None or run.change == pytest.approx(run.share - before.share)


def test_plans_add_up_with_the_least_change(spark, sf0001):
    rows = batch.reconciled_forecast(spark, sf0001).collect()
    base, recent, forecast = (np.array([r[c] for r in rows]) for c in ("base_forecast", "recent_sales", "forecast"))
    level = np.array([r.level for r in rows])
    own = lambda values, name: values[level == name].sum()
    assert len({r.date for r in rows}) == 1 and rows[0].date.weekday() == 6
    for name in ("total", "branch", "category"):
        assert own(recent, name) / 3 < own(base, name) < 3 * own(recent, name)
        assert own(forecast, name) == pytest.approx(own(forecast, "total"))
    # The same problem, solved as least squares with both sums as conditions.
    sums = np.stack([(level == "total") * 1.0 - (level == name) for name in ("branch", "category")])
    spread = sums * recent
    wanted = base - spread.T @ np.linalg.solve(spread @ sums.T, sums @ base)
    assert np.allclose(forecast, wanted, rtol=1e-9, atol=1e-6)
    _, weekly = duckdb_rows(sf0001, f"SELECT date_trunc('week', date)::DATE AS week, sum(total) FROM ({CONFORMED}) GROUP BY 1")
    last = max(w for w, _ in weekly)
    assert rows[0].date == last + dt.timedelta(days=13)
    assert own(recent, "total") == pytest.approx(sum(abs(t) for w, t in weekly if w > last - dt.timedelta(weeks=52)) / 52)


def test_plans_of_few_sales(spark):
    alone = {(r.level, r.name): r for r in planning.reconciled_forecast(clean_df(spark, [clean_row(price=70.0)])).collect()}
    assert {k: r.forecast for k, r in alone.items()} == pytest.approx({("total", "all"): 70.0, ("branch", "A"): 70.0, ("category", "Food"): 70.0})
    assert planning.reconciled_forecast(clean_df(spark, [])).count() == 0


def test_period_figures(spark, sf001):
    _, lines = duckdb_rows(sf001, f"SELECT category, date, branch, unit_price, total FROM ({CLEAN})")
    groups = {}
    for category, date, branch, price, total in lines:
        for kind, start in (("month", date.replace(day=1)), ("quarter", date.replace(day=1, month=date.month - (date.month - 1) % 3)), ("year", date.replace(day=1, month=1))):
            groups.setdefault((category, kind, start), []).append((branch, price, total))
    rows, off = batch.category_period_summary(spark, sf001).collect(), 0
    assert len(rows) == len(groups)
    for row in rows:
        branches, prices, totals = zip(*groups[row.category, row.period_type, row.period_start])
        assert row.n_lines == len(prices) and row.revenue == pytest.approx(sum(totals))
        off += abs(row.n_branches - len(set(branches))) > 0.05 * len(set(branches))
        ordered = np.sort(prices)
        for q, price in ((0.25, row.price_q1), (0.5, row.price_median), (0.75, row.price_q3)):
            first, last = np.searchsorted(ordered, price), np.searchsorted(ordered, price, side="right")
            assert last > first and first - max(1, len(prices) / 100) <= q * len(prices) <= last + max(1, len(prices) / 100)
    assert off <= len(rows) / 100


def test_days_loaded_again_count_once(spark, tmp_path):
    day = lambda n: dt.date(2023, 1, n)
    path = str(tmp_path / "parts")
    periods.load_parts(clean_df(spark, [clean_row(date=day(1)), clean_row(date=day(2)), clean_row(date=day(2), category="Toys")]), path)
    periods.load_parts(clean_df(spark, [clean_row(date=day(2), price=3.0)] * 2), path)
    rows = periods.category_period_summary(periods.current_parts(spark, path)).where("period_type = 'month'").collect()
    assert [(r.category, r.n_lines, r.revenue, r.n_branches, r.price_median) for r in rows] == [("Food", 3, 16.0, 1, 3.0)]


def test_unusual_lines(spark, sf001):
    sales = batch._conformed(spark, sf001)
    rows = batch.unusual_sales(spark, sf001).collect()
    _, lines = duckdb_rows(sf001, f"SELECT category, unit_price, quantity, rating, profit_margin FROM ({CONFORMED})")
    measures = []
    for category in {line[0] for line in lines}:
        values = np.array([line[1:] for line in lines if line[0] == category], float)
        middle = np.median(values, axis=0)
        spread = np.abs(values - middle).mean(axis=0)
        measure = lambda v: np.divide(np.abs(v - middle), spread, out=np.zeros_like(v), where=spread > 0).mean(axis=-1)
        own = np.array([[r.unit_price, r.quantity, r.rating, r.profit_margin] for r in rows if r.category == category], float)
        n = -(-len(values) // 1000)
        assert len(own) == n
        measures += measure(own).tolist()
        assert np.allclose(np.sort(measure(own)), np.sort(measure(values))[-n:], rtol=0.02)
    assert np.mean(measures) >= 2 and all(0 <= r.score <= 1 for r in rows)
    assert len(rows[0]) == len(sales.columns) + 1


def test_unusual_lines_with_ties(spark):
    rows = [clean_row(category="Same")] * 2500 + [clean_row(category="Toys", price=5.0)] * 1500 + [clean_row(category="Toys", price=900.0)] * 5 + [clean_row(category="One")]
    found = unusual.unusual_sales(clean_df(spark, rows).repartition(4)).groupBy("category").agg(F.count("*").alias("n"), F.min("unit_price").alias("least")).collect()
    assert {(r.category, r.n, r.least) for r in found} == {("Same", 3, 10.0), ("Toys", 2, 900.0), ("One", 1, 10.0)}
    assert unusual.unusual_sales(clean_df(spark, [])).count() == 0
