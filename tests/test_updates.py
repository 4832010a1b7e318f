"""Incremental updates of stored ratios and daily series against full rebuilds."""

from __future__ import annotations

import datetime as dt

from ledgerline.operators import market
from ledgerline.operators.stores import complete_runs
from ledgerline.plans import ratios, updates
from ledgerline.plans.market import quotes
from ledgerline.plans.statements import cells

CUT = updates.STORED_BEFORE


def test_updated_ratios_equal_a_full_rebuild(spark, small, tmp_path):
    store, raw, feed = str(tmp_path / "ratios"), cells(spark, small), quotes(spark, small)
    first = updates.update_ratios(spark, store, raw.filter(f"scraped_at < {CUT}"), feed.filter(f"received_at < {CUT}"))
    assert first.filter("change != 'added'").count() == 0
    late = raw.filter(f"scraped_at >= {CUT}"), feed.filter(f"received_at >= {CUT}")
    before = {tuple(r[c] for c in updates.RATIO_KEY): r["value"] for r in _snapshot(spark, store).collect()}
    changes = updates.update_ratios(spark, store, *late).collect()
    want = {tuple(r[c] for c in updates.RATIO_KEY): r["value"] for r in ratios.all_ratios(spark, small).collect()}
    assert {tuple(r[c] for c in updates.RATIO_KEY): r["value"] for r in _snapshot(spark, store).collect()} == want
    missing = object()
    assert {(*(r[c] for c in updates.RATIO_KEY), r["change"], r["old_value"], r["new_value"]) for r in changes} == {
        (*k, "changed" if k in before else "added", before.get(k), v) for k, v in want.items() if before.get(k, missing) != v}
    assert changes and updates.update_ratios(spark, store, *late).count() == 0


def _snapshot(spark, store):
    return spark.read.parquet(f"{complete_runs(spark, store, 'changes')[-1]}/ratios")


def test_updated_series_equal_a_full_rebuild(spark, tmp_path):
    day, at = dt.date(2024, 1, 1), dt.datetime(2025, 1, 1)
    price = lambda company, i, value, hours=0: (company, "price", day + dt.timedelta(i), value, at + dt.timedelta(hours=hours))
    stored = [price(1, 2 * i, float(i)) for i in range(260)] + [price(2, i, 1.5) for i in range(60)] + [(2, "volume", day, None, at)]
    # A new day, a late row in between, a correction, a value that becomes unknown, an exact repeat, an outdated row.
    arrived = [price(1, 520, 7.0), price(1, 301, 3.0), price(1, 100, -5.0, 1), price(2, 20, None, 1), price(2, 3, 1.5),
               price(1, 4, 99.0, -1), (2, "volume", day, 12.0, at + dt.timedelta(hours=1)), (3, "price", day, None, at)]
    schema = "company_id long, series string, trade_date date, value double, received_at timestamp"
    old, new = spark.createDataFrame(stored, schema), spark.createDataFrame(arrived, schema)

    def rebuilt(feed):
        current = market.dedup_quotes(feed)
        rows = market.market_series(current, market.moving_averages(current.filter("series = 'price'")))
        return {tuple(r[c] for c in market.SERIES_KEY): r["value"] for r in rows.collect()}

    store = str(tmp_path / "series")
    updates.update_series(spark, store, old)
    changes = {tuple(r[c] for c in market.SERIES_KEY): r for r in updates.update_series(spark, store, new).collect()}
    before, after = rebuilt(old), rebuilt(old.union(new))
    assert {tuple(r[c] for c in market.SERIES_KEY): r["value"] for r in updates.current_series(spark, store).collect()} == after
    expected = {k for k in before.keys() | after.keys() if (k in before, before.get(k)) != (k in after, after.get(k))}
    assert changes.keys() == expected
    assert {r["change"] for r in changes.values()} == {"added", "changed", "removed"}
    assert all((r["old_value"], r["new_value"]) == (before.get(k), after.get(k)) for k, r in changes.items())
    assert updates.update_series(spark, store, new).count() == 0
