"""Dispatch audits recomputed in pandas from the stored dispatch table."""

import datetime as dt

import pytest

from wattgrid.plans import market


@pytest.fixture(params=["small", "odd"])
def base(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_incomplete_and_provisional_days(spark, base, tmp_path):
    table = market.ingest_dispatch(spark, base, out_dir=str(tmp_path)).toPandas()
    counts, provisional = {}, {}
    for r in table.itertuples():
        counts[(r.market_id, r.date)] = counts.get((r.market_id, r.date), 0) + 1
        if r.cusep is None or r.cusep != r.cusep:
            provisional[(r.market_id, r.date)] = provisional.get((r.market_id, r.date), 0) + 1
    incomplete = {}
    for mid in set(table["market_id"]):
        days = sorted(d for m, d in counts if m == mid)
        d = days[0]
        while d <= days[-1]:
            if counts.get((mid, d), 0) != 48:
                incomplete[(mid, d)] = counts.get((mid, d), 0)
            d += dt.timedelta(days=1)
    got_incomplete = {(r.market_id, r.date): r.row_count for r in market.incomplete_days(spark, base).collect()}
    got_provisional = {(r.market_id, r.date): r.provisional_rows for r in market.provisional_days(spark, base).collect()}
    assert got_incomplete == incomplete
    assert got_provisional == provisional


def test_repair_dates(spark, base, tmp_path):
    table = market.ingest_dispatch(spark, base, out_dir=str(tmp_path / "dispatch")).toPandas()
    incomplete = {(r.market_id, r.date) for r in market.incomplete_days(spark, base).collect()}
    provisional = {(r.market_id, r.date) for r in table.itertuples() if r.cusep is None or r.cusep != r.cusep}
    exp = {}
    for key in incomplete | provisional:
        exp[key] = "both" if key in incomplete and key in provisional else (
            "incomplete" if key in incomplete else "provisional")
    got = {(r.market_id, r.repair_date): r.reason
           for r in market.repair_dates(spark, base, out_dir=str(tmp_path / "repair")).collect()}
    assert got == exp


def test_backfill_worklist(spark, base):
    raw = spark.read.parquet(f"{base}/market_raw.parquet").select("market_id", "issue_date", "issue_period").collect()
    as_of = {}
    for r in raw:
        as_of[r.market_id] = max(as_of.get(r.market_id, (r.issue_date, r.issue_period)), (r.issue_date, r.issue_period))
    full = {(r.market_id, r.date, r.period) for r in market.dispatch_records(spark, base).collect()}
    lar = {}
    for r in market.lookahead_records(spark, base).select("market_id", "date", "period", "load_scenario").collect():
        k = (r.market_id, r.date, r.period, r.load_scenario)
        lar[k] = lar.get(k, 0) + 1

    def shift(d, p, k):
        i = (d.toordinal() * 48 + p - 1) + k
        return dt.date.fromordinal(i // 48), i % 48 + 1

    exp = {}
    for mid, (d, p) in as_of.items():
        cands = [shift(d, p, -1), shift(d, p, -2)] + [(d - dt.timedelta(days=k), p) for k in (11, 10, 7, 6, 5, 4, 3, 2, 1)]
        kept = []
        for prio, (cd, cp) in enumerate(cands, start=1):
            flags = ((mid, cd, cp) not in full, *[lar.get((mid, cd, cp, s), 0) != 12 for s in "HML"])
            if any(flags):
                kept.append((prio, cd, cp, *flags))
        for prio, cd, cp, *flags in kept[:5]:
            exp[(mid, prio)] = (cd, cp, *flags)
    got = {(r.market_id, r.priority): (r.date, r.period, r.need_dispatch, r.need_lar_h, r.need_lar_m, r.need_lar_l)
           for r in market.backfill_worklist(spark, base).collect()}
    assert got == exp


def _expected_slots(spark, base):
    raw = spark.read.parquet(f"{base}/market_raw.parquet").select("market_id", "issue_date", "issue_period").collect()
    bounds = {}
    for r in raw:
        i = r.issue_date.toordinal() * 48 + r.issue_period - 1
        lo, hi = bounds.get(r.market_id, (i, i))
        bounds[r.market_id] = (min(lo, i), max(hi, i))
    return {(m, dt.date.fromordinal(i // 48), i % 48 + 1)
            for m, (lo, hi) in bounds.items() for i in range(lo, hi + 1)}


def test_missing_dispatch(spark, base):
    full = {(r.market_id, r.date, r.period) for r in market.dispatch_records(spark, base).collect()}
    exp = _expected_slots(spark, base) - full
    got = {(r.market_id, r.date, r.period) for r in market.missing_dispatch(spark, base).collect()}
    assert got == exp


def test_lookahead_completeness(spark, base):
    counts = {}
    for r in market.lookahead_records(spark, base).select("market_id", "date", "period", "load_scenario").collect():
        k = (r.market_id, r.date, r.period, r.load_scenario)
        counts[k] = counts.get(k, 0) + 1
    exp = {(m, d, p, s): (counts.get((m, d, p, s), 0), counts.get((m, d, p, s), 0) == 12)
           for (m, d, p) in _expected_slots(spark, base) for s in "HML"}
    got = {(r.market_id, r.date, r.period, r.load_scenario): (r.row_count, r.complete)
           for r in market.lookahead_completeness(spark, base).collect()}
    assert got == exp
