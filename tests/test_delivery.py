"""Ad sets, objectives, ageing ads and lookback windows on hand-worked rows (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from spendlens.operators import delivery

MONDAY = dt.date(2025, 11, 3)


def _facts(spark, rows):
    schema = "campaign_id string, adset_id string, ad_id string, objective string, date date, spend decimal(12,2), impressions int, clicks int, conversions int"
    return spark.createDataFrame([(*r[:5], None if r[5] is None else Decimal(r[5]), *r[6:]) for r in rows], schema)


def test_adset_daily_rollup_groups_campaign_level_rows(spark):
    facts = _facts(spark, [
        ("c", "s", "a1", "O", MONDAY, "1.00", 100, 2, 1),
        ("c", "s", "a2", "O", MONDAY, "2.00", 200, 1, None),
        ("c", None, None, "O", MONDAY, "5.00", 0, 0, 0),
        ("c", None, None, "O", MONDAY, None, None, None, None),
    ])
    got = {r.adset_id: tuple(r)[3:] for r in delivery.adset_daily_rollup(facts).collect()}
    assert got == {
        "s": (Decimal("3.00"), 300, 3, 1, Decimal("1.00"), Decimal("1.00")),
        None: (Decimal("5.00"), 0, 0, 0, Decimal("0.00"), Decimal("0.00")),
    }


def test_objective_shares_of_a_week(spark):
    facts = _facts(spark, [
        ("c", "s", "a", "SALES", MONDAY, "2.00", 1, 1, None),
        ("c", "s", "a", None, MONDAY + dt.timedelta(6), "1.00", 1, 0, None),
        ("c", "s", "a", "SALES", MONDAY + dt.timedelta(7), None, 1, None, 3),
        ("c", "s", "a", "LEADS", MONDAY + dt.timedelta(7), "4.00", 1, None, None),
    ])
    got = {(r.week, r.objective): (r.spend_share, r.clicks_share, r.conversions_share) for r in delivery.objective_mix(facts).collect()}
    zero, whole = Decimal("0.00"), Decimal("100.00")
    assert got == {
        (MONDAY, "SALES"): (Decimal("66.67"), whole, zero),
        (MONDAY, None): (Decimal("33.33"), zero, zero),
        (MONDAY + dt.timedelta(7), "SALES"): (None, zero, whole),
        (MONDAY + dt.timedelta(7), "LEADS"): (whole, zero, None),
    }


def test_ad_fatigue_counts_falls_in_a_row(spark):
    clicks = [None, 9, 8, 7, 7, 6, 5, 4]  # the first day has impressions but no clicks known
    rows = [("c", "s", "tired", "O", MONDAY + dt.timedelta(i), "1.00", 100, n, 0) for i, n in enumerate(clicks)]
    rows += [("c", "s", "fresh", "O", MONDAY, "1.00", 100, 5, 0), ("c", "s", None, "O", MONDAY, "1.00", 100, 5, 0)]
    got = sorted(delivery.ad_fatigue(_facts(spark, rows)).collect(), key=lambda r: (r.ad_id, r.date))
    assert [(r.life_day, r.falling_days, r.fatigued) for r in got if r.ad_id == "tired"] == [
        (2, 0, True), (3, 1, True), (4, 2, True), (5, 0, True), (6, 1, True), (7, 2, True), (8, 3, True)
    ]
    assert [(r.life_day, r.falling_days, r.fatigued) for r in got if r.ad_id == "fresh"] == [(1, 0, False)]
    assert len(got) == 8


def test_lookback_windows_count_reads(spark):
    day = dt.date(2025, 11, 10)
    runs = spark.createDataFrame(
        [("a", "sync", day, 1), ("a", "sync", day, 0), ("a", "sync", day + dt.timedelta(1), None), ("a", "sync", day, -1), ("a", "backfill", day, 9)],
        "account_id string, kind string, as_of date, lookback_days int",
    )
    got = {(r.date - day).days: (r.reads, (r.first_read - day).days, (r.last_read - day).days) for r in delivery.lookback_windows(runs).collect()}
    assert got == {-2: (1, 1, 1), -1: (2, 0, 1), 0: (3, 0, 1), 1: (1, 1, 1)}


def test_accounts_own_the_campaigns_their_latest_run_reported(spark):
    facts = _facts(spark, [
        ("c", "s", "a1", "O", MONDAY, "1.00", 100, 2, 1),
        ("c", "s", "a1", "O", MONDAY, "1.00", 100, 2, 1),
        ("d", "s", "a2", "O", MONDAY, None, 50, None, None),
        ("e", "s", "a3", "O", MONDAY, "4.00", 10, 1, 0),
    ])
    runs = spark.createDataFrame([(1, "x", 5), (2, "y", 5), (3, "x", 4)], "batch_id long, account_id string, started_at int")
    reported = spark.createDataFrame([(1, "c"), (2, "c"), (3, "c"), (3, "d"), (3, None)], "batch_id long, campaign_id string")
    got = {r.account_id: tuple(r)[2:6] for r in delivery.account_daily_rollup(facts, runs, reported).collect()}
    assert got == {"y": (Decimal("2.00"), 200, 4, 2), "x": (None, 50, None, None), None: (Decimal("4.00"), 10, 1, 0)}
