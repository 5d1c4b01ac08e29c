"""Rule behaviour on small hand-built trades, including the edge cases the rules document."""

from __future__ import annotations

import decimal

from tests.fixtures import limits_df, trade, trades_df, write_exports
from tradedq import jobs
from tradedq.operators import rules as R
from tradedq.operators.clean import clean_transactions
from tradedq.operators.suite import SUITE, fused_summary, run_rules, violations_long


def summary(result):
    row = result.summary.first()
    return row["status"], row["passed"], row["failed"]


def test_completeness_empty_string_passes(spark):
    rows = [trade(counterparty_id="")]
    assert summary(R.rule_completeness(trades_df(spark, rows)))[0] == "PASS"


def test_instrument_rule_trims_but_keeps_case_and_fails_null(spark):
    rows = [trade(instrument_type="\tFX_FORWARD "), trade(instrument_type="fx_forward"), trade(instrument_type=None),
            trade(instrument_type="nan")]
    result = R.rule_instrument_types(trades_df(spark, rows))
    assert summary(result) == ("FAIL", 1, 3)
    assert sorted(r.instrument_type or "" for r in result.records.collect()) == ["", "fx_forward", "nan"]


def test_date_logic_boundaries(spark):
    rows = [
        trade(trade_id="A", value_date="2024-06-03"),  # equal trade and value dates pass
        trade(trade_id="B", maturity_date="2024-06-04"),  # forward maturing on value date fails
        trade(trade_id="C", instrument_type="CASH_DEPOSIT", maturity_date="2024-01-01"),  # deposits are exempt from V5
        trade(trade_id="D", value_date="not-a-date"),  # unparseable dates pass
        trade(trade_id="E", value_date="2024-05-01", maturity_date="2024-04-01"),  # both conditions, one record
    ]
    result = R.rule_date_logic(trades_df(spark, rows))
    assert sorted(r.trade_id for r in result.records.collect()) == ["B", "E"]
    assert summary(result) == ("FAIL", 3, 2)


def test_positive_notional_zero_fails_text_passes(spark):
    rows = [trade(trade_id="A", notional_amount="0.00"), trade(trade_id="B", notional_amount="abc"),
            trade(trade_id="C", notional_amount=None), trade(trade_id="D", notional_amount="0.0000004"),
            trade(trade_id="E", notional_amount=" 12.34E6 ")]
    result = R.rule_positive_notional(trades_df(spark, rows))
    assert sorted(r.trade_id for r in result.records.collect()) == ["A", "D"]


def test_counterparty_limits_edges(spark):
    rows = [
        trade(trade_id="A", counterparty_id="CP00000001", notional_amount="500000000"),  # equal to limit: pass
        trade(trade_id="B", counterparty_id="CP00000002", notional_amount="500000000", status="SETTLED"),  # not active
        trade(trade_id="C", counterparty_id="CP99999999", notional_amount="900000000"),  # unknown: pass
        trade(trade_id="D", counterparty_id=None, notional_amount="900000000"),  # null: not evaluated
        trade(trade_id="E", counterparty_id="CP00000004", notional_amount=None),  # all null sums to 0
    ]
    limits = limits_df(spark, [
        ("CP00000001", "Alpha", "DE", "500000000", "AA", "2024-01-01"),
        ("CP00000004", "Delta", "DE", "-5", "B", "2024-01-01"),
        ("CP00000004", "Delta", "DE", "n/a", "B", "2024-02-01"),
    ])
    result = R.rule_counterparty_limits(trades_df(spark, rows), limits)
    records = result.records.collect()
    assert [(r.counterparty_id, r.total_exposure_eur) for r in records] == [("CP00000004", decimal.Decimal("0"))]
    assert summary(result) == ("FAIL", 2, 1)


def test_emir_blank_reference_is_not_missing(spark):
    rows = [trade(trade_id="A", trade_repository_ref="  "), trade(trade_id="B", trade_repository_ref=""),
            trade(trade_id="C", trade_repository_ref=None, status="PENDING")]
    assert summary(R.rule_emir_reporting(trades_df(spark, rows))) == ("PASS", 2, 0)


def test_no_duplicates_null_ids_are_equal(spark):
    rows = [trade(trade_id=None), trade(trade_id=None, booking_timestamp="2025-01-16T00:00:00"), trade(trade_id=" TRD-0000000001")]
    result = R.rule_no_duplicates(trades_df(spark, rows + [trade()]))
    assert summary(result) == ("FAIL", 2, 2)
    assert all(r.trade_id is None for r in result.records.collect())


def test_known_counterparties(spark):
    rows = [trade(trade_id="A"), trade(trade_id="B", counterparty_id="CP00000001 "), trade(trade_id="C", counterparty_id=None),
            trade(trade_id="D", counterparty_id="")]
    result = R.rule_known_counterparties(trades_df(spark, rows), limits_df(spark))
    assert sorted(r.trade_id for r in result.records.collect()) == ["B", "C", "D"]
    assert summary(result) == ("FAIL", 1, 3)


def test_extra_rules(spark):
    rows = [
        trade(trade_id="A", notional_amount="100000000"),  # equal to the large-trade threshold
        trade(trade_id="B", notional_amount="100000000.01", clearing_eligible="y"),
        trade(trade_id="C", notional_amount="60000000", clearing_eligible=None),
        trade(trade_id="D", status="PENDING", trade_date="2025-11-30"),  # 31 days before 2025-12-31
        trade(trade_id="E", status="PENDING", trade_date="2025-12-01"),  # exactly 30 days
    ]
    t = trades_df(spark, rows)
    assert [r.trade_id for r in R.rule_large_trades(t).records.collect()] == ["B"]
    assert sorted(r.trade_id for r in R.rule_clearing_threshold(t).records.collect()) == ["C"]
    stale = R.rule_stale_pending(t, "2025-12-31")
    assert [(r.trade_id, r.age_days) for r in stale.records.collect()] == [("D", 31)]
    assert summary(stale) == ("FAIL", 1, 1)


def test_suite_counts_equal_single_rules(spark):
    rows = [
        trade(trade_id="TRD-1"),
        trade(trade_id="TRD-4", counterparty_id=None, notional_amount="-5", trade_repository_ref=None),
        trade(trade_id="TRD-5", value_date="2024-05-01", instrument_type="BOND"),
        trade(trade_id="TRD-5", value_date="2024-05-01", booking_timestamp="2025-01-16T00:00:00"),
    ]
    for trades in (trades_df(spark, rows), clean_transactions(trades_df(spark, rows))):
        limits = limits_df(spark)
        fused = {r.rule_id: (r.passed, r.failed, r.status) for r in fused_summary(trades, limits).collect()}
        single = {}
        for res in run_rules(trades, limits, SUITE):
            s = res.summary.first()
            single[s.rule_id] = (s.passed, s.failed, s.status)
        assert fused == single
        violations = violations_long(run_rules(trades, limits, SUITE))
        per_rule = {r.rule_id: r["count"] for r in violations.groupBy("rule_id").count().collect()}
        for rule_id, (_, failed, _) in fused.items():
            if rule_id != "V10":
                assert per_rule.get(rule_id, 0) == failed, rule_id


def test_sql_date_sequence_names_each_broken_condition(spark, scratch):
    rows = [
        trade(trade_id="A"),
        trade(trade_id="B", value_date="2024-05-31"),
        trade(trade_id="C", maturity_date="2024-06-04"),
        trade(trade_id="D", value_date="2024-05-31", maturity_date="2024-05-30"),
        trade(trade_id="E", instrument_type="CASH_DEPOSIT", maturity_date="2024-06-04"),
    ]
    write_exports(spark, scratch, rows)
    found = sorted((r.trade_id, r.failure_type) for r in jobs.sql_date_sequence(spark, scratch).collect())
    late, early = "MATURITY_DATE_BEFORE_VALUE_DATE", "VALUE_DATE_BEFORE_TRADE_DATE"
    assert found == [("B", early), ("C", late), ("D", late), ("D", early)]


def test_sql_limit_breaches_sums_active_bookings_largest_first(spark, scratch):
    rows = [
        trade(trade_id="A", counterparty_id="CP00000002", notional_amount="200000001"),
        trade(trade_id="B", counterparty_id="CP00000001", notional_amount="70000000"),
        trade(trade_id="C", counterparty_id="CP00000001", notional_amount="40000000"),
        trade(trade_id="D", counterparty_id="CP00000003", notional_amount="900000000", status="PENDING"),
    ]
    write_exports(spark, scratch, rows)
    found = [(r.counterparty_id, int(r.breach_amount_eur)) for r in jobs.sql_limit_breaches(spark, scratch).collect()]
    assert found == [("CP00000001", 10_000_000), ("CP00000002", 1)]
