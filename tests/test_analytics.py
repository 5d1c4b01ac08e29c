"""Approximate statistics against exact brute force, and the sample's bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tests.compare import normalise
from tradedq.functions import parse_money
from tradedq.operators import analytics as AN
from tradedq.operators.clean import clean_transactions
from tradedq.sources import read_raw_trades


def test_distinct_counterparties_within_bounds(spark, sf_mid):
    clean = clean_transactions(read_raw_trades(spark, sf_mid))
    approx = {(r.year, r.month): r.distinct_counterparties for r in AN.approx_distinct_counterparties(clean).collect()}
    exact = {
        (r.y, r.m): r.n
        for r in clean.where(F.col("trade_date").isNotNull())
        .groupBy(F.year("trade_date").alias("y"), F.month("trade_date").alias("m"))
        .agg(F.count_distinct("counterparty_id").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n


def test_quantile_ranks_within_one_percent(spark, sf_mid):
    clean = clean_transactions(read_raw_trades(spark, sf_mid))
    values = {}
    for r in clean.select("instrument_type", parse_money("notional_amount").alias("v")).where("v IS NOT NULL").collect():
        values.setdefault(r.instrument_type, []).append(r.v)
    for row in AN.approx_notional_quantiles(clean).collect():
        vs = sorted(values[row.instrument_type])
        n = len(vs)
        assert row.n_values == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            lo = sum(1 for v in vs if v < got) + 1
            hi = sum(1 for v in vs if v <= got)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_sample_is_reproducible_and_bounded(spark, sf_mid):
    clean = clean_transactions(read_raw_trades(spark, sf_mid))
    a = AN.audit_sample(clean, 0.05, seed=11)
    b = AN.audit_sample(clean.repartition(5), 0.05, seed=11)
    assert normalise(a.collect()) == normalise(b.collect())
    assert a.where(F.col("status") != "ACTIVE").count() == 0
    eligible = {r.instrument_type: r["count"] for r in clean.where("status = 'ACTIVE'").groupBy("instrument_type").count().collect()}
    got = {r.instrument_type: r["count"] for r in a.groupBy("instrument_type").count().collect()}
    for inst, n in eligible.items():
        bound = 4 * math.sqrt(n * 0.05 * 0.95) + 1
        assert abs(got.get(inst, 0) - 0.05 * n) <= bound


def test_an_empty_counterparty_counts_as_one(spark):
    rows = spark.sql("SELECT DATE'2024-05-01' AS trade_date, id AS counterparty_id FROM VALUES (''), ('CP1'), (NULL) AS t(id)")
    assert AN.approx_distinct_counterparties(rows).first()["distinct_counterparties"] == 2
