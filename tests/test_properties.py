"""Properties over generated inputs (Hypothesis), each example one small Spark job."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from growthwatch.functions import growth, reaches
from growthwatch.operators.history import baselines
from growthwatch.plans.monitor import guard_rows

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
money = st.one_of(
    st.none(),
    st.decimals(min_value=Decimal("-1000000.00"), max_value=Decimal("1000000.00"), places=2, allow_nan=False, allow_infinity=False),
)


def _expected_reach(cur, base, t):
    if cur is None or base is None:
        return False
    if base == 0:
        return True
    return cur - base >= t * base if base > 0 else cur - base <= t * base


@SETTINGS
@given(st.lists(st.tuples(money, money), min_size=1, max_size=40), st.sampled_from(["0.10", "0.20", "0.33", "1.00"]))
def test_threshold_decision_is_exact(spark, pairs, t):
    df = spark.createDataFrame(pairs, "cur decimal(18,2), base decimal(18,2)")
    got = df.select("cur", "base", reaches("cur", "base", Decimal(t)).alias("r"), growth("cur", "base").alias("g")).collect()
    for row in got:
        assert row["r"] == _expected_reach(row["cur"], row["base"], Decimal(t))
        if row["cur"] is None or row["base"] is None:
            assert row["g"] is None
        elif row["base"] == 0:
            assert row["g"] == 1.0
        else:
            assert abs(row["g"] - float((row["cur"] - row["base"]) / row["base"])) <= 1e-9 * max(1.0, abs(row["g"]))


tax_ids = st.one_of(st.none(), st.sampled_from(["001", "002", "00.2", " 003", "004", "None"]))


@SETTINGS
@given(st.lists(tax_ids, min_size=0, max_size=30), st.sets(st.sampled_from(["001", "002", " 003", "None", "009"])))
def test_guard_keeps_every_row_once(spark, ids, registered):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(ids)], "company_id bigint, tax_id string")
    registry = spark.createDataFrame([(t,) for t in registered], "tax_id string")
    accepted, rejected = guard_rows(rows, registry)
    got_ok = {r["company_id"] for r in accepted.collect()}
    got_bad = {r["company_id"]: r["reason"] for r in rejected.collect()}
    assert got_ok.isdisjoint(got_bad) and got_ok | set(got_bad) == set(range(len(ids)))
    for i, t in enumerate(ids):
        if t is None:
            assert got_bad[i] == "null_tax_id"
        elif t in registered:
            assert i in got_ok
        else:
            assert got_bad[i] == "not_in_registry"


snapshot_rows = st.lists(
    st.tuples(st.sampled_from(["001", "002", "003"]), money, st.integers(0, 5), st.integers(0, 3)),
    min_size=1,
    max_size=30,
)


@SETTINGS
@given(snapshot_rows, st.integers(1, 7), st.randoms())
def test_baselines_ignore_order_and_partitioning(spark, rows, partitions, rnd):
    data = [
        (i, "purchases", tax, value, dt.datetime(2026, 1 + month, 1) + dt.timedelta(minutes=minute))
        for i, (tax, value, month, minute) in enumerate(rows)
    ]
    shuffled = list(data)
    rnd.shuffle(shuffled)
    schema = "snapshot_id bigint, metric string, tax_id string, value decimal(18,2), snapshot_ts timestamp_ntz"

    def picks(records, n):
        df = spark.createDataFrame(records, schema).repartition(n)
        return sorted(
            (r["tax_id"], r["first"]["snapshot_id"], r["last"]["snapshot_id"]) for r in baselines(df).collect()
        )

    expected = []
    for tax in sorted({d[2] for d in data}):
        mine = [d for d in data if d[2] == tax]
        first = min(mine, key=lambda d: (d[4], d[0]))[0]
        last = max(mine, key=lambda d: (d[4], d[0]))[0]
        expected.append((tax, first, last))
    assert picks(data, 1) == expected
    assert picks(shuffled, partitions) == expected
