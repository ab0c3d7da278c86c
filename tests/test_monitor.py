"""A purchases monitor run on hand-checked rows.

Period 2026-02, run at 2026-03-01. Company 1 uses both ends of the range
and has a snapshot after the run (ignored). Company 2 has no history.
Company 3 alerts but its tax id is not registered, so it is not stored.
Company 4 reaches 20% only against its first snapshot.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from growthwatch.functions.text import FIRST_RULE_MARK
from growthwatch.operators.compare import VS_FIRST, VS_LAST
from growthwatch.operators.measures import monthly_measure
from growthwatch.operators.reports import digests
from growthwatch.plans.monitor import PERSIST_ALL, MonitorPaths, MonitorSettings, full_history, run_monitor
from growthwatch.schemas import ALERT_ROUTE, REGISTRY, SNAPSHOT
from tests.frames import frame
from tests.test_extracts import COMPANIES, COMPANY

PURCHASES = """
1|2026-01-31|999.00
1|2026-02-01|70.00
1|2026-02-28|50.00
1|2026-03-01|999.00
2|2026-02-10|40.00
3|2026-02-10|10.00
4|2026-02-10|210.00
"""
SNAPSHOTS = """
1|purchases|001|80.00|2026-01-01 08:00:00
2|purchases|001|100.00|2026-02-01 08:00:00
3|purchases|001|500.00|2026-04-01 08:00:00
4|purchases|003|0.00|2026-02-01 08:00:00
5|purchases|004|100.00|2026-01-01 08:00:00
6|purchases|004|200.00|2026-02-01 08:00:00
"""
REGISTERED = "001|Alfa Ltda|PE|Recife|''\n002|Beta & Filhos||Natal|''\n004|Delta Sul|SP|Santos|''\n009|Kept|PE|Recife|555-0101"
# Addresses are made up for the test.
ROUTES = "purchases|monitor@example.com|ops@example.com, finance@example.com|Purchases grew"

EXPECTED = {
    1: ("alert", Decimal("120.00"), Decimal("80.00"), Decimal("100.00"), 0.5, 0.2),
    2: ("no_history", Decimal("40.00"), None, None, None, None),
    3: ("alert", Decimal("10.00"), Decimal("0.00"), Decimal("0.00"), 1.0, 1.0),
    4: ("ok", Decimal("210.00"), Decimal("100.00"), Decimal("200.00"), 1.1, 0.05),
}


def _run(spark, root, routes_text=ROUTES, purchases=PURCHASES, **settings):
    company = frame(spark, COMPANY, COMPANIES)
    purchase = frame(spark, "company_id bigint, doc_date date, amount decimal(18,2)", purchases)
    snapshot = frame(spark, SNAPSHOT.schema, SNAPSHOTS)
    registry = frame(spark, REGISTRY.schema, REGISTERED)
    routes = frame(spark, ALERT_ROUTE.schema, routes_text) if routes_text else spark.createDataFrame([], ALERT_ROUTE.schema)
    measure = monthly_measure("purchases", purchase, company, "2026-02-01", "2026-02-28")
    paths = MonitorPaths(root)
    s = MonitorSettings(run_id="2026-02", run_ts="2026-03-01 00:00:00", metrics=("purchases",), **settings)
    return run_monitor(spark, measure, full_history(spark, snapshot, paths), s, paths, routes=routes, registry=registry)


def test_comparison_and_guarded_persist(spark, scratch):
    result = _run(spark, scratch, persist=PERSIST_ALL, guard=True, notify="digest")
    got = {
        r["company_id"]: (r["status"], r["value"], r["first_value"], r["prev_value"], r["growth_first"], r["growth_prev"])
        for r in result.comparison.collect()
    }
    assert set(got) == set(EXPECTED)
    for cid, want in EXPECTED.items():
        have = got[cid]
        assert have[:4] == want[:4], cid
        for a, b in zip(have[4:], want[4:]):
            assert (a is None and b is None) or abs(a - b) < 1e-12, cid
    stored = {r["company_id"]: r["value"] for r in result.persisted.collect()}
    assert stored == {1: Decimal("120.00"), 2: Decimal("40.00"), 4: Decimal("210.00")}
    assert {r["company_id"]: r["reason"] for r in result.rejects.collect()} == {3: "not_in_registry"}
    assert {r["snapshot_ts"] for r in result.persisted.collect()} == {dt.datetime(2026, 3, 1)}


def test_replay_replaces_its_own_run(spark, scratch):
    first = _run(spark, scratch, persist=PERSIST_ALL, guard=True)
    rows = sorted(tuple(r) for r in first.persisted.collect())
    again = _run(spark, scratch, persist=PERSIST_ALL, guard=True)
    assert sorted(tuple(r) for r in again.persisted.collect()) == rows
    # The replay compared against the history before the run, not its own rows.
    assert {r["company_id"]: r["status"] for r in again.comparison.collect()}[2] == "no_history"


def test_both_rules(spark, scratch):
    result = _run(spark, scratch, rules=(VS_LAST, VS_FIRST))
    got = sorted((r["company_id"], r["rule"]) for r in result.alerts.collect())
    assert got == [(1, "vs_first"), (1, "vs_last"), (3, "vs_first"), (3, "vs_last"), (4, "vs_first")]


def test_digest_is_addressed_and_escaped(spark, scratch):
    result = _run(spark, scratch)
    messages = result.messages.collect()
    assert len(messages) == 1
    m = messages[0]
    assert (m["metric"], m["alerts"], m["sender"], m["subject"]) == ("purchases", 2, "monitor@example.com", "Purchases grew")
    assert m["recipients"] == "ops@example.com, finance@example.com"
    body = m["body"]
    assert "compras" in body  # titled by metric
    assert body.index("<td>1</td>") < body.index("<td>3</td>")  # ordered by company id
    assert "20.00%" in body and "100.00%" in body


def test_missing_route_is_reported(spark, scratch):
    result = _run(spark, scratch, routes_text="sales|a@example.com|b@example.com|Sales grew")
    assert result.messages.count() == 0
    stored = spark.read.parquet(f"{scratch}/outbox/run_id=2026-02").collect()
    assert [(r["metric"], r["status"], r["sender"]) for r in stored] == [("purchases", "no_route", None)]
    assert result.counts["unrouted"] == 1 and result.counts["messages"] == 0


def test_per_alert_messages(spark, scratch):
    result = _run(spark, scratch, notify="per_alert")
    got = sorted((r["company_id"], r["alerts"]) for r in result.messages.collect())
    assert got == [(1, 1), (3, 1)]


def test_no_alerts_no_message(spark, scratch):
    # Only the company without history and the one below the threshold buy.
    quiet = "2|2026-02-10|40.00\n4|2026-02-10|210.00"
    result = _run(spark, scratch, purchases=quiet)
    assert result.alerts.count() == 0
    assert result.messages.count() == 0


def test_escaping_of_names(spark, scratch):
    from growthwatch.functions import alert_line

    df = spark.createDataFrame(
        [(7, "0<1>", "A & B <x> ", Decimal("1.00"), Decimal("2.00"), 1.0)],
        "company_id bigint, tax_id string, name string, prev_value decimal(18,2), value decimal(18,2), growth_prev double",
    )
    line = df.select(alert_line()).first()[0]
    assert "A &amp; B &lt;x&gt; " in line and "0&lt;1&gt;" in line and "100.00%" in line
    nameless = df.withColumn("name", F.lit(None).cast("string")).select(alert_line()).first()[0]
    assert "<td></td>" in nameless


def test_stopped_run_resumes_without_duplicates(spark, scratch):
    # First attempt stops after the outbox write (nothing persisted yet).
    _run(spark, scratch, persist="none", guard=True)
    assert spark.read.parquet(f"{scratch}/outbox/run_id=2026-02").count() == 1
    # Completed twice: one message, one set of snapshots.
    for _ in range(2):
        done = _run(spark, scratch, persist=PERSIST_ALL, guard=True)
    assert spark.read.parquet(f"{scratch}/outbox/run_id=2026-02").count() == 1
    assert sorted(r["company_id"] for r in done.persisted.collect()) == [1, 2, 4]
    assert done.counts == {
        "measured": 4,
        "alerts": 2,
        "alerts_by_metric": {"purchases": 2},
        "unrouted": 0,
        "messages": 1,
        "rejected": 1,
        "persisted": 3,
    }


def test_months_in_order_build_on_each_other(spark, scratch):
    # February is stored; March then compares against it. Company 2 had no
    # history before February.
    company = frame(spark, COMPANY, COMPANIES)
    purchase = frame(
        spark,
        "company_id bigint, doc_date date, amount decimal(18,2)",
        PURCHASES + "2|2026-03-03|50.00\n4|2026-03-04|100.00",
    )
    snapshot = frame(spark, SNAPSHOT.schema, SNAPSHOTS)
    paths = MonitorPaths(scratch)
    for month, run_ts, start, end in (
        ("2026-02", "2026-03-01 00:00:00", "2026-02-01", "2026-02-28"),
        ("2026-03", "2026-04-01 00:00:00", "2026-03-01", "2026-03-31"),
    ):
        s = MonitorSettings(run_id=month, run_ts=run_ts, metrics=("purchases",), persist=PERSIST_ALL, notify="none")
        measure = monthly_measure("purchases", purchase, company, start, end)
        result = run_monitor(spark, measure, full_history(spark, snapshot, paths), s, paths)
    march = {r["company_id"]: (r["prev_value"], r["first_value"], r["status"]) for r in result.comparison.collect()}
    assert march[2] == (Decimal("40.00"), Decimal("40.00"), "alert")
    # Company 4 shares tax id 004 with company 5; its February value is the last one.
    assert march[4] == (Decimal("210.00"), Decimal("100.00"), "ok")


def test_digest_keeps_the_order_over_several_company_ranges(spark):
    ids = [5, 999, 1000, 1001, 25_000, 70_003]
    rows = [("sales", 1, company, "vs_last", f"[{company}]") for company in reversed(ids)] + [("sales", None, 7, "vs_last", "[7]")]
    lines = spark.createDataFrame(rows, "metric string, period int, company_id bigint, rule string, line string")
    digest = digests(lines, "2026-02").collect()
    assert [(row["metric"], row["alerts"]) for row in digest] == [("sales", 7)]
    assert "".join(f"[{company}]" for company in [7, *ids]) in digest[0]["body"]


def test_messages_carry_the_alerts_of_every_rule(spark, scratch):
    both = _run(spark, scratch, rules=(VS_LAST, VS_FIRST)).messages.first()
    last = _run(spark, f"{scratch}/last", rules=(VS_LAST,)).messages.first()
    first = _run(spark, f"{scratch}/first", rules=(VS_FIRST,)).messages.first()
    assert both["alerts"] == last["alerts"] + first["alerts"]
    assert first["body"].count(FIRST_RULE_MARK) == first["alerts"] and FIRST_RULE_MARK not in last["body"]


def test_run_log_records_settings_and_counts(spark, scratch):
    _run(spark, scratch, persist=PERSIST_ALL, guard=True)
    done = _run(spark, scratch, persist=PERSIST_ALL, guard=True)
    log = spark.read.parquet(f"{scratch}/run_log").collect()
    assert len(log) == 1
    row = log[0]
    assert (row["run_id"], row["metrics"], row["persist"], row["guard"]) == ("2026-02", "purchases", "all", True)
    assert (row["measured"], row["alerts"], row["persisted"], row["rejected"]) == (4, 2, 3, 1)
    assert row["run_ts"] == dt.datetime(2026, 3, 1) and done.counts["measured"] == 4


def test_settings_reject_unknown_choices():
    import pytest

    with pytest.raises(ValueError):
        MonitorSettings(run_id="r", run_ts="2026-03-01 00:00:00", metrics=("purchases",), notify="email")
    with pytest.raises(ValueError):
        MonitorSettings(run_id="r", run_ts="2026-03-01 00:00:00", metrics=("purchases",), persist="some")
    with pytest.raises(ValueError):
        MonitorSettings(run_id="r", run_ts="2026-03-01 00:00:00", metrics=())
