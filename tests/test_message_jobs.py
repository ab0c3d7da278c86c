"""Message jobs on the sf0.01 tables, checked against the alert jobs they summarise."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from growthwatch.jobs import monitoring
from growthwatch.jobs.params import output_dir
from growthwatch.schemas import ALERT_ROUTE
from growthwatch.sources.tables import read_table


def _ids_in(body: str) -> list[int]:
    return [int(x) for x in re.findall(r"<tr><td>(\d+)</td>", body)]


def test_digest_lists_every_alert_in_order(spark, sf01):
    digests = {r["metric"]: r for r in monitoring.alert_digest(spark, sf01).collect()}
    purchases = monitoring.alerts_vs_last(spark, sf01).orderBy("period", "company_id").collect()
    headcount = monitoring.headcount_alert_check(spark, sf01).orderBy("company_id").collect()
    assert digests["purchases"]["alerts"] == len(purchases)
    assert _ids_in(digests["purchases"]["body"]) == [r["company_id"] for r in purchases]
    assert _ids_in(digests["headcount"]["body"]) == [r["company_id"] for r in headcount]
    assert all(r["run_id"] == "2026-11" for r in digests.values())


def test_outbox_is_addressed_from_routes_and_replays_in_place(spark, sf01):
    routes = {r["metric"]: r for r in read_table(spark, sf01, "alert_route").collect()}
    first = monitoring.alert_outbox(spark, sf01).collect()
    again = monitoring.alert_outbox(spark, sf01).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    for row in first:
        route = routes[row["metric"]]
        assert (row["sender"], row["recipients"], row["subject"]) == (route["sender"], route["recipients"], route["subject"])
    stored = spark.read.parquet(output_dir(spark, "alert_outbox", sf01, "outbox"))
    assert stored.count() == len(first)
    assert set(ALERT_ROUTE.columns) - {"metric"} <= set(stored.columns)


def test_per_alert_messages_match_alerts(spark, sf01):
    messages = monitoring.per_alert_outbox(spark, sf01)
    alerts = monitoring.alerts_vs_last(spark, sf01)
    assert sorted((r[0], r[1]) for r in messages.select("company_id", "period").collect()) == sorted(
        (r[0], r[1]) for r in alerts.select("company_id", "period").collect()
    )
    for row in messages.collect():
        assert _ids_in(row["body"]) == [row["company_id"]]


def test_check_and_persist_sends_then_stores_everyone(spark, sf01):
    sent = monitoring.headcount_check_and_persist(spark, sf01)
    checked = monitoring.headcount_alert_check(spark, sf01)
    assert sorted(r[0] for r in sent.select("company_id").collect()) == sorted(
        r[0] for r in checked.select("company_id").collect()
    )
    stored = spark.read.parquet(output_dir(spark, "headcount_check_and_persist", sf01, "history"))
    appended = monitoring.snapshot_append(spark, sf01)  # the same measured rows, stored without a guard
    assert stored.where(F.col("run_id") == "2026-11").count() == appended.count()
