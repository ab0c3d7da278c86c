"""Alert lines, digests, outbox messages and run summaries.

A digest concatenates the alert lines of one metric and run, ordered by
period, company id and rule, under a title naming the metric. The lines are
first joined per period and range of company ids, and those pieces then in
order, so no task sorts all lines of a metric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthwatch.functions import alert_line, message_body
from growthwatch.operators.joins import small_side

# Company ids whose lines are joined in one piece.
COMPANY_RANGE = 1_000


def alert_rows(alerts: DataFrame) -> DataFrame:
    """Alerts with their display ``line`` (escaped id, tax id, name, values, percent).

    The previous value is the one that the alert's rule compares with.
    """
    return alerts.withColumn("line", alert_line(prev_value="base_value", growth="growth", rule="rule"))


def digests(lines: DataFrame, run_id: str) -> DataFrame:
    """One digest per metric: alert count and message body.

    A metric without alert lines has no row, so nothing is sent for it.
    """
    pieces = lines.withColumn("piece", F.floor(F.col("company_id") / COMPANY_RANGE)).groupBy("metric", "period", "piece").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.expr("listagg(line, '') WITHIN GROUP (ORDER BY company_id ASC NULLS FIRST, rule)").alias("lines"),
    )
    grouped = pieces.groupBy("metric").agg(
        F.sum("alerts").alias("alerts"),
        F.expr("listagg(lines, '') WITHIN GROUP (ORDER BY period ASC NULLS FIRST, piece ASC NULLS FIRST)").alias("lines"),
    )
    return grouped.select("metric", F.lit(run_id).alias("run_id"), "alerts", message_body("metric", "lines").alias("body"))


SENT = "sent"
NO_ROUTE = "no_route"


def address(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Attach sender, recipients and subject from the route of each message's metric.

    Every message is kept, with ``status`` ``sent`` when its metric has a
    route and ``no_route`` (and empty addresses) when it has none, so one
    write records both the outbox and its failures. The route table holds
    one row per monitored metric, so it is broadcast after its size is
    checked.
    """
    r = small_side(routes.select("metric", "sender", "recipients", "subject", F.lit(True).alias("_routed")))
    joined = messages.join(r, "metric", "left")
    status = F.when(F.col("_routed").isNotNull(), F.lit(SENT)).otherwise(F.lit(NO_ROUTE))
    return joined.withColumn("status", status).drop("_routed")


def per_alert_messages(lines: DataFrame, run_id: str) -> DataFrame:
    """One message per alert line instead of a digest."""
    return lines.select(
        "metric",
        F.lit(run_id).alias("run_id"),
        "company_id",
        "period",
        F.lit(1).cast("bigint").alias("alerts"),
        message_body("metric", "line").alias("body"),
    )


def run_summary(comparison: DataFrame, registry: DataFrame | None = None) -> DataFrame:
    """Counts per metric: measured rows, rows with history, alerts, rows the guard accepts."""
    rows = comparison
    if registry is not None:
        known = registry.select("tax_id").where(F.col("tax_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
        rows = comparison.join(known, "tax_id", "left")
        guarded = F.count_if(F.col("_known").isNotNull())
    else:
        guarded = F.lit(None).cast("bigint")
    return rows.groupBy("metric").agg(
        F.count(F.lit(1)).alias("measured"),
        F.count_if(F.col("status") != "no_history").alias("with_history"),
        F.count_if(F.col("status") == "alert").alias("alerts"),
        guarded.alias("guarded_ok"),
    )
