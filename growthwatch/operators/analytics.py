"""Analyses built on the monitor's measures and history.

Window functions here are always partitioned by company (or tax id) *after*
the facts were reduced to one row per company and month, so a window
partition holds at most one row per month of the time span, however many
fact rows a company owns.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthwatch.functions import growth, month_start, reaches, to_decimal
from growthwatch.operators.joins import small_side
from growthwatch.operators.measures import monthly_totals


def all_monthly_totals(fact: DataFrame) -> DataFrame:
    """Monthly totals per company of every month with dated facts."""
    return (
        fact.where(F.col("doc_date").isNotNull())
        .groupBy("company_id", month_start("doc_date").alias("period"))
        .agg(to_decimal(F.sum("amount")).alias("value"))
    )


def monthly_series(fact: DataFrame, company: DataFrame) -> DataFrame:
    """Monthly totals of every month with facts, for companies in the master."""
    return all_monthly_totals(fact).join(company.select("company_id"), "company_id", "left_semi")


def month_over_month(series: DataFrame) -> DataFrame:
    """Each month's value with the previous calendar month's value and the growth.

    ``prev_value`` is NULL when the immediately preceding month has no row.
    """
    w = Window.partitionBy("company_id").orderBy("period")
    prior_period = F.lag("period").over(w)
    prior_value = F.lag("value").over(w)
    with_prior = series.select(
        "company_id", "period", "value", prior_period.alias("_pp"), prior_value.alias("_pv")
    )
    adjacent = F.col("_pp") == F.add_months(F.col("period"), -1)
    prev = F.when(adjacent, F.col("_pv"))
    return with_prior.select(
        "company_id", "period", "value", prev.alias("prev_value"), growth("value", prev).alias("growth")
    )


def growth_streaks(series: DataFrame, threshold=Decimal("0.20")) -> DataFrame:
    """Longest run of consecutive qualifying months per company, and where it ends.

    A month qualifies when it has a previous month and reaches ``threshold``
    over it. Consecutive months share ``month index - row number``, so each
    run is one group (gaps and islands); the latest of the longest runs wins.
    """
    qualifying = series.where(F.col("prev_value").isNotNull() & reaches("value", "prev_value", threshold))
    idx = F.year("period") * 12 + F.month("period")
    w = Window.partitionBy("company_id").orderBy("period")
    islands = qualifying.select("company_id", "period", (idx - F.row_number().over(w)).alias("island"))
    runs = islands.groupBy("company_id", "island").agg(
        F.count(F.lit(1)).cast("int").alias("longest"), F.max("period").alias("ends")
    )
    best = runs.groupBy("company_id").agg(F.max(F.struct("longest", "ends")).alias("b"))
    return best.select("company_id", F.col("b.longest").alias("longest"), F.col("b.ends").alias("ends"))


def regional_summary(
    comparison: DataFrame, company: DataFrame, municipality: DataFrame, federal_unit: DataFrame
) -> DataFrame:
    """Per state code: companies, summed value, summed previous value, alerts."""
    towns = small_side(municipality.select("municipality_id", "state_id"))
    states = small_side(federal_unit.select("state_id", "state_code"))
    located = (
        company.select("company_id", "municipality_id")
        .join(towns, "municipality_id", "left")
        .join(states, "state_id", "left")
        .select("company_id", "state_code")
    )
    rows = comparison.join(located, "company_id", "left")
    return rows.groupBy("state_code").agg(
        F.count_distinct("company_id").alias("companies"),
        F.sum("value").cast("decimal(28,2)").alias("value"),
        F.sum(F.when(F.col("has_history"), F.col("prev_value"))).cast("decimal(28,2)").alias("prev"),
        F.count_if(F.col("status") == F.lit("alert")).alias("alerts"),
    )


def top_growth(comparison: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows with the highest growth over a non-zero last snapshot.

    A top-k report: ``orderBy(...).limit(n)`` runs as a per-partition top-n
    followed by a merge of ``n`` rows per partition, never a full sort.
    """
    ranked = (
        comparison.where(F.col("growth_prev").isNotNull() & (F.col("prev_value") != 0))
        .orderBy(F.desc("growth_prev"), F.asc("company_id"))
        .limit(n)
    )
    w = Window.orderBy(F.desc("growth_prev"), F.asc("company_id"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "company_id", "growth_prev", "value")


def late_postings(company: DataFrame, **facts: DataFrame) -> DataFrame:
    """Fact value posted after its month was measured, per source, company and month.

    A month is measured at the start of the next month, so a row is late when
    it was posted at or after midnight of the first day of the second month
    after its document month.
    """
    out = None
    for source, fact in facts.items():
        period = month_start("doc_date")
        cutoff = F.add_months(period, 2).cast("timestamp_ntz")
        late = fact.where(F.col("doc_date").isNotNull() & (F.col("posted_ts") >= cutoff))
        per = late.groupBy("company_id", period.alias("period")).agg(
            F.count(F.lit(1)).alias("late_rows"), F.sum("amount").cast("decimal(28,2)").alias("late_value")
        )
        per = per.join(company.select("company_id"), "company_id", "left_semi").select(
            F.lit(source).alias("source"), "company_id", "period", "late_rows", "late_value"
        )
        out = per if out is None else out.unionByName(per)
    return out


def monthly_baselines(history: DataFrame, first_period: str, last_period: str) -> DataFrame:
    """The baseline (tax_id, period, prev_value) that the run of each month of a span would have used.

    Month M is checked at midnight of the first day of M+1, against the last
    snapshot stamped before that. A snapshot stamped in month m is therefore
    the baseline of every month from m until the month before the tax id's
    next snapshot month; the last snapshot per (tax id, stamp month) is
    expanded over that range of months, which gives one baseline row per
    (tax id, month) -- an as-of join rewritten as an equi-join.
    """
    first, last = F.lit(first_period).cast("date"), F.lit(last_period).cast("date")
    keyed = history.where(F.col("tax_id").isNotNull())
    order = F.struct("snapshot_ts", "snapshot_id", "value")
    per_month = keyed.groupBy("tax_id", month_start("snapshot_ts").alias("m")).agg(F.max(order).alias("s"))
    w = Window.partitionBy("tax_id").orderBy("m")
    upto = F.coalesce(F.add_months(F.lead("m").over(w), -1), last)
    spans = per_month.select("tax_id", "s", "m", upto.alias("upto"))
    spans = spans.where((F.col("upto") >= first) & (F.col("m") <= last))
    start = F.greatest(F.col("m"), first)
    return spans.select(
        "tax_id",
        F.explode(F.sequence(start, F.least(F.col("upto"), last), F.expr("INTERVAL 1 MONTH"))).alias("period"),
        F.col("s.value").alias("prev_value"),
    )


def measured_against_history(
    fact: DataFrame, company: DataFrame, history: DataFrame, first_period: str, last_period: str
) -> DataFrame:
    """Each company's monthly total of a span with the baseline its own run would have used.

    Columns: company_id, tax_id, period, value, prev_value (rows without a
    baseline are dropped).
    """
    first, last = F.lit(first_period).cast("date"), F.lit(last_period).cast("date")
    in_span = fact.where((F.col("doc_date") >= first) & (F.col("doc_date") < F.add_months(last, 1)))
    return (
        all_monthly_totals(in_span)
        .join(company.select("company_id", "tax_id"), "company_id")
        .join(monthly_baselines(history, first_period, last_period), ["tax_id", "period"])
        .select("company_id", "tax_id", "period", "value", "prev_value")
    )


def restated_alerts(
    fact: DataFrame, company: DataFrame, history: DataFrame, first_period: str, last_period: str, threshold
) -> DataFrame:
    """Alerts of a span that documents posted after their month's run would have changed.

    One aggregation gives both sums: that of the documents known at midnight
    of the next month's first day, and that of all. ``change`` is ``missed`` if
    only the full sum reaches the threshold, ``withdrawn`` if only the earlier
    one does.
    """
    first, last = F.lit(first_period).cast("date"), F.lit(last_period).cast("date")
    dated = fact.where((F.col("doc_date") >= first) & (F.col("doc_date") < F.add_months(last, 1))).withColumn("period", month_start("doc_date"))
    known = F.col("posted_ts") < F.add_months("period", 1).cast("timestamp_ntz")
    sums = dated.groupBy("company_id", "period").agg(
        to_decimal(F.sum(F.when(known, F.col("amount")))).alias("value_then"), to_decimal(F.sum("amount")).alias("value_now")
    )
    judged = sums.join(company.select("company_id", "tax_id"), "company_id").join(monthly_baselines(history, first_period, last_period), ["tax_id", "period"])
    then, now = (reaches(value, "prev_value", threshold) for value in ("value_then", "value_now"))
    return judged.where(then != now).select(
        "company_id", "period", "tax_id", F.col("prev_value").alias("base"), "value_then", "value_now", F.when(now, "missed").otherwise("withdrawn").alias("change")
    )


def threshold_backtest(
    fact: DataFrame,
    company: DataFrame,
    history: DataFrame,
    first_period: str,
    last_period: str,
    thresholds: Sequence[Decimal],
) -> DataFrame:
    """Alerts each threshold would have raised in each month of a span.

    The thresholds are an exploded array, so all of them are counted in one
    pass over :func:`measured_against_history`; months without alerts report
    zero.
    """
    first, last = F.lit(first_period).cast("date"), F.lit(last_period).cast("date")
    measured = measured_against_history(fact, company, history, first_period, last_period)
    ts = F.array(*[F.lit(Decimal(str(t))).cast("decimal(4,2)") for t in thresholds])
    hits = measured.select("period", "value", "prev_value", F.explode(ts).alias("threshold"))
    counts = hits.groupBy("period", "threshold").agg(
        F.count_if(reaches("value", "prev_value", F.col("threshold"))).alias("alerts")
    )
    grid = (
        fact.sparkSession.range(1)
        .select(F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("period"))
        .select("period", F.explode(ts).alias("threshold"))
    )
    return grid.join(counts, ["period", "threshold"], "left").select(
        "period", "threshold", F.coalesce(F.col("alerts"), F.lit(0)).cast("bigint").alias("alerts")
    )


def alert_history(
    fact: DataFrame, company: DataFrame, history: DataFrame, first_period: str, last_period: str, threshold
) -> DataFrame:
    """Every (company, month) of a span that would have alerted, with its growth."""
    measured = measured_against_history(fact, company, history, first_period, last_period)
    return measured.where(reaches("value", "prev_value", threshold)).withColumn(
        "growth_prev", growth("value", "prev_value")
    )


def sales_to_purchases(sale: DataFrame, purchase: DataFrame, company: DataFrame) -> DataFrame:
    """Monthly sales over monthly purchases per company.

    Both facts are projected to a common shape and unioned, so a single
    aggregation (one shuffle) yields both sums; a side without rows in a
    month stays NULL.
    """
    none = F.lit(None).cast("decimal(18,2)")
    s = sale.where(F.col("doc_date").isNotNull()).select(
        "company_id", month_start("doc_date").alias("period"), F.col("amount").alias("s"), none.alias("p"), F.lit(1).alias("in_s"), F.lit(0).alias("in_p")
    )
    p = purchase.where(F.col("doc_date").isNotNull()).select(
        "company_id", month_start("doc_date").alias("period"), none.alias("s"), F.col("amount").alias("p"), F.lit(0).alias("in_s"), F.lit(1).alias("in_p")
    )
    sums = s.unionByName(p).groupBy("company_id", "period").agg(
        F.sum("s").cast("decimal(28,2)").alias("sales"),
        F.sum("p").cast("decimal(28,2)").alias("purchases"),
    )
    sums = sums.join(company.select("company_id"), "company_id", "left_semi")
    ratio = F.when(
        F.col("sales").isNull() | F.col("purchases").isNull() | (F.col("purchases") == 0), F.lit(None).cast("double")
    ).otherwise(F.col("sales").cast("double") / F.col("purchases").cast("double"))
    return sums.select("company_id", "period", "sales", "purchases", ratio.alias("ratio"))


def workforce_flow(employee: DataFrame, leave: DataFrame, company: DataFrame, codes=(8,)) -> DataFrame:
    """Admissions and separations per company and month.

    An employee separates in the month of its earliest separation record;
    repeated records count once and records without an employee row are
    ignored. Both flows are unioned and counted in one aggregation.
    """
    admissions = employee.select("company_id", month_start("admission_date").alias("period"), F.lit(1).alias("a"), F.lit(0).alias("s"))
    first_leave = (
        leave.where(F.col("leave_code").isin(list(codes)))
        .groupBy("company_id", "employee_id")
        .agg(F.min("start_date").alias("d"))
        .join(employee.select("company_id", "employee_id"), ["company_id", "employee_id"], "left_semi")
    )
    separations = first_leave.select("company_id", month_start("d").alias("period"), F.lit(0).alias("a"), F.lit(1).alias("s"))
    flows = admissions.unionByName(separations).groupBy("company_id", "period").agg(
        F.sum("a").cast("bigint").alias("admissions"), F.sum("s").cast("bigint").alias("separations")
    )
    return flows.join(company.select("company_id"), "company_id", "left_semi")


def rerun_traces(snapshot: DataFrame) -> DataFrame:
    """(metric, tax id, stamp month) written more than once: the trace of reruns."""
    return (
        snapshot.groupBy("metric", "tax_id", month_start("snapshot_ts").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("writes"),
            F.count_distinct("value").alias("distinct_values"),
            F.min("snapshot_ts").alias("first_ts"),
            F.max("snapshot_ts").alias("last_ts"),
        )
        .where(F.col("writes") >= 2)
    )


def backfill_rows(fact: DataFrame, company: DataFrame, metric: str, start: str, end: str) -> DataFrame:
    """History rows rebuilt from the facts dated ``start`` to ``end``: each month stamped at the start of the next."""
    return monthly_totals(fact, start, end).join(company.where(F.col("tax_id").isNotNull()).select("company_id", "tax_id"), "company_id").select(
        F.lit(metric).alias("metric"),
        "company_id",
        "tax_id",
        "period",
        "value",
        F.add_months("period", 1).cast("timestamp_ntz").alias("snapshot_ts"),
    )


def coverage(measure: DataFrame, registry: DataFrame) -> DataFrame:
    """Per metric: measured companies, those the registry guard accepts, those without tax id."""
    known = registry.select("tax_id").where(F.col("tax_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    # company_id decides tax_id, so after the distinct each company appears
    # once per metric and plain counts are distinct counts.
    companies = measure.select("metric", "company_id", "tax_id").distinct()
    flagged = companies.join(known, "tax_id", "left")
    return flagged.groupBy("metric").agg(
        F.count(F.lit(1)).alias("measured"),
        F.count_if(F.col("_known").isNotNull()).alias("registered"),
        F.count_if(F.col("tax_id").isNull()).alias("null_tax"),
    )



def headcount_history(employee: DataFrame, leave: DataFrame, company: DataFrame, start: str, end: str, codes=(8,)) -> DataFrame:
    """Month-end active headcount per company rebuilt from admissions and separations.

    An employee counts from the month of admission until the month of its
    first separation record (never earlier than its admission, so a record
    dated before the admission only means the employee never counts).
    Headcount at the end of month M is the entries up to M less the exits up
    to M: flows before ``start`` count in its first month, a running sum over
    each company's months (bounded by the span, not by the data) adds the
    rest, and a sum holds until the next month with a flow. Months with no active employee
    and companies without a tax id give no row; each row is stamped at the
    start of the next month, like a snapshot of that month.
    """
    first, last = month_start(F.lit(start).cast("date")), month_start(F.lit(end).cast("date"))
    first_leave = (
        leave.where(F.col("leave_code").isin(list(codes)))
        .groupBy("company_id", "employee_id")
        .agg(F.min("start_date").alias("d"))
    )
    entry, exit = month_start("admission_date"), month_start("d")
    entered = F.struct(entry.alias("period"), F.lit(1).alias("net"))
    left = F.struct(F.when(exit.isNotNull(), F.greatest(exit, entry)).alias("period"), F.lit(-1).alias("net"))
    moves = employee.join(first_leave, ["company_id", "employee_id"], "left").select("company_id", F.inline(F.array(entered, left)))
    flows = (
        moves.where(F.col("period") <= last)
        .groupBy("company_id", F.greatest("period", first).alias("period"))
        .agg(F.sum("net").alias("net"))
    )
    w = Window.partitionBy("company_id").orderBy("period")
    upto = F.coalesce(F.add_months(F.lead("period").over(w), -1), last)
    sums = flows.select("company_id", "period", F.sum("net").over(w).alias("value"), upto.alias("upto"))
    months = F.explode(F.sequence("period", "upto", F.expr("INTERVAL 1 MONTH"))).alias("period")
    running = sums.select("company_id", months, "value")
    keyed = company.where(F.col("tax_id").isNotNull()).select("company_id", "tax_id")
    return running.where(F.col("value") > 0).join(keyed, "company_id").select(
        F.lit("headcount").alias("metric"),
        "company_id",
        "tax_id",
        "period",
        to_decimal("value").alias("value"),
        F.add_months("period", 1).cast("timestamp_ntz").alias("snapshot_ts"),
    )
