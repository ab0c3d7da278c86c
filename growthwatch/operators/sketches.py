"""One-pass approximate aggregates for dashboards at scale.

All three are mergeable sketches that Spark computes partially on the map
side, so only small sketches cross the network and a company holding a
large share of the rows costs no more than any other group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthwatch.functions import month_start

# Theta (k minimum values) sketch with 2^14 nominal entries: it keeps the
# 64-bit hashes of up to 16,384 distinct values exactly, so small counts are
# exact (a HyperLogLog sketch keeps only 26-bit coupons and miscounts about
# one small group in 200,000 through collisions); larger counts have about
# 0.8% relative standard error.
THETA_LG_NOM_ENTRIES = 14
# percentile_approx accuracy: rank error at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_invoices(sale: DataFrame) -> DataFrame:
    """Estimated distinct invoices per company and calendar month of the document date."""
    return (
        sale.where(F.col("doc_date").isNotNull())
        .groupBy("company_id", month_start("doc_date").alias("period"))
        .agg(F.theta_sketch_estimate(F.theta_sketch_agg("invoice_id", THETA_LG_NOM_ENTRIES)).alias("invoices"))
    )


def approx_amount_quantiles(sale: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of line amounts per company, with exact line counts."""
    rows = sale.where(F.col("amount").isNotNull())
    return rows.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("amount", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
    ).select("company_id", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def heavy_sellers(sale: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Companies holding at least ``min_share`` of all sale lines, with their share.

    Per-company line counts are a partial aggregate (one pass, map-side
    combine); the grand total is a scalar subquery counting rows (Parquet
    answers it without reading any column), not a join. At most
    ``1 / min_share`` companies can qualify, so the result is bounded
    whatever the data size.
    """
    per = sale.groupBy("company_id").agg(F.count(F.lit(1)).alias("n"))
    total = sale.select(F.count(F.lit(1))).scalar()
    share = F.col("n").cast("double") / total.cast("double")
    return per.select("company_id", share.alias("share")).where(F.col("share") >= F.lit(min_share))
