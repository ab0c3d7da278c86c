"""Company master checks: shared tax ids, linked company groups, orphan facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_tax_ids(company: DataFrame) -> DataFrame:
    """Tax ids (exact text) held by two or more company rows, which then share one history."""
    return (
        company.where(F.col("tax_id").isNotNull())
        .groupBy("tax_id")
        .agg(
            F.count(F.lit(1)).alias("companies"),
            F.sort_array(F.collect_list("company_id")).alias("company_ids"),
            F.count_if(F.col("status") == F.lit("A")).alias("active"),
        )
        .where(F.col("companies") >= 2)
    )


def digits_only(c: str) -> F.Column:
    """The tax id with every character other than 0-9 removed."""
    return F.regexp_replace(F.col(c), "[^0-9]", "")


def linked_groups(company: DataFrame) -> DataFrame:
    """Companies linked through their tax ids, one group per connected set.

    Two companies are linked when their tax ids are equal as text or equal
    once everything but the digits is removed. Equal text implies equal
    digits, and equality of the digit string is transitive, so the connected
    sets are exactly the classes of the digit string: no iterative graph
    search is needed, one aggregation finds every group with its smallest
    company id and size, and a join hands them back to the members. Only
    groups of two or more are returned.
    """
    keyed = company.where(F.col("tax_id").isNotNull()).select("company_id", digits_only("tax_id").alias("link_key"))
    groups = keyed.groupBy("link_key").agg(
        F.min("company_id").alias("group_id"), F.count(F.lit(1)).alias("size")
    ).where(F.col("size") >= 2)
    return keyed.join(groups, "link_key").select("company_id", "group_id", "size")


def orphan_rows(company: DataFrame, **facts: DataFrame) -> DataFrame:
    """Fact rows per source whose company id is missing from the company master.

    Each fact table is reduced to one row per company id before the anti
    join, so only the per-company counts cross the network.
    """
    known = company.select("company_id")
    out = None
    for source, fact in facts.items():
        amount = F.sum("amount") if "amount" in fact.columns else F.lit(None).cast("decimal(28,2)")
        per = fact.groupBy("company_id").agg(F.count(F.lit(1)).alias("rows"), amount.cast("decimal(28,2)").alias("amount"))
        orphans = per.join(known, "company_id", "left_anti").select(
            F.lit(source).alias("source"), "company_id", "rows", "amount"
        )
        out = orphans if out is None else out.unionByName(orphans)
    return out


def tax_id_format_issues(company: DataFrame, registry: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Companies whose tax id is not a bare digit string, and where its other forms live.

    A tax id typed with punctuation or blanks never equals its digit form as
    exact text, so such a company misses history and registry entries that
    were stored in another form. For each such company: its digit form,
    whether the registry and the history hold the tax id exactly, and whether
    they hold another text with the same digits. Registry and history keys
    are reduced to distinct (text, digits) pairs before the joins, so the
    size of the history does not reach the join.
    """
    odd = company.where(F.col("tax_id").isNotNull() & (F.col("tax_id") != digits_only("tax_id"))).select(
        "company_id", "tax_id", digits_only("tax_id").alias("digits")
    )

    def forms(df: DataFrame, prefix: str) -> tuple[DataFrame, DataFrame]:
        keys = df.where(F.col("tax_id").isNotNull()).select("tax_id").distinct()
        exact = keys.withColumn(f"{prefix}_exact", F.lit(True))
        by_digits = keys.groupBy(digits_only("tax_id").alias("digits")).agg(
            F.count(F.lit(1)).alias(f"_{prefix}_texts")
        )
        return exact, by_digits

    reg_exact, reg_digits = forms(registry, "registry")
    hist_exact, hist_digits = forms(snapshot, "history")
    joined = (
        odd.join(reg_exact, "tax_id", "left")
        .join(hist_exact, "tax_id", "left")
        .join(reg_digits, "digits", "left")
        .join(hist_digits, "digits", "left")
    )

    def other_form(prefix: str) -> F.Column:
        # Distinct texts with these digits, less the company's own text when
        # it is one of them: anything left is another form.
        texts = F.coalesce(F.col(f"_{prefix}_texts"), F.lit(0))
        own = F.when(F.col(f"{prefix}_exact").isNotNull(), 1).otherwise(0)
        return (texts - own) > 0

    return joined.select(
        "company_id",
        "tax_id",
        "digits",
        F.coalesce(F.col("registry_exact"), F.lit(False)).alias("registry_exact"),
        other_form("registry").alias("registry_other_form"),
        F.coalesce(F.col("history_exact"), F.lit(False)).alias("history_exact"),
        other_form("history").alias("history_other_form"),
    )
