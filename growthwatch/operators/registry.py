"""The client registry: active-company extract, conforming, dedupe, upsert and diff.

The registry is keyed by tax id as exact text (no trimming, no
reformatting). A sync inserts new tax ids, overwrites the other columns of
existing ones, and never deletes. When several active companies share a tax
id, the row that comes last in extract order wins; that pick is an
aggregation (``max`` of a struct in extract order), so a tax id shared by
many companies is reduced map-side and never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthwatch.operators.joins import small_side

REGISTRY_COLUMNS = ["tax_id", "name", "state_code", "city", "phone"]
_PAYLOAD = ["name", "state_code", "city", "phone"]


def active_companies(company: DataFrame, municipality: DataFrame, federal_unit: DataFrame) -> DataFrame:
    """Companies with status exactly 'A', with their state code, in extract order.

    The state code is reached through the municipality, then the federal
    unit; a NULL or dangling link at either step gives a NULL state code and
    keeps the row. Extract order is tax id, city, short name, ascending with
    NULLs first; the short name is kept as ``sort_name`` for the dedupe.
    """
    towns = small_side(municipality.select("municipality_id", "state_id"))
    states = small_side(federal_unit.select("state_id", "state_code"))
    active = company.where(F.col("status") == F.lit("A"))
    return (
        active.join(towns, "municipality_id", "left")
        .join(states, "state_id", "left")
        .select(
            "company_id",
            "legal_name",
            "tax_id",
            "state_code",
            "city",
            F.col("name").alias("sort_name"),
        )
        .orderBy(F.asc_nulls_first("tax_id"), F.asc_nulls_first("city"), F.asc_nulls_first("sort_name"))
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating NaN becomes NULL (text columns are left as they are)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def conform(extract: DataFrame) -> DataFrame:
    """Shape the extract to the registry schema: name from the legal name, phone ''.

    The extract has no phone column, so the phone is the empty string.
    """
    shaped = extract.withColumnsRenamed({"legal_name": "name"})
    if "phone" not in shaped.columns:
        shaped = shaped.withColumn("phone", F.lit(""))
    keep = ["company_id", *REGISTRY_COLUMNS] + (["sort_name"] if "sort_name" in shaped.columns else [])
    return nan_to_null(shaped.select(*keep))


def dedupe(conformed: DataFrame) -> DataFrame:
    """One row per non-NULL tax id: the last one in extract order."""
    order = F.struct(
        F.col("city").alias("city"),
        F.col("sort_name").alias("sort_name"),
        F.col("company_id").alias("company_id"),
        F.col("name").alias("name"),
        F.col("state_code").alias("state_code"),
        F.col("phone").alias("phone"),
    )
    picked = conformed.where(F.col("tax_id").isNotNull()).groupBy("tax_id").agg(F.max(order).alias("w"))
    return picked.select(
        "tax_id",
        F.col("w.company_id").alias("company_id"),
        F.col("w.name").alias("name"),
        F.col("w.state_code").alias("state_code"),
        F.col("w.city").alias("city"),
        F.col("w.phone").alias("phone"),
    )


def upsert(registry: DataFrame, rows: DataFrame, preserve: Sequence[str] = ()) -> DataFrame:
    """Merge deduplicated ``rows`` into ``registry`` on tax id.

    Tax ids in ``rows`` take its values, except the ``preserve`` columns of a
    tax id the registry already holds; other registry rows are unchanged.
    One full outer join does inserts, overwrites and keeps together. Running
    it again on its own output gives the same rows.
    """
    unknown = set(preserve) - set(_PAYLOAD)
    if unknown:
        raise ValueError(f"cannot preserve unknown columns {sorted(unknown)}")
    old = registry.select(*REGISTRY_COLUMNS, F.lit(True).alias("_old"))
    new = rows.select(*REGISTRY_COLUMNS, F.lit(True).alias("_new"))
    merged = old.alias("o").join(new.alias("n"), "tax_id", "full")
    cols = [F.col("tax_id")]
    for c in _PAYLOAD:
        o, n = F.col(f"o.{c}"), F.col(f"n.{c}")
        if c in preserve:
            value = F.when(F.col("o._old").isNotNull(), o).otherwise(n)
        else:
            value = F.when(F.col("n._new").isNotNull(), n).otherwise(o)
        cols.append(value.alias(c))
    return merged.select(*cols)


def diff(registry: DataFrame, rows: DataFrame) -> DataFrame:
    """What a sync would change per tax id of ``rows``: insert, update or same.

    ``changed_columns`` lists the differing columns in registry order (NULL
    equals NULL, text compared exactly); it is empty for inserts and sames.
    """
    old = registry.select(*REGISTRY_COLUMNS, F.lit(True).alias("_old"))
    joined = rows.select(*REGISTRY_COLUMNS).alias("n").join(old.alias("o"), "tax_id", "left")
    differing = F.filter(
        F.array(*[F.when(~F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")), F.lit(c)) for c in _PAYLOAD]),
        lambda x: x.isNotNull(),
    )
    exists = F.col("o._old").isNotNull()
    changed = F.when(exists, differing).otherwise(F.array().cast("array<string>"))
    return joined.select(
        "tax_id",
        F.when(~exists, F.lit("insert")).when(F.size(changed) > 0, F.lit("update")).otherwise(F.lit("same")).alias("change"),
        changed.alias("changed_columns"),
    )


def stale_entries(registry: DataFrame, company: DataFrame) -> DataFrame:
    """Registry tax ids no active company carries; flags ids only inactive companies hold."""
    status = company.where(F.col("tax_id").isNotNull()).groupBy("tax_id").agg(
        F.max(F.col("status") == F.lit("A")).alias("has_active"),
        F.max(F.col("status") != F.lit("A")).alias("has_other"),
    )
    joined = registry.select("tax_id", "name").join(status, "tax_id", "left")
    return joined.where(F.coalesce(F.col("has_active"), F.lit(False)) == F.lit(False)).select(
        "tax_id", "name", F.coalesce(F.col("has_other"), F.lit(False)).alias("known_inactive")
    )
