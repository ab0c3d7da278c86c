"""Declared schemas of the ERP inputs and the stored tables.

Each input table has a column list with types, the columns that must never be
NULL, and its declared key. Exact repeats of a row are legal; a key that holds
different rows is not.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    not_null: tuple[str, ...] = ()
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


COMPANY = TableSpec(
    "company",
    _struct(
        ("company_id", T.LongType()),
        ("tax_id", T.StringType()),
        ("legal_name", T.StringType()),
        ("name", T.StringType()),
        ("city", T.StringType()),
        ("municipality_id", T.IntegerType()),
        ("status", T.StringType()),
    ),
    not_null=("company_id", "legal_name", "status"),
    key=("company_id",),
)

MUNICIPALITY = TableSpec(
    "municipality",
    _struct(("municipality_id", T.IntegerType()), ("state_id", T.IntegerType()), ("name", T.StringType())),
    not_null=("municipality_id", "name", "state_id"),
    key=("municipality_id",),
)

FEDERAL_UNIT = TableSpec(
    "federal_unit",
    _struct(("state_id", T.IntegerType()), ("state_code", T.StringType()), ("name", T.StringType())),
    not_null=("name", "state_code", "state_id"),
    key=("state_id",),
)

ALERT_ROUTE = TableSpec(
    "alert_route",
    _struct(
        ("metric", T.StringType()),
        ("sender", T.StringType()),
        ("recipients", T.StringType()),
        ("subject", T.StringType()),
    ),
    not_null=("metric", "recipients", "sender", "subject"),
    key=("metric",),
)

REGISTRY = TableSpec(
    "registry",
    _struct(
        ("tax_id", T.StringType()),
        ("name", T.StringType()),
        ("state_code", T.StringType()),
        ("city", T.StringType()),
        ("phone", T.StringType()),
    ),
    not_null=("name", "phone", "tax_id"),
    key=("tax_id",),
)

EMPLOYEE = TableSpec(
    "employee",
    _struct(("company_id", T.LongType()), ("employee_id", T.LongType()), ("admission_date", T.DateType())),
    not_null=("admission_date", "company_id", "employee_id"),
    key=("company_id", "employee_id"),
)

EMPLOYEE_LEAVE = TableSpec(
    "employee_leave",
    _struct(
        ("company_id", T.LongType()),
        ("employee_id", T.LongType()),
        ("leave_code", T.IntegerType()),
        ("start_date", T.DateType()),
        ("end_date", T.DateType()),
    ),
    not_null=("company_id", "employee_id", "leave_code", "start_date"),
)

PURCHASE = TableSpec(
    "purchase",
    _struct(
        ("entry_id", T.LongType()),
        ("company_id", T.LongType()),
        ("doc_date", T.DateType()),
        ("amount", MONEY),
        ("posted_ts", T.TimestampNTZType()),
    ),
    not_null=("company_id", "entry_id", "posted_ts"),
    key=("entry_id",),
)

SALE = TableSpec(
    "sale",
    _struct(
        ("company_id", T.LongType()),
        ("invoice_id", T.LongType()),
        ("doc_date", T.DateType()),
        ("amount", MONEY),
        ("posted_ts", T.TimestampNTZType()),
    ),
    not_null=("company_id", "invoice_id", "posted_ts"),
)

SNAPSHOT = TableSpec(
    "snapshot",
    _struct(
        ("snapshot_id", T.LongType()),
        ("metric", T.StringType()),
        ("tax_id", T.StringType()),
        ("value", MONEY),
        ("snapshot_ts", T.TimestampNTZType()),
    ),
    not_null=("metric", "snapshot_id", "snapshot_ts", "tax_id"),
    key=("snapshot_id",),
)

INPUTS: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        COMPANY,
        MUNICIPALITY,
        FEDERAL_UNIT,
        ALERT_ROUTE,
        REGISTRY,
        EMPLOYEE,
        EMPLOYEE_LEAVE,
        PURCHASE,
        SALE,
        SNAPSHOT,
    )
}
