"""Company master checks against brute force."""

from __future__ import annotations

import re

import pandas as pd
import pytest

from growthwatch.operators.companies import linked_groups
from growthwatch.sources.tables import read_table, table_path


def _union_find_groups(company: pd.DataFrame) -> dict[int, tuple[int, int]]:
    """Connected groups by pairwise links, computed the slow way."""
    rows = [(int(c), t) for c, t in zip(company["company_id"], company["tax_id"]) if t is not None]
    parent = {c: c for c, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, (a, ta) in enumerate(rows):
        for b, tb in rows[i + 1:]:
            if ta == tb or re.sub(r"[^0-9]", "", ta) == re.sub(r"[^0-9]", "", tb):
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    members: dict[int, list[int]] = {}
    for c, _ in rows:
        members.setdefault(find(c), []).append(c)
    return {c: (min(m), len(m)) for m in members.values() if len(m) >= 2 for c in m}


@pytest.mark.parametrize("table_set", ["sf01", "odd_dir"])
def test_linked_groups_match_pairwise_search(spark, table_set, request):
    data_dir = request.getfixturevalue(table_set)
    company = pd.read_parquet(table_path(data_dir, "company"))
    company = company.astype({"tax_id": object}).where(company.notna(), None)
    expected = _union_find_groups(company)
    got = {r["company_id"]: (r["group_id"], r["size"]) for r in linked_groups(read_table(spark, data_dir, "company")).collect()}
    assert got == expected


def test_chained_links(spark):
    # 1 and 2 match as text, 2 and 3 match by digits, 4 stands alone.
    company = spark.createDataFrame(
        [(1, "12.345"), (2, "12.345"), (3, "12345"), (4, "999"), (5, None)],
        "company_id bigint, tax_id string",
    )
    got = sorted(tuple(r) for r in linked_groups(company).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


def test_tax_id_format_issues_on_hand_made_rows(spark):
    from growthwatch.operators.companies import tax_id_format_issues

    # Tax ids are made up for the test: one typed with punctuation, one with a
    # leading blank, one clean.
    company = spark.createDataFrame(
        [(1, "12.345.678/0001-90"), (2, " 99"), (3, "555"), (4, None)], "company_id bigint, tax_id string"
    )
    registry = spark.createDataFrame([("12345678000190",), (" 99",)], "tax_id string")
    snapshot = spark.createDataFrame([("12.345.678/0001-90",), ("99",), ("99 ",)], "tax_id string")
    got = {r["company_id"]: tuple(r)[2:] for r in tax_id_format_issues(company, registry, snapshot).collect()}
    assert got == {
        1: ("12345678000190", False, True, True, False),
        2: ("99", True, False, False, True),
    }
