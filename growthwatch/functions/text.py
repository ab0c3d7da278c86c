"""Message text built with column expressions: escaped cells, alert lines, bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from growthwatch.functions.growth import percent_text

# Titles of the alert messages, by what they report.
METRIC_TITLES = {
    "headcount": "Empregados: empresas que atingiram o limite de crescimento",
    "purchases": "Entradas (compras): empresas que atingiram o limite de crescimento",
    "sales": "Saídas (vendas): empresas que atingiram o limite de crescimento",
    "revenue_band": "Vendas de doze meses: empresas que ultrapassaram um limite anual",
}
# The rule that compares with the first snapshot, and what stands after its percentages.
FIRST_RULE = "vs_first"
FIRST_RULE_MARK = " (desde o início)"
# Column headers of the alert table: code, tax id, company, previous, current, growth.
LINE_HEADERS = ("Código", "CNPJ", "Empresa", "Anterior", "Atual", "Crescimento")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def html_escape(c: Column | str) -> Column:
    """Escape ``&``, ``<`` and ``>`` so stored text cannot break the markup."""
    c = _col(c)
    c = F.replace(c, F.lit("&"), F.lit("&amp;"))
    c = F.replace(c, F.lit("<"), F.lit("&lt;"))
    return F.replace(c, F.lit(">"), F.lit("&gt;"))


def _cell(c: Column, right: bool = False) -> Column:
    open_tag = '<td align="right">' if right else "<td>"
    return F.concat(F.lit(open_tag), F.coalesce(c, F.lit("")), F.lit("</td>"))


def alert_line(
    company_id: Column | str = "company_id",
    tax_id: Column | str = "tax_id",
    name: Column | str = "name",
    prev_value: Column | str = "prev_value",
    value: Column | str = "value",
    growth: Column | str = "growth_prev",
    rule: Column | str | None = None,
) -> Column:
    """One table row per alert: id, tax id, name, previous, current, growth %.

    Text cells are escaped; a NULL cell shows as empty; accents and blanks are
    kept as stored. With ``rule``, the percentages of the first-snapshot rule
    are marked as such.
    """
    percent = percent_text(growth)
    if rule is not None:
        percent = F.concat(percent, F.when(_col(rule) == FIRST_RULE, F.lit(FIRST_RULE_MARK)).otherwise(F.lit("")))
    return F.concat(
        F.lit("<tr>"),
        _cell(_col(company_id).cast("string")),
        _cell(html_escape(tax_id)),
        _cell(html_escape(name)),
        _cell(_col(prev_value).cast("string"), right=True),
        _cell(_col(value).cast("string"), right=True),
        _cell(percent, right=True),
        F.lit("</tr>"),
    )


def audit_line() -> Column:
    """One readable audit line per comparison row: tax id, first, previous and
    current values, both growths as percent text, and the status."""
    def text(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("-"))

    return F.concat_ws(
        " | ",
        text(F.col("tax_id")),
        F.concat(F.lit("first "), text(F.col("first_value"))),
        F.concat(F.lit("previous "), text(F.col("prev_value"))),
        F.concat(F.lit("current "), text(F.col("value"))),
        F.concat(F.lit("vs first "), text(percent_text("growth_first"))),
        F.concat(F.lit("vs previous "), text(percent_text("growth_prev"))),
        F.col("status"),
    )


def _header_row() -> str:
    cells = "".join(f"<th>{h}</th>" for h in LINE_HEADERS)
    return f"<tr>{cells}</tr>"


def message_body(metric: Column | str, lines: Column | str) -> Column:
    """The message around the concatenated alert lines, titled by metric."""
    metric = _col(metric)
    title = F.coalesce(
        F.create_map(*[F.lit(x) for kv in METRIC_TITLES.items() for x in kv])[metric],
        F.concat(F.lit("Limite de crescimento atingido: "), metric),
    )
    return F.concat(
        F.lit("<html><body><h1>"),
        title,
        F.lit(f"</h1><table><thead>{_header_row()}</thead><tbody>"),
        _col(lines),
        F.lit("</tbody></table></body></html>"),
    )
