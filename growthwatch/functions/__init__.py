"""Column expressions shared by the operators; all are built-in Spark functions."""

from growthwatch.functions.growth import growth, month_start, ntz, percent_text, reaches, to_decimal
from growthwatch.functions.text import alert_line, audit_line, html_escape, message_body

__all__ = [
    "alert_line",
    "audit_line",
    "growth",
    "html_escape",
    "message_body",
    "month_start",
    "ntz",
    "percent_text",
    "reaches",
    "to_decimal",
]
