"""Yearly sales limits and the message about companies that pass one, on made-up sales."""

from decimal import Decimal

from growthwatch.operators.audits import band_rises, revenue_bands
from growthwatch.operators.reports import alert_rows, digests
from tests.frames import frame

LIMITS = (Decimal("100.00"), Decimal("200.00"))
COMPANY = "company_id long, tax_id string, name string"
SALE = "company_id long, doc_date date, amount decimal(18,2)"


def test_bands_and_rises(spark):
    company = frame(spark, COMPANY, "1|11|One\n2||Two\n3|33|Three")
    sale = frame(spark, SALE, "1|2025-01-31|100.00\n1|2025-12-01|0.01\n1|2026-01-05|150.00\n2|2026-01-01|201.00\n3|2026-01-01|\n9|2026-01-01|500.00")
    bands = revenue_bands(sale, company, LIMITS, "2025-12-01", "2026-01-01")
    found = {(row.company_id, str(row.period)): (row.year_sales, row.band, row.prev_band) for row in bands.collect()}
    assert found == {
        (1, "2025-12-01"): (Decimal("100.01"), 1, 0),
        (1, "2026-01-01"): (Decimal("150.01"), 1, 1),
        (2, "2026-01-01"): (Decimal("201.00"), 2, None),
    }
    risen = band_rises(bands, company, "2026-01-01")
    assert [row.company_id for row in risen.collect()] == [2]
    message, = digests(alert_rows(risen), "2026-01").collect()
    assert message.alerts == 1 and "Two" in message.body
    assert digests(alert_rows(band_rises(bands, company, "2026-02-01")), "2026-02").count() == 0
