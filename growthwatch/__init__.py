"""growthwatch: a Spark-native monitor of company growth.

The library keeps a client registry in line with an accounting ERP, measures
active headcount, monthly purchases and monthly sales per company, compares
every measured value with the company's first and latest stored snapshot, and
writes alerts, digests, audit records and new snapshots as tables.

Every step is a DataFrame transformation or a distributed write; nothing
passes data rows through the Spark driver.
"""

__version__ = "0.1.0"
