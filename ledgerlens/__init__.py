"""ledgerlens: spend-versus-budget review of expense ledgers on Apache Spark.

Cleans raw ledger extracts, audits what the cleaning changed, flags refunds
and unusually large transactions, and reports budget variance, top
categories and vendors, monthly trends and filterable KPIs, all as
DataFrame operators built from native Spark expressions.
"""

__version__ = "0.1.0"
