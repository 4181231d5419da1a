"""ledgerview: a PySpark customer-analytics engine for retail-bank data.

Four source extracts (customers, accounts, service contacts, transactions) are
landed into append-only history, cleaned into current-state tables and rolled
up into one profile row per customer, with reports and data-quality checks on
top. Every job is a DataFrame plan that Spark distributes; nothing passes whole
through the driver.
"""

from ledgerview.config import RunConfig

__all__ = ["RunConfig"]
