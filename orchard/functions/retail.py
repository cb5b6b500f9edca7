"""Column expressions for the retail shop tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine order status codes of the shop, in the order the shop lists them.
STATUS_CODES = ("COMPLETE", "PENDING_PAYMENT", "PROCESSING", "PENDING", "CLOSED",
                "ON_HOLD", "SUSPECTED_FRAUD", "CANCELED", "PAYMENT_REVIEW")
# Statuses of orders whose money has been taken.
FINISHED_STATUSES = ("COMPLETE", "CLOSED")

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"


def status_code(status: Column | str) -> Column:
    """Stored status trimmed and upper-cased; null stays null."""
    return F.upper(F.trim(F.col(status) if isinstance(status, str) else status))


def status_or_none(status: Column | str) -> Column:
    """Normalised status with the text NONE for a null status."""
    return F.coalesce(status_code(status), F.lit("NONE"))


def is_finished(status: Column | str) -> Column:
    """True for COMPLETE or CLOSED orders (after normalising); false for null."""
    return F.coalesce(status_code(status).isin(*FINISHED_STATUSES), F.lit(False))


def money(amount: Column | str) -> Column:
    """A double amount as an exact decimal with two places, rounded half-up."""
    return (F.col(amount) if isinstance(amount, str) else amount).cast(MONEY)


def money_sum(amount: Column | str) -> Column:
    """Exact decimal total of amounts, each first read as money."""
    return F.sum(money(amount)).cast(MONEY_TOTAL)


def month_text(ts: Column | str) -> Column:
    """yyyy-MM of a timestamp or date."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM")


def month_bounds(month: str) -> tuple[Column, Column]:
    """Half-open timestamp range [first instant of month, first instant of next month).

    Comparing the raw column with literals keeps the predicate pushable to the scan.
    """
    start = F.to_timestamp(F.lit(f"{month}-01"))
    return start, F.add_months(start, 1).cast("timestamp")
