"""Parsing raw bike trip rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.functions.text import strip_spaces

# Layout of the trip start and end dates: one- or two-digit month, day and hour.
TRIP_DATE_FORMAT = "M/d/yyyy H:mm"


def station_id(name) -> F.Column:
    """A station's id: its name trimmed and lower-cased."""
    return F.lower(strip_spaces(name))


def parse_trips(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(trips, rejects) from raw bike_trips rows.

    Copies are removed (copies share their trip_id). A row whose start or end
    date does not parse, or that ends before it starts, is rejected with a
    reason. Zip codes other than exactly five digits become null.
    """
    rows = raw.dropDuplicates(["trip_id"])
    start = F.try_to_timestamp("start_date", F.lit(TRIP_DATE_FORMAT))
    end = F.try_to_timestamp("end_date", F.lit(TRIP_DATE_FORMAT))
    parsed = rows.withColumn("start_time", start).withColumn("end_time", end)
    reason = (F.when(F.col("start_time").isNull(), F.lit("bad_start_date"))
              .when(F.col("end_time").isNull(), F.lit("bad_end_date"))
              .when(F.col("end_time") < F.col("start_time"), F.lit("ends_before_start")))
    checked = parsed.withColumn("reject_reason", reason)
    trips = checked.where(F.col("reject_reason").isNull()).select(
        "trip_id", "start_time", "end_time", "duration_sec",
        station_id("start_station").alias("src"), station_id("end_station").alias("dst"),
        "bike_id", "subscriber_type",
        F.when(F.col("zip_code").rlike(r"^[0-9]{5}$"), F.col("zip_code")).alias("zip_code"))
    rejects = checked.where(F.col("reject_reason").isNotNull()).select(*raw.columns, "reject_reason")
    return trips, rejects
