"""Trips between the places where subjects stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.feeds import MAX_GAP_SECONDS

MIN_STAY_SECONDS = 15 * 60


def stays(deduped: DataFrame, min_seconds: int = MIN_STAY_SECONDS) -> DataFrame:
    """``date, subject, position, start, end`` of each stay, from one observation per second.

    Neighbouring observations at one position, less than an hour apart, make a
    run; a run of at least ``min_seconds`` is a stay.  A subject's day has at most
    86,400 observations, which bounds the window.
    """
    order = Window.partitionBy("date", "subject").orderBy("epoch")
    same = (F.lag("position").over(order) == F.col("position")) & (F.col("epoch") - F.lag("epoch").over(order) < MAX_GAP_SECONDS)
    runs = deduped.withColumn("starts", F.when(same, 0).otherwise(1)).withColumn("run", F.sum("starts").over(order))
    return runs.groupBy("date", "subject", "run").agg(
        F.min("position").alias("position"), F.min("epoch").alias("start"), F.max("epoch").alias("end")
    ).where(F.col("end") - F.col("start") >= min_seconds).drop("run")


def origin_destination_trips(deduped: DataFrame, min_stay_seconds: int = MIN_STAY_SECONDS) -> DataFrame:
    """Trips from a stay to the subject's next stay elsewhere, per date, hour of leaving and pair of positions."""
    order = Window.partitionBy("date", "subject").orderBy("start")
    found = stays(deduped, min_stay_seconds).withColumns({"destination": F.lead("position").over(order), "arrival": F.lead("start").over(order)})
    trips = found.where("destination <> position").select(
        "date", F.hour(F.timestamp_seconds("end")).alias("hour"), F.col("position").alias("origin"), "destination", "subject",
        (F.col("arrival") - F.col("end")).alias("seconds"))
    keys = ["date", "hour", "origin", "destination"]
    per_subject = trips.groupBy(*keys, "subject").agg(F.count("*").alias("n"), F.sum("seconds").alias("seconds"))
    return per_subject.groupBy(*keys).agg(F.sum("n").cast("long").alias("trips"), F.count("*").alias("subjects"),
                                          (F.sum("seconds") / F.sum("n")).alias("avg_seconds"))
