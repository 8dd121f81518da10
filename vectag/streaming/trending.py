"""Which photos were crawled in which week, kept up to date as crawls arrive.

Two queries read the same stream. The first is stateful: with a watermark, it lets every photo and week pass once and
forgets weeks that ended before the watermark; Spark drops rows of these. The second has no state and
sets such rows aside. It compares with the newest time of the current batch and all earlier ones, so it
never misses a row that the first query dropped; that it may keep one that also counted does no harm, because both
outputs are merged without repeats. Each query has its own checkpoint and writes files once only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vectag.operators.hashtags import week_start
from vectag.session import path_exists

PHOTO_WEEKS = "photo_id bigint, week_start date"


def _week_end(time: str):
    return F.date_add(week_start(time), 7).cast("timestamp")


def count_on_time(photos: DataFrame, sink: str, checkpoint: str, lateness_days: int = 30) -> StreamingQuery:
    """Write every ``photo_id, week_start`` once, unless the row comes over ``lateness_days`` after the
    end of its week."""
    # Weeks of the window function start on a Thursday, as 1970 did; four days later is Monday.
    week = F.window("crawled_at", "7 days", "7 days", "4 days")
    fresh = (photos.select("photo_id", "crawled_at").withWatermark("crawled_at", f"{lateness_days} days")
             .select("photo_id", week.alias("week")).dropDuplicates(["photo_id", "week"]))
    return (fresh.select("photo_id", F.to_date("week.start").alias("week_start")).writeStream.format("parquet")
            .option("path", sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def set_late_aside(photos: DataFrame, sink: str, checkpoint: str, lateness_days: int = 30) -> StreamingQuery:
    """Write ``photo_id, week_start`` of the rows that come too late for :func:`count_on_time`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = batch.agg(F.max("crawled_at").alias("newest"))
        if path_exists(spark, f"{sink}/newest"):
            earlier = spark.read.schema("newest timestamp, batch_id bigint").parquet(f"{sink}/newest")
            newest = newest.unionByName(earlier.where(F.col("batch_id") < batch_id).select("newest"))
        newest = newest.agg(F.max("newest")).first()[0]
        spark.createDataFrame([(newest,)], "newest timestamp").coalesce(1).write.mode("overwrite").parquet(
            f"{sink}/newest/batch_id={batch_id}")
        closed = F.lit(newest) - F.expr(f"INTERVAL {lateness_days} DAYS")
        late = batch.where(_week_end("crawled_at") <= closed)
        late.select("photo_id", week_start("crawled_at").alias("week_start")).distinct().write.mode("overwrite").parquet(
            f"{sink}/late/batch_id={batch_id}")

    return (photos.select("photo_id", "crawled_at").writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def photo_weeks(spark: SparkSession, on_time: str, aside: str | None = None) -> DataFrame:
    """What has been counted so far; with ``aside``, also what came too late, each photo once a week."""
    counted = spark.read.schema(PHOTO_WEEKS).parquet(on_time)
    if aside is None or not path_exists(spark, f"{aside}/late"):
        return counted
    late = spark.read.schema(PHOTO_WEEKS).parquet(f"{aside}/late").select("photo_id", "week_start")
    return counted.union(late).distinct()
