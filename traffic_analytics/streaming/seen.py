"""Which rows a stream has taken in before, kept on disk by date.

Copies of a row are exact, so a copy has its original's date, however late it arrives.  The
ids taken in are stored by date, and a batch looks only into the dates of its own rows.  Ids
ascend with time, so Parquet's statistics then skip all files whose ids lie below the batch's
smallest.  What a batch reads thus follows its own dates, not the age of the stream.

Only ids are moved to find copies.  Whole rows stay in place, apart from those that have some.

A replayed batch ignores the ids that it stored itself and stores them again in the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traffic_analytics.functions.time import utc_date
from traffic_analytics.sources.visit_log import existing_table

#: About as many ids of a day are compared and written by one task.
IDS_PER_SLICE = 250_000


def _ids_on(spark: SparkSession, root: str, dates: list[str], batch: str = "") -> DataFrame | None:
    """Stored ids of the given dates; other dates' folders are not even listed."""
    return existing_table(spark, f"{root}/date={{{','.join(dates)}}}{batch}", root)


def take_new(rows: DataFrame, root: str, batch_id: int, key: str = "id", time: str = "created_at") -> DataFrame:
    """One row per ``key`` of those that no earlier batch took in; their ids are stored."""
    spark = rows.sparkSession
    ids = rows.select(utc_date(time).alias("date"), key, F.lit(1).alias("copies"), F.lit(False).alias("known"))
    found = ids.groupBy("date").agg(F.min(key).alias("least"), F.max(key).alias("most"), F.count(F.lit(1)).alias("rows")).collect()
    if not found:
        return rows
    dates = [str(r.date) for r in found]
    stored = _ids_on(spark, root, dates)
    if stored is not None:
        near = F.col(key).between(min(r.least for r in found), max(r.most for r in found))
        known = stored.where((F.col("batch") != batch_id) & near)
        ids = ids.unionByName(known.select(F.col("date").cast("date").alias("date"), key, F.lit(0).alias("copies"), F.lit(True).alias("known")))
    # One move brings copies together and gathers ids by date, so that a task writes a few whole days.
    slices = 1 + max(r.rows for r in found) // IDS_PER_SLICE
    placed = ids.withColumn("_slice", F.pmod(F.col(key), F.lit(slices))).repartition("date", "_slice")
    counted = placed.groupBy("date", "_slice", key).agg(F.sum("copies").alias("copies"), F.max("known").alias("known")).where("copies > 0")
    # An id that was known before is stored with no copies to take.
    taken = counted.select(key, F.when(F.col("known"), 0).otherwise(F.col("copies")).alias("copies"), "date", F.lit(batch_id).alias("batch"))
    taken.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date", "batch").parquet(root)
    # Stored apart, so that its size is known before the joins: as a rule it is small, and rows stay in place.
    apart = f"{root}-copies/batch={batch_id}"
    copied = _ids_on(spark, root, dates, f"/batch={batch_id}").where("copies != 1")
    copied.select(F.col("date").cast("date").alias("_date"), key, "copies").write.mode("overwrite").parquet(apart)
    copied = spark.read.parquet(apart)
    dated = rows.withColumn("_date", utc_date(time))
    single = dated.join(copied, ["_date", key], "left_anti")
    several = dated.join(copied.where("copies > 1"), ["_date", key], "left_semi").distinct()
    return single.unionByName(several).select(*rows.columns)
