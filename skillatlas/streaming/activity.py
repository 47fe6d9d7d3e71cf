"""Streaming aggregation of update counts by day and department."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_format,
    lit,
    make_dt_interval,
)

from skillatlas.functions.fields import empty_as_null, trim_spaces
from skillatlas.schemas import ACTIVITY_TABLE
from skillatlas.streaming.follower import Follower

LATE_AFTER_HOURS = 24

_EVENT_SCHEMA = (
    "update_id bigint, activity_date date, department string, employee_id string, "
    "action_type string, is_late boolean"
)
_DAILY_ACTIVITY_SCHEMA = (
    "activity_date date, department string, upserts bigint, deletes bigint, "
    "other_actions bigint, employees bigint, late_updates bigint"
)


def updates_to_events(updates: DataFrame) -> DataFrame:
    """Project updates to the event columns needed for the daily aggregation."""
    late_cutoff = col("changed_at") + make_dt_interval(hours=lit(LATE_AFTER_HOURS))
    return updates.select(
        "update_id",
        col("changed_at").cast("date").alias("activity_date"),
        trim_spaces("department").alias("department"),
        empty_as_null("employee_id").alias("employee_id"),
        "action_type",
        (col("received_at") > late_cutoff).alias("is_late"),
    )


def aggregate_daily_activity(events: DataFrame) -> DataFrame:
    """Count events by day and department, dropping redelivered updates as exact duplicates."""
    upserts, deletes = (
        count_if(col("action_type") == action) for action in ("upsert", "delete")
    )
    return (
        events.distinct()
        .groupBy("activity_date", "department")
        .agg(
            upserts.alias("upserts"),
            deletes.alias("deletes"),
            (count("*") - upserts - deletes).alias("other_actions"),
            count_distinct("employee_id").alias("employees"),
            count_if("is_late").alias("late_updates"),
        )
    )


class ActivityTable(Follower):
    """Daily activity table. Each batch writes its events and recomputes only the affected days.

    Events are partitioned by day and batch, so recomputing a day scans only that day's partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._events_path = f"{path}/events"
        self._daily = self._versions("daily", _DAILY_ACTIVITY_SCHEMA)

    def read(self) -> DataFrame:
        return self._daily.latest()

    def views(self) -> dict[str, DataFrame]:
        return {ACTIVITY_TABLE: self.read()}

    def absorb(self, batch: DataFrame, version: int) -> None:
        self._daily.write_once(
            version, lambda: self._recounted(self._store(batch, version), version)
        )

    def _store(self, batch: DataFrame, version: int) -> list[str]:
        """Write the batch's events, overwriting any failed attempt, and return the affected days."""
        observation = Observation()
        events = updates_to_events(batch).withColumns(
            {"day": _day_partition_key(), "batch": lit(version)}
        )
        observed_df = events.hint("rebalance", "day").observe(
            observation, collect_set("day").alias("days")
        )
        writer = observed_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._events_path, partitionBy=["day", "batch"])
        return observation.get.get("days") or []

    def _recounted(self, days: list[str], version: int) -> DataFrame:
        previous_df = self._daily.latest(before=version)
        if not days:
            return previous_df
        reader = self.spark.read.schema(_EVENT_SCHEMA).option(
            "recursiveFileLookup", True
        )
        events = reader.parquet(*[f"{self._events_path}/day={day}" for day in days])
        return previous_df.where(~_day_partition_key().isin(days)).unionByName(
            aggregate_daily_activity(events)
        )


def _day_partition_key() -> Column:
    return coalesce(date_format("activity_date", "yyyyMMdd"), lit("unknown"))
