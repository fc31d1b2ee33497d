"""Collection health analytics: runs, outages, stale sources and cross-source overlap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlake.functions.times import utc_day
from threatlake.operators.ordered import (
    number_consecutive_runs,
    with_preceding_sum,
    with_lead,
)
from threatlake.scratch import checkpoint
from threatlake.store import Store
from threatlake.warehouse.star import relation


def reconstruct_runs(store: Store, gap_minutes: int = 30) -> DataFrame:
    """Sessionize observations into chronologically numbered runs, splitting on gaps longer than `gap_minutes`.

    Observations are pre-aggregated into time slots of `gap_minutes`. A slot cannot contain a longer gap, so
    a run can only start at a slot's first observation, and only the previous slot needs to be checked.
    """
    gap_seconds = gap_minutes * 60
    slot_stats = checkpoint(
        store.observations.withColumn(
            "slot", F.floor(F.unix_seconds("collected_at") / gap_seconds)
        )
        .groupBy("slot", "source_id")
        .agg(
            F.min("collected_at").alias("first"),
            F.max("collected_at").alias("last"),
            F.count("*").alias("rows"),
        )
    )
    # Emit each (slot, source) group's first timestamp to its own slot and its last timestamp to the next slot.
    boundaries = slot_stats.selectExpr(
        "stack(2, slot, first, NULL, slot + 1, NULL, last) AS (slot, first, previous)"
    )
    slots = (
        boundaries.groupBy("slot")
        .agg(
            F.unix_micros(F.min("first")).alias("first"),
            F.unix_micros(F.max("previous")).alias("previous"),
        )
        .where("first IS NOT NULL")
        .selectExpr(
            "slot",
            f"int(previous IS NULL OR first - previous > {gap_seconds * 1_000_000}) AS begins",
        )
    )
    numbered_slots = with_preceding_sum(
        slots, [], ["slot"], F.col("begins"), "earlier_runs"
    )
    return (
        slot_stats.join(numbered_slots, "slot")
        .groupBy(F.expr("earlier_runs + begins AS run_number"))
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.sum("rows").alias("observations"),
            F.count_distinct("source_id").alias("sources"),
        )
    )


def find_outages(health: DataFrame) -> DataFrame:
    """Return each source's streaks of consecutive failed runs and the run in which it recovered.

    `health` is the output of `payloads.check_response_health`.
    """
    failed_at = F.when(F.col("failed"), F.col("fetched_at"))
    runs = health.groupBy("source_name", "run_id").agg(
        F.bool_or("failed").alias("failed"),
        F.min(failed_at).alias("first"),
        F.max(failed_at).alias("last"),
    )
    streaks = (
        number_consecutive_runs(runs, ["source_name"], ["run_id"], "failed", "stretch")
        .groupBy("source_name", "stretch", "failed")
        .agg(
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
            F.count("*").alias("failed_runs"),
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
        )
    )
    streaks_with_recovery = with_lead(
        streaks, ["source_name"], "stretch", "first_run_id", "recovered_run_id"
    )
    return streaks_with_recovery.where("failed").drop("stretch", "failed")


def find_stale_sources(store: Store, max_inactive_days: int = 7) -> DataFrame:
    """Return each source's last active date and its staleness relative to the latest date in the store.

    Rows are deduplicated to one per source and day first, which keeps window partitions small.
    """
    active_days = store.observations.select(
        "source_id", utc_day("collected_at").alias("day")
    ).distinct()
    gap_days = F.datediff(
        "day", F.lag("day").over(Window.partitionBy("source_id").orderBy("day"))
    )
    activity = checkpoint(
        active_days.withColumn("gap", gap_days)
        .groupBy("source_id")
        .agg(F.max("day").alias("last_active"), F.max("gap").alias("longest_gap_days"))
    )
    latest_date = activity.agg(F.max("last_active")).scalar()
    return (
        store.sources.selectExpr("id AS source_id", "name AS source_name")
        .join(activity, "source_id", "left")
        .select(
            "source_name",
            "last_active",
            F.datediff(latest_date, "last_active").alias("days_silent"),
            "longest_gap_days",
        )
        .withColumn(
            "stale", F.expr(f"days_silent IS NULL OR days_silent > {max_inactive_days}")
        )
    )


def rolling_activity(store: Store) -> DataFrame:
    """Return each source's daily volume and rolling 7-day volume and tagging rate, zero-filling inactive days."""
    daily_counts = (
        relation(store, "fact_observations")
        .groupBy("source_key", F.col("collected_date_key").alias("active_day"))
        .agg(
            F.count("*").alias("total"),
            F.count_if(F.col("tag_count") > 0).alias("tagged"),
        )
    )
    source_window = Window.partitionBy("source_key")
    gap_end = F.coalesce(
        F.lead("active_day").over(source_window.orderBy("active_day")) - 1, "active_day"
    )
    date_spine = (
        daily_counts.withColumn("silent_until", gap_end)
        .withColumn(
            "day",
            F.explode(
                F.sequence(F.unix_date("active_day"), F.unix_date("silent_until"))
            ),
        )
        .selectExpr(
            "source_key",
            "day",
            "int(day = unix_date(active_day)) AS active",
            "total",
            "tagged",
        )
    )
    window_7d = source_window.orderBy("day").rangeBetween(-6, 0)
    total = F.col("active") * F.col("total")
    tagged = F.col("active") * F.col("tagged")
    return date_spine.join(relation(store, "dim_source"), "source_key").select(
        "source_name",
        F.date_from_unix_date("day").alias("day"),
        total.alias("observations"),
        F.sum(total).over(window_7d).alias("observations_7d"),
        F.try_divide(F.sum(tagged).over(window_7d), F.sum(total).over(window_7d)).alias(
            "tagged_rate_7d"
        ),
    )


def cross_source_overlap(store: Store) -> DataFrame:
    """Return URLs reported by more than one source, with the source that reported each one first."""
    per_source = (
        store.sourced_observations()
        .where("url != ''")
        .groupBy("url", "source_id")
        .agg(
            F.count("*").alias("rows"),
            F.min(F.struct("collected_at", "id", "source")).alias("first"),
            F.max("collected_at").alias("last"),
        )
    )
    return (
        per_source.groupBy("url")
        .agg(
            F.count("*").alias("sources"),
            F.sum("rows").alias("observations"),
            F.min("first")["source"].alias("first_source"),
            F.min("first.collected_at").alias("first_collected_at"),
            F.max("last").alias("last_collected_at"),
        )
        .where("sources > 1")
    )
