"""Adapter for using a user-supplied table as a source."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.functions.times import truncate_to_seconds
from threatlake.sources.collector import item


@dataclass(frozen=True)
class TableSource:
    """A source that produces one item per table row.

    `fields` maps record fields (see `schemas.ITEM_SCHEMA`) to SQL expressions over the table. `order_by`
    names an integer column that uniquely identifies a row; among duplicates, the lowest value takes precedence.
    """

    name: str
    type: str
    url: str
    fields: Mapping[str, str]
    order_by: str

    def records(
        self, df: DataFrame, run_id: int = 0, collected_at: Column | None = None
    ) -> DataFrame:
        """Conform `df` to the `incoming_records` schema. Unmapped fields are null and unmapped tags are empty."""
        item_struct = item(
            **{name: F.expr(expression) for name, expression in self.fields.items()}
        )
        return df.select(
            F.col(self.order_by).cast("bigint").alias("record_id"),
            F.lit(run_id).cast("bigint").alias("run_id"),
            F.lit(self.name).alias("source_name"),
            item_struct.alias("item"),
            truncate_to_seconds(
                F.current_timestamp() if collected_at is None else collected_at
            ).alias("collected_at"),
        ).select("record_id", "run_id", "source_name", "item.*", "collected_at")

    def start(self, spark: SparkSession, run_id: int = 0) -> DataFrame:
        """Return the `collector_runs` row that registers this source."""
        return build_collector_run(spark, self.name, self.type, self.url, run_id)


def build_collector_run(
    spark: SparkSession, name: str, source_type: str, url: str, run_id: int = 0
) -> DataFrame:
    """Build a `collector_runs` row with the current timestamp as its start time."""
    return spark.sql(
        "SELECT CAST(:run AS bigint) AS run_id, :name AS source_name, :kind AS source_type,"
        " :url AS source_url, current_timestamp() AS started_at",
        {"run": run_id, "name": name, "kind": source_type, "url": url},
    )
