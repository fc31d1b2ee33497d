"""Read records from a directory of XML news feed files, such as a publisher's archive."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.functions.expressions import with_pushdown_barrier
from threatlake.functions.times import truncate_to_seconds
from threatlake.operators.skew import salted_join
from threatlake.scratch import as_table
from threatlake.sources import rss
from threatlake.sources.data_files import FILE_PATH
from threatlake.vocabulary import KEYWORDS

# Sort key for versions of an item: the one whose file name sorts first is considered the earliest.
FILE_ORDER = ("file", "item_pos")


@dataclass(frozen=True)
class FeedFiles:
    """The `items` of all feed files under a directory, read once and materialized.

    Spark's XML reader streams each file item by item, so an archive can be far larger than a task's memory, and
    can be compressed. Unlike a landed response, a file does not need an `rss` root and cannot declare entities.
    """

    items: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, input_dir: str) -> "FeedFiles":
        reader = spark.read.schema(f"{rss.ITEM_SCHEMA}, _broken string").options(
            **rss.XML_OPTIONS
        )
        items_df = reader.option("recursiveFileLookup", "true").xml(
            input_dir, rowTag="item"
        )
        metadata_cols = {
            "file": F.col(FILE_PATH),
            "collected_at": truncate_to_seconds("_metadata.file_modification_time"),
            "record_id": F.monotonically_increasing_id(),
        }
        return cls(as_table(items_df.withColumns(metadata_cols)))

    def broken(self) -> DataFrame:
        """Return the `file` path of each malformed file."""
        return self.items.where("_broken IS NOT NULL").select("file").distinct()

    def records(
        self, source_name: str, keywords: Sequence[str] = KEYWORDS
    ) -> DataFrame:
        """Return one record per item with its `file` and `item_pos`. `collected_at` is the file's modification time.

        Like malformed responses, malformed files produce no records.
        """
        file_stats_df = self.items.groupBy("file").agg(
            F.min("record_id").alias("first"),
            F.count("*").alias("items"),
            F.count("_broken").alias("errors"),
        )
        valid_df = salted_join(
            self.items, file_stats_df.where("errors = 0"), "file", "items"
        )
        return with_pushdown_barrier(
            valid_df, "item", rss.parse_item(F.struct(*rss.ITEM_FIELDS), keywords)
        ).select(
            "record_id",
            F.lit(None).cast("bigint").alias("run_id"),
            F.lit(source_name).alias("source_name"),
            "file",
            (F.col("record_id") - F.col("first")).alias("item_pos"),
            "item.*",
            "collected_at",
        )
