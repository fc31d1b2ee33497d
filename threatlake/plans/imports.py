"""Jobs that import external files into the store in `work_dir`. The input directory holds raw files, not tables."""

from pyspark.sql import DataFrame, SparkSession

from threatlake.ingest.merge import merge_feed_files
from threatlake.scratch import resolve_work_dir
from threatlake.store import Store
from threatlake.store.dump import DumpImporter


def dump_import(
    spark: SparkSession, dump_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load a CSV dump of the four tables into a new store. Returns read, loaded and quarantined counts per table."""
    return DumpImporter(Store(spark, resolve_work_dir(spark, work_dir, "store"))).run(
        dump_dir
    )


def feed_file_import(
    spark: SparkSession, feed_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Import new items from a directory of RSS files under the built-in news source. Returns the inserted rows."""
    return merge_feed_files(
        Store(spark, resolve_work_dir(spark, work_dir, "store")), feed_dir
    )
