"""Read Parquet tables with their declared schemas."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from threatlake import files
from threatlake.schemas import TABLES

_MIN_BYTES_PER_TASK = 128 * 1024
_TARGET_BYTES_PER_CORE = 8 * 1024 * 1024


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table declared in `schemas.TABLES` from the file or directory `<name>.parquet`."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def read_or_empty(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read the paths that exist. If none do, return an empty DataFrame that the optimizer can prune."""
    existing_paths = [path for path in paths if files.exists(spark, path)]
    if existing_paths:
        return spark.read.schema(schema).parquet(*existing_paths)
    return spark.sql(
        build_empty_table_sql(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
    )


def build_empty_table_sql(schema: StructType) -> str:
    columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return f"SELECT {columns} WHERE false"


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan across the available cores before CPU-heavy work such as parsing.

    A few highly compressed files can take minutes to parse yet be read by a single task. A scan with
    enough files or bytes to keep the cores busy is returned unchanged, so large inputs are never shuffled.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    input_files = df.inputFiles()
    if not 0 < len(input_files) < cores:
        return df
    total_bytes = sum(files.size(spark, unquote(file)) for file in input_files)
    num_tasks = min(cores, total_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks)
        if len(input_files) < num_tasks and total_bytes < cores * _TARGET_BYTES_PER_CORE
        else df
    )
