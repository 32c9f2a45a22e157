"""A table stored in editions: each run writes a whole new one, and readers take the latest.

An edition counts once its line in the log is written, so readers never see a
half-written one.  Nothing is deleted or overwritten; old editions can be removed
by whoever owns the folder.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def publish(rows: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Store ``rows`` as the new edition of the table in ``folder`` and return that edition.

    What another run publishes in the meantime is an edition of its own.
    """
    spark = rows.sparkSession
    edition = uuid.uuid4().hex
    rows.write.partitionBy(*partition_by).parquet(f"{folder}/editions/{edition}")
    entry = spark.range(1).select(
        F.lit(edition).alias("edition"), F.current_timestamp().alias("published_at"),
        # An edition without rows may have no file that tells its columns.
        F.lit(rows.schema.json()).alias("columns"),
    )
    entry.coalesce(1).write.mode("append").parquet(f"{folder}/log")
    return spark.read.schema(rows.schema).parquet(f"{folder}/editions/{edition}")


def current(spark: SparkSession, folder: str) -> DataFrame:
    """The latest edition of the table in ``folder``."""
    latest = spark.read.parquet(f"{folder}/log").orderBy(F.desc("published_at")).first()
    columns = StructType.fromJson(json.loads(latest["columns"]))
    return spark.read.schema(columns).parquet(f"{folder}/editions/{latest['edition']}")
