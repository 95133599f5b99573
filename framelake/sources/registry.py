"""Reading, clearing and versioning camera registries.

Registry documents carry ``reg_id, cameraName, cameraPath, is_Activated``; any field may be
missing. They are always read with a declared schema (no inference), so a missing field is null.
A registry change is published as a new version folder next to the old ones; the version being
read is never overwritten, and readers take the newest version whose write has committed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framelake.operators.ordered import number_rows

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("reg_id", T.LongType()),
        T.StructField("cameraName", T.StringType()),
        T.StructField("cameraPath", T.StringType()),
        T.StructField("is_Activated", T.BooleanType()),
    ]
)

CSV_SCHEMA = T.StructType([T.StructField("cameraName", T.StringType()), T.StructField("cameraPath", T.StringType())])

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("reg_id", T.LongType()),
        T.StructField("camera_name", T.StringType()),
        T.StructField("camera_path", T.StringType()),
        T.StructField("is_activated", T.BooleanType()),
    ]
)


def read_registry(spark: SparkSession, location: str, fmt: str = "json", **options) -> DataFrame:
    """Registry documents from JSON files (or any document source, e.g. a connector format).

    Extra fields in a document are ignored; a missing field reads as null; values are kept
    character for character.
    """
    docs = spark.read.schema(DOCUMENT_SCHEMA).options(**options).format(fmt).load(location)
    return docs.select(
        "reg_id",
        F.col("cameraName").alias("camera_name"),
        F.col("cameraPath").alias("camera_path"),
        F.col("is_Activated").alias("is_activated"),
    )


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """A camera list from CSV with a ``cameraName,cameraPath`` header; every camera counts as active.

    ``reg_id`` is the line's position among data lines from 1. Each file is read whole by one
    task (``multiLine``), which keeps line order and allows quoted line breaks; the positions
    are then numbered in bounded blocks, one per file.
    """
    rows = (
        spark.read.schema(CSV_SCHEMA)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("enforceSchema", False)
        .csv(path)
        .withColumn("_line", F.monotonically_increasing_id())
    )
    numbered = number_rows(rows, [], ["_line"], F.shiftright("_line", 33), "reg_id")
    return numbered.select(
        "reg_id",
        F.nullif(F.col("cameraName"), F.lit("")).alias("camera_name"),
        F.nullif(F.col("cameraPath"), F.lit("")).alias("camera_path"),
        F.lit(True).alias("is_active"),
    )


def clear_registry(spark: SparkSession, location: str) -> DataFrame:
    """Replace a Parquet registry's contents with zero rows, keeping the location and schema."""
    spark.createDataFrame([], REGISTRY_SCHEMA).write.mode("overwrite").parquet(location)
    return spark.read.schema(REGISTRY_SCHEMA).parquet(location)


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


_VERSION = re.compile(r"^v=(\d+)$")


def registry_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed versions under ``root`` (folders ``v=<n>`` holding a ``_SUCCESS`` marker)."""
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def read_current_registry(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed registry version; half-written versions are never visible."""
    versions = registry_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed registry version under {root}")
    return spark.read.schema(REGISTRY_SCHEMA).parquet(f"{root.rstrip('/')}/v={versions[-1]}")


def publish_registry(spark: SparkSession, registry: DataFrame, root: str) -> int:
    """Write ``registry`` as the next version under ``root`` and return its number.

    The new folder is written by a Spark job whose commit creates ``_SUCCESS`` last, so readers
    of :func:`read_current_registry` switch over only once the version is complete.
    """
    fs, path = _fs(spark, root)
    taken = []
    if fs.exists(path):
        for status in fs.listStatus(path):
            m = _VERSION.match(status.getPath().getName())
            if m:
                taken.append(int(m.group(1)))
    version = max(taken, default=0) + 1
    registry.select(*[F.col(f.name).cast(f.dataType) for f in REGISTRY_SCHEMA]).write.mode("errorifexists").parquet(
        f"{root.rstrip('/')}/v={version}"
    )
    return version
