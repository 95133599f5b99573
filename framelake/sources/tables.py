"""Parquet tables of the video analytics system, read by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "camera_registry",
    "registry_commands",
    "frame_messages",
    "video_clips",
    "detector_outputs",
    "mot_detections",
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "camera_registry")


def commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "registry_commands")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "frame_messages")


def clips(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "video_clips")


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "detector_outputs")


def mot(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "mot_detections")
