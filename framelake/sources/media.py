"""Stored video segments and image folders as frame tables.

A segment file ``videos/<camera>/seg_<first frame, 10 digits>.bmpv`` holds BMP images back to
back, each image's size in its own header. Splitting is a per-row scan of headers; the UDF only
returns image positions, and the image bytes are cut out in the JVM with ``substring``, so
pixel data is never copied through Python.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framelake.functions import bmp

IMAGE = T.StructType(
    [
        T.StructField("start", T.IntegerType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
    ]
)
SPLIT = T.StructType([T.StructField("images", T.ArrayType(IMAGE)), T.StructField("used", T.LongType())])

FILE_LISTING = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


@F.pandas_udf(SPLIT)
def split_images(contents: pd.Series) -> pd.DataFrame:
    """Positions of the valid images of each segment and the bytes they cover."""
    images, used = [], []
    for c in contents:
        found, n = bmp.split_segment(c)
        images.append([{"start": s, "size": z, "width": w, "height": h} for s, z, w, h in found])
        used.append(n)
    return pd.DataFrame({"images": images, "used": used})


def segment_camera(path: str = "path"):
    return F.regexp_extract(F.col(path), r"videos/([^/]+)/", 1)


def segment_first_frame(path: str = "path"):
    return F.regexp_extract(F.col(path), r"seg_(\d{10})[^/]*$", 1).cast("bigint")


def split_segments(clips: DataFrame) -> DataFrame:
    """Per segment: camera, first frame, images found and bytes covered (content kept for cutting)."""
    return clips.select(
        "path",
        "modification_time",
        F.octet_length("content").cast("bigint").alias("length"),
        "content",
        segment_camera().alias("camera"),
        segment_first_frame().alias("first_frame"),
        split_images("content").alias("_s"),
    ).select("*", F.col("_s.images").alias("images"), F.col("_s.used").alias("used")).drop("_s")


def segment_frames(clips: DataFrame) -> DataFrame:
    """Every valid image of every segment, before resolving overlaps between segments."""
    s = split_segments(clips)
    return s.select(
        "path",
        "modification_time",
        "camera",
        "first_frame",
        F.posexplode("images").alias("pos", "img"),
        "content",
    ).select(
        "path",
        "modification_time",
        "camera",
        (F.col("first_frame") + F.col("pos")).alias("frame_no"),
        F.col("img.width").alias("width"),
        F.col("img.height").alias("height"),
        F.substring("content", F.col("img.start") + 1, F.col("img.size")).alias("content"),
    )


def latest_copy(frames: DataFrame, keys: list[str]) -> DataFrame:
    """Where segments overlap, the frame from the later file wins (ties by greater path)."""
    w = Window.partitionBy(*keys).orderBy(F.col("modification_time").desc(), F.col("path").desc())
    return frames.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def video_to_frames(clips: DataFrame) -> DataFrame:
    """Frames of stored segments: ``camera, frame_no, width, height, content``, one per frame."""
    return latest_copy(segment_frames(clips), ["camera", "frame_no"]).select(
        "camera", "frame_no", "width", "height", "content"
    )


def segment_report(clips: DataFrame) -> DataFrame:
    """Per segment: frames readable and whether it is whole, cut short, unreadable or empty."""
    s = split_segments(clips)
    frames = F.size("images")
    status = (
        F.when(F.col("length") == 0, F.lit("empty"))
        .when(frames == 0, F.lit("unreadable"))
        .when(F.col("used") < F.col("length"), F.lit("cut"))
        .otherwise(F.lit("ok"))
    )
    return s.select(
        "path",
        "camera",
        "first_frame",
        frames.cast("int").alias("frames"),
        F.when(frames > 0, F.col("first_frame") + frames - 1).alias("last_frame"),
        status.alias("status"),
    )


def read_segments(spark: SparkSession, location: str, glob: str = "*.bmpv") -> DataFrame:
    """Segment files as a listing table (path, modification_time, length, content)."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(location)
        .select("path", "modificationTime", "length", "content")
        .withColumnRenamed("modificationTime", "modification_time")
    )


def stream_segments(spark: SparkSession, location: str, files_per_trigger: int = 2, glob: str = "*.bmpv") -> DataFrame:
    """Arriving segment files as a stream, oldest first, a few files per micro-batch."""
    return (
        spark.readStream.format("binaryFile")
        .schema(T.StructType([
            T.StructField("path", T.StringType()),
            T.StructField("modificationTime", T.TimestampType()),
            T.StructField("length", T.LongType()),
            T.StructField("content", T.BinaryType()),
        ]))
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .load(location)
        .withColumnRenamed("modificationTime", "modification_time")
    )


def read_image_sequence(spark: SparkSession, root: str, phase: str = "train") -> DataFrame:
    """Frames stored as ``<root>/<phase>/<sequence>/img1/<number>.bmp``, one image per file.

    Camera and frame number come from the path; width and height from the image header. Files
    with other names or extensions are ignored.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.bmp")
        .load(f"{root.rstrip('/')}/{phase}/*/img1/")
        .select("path", "content")
    )
    pattern = r"/([^/]+)/img1/(\d+)\.bmp$"
    named = files.where(F.col("path").rlike(pattern))
    geo = bmp.geometry("content")
    return named.select(
        F.regexp_extract("path", pattern, 1).alias("camera"),
        F.regexp_extract("path", pattern, 2).cast("bigint").alias("frame_no"),
        geo["width"].alias("width"),
        geo["height"].alias("height"),
        "content",
    )
