"""Media jobs: stored segments to frames, producer topics, and the consumers' video manifests."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.functions import bmp
from framelake.operators import registry as reg
from framelake.operators import video
from framelake.operators.ordered import number_rows
from framelake.plans.frames import HEADER_CTE, RECORD, decodable_records, geometry_of
from framelake.session import materialize, scratch_location
from framelake.sources import media, tables

FRAME_BLOCK = 1 << 20


def _frame_block() -> Column:
    return F.floor(F.col("frame_no") / FRAME_BLOCK)


def video_to_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return media.video_to_frames(tables.clips(spark, data_dir))


def segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return media.segment_report(tables.clips(spark, data_dir))


def _prefixes(path: str = "path") -> Column:
    """Every leading substring of ``path``; turns a starts-with match into an equi-join."""
    p = F.col(path)
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(p), F.lit(1))), lambda i: F.substring(p, 1, i))


def camera_sources(registry: DataFrame) -> DataFrame:
    """Ingestable cameras, one per name, with the path of the lowest reg_id."""
    ing = reg.ingestable_cameras(registry)
    return ing.groupBy("camera_name").agg(F.min_by("camera_path", "reg_id").alias("camera_path"))


def ingest_frames(registry: DataFrame, clips: DataFrame) -> DataFrame:
    """Frames of every ingestable camera's segments, numbered per camera from offset 0.

    A camera's segments are the files whose path starts with its camera path; the match is an
    equi-join of the camera path against every prefix of the (short) file path, so no camera is
    compared with every file; only owned segments are split.
    """
    sources = camera_sources(registry)
    owners = clips.select("path", F.explode(_prefixes("path")).alias("camera_path")).join(sources, "camera_path")
    owned = clips.join(owners.select("path").distinct(), "path", "left_semi")
    frames = media.segment_frames(owned).join(owners.select("path", "camera_name"), "path")
    latest = media.latest_copy(frames, ["camera_name", "camera", "frame_no"])
    numbered = number_rows(latest, ["camera_name"], ["frame_no", "camera"], _frame_block(), "_pos")
    return numbered.select(
        F.col("camera_name").alias("topic"),
        F.lit(0).cast("int").alias("partition"),
        (F.col("_pos") - 1).alias("offset"),
        "frame_no",
        F.col("content").alias("value"),
    )


def _published(records: DataFrame, location: str) -> DataFrame:
    """Write records per topic in offset order and read back what was written."""
    video.publish(records, "parquet", location)
    return records.sparkSession.read.schema(records.schema).parquet(location).select(records.columns)


def ingest_videos_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every ingestable camera's frames and a report of its segments; returns the published records."""
    clips = tables.clips(spark, data_dir)
    root = scratch_location(spark, f"ingest-{uuid.uuid4().hex}")
    published = _published(ingest_frames(tables.registry(spark, data_dir), clips), f"{root}/topics")
    media.segment_report(clips).write.parquet(f"{root}/segments")
    return published


def topic_records(frames: DataFrame, prefixes: list[str]) -> DataFrame:
    """One record per frame and prefix: ``prefix || camera``, partition 0, offsets in frame order."""
    numbered = number_rows(frames, ["camera"], ["frame_no"], _frame_block(), "_pos")
    return numbered.select(
        F.explode(F.array(*[F.lit(p) for p in prefixes])).alias("prefix"),
        "camera",
        "frame_no",
        (F.col("_pos") - 1).alias("offset"),
        "content",
    ).select(
        "prefix",
        F.concat("prefix", "camera").alias("topic"),
        F.lit(0).cast("int").alias("partition"),
        "offset",
        "frame_no",
        F.col("content").alias("value"),
        F.lit(None).cast("binary").alias("key"),
    )


def publish_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = media.video_to_frames(tables.clips(spark, data_dir))
    records = topic_records(frames, ["", "camera_"]).drop("key")
    return _published(records, scratch_location(spark, f"topics-{uuid.uuid4().hex}"))


def video_manifest(messages: DataFrame, fps: float = 30.0) -> DataFrame:
    """What the video consumer writes per topic, computed from headers alone.

    The first decodable record in arrival order fixes the size; decodable records of another
    size are not written; undecodable records are skipped.
    """
    distinct = messages.select(*RECORD, "value").dropDuplicates(RECORD)
    per_topic = distinct.groupBy("topic").agg(F.count(F.lit(1)).alias("_all"))
    dec = decodable_records(messages)
    geo = geometry_of(dec)
    sized = dec.join(geo.select("topic", F.col("width").alias("_w"), F.col("height").alias("_h")), "topic")
    written = sized.groupBy("topic").agg(
        F.count_if((F.col("width") == F.col("_w")) & (F.col("height") == F.col("_h"))).alias("frames_written")
    )
    return geo.join(written, "topic").join(per_topic, "topic").select(
        "topic",
        F.concat(F.lit("output_videos/"), F.col("topic"), F.lit(".mp4")).alias("path"),
        "width",
        "height",
        "frames_written",
        (F.col("decodable") - F.col("frames_written")).alias("wrong_size"),
        (F.col("_all") - F.col("decodable")).alias("skipped"),
        (F.col("frames_written") / F.lit(fps)).alias("seconds"),
    )


TOPICS_TO_VIDEOS_SQL = f"""
WITH {HEADER_CTE},
firsts AS (SELECT topic, arg_min(w, ("offset", partition)) AS fw, arg_min(ht, ("offset", partition)) AS fh,
                  count(*) AS dec FROM g WHERE ok GROUP BY topic),
everything AS (SELECT topic, count(*) AS n FROM g GROUP BY topic),
written AS (SELECT g.topic, count(*) FILTER (WHERE g.w = f.fw AND g.ht = f.fh) AS frames_written
            FROM g JOIN firsts f ON g.topic = f.topic WHERE g.ok GROUP BY g.topic)
SELECT f.topic, 'output_videos/' || f.topic || '.mp4' AS path, CAST(f.fw AS INTEGER) AS width,
       CAST(f.fh AS INTEGER) AS height, w.frames_written, f.dec - w.frames_written AS wrong_size,
       e.n - f.dec AS skipped, w.frames_written / 30.0 AS seconds
FROM firsts f JOIN written w ON f.topic = w.topic JOIN everything e ON f.topic = e.topic
"""


def topics_to_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one video per topic; the manifest lists what each file holds."""
    folder = scratch_location(spark, f"videos-{uuid.uuid4().hex}")
    return materialize(video.write_videos(tables.messages(spark, data_dir), folder, "output_videos/{topic}.mp4"))


def fixed_video_manifest(messages: DataFrame, registry: DataFrame, size: tuple[int, int] = (640, 480)) -> DataFrame:
    """Per active camera: its ``camera_`` topic written at a declared size; wrong sizes counted."""
    cams = reg.active_cameras(registry).select("camera_name").distinct()
    cams = cams.select("camera_name", F.concat(F.lit("camera_"), "camera_name").alias("topic"))
    distinct = messages.join(cams.select("topic"), "topic", "left_semi").select(*RECORD, "value").dropDuplicates(RECORD)
    geo = bmp.geometry("value")
    stats = distinct.select("topic", geo["ok"].alias("ok"), geo["width"].alias("w"), geo["height"].alias("h")).groupBy("topic").agg(
        F.count(F.lit(1)).alias("frames_total"),
        F.count_if(F.col("ok") & (F.col("w") == size[0]) & (F.col("h") == size[1])).alias("frames_written"),
        F.count_if(F.col("ok") & ~((F.col("w") == size[0]) & (F.col("h") == size[1]))).alias("wrong_size"),
        F.count_if(~F.col("ok")).alias("skipped"),
    )
    zero = F.lit(0).cast("bigint")
    return cams.join(stats, "topic", "left").select(
        "camera_name",
        "topic",
        F.concat("camera_name", F.lit("_output.avi")).alias("path"),
        F.coalesce("frames_total", zero).alias("frames_total"),
        F.coalesce("frames_written", zero).alias("frames_written"),
        F.coalesce("wrong_size", zero).alias("wrong_size"),
        F.coalesce("skipped", zero).alias("skipped"),
    )


TOPICS_TO_FIXED_VIDEOS_SQL = f"""
WITH {HEADER_CTE},
cams AS (SELECT DISTINCT camera_name FROM camera_registry
         WHERE is_activated AND camera_name IS NOT NULL AND camera_name <> '')
SELECT c.camera_name, 'camera_' || c.camera_name AS topic, c.camera_name || '_output.avi' AS path,
       count(g.topic) AS frames_total,
       count(g.topic) FILTER (WHERE g.ok AND g.w = 640 AND g.ht = 480) AS frames_written,
       count(g.topic) FILTER (WHERE g.ok AND NOT (g.w = 640 AND g.ht = 480)) AS wrong_size,
       count(g.topic) FILTER (WHERE NOT g.ok) AS skipped
FROM cams c LEFT JOIN g ON g.topic = 'camera_' || c.camera_name
GROUP BY c.camera_name
"""


def topics_to_fixed_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one video of the declared size per active camera; cameras without records get a row of zeros."""
    messages, size = tables.messages(spark, data_dir), (640, 480)
    cameras = reg.active_cameras(tables.registry(spark, data_dir)).select("camera_name").distinct()
    topics = cameras.select(F.concat(F.lit("camera_"), "camera_name").alias("topic"), "camera_name")
    own = messages.join(topics, "topic").drop("topic").withColumnRenamed("camera_name", "topic")
    folder = scratch_location(spark, f"videos-{uuid.uuid4().hex}")
    written = materialize(video.write_videos(own, folder, "{topic}_output.avi", size=size))
    count = lambda column, name: F.coalesce(column, F.lit(0).cast("bigint")).alias(name)
    return topics.join(written.withColumnRenamed("topic", "camera_name"), "camera_name", "left").select(
        "camera_name", "topic", F.concat("camera_name", F.lit("_output.avi")).alias("path"),
        count(F.col("frames_written") + F.col("wrong_size") + F.col("skipped"), "frames_total"),
        *[count(F.col(c), c) for c in ("frames_written", "wrong_size", "skipped")],
    )
