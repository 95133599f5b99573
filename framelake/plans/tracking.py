"""Tracking jobs over MOT detection tables and decoded detector outputs.

The tracker runs with ``max_age=1``, ``min_hits=3`` and an IoU threshold of 0.3 unless a caller
passes other values. Derived reports (spans, sessions, records, overlays, result lines) are
plain DataFrame steps over the tracker's rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.operators import registry as reg
from framelake.operators.ordered import number_rows, previous_row, running_max
from framelake.operators.spine import frame_spine
from framelake.operators.tracking import detection_boxes, run_tracker, smooth_trajectories, track_boxes
from framelake.session import materialize, scratch_location
from framelake.sources import tables
from framelake.sources.mot import read_mot, write_per_key

FRAME_BLOCK = 1 << 16


def track_mot(mot: DataFrame, **params) -> DataFrame:
    """Track every sequence of a MOT detection table; ``sequence, frame, track_id, x1, y1, x2, y2``."""
    return track_boxes(detection_boxes(mot), "sequence", "frame", "det_idx", **params)


def track_mot_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return track_mot(tables.mot(spark, data_dir))


def track_spans(tracks: DataFrame) -> DataFrame:
    """First and last emitted frame of every track and the number of frames it was emitted in."""
    return tracks.groupBy("sequence", "track_id").agg(
        F.min("frame").alias("first_frame"),
        F.max("frame").alias("last_frame"),
        F.count(F.lit(1)).alias("frames"),
    )


def track_spans_active_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which objects each active camera tracked, from which frame to which, for how many frames.

    Only sequences of active cameras are tracked: the semi join runs before the tracker, and the
    active-camera list (a dimension) is broadcast only when its statistics are under Spark's
    broadcast threshold.
    """
    active = reg.active_cameras(tables.registry(spark, data_dir)).select(F.col("camera_name").alias("sequence"))
    mot = tables.mot(spark, data_dir).join(active, "sequence", "left_semi")
    return track_spans(track_mot(mot))


def with_result_rank(tracks: DataFrame, rank: str = "seq_rank") -> DataFrame:
    """Result order within a sequence: frame ascending, newest (highest) track id first."""
    return number_rows(
        tracks,
        ["sequence"],
        [F.col("frame"), F.col("track_id").desc()],
        F.floor(F.col("frame") / FRAME_BLOCK),
        rank,
    )


def order_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_result_rank(track_mot_sequences(spark, data_dir)).select("sequence", "frame", "track_id", "seq_rank")


def mot_lines(tracks: DataFrame) -> DataFrame:
    """MOT result lines ``frame,id,x,y,w,h,1,-1,-1,-1`` (two decimals) numbered in result order."""
    ranked = with_result_rank(tracks, "line_no")
    return ranked.select(
        "sequence",
        "line_no",
        F.format_string(
            "%d,%d,%.2f,%.2f,%.2f,%.2f,1,-1,-1,-1",
            F.col("frame"),
            F.col("track_id"),
            F.col("x1"),
            F.col("y1"),
            F.col("x2") - F.col("x1"),
            F.col("y2") - F.col("y1"),
        ).alias("line"),
    )


def write_mot_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one result file per sequence and return their lines."""
    lines = materialize(mot_lines(track_mot_sequences(spark, data_dir)))  # for the files and the caller
    root = scratch_location(spark, f"mot-results-{uuid.uuid4().hex}")
    write_per_key(lines, "sequence", ["line_no"], root, lambda sequence: f"output/{sequence}.txt")
    return lines


def overlay_spec(tracks: DataFrame) -> DataFrame:
    """What to draw per tracked box: integer rectangle, label and anchor, one of 32 colour slots."""
    left = F.col("x1").cast("int")
    top = F.col("y1").cast("int")
    return tracks.select(
        "sequence",
        "frame",
        "track_id",
        left.alias("left"),
        top.alias("top"),
        F.col("x2").cast("int").alias("right"),
        F.col("y2").cast("int").alias("bottom"),
        F.col("track_id").cast("string").alias("label"),
        left.alias("label_x"),
        (top - 10).alias("label_y"),
        F.pmod(F.col("track_id"), F.lit(32)).cast("int").alias("slot"),
    )


def overlay_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlay_spec(track_mot_sequences(spark, data_dir))


def sequence_lengths_of(mot: DataFrame) -> DataFrame:
    """Per sequence: length (largest frame), first frame, lines, distinct lines, frames with lines."""
    base = mot.groupBy("sequence").agg(
        F.max("frame").alias("length"),
        F.min("frame").alias("first_frame"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("frame").alias("frames_with_lines"),
    )
    distinct = mot.distinct().groupBy("sequence").agg(F.count(F.lit(1)).alias("distinct_lines"))
    return base.join(distinct, "sequence").select(
        "sequence",
        "length",
        "first_frame",
        "lines",
        "distinct_lines",
        "frames_with_lines",
        (F.col("length") - F.col("frames_with_lines")).alias("empty_frames"),
    )


SEQUENCE_LENGTHS_SQL = """
WITH d AS (SELECT sequence, count(*) AS distinct_lines FROM (SELECT DISTINCT * FROM mot_detections) GROUP BY sequence)
SELECT m.sequence, max(frame) AS length, min(frame) AS first_frame, count(*) AS lines,
       any_value(d.distinct_lines) AS distinct_lines, count(DISTINCT frame) AS frames_with_lines,
       max(frame) - count(DISTINCT frame) AS empty_frames
FROM mot_detections m JOIN d ON m.sequence = d.sequence GROUP BY m.sequence
"""


def sequence_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequence_lengths_of(tables.mot(spark, data_dir))


def dense_frames_of(mot: DataFrame) -> DataFrame:
    """Every frame 1..last of each sequence with its number of detection lines (0 when empty)."""
    lines = mot.groupBy("sequence", "frame").agg(F.count(F.lit(1)).alias("lines"))
    lengths = mot.groupBy("sequence").agg(F.max("frame").alias("last"))
    spine = frame_spine(lengths, "sequence", "last")
    return spine.join(lines, ["sequence", "frame"], "left").select(
        "sequence", "frame", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")
    )


DENSE_FRAMES_SQL = """
WITH l AS (SELECT sequence, max(frame) AS last FROM mot_detections GROUP BY sequence),
s AS (SELECT sequence, unnest(range(1, last + 1)) AS frame FROM l WHERE last >= 1),
c AS (SELECT sequence, frame, count(*) AS lines FROM mot_detections GROUP BY sequence, frame)
SELECT s.sequence, CAST(s.frame AS BIGINT) AS frame, CAST(coalesce(c.lines, 0) AS BIGINT) AS lines
FROM s LEFT JOIN c ON s.sequence = c.sequence AND s.frame = c.frame
"""


def dense_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return dense_frames_of(tables.mot(spark, data_dir))


def records_per_frame(tracks: DataFrame, lengths: DataFrame) -> DataFrame:
    """Nested per-frame track records over frames 1..last; an empty frame holds one all-null record."""
    spine = frame_spine(lengths, "sequence", "last")
    per_frame = tracks.groupBy("sequence", "frame").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    (-F.col("track_id")).alias("_k"),
                    F.col("track_id"),
                    F.struct(
                        F.col("x1").alias("x"),
                        F.col("y1").alias("y"),
                        (F.col("x2") - F.col("x1")).alias("w"),
                        (F.col("y2") - F.col("y1")).alias("h"),
                    ).alias("bounding_box"),
                )
            )
        ).alias("_recs")
    )
    null_record = F.struct(
        F.lit(None).cast("bigint").alias("track_id"),
        F.lit(None).cast("struct<x:double,y:double,w:double,h:double>").alias("bounding_box"),
    )
    records = F.transform(
        "_recs", lambda r: F.struct(r["track_id"].alias("track_id"), r["bounding_box"].alias("bounding_box"))
    )
    return spine.join(per_frame, ["sequence", "frame"], "left").select(
        "sequence", "frame", F.coalesce(records, F.array(null_record)).alias("records")
    )


def track_records(spark: SparkSession, data_dir: str) -> DataFrame:
    mot = tables.mot(spark, data_dir)
    lengths = mot.groupBy("sequence").agg(F.max("frame").alias("last"))
    return records_per_frame(track_mot(mot), lengths)


def sessions_of(tracks: DataFrame, max_age: int = 1) -> DataFrame:
    """Split each track's emitted frames into sessions at gaps of more than ``max_age`` frames."""
    keys = ["sequence", "track_id"]
    block = F.floor(F.col("frame") / FRAME_BLOCK)
    frames = tracks.select(*keys, "frame")
    prev = previous_row(frames, keys, ["frame"], F.col("frame"), block, ["frame"])
    marked = prev.withColumn(
        "_start",
        F.when(F.col("prev_frame").isNull() | (F.col("frame") - F.col("prev_frame") > max_age + 1), F.col("frame")),
    )
    tagged = running_max(marked, keys, ["frame"], block, "_start", "session_start")
    sessions = tagged.groupBy(*keys, "session_start").agg(
        F.max("frame").alias("last_frame"), F.count(F.lit(1)).alias("frames")
    )
    numbered = number_rows(sessions, keys, ["session_start"], F.floor(F.col("session_start") / FRAME_BLOCK), "session_no")
    return numbered.select(
        *keys,
        F.col("session_no").cast("int").alias("session_no"),
        F.col("session_start").alias("first_frame"),
        "last_frame",
        "frames",
    )


def track_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions_of(track_mot_sequences(spark, data_dir))


def smooth_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motion-filter states of every trajectory of the tracker's rows, one per frame of its life."""
    return smooth_trajectories(track_mot_sequences(spark, data_dir))


def track_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per live track and frame: age, hits, hit streak, frames since update, and whether emitted."""
    rows, _ = run_tracker(detection_boxes(tables.mot(spark, data_dir)), report_all=True)
    return rows


def confirmed_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live tracks filtered by the emission rule, with the counters that decided it."""
    rows, _ = run_tracker(detection_boxes(tables.mot(spark, data_dir)), report_all=True)
    return rows.where("emitted").drop("emitted")


def number_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every track ever started, emitted or not: its id in birth order and the frame of its birth."""
    births = track_counters(spark, data_dir).groupBy("sequence", "track_id").agg(F.min("frame").alias("first_frame"))
    return births.select("sequence", "first_frame", "track_id")


def tracking_summary_of(chunks: DataFrame, lengths: DataFrame) -> DataFrame:
    """Frames tracked (empty ones included), tracker seconds and frames per second, in one row."""
    seconds = chunks.agg(F.coalesce(F.sum("seconds"), F.lit(0.0))).scalar()
    n_chunks = chunks.agg(F.count(F.lit(1))).scalar()
    frames = lengths.agg(
        F.count(F.lit(1)).alias("sequences"), F.coalesce(F.sum("last"), F.lit(0)).cast("bigint").alias("frames")
    )
    return frames.select(
        "sequences",
        n_chunks.alias("chunks"),
        "frames",
        seconds.alias("seconds"),
        F.try_divide(F.col("frames"), seconds).alias("frames_per_second"),
    )


def tracking_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    mot = tables.mot(spark, data_dir)
    _, chunks = run_tracker(detection_boxes(mot))
    lengths = mot.groupBy("sequence").agg(F.max("frame").alias("last"))
    return tracking_summary_of(chunks, lengths)


def track_mot_files(
    spark: SparkSession, root: str, out_dir: str, phase: str = "train", **params
) -> tuple[DataFrame, DataFrame]:
    """The batch tracking job: read ``<root>/<phase>/*/det/det.txt``, track every sequence,
    write ``<out_dir>/<sequence>.txt`` (overwriting), and return the tracks, and the frames processed
    with the tracker's seconds.
    """
    mot = read_mot(spark, root, phase)
    rows, chunks = run_tracker(detection_boxes(mot), **params)
    lines = mot_lines(rows)
    write_per_key(lines, "sequence", ["line_no"], out_dir, lambda seq: f"{seq}.txt")
    lengths = mot.groupBy("sequence").agg(F.max("frame").alias("last"))
    return rows, tracking_summary_of(chunks, lengths)


def quality_of(tracks: DataFrame, max_age: int = 1) -> DataFrame:
    """Per sequence: emitted tracks, how many are fragmented (seen in more than one session),
    emitted rows, and the mean and longest number of frames a track was emitted in."""
    sessions = sessions_of(tracks, max_age)
    per_track = sessions.groupBy("sequence", "track_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("frames").alias("frames")
    )
    return per_track.groupBy("sequence").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.count_if(F.col("sessions") > 1).alias("fragmented_tracks"),
        F.sum("frames").alias("emitted_rows"),
        F.avg("frames").alias("mean_frames_per_track"),
        F.max("frames").alias("longest_track_frames"),
    )


def track_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracking quality per camera: track count, fragmentation and track lengths."""
    return quality_of(track_mot_sequences(spark, data_dir))
