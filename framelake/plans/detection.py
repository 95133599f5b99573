"""Detection jobs over the raw detector outputs table.

Every job first collapses frames that were processed twice: rows equal in
(camera, frame_no, det_idx) are identical copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framelake.operators import detection as det
from framelake.operators.tracking import track_boxes
from framelake.sources import tables

BEST_CLASS_SQL = """
WITH c AS (SELECT DISTINCT ON (camera, frame_no, det_idx) * FROM detector_outputs)
SELECT camera, frame_no, det_idx,
       CAST(list_position(scores, list_max(scores)) - 1 AS INTEGER) AS class_id,
       CAST(list_max(scores) AS DOUBLE) AS score,
       len(list_filter(scores, lambda s: s = list_max(scores))) > 1 AS tied
FROM c
"""


def best_class(spark: SparkSession, data_dir: str) -> DataFrame:
    c = det.with_best_class(det.candidates(tables.predictions(spark, data_dir)))
    return c.select("camera", "frame_no", "det_idx", "class_id", "score", "tied")


CONFIDENT_PREDICTIONS_SQL = """
WITH c AS (SELECT DISTINCT ON (camera, frame_no, det_idx) * FROM detector_outputs)
SELECT camera, frame_no, det_idx,
       CAST(list_position(scores, list_max(scores)) - 1 AS INTEGER) AS class_id,
       CAST(list_max(scores) AS DOUBLE) AS score, width, height, cx, cy, bw, bh
FROM c WHERE list_max(scores) > 0.5
"""


def confident_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    c = det.confident(det.with_best_class(det.candidates(tables.predictions(spark, data_dir))))
    return c.select("camera", "frame_no", "det_idx", "class_id", "score", "width", "height", "cx", "cy", "bw", "bh")


PIXEL_BOXES_SQL = """
WITH c AS (SELECT DISTINCT ON (camera, frame_no, det_idx) * FROM detector_outputs),
p AS (SELECT camera, frame_no, det_idx,
             isfinite(cx) AND isfinite(cy) AND isfinite(bw) AND isfinite(bh) AS ok,
             trunc(CAST(cx * CAST(width AS FLOAT) AS FLOAT)) AS pcx,
             trunc(CAST(cy * CAST(height AS FLOAT) AS FLOAT)) AS pcy,
             trunc(CAST(bw * CAST(width AS FLOAT) AS FLOAT)) AS pw,
             trunc(CAST(bh * CAST(height AS FLOAT) AS FLOAT)) AS ph
      FROM c)
SELECT camera, frame_no, det_idx,
       CASE WHEN ok THEN CAST(trunc(CAST(pcx AS DOUBLE) - CAST(pw AS DOUBLE) / 2) AS INTEGER) END AS x,
       CASE WHEN ok THEN CAST(trunc(CAST(pcy AS DOUBLE) - CAST(ph AS DOUBLE) / 2) AS INTEGER) END AS y,
       CASE WHEN ok THEN CAST(pw AS INTEGER) END AS w,
       CASE WHEN ok THEN CAST(ph AS INTEGER) END AS h
FROM p
"""


def pixel_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    c = det.with_pixel_box(det.candidates(tables.predictions(spark, data_dir)))
    return c.select("camera", "frame_no", "det_idx", "x", "y", "w", "h")


FLATTEN_HEADS_SQL = """
WITH c AS (SELECT DISTINCT ON (camera, frame_no, det_idx) * FROM detector_outputs)
SELECT camera, frame_no,
       CAST(row_number() OVER (PARTITION BY camera, frame_no ORDER BY head_no, det_idx) - 1 AS INTEGER) AS position,
       head_no, det_idx,
       CAST(count(*) OVER (PARTITION BY camera, frame_no) AS INTEGER) AS n_in_frame
FROM c
"""


def flatten_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates of all output heads as one list per frame, in head order."""
    c = det.candidates(tables.predictions(spark, data_dir)).select("camera", "frame_no", "head_no", "det_idx")
    frame = Window.partitionBy("camera", "frame_no")
    return c.select(
        "camera",
        "frame_no",
        (F.row_number().over(frame.orderBy("head_no", "det_idx")) - 1).cast("int").alias("position"),
        "head_no",
        "det_idx",
        F.count(F.lit(1)).over(frame).cast("int").alias("n_in_frame"),
    )


DETECTIONS_PER_FRAME_SQL = """
WITH c AS (SELECT DISTINCT ON (camera, frame_no, det_idx) * FROM detector_outputs)
SELECT camera, frame_no, CAST(count(*) AS INTEGER) AS n,
       list({'det_idx': det_idx, 'cx': cx, 'cy': cy, 'bw': bw, 'bh': bh} ORDER BY det_idx) AS boxes
FROM c GROUP BY camera, frame_no
"""


def detections_per_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each frame's raw candidates as one list ordered by det_idx (repeats collapsed in the same shuffle)."""
    p = tables.predictions(spark, data_dir)
    grouped = p.groupBy("camera", "frame_no").agg(
        F.array_sort(F.array_distinct(F.collect_list(F.struct("det_idx", "cx", "cy", "bw", "bh")))).alias("boxes")
    )
    return grouped.select("camera", "frame_no", F.size("boxes").cast("int").alias("n"), "boxes")


def nms_sql(candidates: str, keys: str, order: str, fields: dict[str, str], threshold: float) -> str:
    """Greedy NMS as a recursive statement: one candidate per step, in visiting order, per group.

    ``candidates`` is a statement with the key columns, ``x, y, w, h`` and the ``fields``;
    ``order`` sorts a group's candidates into visiting order.
    """
    inter = (
        "greatest(0, least(k.x + k.w, c.x + c.w) - greatest(k.x, c.x))"
        " * greatest(0, least(k.y + k.h, c.y + c.h) - greatest(k.y, c.y))"
    )
    iou = f"(CASE WHEN k.w * k.h + c.w * c.h - {inter} > 0 THEN {inter} / (k.w * k.h + c.w * c.h - {inter}) ELSE 0 END)"
    struct_type = ", ".join(f"{name} {kind}" for name, kind in fields.items())
    struct_value = ", ".join(f"'{name}': c.{name}" for name in fields)
    key_list = [k.strip() for k in keys.split(",")]
    join_on = " AND ".join(f"c.{k} = n.{k}" for k in key_list)
    n_keys = ", ".join(f"n.{k}" for k in key_list)
    return f"""
WITH RECURSIVE
c AS (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS rn FROM ({candidates})),
nms AS (
  SELECT DISTINCT {keys}, 0 AS i, CAST([] AS STRUCT({struct_type})[]) AS kept FROM c
  UNION ALL
  SELECT {n_keys}, n.i + 1,
         CASE WHEN coalesce(list_bool_or(list_transform(n.kept, lambda k: {iou} > {threshold})), false) THEN n.kept
              ELSE list_append(n.kept, {{{struct_value}}}) END
  FROM nms n JOIN c ON {join_on} AND c.rn = n.i + 1
),
last AS (SELECT {keys}, kept FROM nms QUALIFY i = max(i) OVER (PARTITION BY {keys})),
flat AS (SELECT {keys}, unnest(kept) AS k FROM last)
"""


DECODE_DETECTIONS_SQL = nms_sql(
    """
    SELECT camera, frame_no, det_idx,
           CAST(list_position(scores, list_max(scores)) - 1 AS INTEGER) AS class_id,
           CAST(list_max(scores) AS DOUBLE) AS score,
           CAST(trunc(CAST(trunc(CAST(cx * CAST(width AS FLOAT) AS FLOAT)) AS DOUBLE)
                      - CAST(trunc(CAST(bw * CAST(width AS FLOAT) AS FLOAT)) AS DOUBLE) / 2) AS BIGINT) AS x,
           CAST(trunc(CAST(trunc(CAST(cy * CAST(height AS FLOAT) AS FLOAT)) AS DOUBLE)
                      - CAST(trunc(CAST(bh * CAST(height AS FLOAT) AS FLOAT)) AS DOUBLE) / 2) AS BIGINT) AS y,
           CAST(trunc(CAST(bw * CAST(width AS FLOAT) AS FLOAT)) AS BIGINT) AS w,
           CAST(trunc(CAST(bh * CAST(height AS FLOAT) AS FLOAT)) AS BIGINT) AS h
    FROM (SELECT DISTINCT ON (camera, frame_no, det_idx) * FROM detector_outputs)
    WHERE isfinite(cx) AND isfinite(cy) AND isfinite(bw) AND isfinite(bh) AND list_max(scores) > 0.5
    """,
    "camera, frame_no",
    "score DESC, det_idx",
    {"det_idx": "INTEGER", "class_id": "INTEGER", "score": "DOUBLE", "x": "BIGINT", "y": "BIGINT", "w": "BIGINT", "h": "BIGINT"},
    0.4,
) + """
SELECT camera, frame_no, k.det_idx, k.class_id, k.score, CAST(k.x AS INTEGER) AS x, CAST(k.y AS INTEGER) AS y,
       CAST(k.w AS INTEGER) AS w, CAST(k.h AS INTEGER) AS h
FROM flat
"""

CLASS_COUNTS_PER_CAMERA_SQL = f"""
SELECT camera, class_id, count(*) AS detections, count(DISTINCT frame_no) AS frames,
       avg(score) AS mean_score, max(score) AS max_score
FROM ({DECODE_DETECTIONS_SQL}) GROUP BY camera, class_id
"""


def decode_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.decode(tables.predictions(spark, data_dir))


def class_counts(decoded: DataFrame) -> DataFrame:
    return decoded.groupBy("camera", "class_id").agg(
        F.count(F.lit(1)).alias("detections"),
        F.count_distinct("frame_no").alias("frames"),
        F.avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
    )


def class_counts_per_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_counts(decode_detections(spark, data_dir))


REPROCESSED_FRAMES_SQL = """
WITH k AS (SELECT camera, frame_no, det_idx, count(*) AS n FROM detector_outputs GROUP BY ALL)
SELECT camera, frame_no, CAST(sum(n) AS BIGINT) AS rows, count(*) AS candidates, max(n) AS copies
FROM k GROUP BY camera, frame_no HAVING max(n) > 1
"""


def reprocessed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames whose detector output arrived more than once (an inference audit)."""
    k = tables.predictions(spark, data_dir).groupBy("camera", "frame_no", "det_idx").agg(F.count(F.lit(1)).alias("n"))
    return (
        k.groupBy("camera", "frame_no")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("candidates"), F.max("n").alias("copies"))
        .where(F.col("copies") > 1)
    )


def detection_corners(decoded: DataFrame) -> DataFrame:
    """Decoded pixel boxes as double corners for the tracker; boxes without positive size are dropped."""
    return decoded.where((F.col("w") > 0) & (F.col("h") > 0)).select(
        "camera",
        "frame_no",
        "det_idx",
        F.col("x").cast("double").alias("x1"),
        F.col("y").cast("double").alias("y1"),
        (F.col("x") + F.col("w")).cast("double").alias("x2"),
        (F.col("y") + F.col("h")).cast("double").alias("y2"),
    )


def tracks_from_raw_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded detections tracked per camera, frames ordered by det_idx; class and score play no part."""
    corners = detection_corners(decode_detections(spark, data_dir))
    return track_boxes(corners, "camera", "frame_no", "det_idx")
