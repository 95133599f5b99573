"""Jobs over broker frame records: decoding, delivery audits, ordering, geometry and topic names.

A record is identified by (topic, partition, offset); redelivered records are identical copies,
so jobs that reason about frames first drop the repeats. Only jobs that need pixel values call
Python; everything driven by the image header stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.functions import bmp, topics
from framelake.operators import frames as fr
from framelake.operators import registry as reg
from framelake.operators.ordered import number_rows, previous_row, running_max
from framelake.sources import tables

RECORD = ["topic", "partition", "offset"]
OFFSET_BLOCK = 1 << 20


def _offset_block() -> Column:
    return F.floor(F.col("offset") / OFFSET_BLOCK)


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); repeats are identical copies."""
    return messages.dropDuplicates(RECORD)


def _le(off: int, width: int) -> str:
    parts = " || ".join(f"substr(hx, {2 * i + 1}, 2)" for i in reversed(range(off, off + width)))
    return f"('0x' || {parts})::BIGINT"


# Header fields of every distinct record, in DuckDB, for the statements below.
HEADER_CTE = f"""
m AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM frame_messages),
h AS (SELECT *, hex(value) AS hx, octet_length(value) AS len FROM m),
f AS (SELECT *,
        CASE WHEN len >= 6 THEN {_le(2, 4)} END AS declared,
        CASE WHEN len >= 34 THEN {_le(10, 4)} END AS poff,
        CASE WHEN len >= 34 THEN {_le(18, 4)} END AS w,
        CASE WHEN len >= 34 THEN {_le(22, 4)} END AS ht,
        CASE WHEN len >= 34 THEN {_le(28, 2)} END AS bits,
        CASE WHEN len >= 34 THEN {_le(30, 4)} END AS comp
      FROM h),
g AS (SELECT *,
        coalesce(value IS NOT NULL AND len >= 34 AND substr(hx, 1, 4) = '424D' AND bits = 24 AND comp = 0
                 AND CASE WHEN w BETWEEN 1 AND 268435455 AND ht BETWEEN 1 AND 268435455
                          THEN len >= poff + ht * ((3 * w + 3) // 4 * 4) ELSE false END, false) AS ok
      FROM f)
"""


HANDLE_CORRUPT_FRAMES_SQL = f"""
WITH {HEADER_CTE}
SELECT topic, partition, "offset",
       CASE WHEN value IS NULL THEN 'null' WHEN len = 0 THEN 'empty' WHEN ok THEN 'ok'
            WHEN substr(hx, 1, 4) = '424D' AND len >= 6 AND declared > len THEN 'truncated'
            ELSE 'junk' END AS status,
       ok AS kept, value AS value_pass, CASE WHEN ok THEN value END AS value_null
FROM g
"""


def handle_corrupt_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every record and the three corrupt-frame policies: pass, null, drop."""
    m = distinct_records(tables.messages(spark, data_dir))
    st = bmp.status("value")
    return m.select(
        *RECORD,
        st.alias("status"),
        (st == "ok").alias("kept"),
        F.col("value").alias("value_pass"),
        F.when(st == "ok", F.col("value")).alias("value_null"),
    )


def decode_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable flag, size and per-channel pixel means of every distinct record."""
    m = distinct_records(tables.messages(spark, data_dir))
    geo = bmp.geometry("value")
    means = fr.channel_means(fr.only_decodable("value"))
    return m.select(*RECORD, geo["ok"].alias("ok"), geo["width"].alias("width"), geo["height"].alias("height"), means.alias("_m")).select(
        *RECORD, "ok", "width", "height", "_m.mean_b", "_m.mean_g", "_m.mean_r"
    )


def grayscale_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gray images of decodable records, summarised by mean, minimum and maximum."""
    m = distinct_records(tables.messages(spark, data_dir)).where(bmp.decodable("value"))
    geo = bmp.geometry("value")
    return m.select(
        *RECORD, geo["width"].alias("width"), geo["height"].alias("height"), fr.gray_stats("value").alias("_g")
    ).select(*RECORD, "width", "height", "_g.gray_mean", "_g.gray_min", "_g.gray_max")


def frames_to_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detector tensors of decodable records, summarised by length and per-channel means."""
    m = distinct_records(tables.messages(spark, data_dir)).where(bmp.decodable("value"))
    return m.select(*RECORD, fr.tensor_stats("value").alias("_t")).select(
        *RECORD, "_t.n_values", "_t.mean_r", "_t.mean_g", "_t.mean_b"
    )


DELIVERY_SUMMARY_SQL = """
SELECT topic, partition, count(*) AS records, count(DISTINCT "offset") AS distinct_offsets,
       count(*) - count(DISTINCT "offset") AS repeats, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) FILTER (WHERE value IS NULL) AS null_values, min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM frame_messages GROUP BY topic, partition
"""


def delivery_audit(messages: DataFrame) -> DataFrame:
    """Per topic and partition: counts, offset range, repeats, missing offsets, null payloads, time range."""
    return (
        messages.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("offset").alias("distinct_offsets"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .select(
            "topic",
            "partition",
            "records",
            "distinct_offsets",
            (F.col("records") - F.col("distinct_offsets")).alias("repeats"),
            "min_offset",
            "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing"),
            "null_values",
            "first_ts",
            "last_ts",
        )
    )


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_audit(tables.messages(spark, data_dir))


OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, partition, "offset" FROM frame_messages),
p AS (SELECT *, lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev FROM o)
SELECT topic, partition, prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM p WHERE "offset" - prev > 1
"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of offsets missing between the first and last record of each topic partition."""
    o = tables.messages(spark, data_dir).select(*RECORD).distinct()
    p = previous_row(o, ["topic", "partition"], ["offset"], F.col("offset"), _offset_block(), ["offset"])
    return p.where(F.col("offset") - F.col("prev_offset") > 1).select(
        "topic",
        "partition",
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


LATEST_FRAMES_SQL = """
SELECT DISTINCT ON (topic) topic, partition, "offset", timestamp, value
FROM frame_messages ORDER BY topic, "offset" DESC, partition DESC
"""


def latest_records(messages: DataFrame) -> DataFrame:
    """The record with the greatest offset per topic (ties to the greater partition), any payload.

    The winning key is found on (topic, offset, partition) alone, so payloads are never
    aggregated; the payload is then fetched by a join on the small per-topic key table.
    """
    keys = messages.groupBy("topic").agg(F.max(F.struct("offset", "partition")).alias("_k")).select(
        "topic", F.col("_k.offset").alias("offset"), F.col("_k.partition").alias("partition")
    )
    return messages.join(keys, ["topic", "offset", "partition"], "left_semi").dropDuplicates(["topic"]).select(
        "topic", "partition", "offset", "timestamp", "value"
    )


def latest_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_records(tables.messages(spark, data_dir))


CAMERA_FROM_TOPIC_SQL = """
SELECT DISTINCT topic,
       CASE WHEN starts_with(topic, 'output_') THEN substr(topic, 8)
            WHEN starts_with(topic, 'camera_') THEN substr(topic, 8) ELSE topic END AS camera,
       coalesce(split_part(topic, '_', 2), '') AS legacy_camera
FROM frame_messages
"""


def camera_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables.messages(spark, data_dir).select("topic").distinct()
    return t.select("topic", topics.camera_of("topic").alias("camera"), topics.legacy_camera_of("topic").alias("legacy_camera"))


MESSAGES_TO_FRAMES_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset",
       CASE WHEN starts_with(topic, 'output_') THEN substr(topic, 8)
            WHEN starts_with(topic, 'camera_') THEN substr(topic, 8) ELSE topic END AS camera,
       timestamp AS ts, value AS content
FROM frame_messages
"""


def messages_to_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    m = distinct_records(tables.messages(spark, data_dir))
    return m.select(*RECORD, topics.camera_of("topic").alias("camera"), F.col("timestamp").alias("ts"), F.col("value").alias("content"))


OUTPUT_PATHS_SQL = """
WITH t AS (SELECT DISTINCT topic,
             CASE WHEN starts_with(topic, 'output_') THEN substr(topic, 8)
                  WHEN starts_with(topic, 'camera_') THEN substr(topic, 8) ELSE topic END AS camera
           FROM frame_messages),
s AS (SELECT *, contains(camera, '/') OR contains(camera, '\\') OR camera IN ('.', '..') AS unsafe FROM t)
SELECT topic, camera,
       CASE WHEN NOT unsafe THEN 'output_videos/output_' || topic || '.mp4' END AS video_path,
       CASE WHEN NOT unsafe THEN camera || '_output.avi' END AS avi_path,
       CASE WHEN NOT unsafe THEN topic || '/' || topic || '.jpg' END AS snapshot_path,
       CASE WHEN NOT unsafe THEN 'output/' || camera || '.txt' END AS mot_path
FROM s
"""


def output_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables.messages(spark, data_dir).select("topic").distinct()
    return t.select("topic", topics.camera_of("topic").alias("camera"), *topics.output_paths("topic", topics.camera_of("topic")))


ACTIVE_FRAMES_SQL = """
SELECT topic, partition, "offset", timestamp, value FROM frame_messages
WHERE topic IN (SELECT camera_name FROM camera_registry
                WHERE is_activated AND camera_name IS NOT NULL AND camera_name <> '')
"""


def active_records(messages: DataFrame, registry: DataFrame, prefix: str = "") -> DataFrame:
    """Records of active cameras' topics (``prefix || camera_name``), repeats kept.

    The active list is a dimension; Spark broadcasts it only when its statistics are under the
    broadcast threshold and otherwise shuffles both sides.
    """
    active = reg.active_cameras(registry).select(F.concat(F.lit(prefix), "camera_name").alias("topic"))
    return messages.join(active, "topic", "left_semi")


def active_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    m = active_records(tables.messages(spark, data_dir), tables.registry(spark, data_dir))
    return m.select("topic", "partition", "offset", "timestamp", "value")


def records_while_active(messages: DataFrame, registry: DataFrame, commands: DataFrame) -> DataFrame:
    """Distinct records whose topic was an active camera at their ``timestamp``.

    A command counts from the very time it was issued. The last change before each record is found on the
    records' keys alone, block by block of a day, so payloads aren't sorted and no record meets every change.
    """
    changes = reg.activity_changes(registry, commands).select(
        F.col("camera_name").alias("topic"), "at", "cmd_id", F.struct("at", "cmd_id", "active").alias("change")
    )
    records = distinct_records(messages).select("topic", "partition", "offset", "timestamp", "value")
    keys = messages.select(*RECORD, F.unix_micros("timestamp").alias("at")).distinct()
    day = F.floor(F.col("at") / F.lit(reg.DAY_MICROS))
    both = keys.unionByName(changes, allowMissingColumns=True)
    # At the same time, changes come before the records.
    order = ["at", F.col("change").isNull(), "cmd_id"]
    known = running_max(both, ["topic"], order, day, "change", "latest")
    return records.join(known.where("offset is not null and latest.active").select(*RECORD), RECORD, "left_semi")


def frames_while_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frame records that arrived while their camera was switched on, by the admin commands up to then."""
    return records_while_active(tables.messages(spark, data_dir), tables.registry(spark, data_dir), tables.commands(spark, data_dir))


def decodable_records(messages: DataFrame) -> DataFrame:
    """Distinct decodable records with their size; no pixels are read."""
    geo = bmp.geometry("value")
    return (
        messages.select(*RECORD, "value")
        .where(bmp.decodable("value"))
        .select(*RECORD, geo["width"].alias("width"), geo["height"].alias("height"))
        .dropDuplicates(RECORD)
    )


NUMBER_FRAMES_SQL = f"""
WITH {HEADER_CTE}
SELECT topic, partition, "offset",
       row_number() OVER (PARTITION BY topic ORDER BY "offset", partition) AS frame_no,
       (row_number() OVER (PARTITION BY topic ORDER BY "offset", partition) - 1) / 30.0 AS play_seconds
FROM g WHERE ok
"""


def numbered_records(messages: DataFrame, fps: int = 30) -> DataFrame:
    """Position of each decodable record in its topic's arrival order, its playback time and its size."""
    d = decodable_records(messages)
    n = number_rows(d, ["topic"], ["offset", "partition"], _offset_block(), "frame_no")
    return n.select(*RECORD, "frame_no", ((F.col("frame_no") - 1) / F.lit(float(fps))).alias("play_seconds"), "width", "height")


def number_frames(spark: SparkSession, data_dir: str, fps: int = 30) -> DataFrame:
    return numbered_records(tables.messages(spark, data_dir), fps).drop("width", "height")


VIDEO_GEOMETRY_SQL = f"""
WITH {HEADER_CTE}
SELECT topic, arg_min(w, ("offset", partition))::INTEGER AS width, arg_min(ht, ("offset", partition))::INTEGER AS height,
       min("offset") AS first_offset, arg_min(partition, ("offset", partition)) AS first_partition,
       count(*) AS decodable
FROM g WHERE ok GROUP BY topic
"""


def geometry_of(decodable: DataFrame) -> DataFrame:
    """Per topic the size of its first decodable record in arrival order, and how many there are."""
    first = F.min_by(F.struct("width", "height", "offset", "partition"), F.struct("offset", "partition"))
    return decodable.groupBy("topic").agg(first.alias("_f"), F.count(F.lit(1)).alias("decodable")).select(
        "topic",
        F.col("_f.width").alias("width"),
        F.col("_f.height").alias("height"),
        F.col("_f.offset").alias("first_offset"),
        F.col("_f.partition").alias("first_partition"),
        "decodable",
    )


def video_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    return geometry_of(decodable_records(tables.messages(spark, data_dir)))


CAMERA_GEOMETRY_CHANGES_SQL = f"""
WITH {HEADER_CTE},
d AS (SELECT topic, partition, "offset", w, ht,
             lag(w) OVER (PARTITION BY topic ORDER BY "offset", partition) AS pw,
             lag(ht) OVER (PARTITION BY topic ORDER BY "offset", partition) AS ph
      FROM g WHERE ok),
r AS (SELECT *, sum(CASE WHEN pw IS NULL OR pw <> w OR ph <> ht THEN 1 ELSE 0 END)
                  OVER (PARTITION BY topic ORDER BY "offset", partition) AS run_no FROM d)
SELECT topic, CAST(run_no AS INTEGER) AS run_no, CAST(any_value(w) AS INTEGER) AS width,
       CAST(any_value(ht) AS INTEGER) AS height, min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS frames
FROM r GROUP BY topic, run_no
"""


def size_runs(decodable: DataFrame) -> DataFrame:
    """Maximal runs of consecutive records (in arrival order) with the same frame size, per topic."""
    order_value = F.struct("offset", "partition")
    p = previous_row(decodable, ["topic"], ["offset", "partition"], order_value, _offset_block(), ["width", "height"])
    starts = p.withColumn(
        "_start",
        F.when(
            F.col("prev_width").isNull() | (F.col("prev_width") != F.col("width")) | (F.col("prev_height") != F.col("height")),
            order_value,
        ),
    )
    tagged = running_max(starts, ["topic"], ["offset", "partition"], _offset_block(), "_start", "run_start")
    runs = tagged.groupBy("topic", "run_start").agg(
        F.first("width").alias("width"),
        F.first("height").alias("height"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("frames"),
    )
    numbered = number_rows(runs, ["topic"], ["run_start"], F.floor(F.col("run_start.offset") / OFFSET_BLOCK), "run_no")
    return numbered.select(
        "topic", F.col("run_no").cast("int").alias("run_no"), "width", "height", "first_offset", "last_offset", "frames"
    )


def camera_geometry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return size_runs(decodable_records(tables.messages(spark, data_dir)))


FRAME_HEALTH_REPORT_SQL = f"""
WITH {HEADER_CTE},
c AS (SELECT topic, count(*) AS records FROM frame_messages GROUP BY topic),
s AS (SELECT *, CASE WHEN value IS NULL THEN 'null' WHEN len = 0 THEN 'empty' WHEN ok THEN 'ok'
                     WHEN substr(hx, 1, 4) = '424D' AND len >= 6 AND declared > len THEN 'truncated'
                     ELSE 'junk' END AS status,
             timestamp < max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_late
      FROM g)
SELECT s.topic, any_value(c.records) AS records, count(*) AS distinct_records,
       any_value(c.records) - count(*) AS repeats,
       count(*) FILTER (WHERE status = 'ok') AS decodable,
       count(*) FILTER (WHERE status = 'null') AS null_payloads,
       count(*) FILTER (WHERE status = 'empty') AS empty_payloads,
       count(*) FILTER (WHERE status = 'truncated') AS truncated,
       count(*) FILTER (WHERE status = 'junk') AS junk,
       count(*) FILTER (WHERE is_late) AS late,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM s JOIN c ON s.topic = c.topic GROUP BY s.topic
"""


def health_report(messages: DataFrame) -> DataFrame:
    """Per topic: received, repeated, decodable and corrupt records, and late arrivals."""
    records = messages.groupBy("topic").agg(F.count(F.lit(1)).alias("records"))
    d = distinct_records(messages.select(*RECORD, "timestamp", "value")).select(
        *RECORD, "timestamp", bmp.status("value").alias("status")
    )
    late = running_max(
        d, ["topic", "partition"], ["offset"], _offset_block(), "timestamp", "_prior_max", include_current=False
    )
    per_topic = late.groupBy("topic").agg(
        F.count(F.lit(1)).alias("distinct_records"),
        F.count_if(F.col("status") == "ok").alias("decodable"),
        F.count_if(F.col("status") == "null").alias("null_payloads"),
        F.count_if(F.col("status") == "empty").alias("empty_payloads"),
        F.count_if(F.col("status") == "truncated").alias("truncated"),
        F.count_if(F.col("status") == "junk").alias("junk"),
        F.count_if(F.col("timestamp") < F.col("_prior_max")).alias("late"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return per_topic.join(records, "topic").select(
        "topic",
        "records",
        "distinct_records",
        (F.col("records") - F.col("distinct_records")).alias("repeats"),
        "decodable",
        "null_payloads",
        "empty_payloads",
        "truncated",
        "junk",
        "late",
        "first_ts",
        "last_ts",
    )


def frame_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return health_report(tables.messages(spark, data_dir))


def map_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user frame function (here: the image negative) applied to every record on executors."""
    m = tables.messages(spark, data_dir).select(*RECORD, "value")
    return fr.map_frames(m, fr.invert, "value", "result")


def transcode_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct record re-encoded as a baseline JPEG in the JVM; undecodable ones are null."""
    from framelake.functions.jpeg import to_jpeg

    m = distinct_records(tables.messages(spark, data_dir))
    geo = bmp.geometry("value")
    return m.select(*RECORD, geo["width"].alias("width"), geo["height"].alias("height"), to_jpeg(spark, "value").alias("content"))
