"""Frame-record jobs against DuckDB statements and a plain NumPy decoder."""

import numpy as np
import pytest

from support import check_sql, same_value
from framelake.functions import bmp
from framelake.plans import frames


@pytest.mark.parametrize(
    "fn, sql",
    [
        (frames.handle_corrupt_frames, frames.HANDLE_CORRUPT_FRAMES_SQL),
        (frames.delivery_summary, frames.DELIVERY_SUMMARY_SQL),
        (frames.offset_gaps, frames.OFFSET_GAPS_SQL),
        (frames.latest_frames, frames.LATEST_FRAMES_SQL),
        (frames.camera_from_topic, frames.CAMERA_FROM_TOPIC_SQL),
        (frames.messages_to_frames, frames.MESSAGES_TO_FRAMES_SQL),
        (frames.output_paths, frames.OUTPUT_PATHS_SQL),
        (frames.active_frames, frames.ACTIVE_FRAMES_SQL),
        (frames.number_frames, frames.NUMBER_FRAMES_SQL),
        (frames.video_geometry, frames.VIDEO_GEOMETRY_SQL),
        (frames.camera_geometry_changes, frames.CAMERA_GEOMETRY_CHANGES_SQL),
        (frames.frame_health_report, frames.FRAME_HEALTH_REPORT_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_against_sql(spark, request, which, fn, sql):
    check_sql(spark, request.getfixturevalue(which), fn, sql)


def test_round_trip_and_rules():
    rng = np.random.default_rng(1)
    img = rng.integers(0, 256, size=(7, 5, 3), dtype=np.uint8)
    buf = bmp.encode(img)
    assert np.array_equal(bmp.decode(buf), img)
    assert bmp.decode(buf[:-3]) is None  # cut inside the pixel rows
    assert bmp.decode(b"") is None and bmp.decode(b"not an image") is None
    images, used = bmp.split_segment(buf + buf + b"\x00" * 10)
    assert len(images) == 2 and used == 2 * len(buf)


def test_decode_frames_means(spark, small_dir):
    got = {(r.topic, r.partition, r.offset): r for r in frames.decode_frames(spark, small_dir).collect()}
    pdf = spark.read.parquet(f"{small_dir}/frame_messages.parquet").toPandas().drop_duplicates(["topic", "partition", "offset"])
    assert len(got) == len(pdf)
    for r in pdf.itertuples():
        img = bmp.decode(r.value) if r.value is not None else None
        g = got[(r.topic, r.partition, r.offset)]
        assert g.ok == (img is not None)
        if img is not None:
            m = img.reshape(-1, 3).mean(axis=0)
            assert (g.width, g.height) == (img.shape[1], img.shape[0])
            assert same_value((g.mean_b, g.mean_g, g.mean_r), tuple(float(x) for x in m))


def test_gray_and_tensors(spark, tiny_dir):
    dec = {(r.topic, r.partition, r.offset): r for r in frames.decode_frames(spark, tiny_dir).collect() if r.ok}
    gray = frames.grayscale_frames(spark, tiny_dir).collect()
    assert len(gray) == len(dec)
    for g in gray:
        d = dec[(g.topic, g.partition, g.offset)]
        exact = 0.299 * d.mean_r + 0.587 * d.mean_g + 0.114 * d.mean_b
        assert abs(g.gray_mean - exact) <= 0.5 and g.gray_min <= g.gray_mean <= g.gray_max
    tens = frames.frames_to_tensors(spark, tiny_dir).collect()
    assert len(tens) == len(dec)
    for t in tens:
        d = dec[(t.topic, t.partition, t.offset)]
        assert t.n_values == 3 * 416 * 416
        for got, mean in ((t.mean_r, d.mean_r), (t.mean_g, d.mean_g), (t.mean_b, d.mean_b)):
            assert abs(got - 0.00392 * mean) <= 0.01 * 0.00392 * mean + 1e-9


def test_transcode_round_trip(spark, tiny_dir, tmp_path):
    rows = frames.transcode_frames(spark, tiny_dir).collect()
    dec = {(r.topic, r.partition, r.offset): r for r in frames.decode_frames(spark, tiny_dir).collect()}
    assert len(rows) == len(dec)
    for i, r in enumerate(rows):
        d = dec[(r.topic, r.partition, r.offset)]
        assert (r.content is not None) == d.ok
        if r.content is not None:
            (tmp_path / f"{i:05d}.jpg").write_bytes(bytes(r.content))
    images = spark.read.format("image").load(str(tmp_path)).select("image.*").collect()
    ok = [d for d in dec.values() if d.ok]
    assert len(images) == len(ok)
    by_size = {}
    for d in ok:
        by_size.setdefault((d.width, d.height), []).append(d)
    for im in images:
        arr = np.frombuffer(bytes(im.data), dtype=np.uint8).reshape(im.height, im.width, im.nChannels)
        means = arr.reshape(-1, im.nChannels)[:, :3].mean(axis=0)
        assert any(
            max(abs(means[0] - d.mean_b), abs(means[1] - d.mean_g), abs(means[2] - d.mean_r)) <= 3
            for d in by_size[(im.width, im.height)]
        )
