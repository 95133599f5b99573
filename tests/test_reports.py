"""Reports derived from tracker rows against plain Python over the same rows."""

import os

import pytest

from support import normalise, same_value
from framelake.operators.tracker import smooth
from framelake.plans import tracking


@pytest.fixture(scope="module")
def tracks(spark, small_dir):
    return tracking.track_mot_sequences(spark, small_dir).toPandas()


def test_order_and_lines(spark, small_dir, tracks):
    order = tracking.order_tracks(spark, small_dir).toPandas()
    for seq, g in tracks.groupby("sequence"):
        want = g.sort_values(["frame", "track_id"], ascending=[True, False])
        got = order[order.sequence == seq].sort_values("seq_rank")
        assert list(got.seq_rank) == list(range(1, len(g) + 1))
        assert list(zip(got.frame, got.track_id)) == list(zip(want.frame, want.track_id))
    lines = tracking.write_mot_results(spark, small_dir).toPandas()
    assert len(lines) == len(tracks)
    for r in lines.itertuples():
        f = r.line.split(",")
        assert len(f) == 10 and f[6:] == ["1", "-1", "-1", "-1"] and all(len(v.split(".")[1]) == 2 for v in f[2:6])


def test_sessions(spark, small_dir, tracks):
    want = []
    for (seq, tid), g in tracks.groupby(["sequence", "track_id"]):
        frames = sorted(g.frame)
        start, prev, n, no = frames[0], frames[0], 0, 1
        for f in frames:
            if f - prev > 2:
                want.append((seq, tid, no, start, prev, n))
                no, start, n = no + 1, f, 0
            prev, n = f, n + 1
        want.append((seq, tid, no, start, prev, n))
    assert normalise(tracking.track_sessions(spark, small_dir).collect()) == normalise(want)


def test_records_and_overlays(spark, small_dir, tracks):
    recs = {(r.sequence, r.frame): r.records for r in tracking.track_records(spark, small_dir).collect()}
    lengths = spark.read.parquet(f"{small_dir}/mot_detections.parquet").groupBy("sequence").max("frame").collect()
    assert len(recs) == sum(r[1] for r in lengths)
    for (seq, f), g in tracks.groupby(["sequence", "frame"]):
        ids = [x.track_id for x in recs[(seq, f)]]
        assert ids == sorted(g.track_id, reverse=True)
    empty = [r for k, r in recs.items() if r[0].track_id is None]
    assert all(len(r) == 1 and r[0].bounding_box is None for r in empty)
    for r in tracking.overlay_specs(spark, small_dir).limit(500).collect():
        assert r.slot == r.track_id % 32 and r.label == str(r.track_id) and r.label_y == r.top - 10


def test_smoothing_matches_filter(spark, small_dir, tracks):
    got = tracking.smooth_tracks(spark, small_dir).toPandas()
    want = []
    for (seq, tid), g in list(tracks.groupby(["sequence", "track_id"]))[:200]:
        g = g.sort_values("frame")
        want += [(seq, tid, *row) for row in smooth(g.frame.to_numpy(), g[["x1", "y1", "x2", "y2"]].to_numpy())]
    keys = {(w[0], w[1]) for w in want}
    sub = got[[(s, t) in keys for s, t in zip(got.sequence, got.track_id)]]
    got_rows = normalise(sub.itertuples(index=False, name=None))
    want_rows = normalise(want)
    assert len(got_rows) == len(want_rows) and all(same_value(a, b) for a, b in zip(got_rows, want_rows))


def test_counters_agree_with_emission(spark, small_dir, tracks):
    conf = tracking.confirmed_tracks(spark, small_dir).toPandas()
    assert len(conf) == len(tracks)
    assert ((conf.hit_streak >= 3) | (conf.frame <= 3)).all() and (conf.time_since_update == 0).all()
    summary = tracking.tracking_summary(spark, small_dir).first()
    assert summary.frames == sum(r[1] for r in spark.read.parquet(f"{small_dir}/mot_detections.parquet").groupBy("sequence").max("frame").collect())


def test_track_quality(spark, small_dir, tracks):
    got = {r.sequence: r for r in tracking.track_quality(spark, small_dir).collect()}
    for seq, g in tracks.groupby("sequence"):
        per = g.groupby("track_id").frame.apply(lambda f: (sorted(f), len(f)))
        frag = sum(1 for fr, _ in per if any(b - a > 2 for a, b in zip(fr, fr[1:])))
        lengths = [n for _, n in per]
        r = got[seq]
        assert (r.tracks, r.fragmented_tracks, r.emitted_rows, r.longest_track_frames) == (len(per), frag, len(g), max(lengths))
        assert abs(r.mean_frames_per_track - sum(lengths) / len(lengths)) < 1e-9
