"""Many stretches tracked in arrays give what single trackers give, to the last bit."""

import numpy as np
import pytest

from framelake.operators.side_by_side import SideBySide, match_frames, overlaps
from framelake.operators.tracker import Tracker, associate, iou_matrix


def crossing_boxes(rng, frames: int) -> list[np.ndarray]:
    """Made-up boxes of objects that cross, vanish for some frames and are found twice at times."""
    start, speed = rng.uniform(0, 120, (5, 2)), rng.uniform(-4, 4, (5, 2))
    out = []
    for frame in range(frames):
        corner = (start + speed * frame + rng.normal(0, 1, (5, 2)))[rng.random(5) < 0.8]
        corner = np.vstack([corner, corner[: rng.integers(0, 2)], corner[: rng.integers(0, 2)] + 3])
        out.append(np.hstack([corner, corner + rng.uniform(25, 35, (len(corner), 2))]))
    return out


@pytest.mark.parametrize("chunks", [3, 9, 40])
@pytest.mark.parametrize("report", [{}, {"report_all": True}, {"report_boxes": True}])
def test_arrays_equal_single_trackers(chunks, report):
    rng = np.random.default_rng(chunks)
    videos = [crossing_boxes(rng, int(rng.integers(2, 60))) for _ in range(chunks)]
    first = [int(rng.integers(1, 5)) for _ in videos]
    group = SideBySide(1, 3, 0.3, **report)
    group.add_slots(first)
    found, expected = [], []
    for step in range(64):
        boxes = {slot: video[step] for slot, video in enumerate(videos) if step < len(video) and len(video[step])}
        sizes = np.array([len(b) for b in boxes.values()], np.int64)
        rows = group.step(step, np.array([*boxes], np.int64), sizes, np.vstack([np.zeros((0, 4)), *boxes.values()]).T)
        found += [tuple(map(float, row)) for row in zip(*rows)]
    for slot, video in enumerate(videos):
        tracker = Tracker(1, 3, 0.3, **report)
        for step in range(64):
            frame = first[slot] + step
            rows = tracker.step(frame, video[step] if step < len(video) else [])
            expected += [tuple(map(float, (slot, frame, *row))) for row in rows]
    assert sorted(found) == sorted(expected)


def test_frames_matched_together_equal_single_ones():
    rng = np.random.default_rng(4)
    boxes = [np.hstack([c := rng.integers(0, 60, (n, 2)).astype(float), c + 30]) for n in rng.integers(0, 6, 600)]
    tracks = [np.hstack([c := rng.integers(0, 60, (n, 2)).astype(float), c + 30]) for n in rng.integers(0, 6, 600)]
    n, m = (np.array([len(x) for x in side]) for side in (boxes, tracks))
    frame_of, low = np.repeat(np.arange(600), n), np.cumsum(m) - m
    box, track, iou = overlaps(frame_of, np.vstack(boxes).T, low, m, np.vstack(tracks).T)
    matched, _, left_open = match_frames(frame_of, box, track, iou, m, 0.3)
    start = np.cumsum(n) - n
    pairs = {(int(frame_of[b]), int(b - start[frame_of[b]]), int(t - low[frame_of[b]])) for b, t in zip(box[matched], track[matched])}
    settled = np.flatnonzero(~left_open).tolist()
    assert len(settled) > 300
    assert pairs == {(f, *pair) for f in settled for pair in associate(iou_matrix(boxes[f], tracks[f]), 0.3)[0]}
