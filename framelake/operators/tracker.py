"""Tracking-by-detection step function: constant-velocity motion filter, IoU association, track life cycle.

This is the per-frame state machine that the streaming job (``applyInPandasWithState``) runs on executors;
the batch job runs the same rules for many chunks at once (:mod:`framelake.operators.side_by_side`). It holds
only the live tracks of one sequence; the Spark plans around it do the partitioning.

Rules (defaults ``max_age=1``, ``min_hits=3``, ``iou_threshold=0.3``), for every frame including
empty ones:

1. predict every track (zero the area velocity first when ``s + vs <= 0``), add one to ``age``,
   reset ``hit_streak`` if the previous frame was a miss, add one to ``time_since_update``;
2. drop tracks whose predicted box is not finite;
3. associate detections with predicted boxes (:func:`associate`);
4. correct matched tracks (``time_since_update = 0``, one more hit and streak);
5. start a track per unmatched detection, unassigned ones first, then rejected ones;
6. emit tracks matched or born in this frame whose streak reached ``min_hits``, or while the
   frame number is at most ``min_hits``; the emitted box is the filtered state;
7. delete tracks with ``time_since_update > max_age``.

The filter's axes never mix, so the 7-state Kalman filter is kept as three position/velocity
pairs (cx, cy, s) plus the aspect r, each with a 2x2 (or 1x1) covariance ``[[a, b], [b, c]]``.
"""

from __future__ import annotations

import json
import math
from math import isfinite

import numpy as np

# Motion filter constants: initial variance of position and velocity, process noise of
# position and of the (vx, vy, vs) velocities, measurement noise of (cx, cy, s, r).
P0_POS = 10.0
P0_VEL = 10000.0
Q_POS = 1.0
Q_VEL = np.array([0.01, 0.01, 0.0001])
R_MEAS = np.array([1.0, 1.0, 10.0, 10.0])


def iou_matrix(dets: np.ndarray, trks: np.ndarray) -> np.ndarray:
    """IoU of corner boxes, detections as rows and tracks as columns."""
    if len(dets) == 0 or len(trks) == 0:
        return np.zeros((len(dets), len(trks)))
    d = dets[:, None, :]
    t = trks[None, :, :]
    iw = np.maximum(0.0, np.minimum(d[..., 2], t[..., 2]) - np.maximum(d[..., 0], t[..., 0]))
    ih = np.maximum(0.0, np.minimum(d[..., 3], t[..., 3]) - np.maximum(d[..., 1], t[..., 1]))
    inter = iw * ih
    union = (d[..., 2] - d[..., 0]) * (d[..., 3] - d[..., 1]) + (t[..., 2] - t[..., 0]) * (t[..., 3] - t[..., 1]) - inter
    with np.errstate(divide="ignore", invalid="ignore"):
        out = np.where(union > 0, inter / np.where(union > 0, union, 1.0), 0.0)
    return out


def max_weight_matching(weight: np.ndarray) -> list[tuple[int, int]]:
    """One-to-one matching of size ``min(n, m)`` with the largest total weight.

    Shortest augmenting paths with row and column potentials (Kuhn 1955, Munkres 1957),
    O(n^2 m) on an n x m matrix; weak and zero pairs count.
    """
    n, m = weight.shape
    if n == 0 or m == 0:
        return []
    transposed = n > m
    cost = -(weight.T if transposed else weight).astype(float)
    n, m = cost.shape
    if n * m <= SMALL_MATRIX:
        pairs = _small_matching(cost.tolist(), n, m)
        if transposed:
            pairs = [(c, r) for r, c in pairs]
        return sorted(pairs)
    u = np.zeros(n + 1)
    v = np.zeros(m + 1)
    p = np.zeros(m + 1, dtype=int)  # p[j]: row (1-based) matched to column j
    way = np.zeros(m + 1, dtype=int)
    for i in range(1, n + 1):
        p[0] = i
        j0 = 0
        minv = np.full(m + 1, np.inf)
        used = np.zeros(m + 1, dtype=bool)
        while True:
            used[j0] = True
            i0 = p[j0]
            free = ~used[1:]
            cur = cost[i0 - 1] - u[i0] - v[1:]
            better = free & (cur < minv[1:])
            minv[1:][better] = cur[better]
            way[1:][better] = j0
            cand = np.where(free, minv[1:], np.inf)
            j1 = int(np.argmin(cand)) + 1
            delta = cand[j1 - 1]
            u[p[used]] += delta
            v[used] -= delta
            minv[~used] -= delta
            j0 = j1
            if p[j0] == 0:
                break
        while True:
            j1 = way[j0]
            p[j0] = p[j1]
            j0 = j1
            if j0 == 0:
                break
    pairs = [(int(p[j]) - 1, j - 1) for j in range(1, m + 1) if p[j] != 0]
    if transposed:
        pairs = [(c, r) for r, c in pairs]
    return sorted(pairs)


SMALL_MATRIX = 400


def _small_matching(cost: list[list[float]], n: int, m: int) -> list[tuple[int, int]]:
    """The same shortest-augmenting-path method on Python lists (faster for small matrices)."""
    inf = float("inf")
    u = [0.0] * (n + 1)
    v = [0.0] * (m + 1)
    p = [0] * (m + 1)
    way = [0] * (m + 1)
    for i in range(1, n + 1):
        p[0] = i
        j0 = 0
        minv = [inf] * (m + 1)
        used = [False] * (m + 1)
        while True:
            used[j0] = True
            i0 = p[j0]
            row = cost[i0 - 1]
            ui0 = u[i0]
            delta = inf
            j1 = 0
            for j in range(1, m + 1):
                if not used[j]:
                    cur = row[j - 1] - ui0 - v[j]
                    if cur < minv[j]:
                        minv[j] = cur
                        way[j] = j0
                    if minv[j] < delta:
                        delta = minv[j]
                        j1 = j
            for j in range(m + 1):
                if used[j]:
                    u[p[j]] += delta
                    v[j] -= delta
                else:
                    minv[j] -= delta
            j0 = j1
            if p[j0] == 0:
                break
        while True:
            j1 = way[j0]
            p[j0] = p[j1]
            j0 = j1
            if j0 == 0:
                break
    return [(p[j] - 1, j - 1) for j in range(1, m + 1) if p[j] != 0]


def associate(iou, threshold: float = 0.3):
    """Match detections (rows) to predicted boxes (columns).

    When at least one pair is strictly above the threshold and no box is in two such pairs,
    those pairs are the matching; otherwise the maximum-total matching is used. Pairs below
    the threshold are then rejected (exactly the threshold is kept).

    ``iou`` is an n x m NumPy array or a list of n rows. Returns ``(matches, unmatched_dets,
    unmatched_trks, rejected_dets)`` where ``unmatched_dets`` lists unassigned detections in
    index order followed by rejected ones.
    """
    rows = iou.tolist() if isinstance(iou, np.ndarray) else iou
    n = len(rows)
    m = len(rows[0]) if n else (iou.shape[1] if isinstance(iou, np.ndarray) else 0)
    if m == 0 or n == 0:
        return [], list(range(n)), list(range(m)), []
    strong = [(d, t) for d, row in enumerate(rows) for t, v in enumerate(row) if v > threshold]
    dets_hit = [d for d, _ in strong]
    trks_hit = [t for _, t in strong]
    if strong and len(set(dets_hit)) == len(dets_hit) and len(set(trks_hit)) == len(trks_hit):
        pairs = strong
    else:
        clean = [[0.0 if v != v else v for v in row] for row in rows]
        pairs = max_weight_matching(np.array(clean)) if n * m > SMALL_MATRIX else _matching_lists(clean, n, m)
    got_d = {d for d, _ in pairs}
    got_t = {t for _, t in pairs}
    un_d = [d for d in range(n) if d not in got_d]
    un_t = [t for t in range(m) if t not in got_t]
    matches, rejected = [], []
    for d, t in pairs:
        if rows[d][t] < threshold:
            un_d.append(d)
            un_t.append(t)
            rejected.append(d)
        else:
            matches.append((d, t))
    return matches, un_d, un_t, rejected


def _matching_lists(weight: list[list[float]], n: int, m: int) -> list[tuple[int, int]]:
    """Maximum-total matching of a small weight matrix given as lists."""
    if n <= m:
        return sorted(_small_matching([[-v for v in row] for row in weight], n, m))
    cols = [[-weight[d][t] for d in range(n)] for t in range(m)]
    return sorted((d, t) for t, d in _small_matching(cols, m, n))


def _corners(cx: float, cy: float, s: float, r: float) -> tuple[float, float, float, float] | None:
    """(cx, cy, s, r) to corners with ``w = sqrt(s*r)`` and ``h = s/w``; None when not finite."""
    sr = s * r
    if not sr > 0.0:
        return None
    w = math.sqrt(sr)
    half_h = s / w / 2.0
    half_w = w / 2.0
    corners = x1, y1, x2, y2 = cx - half_w, cy - half_h, cx + half_w, cy + half_h
    return corners if isfinite(x1 + y1 + x2 + y2) or all(map(isfinite, corners)) else None


def _centre(x1: float, y1: float, x2: float, y2: float) -> list[float]:
    """Corners to (cx, cy, s, r)."""
    w = x2 - x1
    h = y2 - y1
    r = w / h if h != 0 else (math.copysign(math.inf, w) if w != 0 else math.nan)
    return [x1 + w / 2.0, y1 + h / 2.0, w * h, r]


def _iou(dets: list, trks: list) -> list[list[float]]:
    """IoU of corner boxes, detections as rows and tracks as columns."""
    out = []
    sized = [(t0, t1, t2, t3, (t2 - t0) * (t3 - t1)) for t0, t1, t2, t3 in trks]
    for d0, d1, d2, d3 in dets:
        area_d = (d2 - d0) * (d3 - d1)
        row = []
        for t0, t1, t2, t3, area_t in sized:
            # Most pairs lie apart, mostly side by side.
            iw = (t2 if t2 < d2 else d2) - (t0 if t0 > d0 else d0)
            if iw > 0.0:
                ih = (t3 if t3 < d3 else d3) - (t1 if t1 > d1 else d1)
                if ih > 0.0:
                    inter = iw * ih
                    union = area_d + area_t - inter
                    row.append(inter / union if union > 0 else 0.0)
                    continue
            row.append(0.0)
        out.append(row)
    return out


def match_boxes(dets: list, trks: list, threshold: float = 0.3) -> tuple[list[tuple[int, int]], list[int]]:
    """Matches and unmatched detections of :func:`associate` for corner boxes.

    Most pairs lie apart, so only overlapping ones are scored; the whole matrix is laid out for ambiguous frames.
    """
    sized = [(t, t0, t1, t2, t3, (t2 - t0) * (t3 - t1)) for t, (t0, t1, t2, t3) in enumerate(trks)]
    strong = []
    for d, (d0, d1, d2, d3) in enumerate(dets):
        for t, t0, t1, t2, t3, area_t in sized:
            if t0 < d2 and d0 < t2 and t1 < d3 and d1 < t3:
                iw = (t2 if t2 < d2 else d2) - (t0 if t0 > d0 else d0)
                ih = (t3 if t3 < d3 else d3) - (t1 if t1 > d1 else d1)
                inter = iw * ih
                union = (d2 - d0) * (d3 - d1) + area_t - inter
                if iw > 0.0 and ih > 0.0 and union > 0 and inter / union > threshold:
                    strong.append((d, t))
    found = {d for d, _ in strong}
    if strong and len(found) == len(strong) == len({t for _, t in strong}):
        return strong, [d for d in range(len(dets)) if d not in found]
    return associate(_iou(dets, trks), threshold)[:2]


class Track:
    """One track: state (cx, cy, s, r), velocities (vx, vy, vs), per-axis covariances and counters."""

    __slots__ = ("id", "x", "v", "a", "b", "c", "age", "hits", "streak", "since")

    def __init__(self, track_id: int, z: list[float]):
        self.id = track_id
        self.x = list(z)
        self.v = [0.0, 0.0, 0.0]
        self.a = [P0_POS] * 4
        self.b = [0.0, 0.0, 0.0]
        self.c = [P0_VEL] * 3
        self.age = self.hits = self.streak = self.since = 0

    def predict(self) -> tuple[float, float, float, float] | None:
        """Advance one frame; return the predicted corners (None when not finite)."""
        (cx, cy, s, r), (vx, vy, vs) = self.x, self.v
        (a, _, a_s, a_r), (b, _, b_s), (c, _, c_s) = self.a, self.b, self.c  # cx and cy have the same covariance
        if s + vs <= 0:
            vs = 0.0
        self.x = x = [cx + vx, cy + vy, s + vs, r]
        self.v = [vx, vy, vs]
        a += 2.0 * b + c + Q_POS
        b += c
        c += Q_CENTRE
        self.a = [a, a, a_s + (2.0 * b_s + c_s + Q_POS), a_r + Q_POS]
        self.b = [b, b, b_s + c_s]
        self.c = [c, c, c_s + Q_AREA]
        self.age += 1
        if self.since > 0:
            self.streak = 0
        self.since += 1
        return _corners(*x)

    def correct(self, z: list[float]) -> None:
        """Kalman correction with measurement ``z`` = (cx, cy, s, r)."""
        (cx, cy, s, r), (vx, vy, vs), (zx, zy, zs, zr) = self.x, self.v, z
        (a, _, a_s, a_r), (b, _, b_s), (c, _, c_s) = self.a, self.b, self.c
        total, total_s, total_r = a + R_CENTRE, a_s + R_SHAPE, a_r + R_SHAPE
        ex, ey, es = zx - cx, zy - cy, zs - s
        self.x = [cx + ex * a / total, cy + ey * a / total, s + es * a_s / total_s, r + (zr - r) * a_r / total_r]
        self.v = [vx + ex * b / total, vy + ey * b / total, vs + es * b_s / total_s]
        c -= b * b / total
        b = b * R_CENTRE / total
        a = a * R_CENTRE / total
        self.a = [a, a, a_s * R_SHAPE / total_s, a_r * R_SHAPE / total_r]
        self.b = [b, b, b_s * R_SHAPE / total_s]
        self.c = [c, c, c_s - b_s * b_s / total_s]
        self.since = 0
        self.hits += 1
        self.streak += 1

    def state(self) -> dict:
        return {k: getattr(self, k) for k in self.__slots__}

    @classmethod
    def from_state(cls, d: dict) -> "Track":
        t = cls.__new__(cls)
        for k in cls.__slots__:
            setattr(t, k, d[k])
        return t


Q_CENTRE, Q_AREA = float(Q_VEL[0]), float(Q_VEL[2])
R_CENTRE, R_SHAPE = float(R_MEAS[0]), float(R_MEAS[2])


class Tracker:
    """Live tracks of one sequence and the counters that number new ones."""

    def __init__(
        self,
        max_age: int = 1,
        min_hits: int = 3,
        iou_threshold: float = 0.3,
        next_id: int = 1,
        report_all: bool = False,
        report_boxes: bool = False,
    ):
        self.max_age = max_age
        self.report_all = report_all
        self.report_boxes = report_boxes
        self.min_hits = min_hits
        self.iou_threshold = iou_threshold
        self.next_id = next_id
        self.births = 0
        self.last_frame = 0
        self.tracks: list[Track] = []

    @property
    def live(self) -> int:
        return len(self.tracks)

    def step(self, frame: int, dets) -> list[tuple]:
        """Process frame ``frame`` with corner boxes ``dets`` (n x 4, in order); return emitted rows.

        Rows are ``(track_id, x1, y1, x2, y2)``, newest track first. With ``report_all`` every
        track alive in the frame is returned, extended by ``(age, hits, hit_streak,
        time_since_update, emitted)``. With ``report_boxes`` every track that a box of the frame started
        or matched is returned, extended by ``(emitted, position of the box in dets)``.
        """
        self.last_frame = frame
        boxes = dets.tolist() if isinstance(dets, np.ndarray) else [list(d) for d in dets]
        kept, predicted = [], []
        for t in self.tracks:
            p = t.predict()
            if p is not None:
                kept.append(t)
                predicted.append(p)
        self.tracks = kept
        if boxes and predicted:
            matches, un_d = match_boxes(boxes, predicted, self.iou_threshold)
        else:
            matches, un_d = [], list(range(len(boxes)))
        boxes_of = {}
        for d, t in matches:
            kept[t].correct(_centre(*boxes[d]))
            boxes_of[kept[t].id] = d
        for d in un_d:
            boxes_of[self.next_id] = d
            self.tracks.append(Track(self.next_id, _centre(*boxes[d])))
            self.next_id += 1
            self.births += 1
        out: list[tuple] = []
        alive = []
        for t in reversed(self.tracks):
            shown = t.since < 1 and (t.streak >= self.min_hits or frame <= self.min_hits)
            if shown or self.report_all or (self.report_boxes and t.id in boxes_of):
                box = _corners(*t.x)
                corners = box if box is not None else self._raw_corners(t.x)
                row = (t.id, *corners)
                if self.report_all:
                    row = (*row, t.age, t.hits, t.streak, t.since, shown)
                elif self.report_boxes:
                    row = (*row, shown, boxes_of[t.id])
                out.append(row)
            if t.since <= self.max_age:
                alive.append(t)
        alive.reverse()
        self.tracks = alive
        return out

    @staticmethod
    def _raw_corners(x: list[float]) -> tuple[float, float, float, float]:
        """Corners without the finiteness check (NaN where the state has no real size)."""
        sr = x[2] * x[3]
        w = math.sqrt(sr) if sr >= 0 else math.nan
        half_h = x[2] / w / 2.0 if w else math.nan
        return (x[0] - w / 2.0, x[1] - half_h, x[0] + w / 2.0, x[1] + half_h)

    def advance_to(self, frame: int) -> list[tuple]:
        """Run the empty frames strictly between the last processed frame and ``frame``.

        Once no track is alive, empty frames change nothing, so the rest is skipped. Returns
        ``(frame, *row)`` for the rows those frames produce (only with ``report_all``).
        """
        rows = []
        f = self.last_frame + 1
        while f < frame and self.tracks:
            rows.extend((f, *r) for r in self.step(f, []))
            f += 1
        self.last_frame = max(self.last_frame, frame - 1)
        return rows

    def outlook(self) -> str:
        """All of the state that later emitted boxes depend on; equal outlooks have equal futures."""
        return json.dumps([[t.x, t.v, t.a, t.b, t.c, t.since, min(t.streak, self.min_hits)] for t in self.tracks])

    def to_json(self) -> str:
        """Serialise the whole tracker (live tracks and counters) for streaming state."""
        return json.dumps(
            {
                "p": [self.max_age, self.min_hits, self.iou_threshold],
                "next_id": self.next_id,
                "births": self.births,
                "last_frame": self.last_frame,
                "tracks": [t.state() for t in self.tracks],
            }
        )

    @classmethod
    def from_json(cls, text: str) -> "Tracker":
        d = json.loads(text)
        t = cls(*d["p"], next_id=d["next_id"])
        t.births = d["births"]
        t.last_frame = d["last_frame"]
        t.tracks = [Track.from_state(s) for s in d["tracks"]]
        return t


def smooth(frames: np.ndarray, boxes: np.ndarray) -> list[tuple]:
    """Filter one trajectory: ``frames`` ascending with corner ``boxes``; one state per frame.

    Returns ``(frame, observed, cx, cy, s, r, vx, vy, vs)`` for every frame from the first to the
    last observation; frames without an observation are predicted only.
    """
    if len(frames) == 0:
        return []
    rows = boxes.tolist() if isinstance(boxes, np.ndarray) else list(boxes)
    t = Track(1, _centre(*rows[0]))
    out = [(int(frames[0]), True, *t.x, *t.v)]
    by_frame = {int(f): i for i, f in enumerate(frames)}
    for f in range(int(frames[0]) + 1, int(frames[-1]) + 1):
        t.predict()
        i = by_frame.get(f)
        if i is not None:
            t.correct(_centre(*rows[i]))
        out.append((f, i is not None, *t.x, *t.v))
    return out
