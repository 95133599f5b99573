"""The tracker written with NumPy state matrices, kept as an independent cross-check.

Same rules as :mod:`framelake.operators.tracker`, formulated on arrays instead of per-track
lists; tests run both on the same detections and require identical rows.
"""

from __future__ import annotations

import json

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


def associate(iou: np.ndarray, threshold: float = 0.3):
    """Match detections (rows) to predicted boxes (columns).

    When at least one pair is strictly above the threshold and no box is in two such pairs,
    those pairs are the matching; otherwise the maximum-total matching is used. Pairs below
    the threshold are then rejected (exactly the threshold is kept).

    Returns ``(matches, unmatched_dets, unmatched_trks, rejected_dets)`` where
    ``unmatched_dets`` lists unassigned detections in index order followed by rejected ones.
    """
    n, m = iou.shape
    if m == 0 or n == 0:
        return [], list(range(n)), list(range(m)), []
    strong = iou > threshold
    if strong.any() and strong.sum(axis=1).max() == 1 and strong.sum(axis=0).max() == 1:
        pairs = [(int(d), int(t)) for d, t in np.argwhere(strong)]
    else:
        pairs = max_weight_matching(np.nan_to_num(iou, nan=0.0))
    got_d = {d for d, _ in pairs}
    got_t = {t for _, t in pairs}
    un_d = [d for d in range(n) if d not in got_d]
    un_t = [t for t in range(m) if t not in got_t]
    matches, rejected = [], []
    for d, t in pairs:
        if iou[d, t] < threshold:
            un_d.append(d)
            un_t.append(t)
            rejected.append(d)
        else:
            matches.append((d, t))
    return matches, un_d, un_t, rejected


def to_centre(boxes: np.ndarray) -> np.ndarray:
    """Corners to (cx, cy, s, r)."""
    w = boxes[:, 2] - boxes[:, 0]
    h = boxes[:, 3] - boxes[:, 1]
    out = np.empty((len(boxes), 4))
    out[:, 0] = boxes[:, 0] + w / 2.0
    out[:, 1] = boxes[:, 1] + h / 2.0
    out[:, 2] = w * h
    with np.errstate(divide="ignore", invalid="ignore"):
        out[:, 3] = w / h
    return out


def to_corners(state: np.ndarray) -> np.ndarray:
    """(cx, cy, s, r) to corners, ``w = sqrt(s*r)`` and ``h = s/w``."""
    with np.errstate(divide="ignore", invalid="ignore"):
        half_w = np.sqrt(state[:, 2] * state[:, 3])
        half_h = state[:, 2] / half_w / 2.0
    half_w /= 2.0
    out = np.empty((len(state), 4))
    out[:, 0] = state[:, 0] - half_w
    out[:, 1] = state[:, 1] - half_h
    out[:, 2] = state[:, 0] + half_w
    out[:, 3] = state[:, 1] + half_h
    return out


class Tracker:
    """Live tracks of one sequence and the counters that number new ones."""

    def __init__(
        self,
        max_age: int = 1,
        min_hits: int = 3,
        iou_threshold: float = 0.3,
        next_id: int = 1,
        report_all: bool = False,
    ):
        self.max_age = max_age
        self.report_all = report_all
        self.min_hits = min_hits
        self.iou_threshold = iou_threshold
        self.next_id = next_id
        self.births = 0
        self.last_frame = 0
        self._empty()

    # Float state per track, one row each: position (cx, cy, s, r), velocity (vx, vy, vs) and the
    # per-axis covariances a (4), b (3), c (3). Integer counters: age, hits, hit streak, frames
    # since the last update. Keeping them in two matrices keeps the per-frame NumPy calls few.
    POS, VEL, A, B, C = slice(0, 4), slice(4, 7), slice(7, 11), slice(11, 14), slice(14, 17)
    AGE, HITS, STREAK, SINCE = 0, 1, 2, 3

    def _empty(self) -> None:
        self.ids = np.zeros(0, dtype=np.int64)
        self.st = np.zeros((0, 17))
        self.cnt = np.zeros((0, 4), dtype=np.int64)

    pos = property(lambda self: self.st[:, Tracker.POS])
    vel = property(lambda self: self.st[:, Tracker.VEL])
    a = property(lambda self: self.st[:, Tracker.A])
    b = property(lambda self: self.st[:, Tracker.B])
    c = property(lambda self: self.st[:, Tracker.C])
    age = property(lambda self: self.cnt[:, Tracker.AGE])
    hits = property(lambda self: self.cnt[:, Tracker.HITS])
    streak = property(lambda self: self.cnt[:, Tracker.STREAK])
    since = property(lambda self: self.cnt[:, Tracker.SINCE])

    @property
    def live(self) -> int:
        return len(self.ids)

    def _keep(self, mask: np.ndarray) -> None:
        self.ids = self.ids[mask]
        self.st = self.st[mask]
        self.cnt = self.cnt[mask]

    def predict(self) -> np.ndarray:
        """Advance every track one frame and return the predicted corners."""
        if self.live == 0:
            return np.zeros((0, 4))
        st, cnt = self.st, self.cnt
        st[st[:, 2] + st[:, 6] <= 0, 6] = 0.0
        st[:, 0:3] += st[:, 4:7]
        st[:, 7:10] += 2.0 * st[:, 11:14] + st[:, 14:17] + Q_POS
        st[:, 10] += Q_POS
        st[:, 11:14] += st[:, 14:17]
        st[:, 14:17] += Q_VEL
        cnt[:, 0] += 1
        cnt[cnt[:, 3] > 0, 2] = 0
        cnt[:, 3] += 1
        return to_corners(st[:, 0:4])

    def correct(self, idx: np.ndarray, z: np.ndarray) -> None:
        """Kalman correction of tracks ``idx`` with measurements ``z`` (cx, cy, s, r)."""
        S = self.st[idx]
        a, b, c = S[:, 7:11], S[:, 11:14], S[:, 14:17]
        s = a + R_MEAS
        s3 = s[:, :3]
        e = z - S[:, 0:4]
        S[:, 0:4] += e * a / s
        S[:, 4:7] += e[:, :3] * b / s3
        S[:, 14:17] = c - b * b / s3
        S[:, 11:14] = b * R_MEAS[:3] / s3
        S[:, 7:11] = a * R_MEAS / s
        self.st[idx] = S
        K = self.cnt[idx]
        K[:, 3] = 0
        K[:, 1:3] += 1
        self.cnt[idx] = K

    def start(self, z: np.ndarray) -> None:
        """Start one track per measurement row, numbering them in order."""
        k = len(z)
        if k == 0:
            return
        self.ids = np.concatenate([self.ids, np.arange(self.next_id, self.next_id + k, dtype=np.int64)])
        self.next_id += k
        self.births += k
        new = np.zeros((k, 17))
        new[:, 0:4] = z
        new[:, 7:11] = P0_POS
        new[:, 14:17] = P0_VEL
        self.st = np.concatenate([self.st, new])
        self.cnt = np.concatenate([self.cnt, np.zeros((k, 4), dtype=np.int64)])

    def step(self, frame: int, dets: np.ndarray) -> list[tuple]:
        """Process frame ``frame`` with corner boxes ``dets`` (n x 4, in order); return emitted rows.

        Rows are ``(track_id, x1, y1, x2, y2)``, newest track first. With ``report_all`` every
        track alive in the frame is returned, extended by ``(age, hits, hit_streak,
        time_since_update, emitted)``.
        """
        self.last_frame = frame
        pred = self.predict()
        if len(pred):
            finite = np.isfinite(pred).all(axis=1)
            if not finite.all():
                self._keep(finite)
                pred = pred[finite]
        if len(pred) and len(dets):
            matches, un_d, _, _ = associate(iou_matrix(dets, pred), self.iou_threshold)
        else:
            matches, un_d = [], list(range(len(dets)))
        if matches:
            d_idx = np.array([d for d, _ in matches])
            t_idx = np.array([t for _, t in matches])
            self.correct(t_idx, to_centre(dets[d_idx]))
        if un_d:
            self.start(to_centre(dets[np.array(un_d)]))
        out: list[tuple] = []
        if self.live:
            show = (self.since < 1) & ((self.streak >= self.min_hits) | (frame <= self.min_hits))
            if self.report_all:
                boxes = to_corners(self.pos)
                for i in range(self.live - 1, -1, -1):
                    out.append(
                        (
                            int(self.ids[i]),
                            *map(float, boxes[i]),
                            int(self.age[i]),
                            int(self.hits[i]),
                            int(self.streak[i]),
                            int(self.since[i]),
                            bool(show[i]),
                        )
                    )
            elif show.any():
                boxes = to_corners(self.pos[show])
                ids = self.ids[show]
                for i in range(len(ids) - 1, -1, -1):
                    out.append((int(ids[i]), *map(float, boxes[i])))
            alive = self.since <= self.max_age
            if not alive.all():
                self._keep(alive)
        return out

    def advance_to(self, frame: int) -> list[tuple]:
        """Run the empty frames strictly between the last processed frame and ``frame``.

        Once no track is alive, empty frames change nothing, so the rest is skipped. Returns
        ``(frame, *row)`` for the rows those frames produce (only with ``report_all``).
        """
        rows = []
        f = self.last_frame + 1
        while f < frame and self.live:
            rows.extend((f, *r) for r in self.step(f, np.zeros((0, 4))))
            f += 1
        self.last_frame = max(self.last_frame, frame - 1)
        return rows

    def to_json(self) -> str:
        """Serialise the whole tracker (live tracks and counters) for streaming state."""
        return json.dumps(
            {
                "p": [self.max_age, self.min_hits, self.iou_threshold],
                "next_id": self.next_id,
                "births": self.births,
                "last_frame": self.last_frame,
                "ids": self.ids.tolist(),
                "pos": self.pos.tolist(),
                "vel": self.vel.tolist(),
                "a": self.a.tolist(),
                "b": self.b.tolist(),
                "c": self.c.tolist(),
                "age": self.age.tolist(),
                "hits": self.hits.tolist(),
                "streak": self.streak.tolist(),
                "since": self.since.tolist(),
            }
        )

    @classmethod
    def from_json(cls, text: str) -> "Tracker":
        d = json.loads(text)
        t = cls(*d["p"], next_id=d["next_id"])
        t.births = d["births"]
        t.last_frame = d["last_frame"]
        t.ids = np.array(d["ids"], dtype=np.int64)
        k = len(t.ids)
        parts = [np.array(d[name], dtype=float).reshape(k, width) for name, width in
                 (("pos", 4), ("vel", 3), ("a", 4), ("b", 3), ("c", 3))]
        t.st = np.concatenate(parts, axis=1) if k else np.zeros((0, 17))
        t.cnt = np.stack([np.array(d[n], dtype=np.int64) for n in ("age", "hits", "streak", "since")], axis=1) if k else np.zeros((0, 4), dtype=np.int64)
        return t


def smooth(frames: np.ndarray, boxes: np.ndarray) -> list[tuple]:
    """Filter one trajectory: ``frames`` ascending with corner ``boxes``; one state per frame.

    Returns ``(frame, observed, cx, cy, s, r, vx, vy, vs)`` for every frame from the first to the
    last observation; frames without an observation are predicted only.
    """
    if len(frames) == 0:
        return []
    z = to_centre(boxes)
    t = Tracker()
    t.start(z[:1])
    out = [(int(frames[0]), True, *map(float, t.pos[0]), *map(float, t.vel[0]))]
    by_frame = {int(f): i for i, f in enumerate(frames)}
    for f in range(int(frames[0]) + 1, int(frames[-1]) + 1):
        t.predict()
        i = by_frame.get(f)
        if i is not None:
            t.correct(np.array([0]), z[i : i + 1])
        out.append((f, i is not None, *map(float, t.pos[0]), *map(float, t.vel[0])))
    return out
