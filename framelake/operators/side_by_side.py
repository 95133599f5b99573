"""The tracker of :mod:`framelake.operators.tracker` for many stretches of video at the same time.

Stretches that don't depend on each other take their first frame together, then their second, and so on.
The tracks of all of them lie side by side in arrays, so one operation moves or corrects every track. Rules,
formulas and their order are those of :class:`framelake.operators.tracker.Tracker`, and so are the results, to the last bit.
"""

from __future__ import annotations

import numpy as np

from framelake.operators.tracker import P0_POS, P0_VEL, Q_AREA, Q_CENTRE, Q_POS, R_CENTRE, R_SHAPE, Track, Tracker, _iou, associate

# Rows of the array of motion states; cx and cy share the covariance A, B, C.
CX, CY, S, R, VX, VY, VS, A, B, C, A_S, B_S, C_S, A_R = range(14)
# Rows of the array of life cycles.
SLOT, ID, AGE, HITS, STREAK, SINCE = range(6)

# With frames of fewer stretches than the first number, single trackers are faster, up to the second one.
FEW, MANY = 6, 12

# Totals that differ by less may be taken for equal by a solver.
MARGIN = 1e-9


def _corners(motion: np.ndarray) -> np.ndarray:
    """Corners of every track's box, NaN where it has no real size."""
    w = np.sqrt(motion[S] * motion[R])
    half_h = np.where(w == 0, np.nan, motion[S] / w / 2.0)
    half_w = w / 2.0
    return np.array([motion[CX] - half_w, motion[CY] - half_h, motion[CX] + half_w, motion[CY] + half_h])


def _centre(boxes: np.ndarray) -> np.ndarray:
    """Corners to (cx, cy, s, r)."""
    x1, y1, x2, y2 = boxes
    w, h = x2 - x1, y2 - y1
    return np.array([x1 + w / 2.0, y1 + h / 2.0, w * h, w / h])


def _rank(groups: np.ndarray) -> np.ndarray:
    """Position of each entry among the equal ones next to it."""
    places = np.arange(len(groups))
    starts = np.zeros(len(groups), np.int64)
    starts[1:] = np.where(groups[1:] != groups[:-1], places[1:], 0)
    return places - np.maximum.accumulate(starts)


def overlaps(frame_of: np.ndarray, boxes: np.ndarray, low: np.ndarray, sizes: np.ndarray, tracks: np.ndarray):
    """Box, track and IoU of all pairs that overlap in their frame.

    ``frame_of`` has the frame of each of the corner ``boxes``; a frame's tracks are ``sizes`` from ``low`` on.
    """
    each = sizes[frame_of]
    box = np.repeat(np.arange(len(frame_of)), each)
    track = np.arange(len(box)) + (low[frame_of] - np.cumsum(each) + each)[box]
    near = np.flatnonzero((tracks[0][track] < boxes[2][box]) & (boxes[0][box] < tracks[2][track]))
    box, track = box[near], track[near]
    d, t = boxes[:, box], tracks[:, track]
    iw = np.minimum(t[2], d[2]) - np.maximum(t[0], d[0])
    ih = np.minimum(t[3], d[3]) - np.maximum(t[1], d[1])
    inter = iw * ih
    union = (d[2] - d[0]) * (d[3] - d[1]) + (t[2] - t[0]) * (t[3] - t[1]) - inter
    iou = inter / union
    found = np.flatnonzero((iw > 0) & (ih > 0) & (union > 0) & (iou > 0))
    return box[found], track[found], iou[found]


def best_pairs(frame: np.ndarray, box: np.ndarray, track: np.ndarray, iou: np.ndarray, n_frames: int):
    """Pairs that are each other's best, and the frames in which they may not be the matching of largest total.

    Such a matching is the only best one if its values can be shared out between boxes and tracks so that every
    other pair is worth less than the shares of its two sides. Three ways are tried: everything to the
    tracks, everything to the boxes, or half to each. Equal values leave a frame open.
    """
    if not len(iou):
        return np.zeros(0, bool), np.zeros(n_frames, bool)
    of_box, of_track = np.zeros(box.max() + 1), np.zeros(track.max() + 1)
    np.maximum.at(of_box, box, iou)
    np.maximum.at(of_track, track, iou)
    best = (iou == of_box[box]) & (iou == of_track[track])
    of_box[:] = of_track[:] = 0
    of_box[box[best]] = of_track[track[best]] = iou[best]
    # Where two of them share a side, neither is certain.
    twice = best & ((np.bincount(box[best], minlength=len(of_box))[box] > 1) | (np.bincount(track[best], minlength=len(of_track))[track] > 1))
    shares = of_track[track], of_box[box], (of_track[track] + of_box[box]) / 2
    beaten = [np.bincount(frame[twice | (~best & (iou > share - MARGIN))], minlength=n_frames) > 0 for share in shares]
    return best, np.logical_and.reduce(beaten)


def match_frames(frame_of: np.ndarray, box: np.ndarray, track: np.ndarray, iou: np.ndarray, n_tracks: np.ndarray, threshold: float):
    """:func:`framelake.operators.tracker.associate` for many frames, given their overlapping pairs.

    Returns which pairs are matches, the frames whose pairs above the threshold are the matching, and the
    frames that are left open, as they need a solver; none of their pairs is marked.
    """
    n_frames, frame = len(n_tracks), frame_of[box]
    n_boxes = np.bincount(frame_of, minlength=n_frames)
    strong = iou > threshold
    clear = np.bincount(frame[strong], minlength=n_frames) > 0
    clash = (np.bincount(box[strong], minlength=len(frame_of))[box] > 1) | (np.bincount(track[strong], minlength=1 + track.max(initial=0))[track] > 1)
    clear[frame[strong & clash]] = False
    best, open_frames = best_pairs(frame, box, track, iou, n_frames)
    matched = np.where(clear[frame], strong, best & (iou >= threshold))
    # With boxes to spare, it depends on the solver which of them have no partner and which a rejected one.
    n_matched = np.bincount(frame[matched], minlength=n_frames)
    open_frames |= (n_boxes > n_tracks) & (n_matched < n_tracks)
    open_frames &= ~clear & (n_tracks > 0) & (n_boxes > 0)
    return matched & ~open_frames[frame], clear, open_frames


class SideBySide:
    """Live tracks of many stretches. A stretch has a slot, and its frame ``first[slot] + step`` comes in ``step``."""

    def __init__(self, max_age: int, min_hits: int, iou_threshold: float, report_all: bool = False, report_boxes: bool = False):
        self.max_age, self.min_hits, self.iou_threshold = max_age, min_hits, iou_threshold
        self.report_all, self.report_boxes = report_all, report_boxes
        self.first, self.next_id = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.motion, self.life = np.zeros((14, 0)), np.zeros((6, 0), np.int64)
        self.single: dict[int, Tracker] | None = None  # the live tracks while there are few stretches

    @property
    def live(self) -> int:
        return self.life.shape[1] if self.single is None else len(self.single)

    def add_slots(self, first: list[int]) -> None:
        self.first = np.concatenate([self.first, np.array(first, np.int64)])
        self.next_id = np.concatenate([self.next_id, np.ones(len(first), np.int64)])

    def _predict(self) -> np.ndarray:
        """Advance all tracks by a frame, drop those whose box isn't finite, and return the corners of the others."""
        m, life = self.motion, self.life
        m[VS][m[S] + m[VS] <= 0] = 0.0
        m[CX : S + 1] += m[VX : VS + 1]
        for a, b, c, noise in ((A, B, C, Q_CENTRE), (A_S, B_S, C_S, Q_AREA)):
            m[a] += 2.0 * m[b] + m[c] + Q_POS
            m[b] += m[c]
            m[c] += noise
        m[A_R] += Q_POS
        life[AGE] += 1
        life[STREAK][life[SINCE] > 0] = 0
        life[SINCE] += 1
        corners = _corners(m)
        sound = np.isfinite(corners).all(0)
        if not sound.all():
            self.motion, self.life, corners = m[:, sound], life[:, sound], corners[:, sound]
        return corners

    def _correct(self, tracks: np.ndarray, boxes: np.ndarray) -> None:
        m = self.motion[:, tracks]
        error = _centre(boxes) - m[: R + 1]
        for places, speeds, a, b, c, noise in (((CX, CY), (VX, VY), A, B, C, R_CENTRE), ((S,), (VS,), A_S, B_S, C_S, R_SHAPE)):
            total = m[a] + noise
            for place, speed in zip(places, speeds):
                m[place] += error[place] * m[a] / total
                m[speed] += error[place] * m[b] / total
            m[c] -= m[b] * m[b] / total
            m[b] = m[b] * noise / total
            m[a] = m[a] * noise / total
        total = m[A_R] + R_SHAPE
        m[R] += error[R] * m[A_R] / total
        m[A_R] = m[A_R] * R_SHAPE / total
        self.motion[:, tracks] = m
        self.life[SINCE, tracks] = 0
        self.life[HITS, tracks] += 1
        self.life[STREAK, tracks] += 1

    def _match(self, slots: np.ndarray, frame_of: np.ndarray, boxes: np.ndarray, corners: np.ndarray):
        """Matched boxes, their tracks, and the other boxes in the order in which they start tracks."""
        low, high = (np.searchsorted(self.life[SLOT], slots, side) for side in ("left", "right"))
        box, track, iou = overlaps(frame_of, boxes, low, high - low, corners)
        matched, _, open_frames = match_frames(frame_of, box, track, iou, high - low, self.iou_threshold)
        box, track = box[matched], track[matched]
        free = ~open_frames[frame_of]
        free[box] = False
        rest = np.flatnonzero(free)
        if open_frames.any():
            more, unmatched = [], []
            for f in np.flatnonzero(open_frames).tolist():
                start, end = np.searchsorted(frame_of, (f, f + 1)).tolist()
                pairs, others, *_ = associate(_iou(boxes[:, start:end].T.tolist(), corners[:, low[f] : high[f]].T.tolist()), self.iou_threshold)
                more += [(start + b, low[f] + t) for b, t in pairs]
                unmatched += [start + b for b in others]
            more = np.array(more, np.int64).reshape(-1, 2)
            box, track = np.concatenate([box, more[:, 0]]), np.concatenate([track, more[:, 1]])
            rest = np.concatenate([rest, np.array(unmatched, np.int64)])
            rest = rest[np.argsort(frame_of[rest], kind="stable")]
        return box, track, rest

    def step(self, step: int, slots: np.ndarray, sizes: np.ndarray, boxes: np.ndarray) -> list[np.ndarray]:
        """Process one frame of every stretch; ``slots`` have boxes in it, ``sizes`` of them each, in order.

        Returns the columns ``slot, frame, track_id, x1, y1, x2, y2``. They are followed by the counters and
        ``emitted`` with ``report_all``, by ``emitted`` and the box's position in its frame with ``report_boxes``.
        """
        if len(slots) < (FEW if self.single is None else MANY):
            return self._step_each(step, slots.tolist(), sizes.tolist(), boxes.T.tolist())
        self._side_by_side()
        with np.errstate(all="ignore"):
            corners = self._predict()
            frame_of = np.repeat(np.arange(len(slots)), sizes)
            box_of = np.full(self.live, -1)
            if len(frame_of):
                box, track, rest = self._match(slots, frame_of, boxes, corners)
                place = np.arange(len(frame_of)) - (np.cumsum(sizes) - sizes)[frame_of]
                self._correct(track, boxes[:, box])
                box_of[track] = place[box]
                if len(rest):
                    box_of = np.concatenate([box_of, place[rest]])
                    self._start(slots[frame_of[rest]], boxes[:, rest])
            life = self.life
            frames = self.first[life[SLOT]] + step
            shown = (life[SINCE] < 1) & ((life[STREAK] >= self.min_hits) | (frames <= self.min_hits))
            out = np.arange(len(shown)) if self.report_all else np.flatnonzero(box_of >= 0 if self.report_boxes else shown)
            rows = [life[SLOT, out], frames[out], life[ID, out], *_corners(self.motion[:, out])]
            if self.report_all:
                rows += [*life[AGE:, out], shown]
            elif self.report_boxes:
                rows += [shown[out], box_of[out]]
        alive = life[SINCE] <= self.max_age
        if not alive.all():
            self.motion, self.life = self.motion[:, alive], life[:, alive]
        if (self.life[SLOT, 1:] < self.life[SLOT, :-1]).any():
            order = np.argsort(self.life[SLOT], kind="stable")
            self.motion, self.life = self.motion[:, order], self.life[:, order]
        return rows

    def _step_each(self, step: int, slots: list[int], sizes: list[int], boxes: list[list[float]]) -> list[tuple]:
        """:meth:`step` with a tracker for each stretch."""
        if self.single is None:
            single = {slot: self.tracker(slot) for slot in dict.fromkeys(self.life[SLOT].tolist())}
            self.single, self.motion, self.life = single, self.motion[:, :0], self.life[:, :0]
        found, start = {}, 0
        for slot, size in zip(slots, sizes):
            found[slot] = boxes[start : start + size]
            start += size
        rows = []
        for slot in {**self.single, **found}:
            tracker = self.single.get(slot) or self._empty(slot)
            frame = int(self.first[slot]) + step
            rows += [(slot, frame, *row) for row in tracker.step(frame, found.get(slot, []))]
            self.next_id[slot] = tracker.next_id
            self.single[slot] = tracker
            if not tracker.tracks:
                del self.single[slot]
        return list(zip(*rows)) or [()]

    def _side_by_side(self) -> None:
        """Put the tracks of single trackers into the arrays."""
        if self.single is not None:
            single, self.single = self.single, None
            for slot in sorted(single):
                self.load(slot, single[slot])

    def _empty(self, slot: int) -> Tracker:
        return Tracker(
            self.max_age, self.min_hits, self.iou_threshold, int(self.next_id[slot]), self.report_all, self.report_boxes
        )

    def _start(self, slots: np.ndarray, boxes: np.ndarray) -> None:
        """Start a track for each box; those of a slot lie next to each other."""
        motion, life = np.zeros((14, len(slots))), np.zeros((6, len(slots)), np.int64)
        motion[: R + 1] = _centre(boxes)
        motion[[A, A_S, A_R]] = P0_POS
        motion[[C, C_S]] = P0_VEL
        life[SLOT], life[ID] = slots, self.next_id[slots] + _rank(slots)
        np.add.at(self.next_id, slots, 1)
        self.motion, self.life = np.hstack([self.motion, motion]), np.hstack([self.life, life])

    def tracker(self, slot: int) -> Tracker:
        """The live tracks of one stretch as a tracker of their own."""
        self._side_by_side()
        found = self._empty(slot)
        mine = slice(*np.searchsorted(self.life[SLOT], (slot, slot + 1)).tolist())
        for m, (_, number, age, hits, streak, since) in zip(self.motion[:, mine].T.tolist(), self.life[:, mine].T.tolist()):
            a, b, c, a_s, b_s, c_s, a_r = m[A:]
            state = {"x": m[: R + 1], "v": m[VX : VS + 1], "a": [a, a, a_s, a_r], "b": [b, b, b_s], "c": [c, c, c_s]}
            found.tracks.append(Track.from_state({"id": number, "age": age, "hits": hits, "streak": streak, "since": since, **state}))
        return found

    def load(self, slot: int, tracker: Tracker) -> None:
        """Add the live tracks of ``tracker`` to a slot greater than all that have some."""
        self._side_by_side()
        if tracker.tracks:
            self.motion = np.hstack([self.motion, np.array([[*t.x, *t.v, t.a[0], t.b[0], t.c[0], t.a[2], t.b[2], t.c[2], t.a[3]] for t in tracker.tracks]).T])
            life = [[slot, t.id, t.age, t.hits, t.streak, t.since] for t in tracker.tracks]
            self.life = np.hstack([self.life, np.array(life, np.int64).T])

    def restart_ids(self) -> None:
        """Number new tracks from 1 in every slot; live ones get -1, -2, ... in their order."""
        self._side_by_side()
        self.life[ID] = -1 - _rank(self.life[SLOT])
        self.next_id[:] = 1
