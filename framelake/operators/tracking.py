"""Batch multi-object tracking over tables of boxes.

Tracking is sequential within a sequence (camera): each frame's matching depends on the last
frame's tracks. It is still split exactly into independent pieces: a track dies after more than
``max_age`` missed frames, so after ``max_age + 1`` frames without a detection no track is alive,
and the tracker restarts from nothing except the frame number and the next track id. The plan:

1. find each sequence's detection frames and cut it into *chunks* at quiet stretches
   (a frame starts a chunk when the previous detection frame is more than ``max_age + 1`` back);
2. hash-partition boxes by (sequence, chunk) and track all chunks of a partition side by side in arrays
   with ``mapInArrow``: first the first frame of every chunk, then the second - memory stays at a few
   Arrow batches plus the live tracks and one small record per chunk, whatever the chunk length;
3. number tracks per chunk from 1, count births per chunk, and shift ids by the births of all
   earlier chunks of the sequence (a small per-chunk table).

A camera holding a third of all rows is thereby spread over as many tasks as it has quiet
stretches, and no step collects a sequence into one group.

A camera that is never quiet is cut too. A chunk of more than ``PIECE`` frames is tracked in pieces at the
same time: each piece starts from nothing ``OVERLAP`` frames early, in the hope that its live tracks
are the true ones when its own frames begin. That is so if every live track began inside the overlap, or
has been seen long enough. Where the state differs from the one that the piece before ends with, the
piece runs again from that state (:func:`_settle`), so the result is always that of one sequential run.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framelake.functions.boxes import is_finite
from framelake.operators.ordered import previous_row, running_max
from framelake.operators.side_by_side import SideBySide
from framelake.operators.tracker import Tracker, smooth
from framelake.session import materialize

FRAME_BLOCK = 1 << 16
PIECE = 1 << 16
OVERLAP = 1 << 12


def detection_boxes(mot: DataFrame) -> DataFrame:
    """Boxes the tracker sees in MOT detection rows.

    Distinct rows with finite ``x, y, w, h`` and positive size, indexed from 0 within
    (sequence, frame) by ``x, y, w, h`` and then score (nulls first), as corners. The detection file's
    other fields only order repeats of a box and may be absent.
    """
    sound = mot.where(is_finite("x", "y", "w", "h") & (F.col("w") > 0) & (F.col("h") > 0))
    clean = sound.repartition("sequence", "frame").distinct()  # one shuffle for the repeats and the order in a frame
    order = Window.partitionBy("sequence", "frame").orderBy(
        "x", "y", "w", "h", F.col("score").asc_nulls_first(), *[c for c in ("obj_id", "wx", "wy", "wz") if c in mot.columns]
    )
    return clean.select(
        "sequence",
        "frame",
        (F.row_number().over(order) - 1).cast("int").alias("det_idx"),
        "x",
        "y",
        "w",
        "h",
        "score",
        F.col("x").alias("x1"),
        F.col("y").alias("y1"),
        (F.col("x") + F.col("w")).alias("x2"),
        (F.col("y") + F.col("h")).alias("y2"),
    )


def _chunks(boxes: DataFrame, seq: str, frame: str, max_age: int) -> DataFrame:
    """One row per (sequence, detection frame) with the first frame of its chunk."""
    frames = boxes.select(seq, frame).distinct()
    block = F.floor(F.col(frame) / FRAME_BLOCK)
    with_prev = previous_row(frames, [seq], [frame], F.col(frame), block, [frame])
    starts = with_prev.withColumn(
        "_start",
        F.when(
            F.col("prev_" + frame).isNull() | (F.col(frame) - F.col("prev_" + frame) > max_age + 1), F.col(frame)
        ),
    )
    return running_max(starts, [seq], [frame], block, "_start", "chunk").select(seq, frame, "chunk")


RAW_SCHEMA = (
    "{seq} string, chunk bigint, {frame} bigint, track_id bigint, x1 double, y1 double, x2 double, y2 double, "
    "age bigint, hits bigint, hit_streak bigint, time_since_update bigint, emitted boolean, box_no bigint, "
    "births bigint, seconds double, frames bigint, began string, ended string, state string, carried array<bigint>"
)

RAW_TYPES = [
    pa.string(), *[pa.int64()] * 3, *[pa.float64()] * 4, *[pa.int64()] * 4, pa.bool_(), *[pa.int64()] * 2,
    pa.float64(), pa.int64(), *[pa.string()] * 3, pa.list_(pa.int64()),
]


def _track_side_by_side(
    seq: str, frame: str, max_age: int, min_hits: int, iou_threshold: float, report_all: bool, piece: int | None = None,
    report_boxes: bool = False,
):
    """mapInArrow body: rows arrive in the order of :func:`_by_step` within a partition.

    All chunks of a partition are tracked at the same time, step by step; a step split across Arrow batches is
    carried over. In the end every chunk has one summary row (births, tracker seconds, frames stepped). Frames
    before a chunk's first one only warm its tracker up. A row with a ``state`` gives the tracker to start from.

    With ``piece``, a chunk that lasts ``piece`` frames may go on in another: its summary has the state it
    ``began`` and ``ended`` with. Tracks alive at the start have ids -1, -2, ... in their order, and
    ``carried`` lists the ids of those alive at the end.
    """

    names = [field.split()[0] for field in RAW_SCHEMA.format(seq=seq, frame=frame).split(", ")]
    # A track's row fills the first columns; counters, or the box, only where they are reported.
    filled = [0, *range(2, 13)] if report_all else [0, *range(2, 8), 12, 13] if report_boxes else [0, *range(2, 8)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = SideBySide(max_age, min_hits, iou_threshold, report_all, report_boxes)
        slots: dict[tuple[str, int], int] = {}
        last: list[int] = []  # each slot's last step with boxes
        warm: dict[int, str | None] = {}  # slots with frames before their first one, and the state they began with
        state = {"step": None, "own": False, "seconds": 0.0}
        out: list[list[np.ndarray]] = []

        def advance(step: int, *boxes: np.ndarray) -> None:
            if step >= 0 and not state["own"]:  # from here on frames are the chunks' own
                warm.update({slot: group.tracker(slot).outlook() for slot in warm})
                group.restart_ids()
                state["own"] = True
            tic = time.perf_counter()
            rows = group.step(step, *boxes)
            state["seconds"] += time.perf_counter() - tic
            state["step"] = step
            if step >= 0 and len(rows[0]):
                out.append(rows)

        def advance_to(step: float) -> None:
            """Run the steps without boxes before ``step``; they change nothing once no track is alive."""
            while group.live and state["step"] + 1 < step:
                advance(state["step"] + 1, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((4, 0)))

        def process(rows: pa.Table) -> None:
            seqs, chunks, frames = (rows[c].to_numpy() for c in (seq, "chunk", frame))
            boxes = np.array([rows[c].to_numpy() for c in ("x1", "y1", "x2", "y2")], float)
            given = rows["state"].to_pylist() if "state" in rows.column_names else None
            steps = frames - chunks
            starts = np.flatnonzero(np.r_[True, (steps[1:] != steps[:-1]) | (chunks[1:] != chunks[:-1]) | (seqs[1:] != seqs[:-1])])
            keys = list(zip(seqs[starts].tolist(), chunks[starts].tolist()))
            new = [key for key in dict.fromkeys(keys) if key not in slots]
            slots.update(zip(new, range(len(slots), len(slots) + len(new))))
            group.add_slots([chunk for _, chunk in new])
            last.extend([-1] * len(new))
            slot = np.array([slots[key] for key in keys])
            bounds = np.append(starts, len(steps))
            changes = np.flatnonzero(np.diff(steps[starts], prepend=steps[0] - 1, append=steps[-1] + 1)).tolist()
            for low, high in zip(changes[:-1], changes[1:]):
                start, end, mine = bounds[low], bounds[high], slot[low:high]
                step = int(steps[start])
                advance_to(step)
                if step < 0:
                    warm.update(dict.fromkeys(mine.tolist()))
                if given and given[start]:
                    for number, text in zip(mine.tolist(), given[start:end]):
                        group.load(number, Tracker.from_json(text))
                    state["step"] = step
                    continue
                # Boxes of a step lie in the order of their slots, as its tracks do.
                advance(step, mine, np.diff(bounds[low : high + 1]), boxes[:, start:end])
                if step >= 0:
                    for number in mine.tolist():
                        last[number] = step

        def tracks() -> Iterator[pa.RecordBatch]:
            if out:
                values = dict(zip(filled, map(np.concatenate, zip(*out))))
                out.clear()
                slot = values.pop(0)
                columns = [
                    pa.array(values[i], kind, from_pandas=True) if i in values else pa.nulls(len(slot), kind)
                    for i, kind in enumerate(RAW_TYPES)
                ]
                columns[:2] = pa.array([name for name, _ in slots], pa.string()).take(pa.array(slot)), pa.array(group.first[slot])
                if not report_all and not report_boxes:
                    columns[12] = pa.array(np.ones(len(slot), bool))
                yield pa.RecordBatch.from_arrays(columns, names)

        def summaries() -> Iterator[pa.RecordBatch]:
            rows = []
            each = state["seconds"] / max(1, sum(last) + len(last))
            for (name, chunk), slot in slots.items():
                frames = last[slot] + 1
                if frames:
                    ended = (None, None, None)
                    if piece and frames >= piece - max_age - 1:
                        t = group.tracker(slot)
                        ended = t.outlook(), t.to_json(), [track.id for track in t.tracks]
                    births = int(group.next_id[slot]) - 1
                    rows.append((name, chunk, *(None,) * 12, births, frames * each, frames, warm.get(slot), *ended))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), RAW_TYPES)], names)

        pending, step = [], None
        for batch in batches:
            if not len(batch):
                continue
            steps = batch.column(frame).to_numpy() - batch.column("chunk").to_numpy()
            if steps[-1] != step:
                cut = int(np.searchsorted(steps, steps[-1]))
                whole = pa.Table.from_batches([*pending, batch[:cut]])
                if len(whole):
                    process(whole)
                    yield from tracks()
                pending, step, batch = [], steps[-1], batch[cut:]
            pending.append(batch)
        if pending:
            process(pa.Table.from_batches(pending))
            if report_all or piece:  # the frames in which the last tracks run out, or go on in the next piece
                advance_to(piece or np.inf)
            yield from tracks()
            yield from summaries()

    return run


def _by_step(boxes: DataFrame, seq: str, frame: str, order: str, n: int) -> DataFrame:
    """Whole chunks in ``n`` partitions, sorted by the number of frames since their chunk's first."""
    return boxes.repartition(n, seq, "chunk").sortWithinPartitions(F.col(frame) - F.col("chunk"), seq, "chunk", order)


def _cut(chunked: DataFrame, frame: str, piece: int, overlap: int) -> DataFrame:
    """Cut chunks into pieces of ``piece`` frames; the last ``overlap`` frames of each also go to the next."""
    own = F.col("chunk") + F.floor((F.col(frame) - F.col("chunk")) / piece) * piece
    following = F.when(F.col(frame) >= own + piece - overlap, own + piece)
    return chunked.withColumn("chunk", F.explode(F.array_compact(F.array(own, following))))


def _settle(shared: DataFrame, boxes: DataFrame, seq: str, frame: str, order: str, piece: int, n: int, work) -> DataFrame:
    """Run pieces again until each began with the state that the one before it ended with.

    All pieces that don't fit run at once, from the state that the piece before has now. The first of
    them is right afterwards, mostly the others too.
    """
    while True:
        ends = shared.where("ended is not null").select(seq, (F.col("chunk") + piece).alias("chunk"), F.col("ended").alias("_ended"), F.col("state").alias("_state"))
        begun = shared.where("began is not null").select(seq, "chunk", "began")
        wrong = materialize(begun.join(ends, [seq, "chunk"]).where("began <> _ended").select(seq, "chunk", F.col("_state").alias("state")))
        if wrong.isEmpty():
            return shared
        keys = wrong.select(seq, "chunk")
        again = boxes.join(keys, [seq, "chunk"], "left_semi").where(F.col(frame) >= F.col("chunk"))
        starts = wrong.withColumn(frame, F.col("chunk") - 1)
        rows = _by_step(again.unionByName(starts, allowMissingColumns=True), seq, frame, order, n)
        redone = rows.select(seq, "chunk", frame, "x1", "y1", "x2", "y2", "state").mapInArrow(work, shared.schema)
        shared = materialize(shared.join(keys, [seq, "chunk"], "left_anti").select(shared.columns).unionByName(redone))


def _carried_ids(chunks: DataFrame, seq: str) -> DataFrame:
    """``(sequence, chunk, track_id, own_id)``: whose ids the tracks have that were alive when a piece began.

    One row per piece is passed along each sequence, with the ids of its live tracks.
    """
    fields = f"{seq} string, chunk bigint, track_id bigint, own_id bigint"

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, ids = None, []
        for pdf in batches:
            out = []
            for name, chunk, first, began, carried in pdf.itertuples(index=False, name=None):
                if name != last or began is None:
                    last, ids = name, []
                out += [(name, chunk, -1 - slot, own) for slot, own in enumerate(ids)]
                ids = [ids[-1 - i] if i < 0 else first + i - 1 for i in (carried if carried is not None else [])]
            yield pd.DataFrame(out, columns=[seq, "chunk", "track_id", "own_id"])

    rows = chunks.select(seq, "chunk", "first_id", "began", "carried").repartition(seq).sortWithinPartitions(seq, "chunk")
    return rows.mapInPandas(follow, fields)


def run_tracker(
    boxes: DataFrame,
    seq: str = "sequence",
    frame: str = "frame",
    order: str = "det_idx",
    max_age: int = 1,
    min_hits: int = 3,
    iou_threshold: float = 0.3,
    report_all: bool = False,
    partitions: int | None = None,
    piece: int = PIECE,
    overlap: int = OVERLAP,
    report_boxes: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Track corner boxes per sequence; returns ``(track_rows, chunk_summary)``.

    ``track_rows``: ``seq, frame, track_id, x1, y1, x2, y2`` (plus the counters and ``emitted``
    when ``report_all``), with ids from 1 per sequence in birth order. ``chunk_summary``: one row
    per chunk with ``chunk`` (its first frame), ``births``, ``first_id``, ``seconds`` spent in the
    tracker and ``frames`` stepped. Chunks of more than ``piece`` frames are tracked in pieces, but not
    when all counters are reported, which reach back to a track's birth.

    With ``report_boxes`` there is a row for every box that started or matched a track, with ``emitted`` and
    ``box_no``, the box's position from 0 among those of its frame in ``order``.
    """
    spark = boxes.sparkSession
    # Chunks differ a lot in length; a few tasks per core keep the longest from idling the rest.
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 3 * spark.sparkContext.defaultParallelism)
    # The boxes feed two branches (chunk boundaries and the tracker input) that start at the same time; they are
    # finished first, as their lineage may include a model or a dedup shuffle.
    boxes = materialize(boxes.select(seq, frame, order, "x1", "y1", "x2", "y2"))
    chunked = boxes.join(_chunks(boxes, seq, frame, max_age), [seq, frame])
    if not report_all:
        chunked = _cut(chunked, frame, piece, overlap)
    work = _track_side_by_side(seq, frame, max_age, min_hits, iou_threshold, report_all, None if report_all else piece, report_boxes)
    raw = _by_step(chunked, seq, frame, order, n).select(seq, "chunk", frame, "x1", "y1", "x2", "y2").mapInArrow(work, RAW_SCHEMA.format(seq=seq, frame=frame))
    # The tracker output is read twice (tracks and per-chunk births); it is computed once and
    # its lineage cut, so the tracker never runs twice for one result.
    shared = materialize(raw)
    in_pieces = not report_all and not shared.where("began is not null").isEmpty()
    if in_pieces:
        shared = _settle(shared, chunked, seq, frame, order, piece, n, work)
    boxes.unpersist()
    summary = shared.where(F.col("births").isNotNull())
    before = Window.partitionBy(seq).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = summary.select(
        seq,
        "chunk",
        "births",
        (F.coalesce(F.sum("births").over(before), F.lit(0)) + 1).alias("first_id"),
        "seconds",
        "frames",
        "began",
        "carried",
    )
    extra = ["age", "hits", "hit_streak", "time_since_update", "emitted"] if report_all else ["emitted", "box_no"] if report_boxes else []
    tracks = shared.where(F.col("births").isNull()).join(chunks.select(seq, "chunk", "first_id"), [seq, "chunk"])
    track_id = F.col("track_id") + F.col("first_id") - 1
    if in_pieces:
        tracks = tracks.join(_carried_ids(chunks, seq), [seq, "chunk", "track_id"], "left")
        track_id = F.coalesce("own_id", track_id)
    chunks = chunks.drop("began", "carried")
    rows = tracks.select(
        seq,
        frame,
        track_id.alias("track_id"),
        "x1",
        "y1",
        "x2",
        "y2",
        *extra,
    )
    if report_all:
        ends = chunks.groupBy(seq).agg(F.max(F.col("chunk") + F.col("frames") - 1).alias("_end"))
        rows = rows.join(ends, seq).where(F.col(frame) <= F.col("_end")).drop("_end")
    return rows, chunks


def track_boxes(boxes: DataFrame, seq: str = "sequence", frame: str = "frame", order: str = "det_idx", **params) -> DataFrame:
    """Emitted tracks of :func:`run_tracker`: ``seq, frame, track_id, x1, y1, x2, y2``."""
    rows, _ = run_tracker(boxes, seq, frame, order, **params)
    return rows


def smooth_trajectories(tracks: DataFrame, seq: str = "sequence", frame: str = "frame") -> DataFrame:
    """Run the motion filter over every (sequence, track_id) trajectory of corner boxes.

    Trajectories are independent, so they are hash-partitioned by track and streamed through
    sorted partitions; each yields one state row per frame from its first to last observation.
    """
    n = int(tracks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        tracks.select(seq, "track_id", frame, "x1", "y1", "x2", "y2")
        .repartition(n, seq, "track_id")
        .sortWithinPartitions(seq, "track_id", frame)
    )
    out_cols = [seq, "track_id", frame, "observed", "cx", "cy", "s", "r", "vx", "vy", "vs"]
    schema = (
        f"{seq} string, track_id bigint, {frame} bigint, observed boolean, cx double, cy double, "
        "s double, r double, vx double, vy double, vs double"
    )

    def smoothed(pdf: pd.DataFrame, bounds: list[int]) -> pd.DataFrame:
        """The states of the trajectories between ``bounds``, which are cut out of whole columns."""
        seqs, ids, frames = (pdf[c].to_numpy() for c in (seq, "track_id", frame))
        boxes = pdf[["x1", "y1", "x2", "y2"]].to_numpy(dtype=float)
        rows = [
            (seqs[lo], ids[lo], *row) for lo, hi in zip(bounds[:-1], bounds[1:]) for row in smooth(frames[lo:hi], boxes[lo:hi])
        ]
        return pd.DataFrame(rows, columns=out_cols)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = None
        for pdf in batches:
            if pending is not None:
                pdf = pd.concat([pending, pdf], ignore_index=True)
            if pdf.empty:
                continue
            seqs, ids = pdf[seq].to_numpy(), pdf["track_id"].to_numpy()
            bounds = [0, *(np.flatnonzero((seqs[1:] != seqs[:-1]) | (ids[1:] != ids[:-1])) + 1).tolist()]
            if len(bounds) > 1:
                yield smoothed(pdf, bounds)
            pending = pdf.iloc[bounds[-1] :]
        if pending is not None and len(pending):
            yield smoothed(pending, [0, len(pending)])

    return ordered.mapInPandas(run, schema)
