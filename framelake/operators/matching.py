"""Matching detections to predicted track boxes within a frame.

All pairing is keyed by (sequence, frame), so the work spreads over frames however skewed the
cameras are. Pair scoring and the unambiguous shortcut are native joins and windows; the
maximum-total assignment runs on frames packed into one row each, many frames per Arrow batch, with the
same routines the tracker uses: most frames are settled together, the others by a solver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framelake.functions.boxes import iou_xyxy
from framelake.operators.side_by_side import best_pairs, match_frames, overlaps
from framelake.operators.tracker import associate, iou_matrix, max_weight_matching

BOX = ["x1", "y1", "x2", "y2"]


def iou_pairs(dets: DataFrame, trks: DataFrame, keys: list[str]) -> DataFrame:
    """Every detection against every predicted box of the same frame, overlapping or not.

    ``dets`` has ``det_idx`` and ``trks`` has ``trk_idx``, both with corner columns.
    """
    d = dets.select(*keys, "det_idx", *[F.col(c).alias("d_" + c) for c in BOX])
    t = trks.select(*keys, "trk_idx", *[F.col(c).alias("t_" + c) for c in BOX])
    return d.join(t, keys).select(
        *keys,
        "det_idx",
        "trk_idx",
        iou_xyxy(*[F.col("d_" + c) for c in BOX], *[F.col("t_" + c) for c in BOX]).alias("iou"),
    )


def unambiguous(pairs: DataFrame, keys: list[str], threshold: float = 0.3) -> DataFrame:
    """Strong pairs (IoU strictly above the threshold) of frames where no box is in two of them."""
    strong = pairs.where(F.col("iou") > threshold)
    per_det = Window.partitionBy(*keys, "det_idx")
    per_trk = Window.partitionBy(*keys, "trk_idx")
    counted = strong.withColumn(
        "_dup", F.greatest(F.count(F.lit(1)).over(per_det), F.count(F.lit(1)).over(per_trk))
    )
    frame = Window.partitionBy(*keys)
    flagged = counted.withColumn("_worst", F.max("_dup").over(frame))
    return flagged.where(F.col("_worst") == 1).drop("_dup", "_worst")


def pack_frames(dets: DataFrame, trks: DataFrame, keys: list[str]) -> DataFrame:
    """One row per frame with its detections and predicted boxes as ordered arrays.

    A full outer join keeps frames with only one side; the missing side is an empty array.
    """
    d = dets.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("det_idx", *BOX))).alias("dets"))
    t = trks.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("trk_idx", *BOX))).alias("trks"))
    empty_d = F.array().cast("array<struct<det_idx:int,x1:double,y1:double,x2:double,y2:double>>")
    empty_t = F.array().cast("array<struct<trk_idx:int,x1:double,y1:double,x2:double,y2:double>>")
    return d.join(t, keys, "full").select(
        *keys, F.coalesce("dets", empty_d).alias("dets"), F.coalesce("trks", empty_t).alias("trks")
    )


MATCH_SCHEMA = (
    "kind string, det_idx int, trk_idx int, iou double, reason string, n_dets int, n_trks int, total_iou double"
)


def _boxes(packed: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Boxes per frame, and the index and corners of every box."""
    index, *corners = (c.to_numpy(zero_copy_only=False) for c in packed.flatten().flatten())
    return packed.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64), index, np.array(corners, float)


def match_packed(packed: DataFrame, keys: list[str], threshold: float = 0.3, with_optimal: bool = True) -> DataFrame:
    """Run association on every packed frame; one output row per outcome.

    ``kind`` is ``match`` (accepted pair), ``unmatched_det`` (with ``reason`` 'unassigned' or
    'rejected'), ``unmatched_trk``, or ``optimal`` (one per frame with both sides: ``n_dets``,
    ``n_trks`` and the largest total IoU over one-to-one matchings of size min(n, m)), which is
    only computed when ``with_optimal`` is set.
    """
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in packed.schema.fields if f.name in keys)
    schema = f"{key_schema}, {MATCH_SCHEMA}"

    columns = [field.rsplit(" ", 1) for field in MATCH_SCHEMA.split(", ")]
    types = {"string": pa.string(), "int": pa.int32(), "double": pa.float64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, d_idx, d_box = _boxes(batch.column("dets"))
            m, t_idx, t_box = _boxes(batch.column("trks"))
            d_low, t_low = np.cumsum(n) - n, np.cumsum(m) - m
            frame_of, frame_of_trk = np.repeat(np.arange(len(n)), n), np.repeat(np.arange(len(m)), m)

            def rows(kind: str, frames: np.ndarray, **values) -> pa.RecordBatch:
                values["kind"] = pa.repeat(kind, len(frames))
                made = [pa.array(values[c], types[t]) if c in values else pa.nulls(len(frames), types[t]) for c, t in columns]
                return pa.RecordBatch.from_arrays([*batch.select(keys).take(pa.array(frames)).columns, *made], [*keys, *[c for c, _ in columns]])

            with np.errstate(all="ignore"):
                det, trk, iou = overlaps(frame_of, d_box, t_low, m, t_box)
                matched, clear, unsettled = match_frames(frame_of, det, trk, iou, m, threshold)
                best, unsure = best_pairs(frame_of[det], det, trk, iou, len(n))
            scores = lambda f: iou_matrix(d_box[:, d_low[f] : d_low[f] + n[f]].T, t_box[:, t_low[f] : t_low[f] + m[f]].T)
            if with_optimal:
                total = np.bincount(frame_of[det[best]], iou[best], len(n))
                for f in np.flatnonzero(unsure).tolist():
                    weight = scores(f)
                    total[f] = sum(weight[i, j] for i, j in max_weight_matching(weight))
                both = np.flatnonzero((n > 0) & (m > 0))
                yield rows("optimal", both, n_dets=n[both], n_trks=m[both], total_iou=total[both])
            det, trk, iou = det[matched], trk[matched], iou[matched]
            # A matching of all boxes leaves none without a partner, only with one that is too far off.
            rejected = (~clear & (n <= m))[frame_of]
            for f in np.flatnonzero(unsettled).tolist():
                weight = scores(f)
                pairs, _, _, off = associate(weight, threshold)
                pairs = np.array(pairs, np.int64).reshape(-1, 2)
                det, trk = np.append(det, d_low[f] + pairs[:, 0]), np.append(trk, t_low[f] + pairs[:, 1])
                iou = np.append(iou, weight[pairs[:, 0], pairs[:, 1]])
                rejected[d_low[f] + np.array(off, np.int64)] = True
            yield rows("match", frame_of[det], det_idx=d_idx[det], trk_idx=t_idx[trk], iou=iou)
            alone, left = np.delete(np.arange(len(d_idx)), det), np.delete(np.arange(len(t_idx)), trk)
            yield rows("unmatched_det", frame_of[alone], det_idx=d_idx[alone], reason=np.where(rejected[alone], "rejected", "unassigned"))
            yield rows("unmatched_trk", frame_of_trk[left], trk_idx=t_idx[left])

    return packed.mapInArrow(run, schema)
