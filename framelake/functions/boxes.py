"""Box encodings and overlap as native Column expressions.

Three encodings are in use: ``xywh`` (left, top, width, height), corners ``xyxy`` and the
motion filter's centre form ``(cx, cy, s, r)`` with area ``s = w*h`` and aspect ``r = w/h``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def is_finite(*cols) -> Column:
    """True when every value is non-null, not NaN and not infinite."""
    cond = F.lit(True)
    for c in cols:
        c = _c(c)
        cond = cond & c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    return cond


def xywh_to_xyxy(x, y, w, h) -> dict[str, Column]:
    """Corners with ``x2 = x + w`` and ``y2 = y + h`` (no plus or minus one)."""
    x, y, w, h = map(_c, (x, y, w, h))
    return {"x1": x, "y1": y, "x2": x + w, "y2": y + h}


def xywh_to_centre(x, y, w, h) -> dict[str, Column]:
    """Centre, area and aspect straight from the sides, which stay finite beside an infinite corner."""
    x, y, w, h = map(_c, (x, y, w, h))
    return {"cx": x + w / 2, "cy": y + h / 2, "s": w * h, "r": F.try_divide(w, F.nullif(h, F.lit(0.0)))}


def centre_to_wh(s, r) -> dict[str, Column]:
    """Width and height back from area and aspect: ``w = sqrt(s*r)``, ``h = s/w``."""
    s, r = _c(s), _c(r)
    sr = s * r
    w = F.when(r.isNotNull() & (sr >= 0), F.sqrt(sr))
    h = F.try_divide(s, F.nullif(w, F.lit(0.0)))
    return {"w": w, "h": h}


def iou_xyxy(ax1, ay1, ax2, ay2, bx1, by1, bx2, by2) -> Column:
    """Intersection over union with overlap sides clamped at 0; null when the union is not positive."""
    ax1, ay1, ax2, ay2, bx1, by1, bx2, by2 = map(_c, (ax1, ay1, ax2, ay2, bx1, by1, bx2, by2))
    iw = F.greatest(F.lit(0.0), F.least(ax2, bx2) - F.greatest(ax1, bx1))
    ih = F.greatest(F.lit(0.0), F.least(ay2, by2) - F.greatest(ay1, by1))
    inter = iw * ih
    union = (ax2 - ax1) * (ay2 - ay1) + (bx2 - bx1) * (by2 - by1) - inter
    return F.try_divide(inter, F.when(union > 0, union))


def iou_xywh(ax, ay, aw, ah, bx, by, bw, bh) -> Column:
    a = xywh_to_xyxy(ax, ay, aw, ah)
    b = xywh_to_xyxy(bx, by, bw, bh)
    return iou_xyxy(a["x1"], a["y1"], a["x2"], a["y2"], b["x1"], b["y1"], b["x2"], b["y2"])


def pixel_box(cx, cy, bw, bh, width, height) -> dict[str, Column]:
    """Normalised centre box to integer pixels by the original frame size, unclipped.

    Products are taken in single precision (the frame size is cast to float first), each is
    truncated, then ``x = trunc(pcx - w/2)``; any non-finite input gives nulls.
    """
    cx, cy, bw, bh = (_c(v).cast("float") for v in (cx, cy, bw, bh))
    fw = _c(width).cast("float")
    fh = _c(height).cast("float")
    ok = is_finite(cx, cy, bw, bh)

    def trunc_float(v: Column) -> Column:
        return F.when(ok, (v.cast("float")).cast("double")).cast("long")

    pcx = trunc_float(cx * fw)
    pcy = trunc_float(cy * fh)
    w = trunc_float(bw * fw)
    h = trunc_float(bh * fh)
    x = (pcx - w / F.lit(2.0)).cast("long")
    y = (pcy - h / F.lit(2.0)).cast("long")
    return {"x": x.cast("int"), "y": y.cast("int"), "w": w.cast("int"), "h": h.cast("int")}


def best_class(scores) -> dict[str, Column]:
    """Top class counted from 0 (first maximum wins), its score, and whether it is tied."""
    s = _c(scores)
    top = F.array_max(s)
    class_id = (F.array_position(s, top) - 1).cast("int")
    ties = F.size(F.filter(s, lambda v: v == top))
    return {"class_id": class_id, "score": top.cast("double"), "tied": ties > 1}
