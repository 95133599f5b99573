"""Properties: overlap symmetry and range, box round trips, and independence from partitioning."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from support import normalise
from framelake.operators.tracker import _centre, _corners, _iou

coord = st.floats(-500, 500, allow_nan=False)
size = st.floats(0.5, 300, allow_nan=False)


@settings(max_examples=200, deadline=None)
@given(coord, coord, size, size, coord, coord, size, size)
def test_iou_symmetric_and_bounded(x1, y1, w1, h1, x2, y2, w2, h2):
    a = (x1, y1, x1 + w1, y1 + h1)
    b = (x2, y2, x2 + w2, y2 + h2)
    ab = _iou([a], [b])[0][0]
    ba = _iou([b], [a])[0][0]
    assert math.isclose(ab, ba, rel_tol=1e-12, abs_tol=1e-12) and -1e-12 <= ab <= 1 + 1e-12


@settings(max_examples=200, deadline=None)
@given(coord, coord, size, size)
def test_centre_round_trip(x, y, w, h):
    back = _corners(*_centre(x, y, x + w, y + h))
    assert all(math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-6) for u, v in zip(back, (x, y, x + w, y + h)))


def test_tracks_do_not_depend_on_partitioning(spark, odd_dir):
    from framelake.operators.tracking import detection_boxes, track_boxes
    from framelake.sources import tables

    boxes = detection_boxes(tables.mot(spark, odd_dir))
    one = normalise(track_boxes(boxes, partitions=1).collect())
    many = normalise(track_boxes(boxes.repartition(13), partitions=29).collect())
    assert one == many
