"""Objects by class, face sightings, the gallery and frames by camera activity against plain Python."""

from collections import defaultdict

import numpy as np
import pytest
from framelake.plans import frames
from framelake.sources import tables
from support import normalise, same_value

FOLDERS = ["small_dir", "odd_dir"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def same_rows(got, want):
    got, want = normalise(got), normalise(want)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert same_value(g, w), f"{g} != {w}"


def test_frames_follow_the_commands_through_time(spark, folder):
    commands = sorted(tables.commands(spark, folder).collect(), key=lambda c: (c.issued_at, c.cmd_id))
    documents = [[r.reg_id, r.camera_name, r.is_activated] for r in tables.registry(spark, folder).collect()]
    records = {(m.topic, m.partition, m.offset): m for m in tables.messages(spark, folder).collect()}
    want, done = [], 0
    by_name = defaultdict(list)
    for document in sorted(documents, key=lambda d: d[0]):
        by_name[document[1]].append(document)
    top = max((d[0] for d in documents), default=0)
    for m in sorted(records.values(), key=lambda m: m.timestamp):
        while done < len(commands) and commands[done].issued_at <= m.timestamp:
            c = commands[done]
            done += 1
            if c.action == "insert":
                top += 1
                by_name[c.camera_name].append([top, c.camera_name, True])
            elif c.camera_name is not None and by_name[c.camera_name]:
                first = by_name[c.camera_name][0][0]
                for document in by_name[c.camera_name]:
                    if document[0] == first:
                        document[2] = c.action == "activate"
        if m.topic and any(d[2] for d in by_name[m.topic]):
            want.append((m.topic, m.partition, m.offset, m.timestamp, m.value))
    assert want
    same_rows(frames.frames_while_active(spark, folder).collect(), want)


def test_without_commands_the_registry_decides(spark, small_dir):
    none = tables.commands(spark, small_dir).where("false")
    got = frames.records_while_active(tables.messages(spark, small_dir), tables.registry(spark, small_dir), none)
    same_rows(got.select(*frames.RECORD).collect(), frames.active_frames(spark, small_dir).select(*frames.RECORD).distinct().collect())
