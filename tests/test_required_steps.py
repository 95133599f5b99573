"""Jobs leave the files, versions and rows that their users rely on."""

import os

from pyspark.sql import functions as F
from framelake.plans import  media, registry, tracking
from framelake.session import scratch_location
from framelake.sources.registry import read_registry_csv, registry_versions


def new_folders(spark, kind, run):
    """Folders of one kind that ``run`` adds below the checkpoint folder."""
    base = scratch_location(spark, "").removeprefix("file:")
    before = set(os.listdir(base))
    run()
    return [os.path.join(base, f) for f in set(os.listdir(base)) - before if f.startswith(kind)]


def test_registry_versions_are_written(spark, tiny_dir):
    (root,) = new_folders(spark, "registry", lambda: registry.activate_cameras(spark, tiny_dir).count())
    assert registry_versions(spark, root) == [1]
    (root,) = new_folders(spark, "registry", lambda: registry.registry_admin(spark, tiny_dir).count())
    assert registry_versions(spark, root) == [1, 2]
    assert spark.read.parquet(f"{root}/outcomes").count() == spark.read.parquet(f"{tiny_dir}/registry_commands.parquet").count()


def test_one_result_file_per_sequence(spark, tiny_dir):
    rows = []
    (root,) = new_folders(spark, "mot-results", lambda: rows.extend(tracking.write_mot_results(spark, tiny_dir).collect()))
    for sequence in {r.sequence for r in rows}:
        with open(f"{root}/output/{sequence}.txt") as f:
            assert f.read().splitlines() == [r.line for r in sorted(rows, key=lambda r: r.line_no) if r.sequence == sequence]


def test_one_video_per_topic(spark, tiny_dir):
    rows = []
    (root,) = new_folders(spark, "videos", lambda: rows.extend(media.topics_to_videos(spark, tiny_dir).collect()))
    assert rows and all(os.path.getsize(f"{root}/{r.path}") > 0 for r in rows)


def test_quoted_names_in_camera_lists(spark, tmp_path):
    (tmp_path / "cameras.csv").write_text('cameraName,cameraPath\n"gate ""A""",videos/a\n')
    assert read_registry_csv(spark, str(tmp_path / "cameras.csv")).first().camera_name == 'gate "A"'


def test_tracks_run_out_frame_by_frame(spark, tmp_path):
    rows = [("s", f, -1, 10.0, 10.0, 20.0, 20.0, 0.9, -1.0, -1.0, -1.0) for f in (1, 2, 3, 4, 12)]
    schema = "sequence string, frame long, obj_id long, x double, y double, w double, h double, score double, wx double, wy double, wz double"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "mot_detections.parquet"))
    frames = sorted((r.frame, r.track_id) for r in tracking.track_counters(spark, str(tmp_path)).collect())
    assert frames[:5] == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 1)] and frames[-1] == (12, 2)
    births = sorted(tuple(r) for r in tracking.number_tracks(spark, str(tmp_path)).collect())
    assert births == [("s", 1, 1), ("s", 12, 2)]


def test_result_lines_are_computed_once(spark, tiny_dir):
    lines = tracking.write_mot_results(spark, tiny_dir)
    assert "Window" not in lines._jdf.queryExecution().optimizedPlan().toString()
