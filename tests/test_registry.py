"""Registry jobs against SQL statements and a command-by-command simulation."""

import pytest

from support import check_sql, normalise
from framelake.plans import registry


@pytest.mark.parametrize(
    "fn, sql",
    [
        (registry.active_cameras, registry.ACTIVE_CAMERAS_SQL),
        (registry.ingestable_cameras, registry.INGESTABLE_CAMERAS_SQL),
        (registry.topic_names, registry.TOPIC_NAMES_SQL),
        (registry.subscription_list, registry.SUBSCRIPTION_LIST_SQL),
        (registry.duplicate_camera_names, registry.DUPLICATE_CAMERA_NAMES_SQL),
        (registry.add_cameras, registry.ADD_CAMERAS_SQL),
        (registry.deactivate_cameras, registry.DEACTIVATE_CAMERAS_SQL),
        (registry.activate_cameras, registry.ACTIVATE_CAMERAS_SQL),
        (registry.registry_admin, registry.REGISTRY_ADMIN_SQL),
        (registry.registry_command_outcomes, registry.REGISTRY_COMMAND_OUTCOMES_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "tiny_dir"])
def test_against_sql(spark, request, which, fn, sql):
    check_sql(spark, request.getfixturevalue(which), fn, sql)


def simulate(docs, commands):
    """Apply commands one at a time in (issued_at, cmd_id) order to a list of documents."""
    docs = [dict(d) for d in sorted(docs, key=lambda d: d["reg_id"])]
    next_id = max((d["reg_id"] for d in docs), default=0)
    outcomes = []
    for c in sorted(commands, key=lambda c: (c["issued_at"], c["cmd_id"])):
        if c["action"] == "insert":
            next_id += 1
            docs.append({"reg_id": next_id, "camera_name": c["camera_name"], "camera_path": c["camera_path"], "is_activated": True})
            outcomes.append((c["cmd_id"], c["action"], c["camera_name"], "inserted", next_id))
            continue
        want = c["action"] == "activate"
        target = next((d for d in docs if c["camera_name"] is not None and d["camera_name"] == c["camera_name"]), None)
        if target is None:
            outcomes.append((c["cmd_id"], c["action"], c["camera_name"], "not_found", None))
            continue
        changed = target["is_activated"] is None or target["is_activated"] != want
        target["is_activated"] = want
        outcomes.append((c["cmd_id"], c["action"], c["camera_name"], "changed" if changed else "unchanged", target["reg_id"]))
    final = [(d["reg_id"], d["camera_name"], d["camera_path"], d["is_activated"]) for d in docs]
    return final, outcomes


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "tiny_dir"])
def test_admin_equals_simulation(spark, request, which):
    d = request.getfixturevalue(which)
    docs = [r.asDict() for r in spark.read.parquet(f"{d}/camera_registry.parquet").collect()]
    cmds = [r.asDict() for r in spark.read.parquet(f"{d}/registry_commands.parquet").collect()]
    final, outcomes = simulate(docs, cmds)
    assert normalise(registry.registry_admin(spark, d).collect()) == normalise(final)
    assert normalise(registry.registry_command_outcomes(spark, d).collect()) == normalise(outcomes)


def test_only_first_duplicate_changes(spark):
    rows = [(1, "gate", "p", True), (2, "gate", "q", True), (3, "dock", "r", None)]
    reg_df = spark.createDataFrame(rows, "reg_id bigint, camera_name string, camera_path string, is_activated boolean")
    names = spark.createDataFrame([("gate",), ("gate",), ("nowhere",)], "camera_name string")
    from framelake.operators.registry import set_flags

    out = {r.reg_id: (r.is_activated, r.changed) for r in set_flags(reg_df, names, False).collect()}
    assert out == {1: (False, True), 2: (True, False), 3: (None, False)}


def test_publish_versions(spark, tmp_path):
    from framelake.sources.registry import publish_registry, read_current_registry

    root = str(tmp_path / "registry")
    base = spark.read.parquet(f"{__import__('support').data_root()}/sf0.001/camera_registry.parquet").select(
        "reg_id", "camera_name", "camera_path", "is_activated")
    assert publish_registry(spark, base, root) == 1
    v1 = read_current_registry(spark, root)
    assert publish_registry(spark, v1.where("reg_id > 1"), root) == 2
    assert read_current_registry(spark, root).count() == base.count() - 1


def test_admin_and_flag_jobs_publish_versions(spark, small_dir, tmp_path):
    from framelake.sources.registry import publish_registry, read_current_registry

    root = str(tmp_path / "reg")
    base = spark.read.parquet(f"{small_dir}/camera_registry.parquet").select("reg_id", "camera_name", "camera_path", "is_activated")
    publish_registry(spark, base, root)
    cmds = spark.read.parquet(f"{small_dir}/registry_commands.parquet")
    version, outcomes = registry.admin_job(spark, root, cmds)
    assert version == 2 and outcomes.count() == cmds.count()
    assert normalise(read_current_registry(spark, root).collect()) == normalise(registry.registry_admin(spark, small_dir).collect())
    names = spark.createDataFrame([("atrium_main",)], "camera_name string")
    version, changed = registry.flag_job(spark, root, names, False)
    assert version == 3
    now = {r.reg_id: r.is_activated for r in read_current_registry(spark, root).collect()}
    first = min(r.reg_id for r in base.collect() if r.camera_name == "atrium_main")
    assert now[first] is False
