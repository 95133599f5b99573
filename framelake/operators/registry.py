"""Camera registry: which cameras are ingested and processed, and the admin changes to it.

The registry is a table of documents ``(reg_id, camera_name, camera_path, is_activated)``.
Names are matched exactly (case and white space matter); several documents may share a name,
and activate/deactivate touch only the one with the lowest ``reg_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelake.operators.ordered import number_rows, previous_row
from framelake.session import materialize

REGISTRY_COLUMNS = ["reg_id", "camera_name", "camera_path", "is_activated"]

DAY_MICROS = 86_400_000_000
BEGINNING, END = -(1 << 63), (1 << 63) - 1


def _named(c: str = "camera_name") -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def active_cameras(registry: DataFrame) -> DataFrame:
    """Documents whose cameras are processed: flag exactly true and a non-empty name (untrimmed)."""
    return registry.where(F.col("is_activated").eqNullSafe(True) & _named())


def ingestable_cameras(registry: DataFrame) -> DataFrame:
    """Documents the producer ingests: non-empty name and path; the flag plays no part."""
    return registry.where(_named() & _named("camera_path"))


def duplicate_names(registry: DataFrame) -> DataFrame:
    """Names held by two or more documents, with the document that updates would touch."""
    return (
        registry.where(F.col("camera_name").isNotNull())
        .groupBy("camera_name")
        .agg(
            F.count(F.lit(1)).alias("n_docs"),
            F.count_if(F.col("is_activated").eqNullSafe(True)).alias("n_active"),
            F.min("reg_id").alias("first_reg_id"),
            F.array_sort(F.collect_list("reg_id")).alias("reg_ids"),
        )
        .where(F.col("n_docs") >= 2)
    )


def _apply_key() -> Column:
    return F.struct("issued_at", "cmd_id")


def _day_block() -> Column:
    return F.floor(F.unix_micros("issued_at") / F.lit(DAY_MICROS))


def numbered_inserts(registry: DataFrame, commands: DataFrame) -> DataFrame:
    """Insert commands in apply order (issued_at, cmd_id) with the reg_id each one creates.

    ``reg_id`` is the registry's largest id plus the insert's position from 1; positions are
    numbered block by block (one block per day of issue) so no task sorts all inserts.
    """
    inserts = commands.where(F.col("action") == "insert")
    numbered = number_rows(inserts, [], ["issued_at", "cmd_id"], _day_block(), "_pos")
    base = registry.agg(F.coalesce(F.max("reg_id"), F.lit(0)).alias("m")).scalar()
    return numbered.withColumn("new_reg_id", (base + F.col("_pos")).cast("bigint")).drop("_pos")


def add_cameras(registry: DataFrame, commands: DataFrame) -> DataFrame:
    """Append one active document per insert command; names already present are appended again."""
    new = numbered_inserts(registry, commands).select(
        F.col("new_reg_id").alias("reg_id"), "camera_name", "camera_path", F.lit(True).alias("is_activated")
    )
    return registry.select(*REGISTRY_COLUMNS).unionByName(new)


def set_flags(registry: DataFrame, names: DataFrame, flag: bool) -> DataFrame:
    """Set ``is_activated`` to ``flag`` on the lowest-reg_id document of each requested name.

    ``names`` has a ``camera_name`` column; repeats and order do not matter, unknown names change
    nothing, and no document is ever inserted. Adds ``changed``: the target's flag was different
    before (a null flag counts as different).
    """
    wanted = names.where(F.col("camera_name").isNotNull()).select("camera_name").distinct()
    firsts = registry.where(F.col("camera_name").isNotNull()).groupBy("camera_name").agg(F.min("reg_id").alias("reg_id"))
    targets = firsts.join(wanted, "camera_name", "left_semi").select("reg_id", F.lit(True).alias("_target"))
    hit = F.col("_target").eqNullSafe(True)
    before = F.col("is_activated")
    return registry.join(targets, "reg_id", "left").select(
        "reg_id",
        "camera_name",
        "camera_path",
        F.when(hit, F.lit(flag)).otherwise(before).alias("is_activated"),
        (hit & ~before.eqNullSafe(flag)).alias("changed"),
    )


def requested_names(commands: DataFrame, action: str) -> DataFrame:
    return commands.where(F.col("action") == action).select("camera_name")


def command_outcomes(registry: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply admin commands one at a time in issue order (issued_at, then cmd_id).

    Returns ``(final_registry, outcomes)``. The sequential semantics reduce to joins and
    windows: inserts only add ids above every existing one, so the document a command on name
    N touches is the lowest original document named N, or else the first insert of N, provided
    that insert comes earlier in apply order. Each target's flag before a command is the flag
    requested by the previous command on the same target, or its initial flag.
    """
    cmds = commands.select("cmd_id", "issued_at", "action", "camera_name", "camera_path")
    inserts = numbered_inserts(registry, cmds)
    orig_first = (
        registry.where(F.col("camera_name").isNotNull())
        .groupBy("camera_name")
        .agg(F.min_by(F.struct("reg_id", "is_activated"), "reg_id").alias("_orig"))
    )
    first_insert = inserts.groupBy("camera_name").agg(
        F.min_by(F.struct(F.col("new_reg_id").alias("reg_id"), _apply_key().alias("key")), _apply_key()).alias("_ins")
    )
    flags = cmds.where(F.col("action").isin("activate", "deactivate"))
    located = flags.join(orig_first, "camera_name", "left").join(first_insert, "camera_name", "left")
    target = F.coalesce(
        F.col("_orig.reg_id"),
        F.when(F.col("_ins.key") < _apply_key(), F.col("_ins.reg_id")),
    )
    initial = F.when(F.col("_orig").isNotNull(), F.col("_orig.is_activated")).otherwise(F.lit(True))
    targeted = located.select(
        "cmd_id",
        "issued_at",
        "action",
        "camera_name",
        target.alias("target_reg_id"),
        initial.alias("_initial"),
        (F.col("action") == "activate").alias("_wanted"),
    )
    hits = targeted.where(F.col("target_reg_id").isNotNull())
    with_prev = previous_row(
        hits, ["target_reg_id"], ["issued_at", "cmd_id"], _apply_key(), _day_block(), ["_wanted"]
    )
    before = F.when(F.col("prev__wanted").isNotNull(), F.col("prev__wanted")).otherwise(F.col("_initial"))
    flag_outcomes = with_prev.select(
        "cmd_id",
        "action",
        "camera_name",
        F.when(before.eqNullSafe(F.col("_wanted")), F.lit("unchanged")).otherwise(F.lit("changed")).alias("outcome"),
        "target_reg_id",
    )
    missing = targeted.where(F.col("target_reg_id").isNull()).select(
        "cmd_id", "action", "camera_name", F.lit("not_found").alias("outcome"), F.col("target_reg_id").cast("bigint")
    )
    inserted = inserts.select(
        "cmd_id", "action", "camera_name", F.lit("inserted").alias("outcome"), F.col("new_reg_id").alias("target_reg_id")
    )
    others = cmds.where(~F.col("action").isin("insert", "activate", "deactivate") | F.col("action").isNull()).select(
        "cmd_id", "action", "camera_name", F.lit("ignored").alias("outcome"), F.lit(None).cast("bigint").alias("target_reg_id")
    )
    outcomes = flag_outcomes.unionByName(missing).unionByName(inserted).unionByName(others)

    last_flag = hits.groupBy("target_reg_id").agg(F.max_by("_wanted", _apply_key()).alias("_final"))
    docs = registry.select(*REGISTRY_COLUMNS).unionByName(
        inserts.select(
            F.col("new_reg_id").alias("reg_id"), "camera_name", "camera_path", F.lit(True).alias("is_activated")
        )
    )
    final = docs.join(last_flag, docs["reg_id"] == last_flag["target_reg_id"], "left").select(
        "reg_id",
        "camera_name",
        "camera_path",
        F.when(F.col("target_reg_id").isNotNull(), F.col("_final")).otherwise(F.col("is_activated")).alias("is_activated"),
    )
    return final, outcomes


def activity_changes(registry: DataFrame, commands: DataFrame) -> DataFrame:
    """``camera_name, at, cmd_id, active``: from when on each camera is active or not, as commands are applied.

    ``at`` counts microseconds since 1970; what holds before all commands has the least bigint. Commands only
    ever switch a camera's lowest document, so from the first time another one is active, the camera stays so.
    """
    _, outcomes = command_outcomes(registry, commands)
    issued = commands.select("cmd_id", F.unix_micros("issued_at").alias("at")).distinct()
    applied = outcomes.where("target_reg_id is not null").withColumnRenamed("target_reg_id", "reg_id").join(issued, "cmd_id")
    applied = applied.select("camera_name", "reg_id", "at", "cmd_id", (F.col("action") != "deactivate").alias("active"))
    given = registry.select(
        "camera_name", "reg_id", F.lit(BEGINNING).alias("at"), F.lit(-1).cast("bigint").alias("cmd_id"),
        F.col("is_activated").eqNullSafe(True).alias("active"),
    )
    changes = materialize(given.unionByName(applied).where(_named()))
    lowest = changes.groupBy("camera_name").agg(F.min("reg_id").alias("lowest"))
    changes = changes.join(lowest, "camera_name")
    lasting = changes.where("active and reg_id > lowest").groupBy("camera_name").agg(F.min("at").alias("at"))
    lasting = lasting.select("camera_name", "at", F.lit(END).alias("cmd_id"), F.lit(True).alias("active"))
    since = lasting.select("camera_name", F.col("at").alias("since"))
    switched = changes.where("reg_id = lowest").join(since, "camera_name", "left").where("since is null or at <= since")
    return switched.select("camera_name", "at", "cmd_id", "active").unionByName(lasting)


def subscription_topics(registry: DataFrame, prefixes: list[str]) -> DataFrame:
    """Comma-joined topic list per prefix over active documents in reg_id order (one row per prefix)."""
    spark = registry.sparkSession
    active = active_cameras(registry).select("reg_id", "camera_name")
    per_prefix = active.select(
        "reg_id", "camera_name", F.explode(F.array(*[F.lit(p) for p in prefixes])).alias("prefix")
    )
    joined = per_prefix.groupBy("prefix").agg(
        F.array_sort(F.collect_list(F.struct("reg_id", F.concat("prefix", "camera_name").alias("t")))).alias("_l")
    )
    all_prefixes = spark.createDataFrame([(p,) for p in prefixes], "prefix string")
    return all_prefixes.join(joined, "prefix", "left").select(
        "prefix",
        F.coalesce(F.array_join(F.transform("_l", lambda e: e["t"]), ","), F.lit("")).alias("topics"),
        F.coalesce(F.size("_l"), F.lit(0)).cast("int").alias("n_topics"),
    )


def topic_rows(registry: DataFrame, prefixes: list[str]) -> DataFrame:
    """Topic names per named document and prefix, with whether the broker accepts them."""
    t = F.concat("prefix", "camera_name")
    return (
        registry.where(_named())
        .select("reg_id", "camera_name", F.explode(F.array(*[F.lit(p) for p in prefixes])).alias("prefix"))
        .select("reg_id", "prefix", t.alias("topic"))
        .withColumn("valid", F.col("topic").rlike(r"\A[A-Za-z0-9._-]{1,249}\z"))
    )
