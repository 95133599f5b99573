"""Registry jobs over a data folder: listings, subscriptions and admin changes.

Each job is a function of ``(spark, data_dir)`` returning a DataFrame. Where a job's result can
be stated in SQL, the statement sits next to it (``*_SQL``) and the tests compare the two on
DuckDB over the same Parquet tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from framelake.operators import registry as reg
from framelake.session import scratch_location
from framelake.sources import tables
from framelake.sources.registry import publish_registry, read_current_registry

ACTIVE_CAMERAS_SQL = """
SELECT reg_id, camera_name, camera_path FROM camera_registry
WHERE is_activated AND camera_name IS NOT NULL AND camera_name <> ''
"""


def active_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.active_cameras(tables.registry(spark, data_dir)).select("reg_id", "camera_name", "camera_path")


INGESTABLE_CAMERAS_SQL = """
SELECT reg_id, camera_name, camera_path, is_activated FROM camera_registry
WHERE camera_name IS NOT NULL AND camera_name <> '' AND camera_path IS NOT NULL AND camera_path <> ''
"""


def ingestable_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.ingestable_cameras(tables.registry(spark, data_dir)).select(*reg.REGISTRY_COLUMNS)


TOPIC_NAMES_SQL = """
SELECT reg_id, p.prefix, p.prefix || camera_name AS topic,
       regexp_full_match(p.prefix || camera_name, '[A-Za-z0-9._-]{1,249}') AS valid
FROM camera_registry, (VALUES (''), ('camera_'), ('output_')) p(prefix)
WHERE camera_name IS NOT NULL AND camera_name <> ''
"""


def topic_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.topic_rows(tables.registry(spark, data_dir), ["", "camera_", "output_"])


SUBSCRIPTION_LIST_SQL = """
SELECT p.prefix,
       coalesce(string_agg(p.prefix || a.camera_name, ',' ORDER BY a.reg_id), '') AS topics,
       CAST(count(a.reg_id) AS INTEGER) AS n_topics
FROM (VALUES (''), ('camera_')) p(prefix)
LEFT JOIN (SELECT reg_id, camera_name FROM camera_registry
           WHERE is_activated AND camera_name IS NOT NULL AND camera_name <> '') a ON true
GROUP BY p.prefix
"""


def subscription_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.subscription_topics(tables.registry(spark, data_dir), ["", "camera_"])


DUPLICATE_CAMERA_NAMES_SQL = """
SELECT camera_name, count(*) AS n_docs, count(*) FILTER (WHERE is_activated) AS n_active,
       min(reg_id) AS first_reg_id, list_sort(list(reg_id)) AS reg_ids
FROM camera_registry WHERE camera_name IS NOT NULL
GROUP BY camera_name HAVING count(*) >= 2
"""


def duplicate_camera_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.duplicate_names(tables.registry(spark, data_dir))


ADD_CAMERAS_SQL = """
SELECT reg_id, camera_name, camera_path, is_activated FROM camera_registry
UNION ALL
SELECT (SELECT coalesce(max(reg_id), 0) FROM camera_registry)
         + row_number() OVER (ORDER BY issued_at, cmd_id) AS reg_id,
       camera_name, camera_path, true AS is_activated
FROM registry_commands WHERE action = 'insert'
"""


def add_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.add_cameras(tables.registry(spark, data_dir), tables.commands(spark, data_dir))


def _set_flags_sql(action: str, flag: str) -> str:
    return f"""
WITH wanted AS (SELECT DISTINCT camera_name FROM registry_commands
                WHERE action = '{action}' AND camera_name IS NOT NULL),
targets AS (SELECT min(reg_id) AS reg_id FROM camera_registry r
            WHERE camera_name IN (SELECT camera_name FROM wanted) GROUP BY camera_name)
SELECT r.reg_id, r.camera_name,
       CASE WHEN t.reg_id IS NOT NULL THEN {flag} ELSE r.is_activated END AS is_activated,
       t.reg_id IS NOT NULL AND r.is_activated IS DISTINCT FROM {flag} AS changed
FROM camera_registry r LEFT JOIN targets t ON r.reg_id = t.reg_id
"""


DEACTIVATE_CAMERAS_SQL = _set_flags_sql("deactivate", "false")
ACTIVATE_CAMERAS_SQL = _set_flags_sql("activate", "true")


def _change_flags(spark: SparkSession, data_dir: str, action: str, active: bool) -> DataFrame:
    """Set the flag of the requested cameras, publish the registry as a new version, and report each document."""
    names = reg.requested_names(tables.commands(spark, data_dir), action)
    updated = reg.set_flags(tables.registry(spark, data_dir), names, active)
    publish_registry(spark, updated.drop("changed"), scratch_location(spark, f"registry-{uuid.uuid4().hex}"))
    return updated.select("reg_id", "camera_name", "is_activated", "changed")


def deactivate_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    return _change_flags(spark, data_dir, "deactivate", False)


def activate_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    return _change_flags(spark, data_dir, "activate", True)


# Commands applied one at a time in (issued_at, cmd_id) order, stated with windows: the document a
# command touches is the lowest original document of its name, else the first insert of the name
# if that insert came earlier; its flag before the command is the previous command's request.
_ADMIN_CTE = """
WITH ins AS (
  SELECT c.*, (SELECT coalesce(max(reg_id), 0) FROM camera_registry)
              + row_number() OVER (ORDER BY issued_at, cmd_id) AS new_id
  FROM registry_commands c WHERE action = 'insert'),
first_doc AS (
  SELECT r.camera_name, r.reg_id, r.is_activated AS flag FROM camera_registry r
  JOIN (SELECT camera_name, min(reg_id) AS rid FROM camera_registry WHERE camera_name IS NOT NULL
        GROUP BY camera_name) m ON r.reg_id = m.rid),
first_ins AS (
  SELECT camera_name, new_id, issued_at, cmd_id FROM ins WHERE camera_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY camera_name ORDER BY issued_at, cmd_id) = 1),
flags AS (
  SELECT c.cmd_id, c.issued_at, c.action, c.camera_name, c.action = 'activate' AS wanted,
         coalesce(o.reg_id, CASE WHEN f.issued_at < c.issued_at
                                   OR (f.issued_at = c.issued_at AND f.cmd_id < c.cmd_id) THEN f.new_id END) AS target,
         CASE WHEN o.reg_id IS NOT NULL THEN o.flag ELSE true END AS initial
  FROM registry_commands c
  LEFT JOIN first_doc o ON o.camera_name = c.camera_name
  LEFT JOIN first_ins f ON f.camera_name = c.camera_name
  WHERE c.action IN ('activate', 'deactivate')),
hits AS (
  SELECT *, lag(wanted) OVER (PARTITION BY target ORDER BY issued_at, cmd_id) AS prev
  FROM flags WHERE target IS NOT NULL)
"""

REGISTRY_ADMIN_SQL = _ADMIN_CTE + """,
docs AS (SELECT reg_id, camera_name, camera_path, is_activated FROM camera_registry
         UNION ALL SELECT new_id, camera_name, camera_path, true FROM ins),
last AS (SELECT target, wanted FROM hits
         QUALIFY row_number() OVER (PARTITION BY target ORDER BY issued_at DESC, cmd_id DESC) = 1)
SELECT d.reg_id, d.camera_name, d.camera_path,
       CASE WHEN l.target IS NOT NULL THEN l.wanted ELSE d.is_activated END AS is_activated
FROM docs d LEFT JOIN last l ON l.target = d.reg_id
"""

REGISTRY_COMMAND_OUTCOMES_SQL = _ADMIN_CTE + """
SELECT cmd_id, action, camera_name,
       CASE WHEN coalesce(prev, initial) IS NOT DISTINCT FROM wanted THEN 'unchanged' ELSE 'changed' END AS outcome,
       target AS target_reg_id
FROM hits
UNION ALL SELECT cmd_id, action, camera_name, 'not_found', CAST(NULL AS BIGINT) FROM flags WHERE target IS NULL
UNION ALL SELECT cmd_id, action, camera_name, 'inserted', new_id FROM ins
UNION ALL SELECT cmd_id, action, camera_name, 'ignored', CAST(NULL AS BIGINT) FROM registry_commands
          WHERE action IS NULL OR action NOT IN ('insert', 'activate', 'deactivate')
"""


def registry_admin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the registry after all commands as a new version, record the outcomes, and return that version."""
    root = scratch_location(spark, f"registry-{uuid.uuid4().hex}")
    publish_registry(spark, tables.registry(spark, data_dir), root)
    version, outcomes = admin_job(spark, root, tables.commands(spark, data_dir))
    outcomes.write.parquet(f"{root}/outcomes/v={version}")
    return read_current_registry(spark, root)


def registry_command_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    _, outcomes = reg.command_outcomes(tables.registry(spark, data_dir), tables.commands(spark, data_dir))
    return outcomes


def admin_job(spark: SparkSession, registry_root: str, commands: DataFrame) -> tuple[int, DataFrame]:
    """Apply logged admin commands to the current registry version and publish the result.

    The version being read is never overwritten: the result becomes the next version, and the
    per-command outcomes (what each command changed) are returned with its number.
    """
    current = read_current_registry(spark, registry_root)
    final, outcomes = reg.command_outcomes(current, commands)
    return publish_registry(spark, final, registry_root), outcomes


def flag_job(spark: SparkSession, registry_root: str, names: DataFrame, active: bool) -> tuple[int, DataFrame]:
    """Activate or deactivate the first document of each name and publish the new version."""
    current = read_current_registry(spark, registry_root)
    updated = reg.set_flags(current, names, active)
    version = publish_registry(spark, updated.drop("changed"), registry_root)
    return version, updated.where("changed").select("reg_id", "camera_name")
