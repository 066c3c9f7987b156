"""The audit functions for SQL users: who could reach what at an instant, and what changed between two.

``register_audit_functions`` gives a session three table functions to use in FROM, also laterally with
arguments from other tables::

    SELECT * FROM get_identity_access_snapshot('someone@corp.example', TIMESTAMP_NTZ '2024-03-15 23:59:59')
    SELECT * FROM get_account_access_snapshot('github', 'someone', TIMESTAMP_NTZ '2024-03-15 23:59:59')
    SELECT * FROM compare_access_between_dates(DATE '2024-01-01', TIMESTAMP_NTZ '2024-06-29 23:59:59')

They return the rows of ``access.identity_access_snapshot``, ``access.account_access_snapshot`` and
``access.compare_access``. A null email, source or username selects all.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from grantlens.functions.temporal import as_instant
from grantlens.operators.catalog import entitlement_list, map_applications
from grantlens.operators.hierarchy import org_unit_paths
from grantlens.session import checkpoint_dir
from grantlens.sources.warehouse import Warehouse

_IN_FORCE = "valid_from <= at_instant AND (valid_to IS NULL OR at_instant < valid_to)"

_GRANTS = f"""(
    SELECT account_id, entitlement_source, entitlement_id, min(valid_from) AS access_granted_date
    FROM audit_grant_history WHERE {_IN_FORCE}
    GROUP BY account_id, entitlement_source, entitlement_id)"""

_ACCOUNTS = f"""(
    SELECT account_id, v.* FROM (
      SELECT account_id, max_by(struct(source, username, status, identity_id AS owner_id), valid_from) AS v
      FROM audit_account_history WHERE {_IN_FORCE} GROUP BY account_id))"""

_PEOPLE = f"""(
    SELECT identity_id, v.* FROM (
      SELECT identity_id, max_by(struct(display_name, email, employment_status, department, org_unit_id),
                                 valid_from) AS v
      FROM audit_identity_history WHERE {_IN_FORCE} GROUP BY identity_id))"""

IDENTITY_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION get_identity_access_snapshot(
  identity_email STRING, at_instant TIMESTAMP_NTZ)
RETURNS TABLE (
  identity_id STRING, display_name STRING, email STRING, employment_status STRING, department STRING,
  org_unit_id STRING, org_unit_name STRING, org_unit_path STRING, org_unit_type STRING, app_name STRING,
  entitlement_id STRING, entitlement_source STRING, entitlement_name STRING, entitlement_type STRING,
  via_account STRING, via_source STRING, access_granted_date TIMESTAMP_NTZ)
RETURN
  SELECT h.identity_id, h.display_name, h.email, h.employment_status, h.department, h.org_unit_id,
         o.org_unit_name, o.org_unit_path, o.org_unit_type, c.app_name, h.entitlement_id,
         h.entitlement_source, c.entitlement_name, c.entitlement_type, h.via_account, h.via_source,
         h.access_granted_date
  FROM (
    SELECT p.identity_id, any_value(p.display_name) AS display_name, any_value(p.email) AS email,
           any_value(p.employment_status) AS employment_status, any_value(p.department) AS department,
           any_value(p.org_unit_id) AS org_unit_id, a.source AS via_source, a.username AS via_account, g.entitlement_source, g.entitlement_id,
           min(g.access_granted_date) AS access_granted_date
    FROM {_PEOPLE} p
    JOIN {_ACCOUNTS} a ON a.owner_id = p.identity_id
    JOIN {_GRANTS} g ON g.account_id = a.account_id
    WHERE identity_email IS NULL OR p.email = identity_email
    GROUP BY p.identity_id, a.source, a.username, g.entitlement_source, g.entitlement_id) h
  LEFT JOIN audit_catalog c
    ON c.source = h.entitlement_source AND c.entitlement_id = h.entitlement_id
  LEFT JOIN audit_org_units o ON o.org_unit_id = h.org_unit_id"""

ACCOUNT_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION get_account_access_snapshot(
  account_source STRING, account_username STRING, at_instant TIMESTAMP_NTZ)
RETURNS TABLE (
  account_id STRING, username STRING, source STRING, account_status STRING, identity_id STRING,
  display_name STRING, email STRING, app_name STRING, app_mapping_source STRING, entitlement_id STRING,
  entitlement_name STRING, entitlement_type STRING, entitlement_source STRING,
  access_granted_date TIMESTAMP_NTZ)
RETURN
  SELECT a.account_id, a.username, a.source, a.status, p.identity_id, p.display_name, p.email,
         c.app_name, c.app_mapping_source, g.entitlement_id, c.entitlement_name, c.entitlement_type,
         g.entitlement_source, g.access_granted_date
  FROM {_ACCOUNTS} a
  JOIN {_GRANTS} g ON g.account_id = a.account_id
  LEFT JOIN {_PEOPLE} p ON p.identity_id = a.owner_id
  LEFT JOIN audit_catalog c
    ON c.source = g.entitlement_source AND c.entitlement_id = g.entitlement_id
  WHERE (account_source IS NULL OR a.source = account_source)
    AND (account_username IS NULL OR a.username = account_username)"""

COMPARE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION compare_access_between_dates(
  start_instant TIMESTAMP_NTZ, end_instant TIMESTAMP_NTZ)
RETURNS TABLE (
  identity_id STRING, display_name STRING, email STRING, app_name STRING, entitlement_id STRING,
  entitlement_name STRING, entitlement_type STRING, via_source STRING, change_type STRING)
RETURN
  SELECT identity_id, any_value(display_name), any_value(email), any_value(app_name), entitlement_id,
         any_value(entitlement_name), any_value(entitlement_type), entitlement_source,
         if(max(side) = 1, 'ADDED', 'REMOVED')
  FROM (SELECT *, 0 AS side FROM get_identity_access_snapshot(NULL, start_instant)
        UNION ALL SELECT *, 1 AS side FROM get_identity_access_snapshot(NULL, end_instant))
  GROUP BY identity_id, entitlement_source, entitlement_id
  HAVING min(side) = max(side)"""

CHANGES = """
SELECT identity_id, via_source AS entitlement_source, entitlement_id, change_type
FROM compare_access_between_dates({start}, {end})"""

CHANGED_ACCESS = """
WITH changed AS (SELECT DISTINCT identity_id FROM audit_changes)
SELECT s.identity_id, s.via_source, s.via_account, s.entitlement_source, s.entitlement_id,
       s.entitlement_name, s.app_name, coalesce(c.change_type, 'UNCHANGED') AS change_type,
       s.access_granted_date
FROM get_identity_access_snapshot(NULL, {end}) s
LEFT SEMI JOIN changed USING (identity_id)
LEFT JOIN (SELECT * FROM audit_changes WHERE change_type = 'ADDED') c
  USING (identity_id, entitlement_source, entitlement_id)
UNION ALL
SELECT s.identity_id, s.via_source, s.via_account, s.entitlement_source, s.entitlement_id,
       s.entitlement_name, s.app_name, c.change_type, s.access_granted_date
FROM get_identity_access_snapshot(NULL, {start}) s
JOIN (SELECT * FROM audit_changes WHERE change_type = 'REMOVED') c
  USING (identity_id, entitlement_source, entitlement_id)"""


def register_audit_functions(wh: Warehouse) -> None:
    """Gives the session of ``wh`` the three functions over its tables."""
    for table in ("identity_history", "account_history", "grant_history"):
        wh.table(table).createOrReplaceTempView(f"audit_{table}")
    labels = entitlement_list(wh).selectExpr(
        "source", "entitlement_id", "name AS entitlement_name", "kind AS entitlement_type")
    (labels.join(map_applications(wh), ["source", "entitlement_id"], "left")
     .createOrReplaceTempView("audit_catalog"))
    org_unit_paths(wh).createOrReplaceTempView("audit_org_units")
    for function in (IDENTITY_FUNCTION, ACCOUNT_FUNCTION, COMPARE_FUNCTION):
        wh.spark.sql(function)


def investigate_access_changes(wh: Warehouse, start: datetime, end: datetime) -> DataFrame:
    """All access of everyone whose access changed between two instants, with the accounts carrying it:
    what they hold at ``end`` as ADDED or UNCHANGED, and what they held only at ``start`` as REMOVED.

    The changes are used three times, so they are worked out once and checkpointed."""
    register_audit_functions(wh)
    bounds = {name: f"TIMESTAMP_NTZ '{as_instant(t).isoformat(sep=' ')}'"
              for name, t in (("start", start), ("end", end))}
    checkpoint_dir(wh.spark)
    changes = wh.spark.sql(CHANGES.format(**bounds)).checkpoint()
    changes.createOrReplaceTempView("audit_changes")
    return wh.spark.sql(CHANGED_ACCESS.format(**bounds))
