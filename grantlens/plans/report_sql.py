"""Reference SQL of the reports in ``jobs`` at their default parameters.

Plain SQL (DuckDB dialect) over the warehouse tables registered under their own names. It states
each report a second, independent way so tests can compare the Spark jobs with it row for row.
"""

from __future__ import annotations

NOW = "TIMESTAMP '2024-06-30 23:59:59'"
AUDIT = "TIMESTAMP '2024-03-15 23:59:59'"


def _valid(t: str, alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return f"({p}valid_from <= {t} AND ({p}valid_to IS NULL OR {t} < {p}valid_to))"


def _current(table: str, key: str, t: str) -> str:
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY valid_from DESC) AS _rn FROM {table} WHERE {_valid(t)}) WHERE _rn = 1")


def _active(t: str) -> str:
    return f"""
    cur_i AS ({_current('identity_history', 'identity_id', t)}),
    active AS (
      SELECT c.identity_id, c.identity_kind, c.display_name, c.email, c.department, c.job_title,
             c.manager_id, m.display_name AS manager_name, c.org_unit_id, c.hire_date
      FROM cur_i c LEFT JOIN cur_i m ON m.identity_id = c.manager_id
      WHERE c.employment_status = 'active')"""


CATALOG = """
    cat AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, entitlement_id) AS _rn
                           FROM entitlements) WHERE _rn = 1),
    apps AS (
      SELECT source, entitlement_id, app_name, app_mapping_source FROM (
        SELECT *, row_number() OVER (PARTITION BY source, entitlement_id ORDER BY
          CASE app_mapping_source WHEN 'manual' THEN 0 WHEN 'rule' THEN 1 ELSE 2 END,
          app_name, app_mapping_source) AS _rn
        FROM app_mappings) WHERE _rn = 1)"""

ORG_PATHS = """
    paths AS (
      SELECT org_unit_id, org_unit_name AS org_unit_path, 0 AS depth FROM org_units
      WHERE parent_org_unit_id IS NULL
      UNION ALL
      SELECT u.org_unit_id, p.org_unit_path || '/' || u.org_unit_name, p.depth + 1
      FROM org_units u JOIN paths p ON u.parent_org_unit_id = p.org_unit_id),
    org AS (SELECT u.org_unit_id, u.org_unit_name, u.org_unit_type, p.org_unit_path,
                   CAST(p.depth AS INTEGER) AS depth
            FROM org_units u LEFT JOIN paths p USING (org_unit_id))"""


def _access(t: str, name: str = "acc") -> str:
    """Identity-level access at ``t``: one row per (identity, account, entitlement)."""
    return f"""
    {name}_g AS (SELECT account_id, entitlement_source, entitlement_id,
                        min(valid_from) AS access_granted_date
                 FROM grant_history WHERE {_valid(t)} GROUP BY ALL),
    {name}_a AS ({_current('account_history', 'account_id', t)}),
    {name}_i AS ({_current('identity_history', 'identity_id', t)}),
    {name} AS (
      SELECT i.identity_id, i.display_name, i.email, i.employment_status, i.department,
             i.org_unit_id, a.account_id, a.source AS via_source, a.username AS via_account,
             g.entitlement_source, g.entitlement_id, g.access_granted_date
      FROM {name}_g g JOIN {name}_a a USING (account_id)
      JOIN {name}_i i ON i.identity_id = a.identity_id)"""


def _snapshot(t: str) -> str:
    return f"""{_access(t)},{CATALOG},{ORG_PATHS},
    snap AS (
      SELECT x.identity_id, x.display_name, x.email, x.employment_status, x.department,
             x.org_unit_id, o.org_unit_name, o.org_unit_path, o.org_unit_type, ap.app_name,
             x.entitlement_id, x.entitlement_source, c.name AS entitlement_name,
             c.kind AS entitlement_type, x.via_account, x.via_source, x.access_granted_date
      FROM (SELECT identity_id, any_value(display_name) AS display_name, any_value(email) AS email,
                   any_value(employment_status) AS employment_status,
                   any_value(department) AS department, any_value(org_unit_id) AS org_unit_id,
                   via_source, via_account, entitlement_source, entitlement_id,
                   min(access_granted_date) AS access_granted_date
            FROM acc GROUP BY identity_id, via_source, via_account, entitlement_source,
                              entitlement_id) x
      LEFT JOIN cat c ON c.source = x.entitlement_source AND c.entitlement_id = x.entitlement_id
      LEFT JOIN apps ap ON ap.source = x.entitlement_source AND ap.entitlement_id = x.entitlement_id
      LEFT JOIN org o ON o.org_unit_id = x.org_unit_id)"""


ACTIVE_IDENTITIES_SQL = f"WITH {_active(NOW)} SELECT * FROM active"

CURRENT_ACCOUNTS_SQL = f"""
SELECT account_id, source, username, email, identity_id, status, created_at, last_login_at,
       disabled_at
FROM ({_current('account_history', 'account_id', NOW)})"""

ORPHANED_ACCOUNTS_SQL = f"""
SELECT * FROM ({CURRENT_ACCOUNTS_SQL}) a
WHERE status = 'active' AND (identity_id IS NULL OR identity_id NOT IN (
  SELECT identity_id FROM identity_history WHERE {_valid(NOW)} AND identity_id IS NOT NULL))"""

ACTIVE_HUMANS_COUNT_SQL = f"""WITH {_active(NOW)}
SELECT count(*) AS count FROM active WHERE identity_kind = 'human'"""

HUMANS_BY_DEPARTMENT_SQL = f"""WITH {_active(NOW)}
SELECT department AS org_unit_id, count(*) AS humans FROM active WHERE identity_kind = 'human'
GROUP BY department ORDER BY humans DESC"""

IDENTITY_ROSTER_SQL = f"""WITH {_active(NOW)}
SELECT identity_id, identity_kind, display_name, email, department, job_title, manager_name,
       hire_date
FROM active WHERE identity_kind = 'human' ORDER BY hire_date DESC NULLS FIRST"""

_STALE = f"""
SELECT account_id, username, source, status, created_at, last_login_at
FROM ({CURRENT_ACCOUNTS_SQL})
WHERE status = 'active' AND disabled_at IS NULL AND last_login_at IS NOT NULL
  AND last_login_at < TIMESTAMP '2024-06-23 00:00:00'"""

STALE_ACCOUNTS_SQL = _STALE + " ORDER BY last_login_at, username"

STALE_ACCOUNTS_COUNT_SQL = f"SELECT count(*) AS count FROM ({_STALE})"

ORPHAN_ACCOUNTS_COUNT_SQL = f"SELECT count(*) AS count FROM ({ORPHANED_ACCOUNTS_SQL})"

DEPARTMENT_VALUES_SQL = f"""WITH {_active(NOW)}
SELECT DISTINCT department FROM active WHERE department IS NOT NULL ORDER BY department"""

IDENTITY_EMAIL_VALUES_SQL = f"""WITH {_active(NOW)}
SELECT DISTINCT email FROM active WHERE email IS NOT NULL ORDER BY email"""

SOURCE_VALUES_SQL = f"""
SELECT source FROM (SELECT source FROM ({CURRENT_ACCOUNTS_SQL}) UNION SELECT source FROM entitlements)
WHERE source IS NOT NULL ORDER BY source"""

ENTITLEMENT_LIST_SQL = f"""WITH {CATALOG}
SELECT entitlement_id, source, kind, name, display_name,
       CASE WHEN json_valid(attributes) AND json_type(attributes) = 'OBJECT'
                 AND json_type(attributes, '$.description') = 'VARCHAR'
            THEN attributes ->> '$.description' END AS description,
       attributes
FROM cat"""

ENTITLEMENT_RELATIONS_SQL = """
SELECT DISTINCT source, parent_entitlement_id, child_entitlement_id FROM entitlement_links"""

ENTITLEMENT_RELATIONSHIPS_SQL = f"""WITH {CATALOG}
SELECT r.source, r.parent_entitlement_id, p.display_name AS parent_display_name,
       p.kind AS parent_kind, r.child_entitlement_id, c.display_name AS child_display_name,
       c.kind AS child_kind
FROM ({ENTITLEMENT_RELATIONS_SQL}) r
LEFT JOIN cat p ON p.entitlement_id = r.parent_entitlement_id
LEFT JOIN cat c ON c.entitlement_id = r.child_entitlement_id
ORDER BY r.source, parent_display_name, child_display_name"""

_SENSITIVITY_TEXT = "(attributes ->> '$.sensitivity')"

ENTITLEMENTS_CATALOG_SQL = f"""
SELECT source, entitlement_id, kind, name AS entitlement_name, display_name, description,
       CASE WHEN regexp_full_match({_SENSITIVITY_TEXT}, '[0-9]+')
            THEN TRY_CAST({_SENSITIVITY_TEXT} AS INTEGER) END AS sensitivity
FROM ({ENTITLEMENT_LIST_SQL})
ORDER BY source, kind, entitlement_name"""

SENSITIVITY_VALUES_SQL = f"""
SELECT DISTINCT {_SENSITIVITY_TEXT} AS sensitivity FROM ({ENTITLEMENT_LIST_SQL})
WHERE {_SENSITIVITY_TEXT} IS NOT NULL ORDER BY sensitivity"""

MAP_APPLICATIONS_SQL = f"""WITH {CATALOG}
SELECT c.source, c.entitlement_id, a.app_name, a.app_mapping_source
FROM (SELECT DISTINCT source, entitlement_id FROM entitlements) c
LEFT JOIN apps a USING (source, entitlement_id)"""

ORG_UNIT_PATHS_SQL = f"""WITH RECURSIVE {ORG_PATHS}
SELECT org_unit_id, org_unit_name, org_unit_type, org_unit_path, depth FROM org"""

IDENTITY_ENTITLEMENTS_SQL = f"""WITH {_access(NOW)}
SELECT DISTINCT identity_id, display_name, via_account AS assigned_via_account,
       via_source AS assigned_via_source, entitlement_id, entitlement_source
FROM acc"""

IDENTITY_ACCESS_SNAPSHOT_SQL = f"WITH RECURSIVE {_snapshot(AUDIT)} SELECT * FROM snap"

ACCOUNT_ACCESS_SNAPSHOT_SQL = f"""WITH {CATALOG},
    g AS (SELECT account_id, entitlement_source, entitlement_id,
                 min(valid_from) AS access_granted_date
          FROM grant_history WHERE {_valid(AUDIT)} GROUP BY ALL),
    a AS ({_current('account_history', 'account_id', AUDIT)}),
    i AS ({_current('identity_history', 'identity_id', AUDIT)})
SELECT a.account_id, a.username, a.source, a.status AS account_status, i.identity_id,
       i.display_name, i.email, ap.app_name, ap.app_mapping_source, g.entitlement_id,
       c.name AS entitlement_name, c.kind AS entitlement_type, g.entitlement_source,
       g.access_granted_date
FROM g JOIN a USING (account_id)
LEFT JOIN i ON i.identity_id = a.identity_id
LEFT JOIN cat c ON c.source = g.entitlement_source AND c.entitlement_id = g.entitlement_id
LEFT JOIN apps ap ON ap.source = g.entitlement_source AND ap.entitlement_id = g.entitlement_id"""

ACCOUNTS_TO_ENTITLEMENTS_SQL = f"""WITH {CATALOG}
SELECT e.identity_id, e.entitlement_id, e.assigned_via_source, a.username, c.kind, c.name,
       a.created_at, e.display_name, a.status,
       CASE WHEN json_valid(c.attributes) AND json_type(c.attributes) = 'OBJECT'
                 AND json_type(c.attributes, '$.description') = 'VARCHAR'
            THEN c.attributes ->> '$.description' END AS description
FROM ({IDENTITY_ENTITLEMENTS_SQL}) e
LEFT JOIN ({CURRENT_ACCOUNTS_SQL}) a
  ON a.username = e.assigned_via_account AND a.source = e.assigned_via_source
LEFT JOIN cat c ON c.entitlement_id = e.entitlement_id AND c.source = e.entitlement_source
ORDER BY a.username, c.name"""


def _compare(start: str, end: str) -> str:
    return f"""{_access(start, 's')},{_access(end, 'e')},{CATALOG},
    sk AS (SELECT DISTINCT identity_id, entitlement_source, entitlement_id, display_name, email FROM s),
    ek AS (SELECT DISTINCT identity_id, entitlement_source, entitlement_id, display_name, email FROM e),
    changes AS (
      SELECT ek.*, 'ADDED' AS change_type FROM ek
      WHERE NOT EXISTS (SELECT 1 FROM sk WHERE sk.identity_id = ek.identity_id
                        AND sk.entitlement_source = ek.entitlement_source
                        AND sk.entitlement_id = ek.entitlement_id)
      UNION ALL
      SELECT sk.*, 'REMOVED' FROM sk
      WHERE NOT EXISTS (SELECT 1 FROM ek WHERE sk.identity_id = ek.identity_id
                        AND sk.entitlement_source = ek.entitlement_source
                        AND sk.entitlement_id = ek.entitlement_id)),
    cmp AS (
      SELECT ch.identity_id, ch.display_name, ch.email, ap.app_name, ch.entitlement_id,
             c.name AS entitlement_name, c.kind AS entitlement_type,
             ch.entitlement_source AS via_source, ch.change_type
      FROM changes ch
      LEFT JOIN cat c ON c.source = ch.entitlement_source AND c.entitlement_id = ch.entitlement_id
      LEFT JOIN apps ap ON ap.source = ch.entitlement_source AND ap.entitlement_id = ch.entitlement_id)"""


_CMP = _compare("TIMESTAMP '2024-01-01 00:00:00'", "TIMESTAMP '2024-06-29 23:59:59'")

COMPARE_ACCESS_SQL = f"WITH {_CMP} SELECT * FROM cmp"

ACCESS_ADDED_COUNT_SQL = f"WITH {_CMP} SELECT count(*) AS added FROM cmp WHERE change_type = 'ADDED'"

ACCESS_REMOVED_COUNT_SQL = (
    f"WITH {_CMP} SELECT count(*) AS removed FROM cmp WHERE change_type = 'REMOVED'")

ACCESS_CHANGES_SQL = f"""WITH {_CMP}
SELECT change_type, app_name, entitlement_name, entitlement_type, via_source FROM cmp
ORDER BY change_type, via_source, app_name, entitlement_name"""

CHANGED_IDENTITIES_SQL = f"""WITH {_CMP}
SELECT identity_id, arg_max(display_name, change_type = 'ADDED') AS display_name,
       arg_max(email, change_type = 'ADDED') AS email,
       count(*) FILTER (WHERE change_type = 'ADDED') AS added,
       count(*) FILTER (WHERE change_type = 'REMOVED') AS removed
FROM cmp GROUP BY identity_id"""


def _daily(start: str = "2024-06-17", end: str = "2024-06-30", without: str | None = "policy") -> str:
    return f"""
    days AS (SELECT CAST(d AS DATE) AS snapshot_date,
                    CAST(d AS TIMESTAMP) + INTERVAL '23:59:59' AS t
             FROM range(DATE '{start}', DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)),
    dg AS (SELECT DISTINCT days.snapshot_date, days.t, g.account_id, g.entitlement_source,
                  g.entitlement_id
           FROM grant_history g JOIN days ON g.valid_from <= days.t
                AND (g.valid_to IS NULL OR days.t < g.valid_to)
           WHERE {'true' if without is None else f"g.entitlement_source <> '{without}'"}),
    da AS (SELECT * EXCLUDE (_rn) FROM (
             SELECT days.snapshot_date, a.account_id, a.identity_id, row_number() OVER (
               PARTITION BY days.snapshot_date, a.account_id ORDER BY a.valid_from DESC) AS _rn
             FROM account_history a JOIN days ON a.valid_from <= days.t
                  AND (a.valid_to IS NULL OR days.t < a.valid_to)) WHERE _rn = 1),
    di AS (SELECT DISTINCT days.snapshot_date, i.identity_id
           FROM identity_history i JOIN days ON i.valid_from <= days.t
                AND (i.valid_to IS NULL OR days.t < i.valid_to)),
    actual AS (
      SELECT DISTINCT dg.snapshot_date, dg.t, da.identity_id, dg.account_id,
             dg.entitlement_source AS source, dg.entitlement_id
      FROM dg JOIN da USING (snapshot_date, account_id)
      JOIN di ON di.snapshot_date = dg.snapshot_date AND di.identity_id = da.identity_id),
    unapproved AS (
      SELECT * FROM actual x WHERE NOT EXISTS (
        SELECT 1 FROM wanted_access w WHERE w.identity_id = x.identity_id AND w.source = x.source
          AND w.entitlement_id = x.entitlement_id AND w.valid_from <= x.t
          AND (w.valid_to IS NULL OR x.t < w.valid_to))),
    latest AS (SELECT max(snapshot_date) AS d FROM unapproved)"""


_D = _daily()

ACTUAL_ENTITLEMENTS_DAILY_SQL = f"""WITH {_D}
SELECT snapshot_date, identity_id, account_id, source, entitlement_id FROM actual"""

UNAPPROVED_ENTITLEMENTS_DAILY_SQL = f"""WITH {_D}
SELECT snapshot_date, identity_id, account_id, source, entitlement_id FROM unapproved"""

UNAPPROVED_ENTITLEMENTS_TIMESERIES_SQL = f"""WITH {_D}
SELECT snapshot_date, source, count(*) AS unapproved_entitlement_count FROM unapproved
GROUP BY ALL"""

AFFECTED_IDENTITIES_LATEST_SQL = f"""WITH {_D}
SELECT count(DISTINCT identity_id) AS affected_identities FROM unapproved
WHERE snapshot_date = (SELECT d FROM latest)"""

UNAPPROVED_ENTITLEMENTS_LATEST_SQL = f"""WITH {_D}
SELECT count(*) AS unapproved_entitlements FROM unapproved
WHERE snapshot_date = (SELECT d FROM latest)"""

UNAPPROVED_BY_SOURCE_LATEST_SQL = f"""WITH {_D}
SELECT source, count(*) AS unapproved_entitlement_count,
       count(DISTINCT identity_id) AS affected_identity_count,
       count(DISTINCT account_id) AS affected_account_count
FROM unapproved WHERE snapshot_date = (SELECT d FROM latest)
GROUP BY source ORDER BY unapproved_entitlement_count DESC, source"""

UNAPPROVED_IDENTITIES_LATEST_SQL = f"""WITH {_D}, {_active(NOW)}
SELECT coalesce(a.display_name, u.identity_id) AS display_name,
       coalesce(a.email, u.identity_id) AS email,
       coalesce(a.department, 'Unknown') AS department,
       count(*) AS unapproved_entitlement_count,
       count(DISTINCT u.account_id) AS affected_account_count,
       string_agg(DISTINCT u.source, ', ' ORDER BY u.source) AS affected_sources
FROM unapproved u LEFT JOIN active a ON a.identity_id = u.identity_id
WHERE u.snapshot_date = (SELECT d FROM latest)
GROUP BY 1, 2, 3 ORDER BY unapproved_entitlement_count DESC, display_name"""

GRANTED_VS_UNAPPROVED_TREND_SQL = f"""WITH {_D}
SELECT snapshot_date, 'Granted entitlements' AS series, count(*) AS entitlement_count
FROM actual GROUP BY 1
UNION ALL
SELECT snapshot_date, 'Unapproved entitlements', count(*) FROM unapproved GROUP BY 1
ORDER BY snapshot_date, series"""

UNAPPROVED_RATE_TREND_SQL = f"""WITH {_D},
    g AS (SELECT snapshot_date, count(*) AS g FROM actual GROUP BY 1),
    u AS (SELECT snapshot_date, count(*) AS u FROM unapproved GROUP BY 1)
SELECT snapshot_date,
       CAST((coalesce(u.u, 0) * 20000 + g.g) // (2 * g.g) AS DOUBLE) / 10000
         AS unapproved_access_rate
FROM g LEFT JOIN u USING (snapshot_date) WHERE g.g > 0 ORDER BY snapshot_date"""

UNAPPROVED_BY_SOURCE_TREND_SQL = UNAPPROVED_ENTITLEMENTS_TIMESERIES_SQL + " ORDER BY snapshot_date, source"

UNAPPROVED_ACCESS_AGE_SQL = f"""WITH {_D},
    k AS (SELECT DISTINCT identity_id, account_id, source, entitlement_id, snapshot_date FROM unapproved),
    last AS (SELECT * FROM k WHERE snapshot_date = DATE '2024-06-30'),
    gap AS (SELECT l.identity_id, l.account_id, l.source, l.entitlement_id,
                   (SELECT max(d.snapshot_date) FROM (SELECT DISTINCT snapshot_date FROM days) d
                    WHERE d.snapshot_date <= DATE '2024-06-30' AND NOT EXISTS (
                      SELECT 1 FROM k WHERE k.identity_id = l.identity_id
                        AND k.account_id = l.account_id AND k.source = l.source
                        AND k.entitlement_id = l.entitlement_id
                        AND k.snapshot_date = d.snapshot_date)) AS last_clean
            FROM last l)
SELECT identity_id, account_id, source, entitlement_id,
       coalesce(last_clean + 1, DATE '2024-06-17') AS first_unapproved_date,
       CAST(DATE '2024-06-30' - coalesce(last_clean + 1, DATE '2024-06-17') + 1 AS INTEGER)
         AS streak_days
FROM gap"""

POLICY_COVERAGE_BY_APPLICATION_SQL = f"""WITH {_daily('2024-06-30', '2024-06-30')}, {CATALOG},
    ga AS (SELECT ap.app_name, x.source, count(*) AS granted_count FROM actual x
           LEFT JOIN apps ap ON ap.source = x.source AND ap.entitlement_id = x.entitlement_id
           GROUP BY ALL),
    ua AS (SELECT ap.app_name, x.source, count(*) AS unapproved_count FROM unapproved x
           LEFT JOIN apps ap ON ap.source = x.source AND ap.entitlement_id = x.entitlement_id
           GROUP BY ALL)
SELECT ga.app_name, ga.source, ga.granted_count, coalesce(ua.unapproved_count, 0) AS unapproved_count,
       CAST((coalesce(ua.unapproved_count, 0) * 20000 + ga.granted_count) // (2 * ga.granted_count)
            AS DOUBLE) / 10000 AS unapproved_rate
FROM ga LEFT JOIN ua ON ua.source = ga.source AND ua.app_name IS NOT DISTINCT FROM ga.app_name"""

APPROVED_NOT_GRANTED_SQL = f"""WITH {_access(NOW)}
SELECT identity_id, source, entitlement_id, min(valid_from) AS approved_since
FROM wanted_access w
WHERE {_valid(NOW, 'w')}
  AND identity_id IN (SELECT identity_id FROM identity_history WHERE {_valid(NOW)})
  AND NOT EXISTS (SELECT 1 FROM acc WHERE acc.identity_id = w.identity_id
                  AND acc.entitlement_source = w.source AND acc.entitlement_id = w.entitlement_id)
GROUP BY ALL"""

TRIAGE_TO_IDENTITY_ACCESS_SQL = f"""WITH RECURSIVE {_D}, {_active(NOW)}, {_snapshot(NOW)},
    triage AS (SELECT DISTINCT coalesce(a.email, u.identity_id) AS email
               FROM unapproved u LEFT JOIN active a ON a.identity_id = u.identity_id
               WHERE u.snapshot_date = (SELECT d FROM latest))
SELECT identity_id, email, entitlement_id, app_name, entitlement_name, entitlement_type,
       via_account, via_source, access_granted_date
FROM snap WHERE email IN (SELECT email FROM triage)"""

DEPARTMENT_ENTITLEMENT_MATRIX_SQL = f"""WITH {_active(NOW)}, {_access(NOW)},
    sizes AS (SELECT department, count(*) AS department_size FROM active GROUP BY department),
    held AS (SELECT a.department, x.entitlement_source, x.entitlement_id,
                    count(DISTINCT a.identity_id) AS holders
             FROM active a JOIN acc x USING (identity_id) GROUP BY ALL)
SELECT h.department, h.entitlement_source, h.entitlement_id, h.holders, s.department_size,
       h.holders / s.department_size AS share
FROM held h JOIN sizes s ON s.department IS NOT DISTINCT FROM h.department"""

PEER_OUTLIER_ACCESS_SQL = f"""WITH {_active(NOW)}, {_access(NOW)},
    grp AS (SELECT department, job_title, count(*) AS group_size FROM active
            WHERE department IS NOT NULL AND job_title IS NOT NULL GROUP BY ALL HAVING count(*) >= 5),
    held AS (SELECT DISTINCT a.identity_id, a.department, a.job_title, g.group_size,
                    x.entitlement_source, x.entitlement_id
             FROM active a JOIN grp g USING (department, job_title) JOIN acc x USING (identity_id)),
    share AS (SELECT department, job_title, entitlement_source, entitlement_id,
                     count(DISTINCT identity_id) AS holders FROM held GROUP BY ALL)
SELECT h.identity_id, h.department, h.job_title, h.entitlement_source, h.entitlement_id,
       h.group_size, s.holders / h.group_size AS peer_share
FROM held h JOIN share s USING (department, job_title, entitlement_source, entitlement_id)
WHERE s.holders / h.group_size < 0.1"""

MANAGER_REVIEW_WORKSHEET_SQL = f"""WITH RECURSIVE {_active(NOW)}, {_snapshot(NOW)}
SELECT a.manager_id AS reviewer_id, a.manager_name AS reviewer_name, s.identity_id,
       s.display_name, s.via_source, s.via_account, s.entitlement_source, s.entitlement_id,
       s.entitlement_name, s.app_name,
       CASE WHEN regexp_full_match(c.attributes ->> '$.sensitivity', '[0-9]+')
            THEN TRY_CAST(c.attributes ->> '$.sensitivity' AS INTEGER) END AS sensitivity,
       s.access_granted_date
FROM snap s JOIN active a ON a.identity_id = s.identity_id AND a.manager_id IS NOT NULL
LEFT JOIN cat c ON c.source = s.entitlement_source AND c.entitlement_id = s.entitlement_id"""

DORMANT_PRIVILEGED_ACCOUNTS_SQL = f"""WITH {CATALOG},
    sens AS (SELECT source, entitlement_id,
                    CASE WHEN regexp_full_match(attributes ->> '$.sensitivity', '[0-9]+')
                         THEN TRY_CAST(attributes ->> '$.sensitivity' AS INTEGER) END AS s
             FROM cat),
    held AS (SELECT DISTINCT g.account_id, g.entitlement_source, g.entitlement_id, sens.s
             FROM grant_history g JOIN sens ON sens.source = g.entitlement_source
                  AND sens.entitlement_id = g.entitlement_id
             WHERE {_valid(NOW, 'g')} AND sens.s >= 3)
SELECT st.account_id, st.username, st.source, st.last_login_at, count(*) AS privileged_count,
       max(held.s) AS max_sensitivity
FROM ({_STALE}) st JOIN held USING (account_id) GROUP BY ALL"""

ENTITLEMENT_HOLDER_COUNTS_SQL = f"""WITH {_access(NOW)},
    ids AS (SELECT entitlement_source AS source, entitlement_id,
                   count(DISTINCT identity_id) AS n FROM acc GROUP BY ALL),
    accts AS (SELECT entitlement_source AS source, entitlement_id,
                     count(DISTINCT account_id) AS n
              FROM acc_g JOIN acc_a USING (account_id) GROUP BY ALL)
SELECT c.source, c.entitlement_id, coalesce(ids.n, 0) AS identity_count,
       coalesce(accts.n, 0) AS account_count
FROM (SELECT DISTINCT source, entitlement_id FROM entitlements) c
LEFT JOIN ids USING (source, entitlement_id) LEFT JOIN accts USING (source, entitlement_id)"""

UNUSED_ENTITLEMENTS_SQL = f"""WITH {CATALOG},
    proper AS (SELECT * FROM grant_history WHERE valid_to IS NULL OR valid_to > valid_from)
SELECT c.source, c.entitlement_id, c.name,
       (SELECT max(p.valid_to) FROM proper p WHERE p.entitlement_source = c.source
          AND p.entitlement_id = c.entitlement_id) AS last_held_until
FROM cat c WHERE NOT EXISTS (
  SELECT 1 FROM proper p WHERE p.entitlement_source = c.source
    AND p.entitlement_id = c.entitlement_id
    AND p.valid_from <= {NOW}
    AND (p.valid_to IS NULL OR p.valid_to > TIMESTAMP '2024-04-01 00:00:00'))"""

LINK_ACCOUNTS_SQL = f"""WITH
    ix AS (SELECT lower(trim(email, ' ' || chr(9) || chr(10) || chr(13))) AS e,
                  count(DISTINCT identity_id) AS n, min(identity_id) AS id
           FROM identity_history WHERE {_valid(NOW)} GROUP BY 1),
    a AS (SELECT *, lower(trim(email, ' ' || chr(9) || chr(10) || chr(13))) AS e
          FROM ({CURRENT_ACCOUNTS_SQL}))
SELECT a.account_id, a.source, a.username, a.identity_id,
       coalesce(a.identity_id, CASE WHEN ix.n = 1 AND a.e <> '' THEN ix.id END) AS linked_identity_id,
       CASE WHEN a.identity_id IS NOT NULL THEN 'explicit'
            WHEN ix.n = 1 AND a.e <> '' THEN 'email' END AS link_method
FROM a LEFT JOIN ix ON ix.e = a.e"""

DUPLICATE_IDENTITY_EMAILS_SQL = f"""WITH
    c AS (SELECT DISTINCT identity_id,
                 lower(trim(email, ' ' || chr(9) || chr(10) || chr(13))) AS e
          FROM ({_current('identity_history', 'identity_id', NOW)}))
SELECT e AS email_normalized, count(*) AS identity_count,
       string_agg(identity_id, ',' ORDER BY identity_id) AS identity_ids
FROM c WHERE e IS NOT NULL AND e <> '' GROUP BY e HAVING count(*) >= 2"""

DANGLING_REFERENCES_SQL = """
SELECT 'grant_account' AS check_name, count(DISTINCT account_id) AS dangling_count
FROM grant_history WHERE account_id NOT IN (SELECT account_id FROM account_history WHERE account_id IS NOT NULL)
UNION ALL
SELECT 'grant_entitlement', count(*) FROM (SELECT DISTINCT entitlement_source, entitlement_id
  FROM grant_history g WHERE NOT EXISTS (SELECT 1 FROM entitlements e
    WHERE e.source = g.entitlement_source AND e.entitlement_id = g.entitlement_id))
UNION ALL
SELECT 'account_owner', count(DISTINCT identity_id) FROM account_history
WHERE identity_id IS NOT NULL AND identity_id NOT IN (SELECT identity_id FROM identity_history WHERE identity_id IS NOT NULL)
UNION ALL
SELECT 'manager', count(DISTINCT manager_id) FROM identity_history
WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT identity_id FROM identity_history WHERE identity_id IS NOT NULL)
UNION ALL
SELECT 'org_unit', count(DISTINCT org_unit_id) FROM identity_history
WHERE org_unit_id IS NOT NULL AND org_unit_id NOT IN (SELECT org_unit_id FROM org_units)
UNION ALL
SELECT 'link_parent', count(*) FROM (SELECT DISTINCT source, parent_entitlement_id FROM entitlement_links l
  WHERE NOT EXISTS (SELECT 1 FROM entitlements e WHERE e.source = l.source
    AND e.entitlement_id = l.parent_entitlement_id))
UNION ALL
SELECT 'link_child', count(*) FROM (SELECT DISTINCT source, child_entitlement_id FROM entitlement_links l
  WHERE NOT EXISTS (SELECT 1 FROM entitlements e WHERE e.source = l.source
    AND e.entitlement_id = l.child_entitlement_id))"""

ENTITLEMENT_CLOSURE_SQL = """WITH RECURSIVE
    edges AS (SELECT DISTINCT source, parent_entitlement_id AS p, child_entitlement_id AS c
              FROM entitlement_links),
    bound AS (SELECT count(*) AS n FROM edges),
    walk(source, a, d, dist) AS (
      SELECT source, p, c, 1 FROM edges
      UNION
      SELECT w.source, w.a, e.c, w.dist + 1 FROM walk w JOIN edges e
        ON e.source = w.source AND e.p = w.d
      WHERE w.dist < (SELECT n FROM bound))
SELECT source, a AS ancestor_id, d AS descendant_id, CAST(min(dist) AS INTEGER) AS distance
FROM walk GROUP BY ALL"""

# Held or not is decided at every instant at which anything about an account, its owners or one of its
# entitlements changes, and runs of held spans are joined up.
BUILD_ACCESS_PERIODS_SQL = f"""WITH
    pairs AS (SELECT DISTINCT account_id, entitlement_source, entitlement_id FROM grant_history),
    owners AS (SELECT DISTINCT account_id, identity_id FROM account_history),
    account_points AS (
      SELECT account_id, unnest([valid_from, valid_to]) AS t FROM account_history
      UNION SELECT o.account_id, unnest([i.valid_from, i.valid_to])
      FROM owners o JOIN identity_history i USING (identity_id)),
    points AS (
      SELECT account_id, entitlement_source, entitlement_id, unnest([valid_from, valid_to]) AS t
      FROM grant_history
      UNION SELECT p.*, a.t FROM pairs p JOIN account_points a USING (account_id)),
    spans AS (
      SELECT *, lead(t) OVER (PARTITION BY account_id, entitlement_source, entitlement_id ORDER BY t) AS until
      FROM points WHERE t IS NOT NULL),
    owner_at AS (
      SELECT p.account_id, p.t, arg_max(struct_pack(id := a.identity_id), a.valid_from).id AS identity_id
      FROM (SELECT DISTINCT account_id, t FROM spans) p
      JOIN account_history a ON a.account_id = p.account_id AND {_valid('p.t', 'a')} GROUP BY ALL),
    held AS (
      SELECT DISTINCT o.identity_id, s.entitlement_source AS source, s.entitlement_id, s.t, s.until
      FROM spans s JOIN owner_at o USING (account_id, t)
      WHERE EXISTS (SELECT 1 FROM grant_history g WHERE g.account_id = s.account_id
                    AND g.entitlement_source = s.entitlement_source
                    AND g.entitlement_id = s.entitlement_id AND {_valid('s.t', 'g')})
        AND EXISTS (SELECT 1 FROM identity_history i WHERE i.identity_id = o.identity_id
                    AND {_valid('s.t', 'i')})),
    breaks AS (
      SELECT *, t > max(coalesce(until, TIMESTAMP 'infinity')) OVER (
        PARTITION BY identity_id, source, entitlement_id ORDER BY t
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS new_period FROM held),
    numbered AS (
      SELECT *, count(*) FILTER (new_period) OVER (
        PARTITION BY identity_id, source, entitlement_id ORDER BY t) AS n FROM breaks)
SELECT identity_id, source, entitlement_id, min(t) AS held_from,
       nullif(max(coalesce(until, TIMESTAMP 'infinity')), TIMESTAMP 'infinity') AS held_to
FROM numbered GROUP BY identity_id, source, entitlement_id, n"""

DAILY_ACCESS_CHANGES_SQL = f"""WITH {_daily('2024-05-31', '2024-06-30', None)},
    keys AS (SELECT DISTINCT snapshot_date AS d, identity_id, source, entitlement_id FROM actual)
SELECT d AS snapshot_date, coalesce(added, 0) AS added, coalesce(removed, 0) AS removed
FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2024-06-01', DATE '2024-07-01', INTERVAL 1 DAY))
LEFT JOIN (SELECT k.d, count(*) AS added FROM keys k ANTI JOIN keys p
           ON p.d = k.d - 1 AND p.identity_id = k.identity_id AND p.source = k.source
              AND p.entitlement_id = k.entitlement_id GROUP BY k.d) USING (d)
LEFT JOIN (SELECT k.d + 1 AS d, count(*) AS removed FROM keys k ANTI JOIN keys n
           ON n.d = k.d + 1 AND n.identity_id = k.identity_id AND n.source = k.source
              AND n.entitlement_id = k.entitlement_id GROUP BY k.d) USING (d)
ORDER BY d"""

RECONCILE_WANTED_ACCESS_SQL = f"""WITH {_daily('2024-06-30', '2024-06-30')}, missing AS ({{missing}})
SELECT 'revoke' AS action, identity_id, source, entitlement_id, account_id FROM unapproved
UNION ALL
SELECT 'grant', m.identity_id, m.source, m.entitlement_id,
       (SELECT min(a.account_id) FROM ({CURRENT_ACCOUNTS_SQL}) a
        WHERE a.identity_id = m.identity_id AND a.source = m.source AND a.status = 'active')
FROM missing m WHERE m.source <> 'policy'""".format(missing=APPROVED_NOT_GRANTED_SQL)

# An account exists now if the newest succeeded run of its source lists it, and is as that run says.
REBUILD_TRIAGE_FROM_RAW_EXPORTS_SQL = f"""WITH
    accepted AS (
      SELECT x.* FROM account_extracts x JOIN extract_runs r
        ON r.run_id = x.run_id AND r.source = x.source AND r.status = 'succeeded'
      WHERE x.native_id IS NOT NULL AND x.username IS NOT NULL AND x.observed_at IS NOT NULL),
    newest AS (
      SELECT r.source, arg_max(r.run_id, coalesce(x.at, r.started_at)) AS run_id
      FROM extract_runs r LEFT JOIN (SELECT run_id, min(observed_at) AS at FROM accepted GROUP BY run_id) x
        USING (run_id)
      WHERE r.status = 'succeeded' AND coalesce(x.at, r.started_at) <= {NOW} GROUP BY r.source),
    accounts AS (
      SELECT native_id AS account_id, arg_max(struct_pack(o := owner_hint, e := lower(trim(email))), record_id) AS v
      FROM accepted JOIN newest USING (source, run_id) GROUP BY native_id),
    people AS (SELECT DISTINCT identity_id, lower(trim(email, e' \\t\\r\\n')) AS email
               FROM identity_history WHERE {_valid(NOW)}),
    by_email AS (SELECT email, min(identity_id) AS identity_id FROM people WHERE email <> ''
                 GROUP BY email HAVING count(DISTINCT identity_id) = 1),
    owned AS (
      SELECT a.account_id, coalesce(a.v.o, b.identity_id) AS identity_id
      FROM accounts a LEFT JOIN by_email b ON b.email = trim(a.v.e, e' \\t\\r\\n')),
    held AS (
      SELECT DISTINCT o.identity_id, o.account_id, g.entitlement_source AS source, g.entitlement_id
      FROM owned o JOIN grant_history g ON g.account_id = o.account_id AND {_valid(NOW, 'g')}
      WHERE g.entitlement_source <> 'policy' AND o.identity_id IN (SELECT identity_id FROM people)),
    unapproved AS (
      SELECT * FROM held h WHERE NOT EXISTS (
        SELECT 1 FROM wanted_access w WHERE w.identity_id = h.identity_id AND w.source = h.source
          AND w.entitlement_id = h.entitlement_id AND {_valid(NOW, 'w')}))
SELECT u.identity_id, any_value(i.display_name) AS display_name,
       count(*) AS unapproved_entitlement_count, count(DISTINCT u.account_id) AS affected_account_count,
       string_agg(DISTINCT u.source, ', ' ORDER BY u.source) AS affected_sources
FROM unapproved u JOIN ({_current('identity_history', 'identity_id', NOW)}) i USING (identity_id)
GROUP BY u.identity_id"""

SEGREGATION_OF_DUTIES_CONFLICTS_SQL = f"""WITH {_access(NOW)},
    carried AS (
      SELECT identity_id, any_value(display_name) AS display_name, entitlement_source, entitlement_id,
             string_agg(DISTINCT account_id, ', ' ORDER BY account_id) AS accounts
      FROM acc GROUP BY identity_id, entitlement_source, entitlement_id)
SELECT r.rule_id, a.identity_id, a.display_name, r.source_a, r.entitlement_id_a, r.source_b,
       r.entitlement_id_b, a.accounts AS accounts_a, b.accounts AS accounts_b
FROM sod_rules r
JOIN carried a ON a.entitlement_source = r.source_a AND a.entitlement_id = r.entitlement_id_a
JOIN carried b ON b.entitlement_source = r.source_b AND b.entitlement_id = r.entitlement_id_b
              AND b.identity_id = a.identity_id
WHERE {_valid(NOW, 'r')} AND (r.source_a, r.entitlement_id_a) <> (r.source_b, r.entitlement_id_b)"""

REVOCATIONS_NOT_CARRIED_OUT_SQL = f"""WITH {_access(NOW)},
    decisions AS (
      SELECT *, regexp_replace(lower(decision), '^\\s+|\\s+$', '', 'g') AS d FROM review_decisions
      WHERE decided_at <= {NOW}),
    standing AS (
      SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY identity_id, source, entitlement_id
                                                  ORDER BY decided_at DESC, d DESC) AS n
                     FROM decisions WHERE d IN ('certified', 'revoked')) WHERE n = 1 AND d = 'revoked')
SELECT *, access_granted_date > revoked_at AS granted_again FROM (
SELECT x.identity_id, x.via_source, x.via_account, x.entitlement_source, x.entitlement_id,
       s.decided_at AS revoked_at, min(x.access_granted_date) AS access_granted_date
FROM acc x JOIN standing s ON s.identity_id = x.identity_id AND s.source = x.entitlement_source
                          AND s.entitlement_id = x.entitlement_id
GROUP BY ALL)"""

ENTITLEMENT_OWNER_ORPHANS_SQL = f"""WITH {CATALOG},
    people AS ({_current('identity_history', 'identity_id', NOW)}),
    known AS (SELECT identity_id AS k FROM people UNION ALL SELECT email FROM people
              UNION ALL SELECT team_name FROM teams WHERE {_valid(NOW)}),
    owned AS (
      SELECT source, entitlement_id, name, attributes ->> '$.owner' AS owner FROM cat
      WHERE json_valid(attributes) AND json_type(attributes) = 'OBJECT'
        AND json_type(attributes, '$.owner') = 'VARCHAR')
SELECT * FROM owned
WHERE trim(owner, e' \\t\\r\\n') <> ''
  AND lower(trim(owner, e' \\t\\r\\n')) NOT IN (
    SELECT lower(trim(k, e' \\t\\r\\n')) FROM known WHERE k IS NOT NULL)"""

ACCESS_REVIEW_COMPLETION_SQL = f"""WITH worksheet AS ({{worksheet}}),
    decided AS (
      SELECT reviewer_id, identity_id, source, entitlement_id, decided_at,
             regexp_replace(lower(decision), '^\\s+|\\s+$', '', 'g') AS d
      FROM review_decisions
      WHERE decided_at BETWEEN TIMESTAMP '2024-06-03 00:00:00' AND TIMESTAMP '2024-06-21 23:59:59'),
    standing AS (
      SELECT * FROM (SELECT *, row_number() OVER (
                       PARTITION BY reviewer_id, identity_id, source, entitlement_id
                       ORDER BY decided_at DESC, d DESC) AS n
                     FROM decided WHERE d IN ('certified', 'revoked')) WHERE n = 1)
SELECT w.reviewer_id, count(*) FILTER (s.d = 'certified') AS certified_count,
       count(*) FILTER (s.d = 'revoked') AS revoked_count, count(*) FILTER (s.d IS NULL) AS open_count
FROM worksheet w LEFT JOIN standing s ON s.reviewer_id = w.reviewer_id AND s.identity_id = w.identity_id
     AND s.source = w.entitlement_source AND s.entitlement_id = w.entitlement_id
GROUP BY w.reviewer_id""".format(
    worksheet=MANAGER_REVIEW_WORKSHEET_SQL.replace(NOW, "TIMESTAMP '2024-06-03 00:00:00'"))
