"""Declared schemas of the warehouse tables.

Every table is read with its schema spelled out, never inferred: a drifting export then fails
loudly instead of silently changing a column's type. Timestamps carry no zone
(``timestamp_ntz``), so results never depend on a session's time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, TS, D, L = StringType(), TimestampNTZType(), DateType(), LongType()

IDENTITY_HISTORY = _schema(
    ("identity_id", S), ("identity_kind", S), ("display_name", S), ("email", S),
    ("employment_status", S), ("department", S), ("job_title", S), ("manager_id", S),
    ("org_unit_id", S), ("hire_date", D), ("valid_from", TS), ("valid_to", TS), ("recorded_at", TS),
)

ACCOUNT_HISTORY = _schema(
    ("account_id", S), ("source", S), ("username", S), ("email", S), ("identity_id", S),
    ("status", S), ("created_at", TS), ("last_login_at", TS), ("disabled_at", TS),
    ("valid_from", TS), ("valid_to", TS), ("recorded_at", TS),
)

GRANT_HISTORY = _schema(
    ("account_id", S), ("entitlement_source", S), ("entitlement_id", S),
    ("valid_from", TS), ("valid_to", TS), ("recorded_at", TS),
)

WANTED_ACCESS = _schema(
    ("identity_id", S), ("source", S), ("entitlement_id", S),
    ("valid_from", TS), ("valid_to", TS), ("approval_ref", S),
)

ENTITLEMENTS = _schema(
    ("entitlement_id", S), ("source", S), ("kind", S), ("name", S), ("display_name", S),
    ("attributes", S),
)

ENTITLEMENT_LINKS = _schema(
    ("source", S), ("parent_entitlement_id", S), ("child_entitlement_id", S),
)

APP_MAPPINGS = _schema(
    ("source", S), ("entitlement_id", S), ("app_name", S), ("app_mapping_source", S),
)

ORG_UNITS = _schema(
    ("org_unit_id", S), ("parent_org_unit_id", S), ("org_unit_name", S), ("org_unit_type", S),
)

EXTRACT_RUNS = _schema(
    ("run_id", L), ("source", S), ("entity", S), ("started_at", TS), ("finished_at", TS),
    ("status", S),
)

ACCOUNT_EXTRACTS = _schema(
    ("record_id", L), ("run_id", L), ("source", S), ("observed_at", TS), ("loaded_at", TS),
    ("native_id", S), ("username", S), ("email", S), ("owner_hint", S), ("status", S),
    ("created_at", TS), ("last_login_at", TS), ("disabled_at", TS), ("raw_json", S),
)

SOD_RULES = _schema(
    ("rule_id", L), ("source_a", S), ("entitlement_id_a", S), ("source_b", S), ("entitlement_id_b", S),
    ("valid_from", TS), ("valid_to", TS),
)

REVIEW_DECISIONS = _schema(
    ("reviewer_id", S), ("identity_id", S), ("source", S), ("entitlement_id", S), ("decision", S),
    ("decided_at", TS),
)

TEAMS = _schema(("team_name", S), ("valid_from", TS), ("valid_to", TS))

TABLE_SCHEMAS: dict[str, StructType] = {
    "identity_history": IDENTITY_HISTORY,
    "account_history": ACCOUNT_HISTORY,
    "grant_history": GRANT_HISTORY,
    "wanted_access": WANTED_ACCESS,
    "entitlements": ENTITLEMENTS,
    "entitlement_links": ENTITLEMENT_LINKS,
    "app_mappings": APP_MAPPINGS,
    "org_units": ORG_UNITS,
    "extract_runs": EXTRACT_RUNS,
    "account_extracts": ACCOUNT_EXTRACTS,
    "sod_rules": SOD_RULES,
    "review_decisions": REVIEW_DECISIONS,
    "teams": TEAMS,
}
