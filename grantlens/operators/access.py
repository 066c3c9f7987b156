"""Point-in-time access: who could reach what through which account, at one or many instants.

Access at instant ``t`` is a grant in force at ``t`` on an account whose current version at ``t``
exists, owned (through that version's ``identity_id``) by an identity with a version in force at
``t``. Statuses are reported, not filtered; only direct grants count here (see
``hierarchy.inherited_access_at`` for access through entitlement links).

Several instants are computed at once: a grant stays one row with the list of instants at which it
gave access, and is expanded to a row per instant only after all joins, so several snapshots cost one
scan of each table and little more shuffled data than one. Joins key on the account and the identity, so
no key is skewed (the hot baseline entitlements are never a join key until labels are attached).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.functions.temporal import (
    clamp_to_yesterday,
    distinct_instants,
    end_of_day,
    instants_in_force,
    start_of_day,
    ts,
    valid_at,
    valid_during,
)
from grantlens.operators.catalog import entitlement_list, map_applications
from grantlens.operators.directory import versions_at, versions_during
from grantlens.operators.hierarchy import org_unit_paths
from grantlens.sources.warehouse import Warehouse

ACCESS_KEY = ["identity_id", "via_source", "via_account", "entitlement_source", "entitlement_id"]

IDENTITY_SNAPSHOT_COLUMNS = [
    "identity_id", "display_name", "email", "employment_status", "department", "org_unit_id",
    "org_unit_name", "org_unit_path", "org_unit_type", "app_name", "entitlement_id",
    "entitlement_source", "entitlement_name", "entitlement_type", "via_account", "via_source",
    "access_granted_date"]

ACCOUNT_SNAPSHOT_COLUMNS = [
    "account_id", "username", "source", "account_status", "identity_id", "display_name", "email",
    "app_name", "app_mapping_source", "entitlement_id", "entitlement_name", "entitlement_type",
    "entitlement_source", "access_granted_date"]

IDENTITY_ACCESS_AT_COLUMNS = [
    "identity_id", "entitlement_id", "app_name", "entitlement_name", "entitlement_type",
    "via_account", "via_source", "access_granted_date"]


def grants_at(wh: Warehouse, instants: Sequence[datetime], exclude_source: str | None = None,
              accounts: DataFrame | None = None) -> DataFrame:
    """Distinct (as_of, account, entitlement) held at each instant, with the earliest start of the
    grants in force then. Overlapping and repeated grant rows collapse here; grants of accounts that
    are not among ``accounts`` are left out before that."""
    points = distinct_instants(instants)
    grants = wh.grant_history.where(valid_during(points[0], points[-1]))
    if exclude_source is not None:
        grants = grants.where(F.col("entitlement_source") != exclude_source)
    if accounts is not None:
        grants = grants.join(accounts.select("account_id").distinct(), "account_id", "left_semi")
    if len(points) == 1:
        grants = grants.where(valid_at(ts(points[0]))).withColumn("as_of", ts(points[0]))
    else:
        grants = grants.withColumn("as_of", F.explode(instants_in_force(points)))
    return (grants.groupBy("as_of", "account_id", "entitlement_source", "entitlement_id")
            .agg(F.min("valid_from").alias("access_granted_date")))


def accounts_at(wh: Warehouse, instants: Sequence[datetime]) -> DataFrame:
    """The current version of every account at each instant, owner or not."""
    return versions_at(wh.account_history, ["account_id"], instants).select(
        "as_of", "account_id", F.col("source").alias("via_source"),
        F.col("username").alias("via_account"), F.col("status").alias("account_status"),
        F.col("identity_id").alias("owner_id"))


def account_grants_at(wh: Warehouse, instants: Sequence[datetime],
                      exclude_source: str | None = None) -> DataFrame:
    """Grants at each instant on accounts with a current version then, owner or not."""
    return grants_at(wh, instants, exclude_source).join(
        accounts_at(wh, instants), ["as_of", "account_id"])


def identities_at(wh: Warehouse, instants: Sequence[datetime]) -> DataFrame:
    return versions_at(wh.identity_history, ["identity_id"], instants).select(
        "as_of", "identity_id", "display_name", "email", "employment_status", "department",
        "org_unit_id", "job_title", "manager_id")


def access_at(wh: Warehouse, instants: Sequence[datetime], exclude_source: str | None = None,
              who: Column | None = None) -> DataFrame:
    """Direct access of linked accounts whose owner is in force: one row per (as_of, identity,
    account, entitlement) with the account's source and username and the identity's labels.

    ``who`` narrows the identities. Their accounts are found first, and only the grants of those
    accounts are aggregated and joined."""
    if len(distinct_instants(instants)) > 1:
        rows = access_spans(wh, instants, exclude_source)
        rows = rows if who is None else rows.where(who)
        return by_instant(merged_spans(rows, [c for c in rows.columns if c not in ("valid_from", "instants")]))
    people = identities_at(wh, instants)
    people = people if who is None else people.where(who)
    owned = accounts_at(wh, instants).withColumnRenamed("owner_id", "identity_id").join(
        people, ["as_of", "identity_id"])
    grants = grants_at(wh, instants, exclude_source, None if who is None else owned)
    return grants.join(owned, ["as_of", "account_id"])


def access_spans(wh: Warehouse, instants: Sequence[datetime],
                 exclude_source: str | None = None) -> DataFrame:
    """Access at several instants before it is expanded: a row per grant and current version of its
    account and owner, with the array ``instants`` at which all three were in force. Overlapping grants
    of one entitlement are separate rows.

    The joined sides carry arrays, which the planner's size estimates miss, so they are merged and
    never broadcast."""
    points = distinct_instants(instants)
    people = versions_during(wh.identity_history, ["identity_id"], points).select(
        "identity_id", "display_name", "email", "employment_status", "department", "org_unit_id",
        "job_title", "manager_id", F.col("instants").alias("_present"))
    owned = (versions_during(wh.account_history, ["account_id"], points)
             .select("account_id", F.col("source").alias("via_source"),
                     F.col("username").alias("via_account"), F.col("status").alias("account_status"),
                     "identity_id", F.col("instants").alias("_owned"))
             .join(people.hint("merge"), "identity_id")
             .withColumn("_owned", F.array_intersect("_owned", "_present"))
             .where(F.size("_owned") > 0).drop("_present"))
    grants = wh.grant_history.where(valid_during(points[0], points[-1]))
    if exclude_source is not None:
        grants = grants.where(F.col("entitlement_source") != exclude_source)
    held = F.filter("_owned", lambda t: (F.col("valid_from") <= t)
                    & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
    return (grants.drop("recorded_at").join(owned.hint("merge"), "account_id")
            .withColumn("instants", held).where(F.size("instants") > 0).drop("_owned", "valid_to"))


def merged_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key of ``access_spans``, not expanded yet."""
    return spans.groupBy(*keys).agg(F.collect_list(F.struct("valid_from", "instants")).alias("_spans"))


def by_instant(merged: DataFrame) -> DataFrame:
    """Expands ``merged_spans`` to a row per instant, ``as_of``, with the earliest start of the grants in
    force then."""
    in_force = F.filter("_spans", lambda s: F.array_contains(s["instants"], F.col("as_of")))
    return (merged.withColumn("as_of", F.explode(F.array_distinct(F.flatten("_spans.instants"))))
            .withColumn("access_granted_date", F.array_min(F.transform(in_force, lambda s: s["valid_from"])))
            .drop("_spans"))


def with_entitlement_labels(df: DataFrame, wh: Warehouse, app_origin: bool = False) -> DataFrame:
    """Attach catalog name and kind and the mapped application of (entitlement_source,
    entitlement_id). The catalog side has one row per key; the Spark planner broadcasts it when
    its measured size allows and otherwise sort-merge joins with skew splitting."""
    names = entitlement_list(wh).select(
        F.col("source").alias("entitlement_source"), "entitlement_id",
        F.col("name").alias("entitlement_name"), F.col("kind").alias("entitlement_type"))
    apps = map_applications(wh).withColumnRenamed("source", "entitlement_source")
    if not app_origin:
        apps = apps.drop("app_mapping_source")
    key = ["entitlement_source", "entitlement_id"]
    return df.join(names, key, "left").join(apps, key, "left")


def with_org_labels(df: DataFrame, wh: Warehouse) -> DataFrame:
    org = org_unit_paths(wh).select("org_unit_id", "org_unit_name", "org_unit_path", "org_unit_type")
    return df.join(org, "org_unit_id", "left")


def identity_access_rows(wh: Warehouse, at: datetime, who: Column | None = None) -> DataFrame:
    """One row per identity, account and entitlement held at ``at``, with the identity's own labels."""
    return (access_at(wh, [at], who=who)
            .groupBy(*ACCESS_KEY, "display_name", "email", "employment_status", "department",
                     "org_unit_id")
            .agg(F.min("access_granted_date").alias("access_granted_date")))


def identity_access_snapshot(wh: Warehouse, at: datetime) -> DataFrame:
    """Every identity's direct access at ``at`` with org context, granting account (username and
    source), application and the earliest grant start; one row per identity, account and
    entitlement."""
    rows = identity_access_rows(wh, at)
    return with_org_labels(with_entitlement_labels(rows, wh), wh).select(*IDENTITY_SNAPSHOT_COLUMNS)


def account_access_snapshot(wh: Warehouse, at: datetime, which: Column | None = None) -> DataFrame:
    """Every account's direct access at ``at`` with its owner when that owner is in force then.

    ``which`` narrows the accounts by ``via_source`` and ``via_account``, before grants are joined."""
    accounts = accounts_at(wh, [at])
    accounts = accounts if which is None else accounts.where(which)
    owners = identities_at(wh, [at]).select(
        F.col("identity_id").alias("owner_id"), "identity_id", "display_name", "email")
    rows = (grants_at(wh, [at], accounts=None if which is None else accounts)
            .join(accounts.join(owners, "owner_id", "left"), ["as_of", "account_id"])
            .select("account_id", F.col("via_account").alias("username"),
                    F.col("via_source").alias("source"), "account_status", "identity_id",
                    "display_name", "email", "entitlement_source", "entitlement_id",
                    "access_granted_date"))
    return with_entitlement_labels(rows, wh, app_origin=True).select(*ACCOUNT_SNAPSHOT_COLUMNS)


def identity_entitlements(wh: Warehouse, at: datetime) -> DataFrame:
    """Current direct access: which identity holds which entitlement through which account."""
    return (access_at(wh, [at])
            .select("identity_id", "display_name",
                    F.col("via_account").alias("assigned_via_account"),
                    F.col("via_source").alias("assigned_via_source"),
                    "entitlement_id", "entitlement_source")
            .dropDuplicates(["identity_id", "assigned_via_source", "assigned_via_account",
                             "entitlement_source", "entitlement_id"]))


def _order_access(df: DataFrame, *keys: str) -> DataFrame:
    return df.orderBy(F.coalesce(F.col("app_name"), F.lit("")).asc_nulls_last(),
                      *[F.col(k).asc_nulls_last() for k in keys])


def identity_access_at(wh: Warehouse, email: str | Column, day: date, today: date) -> DataFrame:
    """What the identities with this exact email could reach at the end of ``day``, clamped to
    yesterday so a day in progress is never shown."""
    at = end_of_day(clamp_to_yesterday(day, today))
    e = F.lit(email) if isinstance(email, str) else email
    rows = with_entitlement_labels(identity_access_rows(wh, at, F.col("email") == e), wh)
    return _order_access(rows.select(*IDENTITY_ACCESS_AT_COLUMNS), "entitlement_name",
                         "via_source", "via_account", "entitlement_id")


def account_access_at(wh: Warehouse, source: str | Column, username: str | Column, day: date,
                      today: date) -> DataFrame:
    at = end_of_day(clamp_to_yesterday(day, today))
    s = F.lit(source) if isinstance(source, str) else source
    u = F.lit(username) if isinstance(username, str) else username
    rows = account_access_snapshot(wh, at, (F.col("via_source") == s) & (F.col("via_account") == u))
    return _order_access(rows, "entitlement_name", "entitlement_source", "username")


def identity_summary_at(wh: Warehouse, email: str | Column, day: date, today: date) -> DataFrame:
    """One identity's profile and org placement at the end of ``day`` (clamped to yesterday),
    taken from its access rows; the lowest identity id when several share the email."""
    at = end_of_day(clamp_to_yesterday(day, today))
    e = F.lit(email) if isinstance(email, str) else email
    cols = ["identity_id", "display_name", "email", "employment_status", "department",
            "org_unit_id", "org_unit_name", "org_unit_path", "org_unit_type"]
    return (with_org_labels(identity_access_rows(wh, at, F.col("email") == e), wh)
            .select(*cols).distinct()
            .orderBy(*[F.col(c).asc_nulls_last() for c in cols]).limit(1))


def identity_to_account_access(wh: Warehouse, email: str | Column, day: date,
                               today: date) -> DataFrame:
    """For each account seen in the identity's access rows, that account's full access at the same
    instant (other owners' access included); a semi-join, so any number of accounts at once."""
    at = end_of_day(clamp_to_yesterday(day, today))
    pairs = identity_access_at(wh, email, day, today).select(
        F.col("via_source").alias("source"), F.col("via_account").alias("username")).distinct()
    return (account_access_snapshot(wh, at).join(pairs, ["source", "username"], "left_semi")
            .select(*ACCOUNT_SNAPSHOT_COLUMNS))


def access_at_many_instants(wh: Warehouse, instants: Sequence[datetime]) -> DataFrame:
    """Point-in-time access of all identities at each listed instant, in one pass. Catalog labels are
    attached before the rows are expanded to the instants."""
    rows = merged_spans(access_spans(wh, instants), ACCESS_KEY)
    names = entitlement_list(wh).select(F.col("source").alias("entitlement_source"),
                                        "entitlement_id", F.col("name").alias("entitlement_name"))
    apps = map_applications(wh).select(F.col("source").alias("entitlement_source"),
                                       "entitlement_id", "app_name")
    key = ["entitlement_source", "entitlement_id"]
    return (by_instant(rows.join(names, key, "left").join(apps, key, "left"))
            .select("as_of", "identity_id", "via_source", "via_account", "entitlement_source",
                    "entitlement_id", "entitlement_name", "app_name", "access_granted_date"))


def month_end_instants(first_month_end: date, last_month_end: date) -> list[datetime]:
    """The last second of every month end from ``first_month_end`` to ``last_month_end``."""
    out: list[datetime] = []
    y, m = first_month_end.year, first_month_end.month
    while (y, m) <= (last_month_end.year, last_month_end.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        last_day = date(ny, nm, 1).toordinal() - 1
        out.append(end_of_day(date.fromordinal(last_day)))
        y, m = ny, nm
    return out


# Changes between instants ---------------------------------------------------------------------

def _access_keys_at(wh: Warehouse, instants: Sequence[datetime],
                    identity_filter: DataFrame | None = None) -> DataFrame:
    rows = access_spans(wh, instants).withColumn("as_of", F.explode("instants"))
    if identity_filter is not None:
        rows = rows.join(identity_filter, "identity_id", "left_semi")
    return rows.select("as_of", "identity_id", "entitlement_source", "entitlement_id",
                       "display_name", "email")


def compare_access_keys(wh: Warehouse, start: datetime, end: datetime,
                        email: str | None = None) -> DataFrame:
    """ADDED and REMOVED (identity, source, entitlement) keys between two instants, with the
    identity labels of the side the key is on.

    Both endpoints come from one expanded scan; a single grouped aggregation over the key (which
    always includes the identity, so it is never skewed) finds the keys present at one end only.
    When an email is given, only identities that had it at either end are read, and the email
    test is applied again to the reported labels.
    """
    end_t = ts(end)
    ids = None
    if email is not None:
        ids = (identities_at(wh, [start, end]).where(F.col("email") == email)
               .select("identity_id").distinct())
    rows = _access_keys_at(wh, [start, end], ids)
    side = F.when(F.col("as_of") == end_t, 1).otherwise(0)
    if start == end:
        return rows.limit(0).select(
            "identity_id", F.col("entitlement_source").alias("via_source"), "entitlement_id",
            "display_name", "email", F.lit("ADDED").alias("change_type"))
    keyed = (rows.withColumn("_side", side)
             .groupBy("identity_id", "entitlement_source", "entitlement_id")
             .agg(F.min("_side").alias("_lo"), F.max("_side").alias("_hi"),
                  F.any_value(F.struct("display_name", "email")).alias("_who"))
             .where(F.col("_lo") == F.col("_hi")))
    out = keyed.select(
        "identity_id", F.col("entitlement_source").alias("via_source"), "entitlement_id",
        F.col("_who.display_name").alias("display_name"), F.col("_who.email").alias("email"),
        F.when(F.col("_hi") == 1, F.lit("ADDED")).otherwise(F.lit("REMOVED")).alias("change_type"))
    if email is not None:
        out = out.where(F.col("email") == email)
    return out


def compare_access(wh: Warehouse, start: datetime, end: datetime,
                   email: str | None = None) -> DataFrame:
    """Access added and removed between two instants, keyed by identity, entitlement and source,
    ignoring which account carries it. Labels come from the end instant for ADDED and the start
    instant for REMOVED; catalog labels are attached after the changes are found."""
    keys = compare_access_keys(wh, start, end, email)
    labelled = with_entitlement_labels(
        keys.withColumnRenamed("via_source", "entitlement_source"), wh)
    return labelled.select("identity_id", "display_name", "email", "app_name", "entitlement_id",
                           "entitlement_name", "entitlement_type",
                           F.col("entitlement_source").alias("via_source"), "change_type")


def _day_bounds(start_day: date, end_day: date) -> tuple[datetime, datetime]:
    return start_of_day(start_day), end_of_day(end_day)


def access_change_count(wh: Warehouse, start_day: date, end_day: date, change_type: str,
                        email: str | None = None) -> DataFrame:
    """Number of ADDED or REMOVED changes from 00:00:00 on ``start_day`` to 23:59:59 on
    ``end_day``, optionally for one exact email."""
    lo, hi = _day_bounds(start_day, end_day)
    keys = compare_access_keys(wh, lo, hi, email).where(F.col("change_type") == change_type)
    return keys.agg(F.count(F.lit(1)).alias(change_type.lower()))


def access_changes(wh: Warehouse, start_day: date, end_day: date, email: str | None = None,
                   source: str | None = None, change_type: str | None = None) -> DataFrame:
    """Change list with the identity projected away; equal rows of different identities stay."""
    lo, hi = _day_bounds(start_day, end_day)
    rows = compare_access(wh, lo, hi, email)
    if source is not None:
        rows = rows.where(F.col("via_source") == source)
    if change_type is not None:
        rows = rows.where(F.col("change_type") == change_type)
    return (rows.select("change_type", "app_name", "entitlement_name", "entitlement_type",
                        "via_source")
            .orderBy(*[F.col(c).asc_nulls_last() for c in
                       ("change_type", "via_source", "app_name", "entitlement_name")]))


def changed_identities(wh: Warehouse, start: datetime, end: datetime) -> DataFrame:
    """Identities that gained or lost access, with counts; labels prefer an ADDED row."""
    keys = compare_access_keys(wh, start, end)
    return (keys.groupBy("identity_id")
            .agg(F.count_if(F.col("change_type") == "ADDED").alias("added"),
                 F.count_if(F.col("change_type") == "REMOVED").alias("removed"),
                 F.max_by(F.struct("display_name", "email"),
                          (F.col("change_type") == "ADDED").cast("int")).alias("_who"))
            .select("identity_id", "_who.display_name", "_who.email", "added", "removed"))


def common_entitlements(wh: Warehouse, emails: str, today: date,
                        source: str | None = None) -> DataFrame:
    """Entitlements every listed identity holds at the end of ``today`` (relational division).

    The list is split on commas, trimmed and emptied items dropped; its length counts repeats, so
    a repeated or unknown email (or an empty list) gives no rows. Groups are labels (application,
    name, kind, source), with NULLs forming groups.
    """
    items = [part.strip(" ") for part in emails.split(",")]
    items = [part for part in items if part != ""]
    n = len(items)
    cols = ["app_name", "entitlement_name", "entitlement_type", "via_source"]
    wanted = F.col("email").isin(items) if n else F.lit(False)
    snap = with_entitlement_labels(identity_access_rows(wh, end_of_day(today), wanted), wh)
    if source is not None:
        snap = snap.where(F.col("via_source") == source)
    groups = (snap.groupBy(*cols).agg(F.count_distinct("email").alias("_holders"))
              .where(F.col("_holders") == n))
    return (groups.select("app_name", "entitlement_name", "entitlement_type",
                          F.col("via_source").alias("source"))
            .orderBy(*[F.col(c).asc_nulls_last() for c in
                       ("app_name", "entitlement_name", "source")]))


def accounts_to_entitlements(wh: Warehouse, at: datetime) -> DataFrame:
    """Current identity-to-entitlement rows with the granting account's details, matched on
    (username, source), and the entitlement's catalog details, matched on (entitlement_id,
    source); unmatched sides stay NULL."""
    from grantlens.operators.directory import current_accounts

    rows = identity_entitlements(wh, at)
    accounts = current_accounts(wh, at).select(
        F.col("username").alias("assigned_via_account"), F.col("source").alias("assigned_via_source"),
        F.col("username"), "created_at", "status")
    cat = entitlement_list(wh).select(F.col("source").alias("entitlement_source"), "entitlement_id",
                                      "kind", "name", "description")
    return (rows.join(accounts, ["assigned_via_account", "assigned_via_source"], "left")
            .join(cat, ["entitlement_source", "entitlement_id"], "left")
            .select("identity_id", "entitlement_id", "assigned_via_source", "username", "kind",
                    "name", "created_at", "display_name", "status", "description")
            .orderBy(F.col("username").asc_nulls_last(), F.col("name").asc_nulls_last()))


def triage_to_identity_access(wh: Warehouse, triage: DataFrame, at: datetime) -> DataFrame:
    """The access at ``at`` of every person on a triage list, matched on exact email as a
    semi-join, so the whole list is answered in one pass."""
    emails = triage.select("email").where(F.col("email").isNotNull()).distinct()
    return (with_entitlement_labels(identity_access_rows(wh, at).join(emails, "email", "left_semi"), wh)
            .select("identity_id", "email", "entitlement_id", "app_name", "entitlement_name",
                    "entitlement_type", "via_account", "via_source", "access_granted_date"))
