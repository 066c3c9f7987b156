"""The entitlement catalog: descriptions, sensitivity, application mapping, links and usage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions.attributes import (
    has_member,
    json_member_text,
    json_string_member,
    sensitivity,
)
from grantlens.functions.graph import transitive_closure
from grantlens.functions.temporal import ts, valid_at
from grantlens.functions.text import like_pattern
from grantlens.sources.warehouse import Warehouse

CATALOG_KEY = ["source", "entitlement_id"]


def entitlement_list(wh: Warehouse) -> DataFrame:
    """One row per (source, entitlement_id) with ``description`` read from the attributes when
    they are a JSON object holding a string there."""
    return (wh.entitlements.dropDuplicates(CATALOG_KEY)
            .select("entitlement_id", "source", "kind", "name", "display_name",
                    json_string_member(F.col("attributes"), "description").alias("description"),
                    "attributes"))


def entitlement_relations(wh: Warehouse) -> DataFrame:
    """Distinct parent-to-child edges, including dangling ones and cycles."""
    return wh.entitlement_links.select("source", "parent_entitlement_id",
                                       "child_entitlement_id").distinct()


def entitlement_relationships(wh: Warehouse) -> DataFrame:
    """Edges labelled with each side's display name and kind, matched on entitlement id alone, so
    an id present in two sources fans out to one row per match."""
    cat = entitlement_list(wh).select("entitlement_id", "display_name", "kind")
    parent = cat.select(F.col("entitlement_id").alias("parent_entitlement_id"),
                        F.col("display_name").alias("parent_display_name"),
                        F.col("kind").alias("parent_kind"))
    child = cat.select(F.col("entitlement_id").alias("child_entitlement_id"),
                       F.col("display_name").alias("child_display_name"),
                       F.col("kind").alias("child_kind"))
    return (entitlement_relations(wh)
            .join(parent, "parent_entitlement_id", "left")
            .join(child, "child_entitlement_id", "left")
            .select("source", "parent_entitlement_id", "parent_display_name", "parent_kind",
                    "child_entitlement_id", "child_display_name", "child_kind")
            .orderBy(F.col("source").asc_nulls_last(), F.col("parent_display_name").asc_nulls_last(),
                     F.col("child_display_name").asc_nulls_last()))


def entitlements_catalog(wh: Warehouse, search: str | None = None,
                         min_sensitivity: int | None = None, no_sensitivity: bool = False,
                         source: str | None = None) -> DataFrame:
    """The searchable catalog with integer sensitivity.

    ``search`` is a case-insensitive LIKE on name or display name with ``%`` and ``_`` as
    wildcards; ``min_sensitivity`` keeps sensitivity at least that; ``no_sensitivity`` keeps
    entries whose attributes are NULL or lack the key (a JSON null still counts as present).
    """
    cat = entitlement_list(wh)
    rows = cat.select("source", "entitlement_id", "kind", F.col("name").alias("entitlement_name"),
                      "display_name", "description",
                      sensitivity(F.col("attributes")).alias("sensitivity"), "attributes")
    if search is not None:
        pattern = like_pattern(search)
        rows = rows.where(F.coalesce(F.col("entitlement_name").ilike(pattern), F.lit(False))
                          | F.coalesce(F.col("display_name").ilike(pattern), F.lit(False)))
    if min_sensitivity is not None:
        rows = rows.where(F.col("sensitivity") >= F.lit(int(min_sensitivity)))
    if no_sensitivity:
        rows = rows.where(~has_member(F.col("attributes"), "sensitivity"))
    if source is not None:
        rows = rows.where(F.col("source") == source)
    return (rows.drop("attributes")
            .orderBy(F.col("source").asc_nulls_last(), F.col("kind").asc_nulls_last(),
                     F.col("entitlement_name").asc_nulls_last()))


def entitlement_sensitivity(wh: Warehouse) -> DataFrame:
    """(source, entitlement_id, sensitivity) for every catalog entry."""
    return entitlement_list(wh).select(*CATALOG_KEY, sensitivity(F.col("attributes")).alias("sensitivity"))


def sensitivity_values(wh: Warehouse) -> DataFrame:
    """Distinct raw sensitivity texts, exact, for a dropdown."""
    return (entitlement_list(wh)
            .select(json_member_text(F.col("attributes"), "sensitivity").alias("sensitivity"))
            .where(F.col("sensitivity").isNotNull()).distinct()
            .orderBy("sensitivity"))


def map_applications(wh: Warehouse) -> DataFrame:
    """At most one application per catalog entitlement: a ``manual`` mapping beats ``rule``, which
    beats any other origin; then the lowest app name. NULLs when unmapped.

    The choice is a grouped ``min`` over a (rank, name, origin) struct, so it is computed with a
    map-side partial aggregation before the shuffle.
    """
    rank = (F.when(F.col("app_mapping_source") == "manual", 0)
            .when(F.col("app_mapping_source") == "rule", 1).otherwise(2))
    chosen = (wh.app_mappings.groupBy(*CATALOG_KEY)
              .agg(F.min(F.struct(rank.alias("r"), F.col("app_name").alias("a"),
                                  F.col("app_mapping_source").alias("o"))).alias("_m")))
    return (wh.entitlements.select(*CATALOG_KEY).distinct()
            .join(chosen, CATALOG_KEY, "left")
            .select(*CATALOG_KEY, F.col("_m.a").alias("app_name"),
                    F.col("_m.o").alias("app_mapping_source")))


def source_values(wh: Warehouse, accounts: DataFrame) -> DataFrame:
    """Sorted distinct source names across current accounts and the catalog."""
    return (accounts.select("source").union(entitlement_list(wh).select("source"))
            .where(F.col("source").isNotNull()).distinct().orderBy("source"))


def entitlement_closure(wh: Warehouse) -> DataFrame:
    """Every (ancestor, descendant) pair joined by a directed path of links within a source, with
    the fewest edges as distance; an entitlement on a cycle is its own descendant."""
    edges = entitlement_relations(wh).select(
        F.col("source").alias("grp"), F.col("parent_entitlement_id").alias("parent"),
        F.col("child_entitlement_id").alias("child"))
    return transitive_closure(edges).select(
        F.col("grp").alias("source"), F.col("ancestor").alias("ancestor_id"),
        F.col("descendant").alias("descendant_id"), F.col("distance").cast("int"))


def unused_entitlements(wh: Warehouse, window_start: datetime, window_end: datetime) -> DataFrame:
    """Catalog entries with no proper grant (non-empty, not reversed) meeting the window, with the
    latest end of their earlier grants.

    Grants are reduced to one row per entitlement with a partial aggregation first, so the hot
    baseline entitlements cost one row each in the join.
    """
    proper = wh.grant_history.where(F.col("valid_to").isNull()
                                    | (F.col("valid_to") > F.col("valid_from")))
    meets = (F.col("valid_from") <= ts(window_end)) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > ts(window_start)))
    usage = (proper.groupBy(F.col("entitlement_source").alias("source"), "entitlement_id")
             .agg(F.max(meets.cast("int")).alias("_meets"),
                  F.max(F.when(F.col("valid_from") <= ts(window_end), F.col("valid_to")))
                  .alias("last_held_until")))
    return (entitlement_list(wh).select(*CATALOG_KEY, "name")
            .join(usage, CATALOG_KEY, "left")
            .where(F.col("_meets").isNull() | (F.col("_meets") == 0))
            .select(*CATALOG_KEY, "name", "last_held_until"))
