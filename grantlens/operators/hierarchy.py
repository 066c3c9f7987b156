"""Hierarchies: org unit paths and head-count roll-ups, and access inherited through entitlement
links."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions.graph import walk_down, walk_up
from grantlens.sources.warehouse import Warehouse


def org_unit_paths(wh: Warehouse) -> DataFrame:
    """Every org unit with its path of names from the root down, joined by ``/``, and its depth
    (0 at a root). Units under a missing parent or on a cycle get NULL path and depth."""
    units = wh.org_units
    nodes = units.select(F.col("org_unit_id").alias("node"),
                         F.col("parent_org_unit_id").alias("parent"),
                         F.col("org_unit_name").alias("label"))
    paths = walk_down(nodes, "/").select(F.col("node").alias("org_unit_id"),
                                         F.col("path").alias("org_unit_path"),
                                         F.col("depth").cast("int"))
    return (units.join(paths, "org_unit_id", "left")
            .select("org_unit_id", "org_unit_name", "org_unit_type", "org_unit_path", "depth"))


def org_unit_headcount_rollup(wh: Warehouse, active: DataFrame) -> DataFrame:
    """Active head count of each unit alone and with every unit below it. A unit's total adds the
    units whose parent chain passes through it; cycle members count once each."""
    units = wh.org_units.select("org_unit_id", "parent_org_unit_id")
    direct = active.groupBy("org_unit_id").agg(F.count(F.lit(1)).alias("direct_count"))
    chains = walk_up(units.select(F.col("org_unit_id").alias("node"),
                                  F.col("parent_org_unit_id").alias("parent")))
    below = (chains.select(F.col("ancestor").alias("org_unit_id"), F.col("node").alias("_member"))
             .unionByName(units.select("org_unit_id", F.col("org_unit_id").alias("_member"))))
    totals = (below.join(direct.withColumnRenamed("org_unit_id", "_member"), "_member")
              .groupBy("org_unit_id").agg(F.sum("direct_count").alias("total_count")))
    return (units.select("org_unit_id")
            .join(direct, "org_unit_id", "left").join(totals, "org_unit_id", "left")
            .select("org_unit_id",
                    F.coalesce("direct_count", F.lit(0)).cast("bigint").alias("direct_count"),
                    F.coalesce("total_count", F.lit(0)).cast("bigint").alias("total_count")))


def inherited_access_at(wh: Warehouse, at: datetime, closure: DataFrame,
                        grants_per_task: int = 250_000) -> DataFrame:
    """Effective access when holding an entitlement confers every entitlement linked beneath it.

    Each direct access row gets the list of what it confers, itself at distance 0 included. People are
    then dealt to as many tasks as the number of grants asks for, and only there the lists are expanded
    and reduced to the least distance, so a task's memory does not grow with the tables.
    """
    from grantlens.operators.access import access_at

    direct = access_at(wh, [at]).select(
        "identity_id", F.col("entitlement_source").alias("source"), "entitlement_id")
    below = (closure.groupBy("source", F.col("ancestor_id").alias("entitlement_id"))
             .agg(F.collect_list(F.struct(F.col("descendant_id").alias("entitlement_id"), "distance"))
                  .alias("_below")))
    itself = F.array(F.struct("entitlement_id", F.lit(0).alias("distance")))
    conferred = direct.join(below, ["source", "entitlement_id"], "left").select(
        "identity_id", "source",
        F.when(F.col("_below").isNull(), itself).otherwise(F.concat(itself, "_below")).alias("_conferred"))
    tasks = max(wh.spark.sparkContext.defaultParallelism, wh.grant_history.count() // grants_per_task + 1)
    return (conferred.repartition(tasks, "identity_id")
            .select("identity_id", "source", F.inline("_conferred"))
            .groupBy("identity_id", "source", "entitlement_id")
            .agg(F.min("distance").cast("int").alias("min_distance"))
            .select("identity_id", "source", "entitlement_id",
                    (F.col("min_distance") == 0).alias("is_direct"), "min_distance"))
