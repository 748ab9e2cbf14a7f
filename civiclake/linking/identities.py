"""Resolve request identities when identifiers are missing or reissued between snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.documents import attribute_text
from civiclake.functions.text import is_not_blank
from civiclake.operators.components import with_component
from civiclake.operators.joins import lookup_join
from civiclake.operators.stacking import union_with_label
from civiclake.plans.bronze import flatten_features
from civiclake.sources.scratch import materialize

GLOBAL_ID, OBJECT_ID = "GlobalID", "OBJECTID"


def build_identity_groups(raw_requests: DataFrame) -> DataFrame:
    """Map each identifier to the ``canonical_id`` and size of its identity group.

    Identifiers on the same feature are linked. The canonical ID is the group's minimum GlobalID,
    falling back to its OBJECTID. Each OBJECTID is first mapped to its minimum GlobalID
    (``anchor``), so the connected components search covers only the few GlobalIDs that share one.
    """
    id_columns = (GLOBAL_ID, OBJECT_ID)
    id_pairs = materialize(
        flatten_features(raw_requests)
        .select(*[attribute_text("feature", name).alias(name) for name in id_columns])
        .select(
            *[
                F.when(is_not_blank(name), F.col(name)).alias(name)
                for name in id_columns
            ]
        )
        .distinct()
    )
    anchors = materialize(
        id_pairs.dropna(subset=OBJECT_ID)
        .groupBy(OBJECT_ID)
        .agg(
            F.min(GLOBAL_ID).alias("anchor"),
            (F.count(GLOBAL_ID) > 1).alias("is_shared"),
        )
    )
    shared_id_pairs = lookup_join(
        id_pairs, anchors.where("is_shared"), [OBJECT_ID], [GLOBAL_ID]
    )
    edges = shared_id_pairs.select(GLOBAL_ID, "anchor").toDF("one", "other")

    global_ids = id_pairs.select(GLOBAL_ID).dropna().distinct()
    identifiers = union_with_label(
        {
            GLOBAL_ID: global_ids.select(GLOBAL_ID, GLOBAL_ID).toDF(
                "id_value", "anchor"
            ),
            OBJECT_ID: anchors.select(OBJECT_ID, "anchor").toDF("id_value", "anchor"),
        },
        "id_kind",
    )
    ids_with_anchor = identifiers.dropna(subset="anchor")
    linked_ids = materialize(
        with_component(ids_with_anchor, "anchor", edges, spread_by=["id_value"])
    )
    groups = linked_ids.groupBy("component").agg(
        F.min("anchor").alias("canonical_id"), F.count("*").alias("group_size")
    )
    unlinked_ids = anchors.where(F.col("anchor").isNull()).select(
        F.lit(OBJECT_ID), OBJECT_ID, OBJECT_ID, F.lit(1)
    )
    return (
        lookup_join(linked_ids, groups, ["component"], ["id_value"])
        .select("id_kind", "id_value", "canonical_id", "group_size")
        .union(unlinked_ids)
    )
