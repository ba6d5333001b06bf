"""Lead identity clusters: leads that share a phone or an email, linked transitively.

Leads that share a value are each linked with the smallest of them, so a value
held by n leads costs n links, not n squared.  Leads that share nothing are
their own cluster and take no part in the search.  Components are found by
min-label propagation: each lead takes the smallest label of its neighbours,
and labels then jump to their own label's label.  Every round's result is
checkpointed to cut the lineage, and the loop stops when no label changes (one
scalar count reaches the driver per round).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmfunnel.functions.parsing import blank_to_null, stripped
from crmfunnel.schemas import ACTIVE
from crmfunnel.sources.store import TableStore

# A phone or email held by more distinct leads than this is a placeholder
# or a shared mailbox, not a person, and never links leads.
MAX_LEADS_PER_VALUE = 100


def contact_links(leads: DataFrame, max_leads_per_value: int = MAX_LEADS_PER_VALUE) -> DataFrame:
    """Pairs (lead_id, other) that link every lead with the smallest lead id that shares its phone or email.

    Values are compared after stripping surrounding white space, emails also
    in lower case; NULL and empty values, and values held by more than
    ``max_leads_per_value`` distinct leads, link nothing.  Most values belong
    to one lead, so these are left out before rows are brought together.
    """
    phone = stripped("telephone")
    email = F.lower(stripped("email"))
    held = leads.select(
        "lead_id",
        F.inline(
            F.array(
                F.struct(F.lit("phone").alias("kind"), phone.alias("value")),
                F.struct(F.lit("email").alias("kind"), email.alias("value")),
            )
        ),
    ).filter(F.col("lead_id").isNotNull() & F.col("value").isNotNull() & (F.col("value") != ""))
    ends = held.groupBy("kind", "value").agg(F.min("lead_id").alias("other"), F.max("lead_id").alias("_last"))
    shared = ends.filter(F.col("other") < F.col("_last")).drop("_last")
    edges = held.join(shared, ["kind", "value"]).distinct()
    sizes = edges.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("_n"))
    linking = sizes.filter(F.col("_n") <= max_leads_per_value).drop("_n")
    return edges.join(linking, ["kind", "value"], "left_semi").filter("lead_id != other").select("lead_id", "other").distinct()


def lead_identity_clusters(leads: DataFrame) -> DataFrame:
    """One row per distinct staged lead id: ``cluster_id`` (smallest lead id of its cluster), ``cluster_size``."""
    store = TableStore(leads.sparkSession)
    links = contact_links(leads)
    links = store.materialize(links.union(links.select("other", "lead_id")))
    labels = store.materialize(links.select("lead_id").distinct().withColumn("label", F.col("lead_id")))
    changed = 1
    while changed:
        neighbours = labels.select(F.col("lead_id").alias("other"), F.col("label").alias("offer"))
        offered = links.join(neighbours, "other").groupBy("lead_id").agg(F.min("offer").alias("offer"))
        stepped = labels.join(offered, "lead_id").select(
            "lead_id", F.least("label", "offer").alias("label"), F.col("label").alias("old")
        )
        parents = stepped.select(F.col("lead_id").alias("label"), F.col("label").alias("jump"))
        jumped = store.materialize(stepped.join(parents, "label").select("lead_id", F.least("label", "jump").alias("label"), "old"))
        changed = jumped.filter(F.col("label") != F.col("old")).count()
        labels = jumped.drop("old")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    linked = labels.join(sizes, "label")
    alone = leads.filter(F.col("lead_id").isNotNull()).select("lead_id").distinct()
    return alone.join(linked, "lead_id", "left").select(
        "lead_id",
        F.coalesce("label", "lead_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).cast("long").alias("cluster_size"),
    )


def merged_leads(leads: DataFrame, calls: DataFrame, contracts: DataFrame, clusters: DataFrame) -> DataFrame:
    """One record per person from staged leads: the cluster's smallest id and each column's latest value that is not blank.

    ``calls`` and ``contracts`` are the tables whose ``lead_id`` is already the
    surviving id (:func:`under_surviving_ids`).  The latest value comes from the
    latest created row; a row without a creation time is the oldest, and ties
    go to the larger lead id, then the larger value.
    """

    def latest(column: str) -> Column:
        value = F.col(column)
        filled = blank_to_null(value.cast("string")).isNotNull()
        return F.max_by(value, F.when(filled, F.struct("date_creation", "lead_id", value))).alias(column)

    people = (
        leads.join(clusters.select("lead_id", "cluster_id"), "lead_id")
        .groupBy("cluster_id")
        .agg(
            F.min("date_creation").alias("date_creation"),
            *[latest(c) for c in ("prenom", "nom", "telephone", "email", "source", "commercial_assigne_id")],
        )
    )
    sizes = clusters.filter(F.col("lead_id") == F.col("cluster_id")).select("cluster_id", F.col("cluster_size").alias("merged_ids"))
    called = calls.groupBy(F.col("lead_id").alias("cluster_id")).agg(F.count_distinct("appel_id").alias("calls"))
    signed = (
        contracts.filter(F.col("statut") == ACTIVE)
        .groupBy(F.col("lead_id").alias("cluster_id"))
        .agg(F.count_distinct("contrat_id").alias("active_contracts"))
    )
    joined = people.join(sizes, "cluster_id").join(called, "cluster_id", "left").join(signed, "cluster_id", "left")
    return joined.select(
        F.col("cluster_id").alias("lead_id"),
        "merged_ids",
        "prenom",
        "nom",
        "telephone",
        "email",
        "date_creation",
        "source",
        "commercial_assigne_id",
        F.coalesce("calls", F.lit(0)).alias("calls"),
        F.coalesce("active_contracts", F.lit(0)).alias("active_contracts"),
    )


def under_surviving_ids(facts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Staged calls or contracts of known leads, with ``lead_id`` replaced by the surviving id."""
    survivors = clusters.select("lead_id", "cluster_id")
    return facts.join(survivors, "lead_id").withColumn("lead_id", F.col("cluster_id")).select(*facts.columns)
