"""Entity resolution over the filer references and the donor records.

Both jobs are connected components (:mod:`flowlens.operators.graph`).  Groups
of records that share a key are linked as a star to the group's smallest
member (one edge per record), never as all pairs, so a common name in a large
ZIP area adds as many edges as it has records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.expressions import donor_key, zip5
from flowlens.operators.graph import component_sizes, connected_components
from flowlens.plans.dimensions import DEDUP_KEY

# Employer values that say nothing about who the donor works for.
NON_EMPLOYERS = ["RETIRED", "NOT EMPLOYED", "SELF-EMPLOYED", "SELF", "NONE", "N/A",
                 "INFORMATION REQUESTED", "HOMEMAKER"]


def committee_candidate_components(cand: DataFrame, cmte: DataFrame) -> DataFrame:
    """Families of candidate and committee ids linked by principal-committee and candidate references."""
    edges = (cand.select(F.col("cand_id").alias("src"), F.col("cand_pcc").alias("dst"))
             .union(cmte.select(F.col("cmte_id").alias("src"), F.col("cand_id").alias("dst"))))
    nodes = (cand.select(F.col("cand_id").alias("id")).union(cand.select("cand_pcc"))
             .union(cmte.select("cmte_id")).union(cmte.select("cand_id"))
             .where(F.col("id").isNotNull()).distinct())
    comp = component_sizes(connected_components(nodes, edges))
    is_cand = cand.select(F.col("cand_id").alias("__c")).where(F.col("__c").isNotNull()).distinct()
    flagged = comp.join(is_cand, comp["id"] == is_cand["__c"], "left")
    per = flagged.groupBy("component").agg(F.count("__c").alias("candidates_in_component"))
    return comp.join(per, "component").select(
        F.col("id").alias("node_id"), F.col("component").alias("component_id"),
        F.col("component_size").cast("long"), F.col("candidates_in_component").cast("long"))


def normalize_name(c: str) -> F.Column:
    """Name with white-space runs made one space, trimmed and upper-cased (empty stays empty)."""
    return F.upper(F.trim(F.regexp_replace(F.col(c), r"\s+", " ")))


def normalize_employer(c: str = "employer") -> F.Column:
    """Employer normalized like names; NULL when empty or a non-employer value."""
    t = normalize_name(c)
    return F.when((t == "") | t.isin(NON_EMPLOYERS), F.lit(None).cast("string")).otherwise(t)


def _star_edges(records: DataFrame, key: str) -> DataFrame:
    """Each record linked to the smallest record id sharing (nname, key); both non-NULL."""
    keyed = records.where(F.col("nname").isNotNull() & F.col(key).isNotNull())
    hubs = keyed.groupBy("nname", key).agg(F.min("sub_id").alias("dst"))
    return keyed.join(hubs, ["nname", key]).select(F.col("sub_id").alias("src"), "dst")


def donor_identity_clusters(con: DataFrame) -> DataFrame:
    """Records grouped into people: same normalized name and same ZIP area or same employer, transitively."""
    records = (con.select("sub_id", normalize_name("name").alias("nname"), zip5("zip_code").alias("zip5"),
                          normalize_employer("employer").alias("nemp"))
               .dropDuplicates(["sub_id"]))
    edges = _star_edges(records, "zip5").union(_star_edges(records, "nemp"))
    comp = component_sizes(connected_components(records.select(F.col("sub_id").alias("id")), edges))
    return comp.select(F.col("id").alias("sub_id"), F.col("component").alias("cluster_id"),
                       F.col("component_size").cast("long").alias("cluster_size"))


def record_clusters(con: DataFrame, clusters: DataFrame) -> DataFrame:
    """Each deduplicated record (the eight values) with the smallest identity cluster of its copies.

    Re-reported copies of one record carry the same name, ZIP code and employer,
    so they fall in one cluster; taking the minimum makes the mapping a function.
    """
    keyed = con.select(*[c for c in DEDUP_KEY if c != "unique_donor"], donor_key().alias("unique_donor"), "sub_id")
    j = keyed.join(clusters.select("sub_id", "cluster_id"), "sub_id")
    return j.groupBy(*DEDUP_KEY).agg(F.min("cluster_id").alias("cluster_id"))


def resolved_donor_counts(rows: DataFrame, record_cluster: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of fact rows: records, donors by the exact donor key, and donors by identity cluster.

    ``rows`` carry the eight dedup values (fact rows built with them as extra
    columns); they are matched to ``record_cluster`` with NULLs equal.  The
    exact key is NULL when any of its parts is, so such donors are not counted
    by it at all; every record has a cluster, so resolved counts include them
    while merging spelling variants of one person.
    """
    rc = record_cluster.select(*[F.col(c).alias("__" + c) for c in DEDUP_KEY], "cluster_id")
    fact_cols = {"state": "donor_state", "cmte_id": "filer_id"}
    cond = None
    for c in DEDUP_KEY:
        e = F.col(fact_cols.get(c, c)).eqNullSafe(F.col("__" + c))
        cond = e if cond is None else cond & e
    j = rows.join(rc, cond, "left")
    return j.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("unique_donor").alias("donors"),
        F.count_distinct("cluster_id").alias("resolved_donors"))


def committee_family_receipts(components: DataFrame, ded: DataFrame) -> DataFrame:
    """Per family of linked candidate and committee ids: its size, its candidates, how many of its
    ids filed receipts, and their deduplicated records and money.

    Receipts are first totalled per filer (a partial aggregate, one row per filer id), so the
    join to the families is between two tables of one row per id.
    """
    per_filer = ded.groupBy("cmte_id").agg(F.count(F.lit(1)).alias("records"),
                                           F.sum("transaction_amt").alias("amount"))
    j = components.join(per_filer, components["node_id"] == per_filer["cmte_id"], "left")
    return j.groupBy("component_id").agg(
        F.max("component_size").alias("component_size"),
        F.max("candidates_in_component").alias("candidates_in_component"),
        F.count("cmte_id").alias("filers_with_receipts"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("records"),
        F.sum("amount").alias("amount"))
