"""Employer-name clustering: spellings of one company linked through offers and a normal form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.operators.components import connected_components


def company_key(name) -> F.Column:
    """Name without the board's suffixes, no-break spaces as spaces, lower-cased, spaces collapsed."""
    s = F.regexp_replace(name, " O firmie| About the company", "")
    s = F.regexp_replace(s, "\u00a0", " ")
    s = F.regexp_replace(F.lower(s), r"(?U)\s+", " ")
    return F.regexp_replace(s, r"^ | $", "")


def company_alias_clusters(enriched: DataFrame) -> DataFrame:
    """One row per distinct non-NULL company name with its cluster.

    Names are linked when they share an offer id or a normalised key. The
    graph joins each name to an offer node and a key node (never name to
    name), so its size is linear in the rows; components come from
    :func:`connected_components`. ``cluster_id`` is the smallest name of the
    cluster, ``n_offers`` the distinct offers carrying any of its names.
    """
    rows = enriched.where(F.col("company_name").isNotNull()).select("company_name", "offer_id").distinct()
    name_node = F.concat(F.lit("n:"), F.col("company_name"))
    edges = rows.select(name_node.alias("src"), F.concat(F.lit("k:"), company_key(F.col("company_name"))).alias("dst")) \
        .unionByName(rows.where(F.col("offer_id").isNotNull())
                     .select(name_node.alias("src"), F.concat(F.lit("o:"), F.col("offer_id")).alias("dst")))
    comps = connected_components(edges)
    names = comps.where(F.col("node").startswith("n:")).select(
        F.expr("substring(node, 3)").alias("company_name"), "component")
    offers = comps.where(F.col("node").startswith("o:")).groupBy("component").agg(F.count(F.lit(1)).alias("n_offers"))
    per_cluster = names.groupBy("component").agg(
        F.min("company_name").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
    out = names.join(per_cluster, "component").join(offers, "component", "left")
    return out.select("company_name", "cluster_id", "cluster_size",
                      F.coalesce(F.col("n_offers"), F.lit(0)).cast("long").alias("n_offers"))



# Unicode white space, as Java's (?U)\s matches it, written for DuckDB's regular expressions.
_WHITE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

COMPANY_ALIAS_CLUSTERS_SQL = f"""
WITH RECURSIVE rws AS (SELECT DISTINCT company_name, offer_id FROM enriched_offers WHERE company_name IS NOT NULL),
names AS (SELECT DISTINCT company_name FROM rws),
keys AS (SELECT company_name,
                trim(regexp_replace(lower(replace(regexp_replace(company_name, ' O firmie| About the company', '', 'g'),
                     chr(160), ' ')), '{_WHITE}', ' ', 'g'), ' ') AS k FROM names),
edges AS (SELECT a.company_name AS src, b.company_name AS dst FROM rws a JOIN rws b ON a.offer_id = b.offer_id
          UNION SELECT a.company_name, b.company_name FROM keys a JOIN keys b ON a.k = b.k),
reach(src, dst) AS (SELECT src, dst FROM edges
                    UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
cl AS (SELECT src AS company_name, min(dst) AS cluster_id FROM reach GROUP BY 1),
sizes AS (SELECT cluster_id, count(*) AS cluster_size FROM cl GROUP BY 1),
offers AS (SELECT cl.cluster_id, count(DISTINCT rws.offer_id) AS n_offers FROM cl JOIN rws USING (company_name)
           GROUP BY 1)
SELECT cl.company_name, cl.cluster_id, sizes.cluster_size, coalesce(offers.n_offers, 0) AS n_offers
FROM cl JOIN sizes USING (cluster_id) LEFT JOIN offers USING (cluster_id)"""
