"""Identity stitching: browsers linked through shared login ids.

Browsers that share a login are one person, also over several steps. Each login
links its browsers to the smallest of them, and the people are the connected
components of these links. Browsers without a login stay out of the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.components import connected_components


def stitch_user_identities(raw: DataFrame) -> DataFrame:
    """Person id (smallest browser id of its component), component size and
    distinct logins per browser."""
    known = raw.filter(F.col("user_pseudo_id").isNotNull())
    browsers = known.select(F.col("user_pseudo_id").alias("node")).distinct()
    uses = (known.filter(F.col("user_id").isNotNull())
            .select(F.col("user_pseudo_id").alias("node"), F.col("user_id").alias("login"))
            .distinct())
    first = uses.groupBy("login").agg(F.min("node").alias("first"))
    people = connected_components(uses.join(first, "login"), "node", "first")
    labels = (browsers.join(people, "node", "left")
              .select("node", F.coalesce("component", "node").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    logins = (uses.join(labels, "node").groupBy("label")
              .agg(F.count_distinct("login").alias("logins")))
    return (labels.join(sizes, "label").join(logins, "label", "left")
            .select(F.col("node").alias("user_pseudo_id"), F.col("label").alias("person_id"),
                    "component_size", F.coalesce("logins", F.lit(0)).alias("logins")))


STITCH_USER_IDENTITIES_SQL = """
WITH RECURSIVE
edges AS (SELECT DISTINCT user_pseudo_id AS node, user_id AS link FROM shop_events
          WHERE user_pseudo_id IS NOT NULL AND user_id IS NOT NULL),
pairs AS (SELECT DISTINCT a.node AS src, b.node AS dst FROM edges a JOIN edges b ON a.link = b.link),
reach(src, dst) AS (
  SELECT src, dst FROM pairs
  UNION
  SELECT r.src, p.dst FROM reach r JOIN pairs p ON p.src = r.dst
),
nodes AS (SELECT DISTINCT user_pseudo_id AS node FROM shop_events WHERE user_pseudo_id IS NOT NULL),
labels AS (SELECT n.node, least(n.node, coalesce(min(r.dst), n.node)) AS label
           FROM nodes n LEFT JOIN reach r ON r.src = n.node GROUP BY n.node)
SELECT l.node AS user_pseudo_id, l.label AS person_id,
       count(*) OVER (PARTITION BY l.label) AS component_size,
       coalesce(g.logins, 0) AS logins
FROM labels l
LEFT JOIN (SELECT l2.label, count(DISTINCT e.link) AS logins
           FROM edges e JOIN labels l2 ON l2.node = e.node GROUP BY l2.label) g
  ON g.label = l.label"""
