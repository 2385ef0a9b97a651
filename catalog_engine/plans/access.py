"""Permission audit jobs over the exported permission catalog and the access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_engine.operators import access as A
from catalog_engine.sources.tables import read_table


def _catalog(spark: SparkSession, base_dir: str):
    return (read_table(spark, base_dir, "principals"), read_table(spark, base_dir, "permission_grants"),
            read_table(spark, base_dir, "role_members"))


def audit_user_grants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct permission grants of every database user, with object names."""
    principals, grants, _ = _catalog(spark, base_dir)
    return A.audit_user_grants(principals, grants, read_table(spark, base_dir, "securables"))


def audit_user_table_grants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct grants of every database user on user tables only."""
    principals, grants, _ = _catalog(spark, base_dir)
    return A.audit_user_table_grants(principals, grants, read_table(spark, base_dir, "securables"))


def effective_permissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, each permission held directly or through any chain of roles, and whether it is denied."""
    return A.effective_permissions(*_catalog(spark, base_dir))


def access_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each logged request labelled allowed or refused."""
    return A.access_decisions(read_table(spark, base_dir, "access_log"), *_catalog(spark, base_dir))


def denied_access_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per principal in the log: its requests, how many were refused, and whether it is known."""
    decisions = access_decisions(spark, base_dir)
    known = read_table(spark, base_dir, "principals").select("principal_id", F.lit(True).alias("_known"))
    per = decisions.groupBy("principal_id").agg(F.count(F.lit(1)).alias("requests"),
                                                F.count_if(~F.col("allowed")).alias("refused"))
    return per.join(known, "principal_id", "left").select(
        "principal_id", F.coalesce("_known", F.lit(False)).alias("known"), "requests", "refused")


def grant_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often and when each granted permission was last needed; unused grants show as 0."""
    return A.grant_usage(read_table(spark, base_dir, "access_log"), *_catalog(spark, base_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  Role chains are followed with a recursive CTE whose
# UNION (not UNION ALL) ends cycles.

def _holders_sql(users_only: bool) -> str:
    start = "SELECT principal_id, principal_id AS holder_id FROM principals"
    if users_only:
        start += " WHERE principal_type IN ('S', 'U')"
    return f"""holders(principal_id, holder_id) AS (
  {start}
  UNION
  SELECT h.principal_id, m.role_id FROM holders h JOIN role_members m ON m.member_id = h.holder_id)"""


AUDIT_USER_GRANTS_SQL = """
SELECT g.principal_id, p.name AS user_name, p.principal_type AS user_type, g.object_id, s.name AS object_name,
       g.permission, g.state
FROM permission_grants g JOIN principals p ON g.principal_id = p.principal_id AND p.principal_type IN ('S', 'U')
LEFT JOIN securables s ON g.object_id = s.object_id
"""

AUDIT_USER_TABLE_GRANTS_SQL = """
SELECT g.principal_id, p.name AS user_name, g.object_id, s.name AS table_name, g.permission, g.state
FROM permission_grants g JOIN principals p ON g.principal_id = p.principal_id AND p.principal_type IN ('S', 'U')
JOIN securables s ON g.object_id = s.object_id AND s.object_type = 'U'
"""

EFFECTIVE_PERMISSIONS_SQL = f"""
WITH RECURSIVE {_holders_sql(True)},
own AS (SELECT principal_id, bool_or(holder_id = 16384) AS owner FROM holders GROUP BY principal_id),
hg AS (SELECT h.principal_id, h.holder_id, g.object_id, upper(trim(g.permission)) AS permission, g.state
       FROM holders h JOIN permission_grants g ON g.principal_id = h.holder_id)
SELECT hg.principal_id, hg.object_id, hg.permission, bool_or(hg.state = 'D') AS denied, any_value(own.owner) AS owner,
       NOT bool_or(hg.state IN ('G', 'W') AND hg.holder_id = hg.principal_id) AS via_role
FROM hg JOIN own ON hg.principal_id = own.principal_id
GROUP BY hg.principal_id, hg.object_id, hg.permission
HAVING bool_or(hg.state IN ('G', 'W'))
"""

ACCESS_DECISIONS_SQL = f"""
WITH RECURSIVE {_holders_sql(False)},
own AS (SELECT principal_id, bool_or(holder_id = 16384) AS owner FROM holders GROUP BY principal_id),
pp AS (SELECT h.principal_id, g.object_id, upper(trim(g.permission)) AS permission,
              bool_or(g.state IN ('G', 'W')) AS granted, bool_or(g.state = 'D') AS denied
       FROM holders h JOIN permission_grants g ON g.principal_id = h.holder_id GROUP BY 1, 2, 3),
req AS (SELECT request_id, any_value(principal_id) AS principal_id, any_value(object_id) AS object_id,
               upper(trim(any_value(permission))) AS permission
        FROM access_log GROUP BY request_id)
SELECT r.request_id, r.principal_id, r.object_id, r.permission,
       coalesce(o.owner, false)
       OR ((coalesce(a.granted, false) OR coalesce(b.granted, false))
           AND NOT (coalesce(a.denied, false) OR coalesce(b.denied, false))) AS allowed
FROM req r
LEFT JOIN pp a ON a.principal_id = r.principal_id AND a.object_id = r.object_id AND a.permission = r.permission
LEFT JOIN pp b ON b.principal_id = r.principal_id AND b.object_id = 0 AND b.permission = r.permission
LEFT JOIN own o ON o.principal_id = r.principal_id
"""

DENIED_ACCESS_SUMMARY_SQL = f"""
WITH d AS ({ACCESS_DECISIONS_SQL})
SELECT d.principal_id, bool_or(p.principal_id IS NOT NULL) AS known, count(*) AS requests,
       count(*) FILTER (WHERE NOT d.allowed) AS refused
FROM d LEFT JOIN principals p ON d.principal_id = p.principal_id GROUP BY d.principal_id
"""

GRANT_USAGE_SQL = f"""
WITH RECURSIVE {_holders_sql(False)},
d AS ({ACCESS_DECISIONS_SQL}),
times AS (SELECT request_id, max(requested_at) AS requested_at FROM access_log GROUP BY request_id),
used AS (
  SELECT g.principal_id, g.object_id, g.permission, d.request_id, d.principal_id AS requester, t.requested_at
  FROM d JOIN times t ON d.request_id = t.request_id
  JOIN holders h ON h.principal_id = d.principal_id
  JOIN permission_grants g ON g.principal_id = h.holder_id AND upper(trim(g.permission)) = d.permission
                          AND (g.object_id = d.object_id OR g.object_id = 0)
  WHERE d.allowed)
SELECT g.principal_id, g.object_id, g.permission, g.state, count(DISTINCT u.request_id) AS requests,
       count(DISTINCT u.requester) AS users, max(u.requested_at) AS last_used
FROM permission_grants g
LEFT JOIN used u ON u.principal_id = g.principal_id AND u.object_id = g.object_id AND u.permission = g.permission
WHERE g.state IN ('G', 'W') GROUP BY g.principal_id, g.object_id, g.permission, g.state
"""
