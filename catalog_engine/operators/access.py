"""Permission audits over exported catalog tables: direct grants, effective permissions, request labels.

These report on access, they never enforce it.  Role membership is followed to
any depth by joining the reachable roles with themselves (each round doubles the
depth, and a round that adds nothing is the last, so cycles end).  The permission catalog has a fixed size
while the access log grows; the per-(principal, object, permission) summary the
log is joined to therefore stays small, and AQE broadcasts it at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_engine.session import ensure_checkpoint_dir

OWNER_ROLE_ID = 16384  # the fixed database-owner role
USER_TYPES = ("S", "U")  # SQL users and external users; 'R' is a role
GRANTING_STATES = ("G", "W")  # grant, and grant with grant option
DENY_STATE = "D"
DATABASE_OBJECT_ID = 0


def norm_permission(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def role_closure(principal_ids: DataFrame, memberships: DataFrame) -> DataFrame:
    """(principal_id, holder_id): each principal itself and every role reachable through memberships.

    The reachable roles are checkpointed after every round, so neither the plan nor
    a lost executor's work grows with the depth.
    """
    ensure_checkpoint_dir(memberships.sparkSession)
    reach = (memberships.select(F.col("member_id").alias("principal_id"), F.col("role_id").alias("holder_id"))
             .distinct().checkpoint())
    size, before = reach.count(), 0
    while size > before:
        further = reach.select(F.col("principal_id").alias("holder_id"), F.col("holder_id").alias("further_id"))
        longer = reach.join(further, "holder_id").select("principal_id", F.col("further_id").alias("holder_id"))
        reach = reach.unionByName(longer).distinct().checkpoint()
        size, before = reach.count(), size
    own = principal_ids.select("principal_id").distinct()
    return own.select("principal_id", F.col("principal_id").alias("holder_id")).unionByName(
        reach.join(own, "principal_id", "left_semi")).distinct()


def _holder_grants(closure: DataFrame, grants: DataFrame) -> DataFrame:
    g = grants.select(F.col("principal_id").alias("holder_id"), "object_id",
                      norm_permission("permission").alias("permission"), "state")
    return closure.join(g, "holder_id")


def effective_permissions(principals: DataFrame, grants: DataFrame, memberships: DataFrame) -> DataFrame:
    """Per user: every (object, permission) granted directly or through roles, with deny and owner flags."""
    users = principals.filter(F.col("principal_type").isin(list(USER_TYPES))).select("principal_id")
    closure = role_closure(users, memberships)
    owners = closure.groupBy("principal_id").agg(F.max(F.col("holder_id") == OWNER_ROLE_ID).alias("owner"))
    granting = F.col("state").isin(list(GRANTING_STATES))
    per_perm = _holder_grants(closure, grants).groupBy("principal_id", "object_id", "permission").agg(
        F.max(granting).alias("_granted"),
        F.max(F.col("state") == DENY_STATE).alias("denied"),
        F.max(granting & (F.col("holder_id") == F.col("principal_id"))).alias("_direct"),
    )
    return (per_perm.filter("_granted").join(owners, "principal_id")
            .select("principal_id", "object_id", "permission", "denied", "owner",
                    (~F.col("_direct")).alias("via_role")))


def permission_summary(principals: DataFrame, grants: DataFrame, memberships: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per (principal, object, permission): granted/denied by any holder; per principal: owner flag)."""
    return summarize_holders(role_closure(principals.select("principal_id"), memberships), grants)


def summarize_holders(closure: DataFrame, grants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The same from a role closure that is already at hand."""
    owners = closure.groupBy("principal_id").agg(F.max(F.col("holder_id") == OWNER_ROLE_ID).alias("owner"))
    per_perm = _holder_grants(closure, grants).groupBy("principal_id", "object_id", "permission").agg(
        F.max(F.col("state").isin(list(GRANTING_STATES))).alias("granted"),
        F.max(F.col("state") == DENY_STATE).alias("denied"),
    )
    return per_perm, owners


def label_requests(requests: DataFrame, per_perm: DataFrame, owners: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Allowed when the owner role is a holder, else when some holder grants the permission on the
    object or database-wide and no holder denies it on either.  Unknown principals are refused.  ``keep`` names further columns to hand on."""
    req = requests.select(*keep, "request_id", "principal_id", "object_id", norm_permission("permission").alias("permission"))
    on_obj = per_perm.select("principal_id", "object_id", "permission",
                             F.col("granted").alias("_g_obj"), F.col("denied").alias("_d_obj"))
    on_db = per_perm.filter(F.col("object_id") == DATABASE_OBJECT_ID).select(
        "principal_id", "permission", F.col("granted").alias("_g_db"), F.col("denied").alias("_d_db"))
    joined = (req.join(on_obj, ["principal_id", "object_id", "permission"], "left")
              .join(on_db, ["principal_id", "permission"], "left")
              .join(owners, "principal_id", "left"))
    granted = F.coalesce(F.col("_g_obj"), F.lit(False)) | F.coalesce(F.col("_g_db"), F.lit(False))
    denied = F.coalesce(F.col("_d_obj"), F.lit(False)) | F.coalesce(F.col("_d_db"), F.lit(False))
    allowed = F.coalesce(F.col("owner"), F.lit(False)) | (granted & ~denied)
    return joined.select("request_id", "principal_id", "object_id", "permission", allowed.alias("allowed"), *keep)


def access_decisions(log: DataFrame, principals: DataFrame, grants: DataFrame, memberships: DataFrame) -> DataFrame:
    """One label per distinct request_id of the access log (repeated deliveries count once)."""
    per_perm, owners = permission_summary(principals, grants, memberships)
    return label_requests(log.dropDuplicates(["request_id"]), per_perm, owners)


def grant_usage(log: DataFrame, principals: DataFrame, grants: DataFrame, memberships: DataFrame) -> DataFrame:
    """Per permission granted: the allowed requests that it covers, their users, and the latest of them.

    Whether a request is allowed depends only on who asks for what, so the log is first
    reduced to one row per principal, object and permission.  A database-wide grant
    covers requests for any object, and a grant to a role those of all who reach the role.
    """
    closure = role_closure(principals.select("principal_id"), memberships)
    asked = (log.dropDuplicates(["request_id"])
             .groupBy("principal_id", "object_id", norm_permission("permission").alias("permission"))
             .agg(F.min("request_id").alias("request_id"), F.count(F.lit(1)).alias("requests"),
                  F.max("requested_at").alias("last_used")))
    allowed = label_requests(asked, *summarize_holders(closure, grants), keep=("requests", "last_used")).filter("allowed")
    covering = F.explode(F.array_distinct(F.array("object_id", F.lit(DATABASE_OBJECT_ID).cast("long"))))
    used = (allowed.select("principal_id", "permission", "requests", "last_used", covering.alias("object_id"))
            .join(closure, "principal_id").groupBy("holder_id", "object_id", "permission")
            .agg(F.sum("requests").alias("requests"), F.count_distinct("principal_id").alias("users"),
                 F.max("last_used").alias("last_used"))
            .select(F.col("holder_id").alias("_holder"), F.col("object_id").alias("_object"),
                    F.col("permission").alias("_permission"), "requests", "users", "last_used"))
    given = grants.filter(F.col("state").isin(list(GRANTING_STATES)))
    same = ((F.col("principal_id") == F.col("_holder")) & (F.col("object_id") == F.col("_object"))
            & (norm_permission("permission") == F.col("_permission")))
    return given.join(used, same, "left").select(
        "principal_id", "object_id", "permission", "state", F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
        F.coalesce("users", F.lit(0)).cast("long").alias("users"), "last_used")


def audit_user_grants(principals: DataFrame, grants: DataFrame, objects: DataFrame) -> DataFrame:
    """Every direct grant of every user, with the object's name where one matches (NULL otherwise)."""
    users = principals.filter(F.col("principal_type").isin(list(USER_TYPES))).select(
        "principal_id", F.col("name").alias("user_name"), F.col("principal_type").alias("user_type"))
    names = objects.select("object_id", F.col("name").alias("object_name"))
    return (grants.join(users, "principal_id").join(names, "object_id", "left")
            .select("principal_id", "user_name", "user_type", "object_id", "object_name", "permission", "state"))


def audit_user_table_grants(principals: DataFrame, grants: DataFrame, objects: DataFrame) -> DataFrame:
    """Every direct grant of every user on user tables (object type 'U')."""
    users = principals.filter(F.col("principal_type").isin(list(USER_TYPES))).select(
        "principal_id", F.col("name").alias("user_name"))
    tables = objects.filter(F.col("object_type") == "U").select("object_id", F.col("name").alias("table_name"))
    return (grants.join(users, "principal_id").join(tables, "object_id")
            .select("principal_id", "user_name", "object_id", "table_name", "permission", "state"))
