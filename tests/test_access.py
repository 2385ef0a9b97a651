"""Permission audits on a small made-up permission catalog."""

from __future__ import annotations

import pytest

from catalog_engine.operators import access as A

TABLES = [(100 + i, f"table_{i}", "U") for i in range(9)] + [(200, "anime_raw", "U"), (300, "refresh_proc", "P")]


@pytest.fixture(scope="module")
def catalog(spark):
    # Made-up principals: an administrator, an analyst served through a role, an engineer with direct grants.
    principals = spark.createDataFrame(
        [(1, "admin", "S"), (2, "analyst", "S"), (3, "engineer", "U"), (16384, "db_owner", "R"),
         (50, "analyst_role", "R"), (60, "loop_a", "R"), (61, "loop_b", "R"), (4, "looper", "S")],
        "principal_id long, name string, principal_type string")
    objects = spark.createDataFrame(TABLES, "object_id long, name string, object_type string")
    grants = [(1, 0, "BACKUP DATABASE", "G"), (1, 0, "BACKUP LOG", "G")]
    grants += [(50, t, "SELECT", "G") for t in range(100, 109)] + [(50, 300, "EXECUTE", "G")]
    grants += [(3, t, p, "G") for t in range(100, 109) for p in ["SELECT", "INSERT", "UPDATE", "DELETE", "ALTER"]]
    grants += [(3, 300, "EXECUTE", "G"), (61, 100, "SELECT", "G"), (60, 100, "SELECT", "D")]
    grants = spark.createDataFrame(grants, "principal_id long, object_id long, permission string, state string")
    members = spark.createDataFrame([(16384, 1), (50, 2), (60, 4), (61, 60), (60, 61)],
                                    "role_id long, member_id long")
    return principals, objects, grants, members


def test_direct_grant_audits(catalog):
    principals, objects, grants, _ = catalog
    rows = A.audit_user_grants(principals, grants, objects).collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_name, []).append(r)
    assert len(by_user["admin"]) == 2 and all(r.object_name is None for r in by_user["admin"])
    assert "analyst" not in by_user
    assert len(by_user["engineer"]) == 46
    table_rows = A.audit_user_table_grants(principals, grants, objects).collect()
    assert {r.user_name for r in table_rows} == {"engineer"} and len(table_rows) == 45


def test_request_labels(spark, catalog):
    principals, _, grants, members = catalog
    requests = spark.createDataFrame(
        [(1, 1, 200, "select"), (2, 2, 100, " SELECT"), (3, 2, 200, "SELECT"), (4, 3, 105, "ALTER"),
         (5, 3, 200, "SELECT"), (6, 999, 100, "SELECT"), (6, 999, 100, "SELECT"), (7, 4, 100, "SELECT")],
        "request_id long, principal_id long, object_id long, permission string")
    got = {r.request_id: (r.permission, r.allowed)
           for r in A.access_decisions(requests, principals, grants, members).collect()}
    assert got == {1: ("SELECT", True), 2: ("SELECT", True), 3: ("SELECT", False), 4: ("ALTER", True),
                   5: ("SELECT", False), 6: ("SELECT", False), 7: ("SELECT", False)}


def test_effective_permissions_follow_role_cycles(catalog):
    principals, _, grants, members = catalog
    rows = {(r.principal_id, r.object_id, r.permission): r
            for r in A.effective_permissions(principals, grants, members).collect()}
    looper = rows[(4, 100, "SELECT")]
    assert looper.denied and looper.via_role and not looper.owner
    assert rows[(2, 100, "SELECT")].via_role and not rows[(2, 100, "SELECT")].denied
    assert not rows[(3, 100, "SELECT")].via_role
    assert rows[(1, 0, "BACKUP LOG")].owner


def test_role_chains_of_any_depth_and_cycles(spark):
    # Made-up roles: a chain of 100, and three that are members of each other.
    members = spark.createDataFrame([(i + 1, i) for i in range(100)] + [(201, 200), (202, 201), (200, 202), (200, 0)],
                                    "role_id long, member_id long")
    held = A.role_closure(spark.createDataFrame([(0,), (500,)], "principal_id long"), members).collect()
    assert sorted(r.holder_id for r in held if r.principal_id == 0) == [*range(101), 200, 201, 202]
    assert [r.holder_id for r in held if r.principal_id == 500] == [500]
