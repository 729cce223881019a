"""Entitlement audit over the log of access-control statements.

Reports who holds what; it enforces nothing. Statements apply in ``seq``
order and repeated deliveries of a seq count once. The net effect of grants
and revokes is the latest statement per (grantee, object, privilege),
computed with ``max_by`` in a partially aggregated group-by. Role membership
is closed transitively by semi-naive rounds (:mod:`ledgerframe.operators.graph`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators.graph import transitive_closure
from ledgerframe.operators.rangejoin import join_earlier
from ledgerframe.sources.store import TableStore
from ledgerframe.sources.tables import load

# The seven table privileges that ALL stands for.
ALL_PRIVILEGES = ("SELECT", "INSERT", "UPDATE", "DELETE", "TRUNCATE", "REFERENCES", "TRIGGER")
# The object name of a schema-wide grant.
SCHEMA_WILDCARD = "ALL TABLES IN SCHEMA public"


def acl_statements(events: DataFrame) -> DataFrame:
    return events.dropDuplicates(["seq"])


def created_objects(stmts: DataFrame) -> DataFrame:
    """``(object_name, created_seq)``: the first CREATE of every object."""
    return stmts.where(F.col("action") == "CREATE").groupBy("object_name").agg(F.min("seq").alias("created_seq"))


def _privileges(privilege) -> F.Column:
    p = F.upper(privilege)
    return F.when(p == "ALL", F.array(*[F.lit(x) for x in ALL_PRIVILEGES])).otherwise(F.array(p))


def current_grants(stmts: DataFrame) -> DataFrame:
    """``(grantee, object_name, privilege, via)`` held directly; via is 'owner' or 'grant'."""
    objects = created_objects(stmts)
    gr = (
        stmts.where(F.col("action").isin("GRANT", "REVOKE") & F.col("privilege").isNotNull())
        .withColumn("privilege", F.explode(_privileges(F.col("privilege"))))
        .select("grantee", "object_name", "seq", "action", "privilege")
    )
    # Of all schema-wide statements, only the last per grantee and privilege can decide.
    schema_wide = gr.where(F.col("object_name") == SCHEMA_WILDCARD).groupBy("grantee", "privilege").agg(
        F.max("seq").alias("seq"), F.max_by("action", "seq").alias("action")
    )
    overruled = schema_wide.select(
        F.col("grantee").alias("_grantee"), F.col("privilege").alias("_privilege"), F.col("seq").alias("_wide_seq")
    )
    specific = (
        gr.where(F.col("object_name") != SCHEMA_WILDCARD)
        .join(objects, "object_name")
        .where(F.col("created_seq") < F.col("seq"))
        .join(overruled, F.col("grantee").eqNullSafe(F.col("_grantee")) & (F.col("privilege") == F.col("_privilege")), "left")
        .where(F.col("_wide_seq").isNull() | (F.col("_wide_seq") < F.col("seq")))
    )
    expanded = join_earlier(schema_wide.where(F.col("action") == "GRANT"), objects, "seq", "created_seq")
    cols = ["grantee", "object_name", "seq", "action", "privilege"]
    latest = specific.select(*cols).unionByName(expanded.select(*cols)).groupBy(
        "grantee", "object_name", "privilege"
    ).agg(F.max_by("action", "seq").alias("last"))
    granted = latest.where(F.col("last") == "GRANT").select(
        "grantee", "object_name", "privilege", F.lit("grant").alias("via")
    )
    ownership = stmts.where(F.col("action").isin("CREATE", "OWNER TO")).join(objects, "object_name").where(
        (F.col("action") == "CREATE") | (F.col("created_seq") < F.col("seq"))
    )
    owners = ownership.groupBy("object_name").agg(F.max_by("grantee", "seq").alias("grantee"))
    owned = owners.select(
        "grantee", "object_name", F.explode(F.array(*[F.lit(x) for x in ALL_PRIVILEGES])).alias("privilege"),
        F.lit("owner").alias("via"),
    )
    return granted.unionByName(owned).groupBy("grantee", "object_name", "privilege").agg(
        F.max("via").alias("via")
    )


def direct_memberships(stmts: DataFrame) -> DataFrame:
    """``(member, role)`` pairs whose latest membership statement is a GRANT ROLE."""
    m = stmts.where(F.col("action").isin("GRANT ROLE", "REVOKE ROLE"))
    latest = m.groupBy("grantee", "role_name").agg(F.max_by("action", "seq").alias("last"))
    return latest.where(F.col("last") == "GRANT ROLE").select(
        F.col("grantee").alias("member"), F.col("role_name").alias("role")
    )


def role_memberships(stmts: DataFrame, reject_cycles: bool = False) -> DataFrame:
    return transitive_closure(direct_memberships(stmts), "member", "role", reject_cycles=reject_cycles)


def effective(grants: DataFrame, closure: DataFrame) -> DataFrame:
    """Privileges held directly or through any role a grantee belongs to."""
    own = grants.select("grantee", "object_name", "privilege", F.lit(True).alias("direct"))
    via_role = closure.join(grants, closure["role"] == grants["grantee"]).select(
        closure["member"].alias("grantee"), "object_name", "privilege", F.lit(False).alias("direct")
    )
    return own.unionByName(via_role).groupBy("grantee", "object_name", "privilege").agg(
        F.max("direct").alias("direct")
    )


def grants_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net privileges and ownership held directly after all statements."""
    return current_grants(acl_statements(load(spark, data_dir, "acl_events")))


def role_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every role each user or role belongs to, with the shortest chain length."""
    return role_memberships(acl_statements(load(spark, data_dir, "acl_events")))


def effective_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who may do what on which object, counting inherited privileges."""
    stmts = acl_statements(load(spark, data_dir, "acl_events"))
    return effective(current_grants(stmts), role_memberships(stmts))


def entitlement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild grants, role closure and effective privileges; publish all three tables together.

    A membership cycle raises before anything is written.
    """
    stmts = acl_statements(load(spark, data_dir, "acl_events"))
    grants = current_grants(stmts)
    closure = role_memberships(stmts, reject_cycles=True)
    tables = TableStore.of(spark, data_dir).write_all(
        {
            "grants_current": (grants, ()),
            "role_closure": (closure, ()),
            "effective_privileges": (effective(grants, closure), ()),
        }
    )
    return tables["effective_privileges"]


_PRIVS = "[" + ", ".join(f"'{p}'" for p in ALL_PRIVILEGES) + "]"

_GRANTS_CTE = f"""
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS _r FROM acl_events) WHERE _r = 1),
c AS (SELECT object_name, min(seq) AS cs FROM s WHERE action = 'CREATE' GROUP BY 1),
g AS (
    SELECT s.seq, s.action, s.grantee, c.object_name, upper(s.privilege) AS p
    FROM s JOIN c ON (s.object_name = c.object_name OR s.object_name = '{SCHEMA_WILDCARD}') AND c.cs < s.seq
    WHERE s.action IN ('GRANT', 'REVOKE') AND s.privilege IS NOT NULL
),
gp AS (SELECT seq, action, grantee, object_name, unnest(CASE WHEN p = 'ALL' THEN {_PRIVS} ELSE [p] END) AS privilege FROM g),
latest AS (SELECT grantee, object_name, privilege, arg_max(action, seq) AS a FROM gp GROUP BY ALL),
own AS (
    SELECT c.object_name, arg_max(s.grantee, s.seq) AS owner FROM s JOIN c ON s.object_name = c.object_name
    WHERE s.action = 'CREATE' OR (s.action = 'OWNER TO' AND c.cs < s.seq) GROUP BY 1
),
u AS (
    SELECT grantee, object_name, privilege, 'grant' AS via FROM latest WHERE a = 'GRANT'
    UNION ALL SELECT owner, object_name, unnest({_PRIVS}), 'owner' FROM own
),
gc AS (SELECT grantee, object_name, privilege, max(via) AS via FROM u GROUP BY ALL),
m AS (
    SELECT grantee AS member, role_name AS role FROM s WHERE action IN ('GRANT ROLE', 'REVOKE ROLE')
    GROUP BY 1, 2 HAVING arg_max(action, seq) = 'GRANT ROLE'
),
cl(member, role, depth) AS (
    SELECT member, role, 1 FROM m
    UNION SELECT cl.member, m.role, cl.depth + 1 FROM cl JOIN m ON m.member = cl.role WHERE cl.depth < 64
),
rc AS (SELECT member, role, CAST(min(depth) AS INTEGER) AS depth FROM cl WHERE member <> role GROUP BY 1, 2)"""

GRANTS_CURRENT_SQL = "WITH RECURSIVE" + _GRANTS_CTE + "\nSELECT * FROM gc"

ROLE_CLOSURE_SQL = "WITH RECURSIVE" + _GRANTS_CTE + "\nSELECT * FROM rc"

EFFECTIVE_PRIVILEGES_SQL = "WITH RECURSIVE" + _GRANTS_CTE + """
SELECT grantee, object_name, privilege, bool_or(direct) AS direct FROM (
    SELECT grantee, object_name, privilege, TRUE AS direct FROM gc
    UNION ALL
    SELECT rc.member, gc.object_name, gc.privilege, FALSE FROM rc JOIN gc ON gc.grantee = rc.role
) GROUP BY ALL
"""

ENTITLEMENT_AUDIT_SQL = EFFECTIVE_PRIVILEGES_SQL
