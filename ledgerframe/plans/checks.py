"""Integrity validation, enforcement before writes, restricted and cascading deletes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.columns import completed_years, days_div_365
from ledgerframe.operators.changes import delete
from ledgerframe.operators.rules import (
    duplicated_keys,
    missing_references,
    row_violations,
    rows_with_duplicated_key,
)
from ledgerframe.plans.sql_common import LEDGER_CTE
from ledgerframe.sources.ledger import current_ledger
from ledgerframe.sources.store import TableStore
from ledgerframe.sources.tables import load

AS_OF = dt.date(2025, 1, 1)

# Columns every staff row must fill.
STAFF_REQUIRED = ("dept_id", "salary", "email", "status", "date_of_birth")
# Allowed values of the ledger's coded columns, compared exactly.
TRANSACTION_TYPES = ("transfer", "payment", "salary", "withdrawal", "deposit", "fee")
TRANSACTION_STATUSES = ("completed", "pending", "failed", "reversed", "active")
CURRENCIES = ("KZT", "USD", "EUR", "RUB", "CNY", "GBP")
# Staff statuses the staff table allows.
STAFF_STATUSES = ("Active", "Inactive", "On Leave", "Terminated")


def _rename_key(df: DataFrame, name: str) -> DataFrame:
    return df.withColumnRenamed("_key", name)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows lacking a required value, one row per (employee, column)."""
    staff = load(spark, data_dir, "staff")
    v = row_violations(staff, "employee_id", [(c, F.col(c).isNull(), None) for c in STAFF_REQUIRED])
    return v.select(F.col("_key").alias("employee_id"), F.col("rule").alias("column_name"))


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT employee_id, '{c}' AS column_name FROM staff WHERE {c} IS NULL" for c in STAFF_REQUIRED
)


def age_rule(as_of: dt.date):
    age = completed_years(F.col("date_of_birth"), F.lit(as_of))
    return ("age_18_65", (age < 18) | (age > 65), age)


def check_range(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Non-positive salaries and ages outside 18..65 on ``as_of``."""
    staff = load(spark, data_dir, "staff")
    v = row_violations(
        staff, "employee_id",
        [("salary_positive", F.col("salary") <= 0, F.col("salary")), age_rule(as_of)],
    )
    return v.select("rule", F.col("_key").alias("employee_id"), "value")


_AGE_SQL = """(year(DATE '2025-01-01') - year(date_of_birth)
    - CASE WHEN month(DATE '2025-01-01') < month(date_of_birth)
             OR (month(DATE '2025-01-01') = month(date_of_birth) AND day(DATE '2025-01-01') < day(date_of_birth))
           THEN 1 ELSE 0 END)"""

CHECK_RANGE_SQL = f"""
SELECT 'salary_positive' AS rule, employee_id, CAST(salary AS VARCHAR) AS value FROM staff WHERE salary <= 0
UNION ALL
SELECT 'age_18_65', employee_id, CAST({_AGE_SQL} AS VARCHAR) FROM staff
WHERE {_AGE_SQL} < 18 OR {_AGE_SQL} > 65
"""


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger transactions whose type, status or currency is outside its fixed list."""
    led = current_ledger(spark, data_dir)
    rules = [
        ("type_domain", ~F.col("transaction_type").isin(*TRANSACTION_TYPES), F.col("transaction_type")),
        ("status_domain", ~F.col("transaction_status").isin(*TRANSACTION_STATUSES), F.col("transaction_status")),
        ("currency_domain", ~F.col("currency").isin(*CURRENCIES), F.col("currency")),
    ]
    return row_violations(led, "transaction_id", rules).select(
        "rule", F.col("_key").alias("transaction_id"), "value"
    )


def _in_list(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


CHECK_DOMAIN_SQL = "WITH" + LEDGER_CTE + f"""
SELECT 'type_domain' AS rule, transaction_id, transaction_type AS value FROM ledger
WHERE transaction_type NOT IN {_in_list(TRANSACTION_TYPES)}
UNION ALL
SELECT 'status_domain', transaction_id, transaction_status FROM ledger
WHERE transaction_status NOT IN {_in_list(TRANSACTION_STATUSES)}
UNION ALL
SELECT 'currency_domain', transaction_id, currency FROM ledger WHERE currency NOT IN {_in_list(CURRENCIES)}
"""


def check_cross_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-transfers, rows naming no account, and rows created before their event."""
    led = current_ledger(spark, data_dir)
    rules = [
        ("distinct_accounts", F.col("from_account_number") == F.col("to_account_number"), None),
        ("has_account", F.col("from_account_number").isNull() & F.col("to_account_number").isNull(), None),
        ("created_after_event", F.col("created_at") < F.col("transaction_date"), None),
    ]
    return row_violations(led, "transaction_id", rules).select("rule", F.col("_key").alias("transaction_id"))


CHECK_CROSS_COLUMN_SQL = "WITH" + LEDGER_CTE + """
SELECT 'distinct_accounts' AS rule, transaction_id FROM ledger WHERE from_account_number = to_account_number
UNION ALL
SELECT 'has_account', transaction_id FROM ledger WHERE from_account_number IS NULL AND to_account_number IS NULL
UNION ALL
SELECT 'created_after_event', transaction_id FROM ledger WHERE created_at < transaction_date
"""


def check_temporal(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Staff hired after ``as_of`` or younger than 18 (365-day years) at hire."""
    staff = load(spark, data_dir, "staff")
    rules = [
        ("hire_not_future", F.col("hire_date") > F.lit(as_of), None),
        ("hire_age_18", days_div_365(F.col("date_of_birth"), F.col("hire_date")) < 18, None),
    ]
    return row_violations(staff, "employee_id", rules).select("rule", F.col("_key").alias("employee_id"))


CHECK_TEMPORAL_SQL = """
SELECT 'hire_not_future' AS rule, employee_id FROM staff WHERE hire_date > DATE '2025-01-01'
UNION ALL
SELECT 'hire_age_18', employee_id FROM staff WHERE trunc((hire_date - date_of_birth) / 365) < 18
"""


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated staff emails and repeated (employee, project) assignment pairs."""
    emails = duplicated_keys(load(spark, data_dir, "staff"), ["email"]).select(
        F.lit("staff_email").alias("rule"), F.col("email").alias("key_value"), "n_rows"
    )
    pairs = duplicated_keys(load(spark, data_dir, "assignments"), ["employee_id", "project_id"]).select(
        F.lit("assignment_pair").alias("rule"),
        F.concat_ws("/", F.col("employee_id").cast("string"), F.col("project_id").cast("string")).alias("key_value"),
        "n_rows",
    )
    return emails.unionByName(pairs)


CHECK_UNIQUE_SQL = """
SELECT 'staff_email' AS rule, email AS key_value, count(*) AS n_rows FROM staff
WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'assignment_pair', employee_id || '/' || project_id, count(*) FROM assignments
WHERE employee_id IS NOT NULL AND project_id IS NOT NULL GROUP BY employee_id, project_id HAVING count(*) > 1
"""


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ledger transaction ids that are NULL or on more than one row."""
    raw = load(spark, data_dir, "ledger_txns")
    g = raw.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("created_at").alias("n_versions")
    )
    return g.where((F.col("n_rows") > 1) | F.col("transaction_id").isNull())


CHECK_PRIMARY_KEY_SQL = """
SELECT transaction_id, count(*) AS n_rows, count(DISTINCT created_at) AS n_versions FROM ledger_txns
GROUP BY transaction_id HAVING count(*) > 1 OR transaction_id IS NULL
"""


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent, across the workforce tables."""
    staff = load(spark, data_dir, "staff")
    dept = load(spark, data_dir, "departments")
    projects = load(spark, data_dir, "projects")
    asg = load(spark, data_dir, "assignments")
    checks = [
        ("staff_dept", staff, "employee_id", "dept_id", dept, "dept_id"),
        ("staff_manager", staff, "employee_id", "manager_id", staff, "employee_id"),
        ("project_dept", projects, "project_id", "dept_id", dept, "dept_id"),
        ("assignment_employee", asg, "assignment_id", "employee_id", staff, "employee_id"),
        ("assignment_project", asg, "assignment_id", "project_id", projects, "project_id"),
    ]
    parts = [
        missing_references(child, ref, parent, pk).select(
            F.lit(rule).alias("rule"), F.col(cid).alias("child_id"), F.col(ref).cast("bigint").alias("missing_ref")
        )
        for rule, child, cid, ref, parent, pk in checks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CHECK_FOREIGN_KEY_SQL = """
SELECT 'staff_dept' AS rule, employee_id AS child_id, CAST(dept_id AS BIGINT) AS missing_ref FROM staff
WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments)
UNION ALL SELECT 'staff_manager', employee_id, manager_id FROM staff
WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT employee_id FROM staff)
UNION ALL SELECT 'project_dept', project_id, dept_id FROM projects
WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments)
UNION ALL SELECT 'assignment_employee', assignment_id, employee_id FROM assignments
WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM staff)
UNION ALL SELECT 'assignment_project', assignment_id, project_id FROM assignments
WHERE project_id IS NOT NULL AND project_id NOT IN (SELECT project_id FROM projects)
"""


def delete_restrict(spark: SparkSession, data_dir: str, status: str = "Cancelled") -> DataFrame:
    """Assignments blocking the delete of projects with ``status``; the delete runs only when none block."""
    projects = load(spark, data_dir, "projects")
    targets = projects.where(F.col("status") == status).select("project_id")
    blocking = load(spark, data_dir, "assignments").join(targets, "project_id", "left_semi").select(
        "assignment_id", "project_id"
    )
    if blocking.isEmpty():
        kept, _ = delete(projects, F.col("status") == status)
        TableStore.of(spark, data_dir).write("projects", kept)
    return blocking


DELETE_RESTRICT_SQL = """
SELECT a.assignment_id, a.project_id FROM assignments a
WHERE a.project_id IN (SELECT project_id FROM projects WHERE status = 'Cancelled')
"""

DEFAULT_DEPTS = (101, 102, 103)


def cascade_plan(
    departments: DataFrame, projects: DataFrame, assignments: DataFrame, dept_ids: Sequence[int]
) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Kept and deleted rows of each table when ``dept_ids`` are deleted, parents first."""
    wanted = F.col("dept_id").isin(*dept_ids)
    kept_d, gone_d = delete(departments, wanted)
    kept_p, gone_p = delete(projects, wanted)
    gone_ids = gone_p.select("project_id")
    gone_a = assignments.join(gone_ids, "project_id", "left_semi")
    kept_a = assignments.join(gone_ids, "project_id", "left_anti")
    return {
        "departments": (kept_d, gone_d.select(F.col("dept_id").cast("bigint").alias("row_id"))),
        "projects": (kept_p, gone_p.select(F.col("project_id").alias("row_id"))),
        "assignments": (kept_a, gone_a.select(F.col("assignment_id").alias("row_id"))),
    }


def cascade_delete_run(spark: SparkSession, data_dir: str, dept_ids: Sequence[int] = DEFAULT_DEPTS) -> DataFrame:
    """Delete departments, their projects and those projects' assignments; write all three or none."""
    plan = cascade_plan(
        load(spark, data_dir, "departments"), load(spark, data_dir, "projects"),
        load(spark, data_dir, "assignments"), dept_ids,
    )
    orphans = plan["assignments"][0].join(
        plan["projects"][1].withColumnRenamed("row_id", "project_id"), "project_id", "left_semi"
    )
    if not orphans.isEmpty():
        raise RuntimeError("cascade would leave assignments of deleted projects")
    TableStore.of(spark, data_dir).write_all({name: (kept, ()) for name, (kept, _) in plan.items()})
    parts = [gone.select(F.lit(name).alias("table_name"), "row_id") for name, (_, gone) in plan.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


CASCADE_DELETE_RUN_SQL = """
SELECT 'departments' AS table_name, CAST(dept_id AS BIGINT) AS row_id FROM departments WHERE dept_id IN (101, 102, 103)
UNION ALL SELECT 'projects', project_id FROM projects WHERE dept_id IN (101, 102, 103)
UNION ALL SELECT 'assignments', assignment_id FROM assignments
WHERE project_id IN (SELECT project_id FROM projects WHERE dept_id IN (101, 102, 103))
"""


def staff_violations(staff: DataFrame, departments: DataFrame, as_of: dt.date) -> DataFrame:
    """``(rule, employee_id)`` for every rule of the staff table that a row breaks."""
    row_rules = [
        ("not_null_first_name", F.col("first_name").isNull(), None),
        ("not_null_last_name", F.col("last_name").isNull(), None),
        ("not_null_hire_date", F.col("hire_date").isNull(), None),
        ("salary_positive", F.col("salary") <= 0, None),
        age_rule(as_of)[:2] + (None,),
        ("hire_not_future", F.col("hire_date") > F.lit(as_of), None),
        ("status_domain", ~F.col("status").isin(*STAFF_STATUSES), None),
        ("pk_employee_id", F.col("employee_id").isNull(), None),
    ]
    rows = row_violations(staff, "employee_id", row_rules).select("rule", F.col("_key").alias("employee_id"))
    dup_pk = rows_with_duplicated_key(staff, ["employee_id"]).select(
        F.lit("pk_employee_id").alias("rule"), "employee_id"
    )
    dup_email = rows_with_duplicated_key(staff, ["email"]).select(
        F.lit("email_unique").alias("rule"), "employee_id"
    )
    fk_dept = missing_references(staff, "dept_id", departments, "dept_id").select(
        F.lit("fk_dept").alias("rule"), "employee_id"
    )
    fk_manager = missing_references(staff, "manager_id", staff, "employee_id").select(
        F.lit("fk_manager").alias("rule"), "employee_id"
    )
    return rows.unionByName(dup_pk).unionByName(dup_email).unionByName(fk_dept).unionByName(fk_manager).distinct()


class BatchRejected(ValueError):
    """A batch broke the table rules in reject mode; nothing was written."""


def enforce_staff(
    spark: SparkSession, staff: DataFrame, departments: DataFrame, as_of: dt.date, mode: str, store: TableStore
) -> DataFrame:
    """Check the whole batch first; then reject it whole or quarantine the violating rows."""
    if mode not in ("reject", "quarantine"):
        raise ValueError("mode must be 'reject' or 'quarantine'")
    violations = staff_violations(staff, departments, as_of).persist()
    if mode == "reject":
        if not violations.isEmpty():
            raise BatchRejected("the staff batch breaks the staff table rules")
        store.write("staff", staff)
        return violations
    bad_keys = violations.select("employee_id")
    good = staff.where(F.col("employee_id").isNotNull()).join(bad_keys, "employee_id", "left_anti")
    rules = violations.groupBy("employee_id").agg(F.sort_array(F.collect_set("rule")).alias("rules"))
    quarantined = staff.join(rules, staff["employee_id"].eqNullSafe(rules["employee_id"])).drop(rules["employee_id"])
    store.write_all({"staff": (good, ()), "staff_quarantine": (quarantined, ())})
    return violations


def integrity_enforce(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, mode: str = "quarantine"
) -> DataFrame:
    """Check a staff batch against all rules of the staff table before writing it."""
    return enforce_staff(
        spark, load(spark, data_dir, "staff"), load(spark, data_dir, "departments"), as_of, mode,
        TableStore.of(spark, data_dir),
    )


INTEGRITY_ENFORCE_SQL = f"""
WITH s AS (SELECT *, {_AGE_SQL} AS age FROM staff)
SELECT DISTINCT rule, employee_id FROM (
    SELECT 'pk_employee_id' AS rule, employee_id FROM s WHERE employee_id IS NULL
       OR employee_id IN (SELECT employee_id FROM staff GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'not_null_first_name', employee_id FROM s WHERE first_name IS NULL
    UNION ALL SELECT 'not_null_last_name', employee_id FROM s WHERE last_name IS NULL
    UNION ALL SELECT 'not_null_hire_date', employee_id FROM s WHERE hire_date IS NULL
    UNION ALL SELECT 'salary_positive', employee_id FROM s WHERE salary <= 0
    UNION ALL SELECT 'age_18_65', employee_id FROM s WHERE age < 18 OR age > 65
    UNION ALL SELECT 'hire_not_future', employee_id FROM s WHERE hire_date > DATE '2025-01-01'
    UNION ALL SELECT 'status_domain', employee_id FROM s WHERE status NOT IN {_in_list(STAFF_STATUSES)}
    UNION ALL SELECT 'email_unique', employee_id FROM s
        WHERE email IN (SELECT email FROM staff WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'fk_dept', employee_id FROM s
        WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments)
    UNION ALL SELECT 'fk_manager', employee_id FROM s
        WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT employee_id FROM staff WHERE employee_id IS NOT NULL)
)
"""


@dataclass(frozen=True)
class Constraint:
    """A rule that the rows of ``table`` must keep.

    ``rule`` is ``not_null``, ``unique`` (the columns together), ``min`` (``value`` is the least allowed), ``one_of`` (``value`` lists
    the allowed values) or ``exists`` (``value`` is the pair of a table and its column). Only ``not_null`` objects to NULLs.
    """

    name: str
    table: str
    rule: str
    columns: tuple[str, ...]
    value: Any = None

    def violations(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """The rows that break the rule."""
        rows = load(spark, data_dir, self.table)
        if self.rule == "unique":
            return rows_with_duplicated_key(rows, self.columns)
        column, *more = self.columns
        if more:
            raise ValueError(f"{self.name}: the rule {self.rule} takes one column")
        if self.rule == "not_null":
            return rows.where(F.col(column).isNull())
        if self.rule == "min":
            return rows.where(F.col(column) < self.value)
        if self.rule == "one_of":
            return rows.where(~F.col(column).isin(*self.value))
        if self.rule == "exists":
            parent, key = self.value
            return missing_references(rows, column, load(spark, data_dir, parent), key)
        raise ValueError(f"{self.name}: unknown rule {self.rule}")


BANK_CONSTRAINTS = (
    Constraint("account_currency", "bank_accounts", "not_null", ("currency",)),
    Constraint("account_email", "bank_accounts", "unique", ("email",)),
    Constraint("account_balance", "bank_accounts", "min", ("balance",), 0),
    Constraint("request_currency", "transfer_requests", "one_of", ("currency",), ("KZT", "USD", "EUR", "RUB", "CNY")),
    Constraint("request_receiver", "transfer_requests", "exists", ("to_account_number",), ("bank_accounts", "account_number")),
    Constraint("assignment_once", "assignments", "unique", ("employee_id", "project_id", "assignment_date")),
)


def constraint_audit(spark: SparkSession, data_dir: str, constraints: Sequence[Constraint] = BANK_CONSTRAINTS) -> DataFrame:
    """Every row that breaks one of the declared constraints, named by the value of its table's first column."""
    found = []
    for c in constraints:
        rows = c.violations(spark, data_dir)
        first = load(spark, data_dir, c.table).columns[0]
        found.append(rows.select(
            F.lit(c.name).alias("constraint_name"), F.lit(c.table).alias("table_name"), F.col(first).cast("string").alias("row_key")
        ).distinct())
    return reduce(DataFrame.unionByName, found)


CONSTRAINT_AUDIT_SQL = """
SELECT 'account_currency' AS constraint_name, 'bank_accounts' AS table_name, CAST(account_id AS VARCHAR) AS row_key
FROM bank_accounts WHERE currency IS NULL
UNION SELECT 'account_email', 'bank_accounts', CAST(account_id AS VARCHAR)
FROM bank_accounts WHERE email IN (SELECT email FROM bank_accounts GROUP BY 1 HAVING count(*) > 1)
UNION SELECT 'account_balance', 'bank_accounts', CAST(account_id AS VARCHAR) FROM bank_accounts WHERE balance < 0
UNION SELECT 'request_currency', 'transfer_requests', CAST(request_id AS VARCHAR)
FROM transfer_requests WHERE currency NOT IN ('KZT', 'USD', 'EUR', 'RUB', 'CNY')
UNION SELECT 'request_receiver', 'transfer_requests', CAST(request_id AS VARCHAR)
FROM transfer_requests r WHERE to_account_number IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM bank_accounts a WHERE a.account_number = r.to_account_number)
UNION SELECT 'assignment_once', 'assignments', CAST(assignment_id AS VARCHAR)
FROM (SELECT *, count(*) OVER (PARTITION BY employee_id, project_id, assignment_date) AS n FROM assignments)
WHERE n > 1 AND employee_id IS NOT NULL AND project_id IS NOT NULL AND assignment_date IS NOT NULL
"""
