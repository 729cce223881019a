"""Table-change jobs: updates, deletes, inserts and archiving that return affected rows.

Each job computes the new table contents and the changed rows from the
stored tables, checks that every new value fits its declared type, and only
then publishes the table through :class:`TableStore`; a failed
check writes nothing. Inserts write the new rows alone. Given a store instead of a folder, jobs build on each other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.columns import dec, full_name
from ledgerframe.functions.stats import exact_mean
from ledgerframe.operators.changes import (
    DoesNotFitError,
    delete,
    insert_missing,
    is_true,
    require_fits,
    update,
)
from ledgerframe.operators.ids import assign_ids
from ledgerframe.plans.sql_common import rounded_ratio_sql
from ledgerframe.sources.store import TableStore
from ledgerframe.sources.tables import SCHEMAS, load


def _raise(staff: DataFrame, factor, where=None) -> tuple[DataFrame, DataFrame]:
    """Multiply salaries by ``factor`` (rounded to cents) where ``where`` holds."""
    new = F.round(F.col("salary") * factor, 2)
    updated = update(staff.withColumn("_new", new), {"salary": F.col("_new")}, where).drop("_new")
    hit = is_true(where) if where is not None else F.lit(True)
    changed = staff.where(hit).select(
        "employee_id", F.col("salary").alias("old_salary"), new.alias("new_salary")
    )
    require_fits(changed, "new_salary", "decimal(10,2)")
    return updated, changed.withColumn("new_salary", F.col("new_salary").cast("decimal(10,2)"))


def salary_raise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise active staff by 10% and return old and new salary of every changed row."""
    staff = load(spark, data_dir, "staff")
    table, changed = _raise(staff, dec("1.10", 3, 2), F.col("status") == "Active")
    TableStore.of(spark, data_dir).write("staff", table)
    return changed


SALARY_RAISE_SQL = """
SELECT employee_id, salary AS old_salary, round(salary * 1.10, 2) AS new_salary FROM staff WHERE status = 'Active'
"""


def salary_band_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set ``pay_band`` on every staff row from the salary."""
    staff = load(spark, data_dir, "staff")
    band = (
        F.when(F.col("salary") > 80000, "Management")
        .when(F.col("salary").between(50000, 80000), "Senior")
        .otherwise("Junior")
    )
    table = staff.withColumn("pay_band", band)
    TableStore.of(spark, data_dir).write("staff", table)
    return table.select("employee_id", "salary", "pay_band")


SALARY_BAND_UPDATE_SQL = """
SELECT employee_id, salary,
       CASE WHEN salary > 80000 THEN 'Management' WHEN salary BETWEEN 50000 AND 80000 THEN 'Senior' ELSE 'Junior' END AS pay_band
FROM staff
"""


def budget_from_avg_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each department's budget to 1.2 x the mean salary of its staff (NULL without salaries)."""
    means = load(spark, data_dir, "staff").groupBy("dept_id").agg(exact_mean(F.col("salary")).alias("_mean"))
    dept = load(spark, data_dir, "departments")
    joined = dept.join(means, "dept_id", "left")
    new_budget = F.round(F.col("_mean") * dec("1.2", 2, 1), 2)
    result = joined.select(
        "dept_id", F.col("budget").alias("old_budget"), new_budget.alias("new_budget")
    )
    require_fits(result, "new_budget", "decimal(12,2)")
    table = joined.withColumn("budget", new_budget.cast("decimal(12,2)")).select(*dept.columns)
    TableStore.of(spark, data_dir).write("departments", table)
    return result.withColumn("new_budget", F.col("new_budget").cast("decimal(12,2)"))


BUDGET_FROM_AVG_SALARY_SQL = """
WITH m AS (SELECT dept_id, sum(salary) AS s, count(salary) AS n FROM staff GROUP BY 1)
SELECT d.dept_id, d.budget AS old_budget, """ + rounded_ratio_sql("1.2 * m.s", "m.n") + """ AS new_budget
FROM departments d LEFT JOIN m ON m.dept_id = d.dept_id
"""


def raise_by_dept_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise salaries 10% in departments with budget above 100000, 5% elsewhere."""
    staff = load(spark, data_dir, "staff")
    budgets = load(spark, data_dir, "departments").select("dept_id", F.col("budget").alias("_budget"))
    joined = staff.join(budgets, "dept_id", "left")
    factor = F.when(F.col("_budget") > 100000, dec("1.10", 3, 2)).otherwise(dec("1.05", 3, 2))
    joined = joined.withColumn("factor", factor)
    new = F.round(F.col("salary") * F.col("factor"), 2)
    result = joined.select(
        "employee_id", F.col("salary").alias("old_salary"), "factor", new.alias("new_salary")
    )
    require_fits(result, "new_salary", "decimal(10,2)")
    table = joined.withColumn("salary", new.cast("decimal(10,2)")).select(*staff.columns)
    TableStore.of(spark, data_dir).write("staff", table)
    return result.withColumn("new_salary", F.col("new_salary").cast("decimal(10,2)"))


RAISE_BY_DEPT_BUDGET_SQL = """
SELECT s.employee_id, s.salary AS old_salary,
       CAST(CASE WHEN d.budget > 100000 THEN 1.10 ELSE 1.05 END AS DECIMAL(3,2)) AS factor,
       round(s.salary * CASE WHEN d.budget > 100000 THEN 1.10 ELSE 1.05 END, 2) AS new_salary
FROM staff s LEFT JOIN departments d ON d.dept_id = s.dept_id
"""


def placeholder_accounts(
    accounts: DataFrame, requests: DataFrame, opened_at: dt.datetime
) -> DataFrame:
    """Inactive zero-balance accounts for request account numbers missing from ``accounts``, each with a new id and a new customer."""
    named = requests.select(
        F.explode(F.array("from_account_number", "to_account_number")).alias("account_number")
    ).where(F.col("account_number").isNotNull()).distinct()
    missing = insert_missing(accounts, named, ["account_number"])
    top, owner = (F.lit(n or 0) for n in accounts.agg(F.max("account_id"), F.max("customer_id")).first())
    numbered = assign_ids(missing, ["account_number"], out="_n")
    return numbered.select(
        (top + F.col("_n")).alias("account_id"),
        "account_number",
        (owner + F.col("_n")).alias("customer_id"),
        F.lit(0).cast("decimal(20,4)").alias("balance"),
        F.lit("KZT").alias("currency"),
        F.lit(False).alias("is_active"),
        F.lit(None).cast("decimal(20,4)").alias("daily_limit_kzt"),
        F.lit(None).cast("string").alias("email"),
        F.lit(opened_at).cast("timestamp_ntz").alias("opened_at"),
    )


def insert_if_absent(
    spark: SparkSession, data_dir: str, opened_at: dt.datetime = dt.datetime(2025, 1, 1)
) -> DataFrame:
    """Append a placeholder inactive account for every unknown account number in requests; known accounts are not rewritten."""
    accounts = load(spark, data_dir, "bank_accounts")
    new = placeholder_accounts(accounts, load(spark, data_dir, "transfer_requests"), opened_at)
    store = TableStore.of(spark, data_dir)
    staged = store.stage("bank_accounts", new)
    inserted = spark.read.schema(new.schema).parquet(staged["path"])
    store.commit({"bank_accounts": {**staged, "kind": "append"}})
    return inserted.select("account_id", "account_number", "balance", "currency", "is_active")


INSERT_IF_ABSENT_SQL = """
WITH named AS (
    SELECT from_account_number AS account_number FROM transfer_requests WHERE from_account_number IS NOT NULL
    UNION SELECT to_account_number FROM transfer_requests WHERE to_account_number IS NOT NULL
)
SELECT (SELECT max(account_id) FROM bank_accounts) + row_number() OVER (ORDER BY account_number) AS account_id,
       account_number, CAST(0 AS DECIMAL(20,4)) AS balance, 'KZT' AS currency, FALSE AS is_active
FROM named WHERE account_number NOT IN (SELECT account_number FROM bank_accounts)
"""


def delete_terminated_staff(
    spark: SparkSession, data_dir: str, hired_before: dt.date = dt.date(2023, 1, 1)
) -> DataFrame:
    """Delete terminated staff hired before ``hired_before`` and return them."""
    staff = load(spark, data_dir, "staff")
    kept, deleted = delete(
        staff, (F.col("status") == "Terminated") & (F.col("hire_date") < F.lit(hired_before))
    )
    TableStore.of(spark, data_dir).write("staff", kept)
    return deleted.select("employee_id", "first_name", "last_name", "status", "hire_date")


DELETE_TERMINATED_STAFF_SQL = """
SELECT employee_id, first_name, last_name, status, hire_date FROM staff
WHERE status = 'Terminated' AND hire_date < DATE '2023-01-01'
"""


def delete_unreferenced_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete projects no assignment refers to (NOT IN: a NULL reference deletes nothing)."""
    projects = load(spark, data_dir, "projects")
    refs = load(spark, data_dir, "assignments").select("project_id")
    null_refs = refs.where(F.col("project_id").isNull()).agg(F.count(F.lit(1))).scalar()
    unreferenced = projects.join(refs.where(F.col("project_id").isNotNull()), "project_id", "left_anti")
    deleted = unreferenced.where(null_refs == 0)
    kept = projects.join(deleted.select("project_id"), "project_id", "left_anti")
    TableStore.of(spark, data_dir).write("projects", kept)
    return deleted.select("project_id", "project_name", "status")


DELETE_UNREFERENCED_PROJECTS_SQL = """
SELECT project_id, project_name, status FROM projects
WHERE project_id NOT IN (SELECT project_id FROM assignments)
"""


def delete_in_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the assignments of terminated staff and return them."""
    asg = load(spark, data_dir, "assignments")
    gone = load(spark, data_dir, "staff").where(F.col("status") == "Terminated").select("employee_id")
    deleted = asg.join(gone, "employee_id", "left_semi")
    kept = asg.join(gone, "employee_id", "left_anti")
    TableStore.of(spark, data_dir).write("assignments", kept)
    return deleted.select("assignment_id", "employee_id", "project_id")


DELETE_IN_SUBQUERY_SQL = """
SELECT assignment_id, employee_id, project_id FROM assignments
WHERE employee_id IN (SELECT employee_id FROM staff WHERE status = 'Terminated')
"""


def archive_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move inactive accounts into the archive; both tables change together."""
    accounts = load(spark, data_dir, "bank_accounts")
    kept, archived = delete(accounts, F.col("is_active") == F.lit(False))
    store = TableStore.of(spark, data_dir)
    store.commit({"bank_accounts": store.stage("bank_accounts", kept)}, {"accounts_archive": archived})
    return archived


ARCHIVE_CLOSED_ACCOUNTS_SQL = "SELECT * FROM bank_accounts WHERE is_active = FALSE"

# Staff columns an insert may name, and the defaults of the columns left out.
STAFF_DEFAULTS = {"salary": "40000.00", "status": "Active"}
STAFF_INSERTABLE = ("first_name", "last_name", "dept_id", "salary", "hire_date", "status")

# New hires used when the job runs without a list; the names are invented.
DEFAULT_NEW_STAFF: tuple[dict, ...] = (
    {"first_name": "Aliya", "last_name": "Sarsenova", "dept_id": 101, "hire_date": dt.date(2025, 1, 6)},
    {"first_name": "Timur", "last_name": "Bekov", "salary": "52000.00", "status": "On Leave"},
    {"first_name": "Dana", "last_name": None, "salary": None},
)


def insert_staff_returning(
    spark: SparkSession, data_dir: str, rows: Sequence[dict] = DEFAULT_NEW_STAFF
) -> DataFrame:
    """Append staff rows naming only some columns; return generated ids and full names."""
    staff = load(spark, data_dir, "staff")
    types = dict(staff.dtypes)
    records = []
    for i, row in enumerate(rows, start=1):
        unknown = set(row) - set(STAFF_INSERTABLE)
        if unknown:
            raise ValueError(f"cannot insert columns {sorted(unknown)}")
        rec = {"row_no": i}
        for c in STAFF_INSERTABLE:
            value = row[c] if c in row else STAFF_DEFAULTS.get(c)
            rec[c] = None if value is None else str(value)
        records.append(rec)
    schema = "row_no int, " + ", ".join(f"{c} string" for c in STAFF_INSERTABLE)
    given = spark.createDataFrame(records, schema)
    typed = given.select(
        "row_no", *[F.col(c).try_cast(types[c]).alias(c) for c in STAFF_INSERTABLE],
        *[F.col(c).alias(f"_raw_{c}") for c in STAFF_INSERTABLE],
    )
    for c in STAFF_INSERTABLE:
        if not typed.where(F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull()).isEmpty():
            raise DoesNotFitError(f"a value of {c} does not fit {types[c]}")
    top = staff.agg(F.coalesce(F.max("employee_id"), F.lit(0))).scalar()
    new = typed.withColumn("employee_id", top + F.col("row_no"))
    for c in set(types) - set(STAFF_INSERTABLE) - {"employee_id"}:
        new = new.withColumn(c, F.lit(None).cast(types[c]))
    TableStore.of(spark, data_dir).append("staff", new.select(*staff.columns))
    return new.select(
        "row_no", "employee_id", full_name().alias("full_name"), "salary", "status"
    )


def view_write_through(
    spark: SparkSession, data_dir: str, dept_id: int = 101, factor: str = "1.05"
) -> DataFrame:
    """Raise salaries through the single-department view; the staff table takes the change."""
    staff = load(spark, data_dir, "staff")
    table, changed = _raise(staff, dec(factor, 3, 2), F.col("dept_id") == dept_id)
    TableStore.of(spark, data_dir).write("staff", table)
    return changed


VIEW_WRITE_THROUGH_SQL = """
SELECT employee_id, salary AS old_salary, round(salary * 1.05, 2) AS new_salary FROM staff WHERE dept_id = 101
"""


def view_check_option(spark: SparkSession, data_dir: str, dept_id: int = 101) -> DataFrame:
    """Rows written through the department view that it would not show (NULL fails)."""
    staff = load(spark, data_dir, "staff")
    return staff.where(~is_true(F.col("dept_id") == dept_id)).select("employee_id", "dept_id")


VIEW_CHECK_OPTION_SQL = """
SELECT employee_id, dept_id FROM staff WHERE dept_id IS NULL OR dept_id <> 101
"""


def add_column_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a nullable middle name and an employment type defaulting to FULL_TIME."""
    staff = load(spark, data_dir, "staff")
    table = staff.withColumns(
        {"middle_name": F.lit(None).cast("string"), "employment_type": F.lit("FULL_TIME")}
    )
    stored = TableStore.of(spark, data_dir).write("staff", table)
    return stored.select("employee_id", "middle_name", "employment_type")


ADD_COLUMN_DEFAULT_SQL = """
SELECT employee_id, CAST(NULL AS VARCHAR) AS middle_name, 'FULL_TIME' AS employment_type FROM staff
"""

# Declared text limits of the typed staff table, in characters, in check order.
STAFF_TEXT_LIMITS = (("first_name", 50), ("last_name", 50), ("email", 100))


def typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staff into the declared text limits; overlong text is rejected unless only blanks overflow."""
    staff = load(spark, data_dir, "staff")
    failed = None
    fitted = {}
    for name, limit in reversed(STAFF_TEXT_LIMITS):
        c = F.col(name)
        fits = c.isNull() | (F.length(F.rtrim(c)) <= limit)
        failed = F.when(~fits, F.lit(name)).otherwise(failed if failed is not None else F.lit(None))
        fitted[name] = F.when(F.length(c) > limit, F.substring(c, 1, limit)).otherwise(c)
    checked = staff.withColumn("failed_column", failed)
    loaded = checked.where(F.col("failed_column").isNull()).withColumns(fitted).drop("failed_column")
    rejected = checked.where(F.col("failed_column").isNotNull())
    TableStore.of(spark, data_dir).write_all({"staff_typed": (loaded, ()), "staff_rejects": (rejected, ())})
    return checked.select(
        "employee_id",
        F.when(F.col("failed_column").isNull(), "loaded").otherwise("rejected").alias("status"),
        "failed_column",
        F.when(F.col("failed_column").isNull(), fitted["last_name"]).alias("last_name"),
    )


TYPED_LOAD_SQL = """
WITH c AS (
    SELECT employee_id, last_name,
           CASE WHEN first_name IS NOT NULL AND length(rtrim(first_name)) > 50 THEN 'first_name'
                WHEN last_name IS NOT NULL AND length(rtrim(last_name)) > 50 THEN 'last_name'
                WHEN email IS NOT NULL AND length(rtrim(email)) > 100 THEN 'email' END AS failed_column
    FROM staff
)
SELECT employee_id, CASE WHEN failed_column IS NULL THEN 'loaded' ELSE 'rejected' END AS status, failed_column,
       CASE WHEN failed_column IS NULL THEN substring(last_name, 1, 50) END AS last_name
FROM c
"""


def table_clone(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Copy every bank table into a new store, at ``root`` if given, and report the copies' row counts.

    The catalog's namespace ``ledgerframe_clone`` has a view of each copy; a rerun points them to its own copies.
    """
    store = TableStore(spark, root=root)
    staged = {name: store.stage(name, load(spark, data_dir, name)) for name in SCHEMAS}
    store.commit(staged)
    spark.sql("CREATE DATABASE IF NOT EXISTS ledgerframe_clone")
    for name, copy in staged.items():
        spark.sql(f"CREATE OR REPLACE VIEW ledgerframe_clone.{name} AS SELECT * FROM parquet.`{copy['path']}`")
    copies = {name: store.read(name) for name in SCHEMAS}
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in copies.items()
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def staff_change_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the yearly staff changes in order and publish the staff and archive tables together.

    Everybody gets 10% more; well-paid staff hired before 2020 become 'Senior'; Sales gets another 15% and is 'Promoted';
    terminated staff are deleted; IT gets 5000 more; inactive staff are archived. All steps look at one row and its
    department only, so they are computed in one pass. Returns the last salary and status of every row and its outcome.
    """
    staff = load(spark, data_dir, "staff")
    depts = load(spark, data_dir, "departments").select(F.col("dept_id").alias("_dept_id"), F.col("dept_name").alias("_dept"))
    rows = staff.join(depts, F.col("dept_id") == F.col("_dept_id"), "left").withColumn("_pay", F.round(F.col("salary") * dec("1.10", 3, 2), 2))
    senior = (F.col("_pay") > 60000) & (F.col("hire_date") < dt.date(2020, 1, 1))
    sales = is_true(F.col("_dept") == "Sales")
    rows = rows.withColumns({
        "status": F.when(sales, "Promoted").when(is_true(senior), "Senior").otherwise(F.col("status")),
        "_more": F.when(sales, F.round(F.col("_pay") * dec("1.15", 3, 2), 2)).otherwise(F.col("_pay")),
    })
    deleted = is_true(F.col("status") == "Terminated")
    raised = ~deleted & is_true(F.col("_dept") == "IT")
    rows = rows.withColumns({
        "_last": F.when(raised, F.col("_more") + 5000).otherwise(F.col("_more")),
        "outcome": F.when(deleted, "deleted").when(F.col("status") == "Inactive", "archived").otherwise("kept"),
    })
    extremes = rows.select(F.explode(F.array(*[F.col(c).cast("decimal(20,2)") for c in ("_pay", "_more", "_last")])).alias("salary"))
    require_fits(extremes, "salary", "decimal(10,2)")
    done = rows.withColumn("salary", F.col("_last").cast("decimal(10,2)"))
    store = TableStore.of(spark, data_dir)
    archived = done.where("outcome = 'archived'").select(*staff.columns)
    kept = store.stage("staff", done.where("outcome = 'kept'").select(*staff.columns))
    store.commit({"staff": kept}, {"staff_archive": archived})
    return done.select("employee_id", "salary", "status", "outcome")


STAFF_CHANGE_RUN_SQL = """
WITH a AS (SELECT s.* REPLACE (round(s.salary * 1.10, 2) AS salary), d.dept_name FROM staff s LEFT JOIN departments d USING (dept_id)),
b AS (SELECT * REPLACE (CASE WHEN salary > 60000 AND hire_date < DATE '2020-01-01' THEN 'Senior' ELSE status END AS status) FROM a),
c AS (
    SELECT * REPLACE (CASE WHEN dept_name = 'Sales' THEN round(salary * 1.15, 2) ELSE salary END AS salary,
                      CASE WHEN dept_name = 'Sales' THEN 'Promoted' ELSE status END AS status) FROM b
)
SELECT employee_id, CASE WHEN dept_name = 'IT' AND status IS DISTINCT FROM 'Terminated' THEN salary + 5000 ELSE salary END AS salary, status,
       CASE status WHEN 'Terminated' THEN 'deleted' WHEN 'Inactive' THEN 'archived' ELSE 'kept' END AS outcome
FROM c
"""

# The columns of the staff view that takes new rows, and the row inserted when the job runs without a list; the person is invented.
VIEW_COLUMNS = ("employee_id", "first_name", "last_name", "dept_id", "salary")
DEFAULT_VIEW_ROWS: tuple[tuple, ...] = ((6, "Alice", "Johnson", 102, "58000.00"),)


def view_insert(
    spark: SparkSession, data_dir: str, new_rows: Sequence[tuple] = DEFAULT_VIEW_ROWS, view_dept: int | None = None
) -> DataFrame:
    """Insert staff through a view of a few columns and, with ``view_dept``, of one department; all rows or none.

    Each row's ``reason`` is ``ok``, ``bad_id`` (missing, taken or given twice) or ``outside_view``. Columns that the view hides get their defaults.
    """
    staff = load(spark, data_dir, "staff")
    types = dict(staff.dtypes)
    texts = [(i, *[None if v is None else str(v) for v in row]) for i, row in enumerate(new_rows, start=1)]
    raw = spark.createDataFrame(texts, "row_no int, " + ", ".join(f"{c} string" for c in VIEW_COLUMNS))
    for c in VIEW_COLUMNS:
        require_fits(raw, c, types[c])
    given = raw.select("row_no", *[F.col(c).cast(types[c]).alias(c) for c in VIEW_COLUMNS])
    ids = given.where(F.col("employee_id").isNotNull()).select("employee_id")
    taken = staff.select("employee_id").join(ids, "employee_id", "left_semi").union(
        ids.groupBy("employee_id").count().where("count > 1").select("employee_id")
    ).distinct().select(F.col("employee_id").alias("_taken"))
    outside = F.lit(False) if view_dept is None else ~is_true(F.col("dept_id") == view_dept)
    reason = F.when(F.col("employee_id").isNull() | F.col("_taken").isNotNull(), "bad_id").when(outside, "outside_view").otherwise("ok")
    judged = given.join(taken, F.col("employee_id") == F.col("_taken"), "left").withColumn("reason", reason)
    inserted = judged.where("reason <> 'ok'").isEmpty()
    if inserted:
        hidden = {c: F.lit(STAFF_DEFAULTS.get(c)).cast(t).alias(c) for c, t in types.items() if c not in VIEW_COLUMNS}
        new = given.select(*VIEW_COLUMNS, *hidden.values())
        TableStore.of(spark, data_dir).append("staff", new.select(*staff.columns))
    return judged.select("row_no", "employee_id", "reason", F.lit(inserted).alias("inserted"))
