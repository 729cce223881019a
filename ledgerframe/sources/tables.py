"""Declared schemas of the bank's tables and the readers for them.

Tables are read with their declared schema, never inferred, so a file whose
types drift fails at read time instead of producing silently different
results downstream.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession

if TYPE_CHECKING:
    from ledgerframe.sources.store import TableStore

SCHEMAS: dict[str, str] = {
    "bank_accounts": (
        "account_id bigint, account_number string, customer_id bigint, balance decimal(20,4), "
        "currency string, is_active boolean, daily_limit_kzt decimal(20,4), email string, "
        "opened_at timestamp_ntz"
    ),
    "ledger_txns": (
        "transaction_id bigint, from_account_number string, to_account_number string, "
        "amount decimal(20,4), currency string, transaction_date timestamp_ntz, "
        "created_at timestamp_ntz, transaction_type string, transaction_status string, "
        "description string, suspicious_activity_flag boolean"
    ),
    "fx_rates": (
        "from_currency string, to_currency string, rate decimal(16,8), valid_from date, valid_to date"
    ),
    "transfer_requests": (
        "request_id bigint, requested_at timestamp_ntz, from_account_number string, "
        "to_account_number string, amount decimal(20,4), currency string, description string"
    ),
    "payroll_batches": (
        "batch_id bigint, company_account_number string, submitted_at timestamp_ntz, payments string"
    ),
    "change_log": (
        "txn_id bigint, seq bigint, op string, savepoint string, account_id bigint, "
        "delta decimal(20,4), logged_at timestamp_ntz"
    ),
    "departments": "dept_id int, dept_name string, location string, budget decimal(12,2)",
    "staff": (
        "employee_id bigint, first_name string, last_name string, dept_id int, salary decimal(10,2), "
        "hire_date date, date_of_birth date, manager_id bigint, email string, status string"
    ),
    "projects": (
        "project_id bigint, project_name string, dept_id int, budget decimal(12,2), start_date date, "
        "end_date date, status string, created_date timestamp_ntz"
    ),
    "assignments": (
        "assignment_id bigint, employee_id bigint, project_id bigint, hours_worked decimal(5,1), "
        "assignment_date date"
    ),
    "acl_events": (
        "seq bigint, action string, grantee string, object_name string, privilege string, "
        "role_name string, issued_at timestamp_ntz"
    ),
    "audit_trail": (
        "audit_id bigint, table_name string, record_id bigint, action string, new_values string, "
        "logged_at timestamp_ntz"
    ),
}

TABLE_NAMES = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str | TableStore, name: str) -> DataFrame:
    """One table with its declared schema if it has one, from a folder or as earlier jobs have left it in a store."""
    if not isinstance(data_dir, str):
        return data_dir.read(name)
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def load_all(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: load(spark, data_dir, name) for name in SCHEMAS}
