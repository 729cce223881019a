"""Data layouts that serve the bank's access paths, and substring and JSON search.

Parquet has no indexes; the same access paths are served by how data is
laid out: range-clustered and sorted files let min/max statistics skip files
for time-range and per-sender reads, bucketing co-locates a join, stored
derived columns serve case-insensitive lookups, and a partition flag keeps
the large transactions in their own folder. Every read returns exactly what a
full scan with the same filter returns.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.plans.sql_common import CLEAN_CTE
from ledgerframe.sources.ledger import clean_ledger
from ledgerframe.session import run_stamp, work_root
from ledgerframe.sources.store import TableStore
from ledgerframe.sources.tables import load

T1 = dt.datetime(2024, 3, 1)
T2 = dt.datetime(2024, 3, 14, 23, 59, 59)


def write_clustered(store: TableStore, table: str, df: DataFrame, cols: Sequence[str], files: int) -> DataFrame:
    """Store ``df`` range-partitioned and sorted on ``cols`` so that each file covers a narrow key range."""
    laid_out = df.repartitionByRange(files, *cols).sortWithinPartitions(*cols)
    return store.write(table, laid_out)


def _files(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def layout_clustered(spark: SparkSession, data_dir: str, t1: dt.datetime = T1, t2: dt.datetime = T2) -> DataFrame:
    """Store the clean ledger clustered by event time, then read ``[t1, t2]`` from it."""
    if t1 > t2:
        raise ValueError("t1 must not be after t2")
    stored = write_clustered(
        TableStore.of(spark, data_dir), "ledger_by_time", clean_ledger(spark, data_dir), ["transaction_date"], _files(spark)
    )
    return stored.where(F.col("transaction_date").between(F.lit(t1), F.lit(t2))).select(
        "transaction_id", "from_account_number", "amount", "transaction_date"
    )


LAYOUT_CLUSTERED_SQL = "WITH" + CLEAN_CTE + """
SELECT transaction_id, from_account_number, amount, transaction_date FROM clean
WHERE transaction_date BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-14 23:59:59'
"""


def busiest_sender(ledger: DataFrame) -> str | None:
    """The sender with the most rows (ties to the smallest account number), fetched as one value.

    It is fetched rather than left as a scalar subquery so that the read
    below gets a literal it can push into the Parquet scan.
    """
    counts = ledger.where(F.col("from_account_number").isNotNull()).groupBy("from_account_number").count()
    top = counts.agg(F.min(F.struct((-F.col("count")).alias("k"), "from_account_number")).alias("m")).first()
    return top["m"]["from_account_number"] if top["m"] is not None else None


def layout_composite(
    spark: SparkSession,
    data_dir: str,
    account: str | None = None,
    t1: dt.datetime = T1,
    t2: dt.datetime = T2,
) -> DataFrame:
    """Store the clean ledger ordered by sender then time; read one sender's date range.

    Without ``account`` the busiest sender is read, the case the layout must
    serve like any other.
    """
    clean = clean_ledger(spark, data_dir)
    stored = write_clustered(
        TableStore.of(spark, data_dir), "ledger_by_sender", clean, ["from_account_number", "transaction_date"], _files(spark)
    )
    who = F.lit(account if account is not None else busiest_sender(stored))
    return stored.where(
        (F.col("from_account_number") == who) & F.col("transaction_date").between(F.lit(t1), F.lit(t2))
    ).select("transaction_id", "from_account_number", "transaction_type", "amount", "transaction_date")


LAYOUT_COMPOSITE_SQL = "WITH" + CLEAN_CTE + """,
top AS (
    SELECT from_account_number FROM clean WHERE from_account_number IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, from_account_number LIMIT 1
)
SELECT transaction_id, from_account_number, transaction_type, amount, transaction_date FROM clean
WHERE from_account_number = (SELECT from_account_number FROM top)
  AND transaction_date BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-14 23:59:59'
"""


def write_bucketed(spark: SparkSession, table: str, df: DataFrame, col: str, buckets: int) -> DataFrame:
    """Store ``df`` hash-bucketed and sorted on ``col`` as a new catalog table, named ``table`` and the time."""
    stamp = run_stamp()
    name = f"{table}_{stamp.replace('-', '_').lower()}"
    (
        df.write.format("parquet").option("path", f"{work_root(spark)}/tables/{table}/{stamp}")
        .bucketBy(buckets, col).sortBy(col).saveAsTable(name)
    )
    return spark.table(name)


def layout_bucketed(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """Bucket accounts and the clean ledger by account number; join them without a shuffle."""
    n = buckets or _files(spark)
    accounts = write_bucketed(spark, "accounts_bucketed", load(spark, data_dir, "bank_accounts"), "account_number", n)
    ledger = write_bucketed(spark, "ledger_bucketed", clean_ledger(spark, data_dir), "from_account_number", n)
    # A merge join over the co-bucketed tables reads matching buckets side by side: no exchange.
    joined = ledger.hint("merge").join(accounts, ledger["from_account_number"] == accounts["account_number"])
    return joined.select(
        ledger["transaction_id"], ledger["from_account_number"], accounts["customer_id"],
        accounts["currency"].alias("account_currency"), accounts["is_active"],
    )


LAYOUT_BUCKETED_SQL = "WITH" + CLEAN_CTE + """
SELECT c.transaction_id, c.from_account_number, a.customer_id, a.currency AS account_currency, a.is_active
FROM clean c JOIN bank_accounts a ON a.account_number = c.from_account_number
"""


def sample_addresses(accounts: DataFrame, n: int = 5) -> DataFrame:
    """Lookup addresses for the job's default run: the upper-cased emails of the first ``n`` accounts."""
    return (
        accounts.where(F.col("email").isNotNull())
        .orderBy("account_id")
        .limit(n)
        .select(F.upper("email").alias("address"))
    )


def layout_derived(spark: SparkSession, data_dir: str, addresses: Sequence[str] | None = None) -> DataFrame:
    """Store accounts with a lower-cased email column, sorted by it; look up addresses case-insensitively."""
    accounts = load(spark, data_dir, "bank_accounts")
    stored = TableStore.of(spark, data_dir).write(
        "accounts_by_email", accounts.withColumn("email_lower", F.lower("email")), sort_by=["email_lower"]
    )
    if addresses is None:
        wanted = sample_addresses(accounts)
    else:
        wanted = spark.createDataFrame([(a,) for a in addresses], "address string")
    wanted = wanted.distinct().withColumn("_key", F.lower("address"))
    return stored.join(wanted, stored["email_lower"] == wanted["_key"]).select(
        "address", "account_id", "email"
    )


LAYOUT_DERIVED_SQL = """
WITH w AS (SELECT DISTINCT upper(email) AS address FROM (
    SELECT email FROM bank_accounts WHERE email IS NOT NULL ORDER BY account_id LIMIT 5))
SELECT w.address, a.account_id, a.email FROM bank_accounts a JOIN w ON lower(a.email) = lower(w.address)
"""


def layout_hot_subset(spark: SparkSession, data_dir: str, large: int = 5_000_000) -> DataFrame:
    """Split the clean ledger by a large-amount flag and read the large slice."""
    clean = clean_ledger(spark, data_dir).withColumn("is_large", F.col("amount") > F.lit(large))
    stored = TableStore.of(spark, data_dir).write(
        "ledger_by_size", clean, partition_by=["is_large"],
        sort_by=["from_account_number", "to_account_number", "transaction_date"],
    )
    return stored.where(F.col("is_large")).select(
        "transaction_id", "from_account_number", "to_account_number", "amount", "transaction_date"
    )


LAYOUT_HOT_SUBSET_SQL = "WITH" + CLEAN_CTE + """
SELECT transaction_id, from_account_number, to_account_number, amount, transaction_date FROM clean
WHERE amount > 5000000
"""

# Search terms for the job's default run: Latin, Cyrillic and Kazakh words and a two-letter term.
DEFAULT_TERMS = ("salary", "перевод", "үшін", "fee", "#1", "ab")


def search_text(df: DataFrame, col: str, terms: Sequence[str]) -> DataFrame:
    """One row per (term, row) where ``col`` contains the term, case-sensitively.

    The term list travels with the query as a literal array, so the search is
    one pass over the data with no join; each row is tested against every term.
    """
    if any(not t for t in terms):
        raise ValueError("search terms must be non-empty")
    lit_terms = F.array(*[F.lit(t) for t in dict.fromkeys(terms)])
    hits = F.filter(lit_terms, lambda t: F.contains(F.col(col), t))
    return df.where(F.col(col).isNotNull()).withColumn("term", F.explode(hits))


def search_trigram(spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """Clean-ledger transactions whose description contains any of ``terms``."""
    found = search_text(clean_ledger(spark, data_dir), "description", terms)
    return found.select("term", "transaction_id")


SEARCH_TRIGRAM_SQL = "WITH" + CLEAN_CTE + """,
terms AS (SELECT unnest(['salary', 'перевод', 'үшін', 'fee', '#1', 'ab']) AS term)
SELECT t.term, c.transaction_id FROM clean c JOIN terms t ON contains(c.description, t.term)
"""

# Default pairs to look for in audit payloads: a nested channel and an exact amount.
DEFAULT_QUERY = '{"meta": {"channel": "api"}}'

_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")
_EXACT = "decimal(38,10)"


def _equals_number(node: Column, want: int | float | Decimal) -> Column:
    """Whether a JSON number has the value ``want``: as a double and, where both are small enough for it, as a decimal too."""
    value = Decimal(str(want))
    exact = F.lit(value).cast(_EXACT) if value.adjusted() < 28 and value.as_tuple().exponent > -30 else F.lit(None).cast(_EXACT)
    found = F.try_variant_get(node, "$", _EXACT)
    return (F.try_variant_get(node, "$", "double") == F.lit(float(value))) & (found.isNull() | exact.isNull() | (found == exact))


def json_contains(v: Column, query: dict) -> Column:
    """Condition: the object ``v``, a variant, holds every pair of ``query`` (nested objects by containment)."""
    members = F.try_variant_get(v, "$", "map<string,variant>")
    cond = F.lit(True)
    for key, want in query.items():
        node = F.try_element_at(members, F.lit(key))
        kind = F.schema_of_variant(node)
        if want is None:
            test = F.is_variant_null(node)
        elif isinstance(want, bool):
            test = (kind == "BOOLEAN") & (F.try_variant_get(node, "$", "boolean") == F.lit(want))
        elif isinstance(want, (int, float, Decimal)):
            test = kind.rlike(f"^({'|'.join(_NUMERIC_TYPES)})") & _equals_number(node, want)
        elif isinstance(want, str):
            test = (kind == "STRING") & (F.try_variant_get(node, "$", "string") == F.lit(want))
        elif isinstance(want, dict):
            test = kind.startswith("OBJECT") & json_contains(node, want)
        else:
            test = F.to_json(node) == F.to_json(F.parse_json(F.lit(json.dumps(want))))
        cond = cond & F.coalesce(test, F.lit(False))
    return cond


def search_json_rows(df: DataFrame, col: str, query: dict) -> DataFrame:
    """Rows whose JSON ``col`` is an object holding every pair of ``query``."""
    v = F.try_parse_json(F.col(col))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    return df.where(is_object & json_contains(v, query))


def search_json(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Audit rows whose payload holds all top-level pairs of the JSON object ``query``."""
    q = json.loads(query, parse_float=Decimal)
    if not isinstance(q, dict):
        raise ValueError("the query must be a JSON object")
    audit = load(spark, data_dir, "audit_trail")
    return search_json_rows(audit, "new_values", q).select("audit_id", "record_id")


SEARCH_JSON_SQL = """
SELECT audit_id, record_id FROM audit_trail
WHERE json_valid(new_values) AND json_type(new_values) = 'OBJECT'
  AND json_type(new_values, '$.meta') = 'OBJECT'
  AND json_type(new_values, '$.meta.channel') = 'VARCHAR'
  AND json_extract_string(new_values, '$.meta.channel') = 'api'
"""
