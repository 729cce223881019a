"""Reports over the current ledger: monitoring labels, daily and monthly figures, flows.

All of them start from :func:`ledgerframe.sources.ledger.current_ledger`, one
row per transaction, and aggregate with partial (map-side) aggregation, so a
sender holding a large share of the rows costs one pre-aggregated row per map
task rather than one hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.operators.windows import trailing_count
from ledgerframe.plans.sql_common import LEDGER_CTE
from ledgerframe.sources.ledger import current_ledger
from ledgerframe.sources.tables import load

LARGE_AMOUNT = 5_000_000
RAPID_COUNT = 10

# Activity labels of the monitoring view, in the bank's wording.
LABEL_LARGE = "Suspicious - Large Amount"
LABEL_RAPID = "Suspicious - Rapid Transactions"
LABEL_NORMAL = "Normal Magic"


def label_activity(
    ledger: DataFrame, large: int = LARGE_AMOUNT, max_count: int = RAPID_COUNT, span_hours: int = 1
) -> DataFrame:
    """Label ledger rows: large amount, else a rapid burst by the sender, else normal."""
    counted = trailing_count(ledger, "from_account_number", "transaction_date", span_hours=span_hours)
    status = (
        F.when(F.col("amount") > F.lit(large), F.lit(LABEL_LARGE))
        .when(F.col("trailing_count") > max_count, F.lit(LABEL_RAPID))
        .otherwise(F.lit(LABEL_NORMAL))
    )
    return counted.select(
        "transaction_id", "from_account_number", "to_account_number", "amount", "transaction_date",
        status.alias("activity_status"),
    )


def suspicious_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current ledger transaction with its suspicious-activity label."""
    return label_activity(current_ledger(spark, data_dir))


SUSPICIOUS_ACTIVITY_SQL = "WITH" + LEDGER_CTE + """
SELECT l.transaction_id, l.from_account_number, l.to_account_number, l.amount, l.transaction_date,
       CASE WHEN l.amount > 5000000 THEN 'Suspicious - Large Amount'
            WHEN l.from_account_number IS NOT NULL AND l.transaction_date IS NOT NULL AND (
                SELECT count(*) FROM ledger x
                WHERE x.from_account_number = l.from_account_number
                  AND x.transaction_date BETWEEN l.transaction_date - INTERVAL 1 HOUR AND l.transaction_date
            ) > 10 THEN 'Suspicious - Rapid Transactions'
            ELSE 'Normal Magic' END AS activity_status
FROM ledger l
"""


def daily_report(ledger: DataFrame) -> DataFrame:
    """Per (day, type): count, volume, mean amount and the time of the day's largest amount."""
    per_type = ledger.groupBy(
        F.to_date("transaction_date").alias("transaction_day"), F.col("transaction_type")
    ).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").alias("total_volume"),
        F.avg("amount").cast("double").alias("avg_amount"),
        F.max(F.when(F.col("amount").isNotNull(), F.struct("amount", "transaction_date"))).alias("_peak"),
    )
    day = Window.partitionBy("transaction_day")
    return per_type.select(
        "transaction_day", "transaction_type", "total_transactions", "total_volume", "avg_amount",
        F.max("_peak").over(day)["transaction_date"].alias("peak_time"),
    )


def daily_transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily figures per transaction type over the current ledger."""
    return daily_report(current_ledger(spark, data_dir))


DAILY_TRANSACTION_REPORT_SQL = "WITH" + LEDGER_CTE + """,
peaks AS (
    SELECT CAST(transaction_date AS DATE) AS d, arg_max(transaction_date, (amount, transaction_date)) AS peak_time
    FROM ledger WHERE amount IS NOT NULL GROUP BY 1
)
SELECT CAST(l.transaction_date AS DATE) AS transaction_day, l.transaction_type,
       count(*) AS total_transactions, sum(l.amount) AS total_volume, avg(l.amount)::DOUBLE AS avg_amount,
       any_value(p.peak_time) AS peak_time
FROM ledger l LEFT JOIN peaks p ON p.d = CAST(l.transaction_date AS DATE)
GROUP BY 1, 2
"""


def monthly_status_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and volume per calendar month and status of the current ledger."""
    led = current_ledger(spark, data_dir)
    return led.groupBy(
        F.year("transaction_date").alias("year"),
        F.month("transaction_date").alias("month"),
        F.col("transaction_status"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("volume"))


MONTHLY_STATUS_VOLUME_SQL = "WITH" + LEDGER_CTE + """
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
       transaction_status, count(*) AS n, sum(amount) AS volume
FROM ledger GROUP BY 1, 2, 3
"""


def account_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money flow per ordered (sender, receiver) pair."""
    led = current_ledger(spark, data_dir).where(
        F.col("from_account_number").isNotNull() & F.col("to_account_number").isNotNull()
    )
    return led.groupBy("from_account_number", "to_account_number").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("total_amount"),
        F.min("transaction_date").alias("first_at"),
        F.max("transaction_date").alias("last_at"),
    )


ACCOUNT_PAIR_FLOWS_SQL = "WITH" + LEDGER_CTE + """
SELECT from_account_number, to_account_number, count(*) AS n, sum(amount) AS total_amount,
       min(transaction_date) AS first_at, max(transaction_date) AS last_at
FROM ledger WHERE from_account_number IS NOT NULL AND to_account_number IS NOT NULL
GROUP BY 1, 2
"""


def _completed_legs(led: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Split each completed transaction into a sent leg and a received leg."""
    legs = F.array(
        F.struct(F.col("from_account_number").alias("account_number"), F.lit(False).alias("incoming")),
        F.struct(F.col("to_account_number").alias("account_number"), F.lit(True).alias("incoming")),
    )
    return (
        led.select("amount", "transaction_date", *extra, F.explode(legs).alias("leg"))
        .select("amount", "transaction_date", *extra, "leg.account_number", "leg.incoming")
        .where(F.col("account_number").isNotNull())
    )


def account_daily_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inflow, outflow and net of completed transactions per account, day and currency."""
    led = current_ledger(spark, data_dir).where(
        (F.col("transaction_status") == "completed")
        & F.col("amount").isNotNull()
        & F.col("currency").isNotNull()
        & (F.trim("currency") != "")
    ).withColumn("currency", F.upper(F.trim("currency")))
    legs = _completed_legs(led, ["currency"])
    zero = F.lit(0).cast("decimal(30,4)")
    agg = legs.groupBy(
        "account_number", F.to_date("transaction_date").alias("day"), "currency"
    ).agg(
        F.coalesce(F.sum(F.when(F.col("incoming"), F.col("amount"))), zero).alias("inflow"),
        F.coalesce(F.sum(F.when(~F.col("incoming"), F.col("amount"))), zero).alias("outflow"),
        F.count_if(F.col("incoming")).alias("n_in"),
        F.count_if(~F.col("incoming")).alias("n_out"),
    )
    return agg.select(
        "account_number", "day", "currency", "inflow", "outflow",
        (F.col("inflow") - F.col("outflow")).alias("net"), "n_in", "n_out",
    )


ACCOUNT_DAILY_NET_FLOW_SQL = "WITH" + LEDGER_CTE + """,
c AS (
    SELECT *, upper(trim(currency)) AS cur FROM ledger
    WHERE transaction_status = 'completed' AND amount IS NOT NULL AND currency IS NOT NULL AND trim(currency) <> ''
),
legs AS (
    SELECT to_account_number AS account_number, CAST(transaction_date AS DATE) AS day, cur, amount, TRUE AS incoming
    FROM c WHERE to_account_number IS NOT NULL
    UNION ALL
    SELECT from_account_number, CAST(transaction_date AS DATE), cur, amount, FALSE FROM c WHERE from_account_number IS NOT NULL
)
SELECT account_number, day, cur AS currency,
       coalesce(sum(amount) FILTER (WHERE incoming), 0) AS inflow,
       coalesce(sum(amount) FILTER (WHERE NOT incoming), 0) AS outflow,
       coalesce(sum(amount) FILTER (WHERE incoming), 0) - coalesce(sum(amount) FILTER (WHERE NOT incoming), 0) AS net,
       count(*) FILTER (WHERE incoming) AS n_in, count(*) FILTER (WHERE NOT incoming) AS n_out
FROM legs GROUP BY 1, 2, 3
"""


def sender_latest_transactions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most recent transactions of every sender.

    ``row_number() <= k`` lets Spark keep only ``k`` rows per sender in every
    map task before the shuffle, so a hot sender ships ``k`` rows per task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    led = current_ledger(spark, data_dir).where(F.col("from_account_number").isNotNull())
    w = Window.partitionBy("from_account_number").orderBy(
        F.col("transaction_date").desc(), F.col("transaction_id").desc()
    )
    return (
        led.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("from_account_number", "position", "transaction_id", "transaction_date", "amount")
    )


SENDER_LATEST_TRANSACTIONS_SQL = "WITH" + LEDGER_CTE + """
SELECT * FROM (
    SELECT from_account_number,
           CAST(row_number() OVER (PARTITION BY from_account_number ORDER BY transaction_date DESC, transaction_id DESC) AS INTEGER) AS position,
           transaction_id, transaction_date, amount
    FROM ledger WHERE from_account_number IS NOT NULL
) WHERE position <= 5
"""


def ledger_arrival_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: raw rows, re-deliveries, versions, corrected ids, late rows, longest delay."""
    raw = load(spark, data_dir, "ledger_txns")
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    delay_us = F.timestamp_diff("MICROSECOND", F.col("transaction_date"), F.col("created_at"))
    per_id = distinct_rows.groupBy(
        F.to_date("transaction_date").alias("day"), F.col("transaction_id")
    ).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("created_at").alias("n_created"),
        F.count_if(F.col("created_at") > F.col("transaction_date") + F.expr("INTERVAL 24 HOURS")).alias("late"),
        F.max(delay_us).alias("max_delay_us"),
    )
    per_day = per_id.groupBy("day").agg(
        F.sum("rows").alias("rows_received"),
        F.sum("versions").alias("versions"),
        F.count_if(F.col("n_created") > 1).alias("corrected_ids"),
        F.sum("late").alias("late_rows"),
        (F.max("max_delay_us") / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )
    return per_day.select(
        "day", "rows_received", (F.col("rows_received") - F.col("versions")).alias("redeliveries"),
        "versions", "corrected_ids", "late_rows", "max_delay_hours",
    )


LEDGER_ARRIVAL_QUALITY_SQL = """
WITH raw AS (SELECT CAST(transaction_date AS DATE) AS day, count(*) AS rows_received FROM ledger_txns GROUP BY 1),
d AS (SELECT DISTINCT * FROM ledger_txns),
ids AS (
    SELECT CAST(transaction_date AS DATE) AS day, transaction_id, count(DISTINCT created_at) AS nc
    FROM d GROUP BY 1, 2
),
per_day AS (
    SELECT CAST(transaction_date AS DATE) AS day, count(*) AS versions,
           count(*) FILTER (WHERE created_at > transaction_date + INTERVAL 24 HOUR) AS late_rows,
           max(epoch_us(created_at) - epoch_us(transaction_date)) / 3600000000.0 AS max_delay_hours
    FROM d GROUP BY 1
)
SELECT r.day, r.rows_received, r.rows_received - p.versions AS redeliveries, p.versions,
       (SELECT count(*) FROM ids WHERE ids.day = r.day AND nc > 1) AS corrected_ids,
       p.late_rows, p.max_delay_hours
FROM raw r JOIN per_day p ON p.day = r.day
"""


def customer_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: accounts, balance, and completed transactions sent and received."""
    accounts = load(spark, data_dir, "bank_accounts")
    led = current_ledger(spark, data_dir).where(
        (F.col("transaction_status") == "completed") & F.col("amount").isNotNull()
    )
    legs = _completed_legs(led)
    per_account = legs.groupBy("account_number").agg(
        F.count_if(~F.col("incoming")).alias("n_sent"),
        F.sum(F.when(~F.col("incoming"), F.col("amount"))).alias("volume_sent"),
        F.count_if(F.col("incoming")).alias("n_received"),
        F.sum(F.when(F.col("incoming"), F.col("amount"))).alias("volume_received"),
        F.max("transaction_date").alias("last_activity"),
    )
    joined = accounts.select("customer_id", "account_number", "balance").join(
        per_account, "account_number", "left"
    )
    zero = F.lit(0).cast("decimal(30,4)")
    return joined.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.sum("balance").alias("total_balance"),
        F.coalesce(F.sum("n_sent"), F.lit(0)).cast("bigint").alias("n_sent"),
        F.coalesce(F.sum("volume_sent"), zero).cast("decimal(30,4)").alias("volume_sent"),
        F.coalesce(F.sum("n_received"), F.lit(0)).cast("bigint").alias("n_received"),
        F.coalesce(F.sum("volume_received"), zero).cast("decimal(30,4)").alias("volume_received"),
        F.max("last_activity").alias("last_activity"),
    )


CUSTOMER_ACTIVITY_PROFILE_SQL = "WITH" + LEDGER_CTE + """,
c AS (SELECT * FROM ledger WHERE transaction_status = 'completed' AND amount IS NOT NULL),
sent AS (
    SELECT a.customer_id, count(*) AS n, sum(c.amount) AS v, max(c.transaction_date) AS last
    FROM bank_accounts a JOIN c ON c.from_account_number = a.account_number GROUP BY 1
),
recv AS (
    SELECT a.customer_id, count(*) AS n, sum(c.amount) AS v, max(c.transaction_date) AS last
    FROM bank_accounts a JOIN c ON c.to_account_number = a.account_number GROUP BY 1
),
acc AS (SELECT customer_id, count(*) AS n_accounts, sum(balance) AS total_balance FROM bank_accounts GROUP BY 1)
SELECT acc.customer_id, acc.n_accounts, acc.total_balance,
       coalesce(sent.n, 0) AS n_sent, coalesce(sent.v, 0) AS volume_sent,
       coalesce(recv.n, 0) AS n_received, coalesce(recv.v, 0) AS volume_received,
       greatest(sent.last, recv.last) AS last_activity
FROM acc LEFT JOIN sent USING (customer_id) LEFT JOIN recv USING (customer_id)
"""


def approx_distinct_senders(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct senders per day (HyperLogLog++) and the exact row count."""
    raw = load(spark, data_dir, "ledger_txns")
    return raw.groupBy(F.to_date("transaction_date").alias("day")).agg(
        F.approx_count_distinct("from_account_number", rsd).alias("n_senders"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 20_000) -> DataFrame:
    """Approximate median, p95 and p99 of amounts per transaction type.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    the work is partial-aggregated like a sum; with ``accuracy`` 20000 the
    rank error is at most 1/20000 of the group size.
    """
    led = current_ledger(spark, data_dir).where(F.col("amount").isNotNull())
    q = led.groupBy("transaction_type").agg(
        F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.95, 0.99], accuracy).alias("q"),
        F.count(F.lit(1)).alias("n"),
    )
    return q.select(
        "transaction_type",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"), "n",
    )


def heavy_senders(spark: SparkSession, data_dir: str, min_share: float = 0.01, top: int = 100) -> DataFrame:
    """Senders holding more than ``min_share`` of the rows with a sender.

    One scan with a partially aggregated count per sender; the total is the
    sum of those counts (a scalar subquery, no join), and at most ``top``
    senders are returned. ``top`` must leave room for every sender that can reach the share.
    """
    if top * min_share < 1:
        raise ValueError(f"up to {int(1 / min_share)} senders can hold a share of {min_share}; raise top above {top}")
    raw = load(spark, data_dir, "ledger_txns").where(F.col("from_account_number").isNotNull())
    counts = raw.groupBy("from_account_number").agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.agg(F.sum("est_count")).scalar()
    return (
        counts.where(F.col("est_count") > total * F.lit(min_share))
        .select("from_account_number", "est_count", (F.col("est_count") / total).alias("share"))
        .orderBy(F.col("est_count").desc(), F.col("from_account_number"))
        .limit(top)
    )
