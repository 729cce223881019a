"""SQL fragments shared by the DuckDB reference queries."""

# Current version of every ledger transaction: latest created_at per transaction_id.
LEDGER_CTE = """
ledger AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY created_at DESC) AS _rn
        FROM ledger_txns
    ) WHERE _rn = 1
)"""

# Clean ledger: valid current versions plus event_date and is_late.
CLEAN_CTE = LEDGER_CTE + """,
clean AS (
    SELECT *, CAST(transaction_date AS DATE) AS event_date,
           created_at > transaction_date + INTERVAL 24 HOUR AS is_late
    FROM ledger
    WHERE amount IS NOT NULL AND currency IS NOT NULL AND trim(currency) <> ''
      AND NOT (from_account_number IS NULL AND to_account_number IS NULL)
)"""


def rounded_ratio_sql(num: str, den: str, places: int = 2) -> str:
    """DuckDB expression: num / den rounded half away from zero, computed exactly.

    DuckDB divides decimals in floating point; scaling to integers first keeps
    the DuckDB result exact. ``num`` must have at most 6 decimal places.
    """
    units = f"CAST(round(({num}) * 1000000) AS HUGEINT)"
    d = f"(CAST({den} AS HUGEINT) * 1000000)"
    scale = 10**places
    return (
        f"CASE WHEN ({den}) > 0 THEN sign({units}) * ((abs({units}) * {2 * scale} + {d}) // (2 * {d}))"
        f" / {scale}.0 END"
    )


def rounded_mean_sql(col: str, places: int = 2) -> str:
    """DuckDB expression: exact mean of ``col`` rounded half away from zero."""
    return rounded_ratio_sql(f"sum({col})", f"count({col})", places)
