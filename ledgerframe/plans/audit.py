"""Typed reporting columns from the JSON payloads of the audit trail.

Payloads are parsed once per row as VARIANT, which finds keys in any order
and keeps numbers exact; the typed columns are plain projections, so the job
is a single pass with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.sources.tables import load

_NUMERIC = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")


def _is_number(kind):
    cond = F.lit(False)
    for k in _NUMERIC:
        cond = cond | (kind == k) | kind.startswith(k + "(")
    return cond


def flatten_payloads(audit: DataFrame, col: str = "new_values") -> DataFrame:
    """Audit rows with ``payload_state`` and the payload's fields as typed columns."""
    v = F.try_parse_json(F.col(col))
    kind = F.schema_of_variant(v)
    is_object = F.coalesce(kind.startswith("OBJECT"), F.lit(False))
    n_keys = F.size(F.try_variant_get(v, "$", "map<string,variant>"))
    state = F.when(~is_object, "missing").when(n_keys == 0, "empty").otherwise("ok")
    amount = F.try_variant_get(v, "$.amount", "variant")
    return audit.select(
        "audit_id", "table_name", "record_id", "action", "logged_at",
        state.alias("payload_state"),
        F.try_variant_get(v, "$.from_account", "string").alias("from_account"),
        F.try_variant_get(v, "$.to_account", "string").alias("to_account"),
        F.when(_is_number(F.schema_of_variant(amount)), F.try_variant_get(amount, "$", "decimal(20,4)"))
        .alias("amount"),
        F.try_variant_get(v, "$.description", "string").alias("description"),
        F.try_variant_get(v, "$.meta.channel", "string").alias("channel"),
        F.try_variant_get(v, "$.meta.retries", "int").alias("retries"),
    )


def audit_payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every audit row with its JSON payload turned into typed columns."""
    return flatten_payloads(load(spark, data_dir, "audit_trail"))


AUDIT_PAYLOAD_FLATTEN_SQL = """
WITH a AS (
    SELECT *, json_valid(new_values) AND json_type(new_values) = 'OBJECT' AS is_obj FROM audit_trail
)
SELECT audit_id, table_name, record_id, action, logged_at,
       CASE WHEN NOT coalesce(is_obj, FALSE) THEN 'missing'
            WHEN len(json_keys(new_values)) = 0 THEN 'empty' ELSE 'ok' END AS payload_state,
       CASE WHEN is_obj THEN json_extract_string(new_values, '$.from_account') END AS from_account,
       CASE WHEN is_obj THEN json_extract_string(new_values, '$.to_account') END AS to_account,
       CASE WHEN is_obj AND json_type(new_values, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(json_extract_string(new_values, '$.amount') AS DECIMAL(20,4)) END AS amount,
       CASE WHEN is_obj THEN json_extract_string(new_values, '$.description') END AS description,
       CASE WHEN is_obj THEN json_extract_string(new_values, '$.meta.channel') END AS channel,
       CASE WHEN is_obj THEN TRY_CAST(json_extract_string(new_values, '$.meta.retries') AS INTEGER) END AS retries
FROM a
"""
