"""ledgerframe: Spark DataFrame jobs for business and ledger data.

Relational reports over a workforce schema, bulk table changes that return
the affected rows, integrity checks with cascading deletes, currency
conversion, transfer settlement, payroll batches, suspicious-activity
labelling, change-log and entitlement analysis, data layout jobs and
streaming variants of the ledger jobs.

Every job is a function of DataFrames (or of a SparkSession and the folder
holding the input tables) that returns a DataFrame; nothing is collected to
the driver except small scalars and loop counters.
"""

__version__ = "0.1.0"
