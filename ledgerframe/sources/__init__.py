"""Sources and sinks: declared table schemas, readers and a versioned table store."""

from ledgerframe.sources.tables import SCHEMAS, load, load_all
