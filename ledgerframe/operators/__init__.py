"""Generic DataFrame operators: windows over hot keys, as-of lookups, ids, closures, rules."""
