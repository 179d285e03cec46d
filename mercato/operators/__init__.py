"""Generic DataFrame operators: load visibility, copy ranking, rule chains, sinks, assertions."""
