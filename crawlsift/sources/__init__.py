"""Data sources and sinks: input tables, page dumps and snapshots, ledgers and record exports."""
