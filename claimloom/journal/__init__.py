"""The queue journal: an event log with one row when a command is queued and another when it finishes."""
