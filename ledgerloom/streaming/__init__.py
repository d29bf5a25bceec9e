"""Incremental table updates from file streams. Late rows are never dropped, and results are exactly-once on restart."""
