"""Continuous ingestion of order lines and sale times, and running monthly totals."""
