"""Readers and writers: raw source snapshots, CSV, JSON, JDBC, the store REST fetch,
document tables, and the warehouse with its commit log."""
