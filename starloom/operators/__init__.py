"""DataFrame -> DataFrame building blocks: null handling, key checks and repairs,
duplicate audits, ranking, type conformance and size-checked joins."""
