"""Data profiling and validation jobs for the exports: schemas, rules, rejected records and reconciliation."""
