"""The nightly ETL job and the per-user measures it computes."""
