"""Idempotent jobs that incrementally update tables from deliveries and are safe to rerun after an interruption."""
