"""Batch jobs that connect operators to sinks. Every job is idempotent: rerunning it does not duplicate output."""
