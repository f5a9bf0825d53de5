"""Batch jobs: the hourly job, its backfill, republishing, history rewrites, user loads, the chart job."""
