"""Scheduled jobs: ingest the feeds, load and publish the star schema, and backfill past pulls."""
