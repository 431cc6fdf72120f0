"""Query name to job, for the tests that compare jobs with their SQL statements."""

from fxloom.plans import deals_mart, feed
FEED_JOBS = {name: getattr(feed, name) for name in ["parse_snapshots", "normalize_quotes", "ingest_rejects"]}
