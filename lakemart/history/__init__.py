"""Change tracking: incremental merges into stored tables, and historical queries on postings and jobseeker figures."""
