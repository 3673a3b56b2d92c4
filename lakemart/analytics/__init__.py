"""Labour demand analytics by job, sector, region, employer, salary and skill."""
