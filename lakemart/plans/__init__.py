"""The daily pipeline: ingest to bronze, validate and aggregate to silver, publish the gold marts, and serve them."""
