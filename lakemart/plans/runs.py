"""Shared utilities for pipeline stages: step logging and the default run date."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

log = logging.getLogger(__name__)

# Built-in queries stamp their output with this date instead of the current date, so their results are reproducible.
DEFAULT_RUN_DATE = date(2025, 1, 15)


@contextmanager
def step(name: str) -> Iterator[None]:
    """Log the start and end of a step. Exceptions are logged with the step name and re-raised."""
    log.info("%s: started", name)
    start_time = time.monotonic()
    try:
        yield
    except Exception:
        log.exception("%s: failed", name)
        raise
    log.info("%s: finished in %.1f s", name, time.monotonic() - start_time)
