"""Logging and retry helpers for job stages."""

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

log = logging.getLogger(__name__)


@contextmanager
def stage(name: str) -> Iterator[None]:
    """Log a stage's status and duration. Exceptions are re-raised."""
    start_time = time.monotonic()
    try:
        yield
    except Exception:
        log.exception("%s failed after %.1f s", name, time.monotonic() - start_time)
        raise
    log.info("%s completed in %.1f s", name, time.monotonic() - start_time)


def with_retries[T](
    action: Callable[[], T], max_retries: int, initial_delay_s: float
) -> T:
    """Call ``action``, retrying up to ``max_retries`` times with exponential backoff."""
    for attempt in range(max_retries):
        try:
            return action()
        except Exception as error:
            log.warning(
                "attempt %d of %d failed: %r", attempt + 1, max_retries + 1, error
            )
            time.sleep(initial_delay_s * 2**attempt)
    return action()
