"""Logging how a job ended."""

import functools
import logging
import time
from collections.abc import Callable
from typing import ParamSpec, TypeVar

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")


def timed(job: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Log the job's elapsed time, or its failure. The failure is raised again, so that schedulers see it."""
    log = logging.getLogger(job.__module__)

    @functools.wraps(job)
    def run(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        started = time.perf_counter()
        try:
            result = job(*args, **kwargs)
        except Exception as error:
            log.error(
                "%s failed after %.2f s: %s",
                job.__name__,
                time.perf_counter() - started,
                error,
            )
            raise
        log.info("%s finished in %.2f s", job.__name__, time.perf_counter() - started)
        return result

    return run
