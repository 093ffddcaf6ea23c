"""Retries with exponential backoff for entire jobs or individual files."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame

from ordersift.workspace import checkpoint_eagerly

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class RetryPolicy:
    """Retry policy for idempotent work only. Defaults to two retries, after 10 and 20 seconds."""

    retries: int = 2
    first_wait_seconds: float = 10.0
    backoff: float = 2.0
    sleep: Callable[[float], None] = time.sleep

    def run(self, job: Callable[[], Result]) -> Result:
        """Return the job's result, or raise the error from its last attempt."""
        for attempt in range(self.retries):
            try:
                return job()
            except Exception as error:
                self._wait(attempt, error)
        return job()

    def run_rows(
        self, process: Callable[[DataFrame], DataFrame], df: DataFrame
    ) -> DataFrame:
        """Apply `process` with retries and return the final result for each row.

        `process` adds columns, including an `error` that is null on success. Only failed rows are
        retried, as one batch after each backoff delay.
        """
        results = checkpoint_eagerly(process(df))
        for attempt in range(self.retries):
            failed = results.filter("error IS NOT NULL")
            if (error := failed.selectExpr("min(error)").first()[0]) is None:
                break
            self._wait(attempt, error)
            retried = process(failed.select(df.columns))
            results = checkpoint_eagerly(
                results.filter("error IS NULL").unionByName(retried)
            )
        return results

    def _wait(self, attempt: int, error: object) -> None:
        delay = self.first_wait_seconds * self.backoff**attempt
        log.warning(
            "Attempt %d failed, retrying in %g s: %s", attempt + 1, delay, error
        )
        self.sleep(delay)
