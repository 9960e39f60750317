"""Runs the steps of a load one by one and remembers which are done.

Every step writes its own tables, then its audit rows, which mark it as done.  A step that
fails leaves a FAILED row with the error and stops the load; the next try of
the same epoch skips the steps that are done and takes up at the failed one.  A step
without input has no audit row; to run it again changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit as au
from .state import read_table, state_path, write_table

ERROR_LENGTH = 2000


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class StepLog:
    """The steps of one epoch over its ``batches``.

    ``before_step(operation, domain)`` is called first in each step; an error
    that it raises counts as the step's own.
    """

    def __init__(self, spark: SparkSession, state: str, epoch: int, batches: DataFrame,
                 before_step: Callable[[str, str], None] | None = None):
        self.spark, self.state, self.epoch, self.batches = spark, state, epoch, batches
        self.before_step = before_step or (lambda operation, domain: None)
        audit = read_table(spark, state_path(state, "audit"))
        tries = [] if audit is None else (audit.where(F.col("_epoch") == epoch)
                                          .select("_step", "_try", "status").distinct().collect())
        self.done = {r["_step"] for r in tries if r["status"] == "SUCCESS"}
        self.failures = Counter(r["_step"] for r in tries if r["status"] == "FAILED")
        self.number = -1

    def run(self, layer: str, domain: str, table: str, operation: str, work: Callable[[], DataFrame | None],
            kpi: str | None = None, **counters: str) -> None:
        """Does ``work`` unless an earlier try finished it.

        ``work`` returns counts per batch (``seq`` and columns); ``counters`` names the columns
        that become the audit row's processed, inserted, updated and failures.
        """
        self.number += 1
        if self.number in self.done:
            return
        started = utc_now()
        shape = lambda counts, columns: au.step_rows(counts, layer, domain, table, operation, self.number,
                                                     columns.pop("processed", None), kpi=kpi, **columns)
        try:
            self.before_step(operation, domain)
            counts = work()
        except Exception as error:
            message = f"{type(error).__name__}: {error}"[:ERROR_LENGTH]
            self.write(shape(self.batches.select("seq"), {}), started, message)
            raise
        self.write(shape(self.batches.select("seq") if counts is None else counts, counters), started)

    def write(self, rows: DataFrame, started: dt.datetime, error: str | None = None) -> None:
        """Audit rows of this try; a try that is repeated replaces its own."""
        rows = au.finish(rows, self.batches, started, utc_now(), error)
        write_table(rows.withColumns({"_epoch": F.lit(self.epoch), "_step": F.lit(self.number),
                                      "_try": F.lit(self.failures[self.number])}),
                    state_path(self.state, "audit"), "_epoch", "_step", "_try")
