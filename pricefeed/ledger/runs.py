"""Run tracking: a ledger entry is opened before any work starts and closed with the final status."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefeed.functions.times import EPOCH, timestamp_ntz_literal
from pricefeed.ledger.states import (
    FAILED,
    OPEN,
    STUCK_RUN_TIMEOUT,
    SUCCEEDED,
    get_latest_run_states,
    is_stuck,
)
from pricefeed.schemas import RUN_EVENTS
from pricefeed.sources.tables import Table

# Source ID of the pump-price feed in the ledger and the fact table.
PUMP_PRICE_SOURCE_ID = 4

OPEN_RUN_DEFAULTS = {
    "status": OPEN,
    "nb_rows": 0,
    "error_message": None,
    "error_type": None,
}

ABANDONED = "abandoned"
ABANDONED_MESSAGE = "The run never closed its entry. It may have published its rows."

Clock = Callable[[], datetime]


def fixed_clock(timestamp: datetime) -> Clock:
    """Return a clock frozen at `timestamp`, for replaying a run as of that time."""
    return lambda: timestamp


@dataclass
class Run:
    """One run of a job. The job sets `rows_written` once it has published."""

    run_id: str
    source_id: int
    triggered_at: datetime
    started_at: datetime
    rows_written: int = 0

    @classmethod
    def start(
        cls,
        clock: Clock,
        source_id: int = PUMP_PRICE_SOURCE_ID,
        triggered_at: datetime | None = None,
        run_id: str | None = None,
    ) -> "Run":
        """Create a run that starts now, with both timestamps truncated to whole seconds."""
        now = clock().replace(microsecond=0)
        return cls(
            run_id or uuid.uuid4().hex,
            source_id,
            (triggered_at or now).replace(microsecond=0),
            now,
        )


class Ledger(ABC):
    """Interface for recording job runs."""

    @abstractmethod
    def open(self, run: Run) -> None:
        """Record that `run` has started."""

    @abstractmethod
    def close(
        self, run: Run, ended_at: datetime, error: Exception | None = None
    ) -> None:
        """Record that `run` has succeeded, or has failed with `error`."""

    @abstractmethod
    def runs(self) -> DataFrame:
        """Return the current state of every run."""

    @contextmanager
    def entry(self, run: Run, clock: Clock) -> Iterator[Run]:
        """Track `run` during a `with` block. Exceptions are re-raised and fail the run unless it has published rows.

        Writes to the ledger and the fact table do not share a transaction: a process that crashes after
        publishing leaves its rows in the table and its entry open.
        """
        self.open(run)
        try:
            yield run
        except Exception as error:
            self.close(run, clock(), None if run.rows_written else error)
            raise
        self.close(run, clock())


def get_completion_fields(
    run: Run, error: Exception | None
) -> dict[str, str | int | None]:
    """Return the status, row count and error fields for a finished run."""
    if error is None:
        return {
            "status": SUCCEEDED,
            "nb_rows": run.rows_written,
            "error_message": None,
            "error_type": None,
        }
    return {
        "status": FAILED,
        "nb_rows": 0,
        "error_message": str(error),
        "error_type": str(type(error)),
    }


class EventLedger(Ledger):
    """An event-sourced ledger keyed by run ID, so runs that start in the same second do not collide."""

    spark: SparkSession

    @abstractmethod
    def record(self, events_df: DataFrame) -> None:
        """Store run events."""

    def open(self, run: Run) -> None:
        self.record(self._event(run, 1, EPOCH, OPEN_RUN_DEFAULTS))

    def close(
        self, run: Run, ended_at: datetime, error: Exception | None = None
    ) -> None:
        self.record(self._event(run, 2, ended_at, get_completion_fields(run, error)))

    def close_abandoned(
        self, now: datetime, timeout: timedelta = STUCK_RUN_TIMEOUT
    ) -> None:
        """Mark runs left open by crashed processes as failed. `timeout` must exceed the age of any active run."""
        failure_columns = {
            "seq": F.col("seq") + 1,
            "end_date_time": timestamp_ntz_literal(now),
            "status": F.lit(FAILED),
            "nb_rows": F.lit(0).cast("bigint"),
            "error_message": F.lit(ABANDONED_MESSAGE),
            "error_type": F.lit(ABANDONED),
        }
        self.record(
            self.runs().filter(is_stuck(now, timeout)).withColumns(failure_columns)
        )

    def _event(
        self,
        run: Run,
        seq: int,
        ended_at: datetime,
        state: Mapping[str, str | int | None],
    ) -> DataFrame:
        return self.spark.range(1, numPartitions=1).select(
            F.lit(run.run_id).alias("run_id"),
            F.lit(seq).alias("seq"),
            F.lit(run.source_id).cast("bigint").alias("source_id"),
            timestamp_ntz_literal(run.triggered_at).alias("trigger_date_time"),
            timestamp_ntz_literal(run.started_at).alias("start_date_time"),
            timestamp_ntz_literal(ended_at).alias("end_date_time"),
            F.lit(state["status"]).alias("status"),
            F.lit(state["nb_rows"]).cast("bigint").alias("nb_rows"),
            *(
                F.lit(state[name]).cast("string").alias(name)
                for name in ("error_message", "error_type")
            ),
        )


class TableLedger(EventLedger):
    """A ledger backed by an append-only Parquet table of events."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.events = Table(spark, path, RUN_EVENTS)

    def record(self, events_df: DataFrame) -> None:
        self.events.append(events_df)

    def runs(self) -> DataFrame:
        return get_latest_run_states(self.events.read())

    def compact(self) -> int:
        """Deduplicate the events, compact the single-event files, and return the event count."""
        return self.events.rewrite(lambda events_df: events_df.distinct())
