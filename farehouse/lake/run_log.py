"""Persistent run log: one row per ingest run, with its parameters and outcome."""

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, uuid

from farehouse.functions.times import timestamp_sql
from farehouse.lake.locking import exclusive
from farehouse.lake.versions import Version, VersionedTable
from farehouse.operators.frames import create_local_df, union_all
from farehouse.operators.runs import (
    END,
    OUTCOME_COLUMNS,
    PARAMETER_COLUMNS,
    START,
    apply_end_calls,
    insert_start_calls,
    get_latest_end_calls,
    get_new_runs,
)
from farehouse.schemas import BIGINT, RUN_CALLS, RUN_LOG, schema
from farehouse.storage import Location

MAX_PENDING_BATCHES = 20

# ``call_id`` identifies the START call that inserted the row. It is null for imported rows.
STORED_RUNS_SCHEMA = schema(*RUN_LOG, call_id=BIGINT)


class RunLog:
    """A merge-on-read table of runs, with pending batches of START and END calls.

    Logging a start or an end only appends those calls, so its cost is independent of the log size.
    Pending calls are applied on every read and periodically compacted into the table.

    The latest END call of each run is retained. This makes merges idempotent and preserves the
    correct outcome when a START or an older END arrives late.
    """

    def __init__(self, root: Location, max_waiting: int = MAX_PENDING_BATCHES):
        self.spark = root.spark
        self._root = root
        self._runs = VersionedTable(root / "runs")
        self._ends = VersionedTable(root / "ends")
        self._calls = VersionedTable(root / "calls")
        self._max_waiting = max_waiting

    def create(self, history_path: str | None = None) -> None:
        """Create the table if it doesn't exist, optionally seeded from ``history_path``."""
        if self._runs.latest():
            return
        if history_path:
            self._runs.adopt(history_path, STORED_RUNS_SCHEMA, calls_merged=0)
        else:
            self._runs.write(self._stored(None), calls_merged=0)

    def read(self, assign_ids: bool = True) -> DataFrame:
        """Return the current log. Without ``assign_ids``, recent runs may lack a ``log_id``."""
        version = self._runs.latest()
        stored_runs = self._stored(version)
        pending_batches = self._waiting(version)
        if not pending_batches:
            return stored_runs
        calls = _union_batches(map(self._calls.read, pending_batches))
        if assign_ids:
            runs = insert_start_calls(stored_runs, calls)
        else:
            runs = union_all(
                [stored_runs, get_new_runs(calls, stored_runs).drop("batch")]
            )
        return apply_end_calls(runs, self._last_ends(calls))

    def start(self, requests: DataFrame, pipeline_name: str) -> DataFrame:
        """Log a new run per row of ``p_year``, ``p_month`` and ``p_day``, and return the runs."""
        runs = requests.withColumns(
            {"pipeline_name": lit(pipeline_name), "run_id": uuid()}
        )
        return self._log(START, runs.select("run_id", *PARAMETER_COLUMNS)).select(
            "run_id", *PARAMETER_COLUMNS
        )

    def end(self, outcomes: DataFrame) -> None:
        """Set the status, counters, error message and end time of each ``run_id``."""
        self._log(END, outcomes.select("run_id", *OUTCOME_COLUMNS))
        self._merge_if_due()

    def append(self, calls: DataFrame) -> None:
        """Append externally produced ``calls`` as a pending batch."""
        self._store_calls(calls)
        self._merge_if_due()

    def merge(self, calls: DataFrame) -> None:
        """Merge the pending batches and externally produced ``calls`` into the stored log."""
        with exclusive(self._root / "lock"):
            version = self._runs.latest()
            pending_batches = self._waiting(version)
            calls = _union_batches([*map(self._calls.read, pending_batches), calls])
            end_calls = self._ends.write(self._last_ends(calls))
            self._runs.write(
                apply_end_calls(
                    insert_start_calls(self._stored(version), calls), end_calls
                ),
                calls_merged=_get_merged_call_count(version) + len(pending_batches),
            )

    def superseded(self) -> list[str]:
        """Return the folders of superseded log versions and already merged call batches."""
        merged_numbers = range(1, _get_merged_call_count(self._runs.latest()) + 1)
        call_folders = (self._calls.version(number).folder for number in merged_numbers)
        return [*self._runs.superseded(), *self._ends.superseded(), *call_folders]

    def _last_ends(self, calls: DataFrame) -> DataFrame:
        return get_latest_end_calls(
            union_all([calls, self._ends.read()]) if self._ends.numbers() else calls
        )

    def _merge_if_due(self) -> None:
        if len(self._waiting(self._runs.latest())) >= self._max_waiting:
            self.merge(create_local_df(self.spark, [], RUN_CALLS))

    def _store_calls(self, calls: DataFrame) -> DataFrame:
        with exclusive(self._root / "calls_lock"):
            return self._calls.write(calls.to(RUN_CALLS))

    def _log(self, call_type: str, df: DataFrame) -> DataFrame:
        calls = df.selectExpr(
            "*",
            f"xxhash64(run_id, '{call_type}') AS call_id",
            f"'{call_type}' AS call_type",
            f"{timestamp_sql(datetime.now(UTC))} AS called_at",
        )
        return self._store_calls(calls)

    def _stored(self, version: Version | None) -> DataFrame:
        return (
            self._runs.read(version)
            if version
            else create_local_df(self.spark, [], STORED_RUNS_SCHEMA)
        )

    def _waiting(self, version: Version | None) -> list[Version]:
        merged_count = _get_merged_call_count(version)
        return [
            self._calls.version(n) for n in self._calls.numbers() if n > merged_count
        ]


def _union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    return union_all(
        calls.withColumn("batch", lit(n)) for n, calls in enumerate(batches)
    )


def _get_merged_call_count(version: Version | None) -> int:
    return version.notes["calls_merged"] if version else 0
