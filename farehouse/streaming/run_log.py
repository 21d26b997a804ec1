"""Stream logging calls from external jobs into the run log."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farehouse.lake import Lake
from farehouse.streaming.batches import start_stream


def start_run_log_stream(
    lake: Lake, calls: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append a stream of START and END calls to the log. Each micro-batch writes only its own calls.

    The run log handles duplicate and late-arriving calls itself, so the stream does not need
    unbounded deduplication state.
    """
    return start_stream(
        lake,
        "run_calls",
        calls,
        lambda batch_df, _: lake.run_log.append(batch_df),
        every,
    )
