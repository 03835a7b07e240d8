"""Starting stream jobs with a checkpoint and an optional trigger."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start a query whose progress lives in ``checkpoint``.

    ``available_now`` processes everything present and stops (a scheduled or
    catch-up run); otherwise the query keeps running on ``processing_time``.
    A restart with the same checkpoint resumes where the last run committed.
    """
    w = writer.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``available_now`` query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {err}")
