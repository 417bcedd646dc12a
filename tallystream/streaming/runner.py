"""Running micro-batch jobs to completion, and restarting them from checkpoints.

Every streaming job here writes through ``foreachBatch`` with a sink that is
idempotent per batch id: a batch rewrites its own output folder or state
version, and a committed version is skipped.  Spark commits a batch to the
checkpoint only after the function returns, so a job stopped anywhere
(even between its write and the checkpoint commit) is restarted from its
checkpoint and re-runs the same batch with the same input: nothing is lost
and nothing is written twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchFn = Callable[[DataFrame, int], None]


class InjectedStop(RuntimeError):
    """Raised inside a batch to stop a job at a chosen point (restart drills)."""


def start_stream(
    stream: DataFrame,
    batch_fn: BatchFn,
    checkpoint: str,
    name: str | None = None,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a job on what is available now, or on all that ever arrives.

    With ``every`` (such as ``"10 seconds"``) the job looks for new input that
    often until it is stopped.
    """
    writer = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**({"processingTime": every} if every else {"availableNow": True})).start()


def run_stream(
    make_stream: Callable[[], DataFrame],
    batch_fn: BatchFn,
    checkpoint: str,
    arrivals: Iterable = (None,),
    stop_at_batch: int | None = None,
    before_write: bool = False,
    **settings,
) -> None:
    """Process everything available after each of ``arrivals``, then stop.

    ``arrivals`` lands more input each time it is advanced; by default the
    input is there already.  With ``stop_at_batch`` the job is stopped once at
    that batch and restarted from its checkpoint: after the batch's write but
    before Spark commits the batch (the window in which a naive sink would
    write twice), or, with ``before_write``, before the write.
    """
    stops: list[int] = []

    def stopping(df: DataFrame, batch_id: int) -> None:
        stop_here = batch_id == stop_at_batch and not stops
        if not (stop_here and before_write):
            batch_fn(df, batch_id)
        if stop_here:
            stops.append(batch_id)
            raise InjectedStop(f"planned stop at batch {batch_id}")

    for _ in arrivals:
        stopped = len(stops)
        try:
            start_stream(make_stream(), stopping, checkpoint, **settings).awaitTermination()
        except StreamingQueryException:
            if len(stops) == stopped:
                raise
            start_stream(make_stream(), stopping, checkpoint, **settings).awaitTermination()
