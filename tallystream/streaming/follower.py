"""Asynchronous downstream processing that runs alongside a stream without blocking its micro-batches."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target

from tallystream.sources.folders import Folder
from tallystream.streaming.job import StreamJob


@contextmanager
def following(
    job: StreamJob, query: str, take: Callable[[range], None]
) -> Iterator[Callable[[int], None]]:
    """Yield a callback for the batch handler of ``query`` to invoke after committing each batch.

    ``take`` receives the IDs of all batches committed since its last call, amortizing fixed costs over any backlog.
    Each range is logged before processing and the last one is replayed on restart, so ``take`` must be idempotent.
    Exiting the context waits for all batches to be processed. A failure stops the stream and is re-raised.
    """
    offset_log = Folder(job.spark, job.path(f"turns/{query}"))
    *_, replay_start, processed_end = [0, 0, *sorted(map(int, offset_log.names()))]
    committed_end = job.batches_done(query)
    failures: list[Exception] = []

    def process_pending() -> None:
        nonlocal processed_end
        if pending_ids := range(processed_end, committed_end):
            offset_log.add_file(str(pending_ids.stop), "")
            take(pending_ids)
            processed_end = pending_ids.stop

    @inheritable_thread_target(job.spark)
    def process_pending_or_stop() -> None:
        if failures:
            return
        try:
            process_pending()
        except Exception as error:
            failures.append(error)
            for active_query in job.spark.streams.active:
                active_query.stop()

    def on_batch_committed(batch_id: int) -> None:
        nonlocal committed_end
        if batch_id < 0:
            # The empty batch that initializes the table schemas is outside the normal batch sequence.
            take(range(batch_id, 0))
            return
        committed_end = batch_id + 1
        pool.submit(process_pending_or_stop)

    if processed_end:
        take(range(replay_start, processed_end))
    process_pending()
    try:
        with ThreadPoolExecutor(1) as pool:
            yield on_batch_committed
    finally:
        if failures:
            raise failures[0]
