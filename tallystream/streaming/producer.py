"""A live stream of synthetic events for load testing consumers."""

from pyspark.sql import DataFrame, SparkSession

from tallystream.jobs.timing import timed
from tallystream.plans.lines import encode_events
from tallystream.plans.pacing import DEFAULT_RATE
from tallystream.sources.synthetic import DEFAULT_SEED, generate_event_stream
from tallystream.sources.tables import read_lines


@timed
def produce_events(
    spark: SparkSession,
    output: str,
    rate: int = DEFAULT_RATE,
    seed: int = DEFAULT_SEED,
    seconds: int | None = None,
) -> DataFrame:
    """Write ``rate`` events per second to ``output/lines`` as JSON lines, for ``seconds`` or until stopped."""
    query = (
        encode_events(generate_event_stream(spark, rate, seed))
        .writeStream.format("text")
        .option("checkpointLocation", f"{output}/checkpoints/lines")
        .trigger(processingTime="1 second")
        .start(f"{output}/lines")
    )
    try:
        query.awaitTermination(seconds)
    finally:
        query.stop()
    return read_lines(spark, f"{output}/lines")
