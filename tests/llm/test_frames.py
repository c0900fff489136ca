import pyarrow as pa

from tallystream.llm.frames import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    materialize_mapped_texts,
)
from tallystream.session import fork_session
from tests.support import collect_rows

TEXTS, TEXT_BYTES = 100, 100_000


def get_arrow_batch_sizes(spark):
    def count_rows(batches):
        return (pa.record_batch({"rows": [batch.num_rows]}) for batch in batches)

    texts_df = spark.range(TEXTS, numPartitions=1).selectExpr(
        f"repeat('x', {TEXT_BYTES}) AS text"
    )
    return [
        num_rows
        for (num_rows,) in collect_rows(
            materialize_mapped_texts(
                texts_df.mapInArrow(count_rows, "rows long"), "batches"
            )
        )
    ]


def test_limits_arrow_batch_size_and_restores_session_config(spark):
    batch_sizes = get_arrow_batch_sizes(spark)
    assert sum(batch_sizes) == TEXTS
    assert max(batch_sizes) * TEXT_BYTES <= BATCH_BYTES + TEXT_BYTES
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None


def test_respects_batch_size_from_session_config(spark):
    configured_spark = fork_session(spark, {BATCH_BYTES_CONFIG_KEY: "32m"})
    assert get_arrow_batch_sizes(configured_spark) == [TEXTS]
    assert configured_spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "32m"
