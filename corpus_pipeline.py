"""Training data pipeline: filter, deduplicate, decontaminate, mix and shard raw documents."""

from pyspark.sql import DataFrame, SparkSession

from tallystream.llm import stages
from tallystream.llm.queries import load
from tallystream.operators.reuse import materialize

STAGES = [
    ("quality_classifier", stages.keep_good_quality),
    ("near_dedup", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("source_mixing", stages.mix_sources),
    ("sharding", stages.shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also contain ``labels`` and ``benchmark``.

    Each stage's output is materialized as Parquet in shared storage and read back by the next, so losing an
    executor never recomputes an earlier stage. Returns the mixed documents with their shards and positions.
    """
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
