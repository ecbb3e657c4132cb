"""Five-stage pipeline from raw documents to packed training sequences. See ``tablekeeper.llm.pipeline`` for details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekeeper.llm import pipeline

STAGES = [
    ("language_id", pipeline.filter_languages),
    ("simhash_near_dedup", pipeline.remove_near_duplicates),
    ("substring_dedup", pipeline.remove_repeated_passages),
    ("benchmark_decontamination", pipeline.remove_benchmark_leaks),
    ("best_fit_packing", pipeline.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table in ``sf_dir``."""
    return pipeline.run_stages(spark, sf_dir, [stage for _, stage in STAGES])
