"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. That output is materialized as Parquet in the
cluster's shared folder, so losing an executor never causes an earlier stage to be recomputed.

From a shell, ``spark-submit corpus_pipeline.py DATA_DIR TARGET`` checkpoints every stage's output.
Rerun the same command to resume an interrupted run.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from silthouse.llm import stages
from silthouse.music import read_table
from silthouse.session import build_session, materialize, shared_folder
from silthouse.sources.folders import Folder

STAGES = [
    ("quality_rules", stages.drop_low_quality),
    ("near_duplicates", stages.drop_near_duplicates),
    ("repeated_passages", stages.remove_repeated_passages),
    ("secret_scan", stages.redact_secrets),
    ("packing", stages.pack_sequences),
]

_MANIFEST = "run.json"


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir`` and return the packed output."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, data_dir, "documents")
    with shared_folder(spark).draft() as temp_dir:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, data_dir), temp_dir)
        return materialize(final_stage(spark, docs, data_dir))


def run_with_checkpoints(
    spark: SparkSession, data_dir: str, target: str
) -> dict[str, DataFrame]:
    """Like ``run``, but checkpoint each stage under ``target`` and return outputs by stage name.

    Checkpoints are published atomically and completed stages are skipped, so a run can resume even
    after the whole Spark application fails. The input data must not change between attempts.
    Raises ``ValueError`` if ``target`` was created with a different data directory or stage list.
    """
    target_dir, results = Folder(spark, target), {}
    docs = read_table(spark, data_dir, "documents")
    manifest = {
        "data_dir": Folder(spark, data_dir).uri,
        "stages": [name for name, _ in STAGES],
    }
    if not (target_dir / _MANIFEST).exists():
        target_dir.write_json(_MANIFEST, manifest)
    elif (existing_manifest := target_dir.read_json(_MANIFEST)) != manifest:
        raise ValueError(f"{target} holds another run: {existing_manifest}")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        checkpoint_dir = target_dir / f"{stage_number}_{name}"
        if not checkpoint_dir.exists():
            with target_dir.draft() as staging_dir:
                stage(spark, docs, data_dir).write.parquet(staging_dir.path)
                staging_dir.publish_as(checkpoint_dir)
        docs = results[name] = spark.read.parquet(checkpoint_dir.path)
    return results


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it for training."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "target", help="the folder for the results, new or of a stopped run"
    )
    args = parser.parse_args(argv)
    for name, df in run_with_checkpoints(
        spark or build_session(), args.data_dir, args.target
    ).items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
