"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
Its result is materialized as Parquet, so no stage is recomputed.
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tremorlake.llm.contamination import drop_contaminated
from tremorlake.llm.corpus import read_corpus
from tremorlake.llm.packing import pack_documents, explode_sequence_pieces
from tremorlake.llm.pii.spans import fit_corpus_tagger, redact_personal_data
from tremorlake.llm.quality import (
    fit_quality_model,
    labels_to_grades,
    filter_by_quality,
)
from tremorlake.llm.simhash import drop_near_duplicates
from tremorlake.session import build_session
from tremorlake.storage.scratch import materialize
from tremorlake.storage.table import Table

INPUT_TABLES = ("documents", "labels", "benchmark")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and toxic documents using a classifier trained on the corpus labels."""
    ratings = labels_to_grades(read_corpus(spark, sf_dir, "labels"))
    return filter_by_quality(
        docs, fit_quality_model(read_corpus(spark, sf_dir), ratings)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a copy of a benchmark item."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with a placeholder naming the entity type."""
    return redact_personal_data(docs, fit_corpus_tagger(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack, returning one row per document piece with its token IDs and position."""
    return explode_sequence_pieces(pack_documents(docs))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result in the shared scratch directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str, run_id: str | None = None
) -> dict[str, DataFrame]:
    """Run all stages and write each result to the table ``output_dir/<stage>``.

    An interrupted run resumes after its last completed stage. ``run_id`` defaults to a fingerprint
    of the input files, so any change to them starts a new run. Nothing is deleted.
    """
    run_id = run_id or _input_fingerprint(spark, sf_dir)
    docs, results = read_corpus(spark, sf_dir), {}
    for name, stage in STAGES:
        table = Table(spark, f"{output_dir}/{name}")
        existing = table.written_by(run_id)
        docs = (
            table.replace(stage(spark, docs, sf_dir), run_id)
            if existing is None
            else existing
        )
        results[name] = docs
    return results


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the input files' paths, sizes and modification times without reading data columns."""
    expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    tables = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in INPUT_TABLES)
    hashes_df = reduce(
        DataFrame.union, (table.selectExpr(f"{expr} AS stamp") for table in tables)
    )
    return (
        hashes_df.distinct().selectExpr("hex(coalesce(bit_xor(stamp), 0))").first()[0]
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help=f"the folder of the tables {', '.join(INPUT_TABLES)}"
    )
    parser.add_argument("output", help="the folder that gets one table for each stage")
    parser.add_argument(
        "--run-id", help="a new name repeats all stages on unchanged input"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    for name, df in run_pipeline(spark, args.corpus, args.output, args.run_id).items():
        print(f"{name}: {df.count():,} rows")


if __name__ == "__main__":
    main()
