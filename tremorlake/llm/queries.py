"""Predefined queries that each apply one operator, with default settings, to a full corpus table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tremorlake.llm.contamination import find_contamination
from tremorlake.llm.corpus import read_corpus
from tremorlake.llm.language_model import is_held_out, score_documents
from tremorlake.llm.licenses import classify_document_licenses, fit_license_model
from tremorlake.llm.packing import pack_documents, explode_sequence_pieces
from tremorlake.llm.pii.patterns import PATTERN_KINDS
from tremorlake.llm.pii.spans import find_personal_data, fit_corpus_tagger
from tremorlake.llm.quality import fit_quality_model, labels_to_grades, score_quality
from tremorlake.llm.simhash import near_duplicate_groups
from tremorlake.operators.execution import ensure_parallelism


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license family, with classifier and template confidence scores."""
    documents = read_corpus(spark, data_dir)
    return classify_document_licenses(documents, fit_license_model(documents))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of the top grade, and ``keep`` flag."""
    documents = read_corpus(spark, data_dir)
    model = fit_quality_model(
        documents, labels_to_grades(read_corpus(spark, data_dir, "labels"))
    )
    return score_quality(ensure_parallelism(documents), model)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on the corpus, with 10% held out."""
    return score_documents(
        ensure_parallelism(read_corpus(spark, data_dir)), is_held_out(col("doc_id"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items copied into documents, with each match's position and similarity."""
    return find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(ensure_parallelism(read_corpus(spark, data_dir)))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex span counts and digest, plus all its PII spans as a string."""

    def serialize_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_regex_spans(kind: str) -> Column:
        return size(F.filter(regex_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    documents = read_corpus(spark, data_dir)
    regex_spans = F.filter("spans", lambda span: span.by_pattern)
    return find_personal_data(
        ensure_parallelism(documents), fit_corpus_tagger(documents)
    ).select(
        "doc_id",
        *(count_regex_spans(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(serialize_spans(regex_spans), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token ids' CRC-32."""
    pieces = explode_sequence_pieces(pack_documents(read_corpus(spark, data_dir)))
    with_checksums = pieces.withColumn("token_ids", crc32("token_ids"))
    return with_checksums.withColumnRenamed("token_ids", "ids_crc32")
