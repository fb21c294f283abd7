"""Detect licence notices and classify their families using only built-in Spark functions.

A sparse logistic regression on unigrams and bigrams classifies each paragraph as a licence family,
an unknown licence, or no notice. The softmax temperature and the probability threshold below which
a family counts as unknown are calibrated on held-out examples, including licences not seen in
training. A prediction is accepted only if the paragraph also resembles a template of that family.

The fitted weights are inlined as literals in one projection, so the scan needs no shuffle of the
texts and no Python UDF. Model size is bounded by the built-in templates, regardless of the corpus.
"""

import json
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    element_at,
    exp,
    explode,
    expr,
    from_json,
    get,
    inline,
    isnull,
    lit,
    log,
    lower,
    max_by,
    pmod,
    posexplode,
    printf,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tremorlake.llm.corpus import sample_by_id
from tremorlake.llm.license_notices import (
    NOTICE_TEMPLATES,
    LICENSE_NAMES,
    NO_LICENSE,
    NEGATIVE_EXAMPLES,
    LICENSE_PASSAGES,
    UNKNOWN_LICENSE,
)
from tremorlake.operators.execution import filter_without_pushdown
from tremorlake.storage.scratch import materialize

MAX_PARAGRAPHS = 1_500
MIN_SIMILARITY = 0.6
# Paragraph separators: any line break, or only a blank line for hard-wrapped text.
LINE_BREAK = "\n"
BLANK_LINE = r"\n\s*\n"

_VARIANTS_PER_TEMPLATE = 8
_WORD_DROPOUT_PERCENT = 8
_TEMPERATURES = [round(0.25 * 1.2**step, 3) for step in range(16)]
_THRESHOLDS = [step / 20 for step in range(8, 20)]
# Sampled paragraphs with these keywords might be notices, so they are not used as negatives.
_LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[sc]|copyright|rights|public domain|permission|redistribut|\bcc\b|gpl"
)


@dataclass(frozen=True)
class LicenseModel:
    """Per-class n-gram weights. The first two ``classes`` are no licence and unknown licence."""

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    temperature: float = 1.0
    threshold: float = 0.5

    def logits(self, ngrams: Column) -> Column:
        known_ngrams = array_distinct(
            F.filter(ngrams, lambda ngram: ngram.isin(*self.weights))
        )
        weight_map = _json_literal(self.weights, "map<string, array<double>>")
        return aggregate(
            known_ngrams,
            _json_literal(self.intercepts, "array<double>"),
            lambda acc, ngram: zip_with(acc, weight_map[ngram], lambda a, b: a + b),
        )

    def best_family(self, logits: Column) -> tuple[Column, Column]:
        """Return the most likely known licence family and its calibrated probability."""
        family_logits = F.slice(logits, 3, len(self.classes))
        best_index = array_position(family_logits, array_max(family_logits)).cast("int")
        family = element_at(
            _json_literal(self.classes[2:], "array<string>"), best_index
        )
        return family, _softmax_probability(
            logits, array_max(family_logits), lit(self.temperature)
        )


def fit_license_model(
    documents: DataFrame, max_paragraphs: int = MAX_PARAGRAPHS
) -> LicenseModel:
    """Train on augmented templates, with up to ``max_paragraphs`` from the corpus as negatives."""
    classes = [
        NO_LICENSE,
        UNKNOWN_LICENSE,
        *sorted({*LICENSE_NAMES, *dict(LICENSE_PASSAGES)} - {UNKNOWN_LICENSE}),
    ]
    label = array_position(_json_literal(classes, "array<string>"), col("family")) - 1
    examples = _with_ngrams(
        _build_training_examples(documents, max_paragraphs)
    ).withColumn("label", label)
    examples = materialize(
        examples.coalesce(1).sortWithinPartitions("label", "paragraph")
    )
    train_df = examples.filter("NOT held_out")
    vectorizer = CountVectorizer(
        inputCol="grams", outputCol="features", binary=True, minDF=5
    ).fit(train_df.filter("NOT has_prose"))
    regression = LogisticRegression(
        family="multinomial",
        regParam=1e-4,
        elasticNetParam=0.8,
        standardization=False,
        maxIter=50,
    ).fit(vectorizer.transform(train_df))
    coefficients = regression.coefficientMatrix.toArray().T.round(2).tolist()
    # Spark map lookups are linear scans, so preserve the vocabulary order (most frequent first).
    weights = {
        ngram: coefs
        for ngram, coefs in zip(vectorizer.vocabulary, coefficients)
        if any(coefs)
    }
    model = LicenseModel(
        classes, regression.interceptVector.toArray().tolist(), weights
    )
    return _calibrate(model, examples.filter("held_out AND label > 0"))


def find_notices(
    documents: DataFrame,
    model: LicenseModel,
    least_similarity: float = MIN_SIMILARITY,
    separator: str = LINE_BREAK,
) -> DataFrame:
    """Return one row per paragraph that is more likely than not to be a licence notice.

    ``predicted`` is the most likely family, with its ``probability``. ``template`` is that family's
    closest template, and ``similarity`` is the fraction of its n-grams found in the paragraph.
    ``license`` is the prediction if both scores meet their thresholds, and unknown otherwise. Null
    and empty texts yield no notices, duplicate rows yield duplicate notices, and other columns are
    ignored.
    """
    logits = col("logits")
    scored_df = _with_ngrams(_split_paragraphs(documents, separator)).select(
        "doc_id",
        "paragraph_no",
        "paragraph",
        model.logits(col("grams")).alias("logits"),
    )
    no_notice_probability = _softmax_probability(
        logits, logits[0], lit(model.temperature)
    )
    notices = filter_without_pushdown(scored_df, no_notice_probability < 0.5)
    family, probability = model.best_family(logits)
    templates_by_family = (
        _with_ngrams(_build_templates(documents.sparkSession))
        .groupBy(col("family").alias("predicted"))
        .agg(collect_list(struct("paragraph", "grams")).alias("wordings"))
    )

    def score_template(template: Column) -> Column:
        overlap = size(array_intersect(template["grams"], "grams"))
        similarity = overlap / size(array_distinct(template["grams"]))
        return struct(
            similarity.alias("similarity"), overlap, template["paragraph"].alias("text")
        )

    is_confirmed = (col("probability") >= model.threshold) & (
        col("closest.similarity") >= least_similarity
    )
    return (
        _with_ngrams(
            notices.withColumns({"predicted": family, "probability": probability})
        )
        .join(broadcast(templates_by_family), "predicted")
        .withColumn("closest", array_max(transform("wordings", score_template)))
        .select(
            "doc_id",
            "paragraph_no",
            when(is_confirmed, col("predicted"))
            .otherwise(UNKNOWN_LICENSE)
            .alias("license"),
            "predicted",
            "probability",
            col("closest.text").alias("template"),
            "closest.similarity",
        )
    )


def classify_document_licenses(
    documents: DataFrame,
    model: LicenseModel,
    least_similarity: float = MIN_SIMILARITY,
    separator: str = LINE_BREAK,
) -> DataFrame:
    """Return ``n_notices``, distinct ``licenses`` and the top notice's fields for each ``doc_id``.

    Confirmed notices rank above unknown ones, then by highest probability, then by earliest
    paragraph. Documents without notices get ``NO_LICENSE``. Rows with the same id, including a null
    id, count as one document.
    """
    ranking_key = struct(
        col("license") != UNKNOWN_LICENSE, "probability", -col("paragraph_no")
    )
    notice_fields = struct("license", "probability", "similarity", "paragraph_no")
    notices_by_doc = (
        find_notices(documents, model, least_similarity, separator)
        .groupBy(col("doc_id").alias("owner"))
        .agg(
            max_by(notice_fields, ranking_key).alias("surest"),
            count("*").alias("n_notices"),
            sort_array(collect_set("license")).alias("licenses"),
        )
    )
    return (
        documents.select("doc_id")
        .distinct()
        .join(notices_by_doc, expr("doc_id <=> owner"), "left")
        .selectExpr(
            "doc_id", "surest.*", "n_notices", "coalesce(licenses, array()) AS licenses"
        )
        .fillna({"license": NO_LICENSE, "n_notices": 0})
    )


def _json_literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _softmax_probability(
    logits: Column, class_logit: Column, temperature: Column
) -> Column:
    """Return the softmax probability of the class whose logit is ``class_logit``."""
    denominator = aggregate(
        logits, lit(0.0), lambda acc, x: acc + exp((x - class_logit) / temperature)
    )
    return 1 / denominator


def _split_paragraphs(documents: DataFrame, separator: str = LINE_BREAK) -> DataFrame:
    paragraphs = posexplode(split("text", separator)).alias("paragraph_no", "paragraph")
    return documents.select("doc_id", paragraphs)


def _with_ngrams(paragraphs: DataFrame) -> DataFrame:
    """Add a ``grams`` column with the lower-cased unigrams and bigrams of each ``paragraph``."""
    words = regexp_extract_all(lower("paragraph"), lit(r"[\p{L}\p{N}]+"), 0)
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with(
        "words", next_words, lambda first, second: concat_ws(" ", first, second)
    )
    return paragraphs.withColumn("words", words).select(
        *paragraphs.columns, concat("words", bigrams).alias("grams")
    )


def _build_templates(spark: SparkSession) -> DataFrame:
    """Render each ``family``'s templates as ``paragraph``, with the ``LICENSE_NAMES`` index."""
    entries = [
        {
            "family": family,
            "name_no": name_index,
            "name": name,
            "frames": NOTICE_TEMPLATES,
        }
        for family, names in LICENSE_NAMES.items()
        for name_index, name in enumerate(names)
    ]
    entries += [
        {"family": family, "name": text, "frames": ["%s"]}
        for family, text in LICENSE_PASSAGES
    ]
    schema = "array<struct<family: string, name_no: int, name: string, frames: array<string>>>"
    return (
        spark.range(1, numPartitions=1)
        .select(inline(_json_literal(entries, schema)))
        .withColumn("frame", explode("frames"))
        .select("family", "name_no", printf("frame", "name").alias("paragraph"))
    )


def _build_training_examples(documents: DataFrame, max_paragraphs: int) -> DataFrame:
    """Build labelled paragraphs from ordinary prose (negatives) and augmented templates.

    Templates are augmented with word dropout, and some are also prefixed with prose.
    """
    spark = documents.sparkSession
    sampled_docs = sample_by_id(
        documents.select("doc_id", "text"), max_paragraphs // 3 + 1
    )
    corpus_negatives = (
        _split_paragraphs(sampled_docs)
        .filter(~col("paragraph").rlike(_LICENSE_KEYWORD_PATTERN))
        .select("paragraph")
        .orderBy(xxhash64("paragraph"))
        .limit(max_paragraphs)
    )
    builtin_negatives = spark.range(4, numPartitions=1).select(
        explode(lit(list(NEGATIVE_EXAMPLES)))
    )
    row_index = row_number().over(Window.orderBy("prose")) - 1
    negatives = materialize(
        corpus_negatives.union(builtin_negatives)
        .toDF("prose")
        .withColumn("place", row_index)
    )

    def hash_variant(*salt: Column) -> Column:
        return xxhash64("paragraph", "variant", *salt)

    variant = col("variant") % _VARIANTS_PER_TEMPLATE
    is_unknown = col("family") == UNKNOWN_LICENSE
    # Oversample passages, since each has one template while a licence name has many.
    num_variants = when(isnull("name_no"), 4 * _VARIANTS_PER_TEMPLATE).otherwise(
        _VARIANTS_PER_TEMPLATE
    )
    retained_words = F.filter(
        split("paragraph", " "),
        lambda _, i: pmod(hash_variant(i), lit(100)) >= _WORD_DROPOUT_PERCENT,
    )
    has_prose = variant % 4 == 3
    notices = (
        _build_templates(spark)
        .withColumn("variant", explode(sequence(lit(1), num_variants)))
        .withColumn("place", pmod(hash_variant(), lit(negatives.count())))
        .join(negatives, "place")
        .select(
            "family",
            concat_ws(" ", when(has_prose, col("prose")), retained_words).alias(
                "paragraph"
            ),
            has_prose.alias("has_prose"),
            when(is_unknown, col("name_no") % 4 == 0)
            .otherwise(variant >= 6)
            .alias("held_out"),
        )
    )
    return notices.union(
        negatives.select(lit(NO_LICENSE), "prose", lit(True), lit(False))
    )


def _calibrate(model: LicenseModel, validation_df: DataFrame) -> LicenseModel:
    """Tune the temperature to minimise log loss, then the threshold to minimise the error rate."""
    logits = col("logits")
    scored_df = materialize(
        validation_df.withColumn("logits", model.logits(col("grams")))
    )

    def grid_search(candidates: list[float], loss: Column) -> float:
        grid_df = scored_df.withColumn(
            "tried", explode(_json_literal(candidates, "array<double>"))
        )
        return min(
            grid_df.groupBy("tried").agg(avg(loss)).collect(), key=lambda row: row[::-1]
        )[0]

    label_probability = _softmax_probability(
        logits, get(logits, col("label").cast("int")), col("tried")
    )
    model = replace(
        model, temperature=grid_search(_TEMPERATURES, -log(label_probability + 1e-12))
    )
    family, probability = model.best_family(logits)
    prediction = when(probability >= col("tried"), family).otherwise(UNKNOWN_LICENSE)
    return replace(
        model,
        threshold=grid_search(_THRESHOLDS, (prediction != col("family")).cast("int")),
    )
