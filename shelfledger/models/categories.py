"""Category imputation using a naive Bayes classifier on tokenized product names."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, when

from shelfledger.functions.labels import words
from shelfledger.models.artifacts import ArtifactStore
from shelfledger.plans.catalog.history import get_current_versions
from shelfledger.plans.catalog.snapshot import build_daily_catalog
from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.scratch import materialize
from shelfledger.sources.reader import Sources

# Feature hashing keeps the model size independent of the catalogue size.
_WORD_BUCKETS = 1 << 16
# Labelled variants whose id is divisible by this are held out to measure accuracy.
_HOLDOUT_MODULUS = 5


def predict_categories(variants: DataFrame, artifacts: ArtifactStore) -> DataFrame:
    """Assign each variant a split (``role``) and predict its category, or null if the 'train' split is empty."""
    role = (
        when(col("macro_category").isNull(), "unlabelled")
        .when(col("variant_id") % _HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    dataset = variants.withColumns({"role": role, "words": words(col("product_name"))})
    dataset = materialize(
        dataset.select("variant_id", "role", "macro_category", "words")
    )
    model = artifacts.train(
        dataset.filter(col("role") == "train").withColumnRenamed(
            "macro_category", "known_category"
        ),
        StringIndexer(inputCol="known_category", outputCol="label"),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_WORD_BUCKETS,
            binary=True,
        ),
        NaiveBayes(smoothing=0.1),
    )
    category = lit(None).cast("string")
    if model:
        dataset = model.transform(dataset)
        category = lit(model.stages[0].labels)[col("prediction").cast("int")]
    return dataset.select(
        "variant_id", "role", "macro_category", category.alias("predicted_category")
    )


def category_imputation(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict macro categories from product names, to impute those missing from the catalogue.

    The report contains the accuracy on the held-out variants.
    """
    artifacts = ArtifactStore(spark, target, "category_imputation")
    variants = get_current_versions(
        build_daily_catalog(Sources(spark, source_dir), rules)
    )
    predictions = artifacts.store(
        "predictions", predict_categories(variants, artifacts)
    )
    is_correct = col("predicted_category") == col("macro_category")
    test_df = predictions.filter(col("role") == "test")
    metrics = test_df.agg(
        count("*").alias("test_rows"), avg(is_correct.cast("double")).alias("accuracy")
    )
    artifacts.report(**metrics.first().asDict())
    return predictions
