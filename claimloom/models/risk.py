"""Risk scoring with logistic regression on categorical features."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.operators.joins import join_lookup, join_skewed
from claimloom.plans.lineage import materialize_measured, create_scratch_folder
from claimloom.reconciliation.assignments import get_label_mappings
from claimloom.sources.tables import Tables
from claimloom.turnaround.measures import is_late

MISMATCH_FEATURES = (
    "repriced_network",
    "claim_type",
    "procedure_code",
    "procedure_family",
)
LATENESS_FEATURES = ("repriced_network", "claim_type", "lines_band", "billed_band")

# Feature hashing keeps the model size fixed regardless of label and code cardinality.
_HASHED_FEATURES = 2**14
# L2 (ridge) penalty, expressed as the prior standard deviation of a category's contribution to the log odds.
_PRIOR_SPREAD = 0.4


def with_risk(
    training_df: DataFrame,
    scoring_df: DataFrame,
    outcome_column: str,
    features: Sequence[str],
) -> DataFrame:
    """Train on `training_df` and add `risk`, the probability that `outcome_column` is true, to `scoring_df`.

    Identical examples are aggregated into sample weights, so the optimiser iterates over distinct category
    combinations rather than all rows. Null is its own category, and unseen categories contribute nothing.
    """
    examples, metrics = materialize_measured(
        training_df.groupBy(
            *features, F.col(outcome_column).cast("double").alias("label")
        ).agg(F.count("*").alias("weight")),
        "examples",
        rows=F.zeroifnull(F.sum("weight")),
        positive=F.zeroifnull(F.sum(F.when(F.col("label") == 1, F.col("weight")))),
    )
    if metrics["positive"] in (0, metrics["rows"]):
        return scoring_df.withColumn(
            "risk", F.lit((metrics["positive"] + 1) / (metrics["rows"] + 2))
        )

    categories = {
        f"{name}_category": F.coalesce(F.col(name).cast("string"), F.lit("<none>"))
        for name in features
    }
    hasher = FeatureHasher(
        inputCols=list(categories), outputCol="features", numFeatures=_HASHED_FEATURES
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / (_PRIOR_SPREAD**2 * metrics["rows"]),
        standardization=False,
        maxIter=25,
    )
    # Save and reload the model: a freshly fitted one references its session, which cannot be serialized to executors.
    model_path = f"{create_scratch_folder(training_df.sparkSession, 'risk')}/model"
    estimator.fit(hasher.transform(examples.withColumns(categories))).save(model_path)
    predictions = LogisticRegressionModel.load(model_path).transform(
        hasher.transform(scoring_df.withColumns(categories))
    )
    return predictions.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("risk")
    )


def build_mismatch_features(tables: Tables, claims: DataFrame) -> DataFrame:
    """Return the result keys of mapped `claims`, with `MISMATCH_FEATURES` and the network mismatch flag `is_wrong`."""
    mappings = get_label_mappings(tables["provider_network"])
    expected_networks = mappings.groupBy("repriced_network").agg(
        F.collect_set("expected_network_id").alias("due")
    )
    claims = claims.select(
        "claim_id", "repriced_network", _claim_type().alias("claim_type")
    )
    lines = join_skewed(
        tables["claim_line"], claims, ["claim_id"], spread_by="claim_procedure_id"
    )
    result_keys = join_skewed(
        tables["result_key"], lines, ["claim_procedure_id"], spread_by="result_key_id"
    )
    return join_lookup(
        result_keys, expected_networks, "repriced_network", "inner"
    ).withColumns(
        {
            "procedure_family": F.substring("procedure_code", 1, 2),
            "is_wrong": ~F.coalesce(
                F.array_contains("due", F.col("provider_network_id")), F.lit(False)
            ),
        }
    )


def build_lateness_features(
    claims: DataFrame, lines: DataFrame, today: date
) -> DataFrame:
    """Return the claims with `LATENESS_FEATURES`, which are all known on receipt, and the `is_late` flag."""
    claim_totals = lines.groupBy("claim_id").agg(
        F.count("*").alias("lines"), F.sum("billed_amount").alias("billed")
    )
    return claims.join(claim_totals, "claim_id", "left").withColumns(
        {
            "claim_type": _claim_type(),
            "lines_band": F.floor(F.log2("lines")),
            "billed_band": F.floor(F.log2("billed")),
            "is_late": is_late(today),
        }
    )


def _claim_type() -> Column:
    """Extract the claim type from the claim number: P for professional, I for institutional."""
    return F.translate(F.substring(F.trim("claim_ud"), 9, 1), "pi", "PI")
