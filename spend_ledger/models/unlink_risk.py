"""Predict the churn risk of linked projects from their usage history."""

from functools import reduce

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, pmod, unix_micros, xxhash64

from spend_ledger.functions.dates import (
    DAY,
    elapsed,
    timestamp_literal,
    local_month_number,
    month_number,
)
from spend_ledger.functions.links import COST_KEY, UNLINKED
from spend_ledger.functions.money import net_sum
from spend_ledger.parallel import map_concurrently
from spend_ledger.sources.workspace import materialize

RECENT_MONTHS = 5
NUM_FOLDS = 3

# Imputed days since last use for projects with no usage.
_NEVER_SENTINEL = 10_000


def build_link_features(
    ledger: DataFrame, line_items: DataFrame, parent_account_id: str
) -> DataFrame:
    """Build a `features` array, as of the latest run, for each link of the parent account that is not unlinked."""
    as_of = timestamp_literal(
        ledger.select(unix_micros(F.max("last_fetched_at"))).first()[0]
    )
    month_lags = range(RECENT_MONTHS)
    usage = (
        line_items.filter(col("export_time") <= as_of)
        .withColumn(
            "months_ago",
            local_month_number(as_of, "UTC") - month_number("invoice_month"),
        )
        .groupBy(*COST_KEY)
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("max(usage_start_time) AS last_used_at"),
            *(
                net_sum(where=f"months_ago = {lag}").alias(f"cost_{lag}")
                for lag in month_lags
            ),
        )
    )
    log_costs = [f"log1p(greatest(cost_{lag}, 0))" for lag in month_lags]
    trends = [
        f"{log_costs[later]} - {log_costs[earlier]}"
        for later in (0, 1)
        for earlier in month_lags
        if earlier > later
    ]
    state_features = [
        "billing_enabled",
        "sub_account_open",
        "ever_billed",
        "link_count",
        "coalesce(line_count, 0)",
    ]
    features = [
        *(F.expr(f"double({expr})") for expr in [*log_costs, *trends, *state_features]),
        elapsed("linked_at", as_of, DAY),
        coalesce(elapsed("last_used_at", as_of, DAY), lit(_NEVER_SENTINEL)),
    ]
    return (
        ledger.filter(
            (col("parent_account_id") == parent_account_id)
            & (col("status") != UNLINKED)
        )
        .join(usage, COST_KEY, "left")
        .select(*COST_KEY, array(*features).alias("features"))
    )


def add_churn_labels(links: DataFrame, later_snapshot: DataFrame) -> DataFrame:
    """Add a `departed` label that is true if the link is missing from a snapshot taken after the feature cutoff."""
    retained_links = later_snapshot.selectExpr(*COST_KEY, "false AS departed")
    return links.join(retained_links, COST_KEY, "left").fillna({"departed": True})


def predict_out_of_fold_risk(
    examples: DataFrame, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Predict each labelled link's `risk` with a random forest trained only on the other folds."""
    dataset = materialize(
        examples.withColumns(
            {
                "features": array_to_vector("features"),
                "label": F.expr("double(departed)"),
                "fold": pmod(xxhash64(*COST_KEY), lit(num_folds)),
            }
        )
    )

    def score_fold(fold: int) -> DataFrame:
        held_out = dataset.filter(f"fold = {fold}")
        training = dataset.filter(f"fold != {fold}")
        if training.isEmpty():
            return held_out.withColumn("risk", lit(0.5))
        # Regression on 0/1 labels averages the churn rates of the leaves, which gives a probability.
        forest = RandomForestRegressor(
            numTrees=24,
            maxDepth=6,
            minInstancesPerNode=8,
            seed=fold,
            predictionCol="risk",
        )
        return forest.fit(training).transform(held_out)

    fold_predictions = map_concurrently(
        examples.sparkSession, score_fold, range(num_folds)
    )
    # A tree with an empty bootstrap sample predicts NaN, which can happen when there are very few links.
    return reduce(DataFrame.unionByName, fold_predictions).selectExpr(
        *COST_KEY, "departed", "nanvl(risk, 0.5D) AS risk"
    )


def area_under_roc(predictions: DataFrame) -> float:
    """Return the ROC AUC: the probability that a churned link has a higher risk score than a retained one."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="label", numBins=0
    )
    return evaluator.evaluate(
        predictions.selectExpr("risk", "double(departed) AS label")
    )
