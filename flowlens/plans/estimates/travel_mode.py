"""Classify each entry point's travel mode using only traffic features."""

from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.concurrency import run_concurrently
from flowlens.functions.columns import recode
from flowlens.operators.aggregates import group_sums
from flowlens.operators.cleaning import derive
from flowlens.plans.estimates.origin_mix import build_origin_profiles
from flowlens.plans.facts import ROUTE_KEYS, TRAVEL_MODES, normalize_arrivals
from flowlens.plans.reporting import report_iterations
from flowlens.sources.workspace import checkpoint

_NUM_TOP_ORIGINS = 32
# Pseudocount added to each gender so that low-traffic entry points do not get an extreme male share.
_PRIOR_VISITORS = 5


def predict_travel_modes(
    arrivals: DataFrame,
    entry_points: DataFrame,
    num_folds: int = 3,
    max_iterations: int = 30,
) -> DataFrame:
    """Predict the mode of each registered entry point with arrival records, and include its listed mode if valid.

    Fits a logistic regression on origin mix, male share, record count and arrivals per record. Predictions are
    out-of-fold across ``num_folds`` folds to avoid label leakage, so a high-confidence mismatch is a reason to
    check the entry points table.
    """
    labels = {mode: float(index) for index, mode in enumerate(TRAVEL_MODES)}
    points = _build_traffic_features(arrivals).join(
        entry_points.select("poe", "type"), "poe"
    )
    points = checkpoint(
        derive(
            points, label=recode("type", labels), fold=F.pmod("lot", F.lit(num_folds))
        )
    )
    fold_tasks = (
        partial(_score_fold, points, fold, max_iterations) for fold in range(num_folds)
    )
    scored_folds = run_concurrently(arrivals.sparkSession, *fold_tasks)
    confidence = F.array_max("chances")
    return reduce(DataFrame.union, scored_folds).select(
        "poe",
        F.when(F.col("type").isin(*TRAVEL_MODES), F.col("type")).alias("known_type"),
        recode(
            F.array_position("chances", confidence), dict(enumerate(TRAVEL_MODES, 1))
        ).alias("predicted_type"),
        confidence.alias("confidence"),
    )


def _build_traffic_features(arrivals: DataFrame) -> DataFrame:
    measures = {
        "tallies": F.lit(1),
        "size": F.log1p(F.greatest("arrivals", F.lit(0))),
        "men": F.greatest("arrivals_male", F.lit(0)),
        "women": F.greatest("arrivals_female", F.lit(0)),
    }
    routes = checkpoint(
        group_sums(
            derive(normalize_arrivals(arrivals), **measures), ROUTE_KEYS, list(measures)
        )
    )
    row_count = F.sum("tallies")
    male_count = F.sum("men") + _PRIOR_VISITORS
    traffic_stats = F.array(
        male_count / (male_count + F.sum("women") + _PRIOR_VISITORS),
        F.log(row_count),
        F.sum("size") / row_count,
    )
    # Assign folds by hashing the counts, so that renaming an entry point does not change any prediction.
    fold_hash = F.xxhash64(row_count, male_count, F.sum("women"))
    profiles = build_origin_profiles(
        routes,
        "tallies",
        _NUM_TOP_ORIGINS,
        traffic_stats.alias("habits"),
        fold_hash.alias("lot"),
    )
    # The square root stabilizes the variance across rare and common origins.
    features = F.concat(F.transform("profile", lambda share: F.sqrt(share)), "habits")
    return profiles.select("poe", "lot", array_to_vector(features).alias("features"))


def _score_fold(points: DataFrame, fold: int, max_iterations: int) -> DataFrame:
    """Predict class probabilities (``chances``) for one fold, training on the labelled rows of the other folds."""
    held_out = points.filter(F.col("fold") == fold)
    training = points.filter((F.col("fold") != fold) & F.col("label").isNotNull())
    class_counts = training.agg(
        *(F.count_if(F.col("type") == mode) for mode in TRAVEL_MODES)
    ).first()
    if sum(count > 0 for count in class_counts) < 2:
        smoothed_priors = [
            (count + 1) / (sum(class_counts) + len(class_counts))
            for count in class_counts
        ]
        return held_out.select("poe", "type", F.lit(smoothed_priors).alias("chances"))
    model = LogisticRegression(
        family="multinomial", regParam=0.02, maxIter=max_iterations, tol=1e-4
    ).fit(training)
    report_iterations(
        "The travel mode model", model.summary.totalIterations, max_iterations
    )
    return model.transform(held_out).select(
        "poe", "type", vector_to_array("probability").alias("chances")
    )
