"""Impute missing values in exported records.

Each model also predicts a 20% holdout of the labeled records, so its accuracy can be measured.
``row_role`` is ``test`` for holdout rows and ``missing`` for rows with no value. Holdout labels
are masked before training, and every step is deterministic, so runs are reproducible.
"""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    ln,
    stddev_pop,
    when,
)

from placeloom.operators.joins import skew_join
from placeloom.operators.records import present
from placeloom.operators.spatial import filter_valid_coordinates, find_nearest_sites
from placeloom.sources.tables import PLACE_KEY
from placeloom.storage.scratch import checkpoint
from placeloom.storage.sizing import save_measured

# Values beyond this z-score are treated as data errors, such as an area given in square metres.
OUTLIER_DEVIATIONS = 4
# Weight of the global prior per size bucket, as a pseudo-count added to a country's own votes.
PRIOR_VOTES = 30
SIZE_BUCKET_WIDTH = 0.25
_RIDGE_PENALTY = 1e-3
_IS_TRAINING = "row_role IS NULL"


def assign_train_test_split(records: DataFrame, label: Column) -> DataFrame:
    """Add ``row_role`` (null for training rows) and ``label`` (null for all other rows).

    Labeled records whose ID ends in 0 or 1 form the test set.
    """
    role = when(label.isNull(), "missing").when(
        col("entity_id").rlike(r"[01]\z"), "test"
    )
    return records.withColumns({"row_role": role, "label": when(role.isNull(), label)})


def _size_features(records: DataFrame) -> dict[str, Column]:
    """Return features that correlate with population: log area, founding year, website flag."""
    return {
        "extent": ln(present(records, "area_km2")),
        "age": col("founded_year").cast("double"),
        "online": present(records, "website").isNotNull().cast("double"),
    }


def _fit_linear_regression(
    df: DataFrame, target: str, feature_cols: Sequence[str]
) -> Column:
    """Fit a linear model on rows with a non-null ``target`` and return the prediction column.

    Each feature interacts with the missing-value indicators of the others, so it can carry more
    weight when they are absent. Predictions are clipped to the training range, and are null if
    there is no training data.
    """
    train_df = df.filter(isnotnull(target))
    stats = train_df.agg(
        F.min(target).alias("lowest"),
        F.max(target).alias("highest"),
        avg(target).alias("average"),
        *[array(avg(name), stddev_pop(name)).alias(name) for name in feature_cols],
    ).first()
    z_scores = {}
    for name in feature_cols:
        mean, stddev = stats[name]
        if stddev:
            z_score = (col(name) - mean) / stddev
            z_scores[name] = when(F.abs(z_score) <= OUTLIER_DEVIATIONS, z_score)
    if stats.lowest == stats.highest or not z_scores:
        return lit(stats.average).cast("double")

    imputed = {name: coalesce(z_score, lit(0.0)) for name, z_score in z_scores.items()}
    missing_flags = {
        name: z_score.isNull().cast("double") for name, z_score in z_scores.items()
    }
    terms = [*imputed.values(), *missing_flags.values()]
    terms += [
        imputed[a] * missing_flags[b] for a in z_scores for b in z_scores if a != b
    ]
    term_cols = [f"term_{i}" for i in range(len(terms))]
    assembled_df = VectorAssembler(inputCols=term_cols, outputCol="features").transform(
        train_df.select(target, *terms).toDF("label", *term_cols)
    )
    model = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal").fit(assembled_df)
    term_weights = zip(terms, model.coefficients, strict=True)
    prediction = sum(
        (term * float(weight) for term, weight in term_weights), lit(model.intercept)
    )
    return least(greatest(prediction, lit(stats.lowest)), lit(stats.highest))


def impute_population(records: DataFrame) -> DataFrame:
    """Predict populations from a place's type, area, age and whether it has a website.

    Records with a population of zero or less are excluded from both training and prediction.
    """
    features = _size_features(records)
    valid_df = records.filter("population IS NULL OR population > 0")
    df = assign_train_test_split(valid_df, ln("population")).withColumns(features)
    df = checkpoint(
        df.select(*PLACE_KEY, "row_role", "label", "settlement_type", *features)
    )
    by_type = df.filter("settlement_type != ''").groupBy("settlement_type")
    type_means = save_measured(by_type.agg(avg("label").alias("typical")))
    df = skew_join(df, type_means, "settlement_type", "left")
    prediction = exp(_fit_linear_regression(df, "label", ["typical", *features]))
    return df.filter(f"NOT {_IS_TRAINING}").select(
        *PLACE_KEY, "row_role", prediction.alias("predicted_population")
    )


def _majority_vote(votes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``label`` with the most votes per key, breaking ties by smallest label."""
    label_counts = votes.groupBy(*keys, "label").agg(F.sum("count").alias("count"))
    return label_counts.groupBy(*keys).agg(
        expr("min(struct(-count, label)).label AS label")
    )


def _prior_votes(votes: DataFrame) -> DataFrame:
    """Distribute ``PRIOR_VOTES`` pseudo-counts per size bucket by global label frequency."""
    global_counts = votes.groupBy("step", "label").agg(F.sum("count").alias("count"))
    totals = global_counts.groupBy("step").agg(F.sum("count").alias("total"))
    with_totals = skew_join(global_counts, totals, "step")
    return with_totals.selectExpr(
        "step", "label", f"{PRIOR_VOTES} * count / total AS count"
    )


def classify_settlement_type(records: DataFrame) -> DataFrame:
    """Predict the settlement type by majority vote among places of similar size.

    Size is the log population, imputed from other fields where missing. Each country's votes are
    smoothed with a fixed-weight global prior. Size buckets with no votes fall back to the most
    frequent type overall.
    """
    features = _size_features(records)
    df = assign_train_test_split(
        records, present(records, "settlement_type")
    ).withColumns(features)
    df = checkpoint(
        df.selectExpr(
            *PLACE_KEY, "row_role", "label", "ln(population) AS size", *features
        )
    )
    training_sizes = df.withColumn("size", expr(f"IF({_IS_TRAINING}, size, NULL)"))
    size = coalesce(
        "size", _fit_linear_regression(training_sizes, "size", list(features)), lit(0.0)
    )
    bucketed_df = df.withColumn("step", floor(size / SIZE_BUCKET_WIDTH))
    # Each training row also votes in the two adjacent buckets to smooth counts on small datasets.
    votes = checkpoint(
        bucketed_df.filter(_IS_TRAINING)
        .groupBy("iso_code", "step", "label")
        .count()
        .selectExpr("* EXCEPT (step)", "explode(sequence(step - 1, step + 1)) AS step")
    )
    bucket_keys = ["iso_code", "step"]
    inference_df = bucketed_df.filter(f"NOT {_IS_TRAINING}").drop("label")
    priors = skew_join(
        inference_df.select(*bucket_keys).distinct(), _prior_votes(votes), "step"
    )
    majority_labels = save_measured(
        _majority_vote(votes.unionByName(priors), bucket_keys)
    )
    prediction = coalesce("label", lit(_majority_vote(votes, []).first().label))
    predicted_df = skew_join(inference_df, majority_labels, bucket_keys, "left")
    return predicted_df.select(
        *PLACE_KEY, "row_role", prediction.alias("predicted_type")
    )


def predict_region(records: DataFrame) -> DataFrame:
    """Predict each geolocated place's region from its nearest labeled neighbor in its country."""
    df = assign_train_test_split(
        filter_valid_coordinates(records), present(records, "admin_level_1")
    ).select(*PLACE_KEY, "latitude", "longitude", "row_role", "label")
    inference_df = df.filter(f"NOT {_IS_TRAINING}")
    nearest = find_nearest_sites(
        inference_df, df.filter(_IS_TRAINING).drop("row_role"), ["iso_code"]
    )
    return inference_df.join(nearest, list(PLACE_KEY), "left").selectExpr(
        *PLACE_KEY, "row_role", "site.label AS predicted_region"
    )
