"""One-week-ahead forecasts per country, trained on all countries' earlier weeks and evaluated on later weeks.

Features use only weeks before the forecast week. They are log ratios, so a single model
applies to countries of any size.
"""

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.base import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.columns import alias_columns
from panelspark.functions.dates import DAYS_PER_WEEK, week_start
from panelspark.operators.series import TimeSeriesSpec
from panelspark.plans.facts import partition_daily_cases_by_code
from panelspark.sources.workspace import materialize

TEST_START_DATE = datetime.date(2021, 4, 5)

_WEEKLY_SERIES = TimeSeriesSpec("country_code", date="week_start")
_FRIDAY = 4
# A reporting backlog can inflate a weekly count many times over. Clip log ratios so such outliers cannot dominate.
_MAX_LOG_RATIO = 1.0
_RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class Forecast:
    """Test-set predictions, the fitted model (`None` if training data was insufficient) and evaluation metrics."""

    rows: DataFrame
    model: PipelineModel | None
    quality: DataFrame


def weekly_deaths(
    cases: DataFrame, test_from: datetime.date = TEST_START_DATE
) -> Forecast:
    """Forecast the deaths of each complete week that follows four complete weeks.

    The model predicts the log change from the previous week's deaths. Without a model, that count is carried forward.
    """
    features = {
        **{
            f"deaths_growth_{lag}": _clipped_log_ratio(
                f"deaths_{lag}", f"deaths_{lag + 1}"
            )
            for lag in (1, 2, 3)
        },
        **{
            f"cases_growth_{lag}": _clipped_log_ratio(
                f"cases_{lag}", f"cases_{lag + 1}"
            )
            for lag in (1, 2, 3)
        },
        "late_deaths_growth": _clipped_log_ratio("late_deaths_1", "late_deaths_2"),
    }
    # Changes in small counts are mostly noise. Interacting each feature with the relative noise level
    # lets the model follow trends in large countries and smooth over them in small ones.
    noise_scale = 1 / F.sqrt(1.0 + F.col("deaths_1") / 2 + F.col("deaths_2") / 2)
    features |= {
        f"{name}_by_chance": feature * noise_scale for name, feature in features.items()
    }
    examples = materialize(
        _build_weekly_lag_features(cases, ["cases", "deaths"], 4).select(
            "country_code",
            "week_start",
            *alias_columns(
                actual_deaths="deaths",
                previous_deaths="deaths_1",
                label=_clipped_log_ratio("deaths", "deaths_1"),
            ),
            *alias_columns(**features),
        )
    )
    train_df, test_df = _train_test_split(examples, test_from)
    model = (
        None
        if train_df.isEmpty()
        else _fit_pipeline(
            LinearRegression(solver="normal", regParam=_RIDGE_PENALTY),
            features,
            train_df,
        )
    )
    if model is None:
        scored = test_df.withColumn(
            "predicted_deaths", F.col("previous_deaths").cast("double")
        )
    else:
        predicted_deaths = F.greatest(
            F.expm1(F.log1p("previous_deaths") + F.col("prediction")), F.lit(0.0)
        )
        scored = model.transform(test_df).withColumn(
            "predicted_deaths", predicted_deaths
        )

    predictions = scored.select(
        "country_code",
        "week_start",
        "actual_deaths",
        "previous_deaths",
        "predicted_deaths",
    )
    metrics = {
        name: F.avg(F.abs(F.log1p(forecast_col) - F.log1p("actual_deaths")))
        for name, forecast_col in {
            "mean_log_error": "predicted_deaths",
            "last_week_log_error": "previous_deaths",
        }.items()
    }
    return Forecast(
        predictions,
        model,
        predictions.agg(*alias_columns(test_weeks=F.count("*"), **metrics)),
    )


def case_surges(
    cases: DataFrame, test_from: datetime.date = TEST_START_DATE, min_cases: int = 100
) -> Forecast:
    """Estimate the probability that cases rise by at least 20%, for each complete week after three complete weeks.

    Weeks that follow one with fewer than `min_cases` are excluded. Unless the training set contains both classes,
    no model is fitted and every probability is 0.5.
    """
    features = {
        **{
            f"growth_{lag}": _clipped_log_ratio(f"cases_{lag}", f"cases_{lag + 1}")
            for lag in (1, 2)
        },
        **{
            f"late_growth_{lag}": _clipped_log_ratio(
                f"late_cases_{lag}", f"late_cases_{lag + 1}"
            )
            for lag in (1, 2)
        },
    }
    is_surge = (
        F.col("cases").cast("decimal(20)") * 5
        >= F.col("cases_1").cast("decimal(20)") * 6
    )
    examples = materialize(
        _build_weekly_lag_features(cases, ["cases"], 3)
        .filter(F.col("cases_1") >= min_cases)
        .select(
            "country_code",
            "week_start",
            *alias_columns(surged=is_surge, label=is_surge.cast("double"), **features),
        )
    )
    train_df, test_df = _train_test_split(examples, test_from)
    model = (
        _fit_pipeline(
            LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4), features, train_df
        )
        if _has_both_classes(train_df)
        else None
    )
    if model is None:
        scored = test_df.withColumn("probability", F.lit(0.5))
    else:
        scored = model.transform(test_df).withColumn(
            "probability", vector_to_array(F.col("probability"))[1]
        )

    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(scored)
        if _has_both_classes(scored)
        else None
    )
    metrics = scored.agg(
        *alias_columns(
            test_weeks=F.count("*"),
            surges=F.count_if("surged"),
            area_under_roc=F.lit(auc).cast("double"),
        ),
        F.avg((F.col("probability") - F.col("label")) ** 2).alias("brier_score"),
    )
    return Forecast(
        scored.select("country_code", "week_start", "surged", "probability"),
        model,
        metrics,
    )


def _build_weekly_lag_features(
    cases: DataFrame, measures: Sequence[str], num_lags: int
) -> DataFrame:
    """Return complete weeks preceded by `num_lags` complete weeks. A complete week has all measures for every day.

    `<measure>_<n>` is the weekly sum lagged by n weeks, and `late_<measure>_<n>` is that week's Friday-to-Sunday sum.
    """
    is_late_week = F.weekday("date_reported") >= _FRIDAY
    sums = {measure: F.sum(f"new_{measure}") for measure in measures}
    sums |= {
        f"late_{measure}": F.sum(F.when(is_late_week, F.col(f"new_{measure}")))
        for measure in measures
    }
    complete_weeks = (
        partition_daily_cases_by_code(cases)
        .dropna(subset=[f"new_{measure}" for measure in measures])
        .groupBy("country_code", week_start("date_reported").alias("week_start"))
        .agg(*alias_columns(days=F.count("*"), **sums))
        .filter(F.col("days") == DAYS_PER_WEEK)
    )
    lags = range(1, num_lags + 1)
    lag_cols = {
        f"{name}_{lag}": F.lag(name, lag).over(_WEEKLY_SERIES.in_order)
        for name in sums
        for lag in lags
    }
    is_consecutive = (
        F.datediff(
            "week_start", F.lag("week_start", num_lags).over(_WEEKLY_SERIES.in_order)
        )
        == num_lags * DAYS_PER_WEEK
    )
    return complete_weeks.withColumns({**lag_cols, "unbroken": is_consecutive}).filter(
        "unbroken"
    )


def _clipped_log_ratio(current_col: str, previous_col: str) -> Column:
    return F.least(
        F.greatest(
            F.log1p(current_col) - F.log1p(previous_col), F.lit(-_MAX_LOG_RATIO)
        ),
        F.lit(_MAX_LOG_RATIO),
    )


def _train_test_split(
    examples: DataFrame, test_from: datetime.date
) -> tuple[DataFrame, DataFrame]:
    is_test = F.col("week_start") >= F.lit(test_from)
    return examples.filter(~is_test), examples.filter(is_test)


def _has_both_classes(examples: DataFrame) -> bool:
    return bool(examples.agg(F.min("label") < F.max("label")).first()[0])


def _fit_pipeline(
    estimator: Estimator, features: Mapping[str, Column], train_df: DataFrame
) -> PipelineModel:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            estimator,
        ]
    ).fit(train_df)
