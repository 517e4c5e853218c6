"""Forecast monthly page views from each page's view history."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagejury.scratch import pin, short_lived_scratch

# Approximate natural log of the largest count that fits in a 64-bit integer.
_MAX_LOG_VIEWS = 43.0


def forecast_views(monthly_views: DataFrame, hold_out: bool = True) -> DataFrame:
    """Return ``predicted_views`` in month ``ds`` for every page with views in an earlier month.

    With ``hold_out``, ``ds`` is the latest month, whose data is only used for ``actual_views``;
    otherwise it is the following month. A single linear regression on log views is fitted across
    all pages. Each earlier month is a training example whose features are the last, mean, min and
    max of the preceding months. With only one month of history there is no training data, so that
    month's views are used as the forecast.
    """
    monthly_views = pin(monthly_views)
    min_ds, max_ds = monthly_views.agg(F.min("ds"), F.max("ds")).first()
    horizon = 0 if hold_out else 1
    span = (
        12 * (max_ds.year - min_ds.year) + max_ds.month - min_ds.month + horizon
        if max_ds
        else 0
    )
    ds = F.add_months(F.lit(max_ds).cast("date"), horizon)

    views_with_age = monthly_views.withColumn(
        "age", F.months_between(ds, "ds").cast("int")
    )
    features = _with_running_stats(views_with_age, max(span, 1))
    log_forecast = _fit(features.filter("age > 0")) if span > 1 else F.col("history")[0]
    clamped = F.least(F.greatest(log_forecast, F.lit(0.0)), F.lit(_MAX_LOG_VIEWS))
    return features.filter("age = 0").select(
        "page_id",
        ds.alias("ds"),
        "previous_views",
        F.when(F.lit(hold_out), F.col("views")).alias("actual_views"),
        F.expm1(clamped).alias("predicted_views"),
    )


def _with_running_stats(views_with_age: DataFrame, span: int) -> DataFrame:
    """Return every month after a page's first, with running statistics over preceding months."""
    by_age = F.array(
        *(F.expr(f"sum(if(age = {age}, view_count, 0))") for age in range(span + 1))
    )
    pages = views_with_age.groupBy("page_id").agg(
        by_age.alias("by_age"), F.max("age").alias("oldest")
    )
    months = pages.select(
        "page_id", "oldest", F.posexplode("by_age").alias("age", "views")
    )
    page_window = Window.partitionBy("page_id").orderBy(F.desc("age"))
    history_window = page_window.rowsBetween(Window.unboundedPreceding, -1)
    history = (
        agg_fn("log_views").over(history_window)
        for agg_fn in (F.last, F.avg, F.min, F.max)
    )
    stats = {
        "history": F.array(*history),
        "previous_views": F.last("views").over(history_window),
    }
    with_log_views = months.withColumn("log_views", F.expr("log1p(greatest(views, 0))"))
    return with_log_views.withColumns(stats).filter("age < oldest")


def _fit(train_df: DataFrame) -> Column:
    """Fit a regression on the history features and return its prediction as a column expression."""
    examples = train_df.select(
        "log_views", array_to_vector(F.col("history")).alias("features")
    )
    regression = LinearRegression(labelCol="log_views", solver="normal", regParam=1e-3)
    with short_lived_scratch():
        model = regression.fit(pin(examples))
    weights = enumerate(model.coefficients.toArray().tolist())
    return sum(
        (weight * F.col("history")[i] for i, weight in weights), F.lit(model.intercept)
    )
