"""Daily time series operators: date filling, rolling sums, growth and interpolation.

Each window partition holds one series. After `TimeSeriesSpec.gather`, a series has at most one row per day, so its
size is bounded by its date range regardless of table size or skew. All operators partition by the series keys, so
chained operators share a single shuffle whose partition count scales with the row count.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelspark.functions.aggregates import total
from panelspark.functions.columns import ColumnOrName, alias_columns
from panelspark.functions.dates import DAYS_PER_WEEK, days_from_to
from panelspark.functions.numbers import pct_growth
from panelspark.operators.sizing import repartition_by_keys, aggregate_groups
from panelspark.operators.skew import build_hot_key_filter

REPORTED_COLUMN = "reported"

# Over 25 years of daily rows. A series that exceeds this is assumed to be heavily duplicated.
MAX_SERIES_ROWS = 10_000


class TimeSeriesSpec:
    """Defines the daily time series in a table: `keys` identify a series and `date` orders its rows."""

    def __init__(self, *keys: str, date: str) -> None:
        self.keys = keys
        self.date = date

    @property
    def is_identified(self) -> Column:
        """Whether all of a row's series keys are non-null."""
        return reduce(and_, (F.col(key).isNotNull() for key in self.keys))

    def drop_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate by series and date. Hot keys are deduplicated before the shuffle to avoid overloading a task."""
        dedup_keys = [*self.keys, self.date]
        return aggregate_groups(
            df, dedup_keys, lambda subset: subset.dropDuplicates(dedup_keys)
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Deduplicate like `drop_copies`, but share the shuffle by series that downstream windows need."""
        num_rows, max_series_size = (
            df.groupBy(*self.keys).count().agg(total("count"), F.max("count")).first()
        )
        return self.gather_counted(df, num_rows, max_series_size or 0)

    def gather_counted(
        self, df: DataFrame, num_rows: int, max_series_size: int
    ) -> DataFrame:
        """Like `gather`, but with partitions sized for `num_rows` and the largest series' row count precomputed."""
        bounded = self.without_floods(df) if max_series_size > MAX_SERIES_ROWS else df
        return self.first_of_each_day(repartition_by_keys(bounded, self.keys, num_rows))

    def gather_identified(self, df: DataFrame) -> DataFrame:
        """Drop rows with a null series key, then apply `gather`."""
        return self.gather(df.filter(self.is_identified))

    def gather_to_fill(
        self, df: DataFrame, start: Column | None = None, end: Column | None = None
    ) -> DataFrame:
        """Like `gather_identified`, but size partitions for the `fill_missing_dates` output, even for sparse input."""
        valid_df = df.filter(self.is_identified)
        num_days = (
            F.datediff(
                F.max(self.date) if end is None else end,
                F.min(self.date) if start is None else start,
            )
            + 1
        )
        sizes = valid_df.groupBy(*self.keys).agg(
            *alias_columns(_rows=F.count("*"), _days=num_days)
        )
        num_rows, max_series_size = sizes.agg(
            total(F.greatest("_rows", "_days")), F.max("_rows")
        ).first()
        return self.gather_counted(valid_df, num_rows, max_series_size or 0)

    def without_floods(
        self, df: DataFrame, max_rows: int = MAX_SERIES_ROWS
    ) -> DataFrame:
        """Deduplicate only the series with more than `max_rows` rows, so the table is safe to shuffle by series."""
        is_hot = build_hot_key_filter(df, self.keys, max_rows)
        return (
            df
            if is_hot is None
            else df.filter(~is_hot).unionByName(self.drop_copies(df.filter(is_hot)))
        )

    def first_of_each_day(self, df: DataFrame, *order_by: Column) -> DataFrame:
        """Keep the first row per series and date according to `order_by`. Assumes no series is oversized."""
        prev_date = F.lag(self.date).over(self.whole.orderBy(self.date, *order_by))
        flagged = df.withColumn("_repeats_day", prev_date.eqNullSafe(F.col(self.date)))
        return flagged.filter(~F.col("_repeats_day")).drop("_repeats_day")

    @property
    def whole(self) -> WindowSpec:
        """Window over all rows of the series."""
        return Window.partitionBy(*self.keys)

    @property
    def in_order(self) -> WindowSpec:
        """Window over the series in date order, for `lag`, `lead` and `row_number`."""
        return self.whole.orderBy(self.date)

    @property
    def so_far(self) -> WindowSpec:
        """Window over the current row and all preceding rows."""
        return self.in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def earlier(self) -> WindowSpec:
        """Window over all preceding rows, excluding the current row."""
        return self.in_order.rowsBetween(Window.unboundedPreceding, -1)

    def last_rows(self, num_rows: int) -> WindowSpec:
        """Return a window over the current row and the `num_rows - 1` preceding rows, regardless of date gaps."""
        return self.in_order.rowsBetween(1 - num_rows, Window.currentRow)

    def days(self, start_offset: int | None, end_offset: int) -> WindowSpec:
        """Return a range window between two calendar-day offsets from the current row; a `None` start is unbounded."""
        window = self.whole.orderBy(F.unix_date(self.date))
        return window.rangeBetween(
            Window.unboundedPreceding if start_offset is None else start_offset,
            end_offset,
        )

    def days_before(self, value: ColumnOrName, days: int) -> Column:
        """Return the value exactly `days` calendar days earlier, or null if that date has no row."""
        return F.max(value).over(self.days(-days, -days))

    def carried_forward(self, value: ColumnOrName) -> Column:
        """Forward-fill with the last non-null value up to and including the current row."""
        return F.last(value, ignorenulls=True).over(self.so_far)


def rolling_sum(
    value: ColumnOrName, window: WindowSpec, periods: int = DAYS_PER_WEEK
) -> Column:
    """Return the sum over a window of length `periods`, or null if more than one value is missing."""
    return F.when(F.count(value).over(window) >= periods - 1, F.sum(value).over(window))


def rolling_mean(
    value: ColumnOrName, window: WindowSpec, periods: int = DAYS_PER_WEEK
) -> Column:
    """Return the mean of the non-null values in a window, or null where `rolling_sum` is null."""
    return F.try_divide(
        rolling_sum(value, window, periods), F.count(value).over(window)
    )


def with_period_growth(
    df: DataFrame,
    series: TimeSeriesSpec,
    daily_cols: Mapping[str, str],
    periods: int = DAYS_PER_WEEK,
    prefix: str = "weekly",
) -> DataFrame:
    """Add each measure's rolling sum over `periods` rows and that sum's period-over-period growth.

    `daily_cols` maps each measure to its daily count column. The new columns are `<prefix>_<measure>` and
    `<prefix>_pct_growth_<measure>`. Periods count rows; apply `fill_missing_dates` first to make them calendar days.
    """
    window = series.last_rows(periods)
    sums, growth = {}, {}
    for measure, column in daily_cols.items():
        sum_col = f"{prefix}_{measure}"
        sums[sum_col] = rolling_sum(column, window, periods)
        growth[f"{prefix}_pct_growth_{measure}"] = pct_growth(
            sum_col, F.lag(sum_col, periods).over(series.in_order)
        )
    return df.withColumns(sums).withColumns(growth)


def fill_missing_dates(
    df: DataFrame,
    series: TimeSeriesSpec,
    start: Column | None = None,
    end: Column | None = None,
) -> DataFrame:
    """Return one row per series and date from `start` to `end`, defaulting to each series' first and last date.

    Added rows have null values and `reported` set to false. Rows outside the range are dropped, but their series is
    still filled. Each row is exploded into the dates up to the next row, which avoids joining a date spine.
    """
    row_date = F.col(series.date)
    day_before_next = F.date_sub(F.lead(row_date).over(series.in_order), 1)
    is_first = F.lag(row_date).over(series.in_order).isNull()
    spans = df.withColumns(
        {
            "_from": (
                row_date
                if start is None
                else F.when(is_first, start).otherwise(F.greatest(row_date, start))
            ),
            "_to": (
                F.coalesce(day_before_next, row_date)
                if end is None
                else F.least(day_before_next, end)
            ),
        }
    )
    is_reported = F.col("_day") == row_date
    values = {
        name: F.when(is_reported, F.col(name))
        for name in df.columns
        if name not in (*series.keys, series.date)
    }
    exploded = spans.withColumn("_day", F.explode(days_from_to("_from", "_to")))
    return exploded.select(
        *series.keys,
        F.col("_day").alias(series.date),
        is_reported.alias(REPORTED_COLUMN),
        *alias_columns(**values),
    )


def interpolate(
    df: DataFrame, series: TimeSeriesSpec, measures: Sequence[str]
) -> DataFrame:
    """Cast each measure to double and fill its nulls by linear interpolation over row positions.

    Trailing nulls are forward-filled, and leading nulls are left unchanged.
    """

    def next_non_null(name: str) -> Column:
        # An unbounded-following frame would be rescanned for every row; `lead` needs only one pass.
        return F.expr(f"lead(`{name}`) IGNORE NULLS").over(series.in_order)

    def interpolate_measure(measure: str) -> Column:
        prev_value = series.carried_forward(measure)
        prev_position = series.carried_forward(f"_at_{measure}")
        slope = F.try_divide(
            next_non_null(measure) - prev_value,
            next_non_null(f"_at_{measure}") - prev_position,
        )
        return F.coalesce(
            measure, prev_value + slope * (F.col("_row") - prev_position), prev_value
        )

    non_null_positions = {
        f"_at_{measure}": F.when(F.col(measure).isNotNull(), F.col("_row"))
        for measure in measures
    }
    return (
        df.withColumns({measure: F.col(measure).cast("double") for measure in measures})
        .withColumn("_row", F.row_number().over(series.in_order))
        .withColumns(non_null_positions)
        .withColumns({measure: interpolate_measure(measure) for measure in measures})
        .select(*df.columns)
    )


def with_run_number(
    df: DataFrame, series: TimeSeriesSpec, is_run_start: Column, output_col: str = "run"
) -> DataFrame:
    """Number the runs of consecutive rows in each series. A new run begins wherever `is_run_start` is true."""
    flagged = df.withColumn("_starts_run", is_run_start)
    return flagged.withColumn(
        output_col, F.count_if("_starts_run").over(series.so_far)
    ).drop("_starts_run")


def asof_join(df: DataFrame, reports: DataFrame, series: TimeSeriesSpec) -> DataFrame:
    """Add to each row of `df` the latest non-null value of each `reports` column on or before the row's date.

    Both inputs must have the series keys and date. They are unioned and forward-filled, which avoids a range join.
    """
    value_cols = [
        name for name in reports.columns if name not in (*series.keys, series.date)
    ]
    combined = df.withColumn("_asks", F.lit(True)).unionByName(
        reports, allowMissingColumns=True
    )
    reports_first = series.whole.orderBy(series.date, F.asc_nulls_first("_asks"))
    running_window = reports_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = combined.withColumns(
        {
            name: F.last(name, ignorenulls=True).over(running_window)
            for name in value_cols
        }
    )
    return filled.filter("_asks").drop("_asks")


def pack_daily_values(
    df: DataFrame, series: TimeSeriesSpec, value_cols: Sequence[str]
) -> DataFrame:
    """Pack each deduplicated series into one row: `first_day` and a `days` array of `value_cols` per calendar day."""
    filled = fill_missing_dates(
        df.select(*series.keys, series.date, *value_cols), series
    )
    daily_values = F.sort_array(
        F.collect_list(F.struct(series.date, F.struct(*value_cols).alias("values")))
    )["values"]
    return filled.groupBy(*series.keys).agg(
        *alias_columns(first_day=F.min(series.date), days=daily_values)
    )


def join_packed_values(
    df: DataFrame, packed: DataFrame, series: TimeSeriesSpec
) -> DataFrame:
    """Add the values from `pack_daily_values` for each row's date. The join only requires partitioning by series."""
    joined = df.join(packed.hint("merge"), list(series.keys), "left")
    return joined.withColumn(
        "_day", F.get("days", F.datediff(series.date, "first_day"))
    ).select(*df.columns, "_day.*")
