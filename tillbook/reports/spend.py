"""Reports on store spend over time.

Items are aggregated by store and day or month before any window function runs, so a window
partition holds at most one row per calendar day, regardless of the store's item count.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    flatten,
    inline,
    lead,
    lit,
    month,
    posexplode,
    sequence,
    stddev_samp,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
    year,
)

from tillbook.functions.dates import truncate_to_month, previous_month_value
from tillbook.functions.money import to_money, sum_money, to_wide_cents
from tillbook.operators.outcome import (
    OUTCOME_KEY,
    OUTCOME_SUM_COLUMNS,
    filter_counted_items,
    sum_by_type,
)
from tillbook.operators.quantiles import compute_exact_quantiles
from tillbook.operators.skew import join_per_key
from tillbook.schemas import BILLS_ITEMS
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table


def build_period_statement(items: DataFrame) -> DataFrame:
    """Roll up spend by type and bill counts per store and month, store and year, store and overall.

    Spend is rolled up from monthly store totals. Bills are shuffled once, without the spend
    columns, and each is counted once in every period in which it has items.
    """
    rollup_keys = ["store_id", "year", "month"]
    dated_items = filter_counted_items(items).withColumns(
        {"year": year("date"), "month": month("date")}
    )
    sum_exprs = [F.sum(name).alias(name) for name in OUTCOME_SUM_COLUMNS]
    spend = sum_by_type(dated_items, rollup_keys).rollup(*rollup_keys).agg(*sum_exprs)

    def expand_rollup_levels(month_key: Column) -> Column:
        def truncate_key(depth: int) -> Column:
            padded_values = [month_key[name] for name in rollup_keys[:depth]] + [
                lit(None)
            ] * len(rollup_keys)
            return struct(
                *[value.alias(name) for value, name in zip(padded_values, rollup_keys)]
            )

        return array(*map(truncate_key, range(len(rollup_keys) + 1)))

    bill_months = collect_set(struct(*rollup_keys))
    bill_periods = array_distinct(flatten(transform(bill_months, expand_rollup_levels)))
    bills = (
        dated_items.groupBy("bill_id")
        .agg(bill_periods.alias("periods"))
        .select(inline("periods"))
    )
    statement = (
        spend.unionByName(bills.groupBy(*rollup_keys).count(), allowMissingColumns=True)
        .groupBy(*rollup_keys)
        .agg(
            *[sum_money(name).alias(name) for name in OUTCOME_SUM_COLUMNS],
            F.sum("count").alias("bills"),
        )
    )
    level = (
        when(col("month").isNotNull(), "month")
        .when(col("year").isNotNull(), "year")
        .when(col("store_id").isNotNull(), "store")
        .otherwise("all")
    )
    return statement.filter("bills > 0").select(level.alias("level"), "*")


def compute_rolling_spend(
    items: DataFrame,
    start_date: date = date(2020, 1, 1),
    end_date: date = date(2021, 12, 31),
) -> DataFrame:
    """Compute daily spend and rolling sums per store within a date range.

    Missing days between a store's first and last spending day in the range are filled with zero.
    """
    day = col("date")
    store_window = Window.partitionBy("store_id").orderBy("date")
    daily_spend = (
        filter_counted_items(items)
        .filter(day.between(start_date, end_date))
        .groupBy(*OUTCOME_KEY)
        .agg(F.sum("total").alias("spend"))
        .withColumn(
            "quiet_until", coalesce(date_sub(lead(day).over(store_window), 1), day)
        )
    )
    gap_filled = daily_spend.select(
        "store_id",
        "spend",
        posexplode(sequence(day, "quiet_until")).alias("days_on", "date"),
    ).withColumn("spend", when(col("days_on") == 0, col("spend")).otherwise(0.0))
    store_month_window = Window.partitionBy("store_id", truncate_to_month(day)).orderBy(
        "date"
    )

    def sum_spend_over(window: WindowSpec) -> Column:
        return to_money(F.sum("spend").over(window))

    return gap_filled.select(
        *OUTCOME_KEY,
        to_money("spend").alias("total"),
        sum_spend_over(store_window.rowsBetween(-6, 0)).alias("total_7d"),
        sum_spend_over(store_window.rowsBetween(-29, 0)).alias("total_30d"),
        sum_spend_over(store_month_window).alias("month_to_date"),
    )


def compute_expense_mix(items: DataFrame) -> DataFrame:
    """Compute monthly spend per store and type, its share and the median share across stores."""
    monthly_spend = (
        filter_counted_items(items)
        .groupBy("store_id", truncate_to_month("date").alias("month"), "type")
        .agg(sum_money("total").alias("spend"))
    )
    month_total_cents = F.sum(to_wide_cents("spend")).over(
        Window.partitionBy("store_id", "month")
    )
    month_total = month_total_cents.cast("double") / 100
    # Repartition by store so that both windows share a single shuffle.
    shares = materialize(
        monthly_spend.repartition("store_id").withColumns(
            {
                "previous_spend": previous_month_value("spend", ["store_id", "type"]),
                "share": when(month_total > 0, col("spend") / month_total),
            }
        )
    )
    peer_medians = compute_exact_quantiles(
        shares, ["month", "type"], "share", {"peer_share": 0.5}
    )
    joined = join_per_key(shares, peer_medians, ["month", "type"], "left")
    return joined.select(*shares.columns, "peer_share")


def detect_spend_spikes(
    items: DataFrame,
    lookback_days: int = 90,
    min_history_days: int = 8,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Find days whose z-score against the store's recent spending days exceeds ``z_threshold``."""
    daily_spend = (
        filter_counted_items(items)
        .groupBy(*OUTCOME_KEY)
        .agg(sum_money("total").alias("total"))
    )
    lookback_window = (
        Window.partitionBy("store_id")
        .orderBy(unix_date("date"))
        .rangeBetween(-lookback_days, -1)
    )
    # The z-score is null when all lookback totals are equal (zero standard deviation).
    z_score = try_divide(col("total") - col("history_mean"), col("history_sd"))
    return (
        daily_spend.withColumns(
            {
                "history_days": count("*").over(lookback_window).cast("int"),
                "history_mean": avg("total").over(lookback_window),
                "history_sd": stddev_samp("total").over(lookback_window),
            }
        )
        .withColumn("score", z_score)
        .filter(
            (col("history_days") >= min_history_days) & (col("score") > z_threshold)
        )
    )


def outcome_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report expenses per store by month, by year and overall, with a grand total."""
    return build_period_statement(read_table(spark, data_dir, BILLS_ITEMS))


def outcome_calendar_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled daily spend per store with 7-day, 30-day and month-to-date sums."""
    return compute_rolling_spend(read_table(spark, data_dir, BILLS_ITEMS))


def expense_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's monthly expense mix, compared with the previous month and its peers."""
    return compute_expense_mix(read_table(spark, data_dir, BILLS_ITEMS))


def daily_spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days on which a store's spend was far above its recent average."""
    return detect_spend_spikes(read_table(spark, data_dir, BILLS_ITEMS))
