"""Transaction counts and volumes by category, period and user.

Category codes are compared exactly, and null is treated as its own category. Every summary is a two-phase
aggregation, so a skewed category or user is partially aggregated within each task before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.plans.features import AMOUNT, CATEGORY, TIME, USER
from tallystream.schemas import CATEGORIES

_SKETCH_LG_NOM_ENTRIES = 13


def totals() -> list[Column]:
    """Return the aggregates ``total_transactions`` (rows with a user) and ``total_volume`` (sum of all amounts)."""
    return [
        F.count(USER).alias("total_transactions"),
        F.sum(AMOUNT).alias("total_volume"),
    ]


def merged_totals() -> list[Column]:
    """Return the aggregates that sum pre-aggregated ``totals``."""
    return [F.sum(name).alias(name) for name in ("total_transactions", "total_volume")]


def event_date() -> Column:
    """Return the transaction timestamp cast to a date."""
    return F.col(TIME).cast("date").alias("event_date")


def category_summary(transactions: DataFrame) -> DataFrame:
    """Compute ``totals`` per category, sorted by code with nulls first."""
    return transactions.groupBy(CATEGORY).agg(*totals()).orderBy(CATEGORY)


def category_mix(transactions: DataFrame) -> DataFrame:
    """Pivot to one row per user, with a count and volume for each valid category and for all other codes combined."""
    code = F.col(CATEGORY)
    conditions = {category.lower(): code == category for category in CATEGORIES}
    conditions["other"] = code.isNull() | ~code.isin(*CATEGORIES)
    return (
        transactions.filter(F.col(USER).isNotNull())
        .groupBy(USER)
        .agg(
            *(
                F.count_if(cond).alias(f"count_{name}")
                for name, cond in conditions.items()
            ),
            *(
                F.sum(F.when(cond, F.col(AMOUNT))).alias(f"volume_{name}")
                for name, cond in conditions.items()
            ),
        )
    )


def period_rollup(transactions: DataFrame) -> DataFrame:
    """Roll up ``totals`` and exact active user counts by day, month and all time, per category and overall."""
    month = F.date_sub("event_date", F.dayofmonth("event_date") - 1)
    dated_df = transactions.filter(F.col(TIME).isNotNull()).select(
        USER, AMOUNT, CATEGORY, event_date()
    )
    daily_totals = (
        dated_df.groupBy("event_date", CATEGORY)
        .agg(*totals())
        .withColumn("month", month)
    )
    grouping_sets = [
        [*period, *category]
        for period in (["event_date"], ["month"], [])
        for category in ([CATEGORY], [])
    ]
    grain = (
        F.when(F.grouping("event_date") == 0, "day")
        .when(F.grouping("month") == 0, "month")
        .otherwise("all")
    )
    return (
        daily_totals.groupingSets(grouping_sets, "event_date", "month", CATEGORY)
        .agg(
            grain.alias("grain"),
            (F.grouping(CATEGORY) == 1).alias("all_categories"),
            *merged_totals(),
        )
        .withColumn("period_start", F.coalesce("event_date", "month"))
        .unionByName(
            _count_active_users(dated_df.withColumn("month", month)),
            allowMissingColumns=True,
        )
        .groupBy("grain", "period_start", "all_categories", CATEGORY)
        .agg(
            F.sum("total_transactions").alias("total_transactions"),
            F.zeroifnull(F.sum("active_users")).alias("active_users"),
            F.sum("total_volume").alias("total_volume"),
        )
    )


def _count_active_users(dated_df: DataFrame) -> DataFrame:
    """Count distinct users per ``period_rollup`` group, omitting groups with no users.

    A user's active days in a month are encoded as a bitmask, so no task holds an entry per user and day.
    """
    user_months = (
        dated_df.filter(F.col(USER).isNotNull())
        .groupBy(USER, "month", CATEGORY)
        .agg(F.expr("bit_or(shiftleft(1, dayofmonth(event_date) - 1)) AS days"))
    )
    grouping_sets = [
        [USER, *period, *category]
        for period in (["month"], [])
        for category in ([CATEGORY], [])
    ]
    users_by_day = F.array(*(F.sum(F.getbit("days", F.lit(day))) for day in range(31)))
    user_counts = (
        user_months.groupingSets(grouping_sets, USER, "month", CATEGORY)
        .agg(
            (F.grouping(CATEGORY) == 1).alias("all_categories"),
            F.bit_or("days").alias("days"),
        )
        .groupBy("month", "all_categories", CATEGORY)
        .agg(F.array_prepend(users_by_day, F.count("*")).alias("users"))
    )
    # Day 0 holds the monthly count, or the all-time count when month is null.
    day = F.col("day")
    return (
        user_counts.select("*", F.posexplode("users").alias("day", "active_users"))
        .filter("active_users > 0 AND (month IS NOT NULL OR day = 0)")
        .select(
            F.when(day > 0, "day")
            .when(F.col("month").isNotNull(), "month")
            .otherwise("all")
            .alias("grain"),
            F.date_add("month", F.greatest(day - 1, F.lit(0))).alias("period_start"),
            "all_categories",
            CATEGORY,
            "active_users",
        )
    )


def estimate_active_users(transactions: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct users per date and category, for that date and for the ``window_days`` ending on it.

    Each date gets one theta sketch, which is exact up to 8,192 users and has a standard error of about 1%
    above that. The trailing window is the union of its daily sketches. Both estimates depend only on the
    set of users, not on duplicates or row order.
    """
    daily_sketches = (
        transactions.filter(F.col(USER).isNotNull() & F.col(TIME).isNotNull())
        .groupBy(event_date(), CATEGORY)
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg(USER, _SKETCH_LG_NOM_ENTRIES).alias("users"),
        )
    )
    is_same_day = F.col("days_later") == 0

    def estimate_distinct_users(sketch: Column) -> Column:
        return F.theta_sketch_estimate(
            F.theta_union_agg(sketch, _SKETCH_LG_NOM_ENTRIES)
        )

    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("event_date", "days_later").alias("event_date"), CATEGORY)
        .agg(
            F.sum(F.when(is_same_day, F.col("rows"))).alias("total_transactions"),
            estimate_distinct_users(F.when(is_same_day, F.col("users"))).alias(
                "daily_users"
            ),
            estimate_distinct_users(F.col("users")).alias("weekly_users"),
        )
        .filter(F.col("total_transactions").isNotNull())
    )


def find_heavy_hitters(transactions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find users with at least ``min_share`` of the non-null-user rows, without keeping a counter per user.

    A frequent-items sketch returns at most 2 / ``min_share`` candidates, with no false negatives. A second
    pass counts only those candidates, so ``estimated_rows`` is exact despite its name.
    """
    users = transactions.select(USER).filter(F.col(USER).isNotNull())
    candidates = users.freqItems([USER], min_share / 2).select(
        F.explode(f"{USER}_freqItems").alias(USER)
    )
    return (
        users.join(F.broadcast(candidates), USER, "semi")
        .groupBy(USER)
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", users.agg(F.count("*")).scalar())
        .filter(F.col("estimated_rows") / F.col("total_rows") >= min_share)
    )
