"""Data quality checks to run on the transaction table before the feature job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.functions.values import is_valid_amount
from tallystream.plans.features import AMOUNT, CATEGORY, TIME, USER
from tallystream.schemas import CATEGORIES, TRANSACTIONS_SCHEMA


def rule_violations() -> dict[str, Column]:
    """Map each rule name to a predicate that is true for rows that violate it. Predicates are never null."""
    return {
        "missing_user": F.col(USER).isNull(),
        "missing_amount": F.col(AMOUNT).isNull(),
        "missing_time": F.col(TIME).isNull(),
        "bad_amount": F.col(AMOUNT).isNotNull() & ~is_valid_amount(F.col(AMOUNT)),
        "unknown_category": F.col(CATEGORY).isNull()
        | ~F.col(CATEGORY).isin(*CATEGORIES),
    }


def violates_any_rule() -> Column:
    """Return a predicate for rows that violate at least one rule and should be quarantined."""
    return F.greatest(*rule_violations().values())


def broken_rules() -> Column:
    """Return an array column with the names of the rules that a row violates."""
    return F.array_compact(
        F.array(
            *(
                F.when(is_violated, name)
                for name, is_violated in rule_violations().items()
            )
        )
    )


def build_rule_report(transactions: DataFrame) -> DataFrame:
    """Return one row per rule with its failed row count, plus ``quarantined`` and ``repeated_row`` (duplicates)."""
    count = F.col("count")
    failures = {
        name: F.when(is_violated, count)
        for name, is_violated in rule_violations().items()
    }
    failures |= {
        "quarantined": F.when(violates_any_rule(), count),
        "repeated_row": count - 1,
    }
    totals = (
        transactions.groupBy(*TRANSACTIONS_SCHEMA.names)
        .count()
        .agg(
            *(
                F.zeroifnull(F.sum(expr)).alias(name)
                for name, expr in {**failures, "total_rows": count}.items()
            )
        )
    )
    report = totals.unpivot("total_rows", list(failures), "rule_name", "failed_rows")
    return report.select("rule_name", "failed_rows", "total_rows")


def audit_timestamp_ties(transactions: DataFrame) -> DataFrame:
    """Summarize timestamp ties per user. Tied rows share a running mean and have no deterministic order.

    A tie is ambiguous if its rows differ; the order of exact duplicates does not affect the output.
    """

    def has_multiple_values(column: str) -> Column:
        is_partly_null = F.count(column).between(1, F.count("*") - 1)
        return is_partly_null | ~F.min(column).eqNullSafe(F.max(column))

    ties = (
        transactions.groupBy(USER, TIME)
        .agg(
            F.count("*").alias("size"),
            (has_multiple_values(AMOUNT) | has_multiple_values(CATEGORY)).alias(
                "ambiguous"
            ),
        )
        .filter("size > 1")
    )
    return ties.groupBy(USER).agg(
        F.count("*").alias("tie_count"),
        F.sum("size").alias("tied_rows"),
        F.max("size").alias("largest_tie"),
        F.count_if("ambiguous").alias("ambiguous_ties"),
    )


def build_skew_profile(transactions: DataFrame) -> DataFrame:
    """Bucket users by row count in powers of two, and report each bucket's share of rows and largest user."""
    row_count = F.col("count")
    bucket = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.length(F.bin(row_count)) - 1
    )
    largest_user = F.min(F.struct(-row_count, F.col(USER).isNull(), USER))
    return (
        transactions.groupBy(USER)
        .count()
        .groupBy(bucket.alias("band_start"))
        .agg(
            F.count("*").alias("user_count"),
            F.sum(row_count).alias("row_count"),
            F.max(row_count).alias("largest_size"),
            largest_user[USER].alias("largest_user_id"),
        )
        .withColumn(
            "row_share", F.col("row_count") / transactions.agg(F.count("*")).scalar()
        )
        .select(
            "band_start",
            "user_count",
            "row_count",
            "row_share",
            "largest_size",
            "largest_user_id",
        )
    )
