"""Data quality audits for the source feeds and the mart tables built from them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.feeds import LANDED_AT, ORDER_EVENTS, Feed
from ordermart.functions.keys import date_key
from ordermart.functions.times import hours_between, month_start
from ordermart.operators import quality
from ordermart.operators.changes import END_AT
from ordermart.operators.joins import lookup
from ordermart.operators.quality import Rule
from ordermart.operators.sets import union_all
from ordermart.operators.timeline import Timeline

LATE_AFTER_HOURS = 24


def build_rule_report(dataset: str, df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the rows that pass and fail each rule. Rules are evaluated independently against all rows."""
    passed = (F.col("checked_rows") - F.col("failed_rows")).alias("passed_rows")
    counts = quality.count_violations(df, rules)
    return counts.select(
        F.lit(dataset).alias("dataset"), "rule_name", "severity", passed, "failed_rows"
    )


def _summarize_violations(
    df: DataFrame, id_column: str, checks: dict[str, Column]
) -> DataFrame:
    """Return one row per check with its violation count and smallest violating id, computed in a single pass."""
    check_results = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.count_if(condition).alias("violations"),
            F.min(F.when(condition, F.col(id_column))).alias("first_id"),
        )
        for name, condition in checks.items()
    ]
    return df.agg(F.array(*check_results).alias("findings")).select(
        F.inline("findings")
    )


def check_duplicate_keys(
    check_name: str, df: DataFrame, key: str, count_column: str | None = None
) -> DataFrame:
    """Report duplicate non-null ``key`` values. For pre-aggregated input, ``count_column`` holds the row counts."""
    count = F.sum(count_column) if count_column else F.count("*")
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(count.alias("count"))
    return _summarize_violations(counts, key, {check_name: F.col("count") > 1})


def check_orphaned_items(
    items: DataFrame, customer_history: DataFrame, products: DataFrame, dates: DataFrame
) -> DataFrame:
    """Check referential integrity, reporting items whose order, customer, product or date is missing."""
    customers = customer_history.groupBy("customer_id").agg(
        F.some(F.col(END_AT).isNull()).alias("is_current")
    )
    joined = lookup(items, customers, ["customer_id"])
    joined = lookup(
        joined, products.select("product_id", "product_key"), ["product_id"]
    )
    joined = joined.join(
        F.broadcast(dates), date_key("order_date") == F.col("date_key"), "left"
    )
    checks = {
        "order_null": F.col("order_id").isNull(),
        "customer_null": F.col("customer_id").isNull(),
        "customer_unknown": F.col("customer_id").isNotNull()
        & F.col("is_current").isNull(),
        "customer_deleted": ~F.col("is_current"),
        "product_unknown": F.col("product_key").isNull(),
        "date_unknown": F.col("date_key").isNull(),
    }
    return _summarize_violations(joined, "order_item_id", checks)


def reconcile_row_counts(feed: Feed, raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Reconcile a feed's row counts: raw = dropped + collapsed + consumed + silver when silver is correct.

    Rows consumed by the merge are counted from the feed rather than from silver, so the check is independent.
    """
    spec = feed.changes
    changes = (
        feed.valid(raw)
        .groupBy(*spec.keys, spec.sequence_by)
        .agg(
            F.count("*").alias("rows"),
            F.some(F.expr(spec.delete_when or "false")).alias("deletes"),
        )
    )
    tracks_history = END_AT in silver.columns
    consumed = (
        F.count_if("deletes")
        if tracks_history
        else F.count("*") - F.count_distinct(*spec.keys)
    )
    counts = union_all(
        [
            raw.agg(F.count("*").alias("raw_rows")),
            quality.filter_rejected_rows(feed.typed(raw), feed.rules).agg(
                F.count("*").alias("dropped_rows")
            ),
            changes.agg(
                F.sum(F.col("rows") - 1).alias("collapsed_rows"),
                consumed.alias("consumed_rows"),
            ),
            silver.agg(F.count("*").alias("silver_rows")),
        ]
    )
    totals = [F.sum(name).alias(name) for name in counts.columns]
    return counts.fillna(0).select(F.lit(feed.name).alias("feed"), *totals)


def count_late_arrivals(feed: Feed, raw: DataFrame) -> DataFrame:
    """Count the valid rows that arrived late or out of order, per landing month.

    Rows that land together are ordered oldest first, so a row is out of order only if a newer row with the same
    key landed strictly earlier.
    """
    keys = feed.changes.keys
    time_column = feed.changes.sequence_by
    arrivals = (
        Timeline.of(
            feed.valid(raw).select(*keys, LANDED_AT, time_column),
            keys,
            LANDED_AT,
            then_by=[time_column],
        )
        .transform(lambda df: df.groupBy(*keys, LANDED_AT, time_column).count())
        .with_max_before("newest_landed", F.col(time_column))
        .rows()
    )

    def count_rows_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    delay = hours_between(time_column, LANDED_AT)
    return arrivals.groupBy(
        F.lit(feed.name).alias("feed"), month_start(LANDED_AT).alias("landing_month")
    ).agg(
        F.sum("count").alias("valid_rows"),
        count_rows_if(F.col(time_column).isNull()).alias("untimed_rows"),
        count_rows_if(delay > LATE_AFTER_HOURS).alias("late_rows"),
        count_rows_if(F.col("newest_landed") > F.col(time_column)).alias(
            "out_of_order_rows"
        ),
        F.max(delay).alias("max_delay_hours"),
    )


def count_early_arriving_items(
    events: DataFrame, changes: Mapping[str, DataFrame]
) -> DataFrame:
    """Count items that landed before the first record of their customer or product, per dimension and month.

    A refresh before that record arrives stores them with a null key. ``events`` holds valid order events, and
    ``changes`` maps each dimension's key column to its valid changes. All inputs must include ``landed_at``.
    """
    latest = ORDER_EVENTS.changes.winner(list(ORDER_EVENTS.fields))
    items = events.groupBy("order_item_id").agg(
        F.min(LANDED_AT).alias(LANDED_AT), *(latest[key].alias(key) for key in changes)
    )
    wait_structs = []
    for key, dim_changes in changes.items():
        items = lookup(
            items,
            dim_changes.groupBy(key).agg(F.min(LANDED_AT).alias(f"{key}_known_at")),
            [key],
        )
        wait = hours_between(LANDED_AT, f"{key}_known_at")
        wait_structs.append(
            F.struct(
                F.lit(key).alias("dimension_key"),
                F.col(key).alias("id"),
                wait.alias("wait"),
            )
        )
    is_early = F.col("wait") > 0
    return (
        items.select(
            F.inline(F.array(*wait_structs)),
            month_start(LANDED_AT).alias("landing_month"),
        )
        .filter(F.col("id").isNotNull())
        .groupBy("dimension_key", "landing_month")
        .agg(
            F.count("*").alias("item_count"),
            F.count_if(is_early).alias("early_items"),
            F.count_if(F.col("wait").isNull()).alias("still_waiting"),
            F.max(F.when(is_early, F.col("wait"))).alias("max_wait_hours"),
        )
    )


def find_conflicting_records(feed: Feed, valid_df: DataFrame) -> DataFrame:
    """Find (business key, sequence time) pairs that have more than one distinct record in a feed."""
    (key,), time_column = feed.changes.keys, feed.changes.sequence_by
    return (
        valid_df.groupBy(*feed.fields)
        .count()
        .groupBy(
            F.col(key).alias("business_id"), F.col(time_column).alias("sequence_time")
        )
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("variants"))
        .filter(F.col("variants") > 1)
        .select(F.lit(feed.name).alias("feed"), "*")
    )
