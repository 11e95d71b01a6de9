"""Sales reports: headline KPIs, the whole-period funnel, category leaders and trends, cross-sell pairs, states,
GMV smoothing and growth, payment mix and sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.exact import attach_totals, mean_of, ratio_pct
from vitrine.functions.periods import add_months_ntz, month_start, months_between
from vitrine.marts.category import category_of
from vitrine.marts.enriched import delivered
from vitrine.marts.periodic import TOTAL_TYPE
from vitrine.marts.satisfaction import on_time

FUNNEL_STAGES = ("created", "approved", "shipped", "delivered")
LEADER_MEASURES = ("orders", "revenue", "avg_item_price", "avg_review_score")
CREDIT_CARD = "credit_card"
CUBE_DIMENSIONS = ("month", "customer_state", "category", "payment_type")


def executive_kpis(enriched: DataFrame) -> DataFrame:
    """One row: delivered orders, people, GMV, mean order value and mean review score."""
    total, score = F.col("order_total_value"), F.col("review_score")
    return delivered(enriched).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_unique_id").alias("people"),
        F.sum(total).cast(TOTAL_TYPE).alias("gmv"),
        mean_of(F.sum(total), F.count(total)).alias("avg_order_value"),
        mean_of(F.sum(score), F.count(score)).alias("avg_review_score"),
    )


def overall_funnel(funnel: DataFrame) -> DataFrame:
    """Created, approved, shipped and delivered over the whole period, as shares of created, with step losses."""
    sums = funnel.agg(*[F.sum(f"orders_{s}").alias(s) for s in FUNNEL_STAGES])
    stages = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(s).alias("stage"),
                    F.lit(i + 1).alias("stage_order"),
                    F.col(s).alias("orders"),
                    (F.col(FUNNEL_STAGES[i - 1]) if i else F.lit(None).cast("long")).alias("_previous"),
                )
                for i, s in enumerate(FUNNEL_STAGES)
            ]
        )
    ).alias("_s")
    rows = attach_totals(sums.select(stages), sums.select(F.col("created").alias("_created")))
    share = ratio_pct(F.col("_s.orders"), F.col("_created"))
    previous_share = ratio_pct(F.col("_s._previous"), F.col("_created"))
    return rows.select(
        F.col("_s.stage").alias("stage"),
        F.col("_s.stage_order").cast("int").alias("stage_order"),
        F.col("_s.orders").cast("long").alias("orders"),
        share.alias("share_pct"),
        (previous_share - share).alias("step_loss_pct"),
    )


def top_categories(
    performance: DataFrame, k: int = 3, measures: tuple[str, ...] = LEADER_MEASURES, min_score: float | None = None
) -> DataFrame:
    """The `k` leading categories by each of `measures` (orders, revenue, mean item price, mean review score);
    ties by name. With `min_score`, only categories whose mean review score reaches it are ranked.

    The input has one row per category, a set that does not grow with the data, so ranking within each measure
    is a small window.
    """
    if min_score is not None:
        performance = performance.where(F.col("avg_review_score") >= min_score)
    long = performance.select(
        "category",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        ).alias("_m"),
    ).select(F.col("_m.measure").alias("measure"), "category", F.col("_m.value").alias("value"))
    order = Window.partitionBy("measure").orderBy(F.col("value").desc(), F.col("category").asc())
    return (
        long.where(F.col("value").isNotNull())
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("measure", "rank", "category", "value")
    )


def category_items(items: DataFrame, enriched: DataFrame, products: DataFrame) -> DataFrame:
    """Loaded items of delivered orders with purchase month, buyer, states and category."""
    orders = delivered(enriched).select(
        "order_id",
        "customer_unique_id",
        "customer_state",
        "payment_type",
        month_start(F.col("order_purchase_timestamp")).alias("month"),
    )
    cats = products.select("product_id", category_of().alias("category"))
    # By order last: what is then summed per order needs no further shuffle.
    return items.join(cats, "product_id").join(orders, "order_id")


def category_sales_trend(items: DataFrame, enriched: DataFrame, products: DataFrame) -> DataFrame:
    """Delivered orders, items and item revenue per (purchase month, category)."""
    per_order = (
        category_items(items, enriched, products)
        .groupBy("month", "category", "order_id")
        .agg(F.count(F.lit(1)).alias("_items"), F.sum("price").alias("_revenue"))
    )
    return per_order.groupBy("month", "category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_items").cast("long").alias("items"),
        F.sum("_revenue").cast(TOTAL_TYPE).alias("revenue"),
    )


def sales_cube(items: DataFrame, enriched: DataFrame, products: DataFrame) -> DataFrame:
    """Delivered orders, people, items and item revenue for every set of dimensions and each combination of their values.

    `filters` names the dimensions of a row's set; the others are NULL in it. People and orders are counted once per row
    without distinct counts: all sets are first summed per person, which leaves one row for each to count. An order has
    one line per category, so its lines are counted where the category is a dimension, and only its first one elsewhere.
    """
    lines = (
        category_items(items, enriched, products)
        .groupBy("order_id", "customer_unique_id", *CUBE_DIMENSIONS)
        .agg(F.count(F.lit(1)).alias("_items"), F.sum("price").alias("_revenue"))
    )
    of_order = Window.partitionBy("order_id").orderBy("category")
    lines = lines.withColumn("_first", (F.row_number().over(of_order) == 1).cast("long"))
    of_person = lines.groupBy("customer_unique_id", *CUBE_DIMENSIONS).agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("_first").alias("_first"), F.sum("_items").alias("_items"), F.sum("_revenue").alias("_revenue")
    )
    # A person's rows are brought together before they are repeated for each set, so the repeated rows stay where they are.
    sets = F.explode(F.sequence(F.lit(0), F.lit((1 << len(CUBE_DIMENSIONS)) - 1))).alias("_set")
    each = of_person.repartition("customer_unique_id").select("*", sets)
    chosen = {d: F.col("_set").bitwiseAND(F.lit(1 << i)) != 0 for i, d in enumerate(CUBE_DIMENSIONS)}
    each = each.withColumns({"_orders": F.when(chosen["category"], F.col("_lines")).otherwise(F.col("_first"))} | {d: F.when(c, F.col(d)) for d, c in chosen.items()})
    per_person = each.groupBy("customer_unique_id", "_set", *CUBE_DIMENSIONS).agg(
        F.concat_ws(",", *(F.when(c, F.lit(d)) for d, c in chosen.items())).alias("filters"),
        *(F.sum(c).alias(c) for c in ("_orders", "_items", "_revenue")),
    )
    return per_person.groupBy("filters", *CUBE_DIMENSIONS).agg(
        F.sum("_orders").alias("orders"),
        F.count("customer_unique_id").alias("people"),
        F.sum("_items").alias("items"),
        F.sum("_revenue").cast(TOTAL_TYPE).alias("revenue"),
    )


def cross_sell_pairs(items: DataFrame, enriched: DataFrame, products: DataFrame, min_orders: int = 1) -> DataFrame:
    """Delivered orders holding each unordered pair of distinct categories (pairs in at least `min_orders` orders).

    Orders are reduced to their sorted set of categories and identical sets are counted together first, so pairs
    are generated once per distinct basket rather than once per order; a basket is bounded by the number of
    categories, not by the size of the order.
    """
    baskets = (
        category_items(items, enriched, products)
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("category")).alias("basket"))
        .where(F.size("basket") >= 2)
        .groupBy("basket")
        .agg(F.count(F.lit(1)).alias("_orders"))
    )
    n = F.size("basket")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(0), n - 2),
            lambda i: F.transform(
                F.sequence(i + 1, n - 1),
                lambda j: F.struct(
                    F.element_at("basket", i + 1).alias("category_a"), F.element_at("basket", j + 1).alias("category_b")
                ),
            ),
        )
    )
    return (
        baskets.select(F.explode(pairs).alias("_p"), "_orders")
        .groupBy(F.col("_p.category_a").alias("category_a"), F.col("_p.category_b").alias("category_b"))
        .agg(F.sum("_orders").cast("long").alias("orders"))
        .where(F.col("orders") >= min_orders)
    )


def top_states(economics: DataFrame, k: int = 3) -> DataFrame:
    """The `k` customer states with most delivered orders, with revenue and share of orders; ties by state."""
    per_state = economics.groupBy("customer_state").agg(
        F.sum("orders").cast("long").alias("orders"), F.sum("revenue").cast(TOTAL_TYPE).alias("revenue")
    )
    totals = economics.agg(F.sum("orders").alias("_all"))
    order = Window.orderBy(F.col("orders").desc(), F.col("customer_state").asc_nulls_last())
    return (
        attach_totals(per_state, totals)
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("rank", "customer_state", "orders", "revenue", ratio_pct(F.col("orders"), F.col("_all")).alias("share_pct"))
    )


def weekly_gmv_moving_average(weekly: DataFrame, weeks: int = 4) -> DataFrame:
    """Trailing mean of weekly GMV over the week and the `weeks - 1` calendar weeks before it; gaps count 0.

    One row per week, so the ordered window runs over a table that grows by 52 rows a year.
    """
    index = F.floor(F.datediff(F.to_date("week"), F.lit("1970-01-05").cast("date")) / 7)
    frame = Window.orderBy("_idx").rangeBetween(-(weeks - 1), 0)
    return weekly.withColumn("_idx", index).select(
        "week",
        "gmv",
        (F.coalesce(F.sum("gmv").over(frame), F.lit(0)).cast("double") / float(weeks)).alias(f"gmv_{weeks}w_avg"),
    )


def monthly_gmv_growth(monthly: DataFrame) -> DataFrame:
    """Month-over-month GMV change; the previous month must be the previous calendar month."""
    previous = monthly.select(add_months_ntz(F.col("month"), F.lit(1)).alias("month"), F.col("gmv").alias("prev_gmv"))
    joined = monthly.select("month", "gmv").join(previous, "month", "left")
    growth = F.when(F.col("prev_gmv") != 0, ratio_pct(F.col("gmv") - F.col("prev_gmv"), F.col("prev_gmv")))
    return joined.select("month", "gmv", "prev_gmv", growth.alias("growth_pct"))


def payment_mix_monthly(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per (purchase month, payment type): payments, orders, value and mean instalments."""
    months = orders.select("order_id", month_start(F.col("order_purchase_timestamp")).alias("month"))
    per_order = (
        payments.join(months, "order_id")
        .groupBy("month", "payment_type", "order_id")
        .agg(
            F.count(F.lit(1)).alias("_payments"),
            F.sum("payment_value").alias("_value"),
            F.sum("payment_installments").alias("_inst"),
            F.count("payment_installments").alias("_inst_n"),
        )
    )
    sums = per_order.groupBy("month", "payment_type").agg(
        F.sum("_payments").cast("long").alias("payments"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("_value").cast(TOTAL_TYPE).alias("payment_value"),
        F.sum("_inst").alias("_inst"),
        F.sum("_inst_n").alias("_inst_n"),
    )
    return sums.select(
        "month", "payment_type", "payments", "orders", "payment_value", mean_of(F.col("_inst"), F.col("_inst_n")).alias("avg_installments")
    )


def installment_distribution(payments: DataFrame) -> DataFrame:
    """Credit card payments per instalment count: number, value and share of all credit card payments."""
    cards = payments.where(F.col("payment_type") == CREDIT_CARD)
    per_count = cards.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_value").cast(TOTAL_TYPE).alias("payment_value")
    )
    totals = cards.agg(F.count(F.lit(1)).alias("_all"))
    return attach_totals(per_count, totals).select(
        "payment_installments", "payments", "payment_value", ratio_pct(F.col("payments"), F.col("_all")).alias("share_pct")
    )


def seller_scorecard(items: DataFrame, enriched: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller: delivered orders, items, revenue, freight, on-time rate and mean review score.

    Items are first reduced per (seller, order), so a seller holding a large share of all items is combined on
    the map side, and order-level measures count each order once.
    """
    orders = delivered(enriched).select(
        "order_id", on_time().alias("_on_time"), "review_score"
    )
    per_order = (
        items.join(orders, "order_id")
        .groupBy("seller_id", "order_id")
        .agg(
            F.count(F.lit(1)).alias("_items"),
            F.sum("price").alias("_revenue"),
            F.sum("freight_value").alias("_freight"),
            F.first("_on_time").alias("_on_time"),
            F.first("review_score").alias("_score"),
        )
    )
    sums = per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_items").cast("long").alias("items"),
        F.sum("_revenue").cast(TOTAL_TYPE).alias("revenue"),
        F.sum("_freight").cast(TOTAL_TYPE).alias("freight"),
        F.count_if("_on_time").alias("_on_time"),
        F.sum("_score").alias("_score"),
        F.count("_score").alias("_scored"),
    )
    states = sellers.select("seller_id", "seller_state")
    return sums.join(states, "seller_id", "left").select(
        "seller_id",
        "seller_state",
        "orders",
        "items",
        "revenue",
        "freight",
        ratio_pct(F.col("_on_time"), F.col("orders")).alias("on_time_pct"),
        mean_of(F.col("_score"), F.col("_scored")).alias("avg_review_score"),
    )


def payment_reconciliation(payments: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders whose paid total differs from their item plus freight total, with both totals and the difference.

    Payments and items are each summed per order first (map-side combined), then matched with a full outer join on
    the order, so an order paid but without items, or with items but unpaid, is listed too (difference NULL).
    `orders` must be the loaded orders the children belong to.
    """
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").cast(TOTAL_TYPE).alias("payments_total"))
    billed = items.groupBy("order_id").agg(
        (F.coalesce(F.sum("price"), F.lit(0)) + F.coalesce(F.sum("freight_value"), F.lit(0)))
        .cast(TOTAL_TYPE)
        .alias("items_total")
    )
    both = paid.join(billed, "order_id", "full_outer").join(orders.select("order_id", "order_status"), "order_id")
    return both.where(~F.col("payments_total").eqNullSafe(F.col("items_total"))).select(
        "order_id",
        "order_status",
        "payments_total",
        "items_total",
        (F.col("payments_total") - F.col("items_total")).cast(TOTAL_TYPE).alias("difference"),
    )


def seller_cohort_retention(items: DataFrame, enriched: DataFrame) -> DataFrame:
    """Sellers by the month of their first delivered sale, and how many of each cohort sell in later months.

    Per (cohort month, activity month): months since the cohort month, active sellers, cohort size and the
    unrounded share of the cohort active. Seller-months are made distinct first (map-side combined), so a seller
    with a large share of items adds one row per month.
    """
    orders = delivered(enriched).select("order_id", month_start(F.col("order_purchase_timestamp")).alias("activity_month"))
    active = items.select("order_id", "seller_id").join(orders, "order_id").select("seller_id", "activity_month").distinct()
    cohorts = active.groupBy("seller_id").agg(F.min("activity_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (
        active.join(cohorts, "seller_id")
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("active_sellers"))
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "activity_month",
        months_between(F.col("cohort_month"), F.col("activity_month")).alias("months_since_first"),
        "active_sellers",
        "cohort_size",
        ratio_pct(F.col("active_sellers"), F.col("cohort_size")).alias("retention_pct"),
    )
