"""The twelve data marts, each a function from DataFrames to a DataFrame."""

from vitrine.marts.category import category_performance
from vitrine.marts.cohorts import cohort_activity, customer_cohorts
from vitrine.marts.economics import unit_economics
from vitrine.marts.enriched import delivered, orders_enriched, products_enriched
from vitrine.marts.funnel import order_funnel
from vitrine.marts.periodic import daily_metrics, monthly_metrics, weekly_metrics
from vitrine.marts.satisfaction import satisfaction_metrics

__all__ = [
    "category_performance",
    "cohort_activity",
    "customer_cohorts",
    "daily_metrics",
    "delivered",
    "monthly_metrics",
    "order_funnel",
    "orders_enriched",
    "products_enriched",
    "satisfaction_metrics",
    "unit_economics",
    "weekly_metrics",
]
