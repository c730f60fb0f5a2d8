"""The standard set of analyses, run on one state of the star and saved."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.analytics import (
    breakdowns,
    exploration,
    measures,
    rankings,
    segments,
    trends,
)
from tallyhouse.model.star import Star
from tallyhouse.plans.run import LoadRun, TableLoad
from tallyhouse.sources.stored import Version
from tallyhouse.sources.warehouse import ANALYSES

Analysis = Callable[[Star], DataFrame]

STANDARD_ANALYSES: tuple[Analysis, ...] = (
    exploration.distinct_countries,
    exploration.product_hierarchy,
    exploration.order_date_range,
    exploration.customer_age_range,
    measures.kpi_summary,
    measures.entity_counts,
    breakdowns.customers_by_country,
    breakdowns.customers_by_gender,
    breakdowns.products_by_category,
    breakdowns.avg_cost_by_category,
    breakdowns.revenue_by_category,
    breakdowns.revenue_by_customer,
    breakdowns.quantity_by_country,
    breakdowns.category_share,
    rankings.top_products,
    rankings.bottom_products,
    rankings.top_customers,
    rankings.fewest_order_customers,
    trends.sales_by_year,
    trends.sales_by_month_of_year,
    trends.sales_by_year_month,
    trends.running_sales_monthly,
    trends.running_sales_yearly,
    trends.product_yoy,
    segments.product_cost_segments,
    segments.customer_segments,
)


def run_analyses(
    run: LoadRun, star: Star, analyses: Iterable[Analysis] = STANDARD_ANALYSES
) -> list[TableLoad]:
    """Save each analysis as ``analyses.<its name>``, replacing the earlier result.

    Pass a stored or frozen star, so that all analyses read the same rows and none derives them anew.
    """

    def write(analysis: Analysis) -> Version:
        return run.write(ANALYSES, analysis.__name__, analysis(star))

    return run.load(
        ANALYSES, {analysis.__name__: partial(write, analysis) for analysis in analyses}
    )
