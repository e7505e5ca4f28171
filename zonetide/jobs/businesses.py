"""Jobs that categorize the business census and aggregate it by zone."""

from pyspark.sql import DataFrame, SparkSession

from zonetide.jobs.shared import load_categorized_businesses
from zonetide.plans import businesses
from zonetide.plans.layers import CENSUS
from zonetide.workflow import Workspace, steps


def categorized_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, deduplicated premises that match one of the 11 business categories."""
    return load_categorized_businesses(spark, data_dir)


def business_counts_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count businesses by zone and category, with row totals and a citywide total row."""
    return businesses.count_businesses_with_totals(
        load_categorized_businesses(spark, data_dir)
    )


def category_mix_radar(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Save the business category distribution of each zone and the city for a radar chart."""
    workspace = Workspace(spark, output_dir)
    workspace.second_layer.save({CENSUS: load_categorized_businesses(spark, data_dir)})
    return steps.save_radar(workspace).table
