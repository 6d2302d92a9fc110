"""Jobs that analyse demand drivers."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import demand
from shelfcast.schema import LEVELS
from shelfcast.sources.inputs import RetailData


def price_change_response(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find every price change and compare sales in the week before it with the week after."""
    return demand.price_changes(RetailData(spark, input_dir).histories())


def event_uplift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure sales uplift per event and category against a baseline of the previous four weeks."""
    data = RetailData(spark, input_dir)
    return demand.event_uplift(data.histories(), data.calendar)


def benefit_day_uplift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare sales on SNAP food-benefit days with other days, per state and department."""
    return demand.benefit_day_uplift(RetailData(spark, input_dir).panel())


def approx_selling_items(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct count of items sold per week for every group above item level."""
    levels = [level for level in LEVELS if "item_id" not in level]
    weekly_df = RetailData(spark, input_dir).priced_sales().weekly()
    return demand.selling_items(weekly_df.filter("in_panel"), levels)
