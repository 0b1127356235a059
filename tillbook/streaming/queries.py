"""Predefined streaming queries that process the entire request log in a directory of tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.defaults import CURRENT_MONTH
from tillbook.reports.daily import DAILY_TOTALS
from tillbook.reports.rankings import round_for_display
from tillbook.running import run_in_scratch_warehouse
from tillbook.schema import ITEMS, PAYMENTS, ROW_KEY, SALE_KEY, SALE_TABLES, SALES
from tillbook.sources.catalog import open_model
from tillbook.sources.warehouse import Warehouse
