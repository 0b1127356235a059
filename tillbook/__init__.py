"""Multi-store point-of-sale analytics on Spark: extract, merge, audit and report."""

from tillbook.functions.dates import Period
from tillbook.model import Model
from tillbook.session import build_session
from tillbook.sources.catalog import open_model
from tillbook.sources.warehouse import Warehouse

__all__ = ["Model", "Period", "Warehouse", "build_session", "open_model"]
