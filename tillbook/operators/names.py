"""Dimension name lookups. Rows with an unknown id are kept with a null name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.model import Model
from tillbook.schema import PRODUCTS

# The dimension table referenced by each `<role>_id` foreign key.
_TABLE_BY_ROLE = {
    "product": PRODUCTS,
    "group": "product_groups",
    "section": "sections",
    "manufacturer": "manufacturers",
    "supplier": "parties",
    "family": "families",
    "party": "parties",
    "seller": "sellers",
    "operator": "operators",
    "method": "payment_methods",
}

PRODUCT_ROLES = ("group", "section", "manufacturer", "supplier", "family")


def with_dimension_names(df: DataFrame, model: Model, *roles: str) -> DataFrame:
    """Add `<role>_name` for each `<role>_id` by joining the dimension table within each store."""
    for role in roles:
        id_col, name_col = f"{role}_id", f"{role}_name"
        dimension = model[_TABLE_BY_ROLE[role]].select(
            "tenant_id", col("id").alias(id_col), col("name").alias(name_col)
        )
        df = df.join(dimension, ["tenant_id", id_col], "left")
    return df


def get_products_with_names(
    model: Model, roles: Sequence[str] = PRODUCT_ROLES
) -> DataFrame:
    """Return products with `product_id`, `product_name`, their other fields and names for `roles`.

    Only the tables required by `roles` are joined. Sections are joined via the product group.
    """
    products = model[PRODUCTS].withColumnsRenamed(
        {"id": "product_id", "name": "product_name"}
    )
    if "section" in roles:
        groups = with_dimension_names(model["product_groups"], model, "section").select(
            "tenant_id",
            col("id").alias("group_id"),
            col("name").alias("group_name"),
            "section_name",
        )
        products = products.join(groups, ["tenant_id", "group_id"], "left")
    missing_roles = [role for role in roles if f"{role}_name" not in products.columns]
    return with_dimension_names(products, model, *missing_roles)
