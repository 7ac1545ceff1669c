"""The model graph: bronze, silver and gold DataFrames derived from one set of raw tables.

``Models`` builds each model lazily and once, so analyses that share a model
share its logical plan. Nothing here triggers a job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from marketlane.operators import bronze, gold, silver
from marketlane.sources.tables import RawTables

BRONZE_MODELS = (
    "bronze_orders",
    "bronze_order_items",
    "bronze_products",
    "bronze_seller_conditions",
    "bronze_ratings",
    "bronze_users",
)
SILVER_MODELS = ("sales_info", "sales_info_usd", "delivered_sales", "cash_in_installments")
GOLD_MODELS = ("seller_receivables",)
ALL_MODELS = BRONZE_MODELS + SILVER_MODELS + GOLD_MODELS


class Models:
    """Every model of the warehouse as a DataFrame over ``raw``."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    # -- bronze -------------------------------------------------------------
    @cached_property
    def bronze_orders(self) -> DataFrame:
        r = self.raw
        return bronze.bronze_orders(
            r.order_headers, r.order_status, r.payment_options, r.order_items, r.products, r.seller_conditions
        )

    @cached_property
    def bronze_order_items(self) -> DataFrame:
        r = self.raw
        return bronze.bronze_order_items(r.order_items, r.products, r.seller_conditions)

    @cached_property
    def bronze_products(self) -> DataFrame:
        return bronze.bronze_products(self.raw.products)

    @cached_property
    def bronze_seller_conditions(self) -> DataFrame:
        return bronze.bronze_seller_conditions(self.raw.seller_conditions)

    @cached_property
    def bronze_ratings(self) -> DataFrame:
        return bronze.bronze_ratings(self.raw.ratings)

    @cached_property
    def bronze_users(self) -> DataFrame:
        return bronze.bronze_users(self.raw.buyers)

    # -- silver -------------------------------------------------------------
    @cached_property
    def lines(self) -> DataFrame:
        """Silver sales plus item, product and seller ids."""
        return silver.sales_lines(
            self.bronze_orders, self.bronze_order_items, self.bronze_products, self.bronze_seller_conditions
        )

    @cached_property
    def lines_usd(self) -> DataFrame:
        return silver.with_usd(self.lines, self.raw.exchange_rates)

    @cached_property
    def sales_info(self) -> DataFrame:
        return silver.sales_info(self.lines)

    @cached_property
    def sales_info_usd(self) -> DataFrame:
        return silver.sales_info_usd(self.lines, self.raw.exchange_rates)

    @cached_property
    def delivered_sales(self) -> DataFrame:
        return silver.delivered_sales(self.lines)

    @cached_property
    def cash_in_installments(self) -> DataFrame:
        return silver.cash_in_installments(self.lines)

    # -- gold ---------------------------------------------------------------
    @cached_property
    def seller_receivables(self) -> DataFrame:
        return gold.seller_receivables(self.delivered_sales)

    def model(self, name: str) -> DataFrame:
        if name not in ALL_MODELS:
            raise KeyError(name)
        return getattr(self, name)
