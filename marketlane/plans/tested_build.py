"""A warehouse build that publishes only rows which pass the declared tests.

Every table is stored, tested as stored and then split: rows without a failure
are published, the others go to a quarantine with the names of the tests they
failed. The next layer is built from published rows.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from marketlane.operators import bronze, gold, silver
from marketlane.operators.silver import SALES_LINES_CTE
from marketlane.plans.models import Models
from marketlane.sources.tables import RawTables

REQUIRED = ("id", "user_id", "status_id", "payment_option_id")
# The lookup table of each label id, and the name of the test that looks for it.
LOOKUPS = {
    "status_id": ("order_status", "status_id_in_status"),
    "payment_option_id": ("payment_options", "payment_option_id_in_payment_options"),
}
FAILED, ACCEPTED = "failed_tests", "accepted"
# What names a quarantined row of each tested model.
ROW_KEYS = {"bronze_orders": "id", "sales_info_usd": "unique_id", "cash_in_installments": "unique_id"}


class CheckedBuild:
    """The sales models below ``folder``, which must be new, built from ``raw``."""

    def __init__(self, spark: SparkSession, folder: str, raw: RawTables):
        self.spark, self.folder, self.raw = spark, folder.rstrip("/"), raw

    def _store(self, name: str, rows: DataFrame) -> DataFrame:
        path = f"{self.folder}/{name}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _split(self, model: str, rows: DataFrame, tests: dict[str, Column]) -> DataFrame:
        """Write stored ``rows`` as accepted and quarantined ones; each test is the condition under which a row fails."""
        columns = [name for name in rows.columns if not name.startswith("_")]
        names = F.array(*[F.when(fails, F.lit(test)) for test, fails in tests.items()])
        failed = F.filter(names, lambda name: name.isNotNull()).alias(FAILED)
        tested = rows.select(*columns, failed).withColumn(ACCEPTED, F.size(FAILED) == 0)
        tested.write.partitionBy(ACCEPTED).parquet(f"{self.folder}/tested/{model}")
        return self.published(model)

    def _tested(self, model: str) -> DataFrame:
        schema = self.spark.read.parquet(f"{self.folder}/built/{model}").schema
        schema.add(FAILED, ArrayType(StringType())).add(ACCEPTED, "boolean")
        return self.spark.read.schema(schema).parquet(f"{self.folder}/tested/{model}")

    def published(self, model: str) -> DataFrame:
        """The rows of a model that passed its tests; all of them if it has none."""
        if model not in ROW_KEYS:
            return self.spark.read.parquet(f"{self.folder}/published/{model}")
        return self._tested(model).where(F.col(ACCEPTED)).drop(FAILED, ACCEPTED)

    def quarantined(self, model: str) -> DataFrame:
        """The rows kept back, with the names of the tests they failed."""
        return self._tested(model).where(~F.col(ACCEPTED)).drop(ACCEPTED)

    def _orders(self, items: DataFrame) -> DataFrame:
        """Build and test the orders, priced by the stored ``items``."""
        raw = self.raw
        built = bronze.bronze_orders_of_items(raw.order_headers, raw.order_status, raw.payment_options, items)
        rows = self._store("built/bronze_orders", built)
        repeated = rows.groupBy("id").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
        tests = {f"{column}_not_null": F.col(column).isNull() for column in REQUIRED}
        tests["id_unique"] = F.col("_rows").isNotNull()
        rows = rows.join(repeated, "id", "left")
        for column, (lookup, test) in LOOKUPS.items():
            known = getattr(self.raw, lookup).select(F.col("id").alias(column)).distinct().withColumn(f"_{column}", F.lit(True))
            rows = rows.join(known, column, "left")
            tests[test] = F.col(column).isNotNull() & F.col(f"_{column}").isNull()
        return self._split("bronze_orders", rows, tests)

    def run(self) -> DataFrame:
        """Build, test and publish the sales models; returns (model_name, test_name, row_key) of every failure."""
        models = Models(self.raw)
        others = [
            self._store(f"published/{name}", models.model(name))
            for name in ("bronze_order_items", "bronze_products", "bronze_seller_conditions")
        ]
        orders = self._orders(others[0])
        sales = self._store("published/sales_info", silver.sales_info(silver.sales_lines(orders, *others)))
        usd = self._store("built/sales_info_usd", silver.sales_info_usd(sales, self.raw.exchange_rates))
        self._split("sales_info_usd", usd, {"products_value_usd_not_null": F.col("products_value_usd").isNull()})
        cash = self._store("built/cash_in_installments", silver.cash_in_installments(sales))
        self._split("cash_in_installments", cash, {"installment_value_not_null": F.col("installment_value").isNull()})
        delivered = self._store("published/delivered_sales", silver.delivered_sales(sales))
        self._store("published/seller_receivables", gold.seller_receivables(delivered))
        failures = [
            self.quarantined(model).select(
                F.lit(model).alias("model_name"), F.explode(FAILED).alias("test_name"), F.col(key).cast("string").alias("row_key")
            )
            for model, key in ROW_KEYS.items()
        ]
        return functools.reduce(DataFrame.unionByName, failures).distinct()


# DuckDB statement over the raw tables that states which rows are quarantined.
TESTED_BUILD_SQL = f"""WITH {SALES_LINES_CTE},
failed_orders AS (
  SELECT id, unnest(list_filter([
    CASE WHEN id IS NULL THEN 'id_not_null' END,
    CASE WHEN user_id IS NULL THEN 'user_id_not_null' END,
    CASE WHEN status_id IS NULL THEN 'status_id_not_null' END,
    CASE WHEN payment_option_id IS NULL THEN 'payment_option_id_not_null' END,
    CASE WHEN status_id NOT IN (SELECT id FROM order_status) THEN 'status_id_in_status' END,
    CASE WHEN payment_option_id NOT IN (SELECT id FROM payment_options) THEN 'payment_option_id_in_payment_options' END
  ], lambda x: x IS NOT NULL)) AS test_name FROM bronze_orders
)
SELECT 'bronze_orders' AS model_name, test_name, CAST(id AS VARCHAR) AS row_key FROM failed_orders
UNION ALL SELECT 'sales_info_usd', 'products_value_usd_not_null', unique_id FROM sales_lines_usd
  WHERE products_value_usd IS NULL AND id NOT IN (SELECT id FROM failed_orders)
UNION ALL SELECT DISTINCT 'cash_in_installments', 'installment_value_not_null', unique_id FROM cash_in
  WHERE installment_value IS NULL AND CAST(split_part(unique_id, '_', 1) AS BIGINT) NOT IN (SELECT id FROM failed_orders)"""
