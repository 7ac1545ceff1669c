"""The warehouse run: build or refresh bronze, silver and gold tables in a ``TableStore``.

A full build writes each layer from the tables the previous layer wrote. An
incremental refresh reads each model's high-water mark (its latest
``updated_at``), computes the rows changed at or after it, and upserts them
by key; silver tables whose status filter can remove rows take the changed
keys before the filter, so a refunded sale leaves the delivered table and a
shortened installment plan leaves no stale rows. Gold is rebuilt in full.

Every table write goes through the store's commit log, so a run that stops
part-way leaves only whole tables visible. A full build commits each layer's
tables together (bronze orders follow the items that price them), and ``full_build`` with the same ``run_tag`` resumes by
skipping the models that run already committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.functions import month_start
from marketlane.operators import bronze, gold, silver
from marketlane.operators.incremental import (
    EMPTY_TARGET_MARK,
    append,
    changed_rows,
    key_sheet,
    may_be_listed,
    rows_of_keys,
    sync_columns,
    upsert,
)
from marketlane.operators.joins import keep_unless
from marketlane.plans.models import ALL_MODELS, BRONZE_MODELS, SILVER_MODELS
from marketlane.sources.literals import literal_frame
from marketlane.sources.tables import RawTables, TableStore

MODEL_KEYS = {
    "bronze_orders": ["id"],
    "bronze_order_items": ["id"],
    "bronze_products": ["id"],
    "bronze_seller_conditions": ["id"],
    "bronze_ratings": ["id"],
    "bronze_users": ["id"],
    "sales_info": ["unique_id"],
    "sales_info_usd": ["unique_id"],
    "delivered_sales": ["unique_id"],
    "cash_in_installments": ["unique_id"],
}


class Warehouse:
    """Bronze, silver and gold tables of one store, built from one set of raw tables."""

    def __init__(self, spark: SparkSession, store: TableStore, raw: RawTables):
        self.spark = spark
        self.store = store
        self.raw = raw

    # -- model definitions ------------------------------------------------------
    def bronze_rows(
        self,
        name: str,
        mark: dt.datetime | None = None,
        stored_ids: DataFrame | None = None,
        items: DataFrame | None = None,
    ) -> DataFrame:
        """A bronze model over the raw rows changed at or after ``mark`` (all rows when None).

        Priced models follow their inputs: a stored item is re-priced when its
        product or that product's seller changed, and a stored order when any
        item that names it (before or after a move) was changed or re-priced.
        ``stored_ids`` are the ids the target already holds; new ids come only
        from rows changed since the mark, so a late row still waits for a full
        rebuild. Re-emitting an unchanged row is harmless, as the upsert writes
        the same values. Orders take their money from ``items``, the current
        bronze items, if these are given; otherwise all items are priced again.
        """
        r = self.raw
        if name == "bronze_orders":
            headers = r.order_headers
            if items is None:
                items = bronze.bronze_order_items(r.order_items, r.products, r.seller_conditions)
            if mark is not None:
                ids = self.store.staged("bronze_orders_ids", self._order_ids_to_reprice(mark, stored_ids))
                headers = rows_of_keys(headers, ids, "id")
                items = may_be_listed(items, key_sheet(ids), ["order_id"])
            return bronze.bronze_orders_of_items(headers, r.order_status, r.payment_options, items)
        if name == "bronze_order_items":
            items = r.order_items if mark is None else self._items_to_reprice(mark, stored_ids)
            return bronze.bronze_order_items(items, r.products, r.seller_conditions)
        if name == "bronze_products":
            return bronze.bronze_products(changed_rows(r.products, mark))
        if name == "bronze_seller_conditions":
            return bronze.bronze_seller_conditions(changed_rows(r.seller_conditions, mark))
        if name == "bronze_ratings":
            return bronze.bronze_ratings(changed_rows(r.ratings, mark))
        if name == "bronze_users":
            return bronze.bronze_users(changed_rows(r.buyers, mark))
        raise KeyError(name)

    def _repriced_products(self, mark: dt.datetime) -> DataFrame:
        """Ids of products whose own row or whose seller's terms changed at or after ``mark``."""
        r = self.raw
        changed_sellers = changed_rows(r.seller_conditions, mark).select(F.col("id").alias("seller_id"))
        via_seller = r.products.join(changed_sellers, "seller_id", "left_semi")
        return (
            changed_rows(r.products, mark)
            .select(F.col("id").alias("product_id"))
            .unionByName(via_seller.select(F.col("id").alias("product_id")))
            .distinct()
        )

    def _item_ids_to_reprice(self, mark: dt.datetime, stored_ids: DataFrame | None) -> DataFrame:
        r = self.raw
        changed = changed_rows(r.order_items, mark).select("id")
        repriced = rows_of_keys(r.order_items, self._repriced_products(mark), "product_id").select("id")
        if stored_ids is not None:
            repriced = repriced.join(stored_ids, "id", "left_semi")
        return changed.unionByName(repriced)

    def _items_to_reprice(self, mark: dt.datetime, stored_ids: DataFrame | None = None) -> DataFrame:
        """Every version of the items to re-emit, so that their latest version can be chosen."""
        ids = self.store.staged("bronze_order_items_ids", self._item_ids_to_reprice(mark, stored_ids))
        return rows_of_keys(self.raw.order_items, ids, "id")

    def _order_ids_to_reprice(self, mark: dt.datetime, stored_ids: DataFrame | None = None) -> DataFrame:
        """Ids of the orders to re-emit: changed ones and stored ones named by re-emitted items."""
        r = self.raw
        changed_items = changed_rows(r.order_items, mark).select("id")
        named = (
            rows_of_keys(r.order_items, self._repriced_products(mark), "product_id")
            .select("order_id")
            .unionByName(rows_of_keys(r.order_items, changed_items, "id").select("order_id"))
            .withColumnRenamed("order_id", "id")
        )
        if stored_ids is not None:
            named = named.join(stored_ids, "id", "left_semi")
        return changed_rows(r.order_headers, mark).select("id").unionByName(named)

    def lines_from_bronze(self) -> DataFrame:
        """Silver sales computed from the written bronze tables."""
        s = self.store
        return silver.sales_lines(
            s.read("bronze_orders"),
            s.read("bronze_order_items"),
            s.read("bronze_products"),
            s.read("bronze_seller_conditions"),
        )

    def changed_lines(self, mark: dt.datetime) -> DataFrame:
        """The silver sales of ``lines_from_bronze`` stamped at or after ``mark``.

        Such a sale has an order, item, product or seller stamped so late; only
        orders that one of these touches, and their items, are joined.
        """
        s = self.store
        orders, items = s.read("bronze_orders"), s.read("bronze_order_items")
        products, sellers = s.read("bronze_products"), s.read("bronze_seller_conditions")
        new_terms = changed_rows(sellers, mark).select(F.col("id").alias("seller_id"))
        restated = changed_rows(products, mark).select("id").unionByName(
            products.join(new_terms, "seller_id", "left_semi").select("id")
        )
        touched = key_sheet(
            changed_rows(orders, mark)
            .select("id")
            .unionByName(changed_rows(items, mark).select(F.col("order_id").alias("id")))
            .unionByName(may_be_listed(items, key_sheet(restated), ["product_id"]).select(F.col("order_id").alias("id")))
        )
        lines = silver.sales_lines(
            may_be_listed(orders, touched, ["id"]), may_be_listed(items, touched, ["order_id"]), products, sellers
        )
        return changed_rows(lines, mark)

    def silver_rows(self, name: str, sales: DataFrame) -> DataFrame:
        """A silver model over ``sales`` (sales_info rows)."""
        if name == "sales_info":
            return silver.sales_info(sales)
        if name == "sales_info_usd":
            return silver.sales_info_usd(sales, self.raw.exchange_rates)
        if name == "delivered_sales":
            return silver.delivered_sales(sales)
        if name == "cash_in_installments":
            return silver.cash_in_installments(sales)
        raise KeyError(name)

    def _target(self, name: str, model: DataFrame) -> DataFrame:
        """The stored table, made to follow the model's schema when the model has changed."""
        stored = self.store.read(name)
        if [(f.name, f.dataType) for f in stored.schema.fields] != [(f.name, f.dataType) for f in model.schema.fields]:
            return sync_columns(stored, model.schema)
        return stored

    def _mark(self, name: str) -> dt.datetime:
        mark = self.store.high_water_mark(name)
        return mark if mark is not None else EMPTY_TARGET_MARK

    # -- full build ---------------------------------------------------------------
    def full_build(self, run_tag: str | None = None) -> DataFrame:
        """Write all eleven models from empty; returns (model_name, row_count).

        With ``run_tag``, models that a previous attempt of the same run
        already committed are kept, so a restarted build resumes.
        """
        counts: dict[str, int] = {}

        def build_layer(models: dict) -> None:
            """Write a layer's models and make them current in one commit; skip those this run already has."""
            pending = {}
            for name, rows_fn in models.items():
                if run_tag is not None and self.store.tag_of(name) == run_tag:
                    counts[name] = self.store.rows_of(name)
                else:
                    pending[name] = rows_fn
            if pending:
                counts.update(self.store.write_many({name: fn() for name, fn in pending.items()}, tag=run_tag))

        build_layer({name: (lambda name=name: self.bronze_rows(name)) for name in BRONZE_MODELS if name != "bronze_orders"})
        build_layer({"bronze_orders": lambda: self.bronze_rows("bronze_orders", items=self.store.read("bronze_order_items"))})
        build_layer({"sales_info": lambda: silver.sales_info(self.lines_from_bronze())})
        build_layer(
            {
                name: (lambda name=name: self.silver_rows(name, self.store.read("sales_info")))
                for name in ("sales_info_usd", "delivered_sales", "cash_in_installments")
            }
        )
        if run_tag is not None and self.store.tag_of("seller_receivables") == run_tag:
            counts["seller_receivables"] = self.store.rows_of("seller_receivables")
        else:
            counts["seller_receivables"] = self.store.write(
                "seller_receivables",
                gold.seller_receivables(self.store.read("delivered_sales")),
                sort_by=gold.RECEIVABLES_ORDER,
                tag=run_tag,
            )
        return self.row_counts(counts)

    def row_counts(self, counts: dict[str, int] | None = None) -> DataFrame:
        counts = counts or {name: self.store.rows_of(name) for name in ALL_MODELS}
        return literal_frame(
            self.spark, [(name, int(counts[name])) for name in ALL_MODELS], "model_name string, row_count bigint"
        )

    # -- incremental refresh ------------------------------------------------------
    def refresh_bronze(self, name: str, items: DataFrame | None = None) -> int:
        """Upsert raw rows changed since the table's mark; the first run builds in full.

        ``items`` are the refreshed bronze items, which spare orders from pricing theirs again.
        """
        if not self.store.exists(name):
            return self.store.write(name, self.bronze_rows(name, items=items))
        stored_ids = self.store.read(name).select("id")
        delta = self.store.staged(name, self.bronze_rows(name, self._mark(name), stored_ids, items))
        target = self._target(name, delta)
        return self.store.write(name, upsert(target, delta, MODEL_KEYS[name]))

    def refresh_sales_sources(self) -> dict[str, int]:
        """Refresh the bronze tables that sales are made of, orders after the items that price them."""
        counts = {name: self.refresh_bronze(name) for name in BRONZE_MODELS[1:4]}
        counts["bronze_orders"] = self.refresh_bronze("bronze_orders", self.store.read("bronze_order_items"))
        return counts

    def refresh_sales_info(self) -> int:
        if not self.store.exists("sales_info"):
            return self.store.write("sales_info", silver.sales_info(self.lines_from_bronze()))
        changed = self.store.staged("sales_info", silver.sales_info(self.changed_lines(self._mark("sales_info"))))
        return self.store.write("sales_info", upsert(self._target("sales_info", changed), changed, "unique_id"))

    def refresh_silver(self, name: str, mode: str = "upsert") -> int:
        """Refresh a model that reads sales_info.

        ``upsert`` removes every row of a changed sale (keys taken before the
        status filter) and inserts the sale's new rows. ``append`` inserts the
        rows at or after the mark without matching keys, then applies the
        model's status delete to the whole table.
        """
        sales = self.store.read("sales_info")
        if not self.store.exists(name):
            return self.store.write(name, self.silver_rows(name, sales))
        changed = changed_rows(sales, self._mark(name))
        delta = self.silver_rows(name, changed)
        target = self._target(name, delta)
        if mode == "append":
            return self.store.write(name, self._status_delete(name, append(target, delta)))
        # The changed sales are stored already; only their keys are needed as a table of known size.
        keys = self.store.staged(name, changed.select("unique_id"))
        return self.store.write(name, upsert(target, delta, "unique_id", changed=keys))

    @staticmethod
    def _status_delete(name: str, table: DataFrame) -> DataFrame:
        if name == "delivered_sales":
            return silver.delivered_only(table)
        if name == "cash_in_installments":
            return silver.cash_in_only(table)
        return table

    def rebuild_gold(self) -> int:
        return self.store.write(
            "seller_receivables",
            gold.seller_receivables(self.store.read("delivered_sales")),
            sort_by=gold.RECEIVABLES_ORDER,
        )

    def incremental_refresh(self) -> DataFrame:
        """Refresh all eleven models in dependency order; returns (model_name, row_count)."""
        counts = self.refresh_sales_sources()
        counts |= {name: self.refresh_bronze(name) for name in BRONZE_MODELS[4:]}
        counts["sales_info"] = self.refresh_sales_info()
        for name in ("sales_info_usd", "delivered_sales", "cash_in_installments"):
            counts[name] = self.refresh_silver(name)
        counts["seller_receivables"] = self.rebuild_gold()
        return self.row_counts(counts)

    def append_rerun_silver(self) -> DataFrame:
        """Rerun the silver models in append mode, then rebuild gold; returns the gold table.

        Each model appends the rows it would build (from the written bronze
        tables) stamped at or after its own table's latest ``updated_at``;
        the delivered and installment models then apply their status delete.
        Rows at the latest stamp are stored twice, and gold payouts inflate.
        """
        marks = {name: self._mark(name) for name in SILVER_MODELS}
        lines = changed_rows(silver.sales_info(self.lines_from_bronze()), min(marks.values()))
        lines = self.store.staged("sales_info", lines)
        for name, mark in marks.items():
            target = self.store.read(name)
            delta = self.silver_rows(name, changed_rows(lines, mark))
            self.store.write(name, self._status_delete(name, append(target, delta)))
        self.rebuild_gold()
        return self.store.read("seller_receivables")


# -- month-partitioned silver sales ---------------------------------------------------

ORDER_MONTH = "order_month"


def with_order_month(sales: DataFrame) -> DataFrame:
    return sales.withColumn(ORDER_MONTH, month_start(F.col("order_date")))


def write_month_partitioned(store: TableStore, table: str, sales: DataFrame) -> None:
    """Store sales partitioned by order month, one replaceable folder per month."""
    rows = with_order_month(sales)
    months = [str(r[0]) for r in rows.select(ORDER_MONTH).distinct().collect()]  # one row per month
    store.write_parts(table, rows, ORDER_MONTH, months)


def refresh_month_partitions(store: TableStore, table: str, sales_now: DataFrame) -> list[str]:
    """Refresh a month-partitioned sales table; rewrites only the months that changed.

    A month is affected when a sale changed at or after the table's mark lies
    in it now or lay in it before. Each affected month is rewritten in full
    from its kept rows plus the changed rows now in it; a month left empty is
    committed as removed. Returns the affected months.
    """
    target = store.read(table)
    mark = store.high_water_mark(table) or EMPTY_TARGET_MARK
    changed = store.staged(table, with_order_month(changed_rows(sales_now, mark)))
    keys = changed.select("unique_id").distinct()
    before = target.join(keys, "unique_id", "left_semi").select(ORDER_MONTH)
    affected = [
        str(r[0]) for r in before.unionByName(changed.select(ORDER_MONTH)).distinct().collect()  # bounded by months
    ]
    if not affected:
        return []
    in_affected = F.col(ORDER_MONTH).cast("string").isin(affected)
    kept = target.where(in_affected).join(keys, "unique_id", "left_anti")
    rewritten = kept.unionByName(changed.where(in_affected).select(*target.columns))
    store.write_parts(table, rewritten, ORDER_MONTH, affected)
    return sorted(affected)


def status_delete(table: DataFrame, keep_statuses) -> DataFrame:
    """Delete rows whose status is known and not in ``keep_statuses`` (a NULL status stays)."""
    return keep_unless(table, ~F.col("status").isin(*keep_statuses))
