"""Lazy access to every layer of the shop, built from one landing root.

``ShopLayers(spark, root)`` reads the landed tables on demand and builds the
silver, quarantine and enriched DataFrames once per instance, so every job
that needs, say, silver orders and enriched orders shares one plan (and
Spark reuses the shared shuffles).  Nothing here triggers an action.

``ShopLayers.shared(spark, root)`` returns one instance per session and
landing root whose silver tables are persisted (memory, spilling to disk)
the first time a job computes them, so a session that runs many jobs over
the same landing zone cleanses and versions the raw loads once.  They are
built anew as soon as the landed files change.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from basketlake.plans import silver as S
from basketlake.session import ensure_utc
from basketlake.sources.landed import LANDED_COLUMNS, read_landed, table_path


_SHARED: dict[tuple[int, str, str], "ShopLayers"] = {}


def _landed_state(spark: SparkSession, root: str) -> frozenset[tuple[str, int, int, int]]:
    """Size, number of files and time of the last change of every landed table.

    The storage adds up a whole table in one call, however many files it has.
    """
    found = []
    for name in LANDED_COLUMNS:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            total = fs.getContentSummary(path)
            found.append((name, total.getLength(), total.getFileCount(), fs.getFileStatus(path).getModificationTime()))
    return frozenset(found)


class ShopLayers:
    def __init__(self, spark: SparkSession, root: str, as_of: dt.date | str = S.DEFAULT_AS_OF,
                 persist: bool = False):
        ensure_utc(spark)
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self._persist = persist
        self._kept: list[DataFrame] = []
        self.landed: frozenset = frozenset()

    @property
    def fingerprint(self) -> str:
        """A name for the state of the landed files that these layers were built from."""
        return hashlib.sha256(repr((self.root, str(self.as_of), sorted(self.landed))).encode()).hexdigest()[:16]

    def release(self) -> None:
        """Drop the persisted tables."""
        for df in reversed(self._kept):
            df.unpersist()
        self._kept.clear()

    @classmethod
    def shared(cls, spark: SparkSession, root: str, as_of: dt.date | str = S.DEFAULT_AS_OF) -> "ShopLayers":
        key, landed = (id(spark), root, str(as_of)), _landed_state(spark, root)
        layers = _SHARED.get(key)
        if layers is None or layers.spark is not spark or layers.landed != landed:
            if layers is not None and layers.spark is spark:
                layers.release()
            layers = cls(spark, root, as_of, persist=True)
            layers.landed = landed
            _SHARED[key] = layers
        return layers

    def _keep(self, df: DataFrame) -> DataFrame:
        if self._persist:
            self._kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def raw(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.root, name)

    # ------------------------------------------------------------------ silver
    @cached_property
    def category_specs(self) -> DataFrame:
        return self.raw("category_specs")

    @cached_property
    def customers(self) -> DataFrame:
        return self._keep(S.silver_customers(self.raw("customers"), self.as_of))

    @cached_property
    def products(self) -> DataFrame:
        return self._keep(S.silver_products(self.raw("products"), self.category_specs))

    @cached_property
    def campaigns(self) -> DataFrame:
        return self._keep(S.silver_campaigns(self.raw("campaigns")))

    @cached_property
    def checked_orders(self) -> DataFrame:
        return self._keep(S.checked_orders(self.raw("retail_orders"), self.customers, self.products, self.as_of))

    @cached_property
    def orders(self) -> DataFrame:
        return S.silver_orders_from_checked(self.checked_orders)

    @cached_property
    def enriched_orders(self) -> DataFrame:
        return S.enriched_from_checked(self.checked_orders)

    @cached_property
    def quarantined_orders(self) -> DataFrame:
        return S.quarantine_orders_from(self.raw("retail_orders"), self.checked_orders)

    @cached_property
    def checked_events(self) -> DataFrame:
        return self._keep(S.checked_events(self.raw("website_events"), self.customers))

    @cached_property
    def events(self) -> DataFrame:
        return S.silver_events_from_checked(self.checked_events)

    @cached_property
    def checked_order_campaigns(self) -> DataFrame:
        return self._keep(S.checked_order_campaigns(self.raw("order_campaigns"), self.orders, self.campaigns))

    @cached_property
    def order_campaigns(self) -> DataFrame:
        return S.silver_order_campaigns_from_checked(self.checked_order_campaigns)

    # ------------------------------------------------------------------ quarantine
    @cached_property
    def quarantined_customers(self) -> DataFrame:
        return S.quarantine_customers(self.raw("customers"), self.as_of)

    @cached_property
    def quarantined_products(self) -> DataFrame:
        return S.quarantine_products(self.raw("products"), self.category_specs)

    @cached_property
    def quarantined_campaigns(self) -> DataFrame:
        return S.quarantine_campaigns(self.raw("campaigns"))

    @cached_property
    def quarantined_events(self) -> DataFrame:
        return S.quarantine_events_from(self.checked_events)

    @cached_property
    def dropped_order_campaigns(self) -> DataFrame:
        from basketlake.operators.rules import split_valid
        return split_valid(self.checked_order_campaigns)[1]
