"""The store: a directory with one append-only Parquet table per entity."""

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tillbook import entities
from tillbook.entities import ENTITIES, Entity
from tillbook.session import run_concurrently
from tillbook.sources import files
from tillbook.sources.key_buckets import read_bucketed_keys
from tillbook.sources.literal import create_dataframe, parse_schema
from tillbook.sources.scratch import Scratch


@dataclass(frozen=True)
class Store:
    """Entity tables stored at ``<root>/<table>.parquet``. Each supports one writer at a time.

    Each append adds a single ``load=<id>`` directory to its table, which makes it atomic.

    If ``base`` is set, this store is a writable shallow clone of that store. Rows are immutable, so
    the clone shares the base's files and keeps only its own appends under ``root``. A store that is
    loaded only once can disable ``keep_keys``; see ``Store.keys``.
    """

    spark: SparkSession
    root: str
    base: str | None = None
    keep_keys: bool = True

    @classmethod
    def writable_copy(
        cls, spark: SparkSession, base: str, keep_keys: bool = False
    ) -> Self:
        """Create a shallow clone of the store at ``base`` that is deleted on application exit."""
        return cls(spark, Scratch(spark).path("store"), base, keep_keys)

    def create_missing(
        self, required_entities: Iterable[Entity] = ENTITIES
    ) -> list[Entity]:
        """Create missing tables, empty and with their declared schema; return their entities."""

        def create_table(entity: Entity) -> None:
            self._no_rows(entity).write.parquet(
                f"{self._own_path(entity)}/load=none", "ignore"
            )

        missing = [
            entity for entity in required_entities if not self._existing_paths(entity)
        ]
        run_concurrently(self.spark, create_table, missing)
        return missing

    def read(self, entity: Entity) -> DataFrame:
        """Read a snapshot of the table, excluding later appends. A missing table reads as empty."""
        paths = self._existing_paths(entity)
        if not paths and not files.exists(self.spark, self.base or self.root):
            raise FileNotFoundError(f"there is no store at {self.base or self.root}")
        return self._read_files(entity, paths)

    def read_additions(self, entity: Entity) -> DataFrame:
        """Read only the rows appended to a writable copy, excluding those of its base."""
        path = self._own_path(entity)
        return self._read_files(
            entity, [path] if files.exists(self.spark, path) else []
        )

    def read_as_written(self, entity: Entity) -> DataFrame:
        """Read the table with the schema inferred from its files instead of the declared one."""
        return self.spark.read.parquet(
            *self._existing_paths(entity), recursiveFileLookup=True
        )

    def keys(self, entity: Entity) -> DataFrame:
        """Return the table's keys, possibly with a few duplicates.

        With ``keep_keys``, they are read from a bucketed copy that joins without a shuffle.
        """
        keys_df = self.read(entity).select(entity.key)
        bucketed_path = f"{self.root}/_keys/{entity.table}"
        return (
            read_bucketed_keys(keys_df, bucketed_path)
            if self.keep_keys
            else keys_df.distinct()
        )

    def append(self, entity: Entity, df: DataFrame) -> DataFrame:
        """Append the declared columns of ``df``, matched by name, and read back the new rows."""
        with Scratch(self.spark, parent=self.root) as scratch:
            return self.prepare(entity, df, scratch)()

    def prepare(
        self, entity: Entity, df: DataFrame, scratch: Scratch
    ) -> Callable[[], DataFrame]:
        """Stage an append in a scratch directory inside the store and return its commit function.

        The commit is a single rename. Spark's append mode would move files one by one, including
        any that a crashed writer had left in the table's temporary directory.
        """
        load_dir = f"load={uuid.uuid4().hex}"
        observation = Observation()
        conformed_df = df.select(entity.columns).to(parse_schema(entity.schema))
        conformed_df.observe(observation, count("*").alias("rows")).write.parquet(
            scratch.path(load_dir)
        )

        def commit() -> DataFrame:
            # Spark writes a file even for an empty DataFrame; these would accumulate on idle runs.
            if not observation.get["rows"]:
                return self._no_rows(entity)
            target_path = f"{self._own_path(entity)}/{load_dir}"
            files.move(self.spark, scratch.path(load_dir), target_path)
            return self._read_files(entity, [target_path])

        return commit

    def adopt(self, entity: Entity, staged_dir: str) -> None:
        """Append a directory with the table's schema, staged inside the store, in a single rename.

        Does nothing if the directory is missing, as it is after a partitioned write of no rows.
        """
        if files.exists(self.spark, staged_dir):
            files.move(
                self.spark,
                staged_dir,
                f"{self._own_path(entity)}/load={uuid.uuid4().hex}",
            )

    def fill_from(self, source: "Store") -> None:
        """Create this store's tables and copy all rows from ``source`` into them unchanged.

        Spark combines small files on read, so copying also compacts the tables.
        """
        if any(map(self._existing_paths, ENTITIES)):
            raise FileExistsError(f"there is already a store at {self.root}")
        tables = [(entity, source.read(entity)) for entity in ENTITIES]
        self.create_missing()
        run_concurrently(self.spark, lambda table: self.append(*table), tables)

    def _own_path(self, entity: Entity) -> str:
        return f"{self.root}/{entity.table}.parquet"

    def _existing_paths(self, entity: Entity) -> list[str]:
        paths = [
            f"{store_dir}/{entity.table}.parquet"
            for store_dir in (self.base, self.root)
            if store_dir
        ]
        return [path for path in paths if files.exists(self.spark, path)]

    def _read_files(self, entity: Entity, paths: list[str]) -> DataFrame:
        if not paths:
            return self._no_rows(entity)
        return self.spark.read.schema(entity.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _no_rows(self, entity: Entity) -> DataFrame:
        return create_dataframe(self.spark, [], entity.schema)


def _table_property(entity: Entity) -> property:
    return property(lambda shop: shop.table(entity), doc=f"The rows of {entity.table}.")


class Shop:
    """The input tables for query plans, each opened lazily on first access and then reused.

    Accepts any reader function: ``Shop(store.read)``, or ``Shop(lambda e: spark.table(e.table))``.
    """

    customers = _table_property(entities.CUSTOMER)
    categories = _table_property(entities.CATEGORY)
    products = _table_property(entities.PRODUCT)
    promotions = _table_property(entities.PROMOTION)
    addresses = _table_property(entities.ADDRESS)
    shipments = _table_property(entities.SHIPPING)
    orders = _table_property(entities.ORDER)
    subcategories = _table_property(entities.SUBCATEGORY)
    offers = _table_property(entities.PROVIDE)
    reviews = _table_property(entities.REVIEW)
    sellers = _table_property(entities.SELLER)
    bills = _table_property(entities.BILLING)

    def __init__(self, read_table: Callable[[Entity], DataFrame]):
        self.table = cache(read_table)

    def pinned(self) -> Self:
        """Open all tables eagerly so that later plans see the same snapshot of the store."""
        for entity in ENTITIES:
            self.table(entity)
        return self

    def sql(self, statement: str) -> DataFrame:
        """Register each table as a temporary view under its name and run a SQL statement."""
        for entity in ENTITIES:
            self.table(entity).createOrReplaceTempView(entity.table)
        return self.orders.sparkSession.sql(statement)

    def replacing(self, target_entity: Entity, df: DataFrame) -> "Shop":
        """Return a copy of this ``Shop`` with one table replaced by ``df``."""
        return Shop(
            lambda entity: df if entity == target_entity else self.table(entity)
        )


def open_shop(spark: SparkSession, store_dir: str) -> Shop:
    """Return a ``Shop`` backed by the store at ``store_dir``."""
    return Shop(Store(spark, store_dir).read)
