"""Jobs that load pending uploads into a writable copy of the store."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook import entities
from tillbook.entities import ENTITIES, ORDER, Entity, read_by_folder
from tillbook.functions.conversion import DAY_FIRST_FORMATS, ISO_DATE_FORMAT
from tillbook.operators.frames import count_rows, cast_decimals_to_double
from tillbook.operators.loading import load_uploads
from tillbook.plans.store_quality import profile_tables
from tillbook.session import run_concurrently
from tillbook.sources.scratch import Scratch
from tillbook.sources.store import Store
from tillbook.sources.uploads import read_branch_lines, read_upload_lines
from tillbook.workflows import (
    corrections,
    gated_loads,
    key_enforcement,
    legacy_load,
    load_runs,
)


def create_store_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise a new store from the source tables, rerun the setup, and profile its tables."""
    store = Store(spark, Scratch(spark).path("store"))
    store.fill_from(Store(spark, data_dir))
    store.create_missing()
    tables = run_concurrently(spark, store.read_as_written, ENTITIES)
    return profile_tables({entity.table: df for entity, df in zip(ENTITIES, tables)})


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert valid uploaded customers with new keys and return the inserted rows."""
    return _load_entity(spark, data_dir, entities.CUSTOMER)


def load_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert valid uploaded categories with new keys and return the inserted rows."""
    return _load_entity(spark, data_dir, entities.CATEGORY)


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert valid uploaded products with new keys and return the inserted rows."""
    return _load_entity(spark, data_dir, entities.PRODUCT)


def load_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert valid uploaded promotions with new keys and return the inserted rows."""
    return _load_entity(spark, data_dir, entities.PROMOTION)


def load_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert valid uploaded addresses with new keys and return the inserted rows."""
    return _load_entity(spark, data_dir, entities.ADDRESS)


def load_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert valid uploaded shipments with new keys and return the inserted rows."""
    return _load_entity(spark, data_dir, entities.SHIPPING)


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert valid uploaded orders with new keys and return the inserted rows."""
    return _load_entity(spark, data_dir, entities.ORDER)


def load_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert valid uploaded subcategories with new keys and return the inserted rows."""
    return _load_entity(spark, data_dir, entities.SUBCATEGORY)


def load_provides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert valid uploaded seller offers with new keys and return the inserted rows."""
    return _load_entity(spark, data_dir, entities.PROVIDE)


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert valid uploaded reviews with new keys and return the inserted rows."""
    return _load_entity(spark, data_dir, entities.REVIEW)


def load_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert valid uploaded sellers with new keys and return the inserted rows."""
    return _load_entity(spark, data_dir, entities.SELLER)


def load_billings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert valid uploaded billing records with new keys and return the inserted rows."""
    return _load_entity(spark, data_dir, entities.BILLING)


def load_all_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all 12 entities and return a reconciliation report covering every input line."""
    store = Store.writable_copy(spark, data_dir)
    return load_runs.load_and_report(store, read_upload_lines(spark, data_dir))


def resume_stopped_load(
    spark: SparkSession, data_dir: str, stop_after: Entity = ORDER
) -> DataFrame:
    """Interrupt a load between an append and its report, rerun it twice, and count rows per run.

    Runs share no in-memory state: each reopens the store, and all counts are read from storage.
    """
    root = Scratch(spark).path("store")
    snapshots = []
    interrupted_load = partial(load_runs.load_until_stopped, stop_after=stop_after)
    for load_fn in (interrupted_load, load_uploads, load_uploads):
        store = Store(spark, root, data_dir)
        load_fn(store, read_upload_lines(spark, data_dir))
        snapshots.append(read_by_folder(store.read_additions))
    final = read_by_folder(store.read)
    first, second, third = snapshots
    return count_rows(
        "folder", first=first, second=second, third=third, final=final
    ).selectExpr(
        "folder",
        "first AS added_first",
        "second - first AS added_second",
        "third - second AS added_third",
        "final AS rows_after",
    )


def load_orders_week_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders in one batch per arrival week and return the inserted rows with their batch."""
    store = Store.writable_copy(spark, data_dir, keep_keys=True)
    return load_runs.load_weekly_batches(
        store, read_upload_lines(spark, data_dir), ORDER
    )


def load_orders_day_first_dates(
    spark: SparkSession,
    data_dir: str,
    formats: Sequence[str] = (ISO_DATE_FORMAT, *DAY_FIRST_FORMATS),
) -> DataFrame:
    """Load orders, normalising day-first dates from spreadsheet exports."""
    store = Store.writable_copy(spark, data_dir)
    lines = read_upload_lines(spark, data_dir)
    return load_runs.load_with_date_formats(store, lines, ORDER, "order_date", formats)


def load_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load in strict mode, rejecting an entity's entire upload if any line is invalid."""
    store = Store.writable_copy(spark, data_dir)
    return gated_loads.load_all_or_nothing(store, read_upload_lines(spark, data_dir))


def load_branch_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a branch office's uploads in strict mode, accepting only fully valid folders."""
    store = Store.writable_copy(spark, data_dir)
    return gated_loads.load_all_or_nothing(store, read_branch_lines(spark, data_dir))


def load_clean_files_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each file as a whole, so that its sender can fix and resubmit it."""
    store = Store.writable_copy(spark, data_dir)
    return gated_loads.load_clean_files(store, read_upload_lines(spark, data_dir))


def load_with_literal_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with the unmodified legacy validation rules and compare against a standard load."""
    legacy = Store.writable_copy(spark, data_dir)
    standard = Store.writable_copy(spark, data_dir)
    return legacy_load.compare_with_standard(
        legacy, standard, read_upload_lines(spark, data_dir)
    )


def apply_corrections_with_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the updates that an insert-only load skips and return each row's version history."""
    corrected_store = Store(spark, output_dir or Scratch(spark).path("corrected"))
    lines = read_upload_lines(spark, data_dir)
    corrections.apply_corrections(Store(spark, data_dir), lines, corrected_store)
    return corrections.list_versions(corrected_store)


def enforce_store_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load uploads, rebuild the store enforcing key constraints, and list the quarantined rows."""
    source = Store.writable_copy(spark, data_dir)
    load_uploads(source, read_upload_lines(spark, data_dir))
    target = Store(spark, output_dir or Scratch(spark).path("rebuilt"))
    return key_enforcement.enforce_key_constraints(
        source, target, f"{target.root}/quarantine"
    )


def _load_entity(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    store = Store.writable_copy(spark, data_dir)
    [load_result] = load_uploads(store, read_upload_lines(spark, data_dir), [entity])
    return cast_decimals_to_double(load_result.added)
