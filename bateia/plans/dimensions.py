"""Upserts and history for the customer and product dimensions. Only changed keys are written."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.functions.text import is_missing, trim_only
from bateia.functions.times import to_utc_timestamp_ntz
from bateia.layers.model import SalesModel, Source, resolve_job_io
from bateia.layers.refined import CLIENT_ATTRIBUTES, build_dim_products, clean_clients
from bateia.operators.dedupe import dedupe
from bateia.operators.joins import drop_orphans
from bateia.operators.shape import aggregate, project
from bateia.operators.windows import MAX_GROUP_ROWS, GroupWindows, apply_group_windows
from bateia.plans.build import TABLE_SPECS, get_table_layer
from bateia.plans.loads import loaded_after, pending_batches
from bateia.sources.audit import drop_audit_columns
from bateia.sources.schemas import LOADED_AT
from bateia.sources.spreadsheets import stringify_source
from bateia.storage.scratch import materialize
from bateia.storage.tables import Table
from bateia.storage.warehouse import Warehouse

# A product's current version is the one that sorts highest on these columns.
PRODUCT_ATTRIBUTES = (
    "product_name",
    "category",
    "subcategory",
    "product_status",
    "price_reference",
    "currency",
)
PRODUCT_PRECEDENCE = ("last_api_update", *PRODUCT_ATTRIBUTES)


def merge_dim_clients(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the CRM workbook into the customer dimension and return each customer with its merge action.

    The target is the refined dimension used by reports. A customer's last workbook row overwrites all
    attributes; rows without an ID are quarantined. The merge is idempotent.
    """
    model, warehouse = resolve_job_io(spark, source, warehouse)
    table = Table(warehouse.refined, "refined_dim_clients", keys=["customer_id"])
    if not table.exists():
        table.replace(model.refined_dim_clients)

    workbook_df = stringify_source(model.raw("crm_workbook"), keep=("sheet_row",))
    is_id_missing = is_missing("customer_id", blank=True)
    warehouse.refined.write_table(
        workbook_df.filter(is_id_missing),
        "current_clients_quarantine",
        evolve_schema=True,
    )
    cleaned_df = clean_clients(
        workbook_df.filter(~is_id_missing), model.rules, sequence="sheet_row"
    )
    incoming_df = dedupe(cleaned_df, ["customer_id"], ["sheet_row"]).drop("sheet_row")

    attributes = F.struct(*CLIENT_ATTRIBUTES)
    previous_attributes = F.col("former")
    joined_df = incoming_df.join(
        project(table.read(), "customer_id", former=attributes), "customer_id", "left"
    )
    action = F.when(previous_attributes.isNull(), "inserted").when(
        previous_attributes != attributes, "updated"
    )
    changes_df = materialize(
        joined_df.withColumn("action", action)
        .drop("former")
        .filter(F.col("action").isNotNull())
    )
    table.apply(
        changes_df.drop("action").withColumn(
            LOADED_AT, to_utc_timestamp_ntz(F.current_timestamp())
        )
    )
    merged_df = drop_audit_columns(table.read()).join(
        changes_df.select("customer_id", "action"), "customer_id", "left"
    )
    return merged_df.fillna("unchanged", ["action"])


def merge_dim_products(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    batches: int = 2,
) -> DataFrame:
    """Upsert pending product dumps, in `batches` steps, into a table with one current row per product.

    Versions are ordered by update time, not ingestion time, so late-arriving data never overwrites a newer version.
    Rows without a product code are quarantined. The products are also restated in the stored refined
    and gold dimensions to keep the reporting view in sync.
    """
    model, warehouse = resolve_job_io(spark, source, warehouse)
    feed = "product_dump"
    table = Table(warehouse.refined, "current_products", keys=["product_id"])
    quarantine = Table(warehouse.refined, "current_products_quarantine")
    is_code_missing = is_missing("product.product_id", blank=True)
    for batch_df, checkpoint in pending_batches(table, feed, model.raw(feed), batches):
        # The quarantine is committed first, so its watermark may be ahead of the table's after an interrupted run.
        quarantine_watermark = quarantine.progress().get(feed)
        if quarantine_watermark is None or quarantine_watermark < checkpoint[feed]:
            quarantine.apply(
                batch_df.filter(is_code_missing & loaded_after(quarantine_watermark)),
                checkpoint,
            )
        versions_df = project(
            build_dim_products(batch_df.filter(~is_code_missing)),
            *PRODUCT_PRECEDENCE,
            product_id=F.upper("product_code"),
            first_loaded_at=LOADED_AT,
        )
        _replace_product_versions(model, warehouse, batch_df)
        table.merge(versions_df, _get_current_versions, checkpoint)
    return table.read()


def _replace_product_versions(
    model: SalesModel, warehouse: Warehouse, batch_df: DataFrame
) -> None:
    """Replace all stored versions of the products in `batch_df`. This operation is idempotent."""
    code = trim_only("product.product_id")
    versions_df = drop_orphans(
        model.raw("product_dump").withColumn("code", code),
        project(batch_df, code=code),
        "code",
    )
    restated_model = SalesModel(model.spark, lambda _: versions_df, model.rules)
    for name in ("refined_dim_products", "gold_dim_products"):
        table = get_table_layer(warehouse, name).table(
            name, keys=[TABLE_SPECS[name].id_column]
        )
        if table.exists():
            table.apply(restated_model.table(name))


def _get_current_versions(versions: DataFrame) -> DataFrame:
    current_df = aggregate(
        versions,
        ["product_id"],
        latest=F.max(F.struct(*PRODUCT_PRECEDENCE)),
        first_loaded_at=F.min("first_loaded_at"),
    )
    attributes = [f"latest.{name}" for name in (*PRODUCT_ATTRIBUTES, "last_api_update")]
    return current_df.select("product_id", *attributes, "first_loaded_at")


def dim_clients_history(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    batches: int = 2,
) -> DataFrame:
    """Maintain SCD Type 2 customer history with version numbers and validity periods.

    Pending CRM loads are processed in `batches` steps. Each batch closes superseded versions and
    inserts new ones; customers absent from the batch are not rewritten.
    """
    model, warehouse = resolve_job_io(spark, source, warehouse)
    table = Table(warehouse.refined, "dim_clients_history", keys=["customer_id"])
    for batch_df, checkpoint in pending_batches(
        table, "crm_customers", model.raw("crm_customers"), batches
    ):
        cleaned_df = clean_clients(batch_df, model.rules).withColumnRenamed(
            LOADED_AT, "valid_from"
        )
        table.merge(cleaned_df, client_versions, checkpoint)
    return table.read()


def client_versions(
    entries: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Build one SCD Type 2 version per CRM change. Ties on `valid_from` keep the highest-sorting attributes."""

    def build_versions(df: DataFrame, windows: GroupWindows) -> DataFrame:
        order_by = ["valid_from"]
        attributes = F.struct(*CLIENT_ATTRIBUTES)
        lagged_df = windows.previous(df, order_by, "former", attributes)
        changes_df = lagged_df.filter(~F.col("former").eqNullSafe(attributes)).drop(
            "former"
        )
        versioned_df = windows.running(changes_df, order_by, version=F.lit(1))
        return project(
            windows.following(versioned_df, order_by, "valid_to", F.col("valid_from")),
            "customer_id",
            F.col("version").cast("int"),
            *CLIENT_ATTRIBUTES,
            "valid_from",
            "valid_to",
            is_current=F.col("valid_to").isNull(),
        )

    deduped_df = dedupe(entries, ["customer_id", "valid_from"], CLIENT_ATTRIBUTES)
    return apply_group_windows(
        deduped_df, ["customer_id"], build_versions, max_group_rows
    )
