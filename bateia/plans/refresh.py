"""End-to-end pipeline refresh: landing zone, raw, refined, gold, quality tables and reporting view."""

import logging
from collections.abc import Iterable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bateia.config import DEFAULT_RULES, Rules
from bateia.layers.model import SalesModel
from bateia.layers.view import VIEW_NAME
from bateia.operators.shape import aggregate, create_local_df, project, union_all
from bateia.plans.build import GOLD_TABLES, REFINED_TABLES, TABLE_SPECS, store_tables
from bateia.plans.ingest import SourceError, is_watched, load_feeds, refuse_emptying
from bateia.plans.views import publish_master_view
from bateia.quality.checks import store_quality_tables
from bateia.quality.gate import Rule, enforce_rules
from bateia.session import run_concurrently
from bateia.sources.feeds import LANDED_FEEDS, Feeds
from bateia.sources.landing import LandingZone, some_names
from bateia.sources.schemas import SOURCE_FILE
from bateia.storage import files
from bateia.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

SOURCE_FAULTS_TABLE = "source_faults"
SOURCE_REPORT_TABLE = "source_report"


def full_refresh(
    landing: str,
    warehouse: Warehouse,
    feeds: Feeds = LANDED_FEEDS,
    rules: Rules = DEFAULT_RULES,
    run_id: str | None = None,
    gate: Sequence[Rule] = (),
    allow_empty: bool = False,
    allow_incomplete: bool = False,
) -> DataFrame:
    """Rebuild all layers from the files under `landing` and return the row count of each published object.

    Fails without changes if a non-empty table's feed has no files (unless `allow_empty`) or a text file's
    header is missing a column (unless `allow_incomplete`). Each stage reads the previous stage's stored output,
    and a failure stops downstream stages. Tables are fully overwritten, so an interrupted run is safe to retry.
    A retry with the same `run_id` skips tables that were already published. Raw tables maintained by
    a stream are skipped. If any rule in `gate` fails, the gold layer is not rebuilt.
    """
    warehouse.create()
    if run_id:
        warehouse.register()
    files.make_folder(warehouse.spark, landing)
    zone, run_id = (
        LandingZone.scan(warehouse.spark, landing, feeds),
        run_id or uuid4().hex,
    )
    batch_feeds = [name for name in feeds if not is_watched(warehouse, name)]
    if not allow_empty:
        refuse_emptying(zone, warehouse, batch_feeds)
    if not allow_incomplete and (
        error_message := _format_source_faults(incomplete_files(zone, batch_feeds))
    ):
        raise SourceError(error_message)
    if zone.unclaimed().count:
        log.warning(
            "no feed claims these files, so they are not loaded: %s",
            some_names(zone.unclaimed().listing),
        )
    log.info("loading the raw layer from %s", landing)
    load_feeds(zone, warehouse, batch_feeds, run_id)
    raw_tables = [("raw", name, warehouse.raw.read_table(name)) for name in feeds]
    return union_all(
        project(df, layer=F.lit(layer), table_name=F.lit(name), row_count=F.count("*"))
        for layer, name, df in (
            *raw_tables,
            *build_layers(warehouse, rules, run_id, gate),
        )
    )


def build_layers(
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    run_id: str | None = None,
    gate: Sequence[Rule] = (),
) -> list[tuple[str, str, DataFrame]]:
    """Rebuild everything downstream of the stored raw tables. Returns (layer, name, DataFrame) per object."""
    log.info("building the refined layer")
    model = SalesModel(warehouse.spark, warehouse.raw.read_table, rules)
    model = store_tables(model, warehouse, REFINED_TABLES, run_id)
    if gate:
        enforce_rules(warehouse, model.table, gate)
    log.info("building the gold layer")
    model = store_tables(model, warehouse, GOLD_TABLES, run_id)
    log.info("running the quality checks and publishing the reporting view")
    extra_outputs = {
        **store_quality_tables(model, warehouse),
        VIEW_NAME: publish_master_view(model, warehouse),
    }
    return [
        *((spec.layer, name, model.table(name)) for name, spec in TABLE_SPECS.items()),
        *(("gold", name, df) for name, df in extra_outputs.items()),
    ]


def refresh_required_sources(
    landing: str,
    warehouse: Warehouse,
    feeds: Feeds = LANDED_FEEDS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite each raw table whose feed has files and no missing columns, and return a per-feed report.

    Other tables are left unchanged. If any feed is skipped, the run is marked as failed in the report's
    progress metadata and no downstream layer is built. `source_faults` lists the failing feeds and files.
    """
    spark, run_id = warehouse.spark, uuid4().hex
    zone = LandingZone.scan(spark, landing, feeds)
    empty_feeds = create_local_df(
        spark,
        [(name,) for name in feeds if not zone.files(name).count],
        "table_name string",
    )
    detected_faults = union_all(
        [incomplete_files(zone, feeds), empty_feeds], fill_missing=True
    )
    faults = warehouse.raw.write_table(detected_faults, SOURCE_FAULTS_TABLE)
    faults_by_feed = aggregate(
        project(faults, "table_name", SOURCE_FILE, column=F.explode("missing")),
        ["table_name"],
        files=F.count_distinct(SOURCE_FILE),
        columns=F.array_join(F.sort_array(F.collect_set("column")), ","),
    )
    incomplete_feeds = {
        name: (count, columns, "MISSING_COLUMNS")
        for name, count, columns in faults_by_feed.collect()
    }

    def get_feed_status(name: str) -> tuple:
        file_count = zone.files(name).count
        return (
            name,
            file_count,
            *incomplete_feeds.get(
                name, (0, None, "LOADED" if file_count else "NO_SOURCE")
            ),
        )

    def count_stored_rows(name: str) -> int:
        return (
            table.read().count() if (table := warehouse.raw.table(name)).exists() else 0
        )

    feed_statuses = list(map(get_feed_status, feeds))
    counts_before = run_concurrently(spark, count_stored_rows, feeds)
    loaded = load_feeds(
        zone,
        warehouse,
        [name for name, *_, status in feed_statuses if status == "LOADED"],
        run_id,
    )
    counts_after = run_concurrently(spark, count_stored_rows, feeds)
    has_failed = len(loaded) < len(feeds)
    report = create_local_df(
        spark,
        [
            (*feed_status, *counts)
            for feed_status, *counts in zip(feed_statuses, counts_before, counts_after)
        ],
        "table_name string, file_count bigint, incomplete_files bigint, missing_columns string, status string, "
        "rows_before bigint, rows_after bigint",
    )
    report = warehouse.raw.table(SOURCE_REPORT_TABLE).replace(
        report, progress={"run": run_id, "failed": has_failed}
    )
    if has_failed:
        log.error(
            "the load has failed, so the later layers stay as they are: %s",
            _format_source_faults(faults),
        )
    else:
        build_layers(warehouse, rules, run_id)
    return report


def incomplete_files(zone: LandingZone, feed_names: Iterable[str]) -> DataFrame:
    """Return the `table_name`, path and `missing` columns of the given feeds' files with incomplete headers."""
    schema = f"table_name string, {SOURCE_FILE} string, missing array<string>"
    results = [create_local_df(zone.listing.sparkSession, [], schema)]
    for name in feed_names:
        feed = zone.feeds[name]
        feed_files = zone.files(name)
        if feed_files.count and (headers := feed.headers(feed_files)) is not None:
            results.append(
                project(
                    headers,
                    SOURCE_FILE,
                    table_name=F.lit(name),
                    missing=feed.missing_columns("names"),
                )
            )
    return union_all(results).filter(F.size("missing") > 0)


def _format_source_faults(faults: DataFrame) -> str:
    missing_columns_message = F.concat(
        SOURCE_FILE, F.lit(" does not give "), F.array_join("missing", ", ")
    )
    return some_names(
        faults,
        F.coalesce(
            missing_columns_message, F.concat("table_name", F.lit(" has no files"))
        ),
    )
