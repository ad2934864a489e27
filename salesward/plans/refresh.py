"""Publishing pipelines: load the star schema, refresh facts, refresh everything.

These wrap the plans with the steps a production run needs: checks before
anything is published, all tables of a step or none, and reruns that
reproduce identical tables and ids.  Each returns the names it published.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesward.operators.quality import Check, LoadRejected, assert_loadable
from salesward.plans import facts, feed, history, reports, star
from salesward.plans.append import append_feed
from salesward.schemas import PUBLISHED, STORED_SALES, conform
from salesward.sinks.publish import Tables, Warehouse

STAR_TABLES = ["products", "reps", "customers", "sales"]
#: Published beside them, for later appends and facts: listings of reps already loaded, files applied, numbers given.
APPEND_TABLES = ["rep_updates", "applied_files", "id_state"]
FACT_TABLES = ["product_facts", "rep_facts"]
_STORED = PUBLISHED | {"sales": STORED_SALES}
_NUMBERS = "struct<product_number: bigint, customer_number: bigint, sale_id: bigint>"


def load_checks(schema: star.StarSchema) -> list[Check]:
    """Rules a load must pass before anything is published."""
    return [
        Check("invalid roster rows", star.invalid_roster_rows(schema.rosters)),
        Check("rep key violations", star.rep_key_violations(schema.rosters)),
        Check("invalid sales rows", star.invalid_sales_rows(schema.transactions)),
    ]


def write_star_schema(tables: Tables, rep_records: DataFrame, txn_records: DataFrame) -> None:
    """Check the records and write products, reps, customers and sales, with the tables that later appends need."""
    schema = star.plan_star_schema(rep_records, txn_records)
    assert_loadable(load_checks(schema))
    rows = {name: conform(getattr(schema, name), _STORED[name]) for name in STAR_TABLES} | {
        "rep_updates": tables.spark.createDataFrame([], history.LISTING_SCHEMA),
        "applied_files": tables.spark.createDataFrame([], "path string, received_at timestamp"),
        "id_state": _state_row(tables, star.IdState(0, 0, 0), schema.state),
    }
    # The small tables are written beside the sales instead of one after the other.
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(tables.start, rows, rows.values()))


def load_star_schema(warehouse: Warehouse, rep_records: DataFrame, txn_records: DataFrame) -> list[str]:
    """Publish the star schema of the records: all tables, or none if a check fails."""
    tables = warehouse.new_tables()
    write_star_schema(tables, rep_records, txn_records)
    warehouse.publish(tables, STAR_TABLES + APPEND_TABLES)
    return STAR_TABLES


def _state_row(tables: Tables, before: star.IdState, after: star.IdState) -> DataFrame:
    return tables.spark.createDataFrame([(astuple(before), astuple(after))], f"before {_NUMBERS}, after {_NUMBERS}")


def _state_before(tables: Tables, batch: str) -> star.IdState:
    """The numbers given before a batch: as it found them if it was written before, else all that were given."""
    states = tables.spark.read.parquet(tables.path("id_state"))
    own = states.where(F.col("batch") == batch).select("before.*").first()
    largest = [F.max(f"after.{c}") for c in ("product_number", "customer_number", "sale_id")]
    return star.IdState(*(own or states.agg(*largest).first()))


def append_feed_files(tables: Tables, accepted: feed.FeedBatch, batch: str) -> None:
    """Append the accepted feed files that no other batch has applied, as one batch of every star table.

    Published rows are never rewritten.  A batch that is appended again, after
    a stop or by mistake, replaces its own partitions with the same rows and
    ids: the numbers it may use are noted before any row is written, and the
    sales come after the products and customers that they name.  Roster
    listings of reps already in the dimension go to ``rep_updates``: the reps
    key admits one row per rep number.  The facts follow the newest listing.
    """
    files = accepted.accepted.join(tables.read("applied_files", but=batch).select("path"), "path", "left_anti")
    txns = feed.accepted_transactions(accepted).join(files.select("path"), "path", "left_semi")
    rosters = feed.accepted_rosters(accepted).join(files.select("path"), "path", "left_semi")
    before = _state_before(tables, batch)
    appended = append_feed(tables.read("products", but=batch), tables.read("customers", but=batch), before, txns)
    tables.put("id_state", _state_row(tables, before, appended.state), batch)
    new_reps, rep_updates = history.split_listings(tables.read("reps", but=batch), rosters)
    rows = {"products": appended.products, "customers": appended.customers, "reps": new_reps, "sales": appended.sales}
    for name, added in rows.items():
        tables.put(name, conform(added, _STORED[name]), batch)
    tables.put("rep_updates", rep_updates, batch)
    tables.put("applied_files", files.select("path", "received_at"), batch)


def refresh_fact_tables(warehouse: Warehouse) -> list[str]:
    """Rebuild both fact tables from the published star schema, replacing them whole."""
    sales, products = warehouse.table("sales"), warehouse.table("products")
    reps = history.newest_reps(warehouse.table("reps"), warehouse.table("rep_updates"))
    return _publish(warehouse, {
        "product_facts": conform(facts.build_product_facts(sales, products, reps), PUBLISHED["product_facts"]),
        "rep_facts": conform(facts.build_rep_facts(sales, reps), PUBLISHED["rep_facts"]),
    }, partition_by=["sale_year"])


def _publish(warehouse: Warehouse, made: dict[str, DataFrame], partition_by: list[str] | None = None) -> list[str]:
    tables = warehouse.new_tables()
    for name, df in made.items():
        tables.create(name, df, partition_by)
    warehouse.publish(tables, list(made))
    return list(made)


def publish_feed_results(warehouse: Warehouse, batch: feed.FeedBatch) -> list[str]:
    """Publish accepted transaction rows, accepted roster rows and the quarantine."""
    return _publish(warehouse, {
        "feed_sales": feed.ingest_feed_folder(batch),
        "feed_reps": feed.accepted_rosters(batch).select(*feed.ROSTER_COLUMNS, "received_at"),
        "feed_quarantine": batch.rejected,
    })


def publish_reports(warehouse: Warehouse) -> list[str]:
    """Compute the four reports and their chart series from the published facts."""
    return _publish(warehouse, reports.run_reports(warehouse.table("product_facts"), warehouse.table("rep_facts")))


@dataclass
class RefreshResult:
    """What each step of a refresh did, as (step, status, detail), and the names it published."""

    steps: list[tuple[str, str, str]]
    published: list[str]


def warehouse_refresh(warehouse: Warehouse, rep_records: DataFrame, txn_records: DataFrame,
                      feed_files: DataFrame) -> RefreshResult:
    """The whole refresh: ingest feed files, load the star schema, append the
    accepted feed files, rebuild the facts and produce the reports.

    A rejected star load publishes nothing and stops the later steps; the
    tables published before stay current.  The rejection is reported as the
    load step's outcome rather than raised, so the feed results (and the
    quarantine that explains bad files) are still published.
    """
    batch = feed.screen_feed(feed_files)
    published = publish_feed_results(warehouse, batch)
    steps = [("ingest feed files", "published", "feed_sales, feed_reps, feed_quarantine")]
    try:
        # Readers never see the loaded records without the feed files.
        tables = warehouse.new_tables()
        write_star_schema(tables, rep_records, txn_records)
        append_feed_files(tables, batch, "feed")
        warehouse.publish(tables, STAR_TABLES + APPEND_TABLES)
    except LoadRejected as rejected:
        steps.append(("load star schema", "rejected", rejected.summary))
        for later in ("append feed files", "rebuild facts", "produce reports"):
            steps.append((later, "skipped", "the star load was rejected; earlier tables stay current"))
        return RefreshResult(steps, published)
    steps.append(("load star schema", "published", "products, reps, customers, sales"))
    steps.append(("append feed files", "published", "accepted feed files appended once"))
    published += STAR_TABLES + refresh_fact_tables(warehouse)
    steps.append(("rebuild facts", "published", "product_facts, rep_facts"))
    published += publish_reports(warehouse)
    steps.append(("produce reports", "published", "four reports and their chart series"))
    return RefreshResult(steps, published)


def published_sizes(warehouse: Warehouse, names: list[str]) -> DataFrame:
    """One row per published table with its row count (one lazy union)."""
    parts = [warehouse.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
             for name in sorted(names)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
