"""Runnable jobs: each takes a Spark session and the folder holding the
ledger tables, runs one metric with its default arguments over the whole
tables, and returns the result DataFrame.

Jobs that change state (the metric store, snapshots, CSV exports) start
from the folder's ``metric`` table, write under the session's shared
folder (``spark.checkpoint.dir``), and return what they wrote. Where the
session sets ``spark.ledgerlens.home``, they continue from what is kept there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..constants import DEFAULT_END_NS, DEFAULT_NOW_NS
from ..functions.periods import HOUR_NS, bucket_start_value
from ..operators import activity, chosen, entities, fees, funding, indicators, nft, nft_sales, nft_trades, populations
from ..operators import rankings, reconciliation, revenue, supply, token_accounts, token_market, transactions, trends
from ..session import HOME, lasting_dir, run_dir
from ..sources import evm_logs, feeds
from ..sources.ledger import Ledger, ledger_scan
from ..sources.metric_csv import write_metric_csv
from ..sources.nft_legs import nft_transfer_legs
from . import day_tables, loads, schedule, upkeep
from .descriptions import descriptions_frame
from .store import MetricStore, catalog, cursors, import_metric_csv, latest, upsert_descriptions
from .summaries import Summaries
from .versions import read_newest, replace_table


def _ledger(spark: SparkSession, path: str) -> Ledger:
    return Ledger(spark, path)


def seeded_store(spark: SparkSession, path: str, purpose: str = "store") -> MetricStore:
    """The kept store, or one that starts from the folder's metric table, which
    is only read."""
    return MetricStore.open(spark, lasting_dir(spark, purpose), _ledger(spark, path).path("metric"))


def write_snapshot(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Replace a snapshot table as a whole and return it as written."""
    return replace_table(df, f"{lasting_dir(spark, 'snapshots')}/{name}")


# ---- sources -----------------------------------------------------------------

def ledger_scan_job(spark: SparkSession, path: str) -> DataFrame:
    return ledger_scan(_ledger(spark, path).txn)


def nft_transfer_legs_job(spark: SparkSession, path: str) -> DataFrame:
    return nft_transfer_legs(_ledger(spark, path).txn)


def exchange_candles_job(spark: SparkSession, path: str) -> DataFrame:
    """Candles of all venues; bad documents are set aside under the shared
    folder with a per-source count, and never stop the job."""
    docs = _ledger(spark, path).feed_document
    report = run_dir(spark, "feeds/candles")
    # Parse every document once; the candles and the set-aside documents
    # both read the staged rows.
    feeds.candle_rows(docs).write.parquet(f"{report}/parsed")
    rows = spark.read.parquet(f"{report}/parsed")
    feeds.set_aside_candle_documents(docs, rows).write.parquet(f"{report}/bad_documents")
    spark.read.parquet(f"{report}/bad_documents").groupBy("source").count().write.parquet(f"{report}/bad_counts")
    return feeds.latest_candles(rows)


def _count_skipped(spark: SparkSession, docs: DataFrame, source: str) -> None:
    feeds.skipped_feed_documents(docs, source).write.parquet(f"{run_dir(spark, 'feeds/' + source)}/skipped")


# ---- activity ----------------------------------------------------------------

def active_developer_accounts(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return activity.active_developer_accounts(lg.txn, lg.entity)


def active_retail_accounts(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return activity.active_retail_accounts(lg.txn, lg.entity)


def active_smart_contracts(spark: SparkSession, path: str) -> DataFrame:
    return activity.active_smart_contracts(_ledger(spark, path).contract_result)


def active_accounts(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return activity.active_accounts(lg.txn, lg.entity, lg.contract_result)


def active_ecdsa_accounts(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return activity.active_ecdsa_accounts(lg.txn, lg.entity)


def active_ed25519_accounts(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return activity.active_ed25519_accounts(lg.txn, lg.entity)


# ---- new entities ------------------------------------------------------------

def new_accounts(spark: SparkSession, path: str) -> DataFrame:
    return entities.new_accounts(_ledger(spark, path).entity)


def new_accounts_by_key_type(spark: SparkSession, path: str) -> DataFrame:
    return entities.new_accounts_by_key_type(_ledger(spark, path).entity)


def new_smart_contracts(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return entities.new_smart_contracts(lg.entity, lg.txn)


def nft_collections_created(spark: SparkSession, path: str) -> DataFrame:
    return entities.nft_collections_created(_ledger(spark, path).token)


def account_growth(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return entities.account_growth(lg.entity, lg.txn)


# ---- populations --------------------------------------------------------------

def total_accounts_by_key_type(spark: SparkSession, path: str) -> DataFrame:
    return populations.total_accounts_by_key_type(_ledger(spark, path).entity)


def total_smart_contracts(spark: SparkSession, path: str) -> DataFrame:
    return populations.total_smart_contracts(_ledger(spark, path).entity)


def total_erc20_accounts(spark: SparkSession, path: str) -> DataFrame:
    return populations.total_erc20_accounts(_ledger(spark, path).erc_token_transfer)


def total_erc1155_accounts(spark: SparkSession, path: str) -> DataFrame:
    return populations.total_erc1155_accounts(_ledger(spark, path).erc_token_transfer)


def total_erc_holder_accounts(spark: SparkSession, path: str) -> DataFrame:
    return populations.total_erc_holder_accounts(_ledger(spark, path).erc_token_transfer)


# ---- transactions, fees, supply --------------------------------------------------

def new_transactions(spark: SparkSession, path: str) -> DataFrame:
    return transactions.new_transactions(_ledger(spark, path).txn)


def new_category_transactions(spark: SparkSession, path: str) -> DataFrame:
    return transactions.new_category_transactions(_ledger(spark, path).txn)


def total_transactions_resumed(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return transactions.total_transactions_resumed(lg.txn, lg.metric)


def total_category_transactions(spark: SparkSession, path: str) -> DataFrame:
    return transactions.total_category_transactions(_ledger(spark, path).txn)


def network_fee(spark: SparkSession, path: str) -> DataFrame:
    return fees.network_fee(_ledger(spark, path).txn)


def avg_network_fee(spark: SparkSession, path: str) -> DataFrame:
    return fees.avg_network_fee(_ledger(spark, path).txn)


def network_tps(spark: SparkSession, path: str) -> DataFrame:
    return fees.network_tps(_ledger(spark, path).txn)


def avg_gas_used(spark: SparkSession, path: str) -> DataFrame:
    return fees.avg_gas_used(_ledger(spark, path).contract_result)


def avg_gas_used_by_type(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return fees.avg_gas_used_by_type(lg.contract_result, lg.txn)


def hbar_total_released(spark: SparkSession, path: str) -> DataFrame:
    return supply.hbar_total_released(_ledger(spark, path).crypto_transfer)


def avg_usd_conversion(spark: SparkSession, path: str) -> DataFrame:
    return supply.avg_usd_conversion(feeds.exchange_candles(_ledger(spark, path).feed_document))


def hbar_market_cap(spark: SparkSession, path: str) -> DataFrame:
    return supply.hbar_market_cap(_ledger(spark, path).metric)


# ---- chosen entities --------------------------------------------------------------

def transactions_by_type(spark: SparkSession, path: str) -> DataFrame:
    return chosen.transactions_by_type(_ledger(spark, path).txn)


def transactions_per_period(spark: SparkSession, path: str) -> DataFrame:
    return chosen.transactions_per_period(_ledger(spark, path).txn)


def transaction_fees_per_period(spark: SparkSession, path: str) -> DataFrame:
    return chosen.transaction_fees_per_period(_ledger(spark, path).txn)


def associated_transactions_per_period(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return chosen.associated_transactions_per_period(lg.txn, lg.contract_result, lg.token_transfer, lg.nft_history)


def associated_transaction_fees_per_period(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return chosen.associated_transaction_fees_per_period(
        lg.txn, lg.contract_result, lg.token_transfer, lg.nft_history)


def fungible_token_transfers_per_period(spark: SparkSession, path: str) -> DataFrame:
    return chosen.fungible_token_transfers_per_period(_ledger(spark, path).token_transfer)


def non_fungible_token_transfers_per_period(spark: SparkSession, path: str) -> DataFrame:
    return chosen.non_fungible_token_transfers_per_period(_ledger(spark, path).txn)


def smart_contract_calls_per_period(spark: SparkSession, path: str) -> DataFrame:
    return chosen.smart_contract_calls_per_period(_ledger(spark, path).contract_result)


def hcs_messages_per_period(spark: SparkSession, path: str) -> DataFrame:
    """Messages to all topics that the entity table knows."""
    topics = _ledger(spark, path).entity.filter(F.col("type") == "TOPIC").select("id")
    return chosen.hcs_messages_per_period(spark.read.parquet(f"{path}/topic_message.parquet"), topics)


def active_accounts_per_period(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return chosen.active_accounts_per_period(lg.token_transfer, lg.contract_result)


# ---- NFTs --------------------------------------------------------------------------

def nft_collection_sales_volume_total(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return nft_sales.nft_collection_sales_volume_total(lg.txn, lg.crypto_transfer, lg.token)


def nft_collection_sales_volume(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return nft_sales.nft_collection_sales_volume(lg.txn, lg.crypto_transfer, lg.token)


def nft_collection_sales_volume_by_period_range(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return nft_sales.nft_collection_sales_volume_by_period_range(lg.txn, lg.crypto_transfer, lg.token)


def nft_collection_sales_volume_legacy(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return nft_sales.nft_collection_sales_volume_legacy(lg.nft_history, lg.txn, lg.crypto_transfer)


def nft_sales_volume(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return nft.nft_sales_volume(lg.nft_history, lg.crypto_transfer)


def nft_market_cap(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return nft.nft_market_cap(lg.nft_history, lg.crypto_transfer)


def current_nft_market_cap(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return nft.current_nft_market_cap(lg.nft_history, lg.crypto_transfer)


def current_total_nfts(spark: SparkSession, path: str) -> DataFrame:
    return nft.current_total_nfts(_ledger(spark, path).nft)


def current_nft_holders(spark: SparkSession, path: str) -> DataFrame:
    return nft.current_nft_holders(_ledger(spark, path).nft)


def nft_holders_per_period(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return nft.nft_holders_per_period(lg.nft, lg.nft_history)


def active_nft_account_cohorts(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return nft.active_nft_account_cohorts(lg.nft, lg.nft_history, lg.token_account, lg.token)


def refresh_nft_account_cohorts_weekly(spark: SparkSession, path: str, now: int = DEFAULT_NOW_NS) -> DataFrame:
    lg = _ledger(spark, path)
    cohorts = nft.active_nft_account_cohorts(
        lg.nft, lg.nft_history, lg.token_account, lg.token, "week", nft.cohort_window(now), now)
    return write_snapshot(spark, nft.with_display_dates(cohorts), "nft_account_cohorts_weekly")


def active_nft_accounts(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return nft.active_nft_accounts(lg.nft, lg.nft_history, lg.token_account, lg.token)


def active_nft_builder_accounts(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return nft.active_nft_builder_accounts(lg.token, lg.nft, lg.nft_history)


def accounts_associating_nfts(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return nft.accounts_associating_nfts(lg.token_account, lg.token)


def accounts_creating_nft_collections(spark: SparkSession, path: str) -> DataFrame:
    return nft.accounts_creating_nft_collections(_ledger(spark, path).token)


def accounts_minting_nfts(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return nft.accounts_minting_nfts(lg.nft, lg.nft_history)


def accounts_receiving_nfts(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return nft.accounts_receiving_nfts(lg.nft, lg.nft_history)


def accounts_sending_nfts(spark: SparkSession, path: str) -> DataFrame:
    return nft.accounts_sending_nfts(_ledger(spark, path).nft_history)


def nfts_minted(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return nft.nfts_minted(lg.nft, lg.nft_history)


def nfts_transferred(spark: SparkSession, path: str) -> DataFrame:
    return nft.nfts_transferred(_ledger(spark, path).nft_history)


def nft_holders(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return nft.nft_holders(lg.nft, lg.nft_history)


def total_nfts(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return nft.total_nfts(lg.nft, lg.nft_history)


def rebuild_nft_ownership(spark: SparkSession, path: str) -> DataFrame:
    return token_accounts.nft_ownership(_ledger(spark, path).txn)


def erc_token_accounts(spark: SparkSession, path: str) -> DataFrame:
    return token_accounts.erc_token_accounts(_ledger(spark, path).erc_token_transfer)


# ---- rankings and indicators ----------------------------------------------------------

def top_fungible_tokens_erc(spark: SparkSession, path: str) -> DataFrame:
    return rankings.top_fungible_tokens_erc(_ledger(spark, path).erc_token_transfer)


def top_non_fungible_tokens_erc(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return rankings.top_non_fungible_tokens_erc(lg.erc_token_transfer, lg.crypto_transfer)


def top_fungible_tokens_hts(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return rankings.top_fungible_tokens_hts(lg.token, lg.token_transfer, spark.read.parquet(f"{path}/dex_spot_price.parquet"),
                                            spark.read.parquet(f"{path}/dex_candle.parquet"))


def top_non_fungible_tokens_hts(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return rankings.top_non_fungible_tokens_hts(lg.txn, lg.crypto_transfer, lg.token)


def top_message_topics(spark: SparkSession, path: str) -> DataFrame:
    return rankings.top_message_topics(spark.read.parquet(f"{path}/topic_message.parquet"), _ledger(spark, path).txn)


def native_token_market_history(spark: SparkSession, path: str) -> DataFrame:
    return token_market.native_token_market_history(
        _ledger(spark, path).token, spark.read.parquet(f"{path}/dex_spot_price.parquet"),
        spark.read.parquet(f"{path}/dex_candle.parquet"))


def trailing_window_indicators(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return indicators.trailing_window_indicators(lg.txn, lg.contract_result)


def growth_dashboard(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return indicators.growth_dashboard(lg.txn, lg.contract_result)


def refresh_transactions_last_24hrs(spark: SparkSession, path: str) -> DataFrame:
    return write_snapshot(spark, indicators.transactions_last_24hrs(_ledger(spark, path).txn),
                          "transactions_last_24hrs")


def refresh_contract_transactions_last_24hrs(spark: SparkSession, path: str) -> DataFrame:
    return write_snapshot(spark, indicators.contract_transactions_last_24hrs(_ledger(spark, path).txn),
                          "contract_transactions_last_24hrs")


def refresh_total_accounts_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return write_snapshot(spark, indicators.total_accounts_snapshot(_ledger(spark, path).entity),
                          "total_accounts_snapshot")


# ---- metric store ------------------------------------------------------------------------

def metric_cursors(spark: SparkSession, path: str) -> DataFrame:
    return cursors(_ledger(spark, path).metric)


def metric_latest(spark: SparkSession, path: str) -> DataFrame:
    return latest(_ledger(spark, path).metric)


def metric_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Stored metric names with their descriptions. Descriptions that were added
    to the kept table under other names stay."""
    kept = lasting_dir(spark, "descriptions")
    described = replace_table(upsert_descriptions(read_newest(spark, kept), descriptions_frame(spark)), kept)
    return catalog(_ledger(spark, path).metric, described)


def metric_store_audit(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return upkeep.audit(lg.metric, lg.txn)


def reload_metric_range(spark: SparkSession, path: str) -> DataFrame:
    store = seeded_store(spark, path)
    return store.replace(upkeep.reload_range(store.read(), _ledger(spark, path).txn)).read()


def load_hbar_total_supply(spark: SparkSession, path: str) -> DataFrame:
    store = seeded_store(spark, path)
    return store.upsert(supply.hbar_total_supply_rows(spark)).read()


def export_metric_csv(spark: SparkSession, path: str, name: str = "total_transactions",
                      period: str = "day") -> DataFrame:
    rows = _ledger(spark, path).metric.filter((F.col("name") == name) & (F.col("period") == period))
    target = f"{run_dir(spark, 'csv')}/{name}_{period}"
    write_metric_csv(rows, target)
    return spark.read.schema("name string, period string, timestamp_range string, total long").option(
        "header", True).csv(target)


def load_network_tvl(spark: SparkSession, path: str) -> DataFrame:
    docs = _ledger(spark, path).feed_document
    _count_skipped(spark, docs, "tvl")
    return seeded_store(spark, path).upsert(feeds.network_tvl_rows(docs)).read()


def load_stablecoin_marketcap(spark: SparkSession, path: str) -> DataFrame:
    docs = _ledger(spark, path).feed_document
    _count_skipped(spark, docs, "stablecoins")
    return seeded_store(spark, path).upsert(feeds.stablecoin_rows(docs)).read()


def load_time_to_consensus(spark: SparkSession, path: str, period: str = "hour") -> DataFrame:
    """Latency samples to metric rows, written as headed CSV, read back and
    merged into the store."""
    docs = _ledger(spark, path).feed_document
    _count_skipped(spark, docs, "latency")
    target = f"{run_dir(spark, 'csv')}/avg_time_to_consensus_{period}"
    write_metric_csv(feeds.latency_rows(docs, period), target)
    return import_metric_csv(seeded_store(spark, path), target).read()


def load_transaction_metrics(spark: SparkSession, path: str) -> DataFrame:
    store = seeded_store(spark, path)
    return store.upsert(transactions.hourly_payer_split(_ledger(spark, path).txn)).read()


# ---- loads ------------------------------------------------------------------------------

def _load(spark: SparkSession, path: str, period: str) -> DataFrame:
    # Summaries pay where they outlive the run.
    kept = Summaries.open(spark, lasting_dir(spark, "summaries")) if spark.conf.get(HOME, None) else None
    store, _ = loads.load_metrics(_ledger(spark, path), seeded_store(spark, path), period, summaries=kept)
    return store.read()


def ledger_hourly_rollup(spark: SparkSession, path: str, now: int = DEFAULT_NOW_NS) -> DataFrame:
    """Extend the stored hourly sums to ``now``; return those of complete hours."""
    kept = Summaries.open(spark, lasting_dir(spark, "summaries"))
    return kept.extend_hours(_ledger(spark, path), bucket_start_value(now, "hour") - 1).read().filter(
        F.col("start_ns") + HOUR_NS <= now)


def population_arrivals(spark: SparkSession, path: str, end: int = DEFAULT_END_NS) -> DataFrame:
    """Extend the stored arrivals to ``end``; return those up to it."""
    kept = Summaries.open(spark, lasting_dir(spark, "summaries"))
    return kept.extend_arrivals(_ledger(spark, path), end).read().filter(F.col("arrived_ns") <= end)


def store_ledger_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Lay the event tables out by day; return the manifest."""
    root = lasting_dir(spark, "days")
    return day_tables.store_by_day(_ledger(spark, path), root).select(*day_tables.MANIFEST)


def decode_evm_token_transfers(spark: SparkSession, path: str) -> DataFrame:
    """Decode the contract logs; those that look like transfers but can't be read
    are set aside in a table of their own, with the reason."""
    logs = _ledger(spark, path).table("contract_log")
    write_snapshot(spark, evm_logs.undecodable_logs(logs), "undecodable_logs")
    return evm_logs.evm_token_transfers(logs)


def ledger_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return reconciliation.ledger_reconciliation(lg.txn, **{name: lg.table(name) for name in (
        "crypto_transfer", "token_transfer", "contract_result", "erc_token_transfer", "topic_message")})


def network_revenue_usd(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return revenue.network_revenue_usd(lg.txn, feeds.exchange_candles(lg.feed_document))


def nft_trade_history(spark: SparkSession, path: str) -> DataFrame:
    lg = _ledger(spark, path)
    return nft_trades.nft_trade_history(lg.txn, lg.crypto_transfer, lg.token)


def account_funding_origins(spark: SparkSession, path: str) -> DataFrame:
    root = run_dir(spark, "funding")
    return funding.account_funding_origins(_ledger(spark, path).crypto_transfer, lambda rows: replace_table(rows, root))


def active_account_trends(spark: SparkSession, path: str, now: int = DEFAULT_NOW_NS) -> DataFrame:
    """Extend the stored active members to ``now`` and derive the daily history."""
    kept, today = Summaries.open(spark, lasting_dir(spark, "summaries")), bucket_start_value(now, "day")
    members = kept.extend_members(_ledger(spark, path), today - 1).read().filter(F.col("start_ns") < today)
    return trends.activity_trends(members, today)


def load_metrics_minute(spark: SparkSession, path: str) -> DataFrame:
    store, _ = loads.load_metrics_minute(_ledger(spark, path), seeded_store(spark, path))
    return store.read()


def load_metrics_hour(spark: SparkSession, path: str) -> DataFrame:
    return _load(spark, path, "hour")


def load_metrics_day(spark: SparkSession, path: str) -> DataFrame:
    return _load(spark, path, "day")


def load_metrics_week(spark: SparkSession, path: str) -> DataFrame:
    return _load(spark, path, "week")


def load_metrics_month(spark: SparkSession, path: str) -> DataFrame:
    return _load(spark, path, "month")


def load_metrics_quarter(spark: SparkSession, path: str) -> DataFrame:
    return _load(spark, path, "quarter")


def load_metrics_year(spark: SparkSession, path: str) -> DataFrame:
    return _load(spark, path, "year")


def load_metrics_init(spark: SparkSession, path: str) -> DataFrame:
    store, _ = loads.load_metrics_init(_ledger(spark, path), seeded_store(spark, path))
    return store.read()


def load_metrics_beta(spark: SparkSession, path: str) -> DataFrame:
    return loads.load_metrics_beta(_ledger(spark, path), seeded_store(spark, path)).read()


def run_metric_schedule(spark: SparkSession, path: str) -> DataFrame:
    store, _ = schedule.run_schedule(_ledger(spark, path), seeded_store(spark, path))
    return store.read()


# ---- streams ----------------------------------------------------------------------------

def stream_period_metrics(spark: SparkSession, path: str) -> DataFrame:
    from ..streaming import period_metrics as pm

    lg = _ledger(spark, path)
    store = seeded_store(spark, path)
    return pm.stream_period_metrics(spark, lg.path("txn"), store, lasting_dir(spark, "streams/period")).rows


def stream_active_accounts(spark: SparkSession, path: str) -> DataFrame:
    from ..streaming import period_metrics as pm

    lg = _ledger(spark, path)
    store = seeded_store(spark, path)
    return pm.stream_active_accounts(spark, lg.path("txn"), lg.path("contract_result"), lg.entity, store,
                                     lasting_dir(spark, "streams/active")).rows


def stream_running_totals(spark: SparkSession, path: str) -> DataFrame:
    from ..streaming import period_metrics as pm

    lg = _ledger(spark, path)
    store = seeded_store(spark, path)
    return pm.stream_running_totals(spark, lg.path("txn"), store, lasting_dir(spark, "streams/running")).rows


def stream_metric_rollup(spark: SparkSession, path: str) -> DataFrame:
    from ..streaming import period_metrics as pm

    return pm.stream_metric_rollup(spark, _ledger(spark, path).path("txn"), seeded_store(spark, path),
                                   lasting_dir(spark, "streams/rollup")).rows


# ---- reference SQL (DuckDB) of the store jobs, default arguments -------------------------

_UPSERT_SQL = """
WITH new AS ({rows}),
m AS (SELECT DISTINCT * FROM metric)
SELECT * FROM m
WHERE (name, period, start_ns, end_ns) NOT IN (SELECT (name, period, start_ns, end_ns) FROM new)
UNION ALL SELECT name, period, start_ns, end_ns, total FROM new
"""

METRIC_CURSORS_SQL = """
SELECT name, period, coalesce(max(end_ns), 0) AS cursor_ns FROM metric GROUP BY 1, 2
"""

METRIC_LATEST_SQL = """
SELECT name, period, start_ns, end_ns, total,
       make_timestamp(start_ns // 1000) AS start_date, make_timestamp(end_ns // 1000) AS end_date
FROM metric WHERE name = 'total_transactions' AND period = 'day'
ORDER BY start_ns DESC, end_ns DESC LIMIT 10
"""

EXPORT_METRIC_CSV_SQL = """
SELECT name, period, '[' || start_ns || ', ' || end_ns || ')' AS timestamp_range, total
FROM metric WHERE name = 'total_transactions' AND period = 'day'
"""

LOAD_HBAR_TOTAL_SUPPLY_SQL = _UPSERT_SQL.format(rows="""
  SELECT 'hbar_total_supply' AS name, p AS period, 1567296000000000000 AS start_ns,
         2000000000000000000 AS end_ns, 5000000000000000000 AS total
  FROM (SELECT unnest(['minute', 'hour', 'day', 'week', 'month', 'quarter', 'year']) AS p)""")

_DAILY_FEED_ROWS_SQL = """
  WITH d AS (SELECT fetched_at, body FROM feed_document
             WHERE source = '{source}' AND json_valid(body) AND json_type(body) = 'ARRAY'),
  e AS (SELECT fetched_at, unnest(json_extract(body, '$[*]')) AS el FROM d),
  v AS (SELECT fetched_at, TRY_CAST(json_extract_string(el, '$.date') AS DECIMAL(38,6)) AS date_s,
               TRY_CAST(json_extract_string(el, '{path}') AS DECIMAL(38,6)) AS value FROM e)
  SELECT '{name}' AS name, 'day' AS period, CAST(floor(date_s) AS BIGINT) * 1000000000 AS start_ns,
         CAST(floor(date_s) AS BIGINT) * 1000000000 + 86400000000000 AS end_ns,
         arg_max(CAST(round(value) AS BIGINT), fetched_at) AS total
  FROM v WHERE date_s IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2, 3, 4"""

LOAD_NETWORK_TVL_SQL = _UPSERT_SQL.format(rows=_DAILY_FEED_ROWS_SQL.format(
    source="tvl", path="$.tvl", name="network_tvl"))
LOAD_STABLECOIN_MARKETCAP_SQL = _UPSERT_SQL.format(rows=_DAILY_FEED_ROWS_SQL.format(
    source="stablecoins", path="$.totalCirculating.peggedUSD", name="stablecoin_marketcap"))

LOAD_TIME_TO_CONSENSUS_SQL = _UPSERT_SQL.format(rows="""
  WITH d AS (SELECT fetched_at, body FROM feed_document
             WHERE source = 'latency' AND json_valid(body) AND json_type(body) = 'ARRAY'),
  e AS (SELECT fetched_at, unnest(json_extract(body, '$[0].values[*]')) AS v FROM d),
  s AS (SELECT fetched_at, TRY_CAST(json_extract_string(v, '$[0]') AS DECIMAL(38,6)) AS sec,
               TRY_CAST(json_extract_string(v, '$[1]') AS DECIMAL(38,12)) AS value FROM e)
  SELECT 'avg_time_to_consensus' AS name, 'hour' AS period, CAST(floor(sec) AS BIGINT) * 1000000000 AS start_ns,
         (CAST(floor(sec) AS BIGINT) + 3600) * 1000000000 AS end_ns,
         arg_max(CAST(floor(value * 1000000000) AS BIGINT), fetched_at) AS total
  FROM s WHERE sec IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2, 3, 4""")

LOAD_TRANSACTION_METRICS_SQL = _UPSERT_SQL.format(rows="""
  WITH h AS (SELECT 1704067200000000000 + i * 3600000000000 AS start_ns
             FROM range(0, (1767225600000000000 - 1704067200000000000) // 3600000000000) r(i)),
  a AS (
    SELECT consensus_timestamp - consensus_timestamp % 3600000000000 AS start_ns,
           count(*) AS transactions, CAST(sum(charged_tx_fee) AS BIGINT) AS transaction_fees,
           count(*) FILTER (WHERE payer_account_id = 1459478) AS atma_transactions,
           CAST(sum(charged_tx_fee) FILTER (WHERE payer_account_id = 1459478) AS BIGINT) AS atma_transaction_fees,
           count(*) FILTER (WHERE payer_account_id <> 1459478) AS other_transactions,
           CAST(sum(charged_tx_fee) FILTER (WHERE payer_account_id <> 1459478) AS BIGINT) AS other_transaction_fees
    FROM txn WHERE consensus_timestamp >= 1704067200000000000 AND consensus_timestamp < 1767225600000000000
    GROUP BY 1),
  f AS (
    SELECT h.start_ns, coalesce(transactions, 0) AS transactions, transaction_fees,
           coalesce(atma_transactions, 0) AS atma_transactions, atma_transaction_fees,
           coalesce(other_transactions, 0) AS other_transactions, other_transaction_fees
    FROM h LEFT JOIN a USING (start_ns))
  SELECT name, 'hour' AS period, start_ns, start_ns + 3600000000000 AS end_ns, total
  FROM f UNPIVOT INCLUDE NULLS (total FOR name IN (transactions, transaction_fees, atma_transactions,
       atma_transaction_fees, other_transactions, other_transaction_fees))""")

LOAD_METRICS_BETA_SQL = _UPSERT_SQL.format(rows="""
  SELECT 'total_nfts' AS name, 'century' AS period, 0 AS start_ns, 1767225600000000000 AS end_ns,
         (SELECT count(DISTINCT (token_id, serial_number)) FROM nft WHERE deleted = false) AS total
  UNION ALL
  SELECT 'nft_holders', 'century', 0, 1767225600000000000,
         (SELECT count(DISTINCT account_id) FROM nft WHERE deleted = false)
  UNION ALL
  SELECT 'nft_market_cap', 'century', 0, 1767225600000000000,
         (SELECT CAST(sum(c.credits) AS BIGINT)
          FROM (SELECT token_id, serial_number, max(end_ns) AS t FROM nft_history
                WHERE spender IS NOT NULL GROUP BY 1, 2) l
          JOIN (SELECT consensus_timestamp AS t, sum(amount) AS credits FROM crypto_transfer
                WHERE amount > 0 GROUP BY 1) c USING (t))""")
