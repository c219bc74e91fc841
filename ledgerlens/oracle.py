"""Reference SQL (DuckDB dialect) of the queries whose result SQL can state,
keyed by query name. Each statement runs over views named after the
ledger tables and fixes the query's default arguments."""

from __future__ import annotations

from .operators import activity, chosen, funding, indicators, nft, nft_sales, nft_trades, populations
from .operators import rankings, reconciliation, rollup, supply, token_accounts, token_market, transactions
from .plans import day_tables, jobs, upkeep
from .sources import feeds, ledger, nft_legs

ORACLE_SQL: dict[str, str] = {
    "account_funding_origins": funding.ACCOUNT_FUNDING_ORIGINS_SQL,
    "ledger_reconciliation": reconciliation.LEDGER_RECONCILIATION_SQL,
    "nft_trade_history": nft_trades.NFT_TRADE_HISTORY_SQL,
    "ledger_hourly_rollup": rollup.LEDGER_HOURLY_ROLLUP_SQL,
    "population_arrivals": populations.POPULATION_ARRIVALS_SQL,
    "store_ledger_by_day": day_tables.STORE_LEDGER_BY_DAY_SQL,
    "active_developer_accounts": activity.ACTIVE_DEVELOPER_ACCOUNTS_SQL,
    "active_retail_accounts": activity.ACTIVE_RETAIL_ACCOUNTS_SQL,
    "active_smart_contracts": activity.ACTIVE_SMART_CONTRACTS_SQL,
    "active_accounts": activity.ACTIVE_ACCOUNTS_SQL,
    "active_ecdsa_accounts": activity.ACTIVE_ECDSA_ACCOUNTS_SQL,
    "active_ed25519_accounts": activity.ACTIVE_ED25519_ACCOUNTS_SQL,
    "total_accounts_by_key_type": populations.TOTAL_ACCOUNTS_BY_KEY_TYPE_SQL,
    "total_smart_contracts": populations.TOTAL_SMART_CONTRACTS_SQL,
    "total_erc20_accounts": populations.TOTAL_ERC20_ACCOUNTS_SQL,
    "total_erc1155_accounts": populations.TOTAL_ERC1155_ACCOUNTS_SQL,
    "total_erc_holder_accounts": populations.TOTAL_ERC_HOLDER_ACCOUNTS_SQL,
    "new_transactions": transactions.NEW_TRANSACTIONS_SQL,
    "new_category_transactions": transactions.NEW_CATEGORY_TRANSACTIONS_SQL,
    "total_category_transactions": transactions.TOTAL_CATEGORY_TRANSACTIONS_SQL,
    "total_transactions_resumed": transactions.TOTAL_TRANSACTIONS_RESUMED_SQL,
    "hbar_total_released": supply.HBAR_TOTAL_RELEASED_SQL,
    "hbar_market_cap": supply.HBAR_MARKET_CAP_SQL,
    "transactions_by_type": chosen.TRANSACTIONS_BY_TYPE_SQL,
    "transactions_per_period": chosen.TRANSACTIONS_PER_PERIOD_SQL,
    "transaction_fees_per_period": chosen.TRANSACTION_FEES_PER_PERIOD_SQL,
    "associated_transactions_per_period": chosen.ASSOCIATED_TRANSACTIONS_PER_PERIOD_SQL,
    "associated_transaction_fees_per_period": chosen.ASSOCIATED_TRANSACTION_FEES_PER_PERIOD_SQL,
    "fungible_token_transfers_per_period": chosen.FUNGIBLE_TOKEN_TRANSFERS_PER_PERIOD_SQL,
    "non_fungible_token_transfers_per_period": chosen.NON_FUNGIBLE_TOKEN_TRANSFERS_PER_PERIOD_SQL,
    "smart_contract_calls_per_period": chosen.SMART_CONTRACT_CALLS_PER_PERIOD_SQL,
    "active_accounts_per_period": chosen.ACTIVE_ACCOUNTS_PER_PERIOD_SQL,
    "active_nft_accounts": nft.ACTIVE_NFT_ACCOUNTS_SQL,
    "active_nft_builder_accounts": nft.ACTIVE_NFT_BUILDER_ACCOUNTS_SQL,
    "accounts_creating_nft_collections": nft.ACCOUNTS_CREATING_NFT_COLLECTIONS_SQL,
    "accounts_minting_nfts": nft.ACCOUNTS_MINTING_NFTS_SQL,
    "accounts_receiving_nfts": nft.ACCOUNTS_RECEIVING_NFTS_SQL,
    "accounts_sending_nfts": nft.ACCOUNTS_SENDING_NFTS_SQL,
    "nfts_minted": nft.NFTS_MINTED_SQL,
    "nfts_transferred": nft.NFTS_TRANSFERRED_SQL,
    "nft_holders": nft.NFT_HOLDERS_SQL,
    "total_nfts": nft.TOTAL_NFTS_SQL,
    "current_total_nfts": nft.CURRENT_TOTAL_NFTS_SQL,
    "current_nft_holders": nft.CURRENT_NFT_HOLDERS_SQL,
    "nft_sales_volume": nft.NFT_SALES_VOLUME_SQL,
    "nft_market_cap": nft.NFT_MARKET_CAP_SQL,
    "current_nft_market_cap": nft.CURRENT_NFT_MARKET_CAP_SQL,
    "accounts_associating_nfts": nft.ACCOUNTS_ASSOCIATING_NFTS_SQL,
    "nft_holders_per_period": nft.NFT_HOLDERS_PER_PERIOD_SQL,
    "active_nft_account_cohorts": nft.ACTIVE_NFT_ACCOUNT_COHORTS_SQL,
    "refresh_nft_account_cohorts_weekly": nft.REFRESH_NFT_ACCOUNT_COHORTS_WEEKLY_SQL,
    "nft_collection_sales_volume_total": nft_sales.NFT_COLLECTION_SALES_VOLUME_TOTAL_SQL,
    "nft_collection_sales_volume": nft_sales.NFT_COLLECTION_SALES_VOLUME_SQL,
    "nft_collection_sales_volume_legacy": nft_sales.NFT_COLLECTION_SALES_VOLUME_LEGACY_SQL,
    "top_fungible_tokens_erc": rankings.TOP_FUNGIBLE_TOKENS_ERC_SQL,
    "top_message_topics": rankings.TOP_MESSAGE_TOPICS_SQL,
    "native_token_market_history": token_market.NATIVE_TOKEN_MARKET_HISTORY_SQL,
    "erc_token_accounts": token_accounts.ERC_TOKEN_ACCOUNTS_SQL,
    "rebuild_nft_ownership": token_accounts.REBUILD_NFT_OWNERSHIP_SQL,
    "metric_store_audit": upkeep.METRIC_STORE_AUDIT_SQL,
    "nft_collection_sales_volume_by_period_range": nft_sales.NFT_COLLECTION_SALES_VOLUME_BY_PERIOD_RANGE_SQL,
    "trailing_window_indicators": indicators.TRAILING_WINDOW_INDICATORS_SQL,
    "refresh_transactions_last_24hrs": indicators.TRANSACTIONS_LAST_24HRS_SQL,
    "refresh_contract_transactions_last_24hrs": indicators.CONTRACT_TRANSACTIONS_LAST_24HRS_SQL,
    "refresh_total_accounts_snapshot": indicators.TOTAL_ACCOUNTS_SNAPSHOT_SQL,
    "metric_cursors": jobs.METRIC_CURSORS_SQL,
    "metric_latest": jobs.METRIC_LATEST_SQL,
    "export_metric_csv": jobs.EXPORT_METRIC_CSV_SQL,
    "load_hbar_total_supply": jobs.LOAD_HBAR_TOTAL_SUPPLY_SQL,
    "load_network_tvl": jobs.LOAD_NETWORK_TVL_SQL,
    "load_stablecoin_marketcap": jobs.LOAD_STABLECOIN_MARKETCAP_SQL,
    "load_time_to_consensus": jobs.LOAD_TIME_TO_CONSENSUS_SQL,
    "load_transaction_metrics": jobs.LOAD_TRANSACTION_METRICS_SQL,
    "load_metrics_beta": jobs.LOAD_METRICS_BETA_SQL,
    "ledger_scan": ledger.LEDGER_SCAN_SQL,
    "nft_transfer_legs": nft_legs.NFT_TRANSFER_LEGS_SQL,
    "exchange_candles": feeds.EXCHANGE_CANDLES_SQL,
}
