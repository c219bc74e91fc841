"""Descriptions of the stored metrics, in this library's own words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# name -> (description, methodology), in this library's own words.
DESCRIPTIONS = {
    "active_accounts": ("Developer, retail and contract activity per period.",
                        "Sum of the three active counts for the same complete calendar period."),
    "active_developer_accounts": ("Accounts that paid for developer-type transactions.",
                                  "Distinct non-contract payers of successful developer-type transactions."),
    "active_retail_accounts": ("Accounts active without developer activity.",
                               "Distinct non-contract payers of successful transactions with no successful "
                               "developer transaction in the window."),
    "active_smart_contracts": ("Contracts that executed successfully.", "Distinct contract ids of successful results."),
    "active_ecdsa_accounts": ("Active accounts with ECDSA keys.", "Distinct payers whose public key is compressed ECDSA."),
    "active_ed25519_accounts": ("Active accounts with ED25519 keys.", "Distinct payers whose key is ED25519."),
    "avg_gas_used": ("Mean gas of successful executions.", "Exact mean of positive gas, rounded half away from zero."),
    "avg_gas_used_contract_call": ("Mean gas of contract calls.", "As avg_gas_used, for executions of type-7 transactions."),
    "avg_gas_used_contract_create": ("Mean gas of contract creations.",
                                     "As avg_gas_used, for executions of type-8 transactions."),
    "avg_gas_used_ethereum_tx": ("Mean gas of EVM transactions.", "As avg_gas_used, for executions of type-50 transactions."),
    "avg_network_fee": ("Mean fee per transaction.", "Exact mean of positive fees in tinybar, rounded."),
    "avg_usd_conversion": ("Exchange price of the native coin.", "Mean close of landed exchange candles x 10^5 USD."),
    "avg_time_to_consensus": ("Time from submission to consensus.", "Sampled latency in nanoseconds."),
    "hbar_market_cap": ("Market capitalisation.", "Stored price times released supply, in US cents."),
    "hbar_total_released": ("Released supply.", "Pre-history release minus the net flow of treasury accounts."),
    "hbar_total_supply": ("Total supply.", "A fixed 50 billion coins in tinybar."),
    "network_fee": ("Fees charged.", "Sum of charged fees in tinybar, any result."),
    "network_tps": ("Throughput.", "Transactions over the period's nominal seconds, rounded half to even."),
    "network_tvl": ("Total value locked.", "Landed daily value in whole USD."),
    "new_accounts": ("Accounts created.", "Accounts with a usable key by creation time."),
    "new_ecdsa_accounts": ("ECDSA accounts created.", "Accounts with a compressed ECDSA public key by creation time."),
    "new_ecdsa_accounts_real_evm": ("ECDSA accounts with their own EVM address.",
                                    "ECDSA accounts whose EVM address is not derived from the account id."),
    "new_ed25519_accounts": ("ED25519 accounts created.", "Accounts with an ED25519 key by creation time."),
    "new_smart_contracts": ("Contracts created by contract-create transactions.",
                            "Contracts created at the instant of a successful type-8 transaction."),
    "new_transactions": ("Transactions.", "Count of transactions, any type and result."),
    "new_crypto_transactions": ("Crypto transfer and account transactions.", "Count of crypto-service types."),
    "new_hcs_transactions": ("Consensus service transactions.", "Count of message and topic types 24-27."),
    "new_hfs_transactions": ("File service transactions.", "Count of file types 16-19."),
    "new_hscs_transactions": ("Smart contract service transactions.", "Count of contract types 7, 8, 9, 22 and 50."),
    "new_hts_transactions": ("Token service transactions.", "Count of token types."),
    "new_other_transactions": ("Other transactions.", "Count of the remaining listed network types."),
    "nft_collections_created": ("NFT collections created.", "Distinct NFT token ids by creation time."),
    "nft_holders": ("Accounts holding NFTs now.", "Distinct owners of existing NFTs, stored as an all-time row."),
    "nft_market_cap": ("Value of NFTs at their latest approved sale.",
                       "Credits of each NFT's latest approved transfer, summed, as an all-time row."),
    "stablecoin_marketcap": ("Stablecoin circulation.", "Landed daily circulating USD value, whole USD."),
    "total_accounts": ("Accounts to date.", "Running count of first account creations."),
    "total_ecdsa_accounts": ("ECDSA accounts to date.", "Running count of first ECDSA account creations."),
    "total_ed25519_accounts": ("ED25519 accounts to date.", "Running count of first ED25519 account creations."),
    "total_smart_contracts": ("Contracts to date.", "Running count of contract entities by creation time."),
    "total_erc20_accounts": ("ERC-20 holders to date.", "Running count of addresses by first ERC-20 receipt."),
    "total_erc1155_accounts": ("ERC-1155 holders to date.", "Running count of addresses by first ERC-1155 receipt."),
    "total_erc721_accounts": ("ERC-721 holders.", "Running count of addresses now holding ERC-721 tokens."),
    "total_erc1400_accounts": ("ERC-1400 holders.", "Running count of addresses now holding ERC-1400 tokens."),
    "total_erc3643_accounts": ("ERC-3643 holders.", "Running count of addresses now holding ERC-3643 tokens."),
    "total_nfts": ("NFTs existing now.", "Distinct undeleted NFTs, stored as an all-time row."),
    "total_transactions": ("Transactions to date.", "Running count resumed from the last stored total."),
    "total_crypto_transactions": ("Crypto transactions to date.", "Running count resumed from the last stored total."),
    "total_hcs_transactions": ("Message transactions to date.",
                               "Running count of types 27-29 resumed from the last stored total."),
    "total_hfs_transactions": ("File transactions to date.", "Running count over all history."),
    "total_hscs_transactions": ("Contract transactions to date.", "Running count over all history."),
    "total_hts_transactions": ("Token transactions to date.", "Running count over all history."),
    "total_other_transactions": ("Other transactions to date.", "Running count over all history."),
    "transactions": ("Transactions per hour.", "Gap-free hourly count."),
    "transaction_fees": ("Fees per hour.", "Gap-free hourly fee sum."),
    "atma_transactions": ("Transactions of the tracked payer per hour.", "Gap-free hourly count for one payer."),
    "atma_transaction_fees": ("Fees of the tracked payer per hour.", "Gap-free hourly fee sum for one payer."),
    "other_transactions": ("Transactions of all other payers per hour.", "Gap-free hourly count for the rest."),
    "other_transaction_fees": ("Fees of all other payers per hour.", "Gap-free hourly fee sum for the rest."),
}


def descriptions_frame(spark: SparkSession) -> DataFrame:
    rows = [(k, d, m) for k, (d, m) in sorted(DESCRIPTIONS.items())]
    return spark.createDataFrame(rows, "name string, description string, methodology string")
