"""Incremental metric loads into the store.

For every metric of a period's set, the load reads the series' cursor (its
greatest stored ``end_ns``), computes the metric from the cursor to the
start of the period holding ``now``, drops open and empty ranges, and
upserts the rows. Metrics that produce several named series are computed
once per distinct cursor among their names. Each metric is staged on
its own, so a failing metric is reported and the others still load; the
staged rows are then upserted in one write. Market cap reads price and
supply as they stand after that upsert, and is written with it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..constants import DEFAULT_NOW_NS
from ..functions.periods import PERIODS, add_periods, bucket_start_value, check_period
from ..functions.series import as_store_rows
from ..operators import activity, entities, fees, nft, populations, rollup, supply, transactions
from ..sources.feeds import exchange_candles
from ..sources.ledger import Ledger
from ..sources.schemas import METRIC
from .store import MetricStore, cursors, expire, retention_cut, upsert
from .summaries import Summaries, days_between, hours_between


@dataclass
class LoadContext:
    ledger: Ledger
    store: DataFrame
    period: str
    now: int
    summaries: Summaries | None = None
    _candles: DataFrame | None = None

    @property
    def candles(self) -> DataFrame:
        if self._candles is None:
            self._candles = exchange_candles(self.ledger.feed_document)
        return self._candles


Builder = Callable[[LoadContext, int, int], DataFrame]


# Builders take stored summaries where a load has them and they can be cut at the
# series' cursor, else the ledger itself. Both give the same rows.

def _released(c: LoadContext, s: int, e: int) -> DataFrame:
    hours = hours_between(c.summaries, 0, e)
    if hours is None:
        return supply.hbar_total_released(c.ledger.crypto_transfer, c.period, s, e)
    flow = hours.filter("treasury_flow IS NOT NULL").select(
        "start_ns", F.col("treasury_flow").cast("decimal(38,0)").alias("flow"))
    return supply.hbar_total_released_from_flow(flow, c.period, s, e)


def _population(name: str, full: Builder) -> Builder:
    def build(c: LoadContext, s: int, e: int) -> DataFrame:
        if c.summaries is None or c.summaries.arrivals.covered < e:
            return full(c, s, e)
        arrived = c.summaries.arrivals.read().filter(F.col("population") == name)
        return populations.totals_of_arrivals(arrived, c.period, s, e).drop("name")
    return build


def _key_type_totals(c: LoadContext, s: int, e: int) -> DataFrame:
    if c.summaries is None or c.summaries.arrivals.covered < e:
        return populations.total_accounts_by_key_type(c.ledger.entity, c.period, s, e)
    arrived = c.summaries.arrivals.read().filter(F.col("population").isin(*populations.KEY_TYPE_TOTALS))
    return populations.totals_of_arrivals(arrived, c.period, s, e)


def _transaction_metrics(c: LoadContext, s: int, e: int) -> DataFrame:
    hours = hours_between(c.summaries, s, e)
    if hours is None:
        return transactions.period_transaction_metrics(c.ledger.scan("txn", s, e), c.period, s, e)
    return rollup.transaction_metrics(hours, c.period, s, e)


def _gas_metrics(c: LoadContext, s: int, e: int) -> DataFrame:
    hours = hours_between(c.summaries, s, e)
    if hours is None:
        return fees.gas_metrics(c.ledger.scan("contract_result", s, e), c.ledger.scan("txn", s, e), c.period, s, e)
    return rollup.gas_metrics(hours, c.period, s, e)


def _activity_metrics(c: LoadContext, s: int, e: int) -> DataFrame:
    days = days_between(c.summaries, s, e) if c.period != "hour" else None
    if days is None:
        return activity.activity_metrics(c.ledger.scan("txn", s, e), c.ledger.entity,
                                         c.ledger.scan("contract_result", s, e), c.period, s, e, c.now)
    return activity.activity_of_members(days, c.ledger.entity, c.period, c.now)


def _counted(c: LoadContext, s: int, e: int) -> DataFrame:
    hours = hours_between(c.summaries, s, e)
    return c.ledger.txn if hours is None else rollup.as_transactions(hours)


# Series computed on their own: name -> builder of (start_ns, end_ns, total).
_SINGLE: dict[str, Builder] = {
    "hbar_total_released": _released,
    "avg_usd_conversion": lambda c, s, e: supply.avg_usd_conversion(c.candles, c.period, s, e),
    "new_smart_contracts": lambda c, s, e: entities.new_smart_contracts(
        c.ledger.entity, c.ledger.txn, c.period, s, e),
    "nft_collections_created": lambda c, s, e: entities.nft_collections_created(c.ledger.token, c.period, s, e),
    "total_smart_contracts": _population("total_smart_contracts", lambda c, s, e: populations.total_smart_contracts(
        c.ledger.entity, c.period, s, e)),
    "total_erc20_accounts": _population("total_erc20_accounts", lambda c, s, e: populations.total_erc20_accounts(
        c.ledger.erc_token_transfer, c.period, s, e)),
    "total_erc1155_accounts": _population("total_erc1155_accounts", lambda c, s, e: populations.total_erc1155_accounts(
        c.ledger.erc_token_transfer, c.period, s, e)),
}

# Series computed together: group -> (names, builder of (name, start_ns,
# end_ns, total)); a group runs once per distinct cursor among its names.
_GROUPS: dict[str, tuple[tuple[str, ...], Builder]] = {
    # One scan of the transactions for all per-bucket transaction series.
    # Window-bounded builders read through Ledger.scan, which prunes day
    # partitions outside the window.
    "period_transaction_metrics": (transactions.TXN_BUCKET_SERIES, _transaction_metrics),
    # One reduction of the transactions for all activity series.
    "activity_metrics": (activity.ACTIVITY_SERIES, _activity_metrics),
    "gas_metrics": (fees.GAS_SERIES, _gas_metrics),
    "new_account_metrics": (entities.NEW_ACCOUNT_SERIES, lambda c, s, e: entities.new_account_metrics(
        c.ledger.entity, c.period, s, e)),
    "total_accounts_by_key_type": (populations.KEY_TYPE_TOTALS, _key_type_totals),
    "total_erc_holder_accounts": (tuple(populations.HOLDER_SERIES.values()),
                                  lambda c, s, e: populations.total_erc_holder_accounts(
                                      c.ledger.erc_token_transfer, c.period, s, e)),
    "total_transactions_resumed": (tuple(transactions.RESUMED_SERIES),
                                   lambda c, s, e: transactions.total_transactions_resumed(
                                       _counted(c, s, e), c.store, c.period, s, e)),
    "total_category_transactions": (tuple(transactions.FULL_TOTAL_SERIES),
                                    lambda c, s, e: transactions.total_category_transactions(
                                        _counted(c, 0, e), c.period, s, e)),
}

MARKET_CAP = "hbar_market_cap"

HOUR_SET = (
    "hbar_total_released", "avg_usd_conversion", MARKET_CAP,
    "active_developer_accounts", "active_retail_accounts", "active_smart_contracts", "active_accounts",
    "active_ecdsa_accounts", "active_ed25519_accounts",
    "network_fee", "avg_network_fee", "network_tps",
    "avg_gas_used", "avg_gas_used_contract_call", "avg_gas_used_contract_create", "avg_gas_used_ethereum_tx",
    "new_accounts", "new_ecdsa_accounts", "new_ecdsa_accounts_real_evm", "new_ed25519_accounts",
    "new_smart_contracts", "nft_collections_created",
    "new_transactions", *transactions.NEW_CATEGORY_SERIES,
)
DAY_SET = HOUR_SET + (
    "total_accounts", "total_ecdsa_accounts", "total_ed25519_accounts", "total_smart_contracts",
    "total_erc20_accounts", "total_erc1155_accounts", "total_erc721_accounts", "total_erc1400_accounts",
    "total_erc3643_accounts",
    "total_transactions", "total_crypto_transactions", "total_hcs_transactions",
    "total_hfs_transactions", "total_hscs_transactions", "total_hts_transactions", "total_other_transactions",
)
_NOT_WEEKLY = ("avg_usd_conversion", "network_fee", "avg_network_fee", "new_accounts", "new_ecdsa_accounts",
               "new_ed25519_accounts", "new_smart_contracts")
WEEK_SET = tuple(n for n in DAY_SET if n not in _NOT_WEEKLY)
_ERC_TOTALS = ("total_erc20_accounts", "total_erc1155_accounts", "total_erc721_accounts",
               "total_erc1400_accounts", "total_erc3643_accounts")
QUARTER_SET = tuple(n for n in WEEK_SET if n not in _ERC_TOTALS)
METRIC_SETS = {
    "minute": ("avg_usd_conversion",),
    "hour": HOUR_SET,
    "day": DAY_SET,
    "week": WEEK_SET,
    "month": WEEK_SET,
    "quarter": QUARTER_SET,
    "year": QUARTER_SET,
}


@dataclass
class LoadReport:
    period: str
    loaded: list[str] = field(default_factory=list)
    failed: dict[str, str] = field(default_factory=dict)


def _plans(ctx: LoadContext, names: tuple[str, ...], cursor: dict[str, int], end: int, close: str = "open"):
    """(label, names, thunk) for each computation the set needs; the thunk
    builds the metric's store rows from its cursor to ``end``. With
    ``close="calendar"`` a series' open last range is closed at its
    bucket's calendar end when that end is at or before ``end``, so a
    complete last bucket is stored now rather than one load later."""
    out = []
    for n in names:
        if n in _SINGLE:
            out.append((n, (n,), _SINGLE[n], False))
    for g, (members, fn) in _GROUPS.items():
        wanted = [m for m in members if m in names]
        by_cursor: dict[int, list[str]] = {}
        for m in wanted:
            by_cursor.setdefault(cursor.get(m, 0), []).append(m)
        for c, ms in sorted(by_cursor.items()):
            out.append((f"{g}@{c}", tuple(ms), fn, True))

    def thunk(fn, ms, named):
        def build() -> DataFrame:
            df = fn(ctx, cursor.get(ms[0], 0), end)
            df = df.filter(F.col("name").isin(*ms)) if named else df.withColumn("name", F.lit(ms[0]))
            if close == "calendar":
                cal = add_periods("start_ns", ctx.period, 1)
                df = df.withColumn("end_ns", F.coalesce(
                    F.col("end_ns"), F.when(cal <= F.lit(int(end)), cal)))
            return as_store_rows(df, None, ctx.period).filter(
                F.col("end_ns").isNotNull() & (F.col("end_ns") > F.col("start_ns")))
        return build

    return [(label, ms, thunk(fn, ms, named)) for label, ms, fn, named in out]


def _cursor_map(store: DataFrame, period: str, names) -> dict[str, int]:
    rows = cursors(store.filter((F.col("period") == period) & F.col("name").isin(*names))).collect()
    return {r["name"]: int(r["cursor_ns"]) for r in rows}


def _stage(build, path: str) -> str:
    build().write.mode("errorifexists").parquet(path)
    return path


def _stage_all(store: MetricStore, plans, report: LoadReport, parallelism: int = 8) -> DataFrame | None:
    """Plan and stage every metric's rows as its own Spark job - several at
    once from a small thread pool, so planning (analysis on the driver) and
    execution of small metrics overlap. A metric whose plan or job fails is
    reported and left out; the others still load. Staged files also cut
    each metric's lineage before the store write. Returns the staged rows."""
    if not plans:
        return None
    staging = f"{store.root}/_staging/{uuid.uuid4().hex}"
    staged = []
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(plans)))) as pool:
        futures = {pool.submit(_stage, build, f"{staging}/{k}"): (label, ms)
                   for k, (label, ms, build) in enumerate(plans)}
        for fut in as_completed(futures):
            label, ms = futures[fut]
            try:
                staged.append((ms, fut.result()))
            except Exception as exc:
                report.failed[label] = f"{type(exc).__name__}: {str(exc)[:500]}"
    if not staged:
        return None
    for ms, _ in sorted(staged):
        report.loaded.extend(ms)
    return store.spark.read.schema(METRIC).parquet(*[p for _, p in staged])


def load_frame(
    ledger: Ledger, store: MetricStore, period: str, now: int = DEFAULT_NOW_NS,
    names: tuple[str, ...] | None = None, close: str = "open", summaries: Summaries | None = None,
) -> tuple[DataFrame, LoadReport, bool]:
    """The store after loading ``period``'s set (or ``names``), as a frame
    not yet written, with the report and whether anything changed."""
    check_period(period)
    names = names if names is not None else METRIC_SETS[period]
    report = LoadReport(period)
    end = bucket_start_value(now, period)
    first = tuple(n for n in names if n != MARKET_CAP)
    current = store.read()
    if summaries is not None and period != "minute":
        summaries.extend(ledger, end)
    ctx = LoadContext(ledger, current, period, now, summaries)
    cursor = _cursor_map(current, period, first)
    if close not in ("open", "calendar"):
        raise ValueError("close is 'open' or 'calendar'")
    staged = _stage_all(store, _plans(ctx, first, cursor, end, close), report)
    after = upsert(current, staged) if staged is not None else current
    if MARKET_CAP in names:
        # Market cap reads price and supply as stored after the first pass. It
        # is staged like the others, so a failure in any row is reported and
        # leaves the rest to be written.
        caps = _stage_all(store, [(MARKET_CAP, (MARKET_CAP,), lambda: market_cap_rows(after, period, end))], report)
        if caps is not None:
            return upsert(after, caps), report, True
    return after, report, bool(report.loaded)


def load_metrics(
    ledger: Ledger, store: MetricStore, period: str, now: int = DEFAULT_NOW_NS,
    names: tuple[str, ...] | None = None, close: str = "open", summaries: Summaries | None = None,
) -> tuple[MetricStore, LoadReport]:
    """Load every metric of ``period``'s set (or ``names``) from its cursor to
    the start of the period holding ``now``. Returns the new store version
    and a report of loaded and failed metrics. ``close="calendar"`` stores a
    series' last complete bucket without waiting for the next one. With
    ``summaries``, only events since the last load are read where they suffice."""
    after, report, changed = load_frame(ledger, store, period, now, names, close, summaries)
    return (store.replace(after) if changed else store), report


def market_cap_rows(store: DataFrame, period: str, end: int) -> DataFrame:
    """Market cap rows from the given store state, from its own cursor to ``end``."""
    start = _cursor_map(store, period, (MARKET_CAP,)).get(MARKET_CAP, 0)
    return as_store_rows(supply.hbar_market_cap(store, period, start, end), MARKET_CAP, period).filter(
        F.col("end_ns").isNotNull() & (F.col("end_ns") > F.col("start_ns")))


def load_metrics_minute(ledger: Ledger, store: MetricStore, now: int = DEFAULT_NOW_NS,
                        retention_hours: int = 72) -> tuple[MetricStore, LoadReport]:
    """Minute prices, then removal of minute prices older than the
    retention, written as one new version."""
    after, report, _ = load_frame(ledger, store, "minute", now)
    cut = retention_cut(now, retention_hours)
    return store.replace(expire(after, "avg_usd_conversion", "minute", cut)), report


def load_metrics_init(ledger: Ledger, store: MetricStore, now: int = DEFAULT_NOW_NS) -> tuple[MetricStore, LoadReport]:
    """Backfill released supply, then market cap, for hour to year, each
    period ending at its own last boundary before ``now``. Treasury flows
    are aggregated per hour once and rolled up to every period; supply rows
    of all periods are stored in one write, then market cap in a second."""
    report = LoadReport("init")
    periods = PERIODS[1:]
    flow = supply.hourly_treasury_flow(ledger.crypto_transfer, bucket_start_value(now, "hour"))
    rows = None
    for period in periods:
        end = bucket_start_value(now, period)
        r = as_store_rows(supply.hbar_total_released_from_flow(flow, period, 0, end),
                          "hbar_total_released", period)
        rows = r if rows is None else rows.unionByName(r)
    store = store.upsert(rows.filter(F.col("end_ns").isNotNull() & (F.col("end_ns") > F.col("start_ns"))))
    report.loaded.extend(f"hbar_total_released/{p}" for p in periods)
    current = store.read()
    caps = None
    for period in periods:
        end = bucket_start_value(now, period)
        c = as_store_rows(supply.hbar_market_cap(current, period, 0, end), MARKET_CAP, period)
        caps = c if caps is None else caps.unionByName(c)
    store = store.upsert(caps.filter(F.col("end_ns").isNotNull() & (F.col("end_ns") > F.col("start_ns"))))
    report.loaded.extend(f"{MARKET_CAP}/{p}" for p in periods)
    return store, report


def load_metrics_beta(ledger: Ledger, store: MetricStore, now: int = DEFAULT_NOW_NS) -> MetricStore:
    """Current NFT count, holder count and market cap as all-time rows
    ``[0, now)``."""
    parts = [
        ("total_nfts", nft.current_total_nfts(ledger.nft, now)),
        ("nft_holders", nft.current_nft_holders(ledger.nft, now)),
        ("nft_market_cap", nft.current_nft_market_cap(ledger.nft_history, ledger.crypto_transfer, now)),
    ]
    rows = None
    for name, df in parts:
        r = as_store_rows(df, name, "century")
        rows = r if rows is None else rows.unionByName(r)
    return store.upsert(rows)
