"""Queries on settled transfers and the account graph they form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.reporting import export_report
from tallyhouse.operators import transfers
from tallyhouse.plans.common import MONTH_SQL, WITH_VERSIONS_SQL, current_facts
from tallyhouse.runtime.scratch import scratch_folder
from tallyhouse.sources.extract import Extract


def _snapshot_links(spark: SparkSession, folder: str) -> DataFrame:
    extract = Extract(spark, folder)
    return transfers.transfer_links(extract.table("txns"), extract.table("transfers"))


def _settled_sql(txns: str) -> str:
    return f"""(
        SELECT *, account_id AS source, destination_account_id AS target
        FROM {txns} JOIN transfers ON transfer_id = reference_number
        WHERE (status, transaction_type) = ('SETTLED', 'TRANSFER'))"""


_WITH_LINKS_SQL = f"""
WITH RECURSIVE
links AS MATERIALIZED (SELECT source, target, amount FROM {_settled_sql("txns")} WHERE source != target),
nodes AS (SELECT source AS account_id FROM links UNION SELECT target FROM links)"""


def transfer_inflows(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all recipient accounts by total settled transfer amount and export them in rank order."""
    ranking = transfers.inflow_ranking(
        current_facts(Extract(spark, folder), "transfers")
    )
    return export_report(ranking, scratch_folder(spark, "inflows"))


TRANSFER_INFLOWS_SQL = f"""{WITH_VERSIONS_SQL}
SELECT destination_account_id, count(*) AS transfers_received, count(DISTINCT account_id) AS senders,
    sum(amount)::DECIMAL(28, 2) AS total_received,
    row_number() OVER (ORDER BY sum(amount) DESC, destination_account_id) AS position
FROM wide_facts WHERE (status, transaction_type) = ('SETTLED', 'TRANSFER') GROUP BY 1
"""


def transfer_pair_netting(spark: SparkSession, folder: str) -> DataFrame:
    """Net the settled transfers between each pair of accounts by month and currency."""
    extract = Extract(spark, folder)
    return transfers.pair_netting(
        transfers.transfer_links(extract.current("txns"), extract.table("transfers"))
    )


TRANSFER_PAIR_NETTING_SQL = f"""{WITH_VERSIONS_SQL}
SELECT {MONTH_SQL}, currency_code, least(source, target) AS account_a, greatest(source, target) AS account_b,
    count(*) AS transfers, sum(if(source < target, amount, 0))::DECIMAL(28, 2) AS a_to_b,
    sum(if(source > target, amount, 0))::DECIMAL(28, 2) AS b_to_a,
    sum(if(source < target, amount, -amount))::DECIMAL(28, 2) AS net_amount
FROM {_settled_sql("current_txns")} WHERE source != target GROUP BY ALL
"""


def transfer_settlement_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact settlement delay percentiles by transfer method and month."""
    extract = Extract(spark, folder)
    return transfers.settlement_delay(
        transfers.settled_transfers(extract.current("txns"), extract.table("transfers"))
    )


TRANSFER_SETTLEMENT_DELAY_SQL = f"""{WITH_VERSIONS_SQL},
delays AS (
    SELECT transfer_method, {MONTH_SQL}, count(*) AS transfers,
        [d FOR d IN list_sort(list(epoch_us(settled_at) - epoch_us(transaction_date))) IF d >= 0] AS ordered
    FROM {_settled_sql("current_txns")} GROUP BY 1, 2)
SELECT transfer_method, month, transfers, transfers - len(ordered) AS negative_delays,
    ordered[(len(ordered) + 1) // 2] AS median_us, ordered[(95 * len(ordered) + 99) // 100] AS p95_us,
    ordered[-1] AS max_us
FROM delays
"""


def transfer_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the settled transfer graph to identify closed groups of accounts."""
    return transfers.components(_snapshot_links(spark, folder))


TRANSFER_COMPONENTS_SQL = f"""{_WITH_LINKS_SQL},
edges AS MATERIALIZED (SELECT source, target FROM links UNION SELECT target, source FROM links),
labels(account_id, component_id) USING KEY (account_id) AS (
    SELECT account_id, account_id FROM nodes
    UNION ALL
    SELECT target, min(l.component_id)
    FROM labels l JOIN edges ON source = l.account_id JOIN recurring.labels known ON known.account_id = target
    WHERE l.component_id < known.component_id GROUP BY 1),
turnover AS (
    SELECT component_id, sum(amount)::DECIMAL(28, 2) AS component_amount
    FROM links JOIN labels ON account_id = source GROUP BY 1)
SELECT account_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size, component_amount
FROM labels JOIN turnover USING (component_id)
"""


def transfer_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's PageRank in the transfer graph to measure importance beyond direct inflows."""
    return transfers.importance(_snapshot_links(spark, folder))


TRANSFER_PAGERANK_SQL = f"""{_WITH_LINKS_SQL},
shares AS MATERIALIZED (SELECT source, target, 1 / count(*) OVER (PARTITION BY source) AS share FROM links),
scores(iteration, account_id, score) AS (
    SELECT 0, account_id, 1 / count(*) OVER () FROM nodes
    UNION ALL
    SELECT iteration + 1, account_id,
        (0.15 + 0.85 * sum(if(account_id IN (SELECT source FROM links), 0, score)) OVER ()) / count(*) OVER ()
            + 0.85 * coalesce(received, 0)
    FROM scores LEFT JOIN (
        SELECT target AS account_id, sum(score * share) AS received
        FROM scores JOIN shares ON source = account_id GROUP BY 1) USING (account_id)
    WHERE iteration < 10)
SELECT account_id, score FROM scores WHERE iteration = 10
"""


def transfer_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Find the accounts reachable from suspended accounts in the settled transfer graph."""
    suspended_accounts = (
        Extract(spark, folder).table("accounts").filter("status = 'SUSPENDED'")
    )
    return transfers.downstream_accounts(
        _snapshot_links(spark, folder), suspended_accounts
    )


TRANSFER_REACH_SQL = f"""{_WITH_LINKS_SQL},
reached(account_id, hops, origin_id) USING KEY (account_id) AS (
    SELECT account_id, 0, account_id FROM accounts WHERE status = 'SUSPENDED'
    UNION ALL
    SELECT target, min(hops) + 1, min(origin_id) FROM reached JOIN links ON source = account_id
    WHERE target NOT IN (SELECT account_id FROM recurring.reached) GROUP BY 1)
SELECT * FROM reached
"""
