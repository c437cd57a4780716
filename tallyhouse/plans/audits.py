"""Audit and profile the operational snapshot and its change feeds."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model.operational import DETAIL_TYPES, FEEDS, TABLES, TEXT
from tallyhouse.model.rules import DOMAIN, FOREIGN_KEY, RULES, Rule, get_rules
from tallyhouse.operators import audits, cards, constraints, profiles
from tallyhouse.operators.combine import union_by_name
from tallyhouse.plans.common import REPORTING_DATE
from tallyhouse.sources.extract import Extract

# Columns profiled to check whether amounts can be summed without grouping by currency or country.
CURRENCY_COLUMNS = {
    "accounts": ["currency_code"],
    "txns": ["currency_code"],
    "cashout": ["fee_currency", "cashout_currency"],
    "purchase": ["merchant_country"],
}

_EXPIRED_SQL = (
    f"(expiry_year, expiry_month) < ({REPORTING_DATE.year}, {REPORTING_DATE.month})"
)

# Defines the ``attached`` CTE: transactions joined to their detail rows, with the values that should match.
_WITH_DETAILS_SQL = """
WITH details(reference_number, detail_table, detail_type, detail_value) AS (
    SELECT purchase_id, 'purchase', 'PURCHASE', card_id FROM purchase
    UNION ALL SELECT cashout_id, 'cashout', 'CASHOUT', account_id FROM cashout
    UNION ALL SELECT transfer_id, 'transfers', 'TRANSFER', source_account_id FROM transfers),
attached AS (
    SELECT *, if(detail_table = 'purchase', card_id, account_id) AS txn_value
    FROM txns JOIN details USING (reference_number))"""


def _union_sql(selects: Iterable[str]) -> str:
    return "\nUNION ALL ".join(selects)


def load_audit_report(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Run the seven post-load audits and combine them into one report."""
    return audits.load_audit(Extract(spark, folder).tables(), as_of)


LOAD_AUDIT_REPORT_SQL = _WITH_DETAILS_SQL + _union_sql(
    [
        *(
            f"SELECT 1 AS audit, '{table}' AS check_name, count(*) AS n FROM {table}"
            for table in TABLES
        ),
        "SELECT 2, transaction_type, count(*) FROM txns GROUP BY 2",
        *(
            f"""SELECT 3, '{audits.MISSING_LABEL.format(kind)}', count(*) FROM txns WHERE transaction_type = '{kind}'
                AND reference_number NOT IN (SELECT {TABLES[table].key} FROM {table})"""
            for table, kind in DETAIL_TYPES.items()
        ),
        *(
            f"""SELECT 4, '{label}', count(*) FROM attached
                WHERE detail_table = '{table}' AND txn_value IS DISTINCT FROM detail_value"""
            for table, label in audits.MISMATCH_LABELS.items()
        ),
        "SELECT 5, 'fee_exceeds_amount', count(*) FILTER (fee_amount > cashout_amount) FROM cashout",
        f"SELECT 6, 'expired_cards', count(*) FILTER ({_EXPIRED_SQL}) FROM cards",
        "SELECT 7, transaction_type, count(*) - count(card_id) FROM txns GROUP BY 2",
    ]
)


def snapshot_constraint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count checked rows and violations per constraint in the snapshot, where no database enforces them."""
    return constraints.build_table_constraint_report(Extract(spark, folder).tables())


def _violations_sql(rule: Rule) -> str:
    table = rule.table.name
    field = rule.field
    column = f"t.{rule.field.name}"
    is_duplicate = (
        f"{column} IN (SELECT {field.name} FROM {table} GROUP BY 1 HAVING count(*) > 1)"
    )
    parent_keys = f"SELECT {rule.key.column} FROM {rule.key.table.name}"
    violation_predicates = {
        "primary_key": f"{column} IS NULL OR {is_duplicate}",
        "unique": is_duplicate,
        "foreign_key": f"{column} IS NOT NULL AND {column} NOT IN ({parent_keys})",
        "not_null": f"{column} IS NULL",
        "domain": f"{column} NOT IN {field.allowed}",
        "range": f"NOT {column} {field.bound}",
        "row_rule": (
            f"{column} < {field.not_before}"
            if field.not_before
            else f"{column} = {field.differs_from}"
        ),
    }
    return f"""
        SELECT '{table}' AS table_name, '{rule.kind}' AS rule_kind, '{field.name}' AS column_name,
            count(*) AS checked, count(*) FILTER ({violation_predicates[rule.kind]}) AS violations
        FROM {table} t"""


SNAPSHOT_CONSTRAINT_REPORT_SQL = _union_sql(map(_violations_sql, RULES))


def detail_exclusivity(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions that do not have exactly one detail row of the expected type."""
    return audits.check_detail_exclusivity(
        Extract(spark, folder).tables("txns", *DETAIL_TYPES)
    )


DETAIL_EXCLUSIVITY_SQL = f"""{_WITH_DETAILS_SQL},
kinds AS (
    SELECT transaction_id, transaction_type, [k FOR k IN list(detail_type) IF k IS NOT NULL] AS found,
        [k FOR k IN ['PURCHASE', 'CASHOUT', 'TRANSFER'] IF k = transaction_type] AS expected
    FROM txns LEFT JOIN details USING (reference_number) GROUP BY 1, 2)
SELECT transaction_id, transaction_type, 'PURCHASE' IN found AS has_purchase, 'CASHOUT' IN found AS has_cashout,
    'TRANSFER' IN found AS has_transfer,
    CASE WHEN found = [] THEN 'missing' WHEN transaction_type IN found THEN 'extra' ELSE 'wrong_type' END AS problem
FROM kinds WHERE found != expected
"""


def detail_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find detail rows whose card or account does not match the parent transaction."""
    return audits.find_detail_mismatches(
        Extract(spark, folder).tables("txns", *DETAIL_TYPES)
    )


DETAIL_MISMATCHES_SQL = f"""{_WITH_DETAILS_SQL}
SELECT transaction_id, detail_table, txn_value, detail_value FROM attached
WHERE txn_value IS DISTINCT FROM detail_value
"""


def snapshot_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphaned snapshot rows per foreign key, and how many the change feeds leave unresolved."""
    extract = Extract(spark, folder)
    return audits.summarize_orphans(
        extract.tables(), {name: extract.feed(name) for name in FEEDS}
    )


def _orphans_sql(rule: Rule) -> str:
    column, (parent, key) = rule.field.name, rule.field.references.split(".")
    orphan = f"child.{column} NOT IN (SELECT {key} FROM {parent})"
    unresolved = f"{orphan} AND child.{column} NOT IN (SELECT {key} FROM {FEEDS.get(parent, parent)})"
    return f"""
        SELECT '{rule.table.name}' AS table_name, '{column}' AS column_name, count({column}) AS checked,
            count({column}) FILTER ({orphan}) AS orphans, count(DISTINCT {column}) FILTER ({orphan}) AS missing_keys,
            count({column}) FILTER ({unresolved}) AS unresolved
        FROM {rule.table.name} child"""


SNAPSHOT_ORPHANS_SQL = _union_sql(map(_orphans_sql, get_rules(FOREIGN_KEY)))


def fee_exceeds_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Find cash-outs whose fee exceeds the cash-out amount or the parent transaction's amount."""
    extract = Extract(spark, folder)
    return audits.find_fees_exceeding_amount(
        extract.table("cashout"), extract.table("txns")
    )


FEE_EXCEEDS_AMOUNT_SQL = """
SELECT cashout_id, cashout_channel, fee_amount, cashout_amount, amount AS txn_amount,
    fee_amount > cashout_amount AS above_cashout_amount, coalesce(fee_amount > amount, FALSE) AS above_txn_amount
FROM cashout LEFT JOIN txns ON reference_number = cashout_id WHERE above_cashout_amount OR above_txn_amount
"""


def cashout_parent_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find cash-outs whose amount, currency or timestamp does not match the parent transaction."""
    extract = Extract(spark, folder)
    return audits.reconcile_cashouts(extract.table("cashout"), extract.table("txns"))


CASHOUT_PARENT_RECONCILIATION_SQL = """
SELECT cashout_id, transaction_id, (cashout_amount::DECIMAL(20, 2) - amount)::DECIMAL(28, 2) AS amount_gap,
    currency_code != cashout_currency OR currency_code != fee_currency AS currency_differs,
    epoch_us(cashout_date) - epoch_us(transaction_date) AS time_gap_us
FROM cashout JOIN txns ON reference_number = cashout_id
WHERE amount_gap != 0 OR currency_differs OR time_gap_us != 0
"""


def expired_card_share(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute the share of expired cards, overall and by recorded status."""
    return cards.expired_card_share(Extract(spark, folder).table("cards"), as_of)


EXPIRED_CARD_SHARE_SQL = f"""
SELECT if(grouping(c.status) = 1, 'all', 'status') AS scope, coalesce(c.status, '') AS status, count(*) AS cards,
    count(*) FILTER ({_EXPIRED_SQL}) AS expired, avg(({_EXPIRED_SQL})::INT) AS expired_share
FROM cards c GROUP BY ROLLUP (c.status)
"""


def card_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Count transactions with and without a card, by transaction type and cash-out channel."""
    extract = Extract(spark, folder)
    return cards.summarize_card_presence(
        extract.table("txns"), extract.table("cashout")
    )


CARD_PRESENCE_SQL = """
SELECT transaction_type, coalesce(cashout_channel, '') AS cashout_channel, count(card_id) AS with_card,
    count(*) - count(card_id) AS without_card
FROM txns LEFT JOIN cashout ON cashout_id = reference_number GROUP BY 1, 2
"""


def card_usage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions whose card was unknown, linked to another account, not yet issued or expired."""
    extract = Extract(spark, folder)
    return cards.audit_card_usage(extract.table("txns"), extract.table("cards"))


CARD_USAGE_AUDIT_SQL = """
SELECT * FROM (
    SELECT transaction_id, unnest([
            if(c.card_id IS NULL, 'unknown_card', NULL),
            if(c.account_id != t.account_id, 'other_account', NULL),
            if(transaction_date < issued_at, 'before_issue', NULL),
            if(expiry_year * 100000 + expiry_month < year(transaction_date) * 100000 + month(transaction_date),
                'after_expiry', NULL)]) AS problem,
        t.card_id, t.status, amount
    FROM txns t LEFT JOIN cards c ON c.card_id = t.card_id WHERE t.card_id IS NOT NULL)
WHERE problem IS NOT NULL
"""


def card_number_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find cards whose number appears in a transaction description."""
    extract = Extract(spark, folder)
    return cards.find_card_number_leaks(extract.table("txns"), extract.table("cards"))


CARD_NUMBER_LEAKS_SQL = r"""
SELECT DISTINCT transaction_id, c.card_id, c.account_id = t.account_id AS own_card
FROM (SELECT *, unnest(regexp_extract_all(description, '\d+(?:[ -]\d+)*')) AS written FROM txns) t
JOIN cards c ON card_number = regexp_replace(written, '\D', '', 'g')
"""


def masked_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return masked versions of the descriptions that contain a card number."""
    extract = Extract(spark, folder)
    return cards.mask_card_numbers(extract.table("txns"), extract.table("cards"))


def unused_domain_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows for each allowed value and flag the unused values."""
    table_names = {rule.table.name for rule in get_rules(DOMAIN)}
    return profiles.domain_usage(Extract(spark, folder).tables(*table_names))


UNUSED_DOMAIN_VALUES_SQL = _union_sql(
    f"""SELECT '{rule.table.name}' AS table_name, '{rule.field.name}' AS column_name, '{value}' AS value,
        count(*) AS row_count, count(*) = 0 AS unused FROM {rule.table.name} WHERE {rule.field.name} = '{value}'"""
    for rule in get_rules(DOMAIN)
    for value in rule.field.allowed
)


def value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile currencies and merchant countries, since the reports sum amounts regardless of currency."""
    return profiles.value_profile(
        Extract(spark, folder).tables(*CURRENCY_COLUMNS), CURRENCY_COLUMNS
    )


VALUE_PROFILE_SQL = _union_sql(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, coalesce({column}, '') AS value,
        {column} IS NULL AS is_null, count(*) AS row_count, count(*) / (SELECT count(*) FROM {table}) AS share
    FROM {table} GROUP BY {column}"""
    for table, columns in CURRENCY_COLUMNS.items()
    for column in columns
)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, distinct values, empty strings and maximum length for every operational column."""
    return profiles.column_profile(Extract(spark, folder).tables())


def _column_profile_sql(table: str, column: str, is_text: bool) -> str:
    empties, max_len = (
        (f"count(*) FILTER ({column} = '')", f"max(length({column}))")
        if is_text
        else ("NULL", "NULL")
    )
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
            count(*) - count({column}) AS nulls, count(DISTINCT {column}) AS distinct_values,
            count(DISTINCT {column}) = count({column}) AS is_unique,
            ({empties})::BIGINT AS empties, ({max_len})::INT AS max_length
        FROM {table}"""


COLUMN_PROFILE_SQL = _union_sql(
    _column_profile_sql(table.name, field.name, field.type == TEXT)
    for table in TABLES.values()
    for field in table.fields
)


def change_feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report row counts, duplicates, new IDs and late-arriving changes per batch, for review before loading."""
    extract = Extract(spark, folder)
    return union_by_name(
        profiles.feed_quality(extract.history(table), TABLES[table].key).select(
            F.lit(feed).alias("feed"), "*"
        )
        for table, feed in FEEDS.items()
    )


def _feed_quality_sql(table: str, feed: str, key: str) -> str:
    history = f"(SELECT *, 0 AS batch_no FROM {table} UNION ALL BY NAME FROM {feed})"
    return f"""
        SELECT '{feed}' AS feed, batch_no, count(*) AS row_count, count(DISTINCT change_id) AS changes,
            count(DISTINCT {key}) AS ids, count(DISTINCT {key}) FILTER (is_new) AS new_ids, prior_max,
            count(DISTINCT change_id) FILTER (updated_at <= prior_max) AS late_changes
        FROM (
            SELECT *, (SELECT max(updated_at) FROM {history} k WHERE k.batch_no < f.batch_no) AS prior_max,
                NOT EXISTS (FROM {history} k WHERE k.batch_no < f.batch_no AND k.{key} = f.{key}) AS is_new
            FROM {feed} f)
        GROUP BY batch_no, prior_max"""


CHANGE_FEED_QUALITY_SQL = _union_sql(
    _feed_quality_sql(table, feed, TABLES[table].key) for table, feed in FEEDS.items()
)
