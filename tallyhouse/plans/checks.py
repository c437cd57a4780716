"""Validate archived CSV deliveries against the declared schema and constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model.operational import TABLES, TXNS
from tallyhouse.operators import record_checks
from tallyhouse.operators.records import typed_scan, drop_headers
from tallyhouse.sources.extract import Extract


def _read_records(spark: SparkSession, folder: str) -> DataFrame:
    return drop_headers(Extract(spark, folder).csv_archive())


def _declared_columns_sql() -> str:
    """Render the column definitions as rows of a VALUES list."""
    column_specs = [
        (
            table.name,
            position,
            field.name,
            field.type,
            field.length,
            field.nullable,
            field.unique,
        )
        + (
            field.references,
            list(field.allowed),
            field.bound is not None,
            field.not_before or field.differs_from,
        )
        for table in TABLES.values()
        for position, field in enumerate(table.fields, start=1)
    ]
    return ", ".join(
        f"({', '.join('NULL' if item is None else repr(item) for item in row)})"
        for row in column_specs
    )


_CELL_SQL = r'"(?:[^"]|"")*"|[^",\r\n]*'
_DAY_SQL = r"\d{4}-\d\d-\d\d"

# Defines the ``records``, ``cells``, ``rules`` and ``violations`` CTEs for the query that follows.
WITH_CELLS_SQL = rf"""
WITH RECURSIVE
declared(table_name, place, column_name, type, max_length, nullable, is_unique, parent, allowed, bounded, other)
    AS (VALUES {_declared_columns_sql()}),
widths AS (SELECT table_name, count(*) AS width FROM declared GROUP BY 1),
archive AS (SELECT * FROM csv_records JOIN widths USING (table_name)),
records AS MATERIALIZED (
    SELECT record_id, delivery_no, table_name,
        [if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), nullif(raw, ''))
            FOR raw IN regexp_extract_all(content || ',', '({_CELL_SQL}),', 1)] AS texts,
        len(texts) != width OR NOT regexp_full_match(content || ',', '(?:(?:{_CELL_SQL}),)+') AS malformed
    FROM archive WHERE record_no != 1),
cells AS MATERIALIZED (
    SELECT *, trim(cell, ' ') AS bare,
        CASE WHEN type = 'smallint' AND regexp_full_match(bare, '[+-]?\d+') THEN try_cast(bare AS SMALLINT)
            WHEN type LIKE 'decimal%' AND regexp_full_match(bare, '[+-]?\d+(\.\d+)?')
            THEN try_cast(regexp_extract(bare, '[^.]*(\.\d{{1,3}})?') AS DECIMAL(18, 2))
        END AS number,
        CASE WHEN bare NOT LIKE '0000%' AND (type = 'date' AND regexp_full_match(bare, '{_DAY_SQL}')
            OR type = 'timestamp_ntz'
            AND regexp_full_match(bare, '{_DAY_SQL}[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?'))
            THEN try_cast(bare AS TIMESTAMP)
        END AS moment,
        cell IS NOT NULL AND if(type = 'string', length(cell) > max_length, number IS NULL AND moment IS NULL)
            AS ill_typed,
        count(*) OVER (PARTITION BY delivery_no, table_name, place, cell) AS holders
    FROM (
        SELECT record_id, delivery_no, table_name, unnest(texts) AS cell, generate_subscripts(texts, 1) AS place
        FROM records WHERE NOT malformed)
    JOIN declared USING (table_name, place)),
rules AS (
    SELECT * FROM (
        SELECT table_name, column_name, unnest([
            if(place = 1, 'primary_key', if(nullable, NULL, 'not_null')), if(is_unique, 'unique', NULL),
            if(parent IS NULL, NULL, 'foreign_key'), if(len(allowed) > 0, 'domain', NULL),
            if(bounded, 'range', NULL), if(other IS NULL, NULL, 'row_rule')]) AS rule_kind
        FROM declared)
    WHERE rule_kind IS NOT NULL),
held AS (SELECT DISTINCT delivery_no, table_name || '.' || column_name AS parent, cell, TRUE AS is_held FROM cells),
other_cells AS (SELECT record_id, column_name AS other, cell AS other_cell, moment AS other_moment FROM cells),
violations AS MATERIALIZED (
    SELECT * FROM cells JOIN rules USING (table_name, column_name)
    LEFT JOIN held USING (delivery_no, parent, cell) LEFT JOIN other_cells USING (record_id, other)
    WHERE CASE rule_kind
        WHEN 'primary_key' THEN cell IS NULL OR holders > 1
        WHEN 'not_null' THEN cell IS NULL
        WHEN 'unique' THEN cell IS NOT NULL AND holders > 1
        WHEN 'foreign_key' THEN cell IS NOT NULL AND is_held IS NULL
        WHEN 'domain' THEN NOT list_contains(allowed, cell)
        WHEN 'row_rule' THEN if(type = 'string', cell = other_cell, moment < other_moment)
        WHEN 'range' THEN CASE
            WHEN column_name = 'date_of_birth' THEN moment <= TIMESTAMP '1900-01-01'
            WHEN column_name IN ('balance', 'fee_amount') THEN number < 0
            WHEN column_name IN ('amount', 'cashout_amount') THEN number <= 0
            WHEN column_name = 'expiry_month' THEN number < 1 OR number > 12
            WHEN column_name = 'expiry_year' THEN number < 2000 OR number > 2100 END END)"""


def csv_typed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw transaction records into typed rows, each flagged as ok, ill-typed or malformed."""
    return typed_scan(_read_records(spark, folder), TXNS)


def _typed_sql(column: str, value: str = "cell") -> str:
    return (
        f"max({value}) FILTER (column_name = '{column}' AND NOT ill_typed) AS {column}"
    )


CSV_TYPED_SCAN_SQL = f"""{WITH_CELLS_SQL}
SELECT record_id, r.delivery_no,
    CASE WHEN bool_or(malformed) THEN 'malformed' WHEN bool_or(ill_typed) THEN 'ill_typed' ELSE 'ok' END AS state,
    {_typed_sql("transaction_id")}, {_typed_sql("account_id")}, {_typed_sql("card_id")},
    {_typed_sql("reference_number")}, {_typed_sql("transaction_type")}, {_typed_sql("amount", "number")},
    {_typed_sql("currency_code", "rpad(cell, 3, ' ')")}, {_typed_sql("transaction_date", "moment")},
    {_typed_sql("updated_at", "moment")}, {_typed_sql("status")}, {_typed_sql("description")}
FROM records r LEFT JOIN cells USING (record_id) WHERE r.table_name = 'txns' GROUP BY 1, 2
"""


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    """Find malformed CSV records and cells that violate their declared type, length or precision."""
    return record_checks.check_types(_read_records(spark, folder))


CHECK_TYPES_SQL = f"""{WITH_CELLS_SQL}
SELECT record_id, delivery_no, table_name, column_name, if(type = 'string', 'too_long', 'bad_value') AS problem, cell
FROM cells WHERE ill_typed
UNION ALL SELECT record_id, delivery_no, table_name, '*', 'malformed', NULL FROM records WHERE malformed
"""


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find null CSV values in NOT NULL columns."""
    return record_checks.check_not_null(_read_records(spark, folder))


CHECK_NOT_NULL_SQL = f"""{WITH_CELLS_SQL}
SELECT record_id, delivery_no, table_name, column_name FROM violations WHERE rule_kind = 'not_null'
"""


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find null or duplicate primary keys per delivery, distinguishing exact duplicates from conflicting records."""
    return record_checks.check_primary_keys(_read_records(spark, folder))


CHECK_PRIMARY_KEYS_SQL = f"""{WITH_CELLS_SQL}
SELECT delivery_no, table_name, texts[1] AS key_value, count(*) AS records, count(DISTINCT texts) AS variants,
    min(record_id) AS first_record_id
FROM records WHERE NOT malformed GROUP BY 1, 2, 3 HAVING count(*) > 1 OR key_value IS NULL
"""


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find records with a duplicate email, account number, card number or reference number within a delivery."""
    return record_checks.check_unique_keys(_read_records(spark, folder))


CHECK_UNIQUE_KEYS_SQL = f"""{WITH_CELLS_SQL}
SELECT record_id, delivery_no, table_name, column_name, holders,
    min(record_id) OVER (PARTITION BY delivery_no, table_name, cell) AS first_record_id
FROM violations WHERE rule_kind = 'unique'
"""


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find records whose foreign keys have no matching parent in the same delivery."""
    return record_checks.check_foreign_keys(_read_records(spark, folder))


CHECK_FOREIGN_KEYS_SQL = f"""{WITH_CELLS_SQL}
SELECT record_id, delivery_no, table_name, column_name, cell, split_part(parent, '.', 1) AS parent_table
FROM violations WHERE rule_kind = 'foreign_key'
"""


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Find CSV values that are not among their column's allowed values."""
    return record_checks.check_domains(_read_records(spark, folder))


CHECK_DOMAINS_SQL = f"""{WITH_CELLS_SQL}
SELECT record_id, delivery_no, table_name, column_name, cell FROM violations WHERE rule_kind = 'domain'
"""


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Find out-of-range amounts, birth dates and expiry fields in CSV records."""
    return record_checks.check_ranges(_read_records(spark, folder))


CHECK_RANGES_SQL = f"""{WITH_CELLS_SQL}
SELECT record_id, delivery_no, table_name, column_name, cell FROM violations WHERE rule_kind = 'range'
"""


def check_row_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Find CSV records whose update time precedes their start time, and transfers to the source account."""
    return record_checks.check_row_rules(_read_records(spark, folder))


CHECK_ROW_RULES_SQL = f"""{WITH_CELLS_SQL}
SELECT record_id, delivery_no, table_name,
    if(table_name = 'transfers', 'self_transfer', 'updated_before_start') AS rule, cell, other_cell
FROM violations WHERE rule_kind = 'row_rule'
"""


def constraint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count checked records and violations per constraint and delivery, including constraints that pass."""
    archive_df = Extract(spark, folder).csv_archive()
    return record_checks.constraint_report(drop_headers(archive_df), archive_df)


CONSTRAINT_REPORT_SQL = f"""{WITH_CELLS_SQL}
SELECT delivery_no, table_name, rule_kind, column_name,
    coalesce(checked, 0) AS checked, coalesce(broken, 0) AS violations
FROM (SELECT *, unnest((SELECT list(DISTINCT delivery_no) FROM archive)) AS delivery_no FROM rules)
LEFT JOIN (SELECT delivery_no, table_name, count(*) AS checked FROM records WHERE NOT malformed GROUP BY ALL)
    USING (delivery_no, table_name)
LEFT JOIN (SELECT delivery_no, table_name, rule_kind, column_name, count(*) AS broken FROM violations GROUP BY ALL)
    USING (delivery_no, table_name, rule_kind, column_name)
"""


def delivery_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys added, removed or changed by each full export, exposing deletes that watermark-based loads miss."""
    archive_df = Extract(spark, folder).csv_archive()
    return record_checks.delivery_diff(drop_headers(archive_df), archive_df)


DELIVERY_DIFF_SQL = f"""{WITH_CELLS_SQL},
files AS (SELECT DISTINCT delivery_no, table_name, dense_rank() OVER (ORDER BY delivery_no) AS turn FROM archive),
keyed AS (
    SELECT turn, table_name, texts[1] AS key_value, list_sort(list(DISTINCT texts)) AS variants
    FROM records JOIN files USING (delivery_no, table_name)
    WHERE NOT malformed AND texts[1] IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT * FROM keyed
    FULL JOIN (SELECT turn + 1 AS turn, table_name, key_value, variants AS earlier FROM keyed)
        USING (turn, table_name, key_value))
SELECT delivery_no, table_name, key_value,
    CASE WHEN earlier IS NULL THEN 'added' WHEN variants IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM compared JOIN files USING (turn, table_name)
JOIN (SELECT turn + 1 AS turn, table_name FROM files) USING (turn, table_name)
WHERE variants IS DISTINCT FROM earlier
"""
