"""Card expiry and usage audits, plus detection and masking of leaked card numbers."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.payments import is_expired
from tallyhouse.operators.combine import lookup_join
from tallyhouse.operators.star import key_by_reference

# Matches a full digit sequence, allowing a single space or hyphen between digits.
_DIGIT_SEQUENCE_PATTERN = r"[0-9](?:[ -]?[0-9])*+"

VISIBLE_DIGITS = 4


def expired_card_share(cards: DataFrame, as_of: date) -> DataFrame:
    """Return the share of cards that expired before the month of ``as_of``, by recorded status and overall."""
    count_exprs = (
        F.count("*").alias("cards"),
        F.count_if(is_expired(F.lit(as_of))).alias("expired"),
    )
    by_status = (
        cards.groupBy("status").agg(*count_exprs).selectExpr("'status' AS scope", "*")
    )
    overall = cards.agg(*count_exprs).selectExpr("'all' AS scope", "'' AS status", "*")
    return by_status.unionByName(overall).withColumn(
        "expired_share", F.try_divide("expired", "cards")
    )


def summarize_card_presence(txns: DataFrame, cashout: DataFrame) -> DataFrame:
    """Count transactions with and without a card, by type and cash-out channel ('' if there is none)."""
    return (
        txns.join(
            key_by_reference("cashout", cashout, "cashout_channel"),
            "reference_number",
            "left",
        )
        .groupBy(
            "transaction_type",
            F.coalesce("cashout_channel", F.lit("")).alias("cashout_channel"),
        )
        .agg(
            F.count("card_id").alias("with_card"),
            F.count_if(F.col("card_id").isNull()).alias("without_card"),
        )
    )


def audit_card_usage(txns: DataFrame, cards: DataFrame) -> DataFrame:
    """Return one row per transaction and failed card check: unknown, wrong account, not yet issued or expired."""
    card_lookup = cards.selectExpr(
        "card_id",
        "account_id AS card_account_id",
        "issued_at",
        "expiry_year",
        "expiry_month",
    )
    checks = {
        "unknown_card": F.expr("card_account_id IS NULL"),
        "other_account": F.expr("card_account_id != account_id"),
        "before_issue": F.expr("transaction_date < issued_at"),
        "after_expiry": is_expired("transaction_date"),
    }
    problem = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return (
        lookup_join(
            txns.filter("card_id IS NOT NULL"),
            card_lookup,
            "card_id",
            "left",
            spread_by="transaction_id",
        )
        .select(
            "transaction_id", problem.alias("problem"), "card_id", "status", "amount"
        )
        .filter("problem IS NOT NULL")
    )


def find_card_number_leaks(txns: DataFrame, cards: DataFrame) -> DataFrame:
    """Find cards whose full number appears in a transaction description and would leak into the warehouse.

    Candidate numbers are extracted and equi-joined to the cards, so the cost scales with text size
    rather than text size times card count. The output includes the card ID but never the card number.
    """
    card_lookup = cards.selectExpr(
        "card_number", "card_id", "account_id AS card_account_id"
    )
    candidates = _explode_card_candidates(
        txns,
        F.transform(_extract_digit_sequences(), _strip_separators),
        "transaction_id",
        "account_id",
    )
    return lookup_join(candidates, card_lookup, "card_number").selectExpr(
        "transaction_id", "card_id", "card_account_id = account_id AS own_card"
    )


def mask_card_numbers(txns: DataFrame, cards: DataFrame) -> DataFrame:
    """Return descriptions that leak card numbers, masking all but the last ``VISIBLE_DIGITS`` digits of each number.

    Card numbers are also detected within longer digit sequences, such as when followed by an expiry date.
    Other numbers, such as invoice numbers, are left unchanged.
    """
    lengths = F.lit(cards.agg(F.collect_set(F.length("card_number"))).first()[0]).cast(
        "array<int>"
    )
    windows = _flat_map(
        _extract_digit_sequences(), lambda written: _digit_windows(written, lengths)
    )
    candidates = _explode_card_candidates(
        txns, windows.number, "transaction_id", "description"
    )

    def mask_token(token: Column) -> Column:
        leaks = F.filter(
            _digit_windows(token, lengths),
            lambda window: F.array_contains("leaked", window.number),
        )
        masked_digits = F.aggregate(
            leaks, F.regexp_extract_all(token, F.lit("[0-9][ -]?"), 0), _mask_digits
        )
        return F.when(token.rlike("^[0-9]"), F.array_join(masked_digits, "")).otherwise(
            token
        )

    tokens = F.regexp_extract_all(
        "description", F.lit(f"{_DIGIT_SEQUENCE_PATTERN}|[^0-9]++"), 0
    )
    return (
        lookup_join(candidates, cards, "card_number", "left_semi")
        .groupBy("transaction_id", "description")
        .agg(F.collect_set("card_number").alias("leaked"))
        .select(
            "transaction_id",
            F.array_join(F.transform(tokens, mask_token), "").alias("description"),
        )
    )


def _digit_windows(written: Column, lengths: Column) -> Column:
    """Return sliding digit windows of each length, as structs of ``first`` (zero-based offset) and ``number``."""

    def build_windows(digits: Column, length: Column) -> Column:
        placeholders = F.array_repeat(F.lit(0), F.length(digits) - length + 1)
        return F.transform(
            placeholders,
            lambda _, i: F.struct(
                i.alias("first"), digits.substr(i + 1, length).alias("number")
            ),
        )

    return _flat_map(
        F.array(_strip_separators(written)),
        lambda digits: _flat_map(lengths, lambda n: build_windows(digits, n)),
    )


def _mask_digits(digits: Column, leak: Column) -> Column:
    """Mask one ``_digit_windows`` match in an array of digits, preserving each digit's trailing space or hyphen."""
    mask_end = leak.first + F.length(leak.number) - VISIBLE_DIGITS - 1
    return F.transform(
        digits,
        lambda digit, i: F.when(
            i.between(leak.first, mask_end), F.overlay(digit, F.lit("*"), 1)
        ).otherwise(digit),
    )


def _extract_digit_sequences() -> Column:
    return F.regexp_extract_all("description", F.lit(_DIGIT_SEQUENCE_PATTERN), 0)


def _explode_card_candidates(
    txns: DataFrame, numbers: Column, *keep_cols: str
) -> DataFrame:
    """Explode each description's distinct ``numbers`` into candidate ``card_number`` rows."""
    txns_with_digits = txns.filter(F.col("description").rlike("[0-9]"))
    return txns_with_digits.select(
        *keep_cols, F.explode(F.array_distinct(numbers)).alias("card_number")
    )


def _flat_map(items: Column, func: Callable[[Column], Column]) -> Column:
    return F.flatten(F.transform(items, func))


def _strip_separators(written: Column) -> Column:
    return F.translate(written, " -", "")
