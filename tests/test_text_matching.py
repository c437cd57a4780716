"""Tests for merchant name resolution and for detecting and masking card numbers in free text."""

from tallyhouse.operators.cards import find_card_number_leaks, mask_card_numbers
from tallyhouse.operators.merchants import resolve_merchant_names
from tallyhouse.plans import estimates
from tests.building import card, create_df, purchase, txn
from tests.comparing import connect, collect_sorted

# (spelling, terminal ID) pairs for each merchant. The first spelling is the most frequent.
MERCHANTS = [
    [
        ("Café Nord", "t1"),
        ("CAFÉ NORD", None),
        ('"Cafe Nord"', None),
        ("Café Nord #2", "t9"),
        ("Café Nord, Ltd", None),
    ],
    [
        ("Fenda Threads", "t2"),
        ("Fenda Thread", None),
        ("Fedna Threads", "t2"),
        ("Fenda Threads Airport", "t2"),
    ],
    [("Fenva Threads", "t3")],
    [("Unrelated Kiosk", "t2")],
    [("Harbour Market", "t4")],
    [("Harbour Marks", "t5")],
    [("Harbour Mark", None)],
    [
        ("Quay Supermarket", "t6"),
        ("Quay Superma", "t7"),
        ("Quay S", ""),
        ("Qua", ""),
        ("Quay Supermarket 0042", "t8"),
    ],
    [("Ozo", "t10"), ("Ozzo", "t10")],
    [("Ax", "t10")],
    [("***", None)],
    [("", None)],
]


def test_spellings_are_grouped_only_with_sufficient_evidence(spark):
    occurrences = [
        spelling
        for spellings in MERCHANTS
        for spelling in spellings + spellings[:1] * len(spellings)
    ]
    rows = [
        purchase(merchant_name=name, terminal_id=terminal)
        for name, terminal in occurrences
    ]
    resolved = resolve_merchant_names(create_df(spark, "purchase", rows))
    assert collect_sorted(
        resolved, "merchant_name", "merchant", "spellings", "merchant_purchases"
    ) == sorted(
        (name, spellings[0][0], len(spellings), 2 * len(spellings))
        for spellings in MERCHANTS
        for name, _ in spellings
    )


def test_resolved_sample_merchants_match_terminal_id_prefixes(spark, data_dir):
    """Use the merchant ID prefix of the sample's terminal IDs as ground truth, since the resolver does not parse it."""
    sample_dir = str(data_dir / "sf0.1")
    ground_truth = connect(sample_dir).sql("""
        SELECT merchant_name, mode(split_part(terminal_id, '-', 1)) FROM purchase
        WHERE terminal_id IS NOT NULL GROUP BY 1""")
    id_by_name = dict(ground_truth.fetchall())
    resolved = [
        row
        for row in estimates.merchant_name_resolution(spark, sample_dir).collect()
        if row[0] in id_by_name
    ]
    remapped = [
        row
        for row in resolved
        if row.merchant != row.merchant_name and row.merchant in id_by_name
    ]
    correct_count = sum(
        id_by_name[row.merchant] == id_by_name[row.merchant_name] for row in remapped
    )
    assert correct_count >= 0.99 * len(remapped)
    assert correct_count >= 0.9 * (len(id_by_name) - len(set(id_by_name.values())))


def test_leaks_match_full_digit_sequences_and_all_card_numbers_are_masked(spark):
    # The card numbers are made up for the test.
    cards = [
        card("K1", card_number="0000111122223333"),
        card("K2", card_number="0000444455556666", account_id="A2"),
    ]
    descriptions = {
        "spaced": "pay 0000 1111-2222 3333, invoice 123456789",
        "both": "x" * 5000 + "0000111122223333/0000444455556666/0000111122223333",
        "longer": "9 0000111122223333",
        "expiry": "0000111122223333 12/27 and 00004444555566660000111122223333",
        "no zeros": "111122223333",
        "two spaces": "00001111  22223333",
        "none": None,
    }
    txns = create_df(
        spark,
        "txns",
        [txn(txn_id, description=text) for txn_id, text in descriptions.items()],
    )
    issued_cards = create_df(spark, "cards", cards)
    leaks = find_card_number_leaks(txns, issued_cards)
    assert collect_sorted(leaks) == [
        ("both", "K1", True),
        ("both", "K2", False),
        ("spaced", "K1", True),
    ]
    assert collect_sorted(mask_card_numbers(txns, issued_cards)) == [
        ("both", "x" * 5000 + "************3333/************6666/************3333"),
        ("expiry", "************3333 12/27 and ************6666************3333"),
        ("longer", "9 ************3333"),
        ("spaced", "pay **** ****-**** 3333, invoice 123456789"),
    ]
