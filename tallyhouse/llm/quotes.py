"""Reconstruct reply threads from messages that quote each other, and strip the quoted text.

No Python code runs on the executors, and no conversation is ever collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.reply_trees import order_depth_first
from tallyhouse.operators.combine import lookup_join, union_by_name
from tallyhouse.operators.ordered import with_row_number
from tallyhouse.runtime.scratch import materialize

_QUOTE_PREFIX_PATTERN = r"^[ \t>]*> ?"
_ATTRIBUTION_PATTERN = r"(?dm)^[^\n]*+(?<=(?:wrote|writes|said): ?\r?)\n(?=\s*>)"
_SENTENCE_BREAK_PATTERN = r"[.!?]+\s|[。！？]|\n\s*\n"
_NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"
_TRIM_PATTERN = r"\A\s*\n|(?<!\s)\s++\z"

# Types of evidence for a parent link, from weakest to strongest.
_LINK_TYPES = ("sequence", "nested_quote", "quote")
_MESSAGE_KEY = ["thread", "message"]


def link_quotes(messages: DataFrame) -> DataFrame:
    """Link each message (``conv_id``, ``turn``, ``role``, ``text``) to its parent and strip quoted text.

    A line's quote level is its number of leading ``>`` characters. Each quoted passage is matched to the
    first message in the conversation that contains it unquoted, ignoring case, punctuation and wrapping.
    Each quote level cites the earlier message matching most of its text; ties go to the later message.

    A message's parent is the one cited by its outermost matched level. If there is none, the parent may
    be inferred from nested quotes in a later message. Otherwise it defaults to the previous message.

    The result has the four input columns, with quotes and their "... wrote:" attribution lines removed
    from ``text``. It adds ``position`` (zero-based, in depth-first order), ``reply_to`` (the parent's
    position), ``depth``, ``linked_by`` (the link type) and ``quote_levels`` (the maximum quote level).

    Duplicate rows are dropped. Ties on turn are broken by role and a hash, and null turns sort last.
    A null ``conv_id`` is treated as its own conversation. Null and quote-only texts become empty strings.
    Other columns are ignored, and empty input produces an empty result.
    """
    parsed = materialize(_parse_messages(messages))
    # Sort only the keys, so the unquoted text is shuffled just once, at the end.
    keys = parsed.select("thread", "turn", "role", "key").distinct()
    message_ids = with_row_number(
        keys, ["thread"], [F.asc_nulls_last("turn"), "role", "key"], "message"
    )
    message_ids = materialize(message_ids.select("key", *_MESSAGE_KEY))
    passages = (
        parsed.select("key", "passages")
        .dropDuplicates(["key"])
        .join(message_ids, "key")
    )
    replies = materialize(_resolve_parents(message_ids, _resolve_citations(passages)))
    positions = materialize(order_depth_first(replies))

    parent_positions = positions.selectExpr(
        "thread", "message AS parent", "position AS reply_to"
    )
    linked = lookup_join(
        replies.join(positions, _MESSAGE_KEY),
        parent_positions,
        ["thread", "parent"],
        "left",
    )
    return (
        parsed.dropDuplicates(["key"])
        .join(linked, "key")
        .select(
            "conv_id",
            "position",
            "turn",
            "role",
            "text",
            "reply_to",
            "depth",
            "linked_by",
            "quote_levels",
        )
    )


def format_chatml(role: Column | str = "role", text: Column | str = "text") -> Column:
    """Format a message as ChatML. A null role defaults to ``user``."""
    role = F.coalesce(role, F.lit("user"))
    return F.concat(
        F.lit("<|im_start|>"),
        role,
        F.lit("\n"),
        F.coalesce(text, F.lit("")),
        F.lit("<|im_end|>\n"),
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Strip quoted lines from ``text`` and add the hashed ``passages`` for every quote level.

    ``thread`` identifies the conversation and ``key`` identifies the message. Neither is ever null.
    """

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(
            F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), F.lit(">")
        )
        return F.struct(
            level.alias("level"),
            F.regexp_replace(line, _QUOTE_PREFIX_PATTERN, "").alias("body"),
        )

    lines = F.transform(
        F.split(F.regexp_replace("text", _ATTRIBUTION_PATTERN, ""), "\n"), parse_line
    )
    unquoted_text = F.array_join(
        F.filter("lines", lambda line: line.level == 0).body, "\n"
    )
    quote_levels = F.array_max("lines.level")
    parsed_columns = {
        "thread": F.to_json(F.array("conv_id")),
        "key": F.struct("conv_id", "turn", F.xxhash64("role", "text")).cast("string"),
        "text": F.when(
            quote_levels > 0, F.regexp_replace(unquoted_text, _TRIM_PATTERN, "")
        ).otherwise(F.col("text")),
        "quote_levels": quote_levels,
        "passages": F.flatten(
            F.transform(F.array_distinct("lines.level"), _extract_passages)
        ),
    }
    rows = messages.select(
        "conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text")
    )
    return rows.withColumn("lines", lines).withColumns(parsed_columns).drop("lines")


def _extract_passages(level: Column) -> Column:
    """Hash the sentences at one quote level, ignoring wrapping, plus any lines without terminal punctuation."""
    lines = F.transform(
        "lines", lambda line: F.when(line.level == level, line.body).otherwise("")
    )
    sentences = F.split(F.array_join(lines, "\n"), _SENTENCE_BREAK_PATTERN)
    unterminated_lines = F.filter(
        lines, lambda line: ~F.substring(line, -1, 1).isin("", ".", "!", "?")
    )
    return F.transform(
        F.array_remove(
            F.transform(F.concat(sentences, unterminated_lines), _normalize_passage), ""
        ),
        lambda text: F.struct(
            level.alias("level"),
            F.xxhash64(text).alias("hash"),
            F.length(text).alias("letters"),
        ),
    )


def _normalize_passage(passage: Column) -> Column:
    """Keep only letters and digits, lowercased. Spaces are removed first to avoid most regex matches."""
    return F.lower(
        F.regexp_replace(F.replace(passage, F.lit(" ")), _NON_WORD_PATTERN, "")
    )


def _resolve_citations(parsed: DataFrame) -> DataFrame:
    """Return the ``cited`` message for each quote level of each message."""
    passages = parsed.select(*_MESSAGE_KEY, F.inline("passages"))
    originals = (
        passages.filter("level = 0")
        .groupBy("thread", "hash")
        .agg(F.min("message").alias("cited"))
    )
    return (
        lookup_join(passages.filter("level > 0"), originals, ["thread", "hash"])
        .filter("cited < message")
        .groupBy(*_MESSAGE_KEY, "level", "cited")
        .agg(F.sum("letters").alias("letters"))
        .groupBy(*_MESSAGE_KEY, "level")
        .agg(F.max(F.struct("letters", "cited")).cited.alias("cited"))
    )


def _resolve_parents(message_ids: DataFrame, citations: DataFrame) -> DataFrame:
    """Return each message's ``parent`` and link type (``linked_by``). Both are null for the first message."""
    level_window = Window.partitionBy(*_MESSAGE_KEY).orderBy("level")
    quote_links = citations.withColumn("quoter", F.lag("cited").over(level_window))
    candidate_links = [
        message_ids.selectExpr(
            *_MESSAGE_KEY, "key", "0 AS strength", "nullif(message - 1, 0) AS parent"
        ),
        quote_links.selectExpr(
            "thread",
            "coalesce(quoter, message) AS message",
            "IF(quoter IS NULL, 2, 1) AS strength",
            "cited AS parent",
        ).filter("parent < message"),
    ]
    strongest_link = F.max(F.struct("strength", "parent")).alias("best")
    best_links = (
        union_by_name(candidate_links)
        .groupBy(*_MESSAGE_KEY)
        .agg(strongest_link, F.max("key").alias("key"))
    )
    link_type = F.when(
        F.col("best.parent").isNotNull(),
        F.get(F.lit(list(_LINK_TYPES)), "best.strength"),
    )
    return best_links.select(
        *_MESSAGE_KEY, "key", "best.parent", link_type.alias("linked_by")
    )
