"""Format conversations for training with turn markers, escaped special tokens and a loss mask."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.llm.frames import bind_once, text_or_empty
from ticketloom.llm.reply_trees import build_partitioned_paths
from ticketloom.operators.joins import split_by_presence
from ticketloom.operators.ordering import with_rank
from ticketloom.workspace import materialize

_PAGE_CHARS = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders each turn as `start`, role, `separator`, text and `end`.

    Only text from `trained_roles` contributes to the loss.

    Every marker has the form `<|name|>`. To keep roles and text from being parsed as markers, escaping inserts a
    backslash between any `<` and `|` separated by zero or more backslashes. Unescaping removes one backslash.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        markers = {self.start, self.separator, self.end}
        if len(markers) < 3 or not all(
            re.fullmatch(r"<\|\w+\|>", marker) for marker in markers
        ):
            raise ValueError(
                "The three markers must differ, and each must have the form <|name|>."
            )

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (`role`, `text`) structs, one per turn."""

        def parse_turn(raw_turn: Column) -> Column:
            parts = F.split(
                F.left(raw_turn, F.length(raw_turn) - len(self.end)),
                re.escape(self.separator),
            )
            return F.struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.start)), ""), parse_turn
        )

    def loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract, unescape and concatenate the text covered by `loss_spans`.

        Spark locates a code point with a linear scan, so long strings are split into fixed-size pages and each
        span is read from only the pages it overlaps.
        """

        def extract_span(span: Column, pages: Column) -> Column:
            first_page, last_page = (
                F.floor(offset / _PAGE_CHARS).cast("int")
                for offset in (span.start, span.end)
            )
            page_text = F.array_join(
                F.slice(pages, first_page + 1, last_page - first_page + 1), ""
            )
            return self.unescape(
                page_text.substr(span.start % _PAGE_CHARS + 1, span.end - span.start)
            )

        chunks = F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
        paged = F.when(F.octet_length(formatted) > _PAGE_CHARS, chunks).otherwise(
            F.array(formatted)
        )
        return F.array_join(
            bind_once(
                paged,
                lambda pages: F.transform(
                    loss_spans, lambda span: extract_span(span, pages)
                ),
            ),
            "",
        )


def format_reply_trees(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    branches: int | None = 1,
) -> DataFrame:
    """Format each path chosen by `select_best_paths` as one conversation.

    Returns `tree_id`, `leaf_id`, `rank`, `score`, the `formatted` text and `loss_spans`, which holds the `start`
    and exclusive `end` code point offsets of each trained text. Turns with empty text are kept, nothing is
    truncated, and empty input produces no rows. Each conversation is one row and must fit in a single string; a
    whole tree need not. See `select_best_paths` for how malformed `messages` are handled.
    """
    path_keys = ["part", "tree_id", "leaf_id", "rank"]
    header = F.concat(
        F.lit(template.start), template.escape(F.col("role")), F.lit(template.separator)
    )
    body = template.escape(F.col("text"))
    formatted_turn = F.col("piece")
    body_end = F.sum(F.length(formatted_turn)).over(
        Window.partitionBy(*path_keys).orderBy("turn")
    ) - len(template.end)
    span = F.struct(
        (body_end - F.col("trained_chars")).alias("start"), body_end.alias("end")
    )
    return (
        build_partitioned_paths(messages, branches)
        .select(
            *path_keys,
            "score",
            "turn",
            F.concat(header, body, F.lit(template.end)).alias("piece"),
            F.when(F.col("role").isin(*template.trained_roles), F.length(body)).alias(
                "trained_chars"
            ),
        )
        .withColumn("span", F.when(F.col("trained_chars").isNotNull(), span))
        .groupBy(*path_keys)
        .agg(
            F.max("score").alias("score"),
            F.array_join(
                F.sort_array(F.collect_list(F.struct("turn", formatted_turn))).piece, ""
            ).alias("formatted"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
        .drop("part")
    )


def to_reply_chains(conversations: DataFrame) -> DataFrame:
    """Convert (`conv_id`, `turn`, `role`, `text`) rows into messages whose parent is the previous turn.

    Every row, including duplicates, becomes a message numbered from 0. Null turns sort last, and ties are broken
    by role, then text. Conversations already numbered consecutively from 0 need no sort or shuffle.
    """
    text_cols = (text_or_empty(name).alias(name) for name in ("role", "text"))
    turns = conversations.select(F.struct("conv_id").alias("tree"), "turn", *text_cols)
    turn_index = F.col("turn").try_cast("long")
    n_rows = F.count("*")
    is_sequential = (
        (F.count_distinct(turn_index) == n_rows)
        & (F.min(turn_index) == 0)
        & (F.max(turn_index) == n_rows - 1)
    )
    order_checks = turns.groupBy("tree").agg(is_sequential.alias("in_order"))
    irregular, regular = split_by_presence(
        turns, materialize(order_checks.filter("NOT in_order"), "irregular"), "tree"
    )
    ranked = with_rank(
        irregular,
        ["tree"],
        [F.asc_nulls_last(turn_index), "turn", "role", "text"],
        "rank",
    )
    renumbered = ranked.withColumn("turn", F.col("rank") - 1).drop("rank")
    return renumbered.union(regular.withColumn("turn", turn_index)).select(
        F.col("tree.conv_id").alias("tree_id"),
        F.col("turn").alias("message_id"),
        F.nullif(F.col("turn") - 1, F.lit(-1)).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def audit_conversations(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse `format_reply_trees` output and compute counts and SHA-256 digests of its turns and trained text."""
    formatted = F.col("formatted")
    turns = F.col("turns")
    trained = F.col("trained")
    lines = F.transform(
        turns, lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return conversations.withColumns(
        {
            "turns": template.parse(formatted),
            "trained": template.loss_text(formatted, F.col("loss_spans")),
        }
    ).select(
        F.col("tree_id").alias("conv_id"),
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )
