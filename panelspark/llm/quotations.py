"""Thread reconstruction for email or forum messages that have no reply metadata, using only their quoted text.

Lines are grouped by quote depth, the number of leading `>` markers. Sentences and lines at each depth are normalised
and hashed, so quotes still match after re-wrapping or trimming. A quoted passage is attributed to the latest earlier
message that contains it unquoted. A message's parent is the source it quotes most at the shallowest depth.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.columns import evaluate_once, alias_columns
from panelspark.operators.joins import salted_join, with_group_aggregates
from panelspark.operators.ranking import with_row_index
from panelspark.sources.workspace import materialize

_QUOTE_PREFIX_PATTERN = r"^[ \t>]*"
_ATTRIBUTION_PATTERN = r"(?md)^.*\bwrote:[ \t]*\n(?=\s*>)"
_QUOTED_LINE_PATTERN = r"(?md)^[ \t]*>.*\n?"
_SENTENCE_TERMINATORS = ".!?。！？"


def thread_messages(
    messages: DataFrame,
    *,
    id_col: str = "message_id",
    sent_col: str = "sent_at",
    role_col: str = "role",
    text_col: str = "text",
    scope_col: str | None = None,
    min_quoted_chars: int = 20,
) -> DataFrame:
    """Assign each message to a conversation and strip quotes and attribution lines from its `text`.

    `reply_to` is the parent's id, `thread` identifies the root message, and `turn` is the reply depth from the root.
    The first reply to a message continues its `conversation`; later replies start new ones. Threads and conversations
    are identified by the row index of their first message in send order. Quotes are matched within `scope_col`, such
    as a mailing list. A parent must match at least `min_quoted_chars` characters, or half of those at that quote depth.

    Null or empty text has no quotes and is returned as empty. A message with no matched quotes starts a new thread.
    Null timestamps sort first, and ties are broken by id. Rows are deduplicated. A null id, role or scope is treated as
    a regular value. Text is never truncated. Other columns are ignored, and empty input returns no rows.
    """
    scope = F.col(scope_col) if scope_col else F.lit(0)
    text = F.regexp_replace(
        F.regexp_replace(F.coalesce(text_col, F.lit("")), r"\r\n?", "\n"),
        _ATTRIBUTION_PATTERN,
        "",
    )
    normalised = messages.select(
        *alias_columns(
            message_id=id_col, sent_at=sent_col, role=role_col, scope=scope, text=text
        )
    )
    indexed = with_row_index(
        normalised.distinct(),
        ["sent_at", "message_id", "role", "scope", "text"],
        "place",
    )

    sources = _resolve_quote_sources(
        _extract_passages(indexed), era_size=math.isqrt(indexed.count()) + 1
    )
    replies = indexed.select("place").join(
        _infer_parents(sources, min_quoted_chars), "place", "left"
    )
    parent_ids = indexed.select(*alias_columns(parent="place", reply_to="message_id"))
    threaded = salted_join(
        _with_ancestry(materialize(replies)), parent_ids, "parent", spread_by="place"
    )
    body = F.btrim(F.regexp_replace("text", _QUOTED_LINE_PATTERN, ""), F.lit("\n"))
    reply_to = F.when(F.col("turn") > 0, F.col("reply_to"))
    return indexed.join(threaded, "place").select(
        "message_id",
        *alias_columns(reply_to=reply_to),
        "thread",
        "conversation",
        "turn",
        "role",
        body.alias("text"),
    )


def render_conversations(threaded: DataFrame, max_turns: int = 64) -> DataFrame:
    """Render the conversations from `thread_messages` as ChatML `text` in reply order, with their `message_ids`.

    Long conversations are split into chunks of at most `max_turns`, identified by `first_turn`. `reply_to` is the
    parent of the chunk's first message. A null role defaults to "user".
    """
    turn = F.struct(
        "turn",
        "message_id",
        "reply_to",
        F.coalesce("role", F.lit("user")).alias("role"),
        "text",
    )
    chunks = threaded.groupBy(
        "thread", "conversation", F.floor(F.col("turn") / max_turns)
    )
    chunks = chunks.agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def render_message(message: Column) -> Column:
        return F.concat(
            F.lit("<|im_start|>"),
            message["role"],
            F.lit("\n"),
            message["text"],
            F.lit("<|im_end|>\n"),
        )

    first_message = F.col("turns")[0]
    return chunks.select(
        "thread",
        "conversation",
        *alias_columns(
            first_turn=first_message["turn"],
            reply_to=first_message["reply_to"],
            message_ids="turns.message_id",
        ),
        F.array_join(F.transform("turns", render_message), "").alias("text"),
    )


def _extract_passages(messages: DataFrame) -> DataFrame:
    """Return the `hash` and length (`letters`) of each distinct passage per message and quote `depth`."""

    def parse_line(line: Column) -> Column:
        prefix = F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0)
        normalised = F.regexp_replace(
            F.lower(line), rf"[^\p{{L}}\p{{N}}{_SENTENCE_TERMINATORS}]+", ""
        )
        return F.struct(
            *alias_columns(
                depth=F.length(F.translate(prefix, " \t", "")), text=normalised
            )
        )

    lines = messages.select(
        "place",
        "scope",
        evaluate_once(lines=F.transform(F.split("text", "\n"), parse_line)),
    )
    by_depth = lines.withColumn("depth", F.explode(F.array_distinct("lines.depth")))
    # Treat a line at a different quote depth as a sentence boundary.
    masked_lines = F.transform(
        "lines",
        lambda line: F.when(line["depth"] == F.col("depth"), line["text"]).otherwise(
            "."
        ),
    )
    by_depth = by_depth.select(
        "place", "scope", "depth", evaluate_once(lines=masked_lines)
    )
    sentences = F.split(F.array_join("lines", ""), f"[{_SENTENCE_TERMINATORS}]")
    whole_lines = F.transform(
        "lines", lambda line: F.translate(line, _SENTENCE_TERMINATORS, "")
    )
    passages = by_depth.withColumn(
        "passage", F.explode(F.array_union(sentences, whole_lines))
    )
    return passages.filter(F.col("passage") != "").select(
        "place",
        "depth",
        *alias_columns(
            hash=F.xxhash64("scope", "passage"), letters=F.length("passage")
        ),
    )


def _resolve_quote_sources(passages: DataFrame, era_size: int) -> DataFrame:
    """Return each quoted passage with `original`, the index of the latest earlier message with it unquoted, or null.

    A passage can appear in a third of all messages. To limit skew, search its bucket (`era`) of `era_size` messages,
    then fall back to one summary row per earlier bucket. For n messages, window partitions hold at most ~sqrt(n) rows.
    """
    passages = passages.withColumn("era", F.floor(F.col("place") / era_size))
    latest_source = F.max(F.when(F.col("depth") == 0, F.col("place")))
    bucket_window = (
        Window.partitionBy("hash", "era")
        .orderBy("place")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prior_buckets_window = (
        Window.partitionBy("hash")
        .orderBy("era")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets = passages.groupBy("hash", "era").agg(latest_source.alias("writer"))
    buckets = buckets.select(
        "hash", "era", F.max("writer").over(prior_buckets_window).alias("earlier")
    ).dropna()
    quotes = passages.withColumn("recent", latest_source.over(bucket_window)).filter(
        F.col("depth") > 0
    )
    return quotes.join(buckets, ["hash", "era"], "left").withColumn(
        "original", F.coalesce("recent", "earlier")
    )


def _infer_parents(sources: DataFrame, min_quoted_chars: int) -> DataFrame:
    candidates = sources.groupBy("place", "depth", "original").agg(
        F.sum("letters").alias("letters")
    )
    candidates = candidates.withColumn(
        "quoted", F.sum("letters").over(Window.partitionBy("place", "depth"))
    )
    is_eligible = F.col("original").isNotNull() & (
        F.col("letters") >= F.least(F.col("quoted") / 2, F.lit(min_quoted_chars))
    )
    best_source = F.max_by("original", F.struct(-F.col("depth"), "letters", "original"))
    return (
        candidates.filter(is_eligible).groupBy("place").agg(best_source.alias("parent"))
    )


def _with_ancestry(replies: DataFrame) -> DataFrame:
    """Add `thread`, `turn` and `conversation` for each message index (`place`). A root becomes its own `parent`.

    Uses pointer jumping: each iteration replaces a message's ancestor with that ancestor's own, doubling the distance.
    """
    is_root = F.col("parent") == F.col("place")
    replies = replies.withColumn("parent", F.coalesce("parent", "place"))
    first_reply = F.min(F.when(~is_root, F.col("place"))).alias("first_reply")
    replies = with_group_aggregates(replies, ["parent"], first_reply, spread_by="place")
    new_conversation_id = F.when(
        is_root | (F.col("place") != F.col("first_reply")), F.col("place")
    )
    initial_cols = alias_columns(
        thread="parent",
        turn=(~is_root).cast("bigint"),
        conversation=new_conversation_id,
        settled=is_root,
    )
    state = materialize(replies.select("place", "parent", *initial_cols))

    while not (pending := state.filter(~F.col("settled"))).isEmpty():
        ancestors = state.select(
            F.col("place").alias("thread"), F.struct("*").alias("up")
        )
        updated = salted_join(pending, ancestors, "thread", spread_by="place").select(
            "place",
            "parent",
            "up.thread",
            (F.col("turn") + F.col("up.turn")).alias("turn"),
            F.coalesce("conversation", "up.conversation").alias("conversation"),
            "up.settled",
        )
        state = materialize(
            state.filter("settled").unionByName(updated).hint("rebalance")
        )
    return state
