"""Convert chat logs to training text using only Spark SQL.

Many services log the full conversation after each turn, so one chat appears as several snapshots,
each a prefix of the next. A rolling hash identifies every prefix of every conversation. An
anti-join then drops conversations that are a prefix of a longer one, and the rest are rendered.

The rolling hash is a sum of (position, message) hashes. Sums can be computed slice by slice, so no
task has to hold an entire conversation.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    count,
    expr,
    length,
    lit,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from ratehouse.llm.documents import text_or_empty
from ratehouse.llm.joins import deduplicate_and_join, null_safe_join, add_running_sums
from ratehouse.sources.scratch import materialize

_MESSAGE_KEY = ("conv_id", "turn", "digest")
_HASH_COLUMNS = ("hash_a", "hash_b")
_PREFIX_KEY = ("position", *_HASH_COLUMNS)

_TURNS_PER_SLICE_BITS = 12


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters (ChatML by default) and the role whose messages are training targets."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Deduplicate and render a chat log with ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    A conversation is dropped if it is a prefix of a longer one. Among identical conversations, the
    smallest id is kept (nulls last). Turn numbers are used only for ordering. Identical rows are
    deduplicated; distinct messages with the same turn number are all kept, ordered by digest, and
    null turn numbers sort last. A null role becomes ``unknown`` and null text becomes an empty
    string. Message text is copied verbatim.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``trained_spans``: the zero-based,
    end-exclusive code point offsets of each message from the trained role, including its closing
    delimiter. Each conversation is a single row (part 0) unless it exceeds ``turns_per_part``
    turns, in which case concatenating its parts in order gives the full text.
    """
    if turns_per_part < 1:
        raise ValueError("a part needs at least one turn")
    messages = turns.select(
        "conv_id",
        col("turn").cast("bigint"),
        coalesce("role", lit("unknown")).alias("role"),
        text_or_empty().alias("text"),
    ).withColumn("digest", unhex(sha2(concat(sha2("role", 256), "text"), 256)))

    positions_df = _add_conversation_running_sums(
        messages.select(*_MESSAGE_KEY).distinct(), position=lit(1)
    )
    positions_df = materialize(positions_df, "chat-positions")
    deduplicated_df = null_safe_join(
        positions_df, _find_maximal_conversations(positions_df), ["conv_id"], "semi"
    )
    part = expr(f"(position - 1) div {turns_per_part:d}")
    return _render_messages(
        deduplicate_and_join(
            messages, deduplicated_df.withColumn("part", part), _MESSAGE_KEY
        ),
        template,
    )


def _add_conversation_running_sums(messages: DataFrame, **values: Column) -> DataFrame:
    """Add running sums per conversation. Messages with a null turn are sliced by digest."""
    first_byte = conv(F.hex(substring("digest", 1, 1)), 16, 10).cast("bigint")
    slice_number = coalesce(
        shiftright("turn", _TURNS_PER_SLICE_BITS), 2**62 + first_byte
    )
    return add_running_sums(
        messages, ["conv_id"], ["turn", "digest"], slice_number, **values
    )


def _find_maximal_conversations(positions_df: DataFrame) -> DataFrame:
    """Return the smallest id of each distinct conversation that is not a prefix of a longer one."""
    hash_terms = {
        name: xxhash64(lit(name), "position", "digest").cast("decimal(28, 0)")
        for name in _HASH_COLUMNS
    }
    conversations = positions_df.groupBy("conv_id").agg(
        F.max("position").alias("position"),
        *(F.sum(term).alias(name) for name, term in hash_terms.items()),
    )
    # Subtract each message's term from the running hash to get the proper prefix before it.
    prefixes_df = _add_conversation_running_sums(positions_df, **hash_terms).select(
        (col("position") - 1).alias("position"),
        *((col(name) - term).alias(name) for name, term in hash_terms.items()),
    )
    deduplicated_df = conversations.groupBy(*_PREFIX_KEY).agg(
        F.min("conv_id").alias("conv_id")
    )
    return deduplicated_df.join(
        prefixes_df.distinct(), list(_PREFIX_KEY), "anti"
    ).select("conv_id")


def _render_messages(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    header = concat(lit(template.before_role), "role", lit(template.after_role))
    body = concat("text", lit(template.after_text))
    end = F.sum(length("piece")).over(
        Window.partitionBy("conv_id", "part").orderBy("position")
    )
    span = struct((col("end") - col("body_length")).alias("start"), "end")
    sorted_messages = sort_array(collect_list(struct("position", "piece")))
    trained_spans = collect_list(when(col("role") == template.trained_role, span))
    return (
        messages.withColumns(
            {"piece": concat(header, body), "body_length": length(body)}
        )
        .withColumn("end", end)
        .groupBy("conv_id", "part")
        .agg(
            count("*").alias("n_turns"),
            array_join(sorted_messages["piece"], "").alias("text"),
            sort_array(trained_spans).alias("trained_spans"),
        )
    )
