"""Convert conversations into training examples, one per assistant reply.

Each example contains all turns up to and including a reply, and the loss mask selects only that
reply. Everything is implemented with column expressions.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import sanitize_text

# Output size is quadratic in conversation length, so long conversations are split across tasks.
_EXAMPLES_PER_TASK = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text and ``closing``.

    These markers and the ``reserved`` strings are control strings. A control string inside a role
    or text is escaped by inserting a backslash after its first character, even if it already has
    backslashes there. Escaping is fully reversible and leaves all other text unchanged.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        first_chars = {control[:1] for control in self.control_strings}
        suffixes = [control[1:] for control in self.control_strings]
        if (
            "\\" in first_chars
            or not all(suffixes)
            or (first_chars | {"\\"}) & set("".join(suffixes))
        ):
            raise ValueError(
                "No control string may hold a backslash or the start of another"
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        return (self.opening, self.separator, self.closing, *self.reserved)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._leads(), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"({self._leads()})\\", "$1")

    def render(self, role: Column, text: Column) -> Column:
        parts = (
            self.opening,
            self.escape(role),
            self.separator,
            self.escape(text),
            self.closing,
        )
        return F.concat(*map(F.lit, parts))

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted example into an array of ``(role, text)`` structs, one per turn."""

        def parse_turn(segment: Column) -> Column:
            header, text = (
                F.substring_index(segment, self.separator, side) for side in (1, -1)
            )
            role = F.substr(header, F.lit(len(self.opening) + 1))
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.closing)), ""), parse_turn
        )

    def _leads(self) -> str:
        """A pattern for the first character of a control string, however often it is escaped."""
        by_prefix = {}
        for control in self.control_strings:
            by_prefix.setdefault(re.escape(control[0]), []).append(
                re.escape(control[1:])
            )
        return "|".join(
            rf"{prefix}(?=\\*+(?:{'|'.join(suffixes)}))"
            for prefix, suffixes in by_prefix.items()
        )


def expand_replies(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
    assistant_role: str = "assistant",
) -> DataFrame:
    """Expand ``(conv_id, turn, role, text)`` rows into one training example per assistant turn.

    The output has ``conv_id``, a zero-based ``example`` index, ``n_turns``, the formatted ``text``
    and the loss mask. The mask is the reply's zero-based code point range, from ``loss_start``
    (inclusive) to ``loss_stop`` (exclusive). With ``keep_unanswered``, trailing turns without a
    reply produce one extra example with an empty mask, so the example marked ``is_last`` contains
    the full conversation.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role and text. Duplicate rows are kept as separate turns, and rows with a null ``conv_id`` are
    dropped. Other columns are ignored. No row is larger than the longest example.
    """
    role, text = (sanitize_text(name).alias(name) for name in ("role", "text"))
    turn_struct = F.struct(F.col("turn").isNull(), "turn", role, text)

    def build_example_end(turn: Column, turn_idx: Column) -> Column:
        is_reply = turn.role == assistant_role
        is_last_turn = turn_idx == F.size("turns") - 1
        loss_length = F.when(is_reply, F.length(template.escape(turn.text))).otherwise(
            0
        )
        example_end = F.struct(
            (turn_idx + 1).alias("n_turns"), loss_length.alias("trained")
        )
        return F.when(
            is_reply | is_last_turn if keep_unanswered else is_reply, example_end
        )

    conversations_df = (
        turns_df.filter(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
    )

    def explode_batches(df: DataFrame) -> DataFrame:
        """Explode each conversation into one row per task-sized batch of examples."""
        rendered_df = df.select(
            "conv_id",
            F.transform(
                "turns", lambda turn: template.render(turn.role, turn.text)
            ).alias("parts"),
            F.array_compact(F.transform("turns", build_example_end)).alias("ends"),
        )
        batch_starts = F.sequence(F.lit(0), F.size("ends"), F.lit(_EXAMPLES_PER_TASK))
        return rendered_df.withColumn("first", F.explode(batch_starts))

    is_long = F.size("turns") > _EXAMPLES_PER_TASK
    num_partitions = int(turns_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    batches_df = explode_batches(conversations_df.filter(~is_long)).unionByName(
        explode_batches(conversations_df.filter(is_long)).repartition(
            num_partitions, "conv_id", "first"
        )
    )
    ends_in_batch = F.slice("ends", F.col("first") + 1, _EXAMPLES_PER_TASK)
    examples_df = batches_df.select(
        "*", F.posexplode(ends_in_batch).alias("place", "end")
    ).withColumns(
        {
            "example": F.col("first") + F.col("place"),
            "text": F.array_join(F.slice("parts", 1, F.col("end.n_turns")), ""),
        }
    )
    loss_stop = F.length("text") - len(template.closing)
    return examples_df.select(
        "conv_id",
        "example",
        (F.col("example") == F.size("ends") - 1).alias("is_last"),
        "end.n_turns",
        "text",
        (loss_stop - F.col("end.trained")).alias("loss_start"),
        loss_stop.alias("loss_stop"),
    )


def trained_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text selected by an example's loss mask."""
    start = F.col("loss_start")
    return template.unescape(
        F.substr(F.col("text"), start + 1, F.col("loss_stop") - start)
    )


def audit_examples(
    examples_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and checksums to reconcile the examples with the source.

    ``n_turns`` and ``turns_sha256`` (a hash of role, newline, text, newline for each turn) come
    from parsing the last example. ``loss_chars`` and ``loss_sha256`` cover the text selected by
    the loss masks, in example order. ``formatted_chars`` is the total length of all examples.
    """
    turns = F.when(F.col("is_last"), template.parse(F.col("text")))
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    replies = F.collect_list(F.struct("example", trained_text(template).alias("reply")))
    loss_text = F.array_join(F.sort_array(replies)["reply"], "")
    return (
        examples_df.withColumn("turns", turns)
        .groupBy("conv_id")
        .agg(
            F.max(F.array_size("turns")).cast("bigint").alias("n_turns"),
            F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
            F.length(loss_text).cast("bigint").alias("loss_chars"),
            F.sha2(loss_text, 256).alias("loss_sha256"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
    )
