"""Expand conversations into one training example per assistant turn, using only Spark built-ins."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    instr,
    lead,
    least,
    left,
    length,
    lit,
    pmod,
    replace,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from farehouse.operators.frames import union_all

ESCAPE = "\N{SYMBOL FOR ESCAPE}"
CHARS_PER_TASK = 1 << 25


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``start``, the role, a newline, the text and ``end``.

    Within roles and texts, these two delimiters and the ``reserved`` tokens are escaped as
    ``ESCAPE`` followed by ``1;``, ``2;`` and so on, with ``0;`` denoting ``ESCAPE`` itself. This
    prevents text from injecting another turn and is fully reversible.
    """

    start: str = "<s>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("<unk>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        special_tokens = (self.start, self.end, *self.reserved)
        all_bracketed = all(
            token[:1] + token[-1:] in ("<>", "[]")
            and not set(token[1:-1]) & set(f"<>[]\n\\{ESCAPE}")
            for token in special_tokens
        )
        if not all_bracketed or len(set(special_tokens)) < len(special_tokens):
            raise ValueError(
                "control strings must differ and each be a name in <> or []"
            )

    def header(self, role: Column) -> Column:
        return concat(lit(self.start), self.escape(role, "\n"), lit("\n"))

    def escape(self, text: Column, *extra_tokens: str) -> Column:
        return _replace_each(text, self._codes(*extra_tokens))

    def unescape(self, text: Column) -> Column:
        return _replace_each(
            text, [(code, token) for token, code in reversed(self._codes("\n"))]
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of ``role`` and ``text`` structs."""

        def parse_turn(part: Column) -> Column:
            line_end = instr(part, "\n")
            role = substr(
                part, lit(len(self.start) + 1), line_end - len(self.start) - 1
            )
            text = substr(part, line_end + 1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        parts = F.filter(split(formatted, rf"\Q{self.end}\E"), lambda part: part != "")
        return transform(parts, parse_turn)

    def _codes(self, *extra_tokens: str) -> list[tuple[str, str]]:
        tokens = (ESCAPE, self.start, self.end, *self.reserved, *extra_tokens)
        return [(token, f"{ESCAPE}{index};") for index, token in enumerate(tokens)]


def expand_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
    then: Callable[[DataFrame], DataFrame] = lambda examples: examples,
) -> DataFrame:
    """Build one example per ``trained_role`` turn, with it as target and earlier turns as context.

    Each example has ``conv_id``, ``n_turns`` (including the target), the formatted ``text``, and a
    loss mask given by ``loss_start`` (zero-based) and ``loss_length`` in code points. The mask
    covers only the last reply's text. ``is_last`` flags the example containing the full
    conversation. With ``keep_unanswered``, a conversation that ends on another role also produces
    that example, with an empty mask. ``then`` transforms the examples while Spark still knows they
    are partitioned by conversation, which avoids a shuffle if it aggregates them.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Null
    roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken by
    role and text, and duplicate rows are preserved. Rows with a null ``conv_id`` form one
    conversation. Nothing is truncated, so each conversation must fit in a single row, like its last
    example.
    """
    conversations = render_conversations(turns, template, trained_role, keep_unanswered)
    return union_all(
        then(explode_examples(df, template))
        for df in rebalance_by_length(conversations)
    )


def render_conversations(
    turns: DataFrame, template: ChatTemplate, trained_role: str, keep_unanswered: bool
) -> DataFrame:
    """Render each conversation's ``transcript`` and list the ``prefixes`` that become examples."""
    role = coalesce("role", lit(""))
    text = coalesce("text", lit(""))
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_reply = col("role") == trained_role
    rendered_turns = (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .withColumn("n_turns", row_number().over(turn_window).cast("long"))
        .withColumn("header", template.header(col("role")))
        .withColumn("body", template.escape(col("text")))
        .withColumn("written", concat("header", "body", lit(template.end)))
        .withColumns(
            {
                "stop": F.sum(length("written")).over(cumulative_window).cast("int"),
                "is_last": lead("n_turns").over(turn_window).isNull(),
                "loss_length": when(is_reply, length("body")).otherwise(0),
            }
        )
    )
    sorted_turns = sort_array(collect_list(struct("n_turns", "written")))
    ends_example = is_reply | (col("is_last") & lit(keep_unanswered))
    prefix = when(ends_example, struct("n_turns", "stop", "loss_length", "is_last"))
    return rendered_turns.groupBy("conv_id").agg(
        array_join(sorted_turns["written"], "").alias("transcript"),
        collect_list(prefix).alias("prefixes"),
        F.sum(when(ends_example, col("stop")).otherwise(0)).alias("example_chars"),
    )


def rebalance_by_length(
    conversations: DataFrame, chars_per_task: int = CHARS_PER_TASK
) -> list[DataFrame]:
    """Return short conversations as is, and long ones salted and repartitioned to reduce skew.

    Output size is quadratic in conversation length, so thousands of turns would cause a straggler
    task. Long conversations are replicated up to once per core, and each copy gets a subset of the
    prefixes.
    """
    parallelism = conversations.sparkSession.sparkContext.defaultParallelism
    num_tasks = least(ceil(col("example_chars") / chars_per_task), lit(parallelism))
    task_prefixes = F.filter(
        "prefixes",
        lambda prefix: pmod(F.hash(prefix.n_turns), num_tasks) == col("task"),
    )
    salted_df = (
        conversations.filter(num_tasks > 1)
        .withColumn("task", explode(sequence(lit(0), num_tasks - 1)))
        .repartition(4 * parallelism, "conv_id", "task")
        .withColumn("prefixes", task_prefixes)
    )
    return [conversations.filter(num_tasks <= 1), salted_df.drop("task")]


def explode_examples(conversations: DataFrame, template: ChatTemplate) -> DataFrame:
    """Explode each ``transcript`` into one example row per entry in ``prefixes``."""
    return conversations.select("conv_id", "transcript", inline("prefixes")).select(
        "conv_id",
        "n_turns",
        left("transcript", "stop").alias("text"),
        (col("stop") - len(template.end) - col("loss_length")).alias("loss_start"),
        "loss_length",
        "is_last",
    )


def extract_target_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return template.unescape(substr("text", col("loss_start") + 1, "loss_length"))


def _replace_each(text: Column, replacements: list[tuple[str, str]]) -> Column:
    return reduce(lambda acc, pair: replace(acc, *map(lit, pair)), replacements, text)
