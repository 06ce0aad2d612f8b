"""Formatting conversations as training windows that fit a token budget, with built-in functions only."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.llm.chat_template import ChatTemplate
from hopweave.llm.columns import broadcast_if_small, let, prefix_sums
from hopweave.plans.joins import lookup
from hopweave.plans.ordering import number_within
from hopweave.plans.scratch import save

# Longer conversations are cut into segments of this many turns, which separate tasks format.
SEGMENT_TURNS = 256

# Each marker is taken to be one special token.
TOKENS_PER_TURN = 2
TOKENS_PER_WINDOW = 1


@dataclass(frozen=True)
class Budget:
    """The most ``tokens`` in a window, and the most turns and tokens of earlier history that it repeats."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512


def estimate_tokens(text: Column) -> Column:
    """A token count without a vocabulary: one per four letters, three digits or other visible character."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,4}|\p{N}{1,3}|[^ ]"))


def format_chats(
    conversations: DataFrame,
    budget: Budget = Budget(),
    template: ChatTemplate = ChatTemplate(),
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Cut ``conversations(conv_id, turn, role, text)`` into windows of whole turns, and format each.

    Returns ``(conv_id, first_turn, text, n_tokens, n_repeated, loss_spans)``. Every turn is new in exactly one window;
    ``first_turn`` is the position, from 1, of a window's first new turn. Before it come ``n_repeated`` turns: the
    conversation's opening system turn, then as much recent history as ``budget`` allows. ``loss_spans`` has the
    ``start`` and ``length`` in ``text`` of each new assistant text, so that no target is learned twice.

    No turn is cut: one that cannot fit gets a window of its own, with ``n_tokens`` above the budget. A null role or
    text is empty. Turns are ordered by number with nulls last, then by role and text, and a repeated row is a turn
    of its own. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    segments = format_segments(
        conversations, budget, template, count_tokens, segment_turns
    )
    # No segment lacks a window. For a plain inline, the optimiser would format it once more to make sure.
    return segments.select("conv_id", F.inline_outer("windows"))


def format_segments(
    conversations: DataFrame,
    budget: Budget = Budget(),
    template: ChatTemplate = ChatTemplate(),
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """``(conv_id, segment, whole, windows)``: the windows of ``format_chats`` in order, in one row per segment.

    A conversation of at most ``segment_turns`` is one ``whole`` segment, so work on all its windows needs no shuffle.
    """
    turns = conversations.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    gathered = F.sort_array(
        F.collect_list(F.struct("position", "unnumbered", "turn", "role", "text"))
    )
    segments = _assign_segments(turns, segment_turns, budget.history_turns).groupBy(
        "conversation", "segment"
    )
    segments = segments.agg(
        gathered.alias("turns"), F.count_if("borrowed").cast("int").alias("borrowed")
    )

    def prepare(turn: Column) -> Column:
        return F.struct(
            turn["role"].alias("role"), template.escape(turn["text"]).alias("text")
        )

    def windows(prepared: Column) -> Column:
        tokens = F.transform(
            prepared, lambda turn: count_tokens(turn["text"]) + TOKENS_PER_TURN
        )
        skipped = F.col("segment") * segment_turns - F.col("borrowed")
        return let(
            prefix_sums(tokens),
            lambda sums: _Segment(prepared, sums, skipped, budget, template).windows(),
        )

    return segments.select(
        "conversation.conv_id",
        "segment",
        F.expr("turns[0].position = 0 AS whole"),
        let(F.transform("turns", prepare), windows).alias("windows"),
    )


def parse_new_turns(
    template: ChatTemplate = ChatTemplate(), window: Column | None = None
) -> Column:
    """The ``(role, text)`` of the new turns, read back from the ``text`` of the struct ``window`` or of the row."""
    field = F.col if window is None else window.getField
    return F.filter(
        template.read_turns(field("text")),
        lambda _, index: index >= field("n_repeated"),
    )


def extract_loss_text(
    template: ChatTemplate = ChatTemplate(), window: Column | None = None
) -> Column:
    """The unescaped text under the loss mask of the struct ``window``, or of the row."""
    field = F.col if window is None else window.getField
    text = field("text")
    masked = F.transform(
        field("loss_spans"),
        lambda span: F.substring(text, span["start"] + 1, span["length"]),
    )
    return template.unescape(F.array_join(masked, ""))


def _assign_segments(turns: DataFrame, size: int, history_turns: int) -> DataFrame:
    """Add each turn's ``segment``, and ``borrowed`` copies of the earlier turns that a later segment may repeat.

    Only a conversation of several segments is numbered, from 1. In any other, every turn's ``position`` is 0.
    """
    long = save(
        turns.groupBy("conversation")
        .count()
        .filter(F.col("count") > size)
        .drop("count")
    )
    whole = {
        "position": F.lit(0).cast("long"),
        "segment": F.lit(0).cast("long"),
        "borrowed": F.lit(False),
    }
    if not long.rows:
        return turns.withColumns(whole)

    short = turns.join(
        broadcast_if_small(long), "conversation", "left_anti"
    ).withColumns(whole)
    crowded = turns.join(broadcast_if_small(long), "conversation", "left_semi")
    own = number_within(
        crowded, ["conversation"], ["unnumbered", "turn", "role", "text"]
    )
    own = own.withColumn("segment", F.expr(f"(position - 1) div {size}"))
    later = own.filter(f"segment > 0 AND (position - 1) % {size} = 0").select(
        "conversation", "segment"
    )
    is_system = F.expr("position = 1 AND role = 'system'")
    system = lookup(later, own.filter(is_system).drop("segment"), "conversation")
    reach = F.expr(
        f"explode(sequence(segment, (position - 1 + {history_turns}) div {size}))"
    )
    history = (
        own.filter(~is_system)
        .withColumn("segment", reach)
        .filter(f"position <= segment * {size}")
    )
    borrowed = system.unionByName(
        history.join(later, ["conversation", "segment"], "left_semi")
    )
    return short.unionByName(own.withColumn("borrowed", F.lit(False))).unionByName(
        borrowed.withColumn("borrowed", F.lit(True))
    )


class _Segment:
    """Expressions over the ordered ``turns`` of a segment, where ``sums[i]`` counts the tokens before turn ``i``.

    ``skipped`` counts the conversation's earlier turns that the segment does not hold.
    """

    def __init__(
        self,
        turns: Column,
        sums: Column,
        skipped: Column,
        budget: Budget,
        template: ChatTemplate,
    ):
        self.turns = turns
        self.sums = sums
        self.skipped = skipped
        self.budget = budget
        self.template = template
        self.system_turns = F.expr(
            "int(turns[0].role = 'system' AND turns[0].position <= 1)"
        )

    def windows(self) -> Column:
        """Extend each window turn by turn, and open the next where the budget is spent."""

        def place(opened: Column, turn: Column) -> Column:
            fits = (
                self._tokens(F.element_at(opened, -1)["history"], turn + 1)
                <= self.budget.tokens
            )
            stays = fits | (turn <= F.greatest("borrowed", self.system_turns))
            return F.when(stays, opened).otherwise(
                F.array_append(opened, self._opening_at(turn))
            )

        def render(opened: Column) -> Column:
            ends = F.array_append(
                F.slice(opened["first_new"], 2, F.size(opened)), F.size(self.turns)
            )
            return F.zip_with(opened, ends, self._window)

        first = F.col("borrowed")
        initial = F.array(self._opening_at(first)).cast(
            "array<struct<history int, first_new int>>"
        )
        return F.aggregate(
            F.sequence(first, F.size(self.turns) - 1), initial, place, render
        )

    def _tokens(self, start: Column, end: Column) -> Column:
        """The size of a window of the system turn and the turns from ``start`` up to ``end``."""
        return (
            TOKENS_PER_WINDOW
            + self.sums[self.system_turns]
            + self.sums[end]
            - self.sums[start]
        )

    def _opening_at(self, turn: Column) -> Column:
        """A window whose first new turn is ``turn``, and the earliest turn from which it can repeat the history."""

        def affordable(start: Column) -> Column:
            limited = self.sums[turn] - self.sums[start] <= self.budget.history_tokens
            return F.when(
                start >= self.system_turns,
                limited & (self._tokens(start, turn + 1) <= self.budget.tokens),
            )

        earliest = F.array_min(
            F.filter(F.sequence(turn - self.budget.history_turns, turn), affordable)
        )
        history = F.coalesce(earliest, F.greatest(turn, self.system_turns))
        return F.struct(history.alias("history"), turn.alias("first_new"))

    def _window(self, opened: Column, end: Column) -> Column:
        start, template = opened["history"], self.template
        repeated = self.system_turns + opened["first_new"] - start

        def mark(turn: Column) -> Column:
            return F.concat(
                template.opening(turn["role"]),
                turn["text"],
                template.closing(turn["role"]),
            )

        def loss_spans(turns: Column, places: Column) -> Column:
            def span(turn: Column, index: Column) -> Column:
                first = (
                    len(template.start)
                    + places[index]
                    + F.length(template.opening(turn["role"]))
                )
                target = (turn["role"] == "assistant") & (index >= repeated)
                return F.when(
                    target,
                    F.struct(
                        first.alias("start"), F.length(turn["text"]).alias("length")
                    ),
                )

            return F.array_compact(F.transform(turns, span))

        def describe(turns: Column, marked: Column) -> Column:
            places = prefix_sums(F.transform(marked, lambda text: F.length(text)))
            return F.struct(
                (self.skipped + opened["first_new"] + 1).alias("first_turn"),
                F.concat(F.lit(template.start), F.array_join(marked, "")).alias("text"),
                self._tokens(start, end).alias("n_tokens"),
                repeated.alias("n_repeated"),
                let(places, lambda known: loss_spans(turns, known)).alias("loss_spans"),
            )

        chosen = F.concat(
            F.slice(self.turns, 1, self.system_turns),
            F.slice(self.turns, start + 1, end - start),
        )
        return let(
            chosen,
            lambda turns: let(
                F.transform(turns, mark), lambda marked: describe(turns, marked)
            ),
        )
