"""Split conversations into windows using prefix sums of per-turn token counts."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, islice
from typing import NamedTuple

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"


@dataclass(frozen=True)
class WindowBudget:
    """Per-window limits: ``max_tokens`` in total, with history capped at ``history_turns`` and ``history_tokens``.

    Conversations longer than ``chapter_turns`` turns are split across tasks. This does not affect the windows produced.
    """

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    chapter_turns: int = 2048

    def __post_init__(self):
        if (
            min(self.max_tokens, self.chapter_turns) < 1
            or min(self.history_turns, self.history_tokens) < 0
        ):
            raise ValueError(
                "max_tokens and chapter_turns must be positive, and the history not negative"
            )


class Turn(NamedTuple):
    """A conversation turn of ``size`` tokens.

    ``parts`` holds the opening marker, escaped text and closing marker, and ``ids`` holds their token ids.
    """

    position: int
    role: str
    size: int
    parts: Sequence[str] = ()
    ids: Sequence[list[int]] = ()


class Chapter(NamedTuple):
    """A chunk of complete windows whose new turns span ``[start, end)``.

    ``context`` lists the positions of earlier turns that those windows may repeat.
    """

    start: int
    end: int
    context: list[int]


def choose_spans(
    turns: list[Turn], first_new_position: int, budget: WindowBudget
) -> Iterator[tuple[list, list]]:
    """Yield the repeated turns and new turns of each window. Turns before ``first_new_position`` are context only.

    A window never ends between an assistant reply and the turn it responds to, and a window that does not start with
    a user turn repeats the latest one. Both rules take priority over the budget; history gets the remaining tokens.
    """
    system = _get_system_turn(turns)
    turns, available_tokens = turns[len(system) :], budget.max_tokens - 1 - sum(
        turn.size for turn in system
    )
    if not turns:
        yield [], system
    prefix_sums = [0, *accumulate(turn.size for turn in turns)]
    roles = [*(turn.role for turn in turns), None]
    valid_ends = [
        end
        for end in range(1, len(roles))
        if roles[end] != ASSISTANT or roles[end - 1] == ASSISTANT
    ]
    user_indices = [idx for idx, role in enumerate(roles) if role == USER]
    start = sum(turn.position < first_new_position for turn in turns)
    while start < len(turns):
        n_user_turns = bisect_right(user_indices, start)
        last_user_idx = user_indices[n_user_turns - 1] if n_user_turns else start
        first_end = valid_ends[bisect_right(valid_ends, start)]
        min_history_start = max(
            start - budget.history_turns,
            bisect_left(prefix_sums, prefix_sums[start] - budget.history_tokens),
        )
        for history_start in range(min_history_start, start + 1):
            pinned = [turns[last_user_idx]] if last_user_idx < history_start else []
            limit = (
                prefix_sums[history_start]
                + available_tokens
                - sum(turn.size for turn in pinned)
            )
            if prefix_sums[first_end] <= limit:
                break
        end = valid_ends[
            bisect_right(
                valid_ends,
                max(limit, prefix_sums[first_end]),
                key=prefix_sums.__getitem__,
            )
            - 1
        ]
        if start == first_new_position == 0:
            yield [], system + turns[:end]
        else:
            yield system + pinned + turns[history_start:start], turns[start:end]
        start = end


def choose_chapters(turns: Iterable[Turn], budget: WindowBudget) -> Iterator[Chapter]:
    """Split a stream of turns into chapters of about ``chapter_turns`` turns, aligned to window boundaries."""
    turns, buffer, start = iter(turns), [], 0
    while batch := list(islice(turns, budget.chapter_turns)):
        buffer += batch
        # Only the last window can still change when more turns arrive.
        *_, (_, pending_turns) = choose_spans(buffer, start, budget)
        end = pending_turns[0].position
        if end > start:
            yield Chapter(
                start,
                end,
                [turn.position for turn in _get_context_turns(buffer, start, budget)],
            )
            buffer, start = _get_context_turns(buffer, end, budget) + pending_turns, end
    yield Chapter(
        start,
        buffer[-1].position + 1,
        [turn.position for turn in _get_context_turns(buffer, start, budget)],
    )


def _get_system_turn(turns: list[Turn]) -> list[Turn]:
    return [turn for turn in turns[:1] if (turn.position, turn.role) == (0, SYSTEM)]


def _get_context_turns(
    turns: list[Turn], start: int, budget: WindowBudget
) -> list[Turn]:
    """Return the turns before position ``start`` that a later window may repeat."""
    previous_turns = [turn for turn in turns if turn.position < start]
    pinned = (
        _get_system_turn(previous_turns)
        + [turn for turn in previous_turns if turn.role == USER][-1:]
    )
    return [
        turn
        for turn in previous_turns
        if turn.position >= start - budget.history_turns or turn in pinned
    ]
