"""Deficit round-robin scheduling of token queues, computed independently for any round by any task.

In each round every non-empty queue receives its quantum of credit and emits as many whole tokens
as its credit covers. The remaining fraction is its deficit, carried over to the next round. The
quanta sum to one window; when a queue is exhausted, its quantum is redistributed to the others.

A *phase* lasts until the next queue is exhausted, and credit grows linearly within it. The credit at
the start of each phase therefore gives every queue's deficit in any round, without simulating earlier rounds.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Credit uses fixed-point integers so that all tasks compute identical values.
CREDITS_PER_TOKEN = 2**16


def expand_ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the inclusive ranges ``first[i]`` to ``last[i]`` into flat arrays of range indices and values."""
    counts = last - first + 1
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (first + counts - np.cumsum(counts))[range_idx],
    )


def split_into_min_length_turns(
    starts: np.ndarray,
    stops: np.ndarray,
    totals: np.ndarray,
    quanta: np.ndarray,
    staggers: np.ndarray,
    min_length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split non-empty spans into turns of at least ``min_length`` tokens.

    Returns the span index, start, length and round of each part.

    Each span carries its queue's total, quantum and stagger, so it is independent of other queues. A
    queue whose quantum is below ``min_length`` accumulates its deficit over several rounds. It emits a
    turn once its credit covers the stagger fraction of it and borrows the rest, so that identical queues
    do not all emit in the same round. Quanta are constant: when a queue is exhausted the rounds get
    shorter, which preserves the proportions of the remaining queues.
    """
    cost = np.rint(np.maximum(quanta, min_length) * CREDITS_PER_TOKEN).astype(np.int64)
    span, turn = expand_ranges(
        ((starts + 1) * CREDITS_PER_TOKEN - 1) // cost,
        (stops * CREDITS_PER_TOKEN - 1) // cost,
    )
    first = turn * cost[span] // CREDITS_PER_TOKEN
    end = np.minimum((turn + 1) * cost[span] // CREDITS_PER_TOKEN, totals[span])
    rounds = np.where(
        quanta[span] < min_length,
        np.floor((first + staggers[span] * (end - first)) / quanta[span]),
        turn,
    )
    start = np.maximum(starts[span], first)
    return span, start, np.minimum(stops[span], end) - start, rounds


class Turns(NamedTuple):
    """Token ranges emitted per turn: source span index, offset in the queue, length and output position."""

    span: np.ndarray
    start: np.ndarray
    length: np.ndarray
    position: np.ndarray


class RoundRobin(NamedTuple):
    """A schedule storing, per phase, the first round and each queue's starting credit and quantum."""

    totals: np.ndarray
    first_rounds: np.ndarray
    credits: np.ndarray
    quanta: np.ndarray

    @classmethod
    def of(
        cls, totals: Sequence[int], weights: Sequence[float], window: int
    ) -> "RoundRobin":
        """Build the schedule from each queue's token total and weight.

        Queues with positive weight get at least one token per round. Zero-weight queues start only
        after all of those are exhausted.
        """
        required = np.array(totals, np.int64) * CREDITS_PER_TOKEN
        phases = []
        round_no = 0
        credit = np.zeros_like(required)
        while (pending := credit < required).any():
            shares = (
                pending * weights
                if (pending * weights).any()
                else pending * np.array(totals)
            )
            quanta = np.rint(
                window * CREDITS_PER_TOKEN * (shares / shares.sum())
            ).astype(np.int64)
            quanta = np.where(shares > 0, np.maximum(quanta, CREDITS_PER_TOKEN), 0)
            phases.append((round_no, credit, quanta))
            num_rounds = -((credit - required)[shares > 0] // quanta[shares > 0]).max()
            round_no = round_no + num_rounds
            credit = np.minimum(credit + num_rounds * quanta, required)
        phases.append((round_no, credit, np.zeros_like(required)))
        return cls(np.array(totals, np.int64), *map(np.array, zip(*phases)))

    def turns(self, queue: int, starts: np.ndarray, stops: np.ndarray) -> Turns:
        """Split non-empty spans of one queue into the turns in which they are emitted."""
        span, rounds = expand_ranges(
            self._round_of(queue, starts), self._round_of(queue, stops - 1)
        )
        before = self._sent_before(rounds)
        after = self._sent_before(rounds + 1)
        start = np.maximum(starts[span], before[:, queue])
        stop = np.minimum(stops[span], after[:, queue])
        other_queue_tokens = after[:, :queue].sum(axis=1) + before[:, queue + 1 :].sum(
            axis=1
        )
        return Turns(span, start, stop - start, start + other_queue_tokens)

    def _sent_before(self, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has emitted before each of the given rounds."""
        phase = np.searchsorted(self.first_rounds, rounds, side="right") - 1
        credit = (
            self.credits[phase]
            + (rounds - self.first_rounds[phase])[:, None] * self.quanta[phase]
        )
        return np.minimum(credit // CREDITS_PER_TOKEN, self.totals)

    def _round_of(self, queue: int, token_offsets: np.ndarray) -> np.ndarray:
        """Return the first round in which the queue's credit covers each token offset."""
        cost = (token_offsets + 1) * CREDITS_PER_TOKEN
        phase = np.searchsorted(self.credits[:, queue], cost) - 1
        return (
            self.first_rounds[phase]
            + (cost - 1 - self.credits[phase, queue]) // self.quanta[phase, queue]
        )
