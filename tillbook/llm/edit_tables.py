"""Minimum-cost edit scripts for role sequences, computed with Four-Russians lookup tables.

A valid sequence is either empty, or an optional system row followed by user/assistant pairs. A
four-state automaton accepts this language. At any position in a conversation, the costs of
repairing the remaining rows from each state form a four-element cost vector. Every relevant state
is reachable with one or two inserts, so only a few distinct vectors remain after normalizing by
subtracting the minimum. For each vector and each possible block of rows, the tables store the
vector before the block and the state reached by the optimal edits.

A conversation then takes two lookups per block. Each block is expanded backward to recover its
per-row vectors. With the remaining cost known at every row, greedily choosing the lexicographically
smallest minimum-cost edit yields the lexicographically smallest minimum-cost script.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillbook.llm.arrays import run_start_mask, expand_ranges

# A row's symbol is the index of its role initial in ROLE_INITIALS (or OTHER_ROLE), plus TRUNCATED
# if its text is truncated. UNUSABLE marks a row that must be deleted, and END follows the last row
# of a conversation.
ROLE_INITIALS = "sua"
OTHER_ROLE, TRUNCATED, UNUSABLE, END = 3, 4, 8, 9

START_STATE = 0
FINAL_VECTOR = 0

_PADDING, _SYMBOLS = 10, 11
_AFTER_SYSTEM = 1
_AFTER_USER = 2
_AFTER_ASSISTANT = 3
_STATES = 4
_MAX_EDIT_LETTERS = 3


class Costs(NamedTuple):
    """Edit costs, as small positive integers. `truncated` is added per retained truncated row."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class EditScript(NamedTuple):
    """The concatenated edits of several sequences, with the total cost of each sequence.

    The per-edit arrays hold the sequence index (`owners`), the edit code (`letters`), the target
    row (`rows`) and whether an assistant turn is expected there (`assistant_is_due`).
    """

    costs: np.ndarray
    owners: np.ndarray
    letters: np.ndarray
    rows: np.ndarray
    assistant_is_due: np.ndarray


class _Transitions(NamedTuple):
    """Lookup tables indexed by the cost vector after a block and the block's code.

    They store the vector before the block, the offset subtracted to normalize it, and the exit
    state for each entry state.
    """

    vector: np.ndarray
    offset: np.ndarray
    state: np.ndarray


class EditTables:
    """Precomputed transitions for single symbols and for every block of `block_rows` symbols."""

    def __init__(self, costs: Costs = Costs(), block_rows: int = 3):
        if min(*costs, block_rows) < 1:
            raise ValueError("Costs and block_rows must be at least 1")
        vectors = [(0, 2 * costs.insert, costs.insert, 0)]
        steps = []
        for next_vector in vectors:
            for symbol in range(_SYMBOLS):
                best = (
                    min(_iter_edit_options(costs, next_vector, symbol, state))
                    for state in range(_STATES)
                )
                totals, scripts, states = zip(*best)
                if (
                    prev_vector := tuple(total - min(totals) for total in totals)
                ) not in vectors:
                    vectors.append(prev_vector)
                steps.append((vectors.index(prev_vector), min(totals), states, scripts))

        prev_vector_ids, offsets, states, scripts = zip(*steps)
        shape = len(vectors), _SYMBOLS
        self.block_rows = block_rows
        self.vectors = np.array(vectors)
        letters = np.array(scripts, f"S{_MAX_EDIT_LETTERS}").view(np.uint8)
        self._letters = letters.reshape(*shape, _STATES, _MAX_EDIT_LETTERS)
        self._step = self._block = _Transitions(
            np.array(prev_vector_ids, np.int16).reshape(shape),
            np.array(offsets, np.int16).reshape(shape),
            np.array(states, np.int8).reshape(*shape, _STATES),
        )
        for _ in range(1, block_rows):
            self._block = _prepend_symbol(self._block, self._step)

    def transfer(self, symbols: np.ndarray) -> np.ndarray:
        """Compute the transfer table used to chain a part with the rest of its conversation.

        There is one row per cost vector that may follow the part. It holds the vector before the
        part, followed by the exit state for each entry state.
        """
        vectors = np.arange(len(self.vectors))
        exit_states = np.tile(np.arange(_STATES), (len(vectors), 1))
        for code in self._blocks(symbols, np.array([len(symbols)]))[1][::-1].tolist():
            exit_states = np.take_along_axis(
                exit_states, self._block.state[vectors, code], axis=1
            )
            vectors = self._block.vector[vectors, code]
        return np.column_stack([vectors, exit_states]).astype(np.int16)

    def trace(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        entries: np.ndarray,
        exits: np.ndarray,
    ) -> EditScript:
        """Return the optimal edits for sequences with the given entry states and exit vectors."""
        blocks, codes, counts = self._blocks(symbols, lengths)
        seq_ids, block_nums = expand_ranges(0, counts)
        order = np.argsort(block_nums, kind="stable")
        # Vectorize across sequences: look up all first blocks together, then all second, and so on.
        batches = np.split(order, np.flatnonzero(run_start_mask(block_nums[order]))[1:])
        next_vector, state = np.empty((2, *blocks.shape), np.intp)
        first_vectors = exits.astype(np.intp)
        last_states = entries.astype(np.intp)
        for idx in reversed(batches):
            next_vector[idx, -1] = first_vectors[seq_ids[idx]]
            first_vectors[seq_ids[idx]] = self._block.vector[
                next_vector[idx, -1], codes[idx]
            ]
        for idx in batches:
            state[idx, 0] = last_states[seq_ids[idx]]
            last_states[seq_ids[idx]] = self._block.state[
                next_vector[idx, -1], codes[idx], state[idx, 0]
            ]
        costs = np.bincount(
            seq_ids, self._block.offset[next_vector[:, -1], codes], len(lengths)
        )
        costs = (
            costs
            + self.vectors[first_vectors, entries]
            - self.vectors[exits, last_states]
        )

        for pos in reversed(range(1, self.block_rows)):
            next_vector[:, pos - 1] = self._step.vector[
                next_vector[:, pos], blocks[:, pos]
            ]
        for pos in range(self.block_rows - 1):
            lookup_key = next_vector[:, pos], blocks[:, pos], state[:, pos]
            state[:, pos + 1] = self._step.state[lookup_key]
        letters = self._letters[next_vector, blocks, state]
        block, pos, prior_inserts = np.nonzero(letters)
        return EditScript(
            costs.astype(np.int64),
            seq_ids[block],
            letters[block, pos, prior_inserts],
            block_nums[block] * self.block_rows + pos,
            (state[block, pos] == _AFTER_USER) != (prior_inserts % 2 == 1),
        )

    def _blocks(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the padded blocks, each block's code, and the block count per sequence."""
        counts = -(-lengths // self.block_rows)
        blocks = np.full((counts.sum(), self.block_rows), _PADDING)
        blocks.ravel()[
            expand_ranges((np.cumsum(counts) - counts) * self.block_rows, lengths)[1]
        ] = symbols
        return blocks, blocks @ _SYMBOLS ** np.arange(self.block_rows), counts


def chain_parts(transfers: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each part's entry state and exit vector, given the transfer tables in part order."""
    entries, exits = [START_STATE], [FINAL_VECTOR]
    for transfer in transfers[:0:-1]:
        exits.append(int(transfer[exits[-1], 0]))
    exits.reverse()
    for transfer, vector in zip(transfers[:-1], exits):
        entries.append(int(transfer[vector, 1 + entries[-1]]))
    return entries, exits


def _iter_edit_options(
    costs: Costs, next_vector: tuple[int, ...], symbol: int, state: int
) -> Iterator[tuple[int, str, int]]:
    """Yield (cost including remaining rows, edit codes, next state) per way to consume `symbol`."""
    for inserts in range(_MAX_EDIT_LETTERS):
        expected_state = _AFTER_ASSISTANT if state == _AFTER_USER else _AFTER_USER
        moves = []
        if symbol == _PADDING:
            moves.append(("", 0, state))
        elif symbol != END:
            moves.append(("D", costs.delete, state))
        elif state in (START_STATE, _AFTER_ASSISTANT):
            moves.append(("", 0, START_STATE))
        if symbol < UNUSABLE:
            penalty = costs.truncated * (symbol >= TRUNCATED)
            role_state = symbol % TRUNCATED + 1
            moves.append(("R", penalty + costs.rerole, expected_state))
            if role_state == expected_state or (state, role_state) == (
                START_STATE,
                _AFTER_SYSTEM,
            ):
                moves.append(("K", penalty, role_state))
        for letter, cost, next_state in moves:
            yield inserts * costs.insert + cost + next_vector[
                next_state
            ], "I" * inserts + letter, next_state
        state = expected_state


def _prepend_symbol(block: _Transitions, step: _Transitions) -> _Transitions:
    """Extend the block tables by one leading symbol, the block code's least significant digit."""
    num_vectors = len(block.vector)
    states = np.take_along_axis(
        block.state[:, :, None], step.state[block.vector], axis=3
    )
    return _Transitions(
        step.vector[block.vector].reshape(num_vectors, -1),
        (block.offset[:, :, None] + step.offset[block.vector]).reshape(num_vectors, -1),
        states.reshape(num_vectors, -1, _STATES),
    )
