"""Split a message's rows into batches under a byte limit, preserving order."""

from __future__ import annotations

# Maximum row payload per write request: 9 MiB, to stay below the 10 MB transport limit.
MAX_REQUEST_BYTES = 9 * 1024 * 1024

_BLOCK = 64


def assign_batch_numbers(row_sizes: str, max_bytes: int | str) -> str:
    """Map an array of row sizes to an array of zero-based batch numbers.

    A row is added to the current batch if it fits and otherwise starts a new one, so an oversized row
    gets its own batch and no batch is empty. A running sum cannot express this, because each batch
    boundary depends on the previous one.

    Spark copies the `aggregate` accumulator at every step, so collecting all states in one pass would be
    quadratic. The first pass computes each block's initial state, and the second the states within it.
    """
    blocks = f"transform(sequence(1, size({row_sizes}), {_BLOCK}), start -> slice({row_sizes}, start, {_BLOCK}))"
    block_start_states = f"""aggregate(
        {blocks},
        array(named_struct('batch', -1, 'filled', 0L)),
        (states, block) -> array_append(
            states,
            aggregate(block, element_at(states, -1), (state, bytes) -> {_next_batch_state("state", max_bytes)})))"""
    row_states = f"""aggregate(
        coalesce(block, array()),
        array(entry),
        (states, bytes) -> array_append(states, {_next_batch_state("element_at(states, -1)", max_bytes)}))"""
    return f"""IF(
        aggregate({row_sizes}, 0L, (total, bytes) -> total + bytes) <= {max_bytes},
        array_repeat(0, size({row_sizes})),
        flatten(zip_with(
            {blocks},
            {block_start_states},
            (block, entry) -> slice({row_states}.batch, 2, {_BLOCK}))))"""


def _next_batch_state(state: str, max_bytes: int | str) -> str:
    return f"""IF(
        {state}.batch >= 0 AND {state}.filled + bytes <= {max_bytes},
        named_struct('batch', {state}.batch, 'filled', {state}.filled + bytes),
        named_struct('batch', {state}.batch + 1, 'filled', bigint(bytes)))"""
