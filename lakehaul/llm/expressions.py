"""SQL expression builders for array operations within a row."""

from __future__ import annotations


def let(body: str, **bindings: str) -> str:
    """Bind named expressions for use in `body`. Each is evaluated once and may reference earlier bindings.

    A column is not enough: the optimizer may inline its expression into a lambda and evaluate it for every element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def running_totals(array_expr: str) -> str:
    """Build SQL for the inclusive prefix sums of a numeric array. The stride doubles in each of log n passes."""
    passes = "sequence(0, CAST(log2(greatest(size(_numbers), 1)) AS INT))"
    scan_step = "transform(_sums, (_sum, _at) -> _sum + coalesce(get(_sums, _at - shiftleft(1, _pass)), 0))"
    body = f"aggregate({passes}, _numbers, (_sums, _pass) -> {scan_step})"
    return let(body, _numbers=f"CAST({array_expr} AS ARRAY<BIGINT>)")
