"""Optimizer barrier for splitting long column expressions into separate steps."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_columns_barrier(rows: DataFrame, **exprs: str) -> DataFrame:
    """Add or replace columns like ``withColumns``, but prevent the optimizer from inlining the expressions.

    The values are produced by a single-row generator, so downstream filters reference the output columns
    instead of duplicating the expressions. Whole-stage codegen also starts a new method, which keeps long
    expressions below the JVM's method size limit for JIT compilation.
    """
    passthrough_cols = [f"`{name}`" for name in rows.columns if name not in exprs]
    fields = ", ".join(f"{expr} AS `{name}`" for name, expr in exprs.items())
    return rows.selectExpr(*passthrough_cols, f"inline(array(struct({fields})))")
