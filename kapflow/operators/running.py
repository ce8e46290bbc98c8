"""Running totals in file order that stay parallel inside one huge statement.

A plain ``Window.partitionBy(statement_id, ...)`` puts a whole statement in one
task, and a single statement can hold a large share of all rows. Instead the
ordering column is cut into fixed ranges ("blocks"): each block is summed in
parallel, the block totals get an exclusive running total (one row per block,
so that window stays small), and each row adds its block's offset to the
running total inside its block. Line numbers are unique within a statement,
so a block never holds more than ``block_width`` rows of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kapflow.session import shared_dir

BLOCK_WIDTH = 1 << 16


def running_sums(df: DataFrame, keys: Sequence[str], order_col: str, values: dict[str, Column],
                 inclusive: bool = True, block_width: int = BLOCK_WIDTH, materialize: bool = True,
                 then_by: Sequence[str] = ()) -> DataFrame:
    """Add one column per ``values`` entry: the sum of that value over the rows of
    the same ``keys`` whose ``order_col`` is smaller (and equal, when inclusive).
    Sums over no rows are 0. Rows with an equal ``order_col`` are ordered by ``then_by``.

    The rows are shuffled once, by (keys, block), for their running sums inside
    the block. The blocks' totals are summed where the rows lie, without sorting
    them, and only those small rows move to get each block's offset.

    The rows feed two branches (block totals and the final join), so with
    ``materialize`` they are first checkpointed to the session's shared
    checkpoint folder: the input plan runs once and a lost executor never
    replays it.
    """
    keys = list(keys)
    blk = "_blk"
    staged = df.withColumns({blk: F.floor(F.col(order_col) / F.lit(block_width)),
                             **{f"_v_{name}": value for name, value in values.items()}})
    if materialize:
        shared_dir(df.sparkSession)
        staged = staged.checkpoint(eager=True)
    upto = 0 if inclusive else -1
    inside = Window.partitionBy(*keys, blk).orderBy(order_col, *then_by).rowsBetween(Window.unboundedPreceding, upto)
    windowed = staged.withColumns({f"_i_{n}": F.coalesce(F.sum(f"_v_{n}").over(inside), F.lit(0)) for n in values})

    totals = staged.groupBy(*keys, blk).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    before = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, blk, *[
        F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in values])

    joined = windowed.join(offsets, keys + [blk], "inner")
    keep = [F.col(c) for c in df.columns if c not in values]
    return joined.select(*keep, *[(F.col(f"_o_{n}") + F.col(f"_i_{n}")).alias(n) for n in values])


def join_by_range(rows: DataFrame, facts: DataFrame, keys: Sequence[str], how: str = "inner",
                  block_width: int = BLOCK_WIDTH) -> DataFrame:
    """Join ``facts`` (one row per ``keys``, with ``last_line_no``) to every row of its key.

    Each fact is repeated once per line range of its key and the join is on key
    and range, so one huge statement is spread over many tasks.
    """
    def block(line_no: str) -> Column:
        return F.greatest(F.floor(F.coalesce(F.col(line_no), F.lit(0)) / F.lit(block_width)), F.lit(0).cast("bigint"))

    ranged = facts.withColumn("_blk", F.explode(F.sequence(F.lit(0).cast("bigint"), block("last_line_no"))))
    return (rows.withColumn("_blk", block("line_no"))
            .join(ranged.drop("last_line_no"), [*keys, "_blk"], how).drop("_blk"))
