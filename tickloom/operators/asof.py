"""As-of join: match each left row to the latest quote at or before its timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, xxhash64

from tickloom.operators.series import Series


def asof_join(
    left: DataFrame, quotes: DataFrame, join_key: str, time_col: str
) -> DataFrame:
    """Add a `quote` struct to `left`: the latest row of `quotes` with the same `join_key` at or before `time_col`.

    The struct holds `time_col` and the quote's other non-key columns, which break ties in column order (highest wins).
    It is null if no quote matches. Both sides are unioned into one series and the quote is forward-filled,
    so the cost is linear and a skewed join key is spread across many tasks.
    """
    value_cols = [name for name in quotes.columns if name not in (join_key, time_col)]
    # Salt with a row hash so that even a burst of rows with the same timestamp can be split across blocks.
    quote_rows = quotes.select(
        join_key,
        time_col,
        struct(time_col, *value_cols).alias("quote"),
        lit(False).alias("_is_probe"),
        xxhash64(*quotes.columns).alias("_scatter"),
    )
    probe_rows = left.withColumns(
        {"_is_probe": lit(True), "_scatter": xxhash64(*left.columns)}
    )
    combined = probe_rows.unionByName(quote_rows, allowMissingColumns=True)
    forward_filled = Series.by_volume(
        combined, [join_key], [time_col, "_is_probe", "_scatter"]
    ).running(maxima={"quote": col("quote")})
    return forward_filled.rows.filter("_is_probe").drop("_is_probe", "_scatter")
