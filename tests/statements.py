"""Tolerances for comparing job results with their reference SQL."""

# These jobs subtract nearly equal numbers, so results near zero lose relative precision and need an absolute tolerance.
ABSOLUTE_TOLERANCES = dict.fromkeys(
    ["ratio_zscores", "pair_rolling_correlation", "pair_hedge_fit"], 1e-8
)
ABSOLUTE_TOLERANCES["pair_trade_backtest"] = 1e-12
