"""Building blocks over DataFrames: page extraction, dedupe, selection, current offers, ranks, components."""
