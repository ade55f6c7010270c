"""Models fitted to the stored facts: prices, clicks, forecasts, segments and label suggestions."""
