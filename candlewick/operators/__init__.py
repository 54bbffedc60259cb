"""DataFrame operators: cleaning, candles, analysis, quotes, audits, sketches, serving."""
