"""Models that support the audits: anomaly scores, volume forecasts, coin segments and semantic type suggestions."""
