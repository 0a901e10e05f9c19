"""Price, market and currency reports."""
