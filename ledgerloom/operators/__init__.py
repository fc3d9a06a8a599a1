"""Ledger, holdings, performance and price-series operators (DataFrame -> DataFrame)."""
