"""Fitted models: boosted trees per market and series, one pooled model, and event regressions."""
