"""Analyses of promotions, forecasts, suppliers and inventory that span several fact tables."""
