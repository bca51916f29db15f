"""Spend, supplier and price reports for store owners and analysts."""
