"""Readers for stored tables, raw CSV files and extracts at URLs."""
