"""Accounts, transactions and fraud alerts."""
