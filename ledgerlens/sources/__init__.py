"""Readers: typed ledger tables, NFT moves from JSON, landed feed documents
and metric CSV."""

from .ledger import Ledger, ledger_scan

__all__ = ["Ledger", "ledger_scan"]
