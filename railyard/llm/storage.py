"""Intermediate tables in the shared scratch folder: they cut lineage and survive lost executors."""

from __future__ import annotations

from railyard.sources.tables import stored

__all__ = ["stored"]
