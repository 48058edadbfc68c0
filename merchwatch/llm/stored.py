"""Intermediate tables on shared storage, which outlive the executors that made them."""

from merchwatch.session import stored

__all__ = ["stored"]
