"""Auditing, replaying and learning from logged agent experience."""
