"""Reusable relational operators: de-duplication, latest versions, paging,
top-k per group and connected components."""
