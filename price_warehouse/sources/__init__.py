"""Readers for landed feed tables and the paged HTTP source."""
