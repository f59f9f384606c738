"""Price warehouse: a PySpark engine for paged feeds of daily commodity market prices.

Landed feed pages are typed, deduplicated within each page and merged into a keyed
bronze table with a per-batch audit trail and a resume cursor; a silver star schema
(commodity, market, variety and date dimensions around a price fact) is built on top.
Everything is expressed with the DataFrame API so Catalyst plans and distributes it.
"""

__version__ = "0.1.0"
