"""vitrine: a Spark-native order warehouse for an online store.

The library turns the landed pages of a paginated order API and the store's
catalog spreadsheet into warehouse tables (customers, products, kits,
kits_content, orders), checks the tables' rules, sets bad rows aside and
loads history as a backfill or one day at a time.  Every function takes and
returns Spark DataFrames; the I/O lives in ``vitrine.sources`` and
``vitrine.streaming``.
"""

__version__ = "0.1.0"
