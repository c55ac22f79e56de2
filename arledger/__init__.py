"""arledger: accounts-receivable analytics on Apache Spark.

The library reads landed customer and payment files (as raw line tables or
text files), validates and types them, loads them into typed tables, and
publishes two reports of amounts owed and received:

* the financial report, computed from the stored tables, per payment date and
  per customer name;
* the debtor report, computed straight from the landed files, per payment date
  and per customer id.

Every step is a DataFrame transformation, so Catalyst prunes columns, pushes
filters into Parquet scans and plans partial aggregation before each shuffle.
"""

__version__ = "0.1.0"
