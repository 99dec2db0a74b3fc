"""ledgerline: Spark jobs for an exchange's market data and account warehouse.

Two families of jobs live here:

* market: decode landed order-book snapshots, derive best bid, best ask and
  percentage spread, raise threshold alerts, and keep a lake of observations
  partitioned by book, UTC day and hour (batch and Structured Streaming);
* warehouse: load user, deposit, withdrawal and event extracts into a star
  schema of five dimensions and three facts, repeatably, and answer business
  questions over it.

Every operator is a function from DataFrames to a DataFrame; the ``plans``
package wires them to tables on disk.
"""

__version__ = "0.1.0"
