"""Demand-forecast analytics on Spark.

The package turns forecast feeds and an item master into the reports and
serving tables a planning team uses:

* the demand matrix: forecast pounds per SKU in monthly columns, one report
  per product network (items chosen by a description search term);
* the monthly rollup: cases and pounds per SKU and calendar month, numbered
  and published to a serving table;
* the item sync: new item codes appended to a serving copy of the item master;
* data-quality, reconciliation and streaming variants of the above.

Everything is expressed as DataFrame operations so that Catalyst can push
filters and projections into the scans and Spark can distribute the work.
"""

__all__ = ["schemas"]
