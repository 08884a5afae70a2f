"""frostline: refrigerated-freight operations analytics on Apache Spark.

The library reads a carrier's eight operational tables (customers, locations,
drivers, vehicles, shipments, status history, temperature readings, invoices)
and answers delivery, revenue, lane, driver, temperature and receivables
questions; validates the data set-wise; derives expected event, reading and
invoice logs; lays tables out for fast access; and keeps versioned, validated
copies of the store. Everything is a DataFrame plan that Catalyst optimises.
"""

from frostline.session import get_session

__all__ = ["get_session"]
