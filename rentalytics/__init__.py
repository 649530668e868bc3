"""rentalytics: reports and bulk changes for a vehicle-rental marketplace, as Spark jobs.

The package turns raw extracts of a rental marketplace (people, bookings, payments,
gateway replies, vendor payouts, subscriptions, cars, listings and a cash ledger)
into the reports its operations team reads, and applies queued change requests to
those tables as bulk jobs.

Layout:

* ``sources``    typed loading of the tables, gateway reply flattening, sinks.
* ``functions``  column expressions shared by operators (status tests, parsers, formats).
* ``operators``  DataFrame -> DataFrame transformations, grouped by subject.
* ``plans``      runnable jobs over a table folder: reports, backfills, publication.
* ``streaming``  Structured Streaming jobs for payments and change requests.
"""

__all__ = ["settings"]
