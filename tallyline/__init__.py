"""tallyline: batch and streaming feed analytics on Spark DataFrames.

The library counts lottery number tokens, totals taxi trips per day, joins
those totals to fuel prices to get earnings net of fuel cost, and parses the
raw delivered text files of all three feeds with bad lines set aside.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark
built-ins, so Catalyst plans it and the work stays in the JVM.  The
``plans`` modules compose them into the reporting queries; ``streaming``
keeps the same results current as records arrive.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
