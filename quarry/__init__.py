"""quarry: cleaning, profiling, statistics and reporting operators on Spark DataFrames.

The library is organised as

* ``quarry.sources``   -- declared table schemas, readers, views and versioned snapshot writes
* ``quarry.functions`` -- Column expressions (lenient parsing, address splitting, calendar features)
* ``quarry.operators`` -- DataFrame -> DataFrame operators (cleaning, aggregates, profiling, statistics)
* ``quarry.plans``     -- end-to-end jobs on epidemic panels, property sales, bike trips, films and sales
* ``quarry.streaming`` -- incremental, restartable versions of some of those jobs

Every operator is lazy and written with built-in Spark functions, so Catalyst can push filters
and projections into the scans and whole-stage code generation keeps the work in the JVM.
"""

__version__ = "0.1.0"
