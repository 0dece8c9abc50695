"""portolan: a Spark-native data lake for visitor arrivals and country indicators.

Raw exports (arrival records with coded fields, wide indicator panels, temperature
series and city demographics) are cleaned, conformed to one shared country
dimension and stored as a star schema of Parquet tables.  Analyses run over the
stored facts or straight from the raw inputs as one lazy Spark plan.

Layout:

* ``sources``    – declared table schemas, lenient reads by column name, writes
* ``functions``  – column expressions (text cleaning, numbers from text, dates)
* ``operators``  – reusable DataFrame operators (dedup, decode, aliasing, keys,
                   reshaping, ranking, shares, sketches)
* ``plans``      – the table-building jobs and the analyses built on them
* ``streaming``  – Structured Streaming versions of the arrival loads
"""

__version__ = "0.1.0"
