"""cinelake: film-investment analytics on Spark.

Loads raw film and credits deliveries into a raw / refined / curated Parquet
lake and reports return on investment by director, genre, year, decade and
budget band.  Every operator is a lazy ``DataFrame -> DataFrame`` function built
from Spark's own expressions, so Catalyst plans, prunes and pushes down the
whole job.
"""

__version__ = "0.1.0"
