"""cabwise: ride-booking cancellation analytics on Spark.

Raw booking exports are cleaned once into a ``trips`` table; every report is a
lazy DataFrame transformation of that table built from Spark's own functions.
"""

__version__ = "0.1.0"
