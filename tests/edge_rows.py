"""A small hand-made booking export that exercises every cleaning rule and report edge.

All values are made up for the tests. 1 January 2024 is a Monday.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMA = (
    "order_id bigint, driver_id string, status int, cancelled_by string, pickup_loc string, "
    "drop_loc string, pickup_time string, start_time string, drop_time string, travel_distance double"
)

EDGE_ROWS = [
    (1, "D1", 5, "driver", "North", "Airport", "01-01-2024 10:00", "NULL", "NULL", 30.0),
    (1, "D1", 5, "driver", "North", "Airport", "01-01-2024 10:00", "NULL", "NULL", 30.0),
    (2, "D1", 4, "NULL", "North", "Mall", "01-01-2024 15:59", "01-01-2024 16:00", "01-01-2024 16:36", 6.0),
    (3, "D1", 4, "NULL", "South", "Airport", "01-01-2024 23:20", "01-01-2024 23:30", "02-01-2024 00:42", 40.0),
    (4, "D1", 5, "customer", "South", "Mall", "01-01-2024 12:00", "NULL", "NULL", 4.0),
    (5, "NULL", 5, "driver", "South", "Airport", "01-01-2024 11:00", "NULL", "NULL", 20.0),
    (6, "NULL", 5, "customer", "North", "Airport", "01-01-2024 03:59", "NULL", "NULL", 25.0),
    (7, "D2", 4, "NULL", "North", "Airport", "01-01-2024 04:00", "01-01-2024 04:05", "01-01-2024 04:41", 32.0),
    (8, "D2", 4, "NULL", "North", "Airport", "02-01-2024 09:59", "02-01-2024 10:05", "NULL", None),
    (9, "D3", 5, "driver", "North", "Airport", "02-01-2024 16:00", "NULL", "NULL", 34.0),
    (10, "D2", 5, "driver", "South", "Mall", "03-01-2024 21:59", "NULL", "NULL", 5.0),
    (11, "D4", 5, "driver", "North", "Airport", "02-01-2024 13:00", "02-01-2024 13:05", "02-01-2024 13:50", 31.0),
    (12, "D4", 4, "customer", "North", "Airport", "02-01-2024 14:00", "02-01-2024 14:05", "02-01-2024 14:50", 31.0),
    (13, "D3", 5, "NULL", "South", "Mall", "4-1-2024 22:00:30", "NULL", "NULL", 7.0),
    (14, "D2", 3, "NULL", "South", "Airport", "NULL", "NULL", "NULL", 22.0),
    (15, "D1", 5, "customer", "North", "Mall", "NULL", "NULL", "NULL", 9.0),
]


def edge_bookings(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(EDGE_ROWS, RAW_SCHEMA)
