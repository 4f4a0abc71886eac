-- The clean trips table itself, as the report oracles see it.
SELECT * FROM trips
