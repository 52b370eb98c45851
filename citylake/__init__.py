"""citylake: city open data as Spark DataFrame jobs.

Raw datasets land in a bronze lake, are cleaned and located in silver, and are
assigned to nested zones (district, neighbourhood, block) with a grid-indexed
point-in-polygon join.  Gold jobs compute housing statistics, composite scores
for quality of life, transport, leisure and public services per zone and year,
and serving jobs answer lookups, timelines, comparisons, rankings and GeoJSON
exports from those tables.  Streamed feeds are merged into a current-state
table with Structured Streaming.
"""

__version__ = "0.1.0"
