"""diarylake: food, exercise and body-measurement diaries on Apache Spark.

Nested daily diary documents of many users are validated, reduced to the
latest load of each day, flattened into five related tables, merged into a
month-partitioned Parquet store and summarised per day.  Every step is a
DataFrame-to-DataFrame function, so Catalyst plans the whole job.
"""

from diarylake.schema import (
    DAY_KEY,
    DOC_SCHEMA,
    MEALS,
    NUTRIENTS,
    Tables,
)

__all__ = ["DAY_KEY", "DOC_SCHEMA", "MEALS", "NUTRIENTS", "Tables"]
