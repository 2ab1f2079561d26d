"""Small hand-checkable inputs built by the tests (all values made up)."""

from salesforge.schema import RAW_SCHEMA

# Ten raw rows: an exact duplicate, a case variant, an empty row, a NULL in each
# column, every range violation, an impossible date and January in two years.
TINY_ROWS = [
    ("05-01-2023", "Toys", 10.0, 5.0, "Regular", 100.0, 2),
    ("05-01-2023", "Toys", 10.0, 5.0, "Regular", 100.0, 2),
    ("05-01-2023", " toys ", 10.0, 5.0, "regular", 100.0, 2),
    (None, None, None, None, None, None, None),
    ("10-02-2023", "Sports", None, 10.0, "Premium", 200.0, 4),
    ("11-02-2023", "Sports", -5.0, 120.0, "Premium", 300.0, 6),
    ("15-03-2023", None, 40.0, -3.0, None, None, None),
    (None, "Fashion", 25.0, None, "Occasional", 400.0, -1),
    ("31-02-2023", "Fashion", 50.0, 18.0, "Occasional", 500.0, 7),
    ("20-01-2024", "Books", 20.0, 0.0, "Regular", 300.0, 9),
]


def tiny(spark):
    return spark.createDataFrame(TINY_ROWS, RAW_SCHEMA)
