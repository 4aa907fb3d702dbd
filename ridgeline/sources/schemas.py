"""Declared schemas of the raw inputs.

Jobs never infer a schema: a declared one keeps column pruning exact and makes
malformed text fields arrive as NULL instead of changing the table's shape.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


# Forum comments as read from JSON lines: the 21 fields of a comment record.
COMMENTS = _schema(
    ("id", StringType()),
    ("archived", BooleanType()),
    ("author", StringType()),
    ("author_flair_css_class", StringType()),
    ("author_flair_text", StringType()),
    ("body", StringType()),
    ("controversiality", LongType()),
    ("created_utc", StringType()),
    ("distinguished", StringType()),
    ("downs", LongType()),
    ("edited", StringType()),
    ("gilded", LongType()),
    ("link_id", StringType()),
    ("name", StringType()),
    ("parent_id", StringType()),
    ("retrieved_on", LongType()),
    ("score", LongType()),
    ("score_hidden", BooleanType()),
    ("subreddit", StringType()),
    ("subreddit_id", StringType()),
    ("ups", LongType()),
)

# Hourly page-count files, one row per text line with the file it came from.
PAGECOUNT_LINES = _schema(("file_name", StringType()), ("line", StringType()))

# Page counts in the older layout, which starts each line with the hour.
PAGECOUNT_ARCHIVE = _schema(("line", StringType()))

# Daily station observations, the eight columns of the headerless CSV.
WEATHER_OBS = _schema(
    ("station", StringType()),
    ("date", StringType()),
    ("observation", StringType()),
    ("value", IntegerType()),
    ("mflag", StringType()),
    ("qflag", StringType()),
    ("sflag", StringType()),
    ("obstime", StringType()),
)

# Daily maximum temperature with station position, six CSV columns.
TMAX_READINGS = _schema(
    ("station", StringType()),
    ("date", DateType()),
    ("latitude", FloatType()),
    ("longitude", FloatType()),
    ("elevation", FloatType()),
    ("tmax", FloatType()),
)

# Access-log lines with their file and 1-based line number.
LOG_LINES = _schema(("file_name", StringType()), ("line_no", LongType()), ("line", StringType()))

# Directed graph as adjacency lines 'node: n1 n2 ...'.
LINK_LINES = _schema(("line", StringType()))

SHOPPERS = _schema(
    ("custid", LongType()),
    ("province", StringType()),
    ("postalcode", StringType()),
    ("member_since", DateType()),
)

PAYMENT_METHODS = _schema(("pmid", LongType()), ("custid", LongType()), ("mtype", StringType()))

PURCHASES = _schema(
    ("purchid", LongType()),
    ("custid", LongType()),
    ("pmid", LongType()),
    ("amenid", LongType()),
    ("pdate", DateType()),
    ("amount", DecimalType(10, 2)),
)

AMENITIES = _schema(
    ("amenid", LongType()),
    ("amenity", StringType()),
    ("tags", MapType(StringType(), StringType())),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
)

# A message topic as a broker delivers it: position, broker time, raw payload.
STREAM_MESSAGES = _schema(
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("ts", TimestampType()),
    ("value", BinaryType()),
)

# Colour words given to RGB swatches.
COLOUR_SAMPLES = _schema(("R", IntegerType()), ("G", IntegerType()), ("B", IntegerType()), ("word", StringType()))

# A text corpus: one document per row.
DOCUMENTS = _schema(
    ("doc_id", LongType()),
    ("text", StringType()),
    ("lang", StringType()),
    ("source", StringType()),
    ("n_chars", LongType()),
)

TABLES = {
    "comments": COMMENTS,
    "pagecount_lines": PAGECOUNT_LINES,
    "pagecount_archive": PAGECOUNT_ARCHIVE,
    "weather_obs": WEATHER_OBS,
    "tmax_readings": TMAX_READINGS,
    "log_lines": LOG_LINES,
    "link_lines": LINK_LINES,
    "shoppers": SHOPPERS,
    "payment_methods": PAYMENT_METHODS,
    "purchases": PURCHASES,
    "amenities": AMENITIES,
    "stream_messages": STREAM_MESSAGES,
    "colour_samples": COLOUR_SAMPLES,
    "documents": DOCUMENTS,
}
