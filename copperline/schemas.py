"""Column names, CSV header names and table schemas of the incident archive.

Each published data file is a CSV whose header names its columns; the loader binds
fields by those names, so the mapping from header name to column name below is the
single place where the file layout is described.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

COORDINATE = DecimalType(9, 6)

# Header names of a street (crime) file, in the published order, with our column names.
STREET_HEADER = [
    ("Crime ID", "crime_id"),
    ("Month", "month"),
    ("Reported by", "reported_by"),
    ("Falls within", "falls_within"),
    ("Longitude", "longitude"),
    ("Latitude", "latitude"),
    ("Location", "location"),
    ("LSOA code", "lsoa_code"),
    ("LSOA name", "lsoa_name"),
    ("Crime type", "crime_type"),
    ("Last outcome category", "last_outcome_category"),
    ("Context", "context"),
]

# An outcomes file repeats the first nine street columns, then the outcome.
OUTCOMES_HEADER = STREET_HEADER[:9] + [("Outcome type", "outcome_type")]

# Header names of a stop-and-search file, in the published order (latitude comes first here).
SEARCH_HEADER = [
    ("Type", "type"),
    ("Date", "date"),
    ("Part of a policing operation", "part_of_policing_operation"),
    ("Policing operation", "policing_operation"),
    ("Latitude", "latitude"),
    ("Longitude", "longitude"),
    ("Gender", "gender"),
    ("Age range", "age_range"),
    ("Self-defined ethnicity", "self_defined_ethnicity"),
    ("Officer-defined ethnicity", "officer_defined_ethnicity"),
    ("Legislation", "legislation"),
    ("Object of search", "object_of_search"),
    ("Outcome", "outcome"),
    ("Outcome linked to object of search", "outcome_linked_to_object_of_search"),
    ("Removal of more than just outer clothing", "removal_of_more_than_outer_clothing"),
]

DATASETS = ("street", "outcomes", "stop_and_search")

HEADERS = {
    "street": STREET_HEADER,
    "outcomes": OUTCOMES_HEADER,
    "stop_and_search": SEARCH_HEADER,
}

# The file-name word that marks each dataset inside an archive member name.
DATASET_WORDS = {
    "street": "street",
    "outcomes": "outcomes",
    "stop_and_search": "stop-and-search",
}

# The fourteen accepted crime categories, in their published order.
CRIME_TYPES = [
    "Violence and sexual offences",
    "Other theft",
    "Public order",
    "Other crime",
    "Robbery",
    "Shoplifting",
    "Bicycle theft",
    "Burglary",
    "Criminal damage and arson",
    "Anti-social behaviour",
    "Theft from the person",
    "Drugs",
    "Vehicle crime",
    "Possession of weapons",
]


def field_names(dataset: str) -> list[str]:
    """Column names of a dataset's data lines, in header order."""
    return [col for _, col in HEADERS[dataset]]


def _strings(names):
    return [StructField(n, StringType()) for n in names]


# Input tables: the archive's member list and its data lines, already bound by header name.
ARCHIVE_FILES = StructType(
    [
        StructField("file_id", LongType()),
        StructField("snapshot", DateType()),
        StructField("volume", IntegerType()),
        StructField("path", StringType()),
        StructField("size_bytes", LongType()),
        StructField("header", StringType()),
    ]
)

LINE_KEY = [StructField("file_id", LongType()), StructField("line_no", IntegerType())]

ROW_TABLE_SCHEMAS = {
    ds: StructType(LINE_KEY + _strings(field_names(ds))) for ds in DATASETS
}

RUN_LOG = StructType(
    [
        StructField("id", LongType()),
        StructField("crime_last_updated", TimestampType()),
        StructField("status", StringType()),
        StructField("error_message", StringType()),
        StructField("checked_at", TimestampType()),
    ]
)

# Raw tables as loaded: text fields with '' as NULL, coordinates typed, one id and load time per row.
RAW_CRIMES = StructType(
    [StructField("id", LongType()), StructField("source_month", StringType())]
    + [
        StructField(c, COORDINATE if c in ("longitude", "latitude") else StringType())
        for c in field_names("street")
    ]
    + [StructField("ingested_at", TimestampType())]
)

RAW_OUTCOMES = StructType(
    [StructField("id", LongType()), StructField("source_month", StringType())]
    + [
        StructField(c, COORDINATE if c in ("longitude", "latitude") else StringType())
        for c in field_names("outcomes")
    ]
    + [StructField("ingested_at", TimestampType())]
)

RAW_SEARCHES = StructType(
    [
        StructField("id", LongType()),
        StructField("source_month", StringType()),
        StructField("month", StringType()),
    ]
    + [
        StructField(c, COORDINATE if c in ("longitude", "latitude") else StringType())
        for c in field_names("stop_and_search")
    ]
    + [StructField("ingested_at", TimestampType())]
)

RAW_SCHEMAS = {"street": RAW_CRIMES, "outcomes": RAW_OUTCOMES, "stop_and_search": RAW_SEARCHES}

FCT_CRIMES = StructType(
    [
        StructField("id", LongType()),
        StructField("crime_id", StringType()),
        StructField("month", DateType()),
        StructField("reported_by", StringType()),
        StructField("falls_within", StringType()),
        StructField("longitude", COORDINATE),
        StructField("latitude", COORDINATE),
        StructField("location", StringType()),
        StructField("lsoa_code", StringType()),
        StructField("lsoa_name", StringType()),
        StructField("crime_type", StringType()),
        StructField("last_outcome_category", StringType()),
    ]
)

FCT_OUTCOMES = StructType(
    [
        StructField("id", LongType()),
        StructField("crime_id", StringType()),
        StructField("month", DateType()),
        StructField("reported_by", StringType()),
        StructField("falls_within", StringType()),
        StructField("longitude", COORDINATE),
        StructField("latitude", COORDINATE),
        StructField("location", StringType()),
        StructField("lsoa_code", StringType()),
        StructField("lsoa_name", StringType()),
        StructField("outcome_type", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)

FCT_SEARCHES = StructType(
    [
        StructField("id", LongType()),
        StructField("month", DateType()),
        StructField("search_date", DateType()),
        StructField("search_time", StringType()),
        StructField("type", StringType()),
        StructField("part_of_policing_operation", BooleanType()),
        StructField("longitude", COORDINATE),
        StructField("latitude", COORDINATE),
        StructField("gender", StringType()),
        StructField("age_range", StringType()),
        StructField("self_defined_ethnicity", StringType()),
        StructField("officer_defined_ethnicity", StringType()),
        StructField("legislation", StringType()),
        StructField("object_of_search", StringType()),
        StructField("outcome", StringType()),
        StructField("outcome_linked_to_object_of_search", BooleanType()),
        StructField("removal_of_more_than_outer_clothing", BooleanType()),
    ]
)
