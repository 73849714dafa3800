"""Small invented archives written as the archive tables, for load-rule tests.

All rows here are made up for the tests; forces, areas and ids are invented.
"""

from __future__ import annotations

from datetime import date

from copperline.schemas import ARCHIVE_FILES, HEADERS, ROW_TABLE_SCHEMAS, RUN_LOG, field_names

STREET = ",".join(h for h, _ in HEADERS["street"])
OUTCOMES = ",".join(h for h, _ in HEADERS["outcomes"])
SEARCH = ",".join(h for h, _ in HEADERS["stop_and_search"])
STANDARD = {"street": STREET, "outcomes": OUTCOMES, "stop_and_search": SEARCH}
WORD = {"street": "street", "outcomes": "outcomes", "stop_and_search": "stop-and-search"}


class ArchiveBuilder:
    def __init__(self):
        self.files = []
        self.rows = {"street": [], "outcomes": [], "stop_and_search": []}
        self.run_log = []

    def folder(self, snapshot: date, month: str):
        self.files.append((len(self.files) + 1, snapshot, 0, f"{month}/", 0, None))

    def file(self, snapshot: date, month: str, dataset: str, force: str = "testshire-police", header=None, lines=()):
        file_id = len(self.files) + 1
        path = f"{month}/{month}-{force}-{WORD[dataset]}.csv"
        hdr = STANDARD[dataset] if header is None else header
        self.files.append((file_id, snapshot, 0, path, 100, hdr))
        names = field_names(dataset)
        for i, line in enumerate(lines):
            values = [line.get(n) for n in names]
            self.rows[dataset].append((file_id, i + 2, *values))
        return file_id

    def write(self, spark, folder: str) -> str:
        spark.createDataFrame(self.files, ARCHIVE_FILES).write.mode("overwrite").parquet(f"{folder}/archive_files.parquet")
        for ds, name in (("street", "street_rows"), ("outcomes", "outcome_rows"), ("stop_and_search", "search_rows")):
            spark.createDataFrame(self.rows[ds], ROW_TABLE_SCHEMAS[ds]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        spark.createDataFrame(self.run_log, RUN_LOG).write.mode("overwrite").parquet(f"{folder}/run_log.parquet")
        return folder


def crime(month: str, crime_type: str = "Burglary", force: str = "Testshire Police", **kw) -> dict:
    line = {
        "crime_id": kw.pop("crime_id", "c-" + month),
        "month": month,
        "reported_by": force,
        "falls_within": force,
        "longitude": "-1.500000",
        "latitude": "52.500000",
        "location": "On or near Test Street",
        "lsoa_code": "E01000001",
        "lsoa_name": "Testshire 001A",
        "crime_type": crime_type,
        "last_outcome_category": "Under investigation",
        "context": "",
    }
    line.update(kw)
    return line


def outcome(month: str, crime_id: str = "c-1", force: str = "Testshire Police", **kw) -> dict:
    line = {
        "crime_id": crime_id,
        "month": month,
        "reported_by": force,
        "falls_within": force,
        "longitude": "-1.500000",
        "latitude": "52.500000",
        "location": "On or near Test Street",
        "lsoa_code": "E01000001",
        "lsoa_name": "Testshire 001A",
        "outcome_type": "Investigation complete; no suspect identified",
    }
    line.update(kw)
    return line


def search(date_text: str = "2025-06-01T00:30:00+01:00", **kw) -> dict:
    line = {
        "type": "Person search",
        "date": date_text,
        "part_of_policing_operation": "False",
        "policing_operation": None,
        "latitude": "52.500000",
        "longitude": "-1.500000",
        "gender": "Male",
        "age_range": "18-24",
        "self_defined_ethnicity": "White - English/Welsh/Scottish/Northern Irish/British",
        "officer_defined_ethnicity": "White",
        "legislation": "Misuse of Drugs Act 1971 (section 23)",
        "object_of_search": "Controlled drugs",
        "outcome": "A no further action disposal",
        "outcome_linked_to_object_of_search": "False",
        "removal_of_more_than_outer_clothing": "False",
    }
    line.update(kw)
    return line
