"""Extracted CSV members read into archive tables, columns bound by each file's header."""

import os
from datetime import date

from copperline.plans import ingest
from copperline.sources.csv_archive import read_csv_archive
from tests.archive_builder import SEARCH, STREET

# Invented lines; the reordered header swaps longitude and latitude and adds a column.
REORDERED = "Crime ID,Month,Reported by,Falls within,Latitude,Longitude,Location,LSOA code,LSOA name,Crime type,Last outcome category,Context,Notes"


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_bind_by_name_quotes_and_blanks(spark, scratch):
    root = os.path.join(scratch, "archive")
    _write(root, "2026-01/2026-01-testshire-police-street.csv",
           STREET + "\n"
           'c1,2026-01,Testshire Police,Testshire Police,-1.500000,52.500000,"On or near ""The"" Street, North",E01000001,Area 1,Burglary,,\n'
           ',2026-01,Testshire Police,Testshire Police,,,On or near Park, ,Area 1,Anti-social behaviour,,"two\nlines"\n')
    _write(root, "2026-01/2026-01-otherside-police-street.csv",
           REORDERED + "\n"
           "c3,2026-01,Otherside Police,Otherside Police,53.100000,-2.200000,On or near Lane,E01000002,Area 2,Drugs,Under investigation,,note\n")
    _write(root, "2026-01/2026-01-testshire-police-stop-and-search.csv", SEARCH + "\n")
    # A file whose header line was lost: its first line is data, so every name is missing.
    _write(root, "2026-02/2026-02-testshire-police-street.csv",
           "c9,2026-02,Testshire Police,Testshire Police,-1.5,52.5,On or near Road,E01000001,Area 1,Drugs,,\n"
           "c10,2026-02,Testshire Police,Testshire Police,-1.5,52.5,On or near Road,E01000001,Area 1,Drugs,,\n")
    archive = read_csv_archive(spark, root, date(2026, 7, 24))
    files = {r["path"]: r for r in archive.files.collect()}
    assert set(files) == {"2026-01/", "2026-02/", "2026-02/2026-02-testshire-police-street.csv",
                          "2026-01/2026-01-otherside-police-street.csv",
                          "2026-01/2026-01-testshire-police-street.csv",
                          "2026-01/2026-01-testshire-police-stop-and-search.csv"}
    assert files["2026-01/"]["header"] is None
    assert len({r["file_id"] for r in files.values()}) == 6
    street = {r["crime_id"]: r for r in archive.street.collect()}
    assert street["c1"]["location"] == 'On or near "The" Street, North'
    assert street["c1"]["line_no"] == 2
    assert street["c3"]["longitude"] == "-2.200000" and street["c3"]["latitude"] == "53.100000"
    headless = [r for r in street.values() if r["file_id"] == files["2026-02/2026-02-testshire-police-street.csv"]["file_id"]]
    assert len(headless) == 1 and headless[0]["month"] is None and headless[0]["line_no"] == 2
    blank = [r for r in archive.street.collect() if r["crime_id"] is None and r["lsoa_code"] == " "][0]
    assert blank["lsoa_code"] == " " and blank["context"] == "two\nlines" and blank["line_no"] == 3
    assert archive.searches.count() == 0
    problems = ingest.header_check(ingest.classify_members(archive.files)).collect()
    got = sorted((len(r["missing"]), list(r["extra"])[:1]) for r in problems)
    assert got == [(0, ["Notes"]), (12, ["-1.5"])]


def test_zip_members_match_extracted_folder(spark, scratch):
    import zipfile

    from copperline.sources.zip_archive import read_zip_archive

    root = os.path.join(scratch, "archive")
    members = {
        "2026-01/2026-01-testshire-police-street.csv":
            STREET + "\n" + 'c1,2026-01,Testshire Police,Testshire Police,-1.500000,52.500000,"On or near ""A"", B",E01000001,Area 1,Burglary,,"x\ny"\n',
        "2026-01/2026-01-otherside-police-street.csv":
            REORDERED + "\n" + "c3,2026-01,Otherside Police,Otherside Police,53.100000,-2.200000,Lane,E01000002,Area 2,Drugs,,,n\n",
        "2026-01/2026-01-testshire-police-stop-and-search.csv": SEARCH + "\n",
    }
    for rel, text in members.items():
        _write(root, rel, text)
    zpath = os.path.join(scratch, "snapshot.zip")
    with zipfile.ZipFile(zpath, "w") as z:
        z.writestr("2026-01/", "")
        for rel, text in members.items():
            z.writestr(rel, text)
    from_zip = read_zip_archive(spark, zpath, date(2026, 7, 24))
    from_folder = read_csv_archive(spark, root, date(2026, 7, 24))
    strip = lambda df: sorted(tuple(r) for r in df.drop("file_id").collect())
    assert strip(from_zip.street.drop("line_no")) == strip(from_folder.street.drop("line_no"))
    assert sorted(r["line_no"] for r in from_zip.street.collect()) == [2, 2]
    paths = {r["path"]: r["header"] for r in from_zip.files.collect()}
    assert paths["2026-01/"] is None and paths["2026-01/2026-01-testshire-police-stop-and-search.csv"] == SEARCH


def test_wide_files_keep_every_field(spark, scratch):
    root = os.path.join(scratch, "wide")
    extra = [f"Extra {k}" for k in range(40)]
    values = "c1,2026-01,Testshire Police,Testshire Police,-1.5,52.5,On or near Road,E01000001,Area 1,Drugs,Charged,"
    _write(root, "2026-01/2026-01-testshire-police-street.csv",
           ",".join([*extra, STREET]) + "\n" + ",".join(["x"] * 40) + "," + values + "\n")
    archive = read_csv_archive(spark, root, date(2026, 7, 24))
    row = archive.street.first()
    assert (row["crime_id"], row["lsoa_code"], row["crime_type"]) == ("c1", "E01000001", "Drugs")
    problems = ingest.header_check(ingest.classify_members(archive.files)).first()
    assert len(problems["missing"]) == 0 and len(problems["extra"]) == 40
