"""Published zip volumes: unpacking, CSV dialect, damaged archives and the monthly job on them.

All records here are made up for the tests, the damage included.
"""

import csv
import io
import zipfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from copperline.plans import monthly, refresh, runlog
from copperline.sources import zip_archive
from copperline.warehouse import Warehouse
from tests.archive_builder import OUTCOMES, SEARCH, STREET

FIRST, SECOND, THIRD = date(2026, 1, 20), date(2026, 2, 20), date(2026, 3, 20)


def _zip(members: dict[str, str]) -> bytes:
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("2026-01/", "")
        for name, text in members.items():
            z.writestr(name, text.encode())
    return packed.getvalue()


def _crime(crime_id: str, month: str = "2026-01", location: str = "Road", kind: str = "Burglary") -> str:
    return f"{crime_id},{month},Testshire Police,Testshire Police,-1.5,52.5,{location},E01000001,Area 1,{kind},,"


def _member(month: str, force: str, word: str) -> str:
    return f"{month}/{month}-{force}-{word}.csv"


def _volumes(spark, rows):
    return spark.createDataFrame(rows, "snapshot date, volume int, content binary")


def _store(spark, scratch) -> refresh.RawStore:
    return refresh.RawStore(spark, Warehouse(spark, f"{scratch}/store"))


@pytest.mark.parametrize("text", [
    "a,b,c\n1,2,3\n", "a,b\r\n\r\n1,2\r\n\n\n3,4", '"x,1","say ""hi""",z\n', '"two\r\nlines\n\nmore",b\r\nc,d\n',
    ",,\n,a,\n", '"",""\n', "\n\n", "", 'in"side,"q"\n', "short\na,b,c,d\n", 'x,"' + 'long ""text"", ' * 20_000 + '"\ny,z',
    "a" * 200_000 + ",b\n", "," * 3000 + "\n",
])
def test_records_and_fields_match_a_csv_reader(spark, text):
    frame = spark.createDataFrame([(text,)], "text string")
    got = frame.select(F.posexplode(zip_archive.records(F.col("text"))).alias("n", "record"))
    rows = [r["f"] for r in got.select("n", zip_archive.fields(F.col("record")).alias("f")).orderBy("n").collect()]
    csv.field_size_limit(1 << 30)
    want = [[f or None for f in row] for row in csv.reader(io.StringIO(text, newline="")) if row]
    assert rows == want


def test_each_line_loads_once_where_volumes_repeat_number_and_path(spark, scratch):
    path = _member("2026-01", "testshire-police", "street")
    volumes = [(FIRST, 0, _zip({path: f"{STREET}\n{_crime(i)}\n{_crime(i + i)}\n"})) for i in "abc"]
    store = _store(spark, scratch)
    refresh.refresh_from_publications(spark, _volumes(spark, volumes), store)
    rows = store.table("street").select("id", "crime_id").collect()
    assert sorted(r["crime_id"] for r in rows) == ["a", "aa", "b", "bb", "c", "cc"]
    assert len({r["id"] for r in rows}) == 6


def test_two_volumes_make_one_archive(spark, scratch):
    wide = STREET + "".join(f",Extra {k}" for k in range(30))
    first = _zip({
        _member("2026-01", "testshire-police", "street"): STREET + "\r\n\r\n" + _crime("a", location='"On ""The"" Road,\nNorth"')
        + "\r\n\r\n" + _crime("b")[:-2] + "\r\n",
        _member("2026-01", "testshire-police", "stop-and-search"): SEARCH + "\n",
    })
    second = _zip({
        _member("2026-01", "otherside-police", "street"): wide + "\n" + _crime("c") + ",x" * 30 + "\n" + _crime("c") + "\n",
        _member("2026-01", "otherside-police", "outcomes"): OUTCOMES + "\n",
    })
    store = _store(spark, scratch)
    runs = refresh.refresh_from_publications(spark, _volumes(spark, [(FIRST, 0, first), (FIRST, 1, second)]), store)
    assert [(r.publication_date, r.status) for r in runs] == [(FIRST, "success")]
    rows = refresh.published_rows(store, "street").collect()
    assert sorted(r["crime_id"] for r in rows) == ["a", "b", "c", "c"]
    assert {r["from_snapshot"] for r in rows} == {FIRST}
    assert next(r["location"] for r in rows if r["crime_id"] == "a") == 'On "The" Road,\nNorth'
    assert store.table("street").select("id").distinct().count() == 4


def test_a_cut_volume_changes_nothing_and_the_next_run_goes_on(spark, scratch):
    street = _member("2026-01", "testshire-police", "street")
    good = _zip({street: STREET + "\n" + _crime("old") + "\n"})
    whole = _zip({street: STREET + "\n" + _crime("new") + "\n"})
    damaged = bytearray(_zip({street: STREET + "\n" + _crime("x") * 50 + "\n"}))
    at = damaged.find(b"street.csv") + 40
    damaged[at : at + 8] = b"\x00" * 8
    bad_month = _zip({
        street: STREET + "\n" + _crime("newest") + "\n",
        _member("2026-02", "testshire-police", "street"): STREET + "\n" + _crime("y", kind="") + "\n",
        _member("2026-03", "testshire-police", "street"): "",
    })
    zips = _volumes(spark, [
        (FIRST, 0, good), (SECOND, 0, whole), (SECOND, 1, whole[: len(whole) // 2]),
        (date(2026, 2, 25), 0, bytes(damaged)), (date(2026, 2, 26), 0, None), (THIRD, 0, bad_month),
    ])
    store = _store(spark, scratch)
    for publication in (SECOND, date(2026, 2, 25), date(2026, 2, 26)):
        refresh.refresh_from_volumes(spark, zips.where(F.col("snapshot") == FIRST), store, FIRST)
        run = refresh.refresh_from_volumes(spark, zips.where(F.col("snapshot") == publication), store, publication)
        assert run.status == "failure"
        assert [r["crime_id"] for r in store.table("street").collect()] == ["old"]
    refresh.refresh_from_volumes(spark, zips.where(F.col("snapshot") == THIRD), store, THIRD)
    assert [r["crime_id"] for r in store.table("street").collect()] == ["newest"]
    log = runlog.with_failed_months(store.run_log()).orderBy("id").collect()
    assert [r["status"] for r in log] == ["success"] + ["failure"] * 4
    assert [list(r["failed_months"]) for r in log] == [[], [], [], [], ["2026-03", "2026-02"]]
    assert all(r["error_message"].startswith("zip extraction failed: ") for r in log[1:4])


def test_other_errors_are_no_damage(spark, scratch):
    with pytest.raises(Exception, match="content"):
        refresh.refresh_from_volumes(spark, spark.range(1).withColumnRenamed("id", "volume"), _store(spark, scratch), FIRST)


def _year(crimes: int) -> dict[str, str]:
    lines = {m: "".join(_crime(f"{m}-{k}", m) + "\n" for k in range(n)) for m, n in (("2025-01", 20), ("2026-01", crimes))}
    return {_member(m, "testshire-police", "street"): STREET + "\n" + text for m, text in lines.items()}


def test_report_from_the_refreshed_store(spark, scratch):
    store = _store(spark, scratch)
    for _ in range(2):  # a second run on the same zips changes nothing
        refresh.refresh_from_publications(spark, _volumes(spark, [(FIRST, 0, _zip(_year(25)))]), store)
        made = monthly.report_from_store(spark, store)
        row = made.map_rows.collect()
        assert [(r["lsoa_code"], r["cy_crimes"], r["ly_crimes"], r["crime_change_pct"]) for r in row] == [("E01000001", 25, 20, 0.25)]
        assert made.headlines.first()["areas_more"] == 1
        made.raise_if_failed()


def test_given_zips_load_as_a_csv_reader_reads_them(spark, data_root, scratch):
    zips = spark.read.parquet(f"{data_root}/sf0.01/snapshot_zips.parquet")
    newest = zips.where("snapshot = '2026-09-25'")
    store = _store(spark, scratch)
    refresh.refresh_from_volumes(spark, newest, store, date(2026, 9, 25))
    held = {r["source_month"] for r in store.versions().collect()}
    want = []
    for row in newest.collect():
        with zipfile.ZipFile(io.BytesIO(row["content"])) as packed:
            for name in packed.namelist():
                if name.endswith("street.csv") and name[:7] in held:
                    lines = csv.DictReader(io.StringIO(packed.read(name).decode(), newline=""))
                    want += [tuple((line[c] or "") for c in ("Crime ID", "Location", "Context", "Crime type")) for line in lines]
    got = store.table("street").select("crime_id", "location", "context", "crime_type").fillna("").collect()
    assert len(held) == 6 and sorted(tuple(r) for r in got) == sorted(want)
