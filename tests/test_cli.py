"""The command line refreshes a snapshot zip into a store and skips an unchanged date."""

import os
import zipfile
from datetime import date

from copperline.__main__ import main
from copperline.plans import refresh
from copperline.warehouse import WAREHOUSE_CONF, Warehouse
from tests.archive_builder import STREET


def test_refresh_from_zip_then_skip(spark, scratch, capsys):
    zpath = os.path.join(scratch, "snapshot.zip")
    # Invented lines for a two-month archive.
    with zipfile.ZipFile(zpath, "w") as z:
        for month in ("2026-05", "2026-06"):
            z.writestr(f"{month}/", "")
            z.writestr(f"{month}/{month}-testshire-police-street.csv",
                       STREET + f"\nc-{month},{month},Testshire Police,Testshire Police,-1.5,52.5,Road,E01000001,Area 1,Burglary,,\n")
    spark.conf.set(WAREHOUSE_CONF, os.path.join(scratch, "store"))
    try:
        assert main(["refresh", zpath, "2026-07-24"]) == 0
        assert main(["refresh", zpath, "2026-07-24"]) == 0
    finally:
        spark.conf.unset(WAREHOUSE_CONF)
    out = capsys.readouterr().out
    assert "2026-07-24: success (run 1)" in out and "2026-07-24: skipped" in out
    store = refresh.RawStore(spark, Warehouse(spark, os.path.join(scratch, "store")))
    assert sorted(r["crime_id"] for r in store.table("street").collect()) == ["c-2026-05", "c-2026-06"]
    assert [r["snapshot"] for r in store.versions().collect()] == [date(2026, 7, 24)] * 2


def test_broken_zip_is_logged_and_changes_nothing(spark, scratch):
    whole, broken, root = (os.path.join(scratch, name) for name in ("whole.zip", "broken.zip", "store"))
    # Invented lines; the second zip is cut short on purpose.
    with zipfile.ZipFile(whole, "w") as z:
        for month in ("2025-06", "2026-06"):
            lines = "".join(
                f"\nc-{month}-{k},{month},Testshire Police,Testshire Police,-1.5,52.5,Road,E01000001,Area 1,Burglary,,"
                for k in range(25)
            )
            z.writestr(f"{month}/{month}-testshire-police-street.csv", STREET + lines + "\n")
    with open(whole, "rb") as full, open(broken, "wb") as cut:
        cut.write(full.read()[:-40])
    spark.conf.set(WAREHOUSE_CONF, root)
    try:
        assert main(["refresh", whole, "2026-07-24"]) == 0
        assert main(["refresh", broken, "2026-08-28"]) == 1
        assert main(["build", root]) == 0
        assert main(["report", root]) == 0
    finally:
        spark.conf.unset(WAREHOUSE_CONF)
    store = refresh.RawStore(spark, Warehouse(spark, root))
    assert store.table("street").count() == 50
    log = store.run_log().orderBy("id").collect()
    assert [(r["id"], r["status"]) for r in log] == [(1, "success"), (2, "failure")]
    assert log[1]["error_message"].startswith("zip extraction failed: ")
