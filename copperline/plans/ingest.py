"""Archive ingestion: classify members, check headers and lines, decide months, load rows.

A snapshot archive holds one `YYYY-MM/` folder per month with one CSV per force
and dataset. A load considers the folder months inside a trailing window ending
at the snapshot's publication month. A month loads only as a whole: if any of its
street, outcomes or stop-and-search files lacks a required header name, or any of
their lines breaks a column rule, the month keeps its earlier rows in all three
raw tables. Otherwise each raw table's month becomes exactly that month's lines.

Because a later snapshot replaces a month only when the month passes, the state
after loading snapshots in publication order is a pure function of the verdicts:
each month holds the lines of the newest snapshot in whose window it passed. The
plans below compute that state in one pass over the row tables instead of looping
over months on the driver. Everything that grows with rows is a scan, a filter or
a join against the member list, which grows only with the number of files.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from copperline.functions import blank_to_null, is_decimal_text, to_coordinate
from copperline.schemas import DATASET_WORDS, HEADERS, field_names
from copperline.sources.tables import Archive

# Months in a load's reload window, counted back from the publication month inclusive.
RELOAD_WINDOW_MONTHS = 38

# A member inside a month folder: `YYYY-MM/NAME` with no further sub-folder.
MEMBER_PATH = r"^([0-9]{4}-[0-9]{2})/([^/]+)$"
FOLDER_PREFIX = r"^([0-9]{4}-[0-9]{2})/"

MISSING_HEADER_NAME = "missing_header_name"


def _dataset_of(name: Column) -> Column:
    """First match wins: a search file's name may also contain 'street'."""
    return (
        F.when(name.contains("stop-and-search"), F.lit("stop_and_search"))
        .when(name.contains("street"), F.lit("street"))
        .when(name.contains("outcomes"), F.lit("outcomes"))
    )


def _force_slug(name: Column, dataset: Column) -> Column:
    branches = None
    for ds, word in DATASET_WORDS.items():
        pattern = rf"^[0-9]{{4}}-[0-9]{{2}}-(.+)-{word}\.csv$"
        slug = F.nullif(F.regexp_extract(name, pattern, 1), F.lit(""))
        branches = (F.when if branches is None else branches.when)(dataset == ds, slug)
    return branches


def classify_members(files: DataFrame) -> DataFrame:
    """Archive members that are data files of a month folder, with dataset and force.

    Keeps the header line for the header check; folder entries, files outside a
    month folder and files of no known dataset are left out.
    """
    name = F.regexp_extract("path", MEMBER_PATH, 2)
    staged = files.select(
        "file_id",
        "snapshot",
        "volume",
        F.regexp_extract("path", MEMBER_PATH, 1).alias("source_month"),
        name.alias("name"),
        "size_bytes",
        "header",
    ).where(F.col("name") != "")
    dataset = _dataset_of(F.col("name"))
    return staged.select(
        "file_id",
        "snapshot",
        "volume",
        "source_month",
        dataset.alias("dataset"),
        _force_slug(F.col("name"), dataset).alias("force_slug"),
        "size_bytes",
        "header",
    ).where(F.col("dataset").isNotNull())


def archive_manifest(files: DataFrame) -> DataFrame:
    """One row per classified member: snapshot, folder month, dataset and force."""
    return classify_members(files).drop("header")


def trailing_months(
    files: DataFrame, as_of: date | None = None, window: int = RELOAD_WINDOW_MONTHS
) -> DataFrame:
    """Folder months of each snapshot and whether they fall inside the reload window.

    The window holds the `window` calendar months ending with the month of `as_of`
    (default: each snapshot's own publication date).
    """
    folders = (
        files.select(
            "snapshot", F.regexp_extract("path", FOLDER_PREFIX, 1).alias("source_month")
        )
        .where(F.col("source_month") != "")
        .distinct()
    )
    end = F.trunc(F.lit(as_of) if as_of is not None else F.col("snapshot"), "month")
    first = F.date_format(F.add_months(end, -(window - 1)), "yyyy-MM")
    last = F.date_format(end, "yyyy-MM")
    return folders.select(
        "snapshot",
        "source_month",
        F.col("source_month").between(first, last).alias("in_window"),
    )


def _standard_names(dataset: Column) -> Column:
    branches = None
    for ds, header in HEADERS.items():
        names = F.array(*[F.lit(h) for h, _ in header])
        branches = (F.when if branches is None else branches.when)(dataset == ds, names)
    return branches


def header_check(members: DataFrame) -> DataFrame:
    """Classified files whose header is not the dataset's standard list of names.

    `missing` and `extra` are sorted standard names absent and other names present;
    `reordered` marks headers with the right names in another order. Only missing
    names stop a month from loading: fields are bound by name, so order and extra
    columns do not matter. A file with no header misses every name.
    """
    std = _standard_names(F.col("dataset"))
    names = F.when(F.col("header").isNull(), F.array().cast("array<string>")).otherwise(
        F.split(F.col("header"), ",", -1)
    )
    staged = members.select("file_id", "dataset", std.alias("std"), names.alias("names"))
    missing = F.array_sort(F.array_except("std", "names"))
    extra = F.array_sort(F.array_except("names", "std"))
    return staged.where(~(F.col("names") == F.col("std"))).select(
        "file_id",
        "dataset",
        missing.alias("missing"),
        extra.alias("extra"),
        ((F.size(missing) == 0) & (F.size(extra) == 0)).alias("reordered"),
    )


def _line_rules(dataset: str) -> list[tuple[str, Column, Column]]:
    """(rule name, broken?, offending value) for one dataset's data lines."""
    rules: list[tuple[str, Column, Column]] = []
    if dataset in ("street", "outcomes"):
        for c in ("month", "reported_by", "falls_within"):
            rules.append((f"null_{c}", blank_to_null(c).isNull(), F.lit(None).cast("string")))
    if dataset == "street":
        rules.append(("null_crime_type", blank_to_null("crime_type").isNull(), F.lit(None).cast("string")))
    for c in ("longitude", "latitude"):
        v = blank_to_null(c)
        rules.append((f"bad_{c}", v.isNotNull() & ~is_decimal_text(v), v))
    return rules


def line_violations(rows: DataFrame, dataset: str) -> DataFrame:
    """One row per data line of `rows` and column rule it breaks."""
    rules = _line_rules(dataset)
    any_broken = None
    for _, broken, _ in rules:
        any_broken = broken if any_broken is None else (any_broken | broken)
    hits = F.array(
        *[
            F.when(broken, F.struct(F.lit(rule).alias("rule"), value.alias("value")))
            for rule, broken, value in rules
        ]
    )
    return (
        rows.where(any_broken)
        .select(
            "file_id",
            "line_no",
            F.lit(dataset).alias("dataset"),
            F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("hit"),
        )
        .select("file_id", "line_no", "dataset", "hit.rule", "hit.value")
    )


def raw_contract_violations(archive: Archive) -> DataFrame:
    """Every data line of the three row tables that breaks a raw-table column rule."""
    out = None
    for ds in ("street", "outcomes", "stop_and_search"):
        v = line_violations(archive.rows(ds), ds)
        out = v if out is None else out.unionByName(v)
    return out


def month_verdicts(
    archive: Archive,
    members: DataFrame | None = None,
    as_of: date | None = None,
    window: int = RELOAD_WINDOW_MONTHS,
) -> DataFrame:
    """Per snapshot and window month: can the month load, and if not, why not."""
    members = classify_members(archive.files) if members is None else members
    months = trailing_months(archive.files, as_of, window).where("in_window").drop("in_window")
    where = members.select("file_id", "snapshot", "source_month")

    bad_files = (
        header_check(members)
        .where(F.size("missing") > 0)
        .join(where, "file_id")
        .groupBy("snapshot", "source_month")
        .agg(F.count(F.lit(1)).alias("bad_files"))
    )
    bad_lines = (
        raw_contract_violations(archive)
        .join(where, "file_id")
        .groupBy("snapshot", "source_month")
        .agg(
            F.count_distinct("dataset", "file_id", "line_no").alias("bad_lines"),
            F.collect_set("rule").alias("rules"),
        )
    )
    joined = months.join(bad_files, ["snapshot", "source_month"], "left").join(
        bad_lines, ["snapshot", "source_month"], "left"
    )
    n_files = F.coalesce("bad_files", F.lit(0)).cast("long")
    n_lines = F.coalesce("bad_lines", F.lit(0)).cast("long")
    header_reason = F.when(n_files > 0, F.array(F.lit(MISSING_HEADER_NAME))).otherwise(
        F.array().cast("array<string>")
    )
    reasons = F.array_sort(
        F.array_union(F.coalesce("rules", F.array().cast("array<string>")), header_reason)
    )
    return joined.select(
        "snapshot",
        "source_month",
        ((n_files == 0) & (n_lines == 0)).alias("ok"),
        n_files.alias("bad_files"),
        n_lines.alias("bad_lines"),
        reasons.alias("reasons"),
    )


def kept_months(verdicts: DataFrame) -> DataFrame:
    """The snapshot whose replacement each month keeps after loading in publication order."""
    return (
        verdicts.where("ok")
        .groupBy("source_month")
        .agg(F.max("snapshot").alias("snapshot"))
    )


# A raw row id packs its file's number, a signed 32-bit value, above the line number.
LINE_BITS = 32
MAX_FILE_NO = (1 << 31) - 1


def file_number(file_id: Column, below: int = 0) -> Column:
    """A member's number for row ids: its id where that fits, else the next free one below `below`.

    Member ids may be any long. Those outside 0 to `MAX_FILE_NO` count down in the order of
    their ids, so they never meet an id that is its own number. One row per member reaches
    the window.
    """
    fits = file_id.between(0, MAX_FILE_NO)
    place = F.row_number().over(Window.partitionBy(fits).orderBy(file_id))
    return F.when(fits, file_id).otherwise(F.lit(below).cast("long") - place)


def used_numbers(spark: SparkSession, path: str) -> tuple[int, int]:
    """The smallest and largest file number, 0 included, of the written `kept_files` at `path`."""
    files = spark.read.schema("file_id long, file_no long").parquet(path)
    # Lists written before files had numbers hold only ids that were their own.
    number = F.coalesce("file_no", "file_id")
    low, high = files.agg(F.min(number), F.max(number)).first()
    return min(low or 0, 0), max(high or 0, 0)


def row_id(file_no: Column, line_no: Column) -> Column:
    return file_no * F.lit(1 << LINE_BITS) + line_no


def file_no_of(row_id_col: str | Column) -> Column:
    """The file number packed into a raw row id."""
    c = F.col(row_id_col) if isinstance(row_id_col, str) else row_id_col
    return F.shiftright(c, LINE_BITS)


def _raw_projection(dataset: str, load_time: Column) -> list[Column]:
    cols: list[Column] = [
        row_id(F.col("file_no"), F.col("line_no")).alias("id"),
        F.col("source_month"),
    ]
    if dataset == "stop_and_search":
        cols.append(F.col("source_month").alias("month"))
    for c in field_names(dataset):
        if c in ("longitude", "latitude"):
            cols.append(to_coordinate(blank_to_null(c)).alias(c))
        else:
            cols.append(blank_to_null(c).alias(c))
    cols.append(load_time.alias("ingested_at"))
    return cols


def file_span(files: DataFrame) -> tuple[int, tuple[int, int] | None]:
    """(number of files, (smallest, largest) file id or None when empty), in one pass."""
    row = files.agg(F.count(F.lit(1)).alias("n"), F.min("file_id").alias("lo"), F.max("file_id").alias("hi")).first()
    return row["n"], (None if row["n"] == 0 else (row["lo"], row["hi"]))


def kept_files(members: DataFrame, kept: DataFrame, below: int = 0) -> DataFrame:
    """The member files whose lines the raw tables hold, with dataset, folder month and number.

    `below` is the smallest file number that earlier loads of the same tables used, or 0.
    """
    return members.join(kept, ["snapshot", "source_month"]).select(
        "file_id", "dataset", "source_month", file_number(F.col("file_id"), below).alias("file_no")
    )


def loaded_rows(
    archive: Archive,
    files: DataFrame,
    dataset: str,
    load_time: Column | None = None,
    id_range: tuple[int, int] | None = None,
) -> DataFrame:
    """A raw table's rows: the lines of `files` (see `kept_files`) for `dataset`.

    `id` packs the file's number and the line number, so it is unique and the same on every
    reload. `files` grows with the number of members, not rows; callers broadcast it
    after checking its size, so the row table is never shuffled. `id_range`, the
    smallest and largest kept member id, becomes a filter pushed into the scan, so
    row groups of members outside it are skipped by their statistics.
    """
    load_time = F.current_timestamp() if load_time is None else load_time
    chosen = files.where(F.col("dataset") == dataset).select("file_id", "source_month", "file_no")
    lines = archive.rows(dataset)
    if id_range is not None:
        lines = lines.where(F.col("file_id").between(id_range[0], id_range[1]))
    rows = lines.join(chosen, "file_id")
    return rows.select(*_raw_projection(dataset, load_time))


def lines_of(archive: Archive, members: DataFrame) -> Archive:
    """The archive with only the lines in the range of the members' ids: other files are skipped."""
    _, span = file_span(members)
    if span is None:
        return archive
    within = F.col("file_id").between(*span)
    lines = {t: getattr(archive, t).where(within) for t in ("street", "outcomes", "searches")}
    return replace(archive, **lines)
