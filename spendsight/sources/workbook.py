"""Read spreadsheet workbook exports (``.xlsx``) into typed tables, and report what can't be read.

``WorkbookSource`` is a Spark data source: ``spark.read.format("workbook")`` with one task
per file. It reads one named sheet as text cells, row by row, and reports a file that is no
workbook, a missing sheet or a missing column as a row of its own. ``load_sheet`` then gives
the cells their declared types and stores rows and faults of a sheet in one pass.

An ``.xlsx`` file is a zip of XML parts. Shared and inline strings, numbers, booleans and the
stored values of formulas are read; empty cells may be left out. The first row names the
columns; case, spaces and signs in the names don't matter, so ``CampaignID`` is
``campaign_id``. Numbers under a date column are days since 1899-12-30.
"""

from __future__ import annotations

import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from xml.etree import ElementTree

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import (
    BooleanType, DataType, DateType, DecimalType, IntegerType, LongType, MapType, StringType, StructField, StructType)

from spendsight.operators.profiles import value_counts
from spendsight.session import scratch_path
from spendsight.sources.database import Database
from spendsight.sources.tables import (
    CAMPAIGN_META, CHANNEL_RATES, SHEET_AUDIENCES, SHEET_PERFORMANCE, SHEET_REGIONS)

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
SPREADSHEET_EPOCH = "1899-12-30"
# What reading a file raises that is no workbook, or a broken one.
DAMAGE = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, LookupError, ValueError)
# Columns that every row has besides those of the sheet.
PLACE = (StructField("source_file", StringType()), StructField("source_row", IntegerType()),
         StructField("error_cells", MapType(StringType(), StringType())), StructField("fault", StringType()))


@dataclass(frozen=True)
class Sheet:
    """A sheet of the workbook and the table that it becomes.

    ``headers`` has the headers of columns that are not simply named after their column. A
    ``shared`` sheet stands whole in every file, so its rows are taken from one file only.
    """

    name: str
    table: str
    schema: StructType
    headers: dict[str, str] = field(default_factory=dict)
    shared: bool = True


CALENDAR = StructType([StructField("date_id", IntegerType()), StructField("full_date", DateType()),
                       *(StructField(part, IntegerType()) for part in ("year", "month", "day")),
                       StructField("is_weekend", BooleanType())])
FACT_SHEET = Sheet("FactCampaignPerformance", "sheet_performance", SHEET_PERFORMANCE,
                   {"cost_inr": "Cost (₹)", "revenue_inr": "Revenue (₹)"}, shared=False)
SHEETS = (
    FACT_SHEET,
    Sheet("DimCampaignMeta", "campaign_meta", StructType([f for f in CAMPAIGN_META if f.name != "updated_at"])),
    Sheet("DimChannelRates", "channel_rates", CHANNEL_RATES),
    Sheet("DimTargetAudience", "sheet_audiences", SHEET_AUDIENCES),
    Sheet("DimDate", "calendar", CALENDAR),
    Sheet("DimRegion", "sheet_regions", SHEET_REGIONS),
)


# --- files -------------------------------------------------------------------

def store_of(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path within it."""
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def _same_name(header: str) -> str:
    return re.sub(r"[\W_]+", "", header).lower()


def _unescaped(text: str) -> str:
    """Characters that XML can't hold are written as ``_x0007_``."""
    return re.sub(r"_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), text)


def _text(node: ElementTree.Element | None) -> str:
    return "" if node is None else _unescaped("".join(t.text or "" for t in node.iter(f"{MAIN}t")))


def _each(part, tag: str) -> Iterator[ElementTree.Element]:
    """The elements ``tag`` of a part one by one; what has been read is let go."""
    above = []
    for event, node in ElementTree.iterparse(part, ("start", "end")):
        if event == "start":
            above.append(node)
            continue
        above.pop()
        if node.tag == f"{MAIN}{tag}":
            yield node
            if above:
                above[-1].remove(node)


class Workbook:
    """An open ``.xlsx`` file."""

    def __init__(self, file):
        self.zip = zipfile.ZipFile(file)
        targets = {r.get("Id"): r.get("Target") for r in
                   ElementTree.fromstring(self.zip.read("xl/_rels/workbook.xml.rels"))}
        book = ElementTree.fromstring(self.zip.read("xl/workbook.xml"))
        self.parts = {s.get("name"): posixpath.normpath(posixpath.join("/xl", targets[s.get(RELATION)]))[1:]
                      for s in book.iter(f"{MAIN}sheet")}
        self.shared: list[str] | None = None

    def _shared_string(self, number: str) -> str:
        if self.shared is None:
            with self.zip.open("xl/sharedStrings.xml") as part:
                self.shared = [_text(node) for node in _each(part, "si")]
        return self.shared[int(number)]

    def rows(self, sheet: str) -> Iterator[tuple[int, dict[int, tuple[str, str]]]]:
        """Row number and, per column from 0, the kind of its cell and the text; empty cells are left out."""
        with self.zip.open(self.parts[sheet]) as part:
            number = 0
            for row in _each(part, "row"):
                number, at, cells = int(row.get("r", number + 1)), -1, {}
                for cell in row.iter(f"{MAIN}c"):
                    at = _column(cell.get("r")) if cell.get("r") else at + 1
                    kind, value = cell.get("t", "n"), cell.findtext(f"{MAIN}v")
                    if kind == "inlineStr":
                        value = _text(cell.find(f"{MAIN}is"))
                    elif kind == "s" and value:
                        value = self._shared_string(value)
                    elif kind == "str" and value:
                        value = _unescaped(value)
                    if value:
                        cells[at] = kind, value
                yield number, cells


def _column(reference: str) -> int:
    """The column of a cell such as ``AB12``, from 0."""
    return reduce(lambda n, letter: n * 26 + ord(letter) - 64, re.match("[A-Z]+", reference)[0], 0) - 1


# --- the data source ---------------------------------------------------------

class WorkbookSource(DataSource):
    """``spark.read.format("workbook")``: the sheet ``sheet`` of every ``.xlsx`` file under ``path``.

    The schema names the wanted columns, all as text, followed by ``PLACE``. The option
    ``header.<column>`` gives a header, and ``shared`` says that the sheet stands whole in
    every file: rows then come from the first file that has it, faults from all.
    """

    @classmethod
    def name(cls) -> str:
        return "workbook"

    def reader(self, schema: StructType) -> "WorkbookReader":
        return WorkbookReader(schema, self.options)


@dataclass
class WorkbookFile(InputPartition):
    path: str
    with_rows: bool


class WorkbookReader(DataSourceReader):
    def __init__(self, schema: StructType, options):
        self.columns = [f.name for f in schema.fields][:-len(PLACE)]
        self.sheet, self.path = options["sheet"], options["path"]
        self.shared = options.get("shared", "false").lower() == "true"
        self.headers = {c: _same_name(options.get(f"header.{c}", c)) for c in self.columns}

    def partitions(self) -> list[WorkbookFile]:
        store, folder = store_of(self.path)
        files = sorted(f.path for f in store.get_file_info(fs.FileSelector(folder, recursive=True))
                       if f.type == fs.FileType.File and f.extension == "xlsx")
        if not self.shared:
            return [WorkbookFile(path, True) for path in files]
        first = next((path for path in files if not self._open(path)[1]), None)
        return [WorkbookFile(path, path == first) for path in files]

    def _open(self, path: str) -> tuple[Iterator, list[str], dict[str, int]]:
        """The rows after the header, what is missing, and each column's place."""
        try:
            book = Workbook(store_of(self.path)[0].open_input_file(path))
            if self.sheet not in book.parts:
                return iter(()), ["missing sheet"], {}
            rows = book.rows(self.sheet)
            header = {_same_name(text): at for at, (_, text) in next(rows, (1, {}))[1].items()}
        except DAMAGE:
            return iter(()), ["not a workbook"], {}
        places = {c: header[name] for c, name in self.headers.items() if name in header}
        return rows, [f"missing column {c}" for c in self.columns if c not in places], places

    def read(self, partition: WorkbookFile) -> Iterator[tuple]:
        rows, faults, places = self._open(partition.path)
        nothing = (None,) * len(self.columns)
        for fault in faults:
            yield (*nothing, partition.path, None, None, fault)
        try:
            for number, cells in rows if partition.with_rows else ():
                own = [cells.get(places.get(c, -1), (None, None)) for c in self.columns]
                if any(text for _, text in own):
                    errors = {c: text for c, (kind, text) in zip(self.columns, own) if kind == "e"}
                    yield (*(None if kind == "e" else text for kind, text in own), partition.path, number, errors, None)
        except DAMAGE:
            yield (*nothing, partition.path, None, None, "damaged sheet")


# --- typed tables ------------------------------------------------------------

def _typed(text: Column, kind: DataType) -> Column:
    """The value of a text cell; NULL if the type can't hold it as it is."""
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, DateType):
        days = text.try_cast("double")
        serial = F.date_add(F.lit(SPREADSHEET_EPOCH).cast("date"), days.try_cast("int"))
        return F.when(days.isNull(), text.try_cast("date")).when(days == F.floor(days), serial)
    if isinstance(kind, (IntegerType, LongType, DecimalType)):
        # a workbook keeps numbers in binary, so 0.1 may be written as 0.1000000000000000055
        exact = text.try_cast(DecimalType(38, 16))
        value = exact.try_cast(kind)
        return F.when(F.abs(value - exact) < F.lit(1e-9), value)
    return text.try_cast(kind)


def read_sheet(spark: SparkSession, folder: str, sheet: Sheet) -> DataFrame:
    """Typed rows of a sheet with ``source_file``, ``source_row`` and ``faults``.

    ``faults`` holds a struct of ``problem``, ``column_name`` and ``cell`` for each cell that is
    an error or doesn't fit its column; the value is then NULL. What a whole file lacks comes
    as a row without a number.
    """
    spark.dataSource.register(WorkbookSource)
    cells = (spark.read.format("workbook").schema(StructType([*(StructField(c, StringType()) for c in sheet.schema.names), *PLACE]))
             .options(sheet=sheet.name, shared=sheet.shared, **{f"header.{c}": h for c, h in sheet.headers.items()}).load(folder))

    def fault(problem: Column, column: Column, cell: Column) -> Column:
        return F.struct(problem.alias("problem"), column.alias("column_name"), cell.alias("cell"))

    found = [F.when(F.col("fault").isNotNull(), fault(
        F.regexp_extract("fault", "^(missing column|.*)", 1), F.nullif(F.regexp_extract("fault", "^missing column (.*)", 1), F.lit("")),
        F.lit(None).cast("string")))]
    for f in sheet.schema:
        text = F.coalesce(F.col("error_cells")[f.name], F.col(f.name))
        found.append(F.when(text.isNotNull() & _typed(F.col(f.name), f.dataType).isNull(),
                            fault(F.lit("unreadable cell"), F.lit(f.name), text)))
    return cells.select(*[_typed(F.col(f.name), f.dataType).alias(f.name) for f in sheet.schema],
                        "source_file", "source_row", F.array_compact(F.array(*found)).alias("faults"))


def load_sheets(spark: SparkSession, folder: str, database: Database, sheets: tuple[Sheet, ...] = SHEETS) -> None:
    """Store every sheet as a typed table of ``database``, and what couldn't be read as ``faults``.

    Files are parsed once. ``faults`` has a row per missing sheet, missing column and unreadable
    cell with its file, and the row and text of the cell.
    """
    faults = []
    for sheet in sheets:
        path = scratch_path(spark, sheet.table)
        parsed = read_sheet(spark, folder, sheet)
        parsed.write.parquet(path)
        parsed = spark.read.schema(parsed.schema).parquet(path)
        database.save(sheet.table, parsed.where("source_row IS NOT NULL").select(*sheet.schema.names))
        faults.append(parsed.select(F.lit(sheet.name).alias("sheet_name"), "source_file", "source_row", F.inline("faults")))
    database.save("faults", reduce(DataFrame.union, faults))


def sheet_inventory(database: Database, sheets: tuple[Sheet, ...] = SHEETS) -> DataFrame:
    """Per sheet and column: rows loaded, values that aren't missing, and different values."""
    return reduce(DataFrame.union, [value_counts(database.read(sheet.table)).select(
        F.lit(sheet.name).alias("sheet_name"), "column_name", "row_count", "filled_count", "distinct_count")
        for sheet in sheets])


def ingest_workbook_exports(spark: SparkSession, folder: str, sheet: Sheet = FACT_SHEET) -> DataFrame:
    """All rows of one sheet, typed, with their ``source_file``; any fault stops the job by name."""
    rows = read_sheet(spark, folder, sheet)
    first = F.get("faults", F.lit(0))
    said = F.concat_ws(" ", first["problem"], first["column_name"], F.lit("in"), "source_file", first["cell"])
    sound = F.when(F.size("faults") > 0, F.raise_error(said).cast("boolean")).otherwise(True)
    return rows.where(sound).select(*sheet.schema.names, "source_file")
