"""Workbook deliveries: product and market XLSX, sheet catalog, XLSB to CSV.

Each workbook decodes in one task into grid rows; the header row is removed
with a filter and columns are bound by position with ``cells[i]`` -- no
driver-side pandas, and many workbooks decode in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropload.functions.paths import file_name
from dropload.functions.values import int64_text
from dropload.operators.lookup import maybe_broadcast
from dropload.session import load_table
from dropload.sinks.bookfiles import write_workbook_csv
from dropload.sinks.writers import write_csv, write_snapshot
from dropload.sources.drop import deliveries, delivery_days
from dropload.sources.workbooks import workbook_catalog, workbook_grid

# The 22 product workbook columns in declared order.
PRODUCT_COLUMNS = [
    "Marc_Elim", "Prod_BU", "Prod_BU_Cod", "Prod_Chave", "Prod_Classe1", "Prod_Classe1_Cod", "Prod_Classe2",
    "Prod_Classe2_Cod", "Prod_Cod", "Prod_Cod_SAP", "Prod_CodEmpresa", "Prod_Custo", "Prod_EAN", "Prod_FormaFarm",
    "Prod_GP", "Prod_GP_Cod", "Prod_Lancamento", "Prod_Marca", "Prod_Molecula", "Prod_Nome", "Prod_Status",
    "Prod_Tipo",
]
# The 22 market-audit workbook columns in declared order.
MARKET_COLUMNS = [
    "MARKET_ID", "MARKET_DESC", "MARKET_MASTER", "MARKET_TYPE", "DATABASE_ID", "LINE_MKT_ID", "LINE_MKT_DESC",
    "ATTRIBUTE_DESC", "ATTRIBUTE_VALUE", "PRODUCT_ID", "PRODUCT_DESC", "BRAND_ID", "BRAND_DESC", "LABORATORY_CODE",
    "LABORATORY_DESC", "CLASS_L4_ID", "NEC_CLASS_L4_ID", "FORM_L3_ID", "ETIC_FLAG_DESC", "GENERIC_FLAG_DESC",
    "MOLECULE_DESC", "PRODUCT_FACTOR",
]
# Column names of the sales-potential sheets.
POTENTIAL_COLUMNS = ["BRICK", "CLASSE", "MERCADO", "PERIODO", "UNIDADES", "VALOR"]

PRODUCT_PATTERN = "/auditoria/Produto_*.xlsx"


def _drop(tables: str) -> str:
    return f"{tables.rstrip('/')}/drop_files.parquet"


def bind_first_sheet(files: DataFrame, columns: list[str]) -> DataFrame:
    """Rows after the first row of each workbook's first sheet, cells bound by position."""
    body = workbook_grid(files, first_sheet_only=True).filter(F.col("row_pos") > 1)
    return body.select("rel_path", "load_date", "row_no", *[F.get(F.col("cells"), i).alias(c) for i, c in enumerate(columns)])


def product_xlsx_convert(spark: SparkSession, tables: str) -> DataFrame:
    files = deliveries(spark, _drop(tables), pattern=PRODUCT_PATTERN)
    return bind_first_sheet(files, PRODUCT_COLUMNS)


def market_files(spark: SparkSession, tables: str) -> DataFrame:
    """Workbooks directly in the drop root whose names end in '.xlsx' in any case."""
    root_file = F.size(F.split(F.col("rel_path"), "/")) == 2
    return deliveries(spark, _drop(tables), where=root_file & F.lower(F.col("rel_path")).endswith(".xlsx"))


def market_xlsx_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    return bind_first_sheet(market_files(spark, tables), MARKET_COLUMNS)


def run_market_snapshot(spark: SparkSession, tables: str, target: str, failures: str) -> None:
    """All market workbooks of a day as that day's snapshot, and those that cannot be read."""
    days = delivery_days(spark, tables)
    write_snapshot(market_xlsx_snapshot(spark, tables), target, days)
    write_snapshot(unreadable_workbooks(market_files(spark, tables)), failures, days)


def market_share_by_brand(spark: SparkSession, tables: str) -> DataFrame:
    """Units share of each brand within its market, per load day.

    A product counts once per brand that lists it; a market without units has
    null shares.
    """
    listed = market_xlsx_snapshot(spark, tables).filter("MARKET_ID is not null and BRAND_ID is not null and PRODUCT_ID is not null")
    listed = listed.select("load_date", "MARKET_ID", "BRAND_ID", int64_text(F.col("PRODUCT_ID")).alias("product_id")).distinct()
    readings = load_table(spark, tables, "market_units").dropDuplicates(["reading_id"])
    sold = readings.groupBy("load_date", "product_id").agg(F.sum("units").alias("units"))
    brands = listed.join(sold, ["load_date", "product_id"], "left").groupBy("load_date", "MARKET_ID", "BRAND_ID").agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"))
    total = F.sum("units").over(Window.partitionBy("load_date", "MARKET_ID"))
    return brands.withColumn("share", F.when(total != 0, F.col("units") / total))


def xlsx_files(spark: SparkSession, tables: str) -> DataFrame:
    return deliveries(spark, _drop(tables), where=F.lower(file_name(F.col("rel_path"))).endswith(".xlsx"))


def workbook_header_export(spark: SparkSession, tables: str) -> DataFrame:
    """Every cell of every workbook under the name its workbook's first row gives the column."""
    grid = workbook_grid(xlsx_files(spark, tables))
    headers = grid.filter("book_row = 1 and exists(cells, text -> text is not null)").groupBy("rel_path", "load_date").agg(
        F.min_by("cells", "sheet_index").alias("names"))
    cells = grid.filter("book_row > 1").select(
        "rel_path", "load_date", (F.col("book_row") - 2).alias("idx"), F.posexplode("cells").alias("at", "value"))
    named = cells.filter("value is not null").join(maybe_broadcast(headers, materialize=True), ["rel_path", "load_date"], "left")
    return named.select("rel_path", "load_date", "idx", (F.col("at") + 1).alias("col_no"),
                        F.get("names", F.col("at")).alias("name"), "value")


def run_workbook_csv_export(spark: SparkSession, tables: str, target: str, failures: str) -> None:
    """A UTF-8 CSV file per workbook, with its own header and numbered rows, and the workbooks that cannot be read."""
    report = write_workbook_csv(xlsx_files(spark, tables), target)
    write_snapshot(report.filter("error is not null").drop("data_rows"), failures, delivery_days(spark, tables))


def unreadable_workbooks(files: DataFrame) -> DataFrame:
    """Workbooks that do not decode, with the error."""
    return workbook_catalog(files).filter(F.col("error").isNotNull()).select("rel_path", "load_date", "error")


def xlsx_sheet_catalog(spark: SparkSession, tables: str) -> DataFrame:
    cat = workbook_catalog(xlsx_files(spark, tables)).filter(F.col("error").isNull())
    return cat.select("rel_path", "load_date", "sheet_index", "sheet_name", "rows", "max_col")


def build_indexed_sheets(workbooks: DataFrame, columns: list[str], binary: bool = True) -> DataFrame:
    """All sheets of each workbook as one table: the first row of the first sheet names
    the columns, every later row of every sheet is data (later headers and blank rows included).

    ``idx`` numbers each workbook's data rows from 0 in sheet then row order.
    The decoder numbers rows across sheets, so no sort or join is needed.
    """
    data = workbook_grid(workbooks, binary=binary, blank_rows=True).withColumn("_n", F.col("book_pos")).filter(F.col("_n") > 1)
    return data.select(
        "rel_path", "load_date", (F.col("_n") - 2).cast("bigint").alias("idx"),
        *[F.get(F.col("cells"), i).alias(c) for i, c in enumerate(columns)],
    )


def run_xlsb_csv_export(indexed: DataFrame, target: str, columns: list[str], replace: bool = False) -> None:
    """UTF-8 CSV with a header and a leading unnamed index column, in index order."""
    out = indexed.orderBy("idx").select(F.col("idx").alias(""), *columns)
    write_csv(out, target, replace=replace)


def run_product_xlsx_convert(spark: SparkSession, tables: str, target: str, replace: bool = False) -> None:
    """Write the product rows as a Parquet table (an existing target is an error unless replacing)."""
    from dropload.sinks.writers import write_parquet

    write_parquet(product_xlsx_convert(spark, tables), target, replace=replace)
