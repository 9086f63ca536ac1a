"""Workbooks built with zipfile: gaps, zeros, booleans, dates, formulas, broken parts."""

import glob
import io
import urllib.parse
import zipfile

import pytest

from lakeloom.plans.workbook_jobs import csv_lines, workbook_folder_to_csv, xlsx_to_csv
from lakeloom.sources import workbooks as X

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def make_book(sheets: dict[str, str], strings: list[str]) -> bytes:
    """A minimal .xlsx: sheet name -> sheetData XML (or any text for a broken sheet)."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        entries = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1))
        z.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets>{entries}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml" Type="worksheet"/>'
                       for i in range(1, len(sheets) + 1))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}'
                   '</Relationships>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sst}</sst>")
        z.writestr("xl/styles.xml", f'<styleSheet {NS}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>'
                                    "</styleSheet>")
        for i, body in enumerate(sheets.values(), 1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", body)
    return buf.getvalue()


EDGE = (f'<worksheet {NS}><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="D1" t="s"><v>2</v></c></row>'
        '<row r="3"><c r="A3"><v>0</v></c><c r="B3" t="b"><v>0</v></c><c r="C3" s="1"><v>45474</v></c>'
        '<c r="D3" t="s"><v>3</v></c></row>'
        '<row r="4"><c r="A4"><f>1+1</f><v>2</v></c><c r="B4" t="inlineStr"><is><t>a&#10;b</t></is></c></row>'
        '</sheetData></worksheet>')


@pytest.fixture(scope="module")
def files(spark):
    good = make_book({"Dados, brutos": EDGE, "Resumo": f'<worksheet {NS}><sheetData/></worksheet>'},
                     ["nome", "valor", "obs", 'a,"b"'])
    # The broken sheet XML and the non-zip file are deliberately corrupted, made up for the test.
    bad_sheet = make_book({"ok": EDGE, "quebrada": "<worksheet><sheetData><row>"}, ["nome", "valor", "obs", "x"])
    return spark.createDataFrame([("/in/edge.xlsx", good), ("/in/bad_sheet.xlsx", bad_sheet),
                                  ("/in/corrupt.xlsx", b"not a zip file")], "path string, content binary")


def test_sheet_rows(files):
    rows = {(r["book"], r["sheet_no"], r["row_no"]): r for r in X.sheet_rows(files).collect()}
    assert rows[("/in/edge.xlsx", 1, 1)]["cells"] == ["nome", "valor", None, "obs"]
    assert rows[("/in/edge.xlsx", 1, 2)]["cells"] == [None, None, None, None]
    assert rows[("/in/edge.xlsx", 1, 3)]["cells"] == ["0", "False", "2024-07-01", 'a,"b"']
    assert rows[("/in/edge.xlsx", 1, 4)]["cells"] == ["=1+1", "a\nb", None, None]
    assert not any(k[0] == "/in/edge.xlsx" and k[1] == 2 for k in rows)
    broken = rows[("/in/bad_sheet.xlsx", 2, None)]
    assert broken["sheet"] == "quebrada" and broken["error"] and broken["cells"] is None
    assert rows[("/in/bad_sheet.xlsx", 1, 3)]["cells"][0] == "0"
    corrupt = rows[("/in/corrupt.xlsx", None, None)]
    assert corrupt["sheet"] is None and "zip" in corrupt["error"].lower()


def test_table_scan_uses_cached_values(files):
    cells = {(r["path"], r["row_no"], r["column_no"]): r for r in X.table_from_first_sheet(files).collect()}
    assert cells[("/in/edge.xlsx", 4, 1)]["value"] == "2"
    assert cells[("/in/edge.xlsx", 3, 4)]["column_name"] == "obs"
    assert cells[("/in/edge.xlsx", 3, 3)]["column_name"] is None
    assert cells[("/in/corrupt.xlsx", None, None)]["error"]


def test_inventory(files):
    inv = {(r["path"], r["sheet_no"]): r for r in X.sheet_inventory(files).collect()}
    assert (inv[("/in/edge.xlsx", 1)]["rows"], inv[("/in/edge.xlsx", 1)]["columns"]) == (4, 4)
    assert (inv[("/in/edge.xlsx", 2)]["rows"], inv[("/in/edge.xlsx", 2)]["ok"]) == (0, True)
    assert inv[("/in/bad_sheet.xlsx", 2)]["ok"] is False
    assert inv[("/in/corrupt.xlsx", None)]["ok"] is False


def test_csv_lines(files):
    lines = {(r["csv_name"], r["line_no"]): r["line"] for r in csv_lines(X.sheet_rows(files, mark_empty=True)).collect()}
    assert lines[("edge-Dados, brutos.csv", 1)] == "nome,valor,,obs"
    assert lines[("edge-Dados, brutos.csv", 2)] == ",,,"
    assert lines[("edge-Dados, brutos.csv", 3)] == '0,False,2024-07-01,"a,""b"""'
    assert lines[("edge-Dados, brutos.csv", 4)] == '=1+1,"a\nb",,'
    assert not any(name.startswith("bad_sheet-quebrada") for name, _ in lines)


def test_catalogue_read_from_a_workbook_feeds_the_select_lists(spark):
    from lakeloom.operators.migration import select_lists
    sheet = (f'<worksheet {NS}><sheetData>'
             '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>'
             '<c r="D1" t="s"><v>3</v></c></row>'
             '<row r="2"><c r="A2" t="s"><v>4</v></c><c r="B2" t="s"><v>5</v></c><c r="C2" t="s"><v>6</v></c>'
             '<c r="D2"><v>1</v></c></row>'
             '<row r="3"><c r="A3" t="s"><v>4</v></c><c r="B3" t="s"><v>7</v></c><c r="C3" t="s"><v>8</v></c>'
             '<c r="D3"><v>2</v></c></row>'
             '</sheetData></worksheet>')
    book = make_book({"catalogo": sheet, "outra": EDGE},
                     ["table_name", "column_name", "column_type", "ordinal", "FILE_RAW_PEDIDOS", "ID", "bigint",
                      "NOME", "nvarchar"])
    files = spark.createDataFrame([("/in/catalog.xlsx", book)], "path string, content binary")
    rows = X.sheet_rows(files, formulas=False, first_sheet_only=True)
    catalog = X.first_sheet_table(rows, {"table_name": "string", "column_name": "string",
                                         "column_type": "string", "ordinal": "int"})
    assert catalog.count() == 2
    lists = {r["table_name"]: r["select_list"] for r in select_lists(catalog).collect()}
    assert lists == {"FILE_RAW_PEDIDOS": "ID, cast(NOME as string) as NOME"}


def test_csv_lines_round_trip_to_sheet_rows(spark, data_root):
    import csv as csv_module
    files = spark.read.parquet(f"{data_root}/sf0.01/workbooks.parquet")
    rows = {(r["book"], r["sheet"], r["row_no"]): r["cells"] for r in X.sheet_rows(files).collect()
            if r["error"] is None}
    books = {r["book"]: r["book"].rsplit("/", 1)[-1].rsplit(".", 1)[0] for r in X.sheet_rows(files).collect()}
    lines = csv_lines(X.sheet_rows(files, mark_empty=True)).collect()
    assert len(lines) == len(rows)
    for r in lines:
        cells = rows[(r["path"], r["sheet"], r["line_no"])]
        assert r["csv_name"] == f"{books[r['path']]}-{r['sheet']}.csv"
        parsed = next(csv_module.reader([r["line"]])) if r["line"] else [""]
        assert parsed == [c if c is not None else "" for c in cells]


def test_shared_formulas_are_written_for_every_cell(spark):
    sheet = (f'<worksheet {NS}><sheetData>'
             '<row r="1"><c r="A1"><v>1</v></c><c r="B1"><f t="shared" ref="B1:B3" si="0">A1*2+$A$1</f><v>3</v></c></row>'
             '<row r="2"><c r="A2"><v>2</v></c><c r="B2"><f t="shared" si="0"/><v>5</v></c></row>'
             '<row r="3"><c r="A3"><v>3</v></c><c r="B3"><f t="shared" si="0"/><v>7</v></c></row>'
             '</sheetData></worksheet>')
    files = spark.createDataFrame([("/in/shared.xlsx", make_book({"s": sheet}, []))], "path string, content binary")
    rows = {r["row_no"]: r["cells"] for r in X.sheet_rows(files).collect()}
    assert [rows[i][1] for i in (1, 2, 3)] == ["=A1*2+$A$1", "=A2*2+$A$1", "=A3*2+$A$1"]
    cached = {r["row_no"]: r["cells"] for r in X.sheet_rows(files, formulas=False).collect()}
    assert [cached[i][1] for i in (1, 2, 3)] == ["3", "5", "7"]


def test_shift_formula_keeps_functions_names_and_text():
    assert X.shift_formula('LOG10(A1)+ABCD1&"B2"+SHEET1!C3', 1, 1) == 'LOG10(B2)+ABCD1&"B2"+SHEET1!D4'


@pytest.mark.parametrize("job", [xlsx_to_csv, workbook_folder_to_csv])
def test_written_csv_files(spark, scratch, job):
    column = f'<worksheet {NS}><sheetData><row r="1"><c r="A1"><v>7</v></c></row><row r="3"><c r="A3"><v>8</v></c></row></sheetData></worksheet>'
    first = make_book({"Dados": EDGE, "Vazia": f"<worksheet {NS}><sheetData/></worksheet>"}, ["nome", "valor", "obs", "x"])
    books = [("/norte/livro.xlsx", first), ("/sul/livro.xlsx", make_book({"Dados": column}, []))]
    spark.createDataFrame(books, "path string, content binary").write.parquet(f"{scratch}/workbooks.parquet")
    job(spark, scratch, f"{scratch}/out").collect()
    written = {}
    for path in sorted(glob.glob(f"{scratch}/out/csv/*/*/part-*")):
        book, name = (urllib.parse.unquote(part.split("=", 1)[1]) for part in path.split("/")[-3:-1])
        with open(path, newline="", encoding="utf-8") as text:
            written[book, name] = written.get((book, name), "") + text.read()
    assert written == {
        ("/norte/livro.xlsx", "livro-Dados.csv"): 'nome,valor,,obs\r\n,,,\r\n0,False,2024-07-01,x\r\n=1+1,"a\nb",,\r\n',
        ("/norte/livro.xlsx", "livro-Vazia.csv"): "",
        ("/sul/livro.xlsx", "livro-Dados.csv"): '7\r\n""\r\n8\r\n'}
