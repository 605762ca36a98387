"""Report files of several formats, built here, as one table of cells."""

import base64
import io
import zipfile

from hearth.plans import reports
from hearth.sources.store import read_current

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"


def workbook(sheet: str, strings: list[str]) -> bytes:
    """A workbook whose first tab is stored as the second part, after one that must not be read."""
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets><sheet name="Data" sheetId="7" r:id="b"/>'
                           '<sheet name="Notes" sheetId="1" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PACKAGE}"><Relationship Id="a" Target="worksheets/sheet1.xml"/>'
                                      '<Relationship Id="b" Target="worksheets/sheet2.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1"><v>99</v></c></row>'
                                    '<row r="2"><c r="A2"><v>99</v></c></row></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{sheet}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>",
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return out.getvalue()


BOOK = workbook(
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row><row r="2"/>'
    '<row r="3"><c r="A3"><v>3.0</v></c><c r="B3"><v>2.50</v></c><c r="C3" t="s"><v>2</v></c></row>',
    ["Size", "Note", " Loud "],
)
FILES = [
    (1, "in/a.v2.csv", b'x,"y, z",\r\n" 1 ",,"say ""hi""\nthere"\r\n,,\r\n\r\n,2,\r\n'),
    (2, "in/b.txt", "k\tü\n1,5\té\tmore\n".encode()),
    (3, "in/c.tsv", b"only\theaders\n"),
    (4, "in/d.xlsx", BOOK),
    (5, "in/e.xlsx", BOOK[:200]),
    (6, "in/f.csv.bak", b"a\n1\n"),
    (7, "in/csv", b"a\n1\n"),
    (8, "in/g.csv", b'a,b\n1,"never closed\n2,3\n'),
    (9, "in/h.csv", b"a\n\xff\xfe\n"),
    (10, "in/i.csv", b""),
]
CELLS = {
    (1, "a", 1, 1, "x", " 1 "), (1, "a", 1, 3, None, 'say "hi"\nthere'), (1, "a", 2, 2, "y, z", "2"),
    (2, "b", 1, 1, "k", "1,5"), (2, "b", 1, 2, "ü", "é"), (2, "b", 1, 3, None, "more"),
    (4, "d", 1, 1, "Size", "3"), (4, "d", 1, 2, None, "2.5"), (4, "d", 1, 3, "Note", " Loud "),
}


def test_mixed_files_become_cells_and_bad_ones_are_set_aside(spark, tmp_path):
    rows = [(i, path, base64.b64encode(content).decode()) for i, path, content in FILES] + [(11, "in/j.csv", "?"), (12, None, None)]
    spark.createDataFrame(rows, "file_id long, path string, content string").write.parquet(f"{tmp_path}/in/stored_files.parquet")
    got = [tuple(r) for r in reports.folder_load(spark, f"{tmp_path}/in", f"{tmp_path}/aside").collect()]
    assert len(got) == len(CELLS) and set(got) == CELLS
    aside = {r.file_id: r.reason for r in read_current(spark, f"{tmp_path}/aside").collect()}
    assert {i for i, why in aside.items() if why == "unknown format"} == {6, 7, 12}
    assert {i for i, why in aside.items() if why.startswith("damaged")} == {5, 8, 9, 11}


def test_every_stored_file_is_loaded_or_set_aside(spark, sf_dir, tmp_path):
    found = reports.folder_load(spark, sf_dir, f"{tmp_path}/aside")
    assert found.groupBy("file_id", "row_num", "col_num").count().where("count > 1").isEmpty()
    aside = {r.file_id for r in read_current(spark, f"{tmp_path}/aside").collect()}
    loaded = {r.file_id for r in found.select("file_id").distinct().collect()}
    assert loaded and aside and not loaded & aside
