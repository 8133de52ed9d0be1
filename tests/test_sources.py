"""Test the readers on edge cases and malformed input. All malformed documents here are synthetic."""

import io
import zipfile
import zlib
from random import Random
from unittest.mock import patch
from xml.dom import minidom

import pytest
from pyspark.sql.functions import spark_partition_id

from orderloom.sinks.json_lines import read_detail_lines, write_detail_lines
from orderloom.sinks.workbooks import build_workbook_bytes, write_workbooks
from orderloom.sources import json_feed, xml_feed
from orderloom.sources.csv_exports import (
    explode_records,
    read_export_folder,
    split_files,
)
from orderloom.sources.folders import read_files
from orderloom.sources.tables import SchemaMismatch, check_table
from orderloom.sources.workbooks import read_workbooks, read_first_sheet
from tests.brute_force.exports import parse_csv
from tests.support.odd_rows import BOM
from tests.support.tables import read_visible_files

SHEET_NAMESPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def create_bodies_df(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "id int, body string")


def parse_csv_with_spark(spark, texts: list[str]) -> list[list[list[str]]]:
    files_df = split_files(
        create_bodies_df(spark, *texts).withColumnRenamed("body", "csv_text")
    )
    rows_by_file = {}
    for row in (
        explode_records(files_df, keep_empty_files=True)
        .orderBy("id", "record_no")
        .collect()
    ):
        rows_by_file.setdefault(row.id, [row.header] if row.header else []).extend(
            [row.cells] if row.cells else []
        )
    return list(rows_by_file.values())


def test_csv_parsing_matches_reference_parser_on_random_text(spark):
    rng = Random(0)
    tokens = ["a", "é", ",", ",", '"', '""', "\n", "\r\n", "\r", " ", BOM, "$1", "\\"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(16))) for _ in range(5000)]
    assert parse_csv_with_spark(spark, texts) == [parse_csv(text) for text in texts]


def test_csv_parsing_handles_large_cells_and_wide_rows(spark):
    text = 'a,b\n"' + 'x""\n,' * 100_000 + '",end\n' + "," * 50_000
    assert parse_csv_with_spark(spark, [text]) == [
        [["a", "b"], ['x"\n,' * 100_000, "end"], [""] * 50_001]
    ]


def test_read_export_folder_filters_by_glob(spark, tmp_path):
    for name in ("day-1.csv", "year-1.csv", "day-2.txt"):
        (tmp_path / name).write_text("ő", encoding="utf-8")
    assert read_export_folder(spark, str(tmp_path), "day-*.csv").collect() == [
        ("day-1.csv", "ő")
    ]


def test_glob_supports_alternatives_and_skips_checksum_files(spark, tmp_path):
    for name in ("a.csv", "b.txt", "c.tsv", ".a.csv.crc", "d.crc"):
        (tmp_path / name).write_text("x")
    files_df = read_files(spark, str(tmp_path), "*.{csv,txt,crc}").select("name")
    assert sorted(file.name for file in files_df.collect()) == [
        "a.csv",
        "b.txt",
        "d.crc",
    ]


def test_small_files_are_packed_into_one_partition_per_core(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    contents = {f"{i}.csv": str(i).encode() for i in range(100 * cores)}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    files = (
        read_files(spark, str(tmp_path), "*.csv")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted((file.name, file.content) for file in files) == sorted(
        contents.items()
    )
    assert len({file.task for file in files}) == cores


def test_check_table_raises_on_schema_mismatch(spark, tmp_path):
    spark.createDataFrame([("1",)], "row_no string").write.parquet(
        str(tmp_path / "club_categories.parquet")
    )
    with pytest.raises(
        SchemaMismatch, match="row_no is string, expected bigint; category is missing"
    ):
        check_table(spark, str(tmp_path), "club_categories")


def test_every_xml_page_produces_a_row(spark):
    pages_df = create_bodies_df(
        spark,
        "<Orders/>",
        "<Orders><Order><Key>1</Key></Order><Ord",
        "<a><b><Order/></b></a>",
    )
    assert xml_feed.read_orders(pages_df, ["order_key"]).collect() == [
        (0, 0, None),
        (1, None, None),
        (2, 1, ""),
    ]


def test_xml_namespaces_are_not_expanded(spark):
    page_df = create_bodies_df(
        spark,
        '<Orders xmlns="urn:shop"><Order><Key xml:lang="hu">1</Key><x:Tag>a</x:Tag></Order></Orders>',
    )
    assert xml_feed.read_orders(page_df, ["order_key"]).first().order_key == "1"
    assert {leaf.leaf_path for leaf in xml_feed.read_leaves(page_df).collect()} == {
        "Key",
        "Key/@xml:lang",
        "x:Tag",
    }


@pytest.mark.parametrize(
    ("tag", "attribute"),
    [("Key", "id"), ("x:Key", "id"), ("Key", "x:id"), ("Key", "xml:lang")],
)
def test_xml_parser_accepts_undeclared_namespace_prefixes(tag, attribute):
    root = xml_feed.parse_page(
        f'<?xml version="1.0" encoding="ISO-8859-2"?><{tag} {attribute}="1">ő</{tag}>'
    )
    assert (root.tag, root.attrib, root.text) == (tag, {attribute: "1"}, "ő")


def test_xml_external_entities_are_not_resolved(spark, tmp_path):
    (tmp_path / "private.txt").write_text("private")
    body = f'<!DOCTYPE a [<!ENTITY x SYSTEM "file://{tmp_path}/private.txt">]><Order><Key>&x;</Key></Order>'
    assert xml_feed.read_orders(
        create_bodies_df(spark, body), ["order_key"]
    ).collect() == [(0, None, None)]


def test_deeply_nested_documents_are_fully_flattened(spark):
    depth = 1500
    xml = "<Order>" + "<a>" * depth + "x" + "</a>" * depth + "</Order>"
    assert xml_feed.read_leaves(create_bodies_df(spark, xml)).collect() == [
        (0, 1, "/".join("a" * depth), "x")
    ]
    json = '{"a":' * depth + "1.50" + "}" * depth
    assert json_feed.read_leaves(create_bodies_df(spark, json)).first().leaves == {
        ".".join("a" * depth): "1.50"
    }


def test_unpaired_surrogate_becomes_replacement_character(spark):
    high_surrogate = "\\" + "ud83d"
    low_surrogate = "\\" + "ude00"
    body = f'{{"comment": "{high_surrogate}{low_surrogate} {high_surrogate} \\{high_surrogate}"}}'
    comment = (
        json_feed.read_details(create_bodies_df(spark, body), ["comment"])
        .first()
        .comment
    )
    assert comment == f"😀 \N{REPLACEMENT CHARACTER} {high_surrogate}"


def test_json_lines_output_is_single_line_with_unescaped_unicode_and_verbatim_numbers(
    spark, out_dir
):
    body = '{\r\n "comment": "\\' + 'u0151\\n\\"",\n "total": 1.50, "innerId": 1e3}\n'
    df = spark.createDataFrame(
        [("a", "1", 7, body)],
        "shop string, order_ref string, fetch_id long, body string",
    )
    write_detail_lines(df, out_dir)
    (content,) = read_visible_files(out_dir).values()
    assert content.count(b"\n") == 1 and "ő".encode() in content
    parsed_df = json_feed.read_details(
        read_detail_lines(spark, out_dir), ["comment", "total", "inner_id"]
    )
    assert parsed_df.drop("readable", "group_link").collect() == [
        ("a", "1", 7, 'ő\n"', "1.50", "1e3")
    ]


def test_workbook_round_trip_preserves_cells():
    rows = [
        ["", " a ", "007"],
        ["\r\n\t", "_x000D_", "\x00<&>😀", "_x0041\x01"],
        [],
        [""] * 800 + ["far"],
    ]
    content = build_workbook_bytes(rows)
    expected = [
        (i, j, text)
        for i, row in enumerate(rows, 1)
        for j, text in enumerate(row, 1)
        if text
    ]
    assert read_first_sheet(content) == expected
    with zipfile.ZipFile(io.BytesIO(content)) as workbook:
        assert all(
            minidom.parseString(workbook.read(part)) for part in workbook.namelist()
        )


@pytest.mark.parametrize(
    "row",
    [[" a", "b"], ["a ", "b"], ["a", None, " b"], ["a", "b "], ["a\nb"], ["\t"], [" "]],
)
def test_significant_whitespace_sets_xml_space_preserve(row):
    with zipfile.ZipFile(io.BytesIO(build_workbook_bytes([row]))) as workbook:
        text_elements = minidom.parseString(
            workbook.read("xl/worksheets/sheet1.xml")
        ).getElementsByTagName("t")
    assert {element.getAttribute("xml:space") for element in text_elements} == {
        "preserve"
    }


def test_static_workbook_parts_are_not_recompressed():
    with patch("zlib.compressobj", wraps=zlib.compressobj) as compressor:
        content = build_workbook_bytes([["a"]])
    with zipfile.ZipFile(io.BytesIO(content)) as workbook:
        assert workbook.testzip() is None and len(set(workbook.namelist())) == 5
    assert compressor.call_count == 2


def test_irregular_sheets_in_one_batch_are_written_to_separate_workbooks(
    spark, tmp_path
):
    sheets = [
        (
            "ragged.xlsx",
            "A & B",
            [["a", "a"], [None, " ő\n", ""], [], ["007"], ["007"]],
        ),
        ("no rows.xlsx", "", []),
        ("no cells.xlsx", "C", [[], [None]]),
        ("square.xlsx", "D", [["1", "2"], ["1", "2"]]),
    ]
    sheets_df = spark.createDataFrame(
        sheets * 2, "name string, title string, rows array<array<string>>"
    )
    assert write_workbooks(sheets_df.coalesce(1), str(tmp_path)) == 8
    assert read_visible_files(tmp_path) == {
        tmp_path / name: build_workbook_bytes(cells, title)
        for name, title, cells in sheets
    }


@pytest.mark.parametrize(
    ("runs", "text"),
    [
        ("", ""),
        ("<t/>", ""),
        ("<t>a_x000D_</t>", "a\r"),
        ("<t>a<t>b</t></t>", "ab"),
        ("<r><t>a</t></r>", "a"),
        ("<rPh><t>a</t></rPh>", ""),
        (" <t>a</t> <r><rPr/><t>b</t></r><rPh><t>c</t></rPh>", "ab"),
    ],
)
def test_cell_text_concatenates_text_runs_and_skips_phonetic_runs(runs, text):
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        io.BytesIO(build_workbook_bytes([["x"]]))
    ) as source, zipfile.ZipFile(buffer, "w") as target:
        for name in source.namelist():
            target.writestr(name, source.read(name).replace(b"<t>x</t>", runs.encode()))
    assert read_first_sheet(buffer.getvalue()) == ([(1, 1, text)] if text else [])


def test_read_workbooks_handles_shared_strings_typed_cells_and_corrupt_files(
    spark, tmp_path
):
    parts = {
        "xl/workbook.xml": f"""<workbook {SHEET_NAMESPACE}
            xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
            <sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": '<R><L Id="a" Target="other.xml"/><L Id="b" Target="/xl/first.xml"/></R>',
        "xl/sharedStrings.xml": f"<sst {SHEET_NAMESPACE}><si><r><t>Dá</t></r><r><t>tum</t></r></si></sst>",
        "xl/styles.xml": f"""<styleSheet {SHEET_NAMESPACE}><numFmts><numFmt numFmtId="164" formatCode="yyyy.mm.dd"/>
            <numFmt numFmtId="165" formatCode="[Red]0&quot; db&quot;"/></numFmts>
            <cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>""",
        "xl/first.xml": f"""<worksheet {SHEET_NAMESPACE}><sheetData><row><c t="s"><v>0</v></c></row>
            <row r="3"><c s="1"><v>45945.5</v></c><c r="C3" s="2"><f>1+1</f><v>2</v></c></row>
            <row><c><v>0.30000000000000004</v></c><c><v>1E+20</v></c><c t="b"><v>0</v></c><c t="e"><v>#N/A</v></c></row>
            </sheetData></worksheet>""",
    }
    with zipfile.ZipFile(tmp_path / "export.XLSX", "w") as workbook:
        for name, part in parts.items():
            workbook.writestr(name, part)
    (tmp_path / "cut.xlsx").write_bytes(build_workbook_bytes([["a"]])[:300])

    error_row, *cells = (
        read_workbooks(spark, str(tmp_path))
        .orderBy("name", "record_no", "column_no")
        .collect()
    )
    assert error_row.name == "cut.xlsx" and "BadZipFile" in error_row.problem
    assert [cell[1:5] for cell in cells[:2]] == [
        (2, 1, "Dátum", "2025-10-15 12:00:00"),
        (2, 3, "", "2"),
    ]
    assert [cell.cell_text for cell in cells[2:]] == [
        "0.3",
        "100000000000000000000",
        "FALSE",
    ]
