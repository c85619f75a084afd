"""Delimited-text readers and the typed player biography on rows made up here."""

from __future__ import annotations

import datetime as dt

from yardline.plans import quality
from yardline.sources import profile
from yardline.sources import csv as csv_source

# made-up players, with blanks, quotes, commas, NA tokens and non-ASCII names
TEXT = '''player,pname,pos1,height,weight,dob
"P-1","  Ann Lee ","QB ",75,220,"8/3/1990"
"P-2","","RB",NA,210,""
"P-3","Zoë, ""Z"" Ångström","WR",72,NA,NA
"P-4","NA-ish","TE",70,200," 1/2/1988 "
'''


def write_text(tmp_path):
    path = tmp_path / "players.csv"
    path.write_text(TEXT, encoding="utf-8")
    return str(path)


def test_read_keeps_text_as_written(spark, tmp_path):
    rows = {r["player"]: r for r in csv_source.read_delimited(spark, write_text(tmp_path)).collect()}
    assert rows["P-1"]["pname"] == "  Ann Lee " and rows["P-1"]["pos1"] == "QB "
    assert rows["P-2"]["pname"] == "" and rows["P-2"]["dob"] == "" and rows["P-2"]["height"] is None
    assert rows["P-3"]["pname"] == 'Zoë, "Z" Ångström' and rows["P-3"]["dob"] is None
    assert rows["P-4"]["pname"] == "NA-ish"


def test_trimmed_read_turns_blank_and_na_into_null(spark, tmp_path):
    rows = {r["player"]: r for r in
            csv_source.read_delimited_trimmed(spark, write_text(tmp_path)).collect()}
    assert rows["P-1"]["pname"] == "Ann Lee" and rows["P-1"]["pos1"] == "QB"
    assert rows["P-2"]["pname"] is None and rows["P-2"]["dob"] is None
    assert rows["P-3"]["weight"] is None and rows["P-3"]["height"] == 72
    assert rows["P-4"]["dob"] == "1/2/1988"


def test_typed_table_is_written_and_read_back(spark, tmp_path):
    out = str(tmp_path / "typed")
    df = csv_source.csv_scan_trimmed(spark, write_text(tmp_path), out)
    assert df.count() == 4
    assert dict(df.dtypes)["height"] == "int"


def test_player_bio_dates(spark):
    rows = [("A", "x", " QB ", 70, 200, "8/3/1977"), ("B", "x", "", 70, 200, "08/03/1977"),
            ("C", "x", "RB", 70, 200, "1977-08-03"), ("D", "x", "RB", 70, 200, "13/1/1990"),
            ("E", "x", "RB", 70, 200, "2/30/1990"), ("F", "x", "RB", 70, 200, None),
            ("G", "x", "RB", 70, 200, "1/1/19900"), ("H", "x", "RB", 70, 200, "1/1/1990 extra")]
    df = spark.createDataFrame(rows, "player string, pname string, pos1 string, height int, "
                                     "weight int, dob string")
    got = {r["player"]: r for r in quality.build_player_bio(df).collect()}
    assert got["A"]["dob"] == dt.date(1977, 8, 3) and got["A"]["pos1"] == "QB"
    assert got["B"]["dob"] == dt.date(1977, 8, 3) and got["B"]["pos1"] is None
    assert got["A"]["birth_year"] == 1977
    for bad in "CDEFGH":
        assert got[bad]["dob"] is None, bad


def test_profile_finds_the_narrowest_type(spark, tmp_path):
    path = tmp_path / "raw.csv"
    path.write_text('''"whole","long","huge","part","mixed","none","sp ace.d"
" 7 ","2147483648","99999999999999999999","1.0","1",NA,"a"
"-07","1","1","-2","1e5","","a "
NA,NA,NA,"2.50","2.","  ","A"
''')
    got = {r[0]: tuple(r[1:]) for r in profile.profile_columns(profile.read_text_columns(spark, str(path))).collect()}
    assert got == {"whole": ("int", 3, 1, 2), "long": ("bigint", 3, 1, 2), "huge": ("double", 3, 1, 2),
                   "part": ("double", 3, 0, 3), "mixed": ("string", 3, 0, 3), "none": ("string", 3, 3, 0),
                   "sp ace.d": ("string", 3, 0, 2)}
