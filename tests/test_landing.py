"""Routing and positional parsing of delivered CSV lines."""

from spokeflow.sources import landing


def lines_frame(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


def test_routing_by_name(spark):
    files = {"a/export_rentals_inc.csv": ["h"], "a/rentals_inc.csv.tmp": ["h"],
             "a/Rentals_inc.csv": ["h"], "a/manifest.txt": ["h"],
             "b/stations_master.csv": ["h", "x"], "c/users_inc.csv": ["h"]}
    got = {r["source_file"]: (r["domain"], r["kind"], r["lines"])
           for r in landing.route_files(lines_frame(spark, files)).collect()}
    assert got["a/export_rentals_inc.csv"] == ("rentals", "inc", 1)
    assert got["a/rentals_inc.csv.tmp"] == (None, None, 1)
    assert got["a/Rentals_inc.csv"] == (None, None, 1)
    assert got["a/manifest.txt"] == (None, None, 1)
    assert got["b/stations_master.csv"] == ("stations", "master", 2)
    assert got["c/users_inc.csv"] == ("users", "inc", 1)


def test_quotes_padding_and_null_spellings(spark):
    header = "station_id,station_name,latitude,longitude,capacity,neighborhood,city_zone,install_date,status"
    files = {"x/stations_master.csv": [
        header,
        'S1,"Pier ""A"", North",  45.1 ,12.2,10,  "Old Town" ,NULL,2021-01-15,active',
        ',,,,,,,,',
        'S4,Short,17.40',
        'S5,a,1,2,3,4,5,6,7,8',
        'S6,  "padded"  ,1,2,3,null,  ,6,7',
    ]}
    df = lines_frame(spark, files)
    landed = {r["line_no"]: r["fields"] for r in landing.land_lines(df).collect()}
    assert landed[2] == ["S1", 'Pier "A", North', "45.1", "12.2", "10", "Old Town", None,
                         "2021-01-15", "active"]
    assert landed[3] == [None] * 9
    assert landed[6] == ["S6", "padded", "1", "2", "3", None, None, "6", "7"]
    bad = {r["line_no"]: (r["field_count"], r["expected"])
           for r in landing.quarantine_lines(df).collect()}
    assert bad == {4: (3, 9), 5: (10, 9)}


def test_ignored_files_never_quarantined(spark):
    df = lines_frame(spark, {"a/manifest.txt": ["h", "1,2"], "a/bikes_inc.csv.tmp": ["h", "x"]})
    assert landing.quarantine_lines(df).count() == 0
    assert landing.land_lines(df).count() == 0
